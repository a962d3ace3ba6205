"""Global row numbering without shuffling all rows into a single partition."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from pannier.session import checkpoint, create_local_df


def number_rows(
    df: DataFrame, order_by: list[str], output_col: str, within: str | None = None
) -> DataFrame:
    """Add `output_col`, a zero-based row number ordered by `order_by`. The ordering must have no ties.

    Numbering restarts for each value of `within`, a low-cardinality column. Rows are range-partitioned
    and numbered locally, then offset by the row count of the preceding partitions. Computing the
    offsets collects one row per partition and group to the driver.
    """
    sort_keys = [within, *order_by] if within else order_by
    sorted_df = checkpoint(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_range": spark_partition_id(), "_local": monotonically_increasing_id()}
        )
    )
    range_keys = ["_range", within] if within else ["_range"]
    range_stats = sorted_df.groupBy(*range_keys).agg(
        F.min("_local").alias("_shift"), count("*").alias("_size")
    )

    offsets, running_counts = [], Counter()
    for partition_id, *group, first_id, n_rows in sorted(
        range_stats.collect(), key=lambda row: row["_shift"]
    ):
        offsets.append((partition_id, *group, running_counts[tuple(group)] - first_id))
        running_counts[tuple(group)] += n_rows

    offsets = create_local_df(
        df.sparkSession, offsets, range_stats.drop("_size").schema.toDDL()
    )
    with_offsets = sorted_df.join(broadcast(offsets), range_keys)
    return with_offsets.select(
        *df.columns, (col("_local") + col("_shift")).alias(output_col)
    )
