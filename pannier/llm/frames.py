"""Shared DataFrame helpers for the corpus operators: applying UDFs, batching rows and joining results.

An operator returns its input with columns added. An added column replaces an input column of the same
name; all other columns pass through unchanged, regardless of their names.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    spark_partition_id,
    struct,
)

from pannier.functions.rows import limit_arrow_batch_size, values_of
from pannier.session import ddl_to_arrow_schema, checkpoint, get_parallelism
from pannier.sinks.paths import SharedPath

# Words are delimited by ASCII whitespace, matching `bytes.split`.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ROW_GROUP_BYTES = 128 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table. A single small file is repartitioned so that it is not processed by one task."""
    docs = read_corpus_table(spark, data_dir, "documents")
    if (
        len(docs.inputFiles()) == 1
        and SharedPath(spark, f"{data_dir}/documents.parquet").size()
        <= _ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def encode_utf8(text_col: str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col), lit("")).cast("binary")


def with_udf_columns(
    df: DataFrame, func: Callable[..., tuple], schema: str, *input_cols: Column | str
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to the `input_cols` of each row."""
    return with_batch_udf_columns(
        df, lambda *columns: list(map(func, *columns)), schema, *input_cols
    )


def with_batch_udf_columns(
    df: DataFrame,
    func: Callable[..., list[tuple]],
    schema: str,
    *input_cols: Column | str,
) -> DataFrame:
    """Like `with_udf_columns`, but `func` takes one list per input column and returns a list of results."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def apply_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(func(*map(values_of, columns)), pa.struct(arrow_schema))

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each field or filter that uses it.
    result = arrow_udf(apply_batch, schema).asNondeterministic()(*input_cols)
    struct_col = _unused_column_name(df)
    return _flatten_struct(
        df.withColumn(struct_col, result), struct_col, arrow_schema.names
    )


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into non-empty tables of about `target_rows` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield (table, group start offsets) without splitting any group. The input must be sorted by `keys`."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        key_changed = np.any(
            [pc.not_equal(table[key][1:], table[key][:-1]) for key in keys], axis=0
        )
        starts = np.flatnonzero(np.append(True, key_changed))
        pending = table[starts[-1] :].to_batches()
        if len(starts) > 1:
            yield table[: starts[-1]], starts[:-1]
    if pending:
        yield pa.Table.from_batches(pending), np.zeros(1, int)


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Add the non-key columns of `right` to `left` with a null-safe left join.

    `join_keys` maps each key column of `right` to an expression on `left`.
    """
    struct_col = _unused_column_name(left)
    packed = right.select(struct(*right.columns).alias(struct_col))
    joined = left.join(
        packed,
        [expr.eqNullSafe(col(struct_col)[key]) for key, expr in join_keys.items()],
        "left",
    )
    return _flatten_struct(
        joined,
        struct_col,
        [column for column in right.columns if column not in join_keys],
    )


def checkpoint_with_salt(df: DataFrame) -> DataFrame:
    """Checkpoint `df` with the `salt` column required by `with_group_aggregates`. Rows in a partition share a salt."""
    return checkpoint(
        df.withColumn("salt", spark_partition_id() % get_parallelism(df.sparkSession))
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    then: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Join group aggregates onto each salted row without shuffling a whole group into one partition.

    Aggregates are combined map-side and replicated only to the salts present in the group, so a skewed group
    stays distributed and a small one adds no overhead. `then` can filter or add columns to the aggregated groups.
    """
    groups = then(df.groupBy(*keys).agg(*aggregates, collect_set("salt").alias("salt")))
    return df.join(groups.withColumn("salt", explode("salt")), [*keys, "salt"])


def having(condition: Column | str) -> Callable[[DataFrame], DataFrame]:
    return lambda groups: groups.filter(condition)


def _unused_column_name(df: DataFrame) -> str:
    existing = {column.lower() for column in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_added{suffix}") not in existing
    )


def _flatten_struct(df: DataFrame, struct_col: str, fields: Iterable[str]) -> DataFrame:
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )
