"""Apply a Python generator to the rows of each partition, using Arrow batches of bounded size."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pannier.session import ddl_to_arrow_schema

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the bytes per Arrow batch so long texts don't inflate batches, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)


def values_of(column: pa.Array) -> list:
    """Convert a column to Python values. Numeric and boolean lists become numpy arrays, with NaN for null numbers.

    Spark strings may contain invalid UTF-8 bytes, which are replaced with U+FFFD.
    """
    if pa.types.is_string(column.type):
        return [
            data if data is None else data.decode(errors="replace")
            for data in column.cast("binary").to_pylist()
        ]
    if not (
        pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type)
    ):
        return column.to_pylist()
    values = column.values.to_numpy(zero_copy_only=False)
    bounds = itertools.pairwise(column.offsets.to_numpy())
    valid_mask = column.is_valid().to_numpy(zero_copy_only=False)
    return [
        values[start:end] if is_valid else None
        for (start, end), is_valid in zip(bounds, valid_mask)
    ]


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch_rows: int = 4096,
) -> DataFrame:
    """Stream each partition's rows through the generator `func`, emitting batches of up to `batch_rows` rows."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*map(values_of, batch.columns))
        )
        for output_rows in itertools.batched(func(input_rows), batch_rows):
            yield pa.RecordBatch.from_struct_array(
                pa.array(output_rows, pa.struct(arrow_schema))
            )

    return df.mapInArrow(map_partition, schema)
