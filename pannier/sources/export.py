"""Parse raw CSV export files into typed basket lines.

Spark's CSV reader maps the columns of all files by position and cannot distinguish a short record from one
with empty fields. Column order varies between exports and invalid records must be reported with a reason,
so files are read as text and their fields are mapped to columns here, using built-in string functions.

A *record* DataFrame has `file_name`, `arrived_at`, the file's `header` and one unparsed `record` per row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_replace,
    size,
    split,
    when,
)

from pannier.functions.times import (
    timestamp_to_micros,
    parse_timestamp,
    micros_to_timestamp,
)
from pannier.operators.lines import LINE_COLUMNS, has_keys
from pannier.sources.csv_records import REST_OF_QUOTED, parse_whole_files

# Export header names for the six columns of a basket line.
HEADER_NAMES = (
    "basketId.objectId",
    "owner.objectId",
    "product",
    "selected",
    "createdAt",
    "updatedAt",
)

REJECT_REASONS = ("missing_column", "field_count", "null_key", "bad_time")

_QUOTED_PATTERN = rf'(?:"{REST_OF_QUOTED})?+'
_BYTE_ORDER_MARK = "\\A\ufeff"


def split_files_into_records(files: DataFrame) -> DataFrame:
    """Split whole files `(file_name, arrived_at, csv_text)` into records without a shuffle."""
    lines = files.select(
        col("file_name").alias("file"),
        timestamp_to_micros(col("arrived_at")).alias("stamp"),
        lit(0).alias("piece"),
        explode(split(regexp_replace("csv_text", _BYTE_ORDER_MARK, ""), "\n")).alias(
            "text"
        ),
    )
    file_metadata = {
        "file_name": col("file"),
        "arrived_at": micros_to_timestamp(col("stamp")),
    }
    return explode_records(parse_whole_files(lines).withColumns(file_metadata))


def explode_records(record_batches: DataFrame) -> DataFrame:
    """Parse each row's raw `header` and explode its `records` array into a record DataFrame."""
    with_header = record_batches.select(
        "file_name", "arrived_at", _parse_header("header").alias("header"), "records"
    )
    return with_header.withColumn("record", explode("records")).drop("records")


def validate_records(
    records: DataFrame, header_names: Sequence[str] = HEADER_NAMES
) -> DataFrame:
    """Add the six typed basket line columns and a rejection `reason`, which is null for valid records."""
    column_headers = zip(LINE_COLUMNS, header_names, strict=True)
    positions = {
        column: array_position("header", name).cast("int") - 1
        for column, name in column_headers
    }
    with_fields = records.withColumn(
        "fields", expr(_split_fields_sql("record"))
    ).withColumns(
        {
            **{
                column: get("fields", position)
                for column, position in positions.items()
            },
            "missing_column": least(*positions.values()) < 0,
            "field_count": size("fields") != size("header"),
        }
    )
    unquoted = with_fields.withColumns(
        {column: expr(_unquote_field_sql(column)) for column in LINE_COLUMNS}
    )
    with_timestamps = unquoted.withColumns(
        {
            "created": parse_timestamp(col("created_at")),
            "updated": parse_timestamp(col("updated_at")),
        }
    )
    reason = (
        when(col("missing_column"), "missing_column")
        .when(col("field_count"), "field_count")
        .when(~has_keys(), "null_key")
        .when(isnotnull("created_at") & isnull("created"), "bad_time")
        .when(isnotnull("updated_at") & isnull("updated"), "bad_time")
    )
    flag = col("selected")
    return with_timestamps.select(
        "file_name",
        "arrived_at",
        "basket_key",
        "owner_key",
        "product",
        when(flag.rlike(r"(?i)\Atrue\z"), True)
        .when(flag.rlike(r"(?i)\Afalse\z"), False)
        .alias("selected"),
        col("created").alias("created_at"),
        col("updated").alias("updated_at"),
        reason.alias("reason"),
        "record",
    )


def _split_fields_sql(record: str) -> str:
    """Return SQL that splits a record into fields, preserving their quotes."""
    regex_split = (
        f"regexp_extract_all(',' || {record}, ',({_QUOTED_PATTERN}[^,]*+)', 1)"
    )
    return f"""if(contains({record}, '"'), {regex_split}, split({record}, ','))"""


def _unquote_field_sql(field: str) -> str:
    """Return SQL that unquotes and unescapes a field, mapping empty values to null."""
    return f"""
        case when {field} in ('', '""') then null
             when {field} like '"%"' then replace(substring({field}, 2, length({field}) - 2), '""', '"')
             else {field} end"""


def _parse_header(record: str) -> Column:
    return expr(
        f"transform({_split_fields_sql(record)}, name -> {_unquote_field_sql('name')})"
    )
