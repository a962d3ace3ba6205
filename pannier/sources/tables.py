"""Schemas and batch and streaming readers for the input tables at `<data_dir>/<name>.parquet`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pannier.functions.times import timestamp_literal
from pannier.settings import BATCH_BYTES

LINE_SCHEMA = (
    "basket_key string, owner_key string, product string, selected boolean, "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)

SCHEMAS = {
    "basket_lines": LINE_SCHEMA,
    "test_lines": LINE_SCHEMA,
    "line_feed": f"{LINE_SCHEMA}, arrived_at timestamp_ntz",
    "export_files": "file_name string, arrived_at timestamp_ntz, csv_text string",
    "predict_requests": "request_id bigint, basket_key string, top_n int, requested_at timestamp_ntz",
    "prediction_log": (
        "log_key string, logged_at timestamp_ntz, basket_key string, top_n int, prediction string"
    ),
    "basket_codes": "run_id string, basket_key string, basket_id bigint",
    "product_codes": "run_id string, product string, product_id bigint",
    "basket_factors": "run_id string, basket_id bigint, features array<double>",
    "product_factors": "run_id string, product_id bigint, features array<double>, bias double",
    "trial_results": (
        "run_id string, experiment string, study string, trial int, started_at timestamp_ntz, "
        "ended_at timestamp_ntz, params map<string,string>, metrics map<string,double>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table stored as a single file or a directory of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_all_lines(
    spark: SparkSession, data_dir: str, arrived_before: datetime | None = None
) -> DataFrame:
    """Union the exported basket lines with the feed, optionally limiting the feed to rows before `arrived_before`."""
    feed = read_table(spark, data_dir, "line_feed")
    if arrived_before is not None:
        feed = feed.filter(feed["arrived_at"] < timestamp_literal(arrived_before))
    return read_table(spark, data_dir, "basket_lines").unionByName(
        feed.drop("arrived_at")
    )


def read_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw basket lines of the training and test sets."""
    return read_table(spark, data_dir, "basket_lines"), read_table(
        spark, data_dir, "test_lines"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing files and any added later."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", BATCH_BYTES.of(spark)
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
