"""Jobs that ingest basket lines from CSV exports and the change feed."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    nullif,
    sha2,
    struct,
    to_date,
    when,
)

from pannier.functions.times import timestamp_literal
from pannier.operators.joins import HotKeys
from pannier.operators.lines import (
    LINE_COLUMNS,
    fingerprint,
    deduplicate_with_aggregates,
)
from pannier.session import checkpoint, resolve_output_dir, get_shared_dir
from pannier.sinks.export_table import ExportTable
from pannier.sinks.line_table import LineTable
from pannier.sinks.paths import SharedPath
from pannier.sources.export import (
    HEADER_NAMES,
    REJECT_REASONS,
    split_files_into_records,
    validate_records,
)
from pannier.sources.landing import Landing
from pannier.sources.tables import read_table

log = logging.getLogger(__name__)


def ingest_export(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    header_names: Sequence[str] = HEADER_NAMES,
    out_dir: str | None = None,
) -> DataFrame:
    """Load a directory of CSV exports into a typed table of lines, and quarantine invalid records.

    Columns are mapped using each file's header. A record is quarantined with its file name and reason
    for a missing header column, a field count mismatch, an empty key or an unparseable timestamp.
    If `csv_dir` is omitted, the files archived in `export_files` are read. A rerun overwrites the table.
    Files in `csv_dir` whose names start with `_` or `.` are skipped with a warning and listed in the quarantine.
    """
    table = ExportTable(spark, resolve_output_dir(spark, out_dir))
    with SharedPath(spark, get_shared_dir(spark)).new_folder(
        "restored", keep=False
    ) as temp_dir:
        landing = Landing.of(spark, data_dir, csv_dir, temp_dir.path)
        table.replace(validate_records(landing.records(landing.read()), header_names))
        table.report_hidden(landing.hidden_files())
    return table.lines().drop("arrival_day")


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted and rejected records in each archived CSV file, and flag duplicate files.

    `copy_of` names the earliest file to arrive with identical contents. Files are compared by
    SHA-256 digest to avoid shuffling their contents.
    """
    files = read_table(spark, data_dir, "export_files")
    counts = (
        validate_records(split_files_into_records(files))
        .groupBy("file_name")
        .agg(
            count("*").alias("n_records"),
            *(
                count_if(col("reason") == reason).alias(f"n_{reason}")
                for reason in REJECT_REASONS
            ),
            count_if(isnull("reason")).alias("n_accepted"),
        )
    )
    digests = checkpoint(
        files.select("file_name", "arrived_at", sha2("csv_text", 256).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(
        F.min(struct("arrived_at", "file_name"))["file_name"].alias("original")
    )
    return (
        HotKeys.of(digests, "digest")
        .join(digests, originals, ["digest"])
        .join(counts, "file_name", "left")
        .select(*counts.columns, nullif("original", "file_name").alias("copy_of"))
        .fillna(0)
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text and rejection reason of each invalid archived CSV record, so it can be corrected."""
    validated = validate_records(
        split_files_into_records(read_table(spark, data_dir, "export_files"))
    )
    # Avoid a plain filter on `reason`: predicate pushdown would repeat the parsing for every column.
    rejected = when(isnotnull("reason"), array(struct("file_name", "reason", "record")))
    return validated.select(inline(rejected))


def dedup_prefer_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one full row per basket and product, preferring selected lines, and count each group's rows."""
    return deduplicate_with_aggregates(
        read_table(spark, data_dir, "basket_lines"), n_lines=count("*")
    )


def merge_line_feed(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into the table of deduplicated export lines, one arrival day at a time.

    Returns the final table, with `change` indicating whether a line was inserted, updated or
    unchanged. Each day is one commit; a rerun skips days already merged with identical rows.
    """
    table = LineTable(spark, resolve_output_dir(spark, out_dir))
    table.upsert(read_table(spark, data_dir, "basket_lines"), label="export")

    feed = read_table(spark, data_dir, "line_feed")
    digests = (
        feed.groupBy(to_date("arrived_at")).agg(fingerprint(LINE_COLUMNS)).collect()
    )
    commit_labels = {day: f"{day} {digest}" for day, digest in digests}
    pending_days = [
        day for day in sorted(commit_labels) if not table.has(commit_labels[day])
    ]
    with _partition_by_day(feed, pending_days) as partitioned_feed:
        for day in pending_days:
            table.upsert(
                partitioned_feed.filter(_arrived_on(day)), label=commit_labels[day]
            )
            log.info("Merged the lines that arrived on %s", day)

    return table.read(with_change=True)


@contextmanager
def _partition_by_day(feed: DataFrame, days: Sequence[date]) -> Iterator[DataFrame]:
    """Yield the feed with an `arrival_day` column, so that filtering on each of `days` takes one source scan in total.

    Spark cannot push TIMESTAMP_NTZ filters down to Parquet, so multiple days are first staged in temporary partitions.
    """
    spark = feed.sparkSession
    dated_feed = feed.withColumn("arrival_day", to_date("arrived_at")).drop(
        "arrived_at"
    )
    if len(days) <= 1:
        yield dated_feed
        return
    with SharedPath(spark, get_shared_dir(spark)).new_folder(
        "days", keep=False
    ) as temp_dir:
        path = (temp_dir / "lines").path
        dated_feed.filter(_arrived_on(*days)).write.parquet(
            path, partitionBy="arrival_day"
        )
        yield spark.read.schema(dated_feed.schema).parquet(path)


def _arrived_on(*days: date) -> Column:
    return col("arrival_day").isin(
        [to_date(timestamp_literal(datetime.combine(day, time.min))) for day in days]
    )
