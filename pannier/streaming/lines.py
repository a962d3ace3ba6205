"""Streaming jobs that incrementally update basket lines and the ratings derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pannier.session import resolve_output_dir
from pannier.sinks.export_table import ExportTable
from pannier.sinks.line_table import LineTable
from pannier.sinks.rating_tables import RatingTable
from pannier.sources.export import HEADER_NAMES, validate_records
from pannier.sources.landing import Landing
from pannier.sources.tables import read_table, stream_table
from pannier.streaming.runner import run_foreach_batch


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    header_names: Sequence[str] = HEADER_NAMES,
    interval: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Watch a directory for CSV export files, and append each file's lines and rejected records exactly once.

    Records are validated as in `ingest_export`. Without `csv_dir`, the files archived in `export_files`
    are restored and read. Returns the table of accepted lines, with each file's `arrival_day`.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    table = ExportTable(spark, out_dir)
    landing = Landing.of(spark, data_dir, csv_dir, out_dir)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        table.append(
            validate_records(landing.records(lines), header_names),
            label=f"batch {batch_id}",
        )
        table.report_hidden(landing.hidden_files())

    run_foreach_batch(landing.watch(), process_batch, out_dir, "export", interval)
    table.report_hidden(landing.hidden_files())
    return table.lines()


def stream_dedup_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Deduplicate the feed into a table that holds the highest-priority line per basket and product.

    A higher-priority line replaces the stored one no matter how late it arrives. Returns the table,
    including the first arrival time of each pair.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    table = LineTable(spark, out_dir, track_arrival=True)
    feed = stream_table(spark, data_dir, "line_feed")
    run_foreach_batch(
        feed, lambda lines, _: table.upsert(lines), out_dir, "lines", interval
    )
    return table.read()


def stream_owner_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Initialise a rating table from the export, then update it incrementally from the feed to match a full rebuild."""
    out_dir = resolve_output_dir(spark, out_dir)
    table = RatingTable(spark, out_dir)
    table.start(read_table(spark, data_dir, "basket_lines"))
    feed = stream_table(spark, data_dir, "line_feed")
    run_foreach_batch(
        feed, lambda lines, _: table.apply(lines), out_dir, "ratings", interval
    )
    return table.read()
