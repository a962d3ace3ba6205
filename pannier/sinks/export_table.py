"""Sink for ingested export records: a typed table of valid lines and a quarantine for rejected records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from pannier.operators.lines import LINE_COLUMNS
from pannier.session import create_local_df
from pannier.sinks.store import Store

log = logging.getLogger(__name__)

HIDDEN_FILE = "hidden_file"

_SOURCE_COLUMNS = ["file_name", "arrival_day"]


class ExportTable:
    """Records under `<out_dir>/export`, written in one pass and partitioned by rejection status."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self._store = Store(
            spark,
            f"{out_dir}/export",
            writers={"records": _write_partitioned_by_rejection},
        )
        self._reported: set[str] = set()

    def replace(self, validated_records: DataFrame) -> None:
        """Overwrite the table with a full export, as returned by `validate_records`."""
        self._store.replace(_to_storage_tables(validated_records))

    def append(self, validated_records: DataFrame, label: str) -> None:
        """Append records from new files, unless a batch with this label is already committed."""
        if not self._store.has(label):
            self._store.append(_to_storage_tables(validated_records), label=label)
            self._store.compact_if_due()

    def report_hidden(self, file_names: list[str]) -> None:
        """Warn about skipped hidden files and record each in the quarantine once."""
        if new_names := sorted(set(file_names) - self._reported):
            log.warning(
                "Files whose names start with '_' or '.' are not read; rename them: %s",
                ", ".join(new_names),
            )
            files_df = create_local_df(
                self._store.spark, zip(new_names), "file_name string"
            )
            hidden_df = files_df.withColumn("reason", lit(HIDDEN_FILE))
            records = self._store.read("records")
            new_records = hidden_df.subtract(
                records.filter(col("reason") == HIDDEN_FILE).select(*hidden_df.columns)
            )
            self._store.append(
                {
                    "records": records.limit(0).unionByName(
                        new_records, allowMissingColumns=True
                    )
                }
            )
            self._reported.update(new_names)

    def lines(self) -> DataFrame:
        return (
            self._store.read("records")
            .filter("reason is null")
            .select(*_SOURCE_COLUMNS, *LINE_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        return (
            self._store.read("records")
            .filter("reason is not null")
            .select(*_SOURCE_COLUMNS, "reason", "record")
        )


def _to_storage_tables(validated_records: DataFrame) -> dict[str, DataFrame]:
    select_exprs = [
        "file_name",
        "to_date(arrived_at) as arrival_day",
        *LINE_COLUMNS,
        "reason",
    ]
    return {
        "records": validated_records.selectExpr(
            *select_exprs, "if(reason is null, null, record) as record"
        )
    }


def _write_partitioned_by_rejection(records: DataFrame, path: str) -> None:
    records.withColumn("is_rejected", isnotnull("reason")).write.parquet(
        path, partitionBy="is_rejected"
    )
