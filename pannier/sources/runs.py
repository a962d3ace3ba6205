"""Load training runs by id from the shared run tables in the input directory or from a registry."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pannier.models.run import RUN_TABLES, Run
from pannier.operators.joins import union_all
from pannier.session import parallel_map
from pannier.sinks.model_versions import ModelVersions
from pannier.sinks.registry import RunRegistry, UnknownRunError
from pannier.sources.tables import read_table


def load_run(
    spark: SparkSession, data_dir: str, run_id: str, registry: str | None = None
) -> Run:
    """Load a run's model and dictionaries. `registry`, if given, is the `out_dir` of the job that trained it.

    Versions published there by `stream_model_updates` have ids of the form `<run_id>.<version>`.
    """
    if registry is not None:
        versions = ModelVersions(spark, registry)
        version = versions.number_of(run_id)
        return (
            RunRegistry(spark, registry).load(run_id)
            if version is None
            else versions.load(version)
        )
    tables = {
        name: read_table(spark, data_dir, name)
        .filter(col("run_id") == run_id)
        .drop("run_id")
        for name in RUN_TABLES
    }
    if all(table.isEmpty() for table in tables.values()):
        raise UnknownRunError(f"There is no run '{run_id}' in the tables of {data_dir}")
    return Run.of_tables(run_id, tables)


def list_saved_run_ids(
    spark: SparkSession,
    data_dir: str,
    registry: str | None = None,
    tables: Sequence[str] = ("product_factors",),
) -> list[str]:
    """List the run ids in `registry` if given, otherwise those found in any of `tables`."""
    if registry is not None:
        return RunRegistry(spark, registry).run_ids()
    run_ids = union_all(
        read_table(spark, data_dir, name).select("run_id") for name in tables
    ).distinct()
    return sorted(row.run_id for row in run_ids.collect())


def union_run_reports(
    spark: SparkSession,
    data_dir: str,
    registry: str | None,
    report_fn: Callable[[Run], DataFrame],
    tables: Sequence[str] = ("product_factors",),
) -> DataFrame:
    """Apply `report_fn` to each run from `list_saved_run_ids` and union the results, with a leading `run_id` column."""
    run_ids = list_saved_run_ids(spark, data_dir, registry, tables)
    if not run_ids:
        raise UnknownRunError(f"There are no saved runs in {registry or data_dir}")

    def build_run_report(run_id: str) -> DataFrame:
        return report_fn(load_run(spark, data_dir, run_id, registry)).select(
            lit(run_id).alias("run_id"), "*"
        )

    return union_all(parallel_map(spark, build_run_report, run_ids))
