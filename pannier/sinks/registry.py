"""Registry of saved runs and encoding dictionaries, each in its own directory."""

from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from pannier.models.run import Run
from pannier.operators.encoding import ALL_ENTITY_TYPES, Dictionaries
from pannier.sinks.paths import SharedPath
from pannier.sinks.store import Store

_RUN_DIR_PREFIX = "run-"


class UnknownRunError(LookupError):
    """Raised when no committed run exists for the given ID."""


class RunRegistry:
    """Runs stored under `<out_dir>/runs`. Each model is saved with its dictionaries in a single immutable commit."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.path = f"{out_dir}/runs"

    def run_ids(self) -> list[str]:
        folders = SharedPath(self.spark, self.path).names()
        return list(
            filter(
                self.has,
                (unquote(folder.removeprefix(_RUN_DIR_PREFIX)) for folder in folders),
            )
        )

    def has(self, run_id: str) -> bool:
        return not _open_run_store(self.spark, self.path, run_id).is_empty()

    def publish(self, run: Run, metadata: dict | None = None) -> Run:
        """Save the run and its training `metadata` unless the ID already exists, then load the stored run."""
        if not self.has(run.run_id):
            _open_run_store(self.spark, self.path, run.run_id).replace(
                run.tables(), info=metadata
            )
        return self.load(run.run_id)

    def facts(self, run_id: str) -> dict:
        return _open_run_store(self.spark, self.path, run_id).newest().info

    def load(self, run_id: str) -> Run:
        store = _open_run_store(self.spark, self.path, run_id)
        commits = store.live_commits()
        if not commits:
            raise UnknownRunError(f"There is no complete run '{run_id}' in {self.path}")
        return Run.of_tables(
            run_id,
            {
                name: store.read_commits(name, commits[-1:])
                for name in commits[-1].schemas
            },
        )


def save_dictionaries(
    dictionaries: Dictionaries, out_dir: str, run_id: str
) -> Dictionaries:
    """Save dictionaries that have no model yet, and return them reloaded from storage."""
    spark = next(iter(dictionaries.values())).sparkSession
    tables = {entity_type.table: codes for entity_type, codes in dictionaries.items()}
    _open_run_store(spark, f"{out_dir}/dictionaries", run_id).replace(tables)
    return load_dictionaries(spark, out_dir, run_id)


def load_dictionaries(spark: SparkSession, out_dir: str, run_id: str) -> Dictionaries:
    store = _open_run_store(spark, f"{out_dir}/dictionaries", run_id)
    commits = store.live_commits()
    if not commits:
        raise UnknownRunError(
            f"There are no dictionaries of run '{run_id}' in {out_dir}"
        )
    saved_types = (
        entity_type
        for entity_type in ALL_ENTITY_TYPES
        if entity_type.table in commits[-1].schemas
    )
    return {
        entity_type: store.read_commits(entity_type.table, commits[-1:])
        for entity_type in saved_types
    }


def _open_run_store(spark: SparkSession, parent_dir: str, run_id: str) -> Store:
    return Store(spark, f"{parent_dir}/{_RUN_DIR_PREFIX}{quote(run_id, safe='')}")
