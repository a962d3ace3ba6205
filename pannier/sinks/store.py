"""A directory of Parquet tables updated through atomic commits.

A commit is a new subdirectory with one or more tables, plus a numbered manifest in `_commits` that is
written last. Readers use the latest manifest, which lists the live commits, so the tables stay consistent
if a job fails at any point. Data is never overwritten: a commit appends rows or supersedes earlier commits.
"""

import bisect
import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from pannier.session import parallel_map
from pannier.sinks.keyed import KeyedFiles, Writer
from pannier.sinks.paths import OwnFolder, SharedPath

MergeFunction = Callable[[DataFrame], DataFrame]

MAX_LIVE_COMMITS = 24
REMEMBERED_LABELS = 400


@dataclass(frozen=True)
class Commit:
    """A commit manifest.

    `builds_on` lists the numbers of the earlier commits that remain live.
    `labels` holds the recent labels, ending with this commit's label if it has one.
    """

    number: int
    folder: str
    builds_on: list[int]
    labels: list[str]
    schemas: dict[str, str]
    info: dict


class Store:
    """Versioned tables under `path`. Supports only one writing job at a time.

    `folds` maps table names to merge functions that enable upserts. An upsert only appends its new
    rows, so its cost depends on its own size, and the merge function reduces each key to one row on
    read. A merge function must give the same result however its input was grouped into commits.
    `writers` maps table names to custom writers, whose file layout is preserved by compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        folds: Mapping[str, MergeFunction] | None = None,
        writers: Mapping[str, Writer] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._folds = folds or {}
        self._writers = writers or {}
        self._root = SharedPath(spark, path)
        self._n_known = 0
        self._own_folders: dict[int, OwnFolder] = {}
        self.commit_numbered = lru_cache(4 * MAX_LIVE_COMMITS)(self._read_manifest)

    def next_number(self) -> int:
        return self._n_commits()

    def live_commits(self, as_of: int | None = None) -> list[Commit]:
        """Return the commits in the current snapshot, or in the snapshot at commit `as_of`, oldest first."""
        latest = self._n_commits() - 1
        number = latest if as_of is None else min(as_of, latest)
        return (
            []
            if number < 0
            else list(
                map(
                    self.commit_numbered,
                    [*self.commit_numbered(number).builds_on, number],
                )
            )
        )

    def newest(self) -> Commit:
        return self.commit_numbered(self._n_commits() - 1)

    def is_empty(self) -> bool:
        return self._n_commits() == 0

    def has(self, label: str) -> bool:
        """Return whether `label` is among the last `REMEMBERED_LABELS` committed labels."""
        return not self.is_empty() and label in self.newest().labels

    def versioned(self, rows: DataFrame) -> DataFrame:
        """Add the next commit number as a `version` column, for tables merged with `latest_by`."""
        return rows.withColumn("version", lit(self.next_number()))

    def append(
        self,
        tables: Mapping[str, DataFrame],
        *,
        label: str | None = None,
        info: dict | None = None,
        partition_by: str | None = None,
    ) -> Commit:
        """Append rows to several tables atomically. `label` lets a retry detect that the commit already exists."""
        return self._commit(tables, self.live_commits(), label, info, partition_by)

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        *,
        info: dict | None = None,
        partition_by: str | None = None,
    ) -> Commit:
        """Replace the entire contents of the store with `tables`."""
        return self._commit(tables, [], None, info, partition_by)

    def read(
        self, name: str, *, as_of: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read a table. If it uses `make_keyed_writer`, pass `keys` from `distinct_keys` to read only matching rows."""
        commits = [
            commit for commit in self.live_commits(as_of) if name in commit.schemas
        ]
        if not commits:
            raise LookupError(f"No table '{name}' has been committed to {self.path}")
        return self.read_commits(name, commits, keys)

    def read_commits(
        self, name: str, commits: list[Commit], keys: DataFrame | None = None
    ) -> DataFrame:
        folders = [f"{self.path}/{commit.folder}/{name}" for commit in commits]
        schema = commits[-1].schemas[name]
        if keys is None:
            df = self.spark.read.schema(schema).parquet(
                *folders, recursiveFileLookup=name in self._writers
            )
        else:
            df = KeyedFiles.at(self.spark, folders, schema).having(keys)
        return self._folds[name](df) if name in self._folds and len(commits) > 1 else df

    def compact_if_due(self, *, keep_history: bool = False) -> None:
        """Compact recent commits into one when `MAX_LIVE_COMMITS` is exceeded, skipping much larger older ones.

        Unless `keep_history` is set, first expire the data superseded by the previous compaction.
        """
        live = self.live_commits()
        if len(live) <= MAX_LIVE_COMMITS:
            return
        if not keep_history:
            self.expire()
        sizes = [(self._root / commit.folder).size() for commit in live]
        start_index = next(
            (i for i in range(len(live) - 2) if sizes[i] <= 2 * sum(sizes[i + 1 :])),
            len(live) - 2,
        )
        to_compact = live[start_index:]
        tables = {
            name: self.read_commits(
                name, [commit for commit in to_compact if name in commit.schemas]
            )
            for name in {name for commit in to_compact for name in commit.schemas}
        }
        self._commit(tables, live[:start_index], None, to_compact[-1].info, None)

    def expire(self) -> None:
        """Delete superseded folders written by this instance, keeping the first commit and those of other runs."""
        for number in self._own_folders.keys() - {
            0,
            *(commit.number for commit in self.live_commits()),
        }:
            self._own_folders.pop(number).remove()

    def _n_commits(self) -> int:
        """Count commits using exponential and then binary search, to avoid a directory listing."""
        count, step = self._n_known, 1
        while self._manifest(count + step - 1).exists():
            count, step = count + step, 2 * step
        count += bisect.bisect_left(
            range(count, count + step - 1),
            True,
            key=lambda n: not self._manifest(n).exists(),
        )
        self._n_known = count
        return count

    def _manifest(self, number: int) -> SharedPath:
        return self._root / f"_commits/{number:010d}.json"

    def _read_manifest(self, number: int) -> Commit:
        return Commit(**json.loads(self._manifest(number).read_text()))

    def _commit(
        self,
        tables: Mapping[str, DataFrame],
        builds_on: list[Commit],
        label: str | None,
        info: dict | None,
        partition_by: str | None,
    ) -> Commit:
        number = self.next_number()
        labels = [
            *(self.commit_numbered(number - 1).labels if number else []),
            *([label] if label else []),
        ]

        def write_parquet(rows: DataFrame, path: str) -> None:
            rows.write.parquet(path, partitionBy=partition_by)

        def write_table(name: str) -> None:
            self._writers.get(name, write_parquet)(tables[name], (folder / name).path)

        with self._root.new_folder(f"{number:010d}") as folder:
            parallel_map(self.spark, write_table, tables, width=len(tables))
        commit = Commit(
            number=number,
            folder=folder.path.rpartition("/")[2],
            builds_on=[base_commit.number for base_commit in builds_on],
            labels=labels[-REMEMBERED_LABELS:],
            schemas={name: df.schema.toDDL() for name, df in tables.items()},
            info=info or {},
        )
        self._manifest(number).write_text(json.dumps(asdict(commit), indent=2))
        self._own_folders[number] = folder
        return commit


def latest_by(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the row with the highest `version` for each key."""

    def keep_latest(rows: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*keys).orderBy(desc("version"))
        )
        return rows.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    return keep_latest


def save_table(
    rows: DataFrame, out_dir: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Replace the contents of the single-table store `<out_dir>/<name>` and return the stored table."""
    store = Store(rows.sparkSession, f"{out_dir}/{name}")
    store.replace({name: rows}, partition_by=partition_by)
    return store.read(name).select(*rows.columns)


def load_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read a table written by `save_table`."""
    return Store(spark, f"{out_dir}/{name}").read(name)
