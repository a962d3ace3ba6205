"""Sink for deduplicated basket lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pannier.operators.lines import (
    LINE_COLUMNS,
    keep_preferred,
    deduplicate_with_aggregates,
    deduplicate_with_change_type,
)
from pannier.sinks.store import Store


class LineTable:
    """The highest-priority line for each (basket, product) pair, stored under `<out_dir>/lines`.

    Deduplication is order-independent and idempotent, so batches may be upserted in any order
    and more than once. With `track_arrival`, each line also has the `first_arrived_at` of its pair.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, *, track_arrival: bool = False
    ):
        self._columns = (
            [*LINE_COLUMNS, "arrived_at as first_arrived_at"]
            if track_arrival
            else LINE_COLUMNS
        )
        self._reduce = (
            _deduplicate_with_first_arrival if track_arrival else keep_preferred
        )
        self._store = Store(spark, f"{out_dir}/lines", {"lines": self._reduce})

    def has(self, label: str) -> bool:
        """Return whether a batch with this label is already committed, in which case `upsert` skips it."""
        return self._store.has(label)

    def upsert(self, lines: DataFrame, label: str | None = None) -> None:
        """Upsert lines, keeping the highest-priority one per pair. Skip the batch if `label` is already committed."""
        if label is None or not self._store.has(label):
            self._store.append(
                {"lines": self._reduce(lines.selectExpr(*self._columns))}, label=label
            )
            self._store.compact_if_due()

    def read(self, *, with_change: bool = False) -> DataFrame:
        """Read the table. With `with_change`, also compute each line's `change` in the pass that merges commits."""
        if not with_change:
            return self._store.read("lines")
        initial = self.read_start()
        raw_store = Store(self._store.spark, self._store.path)
        deltas = [commit for commit in self._store.live_commits() if commit.number > 0]
        return deduplicate_with_change_type(
            initial,
            raw_store.read_commits("lines", deltas) if deltas else initial.limit(0),
        )

    def read_start(self) -> DataFrame:
        """Read the table as of its first batch."""
        return self._store.read("lines", as_of=0)


def _deduplicate_with_first_arrival(lines: DataFrame) -> DataFrame:
    return deduplicate_with_aggregates(
        lines, first_arrived_at=F.min("first_arrived_at")
    )
