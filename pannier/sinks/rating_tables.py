"""Rating sinks: an incrementally updated table and historical snapshots."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pannier.functions.times import timestamp_literal
from pannier.operators.joins import distinct_keys, union_all
from pannier.operators.lines import LINE_COLUMNS, keep_preferred, deduplicate_by_basket
from pannier.operators.ratings import (
    RATING_COLUMNS,
    RATING_KEY,
    compute_ratings,
    compute_ratings_as_of,
    compute_rating_updates,
)
from pannier.session import checkpoint
from pannier.sinks.keyed import make_keyed_writer
from pannier.sinks.store import Store, latest_by


class RatingTable:
    """Current ratings per (owner, product) and their source lines, stored under `<out_dir>/live_ratings`."""

    def __init__(self, spark: SparkSession, out_dir: str):
        merge_funcs = {"lines": keep_preferred, "ratings": latest_by(*RATING_KEY)}
        writers = {
            "lines": make_keyed_writer("basket_key"),
            "ratings": make_keyed_writer("owner_key"),
        }
        self._store = Store(spark, f"{out_dir}/live_ratings", merge_funcs, writers)

    def start(self, lines: DataFrame) -> None:
        """Initialize the table from `lines` if the store is empty."""
        if self._store.is_empty():
            deduped = checkpoint(deduplicate_by_basket(lines.select(*LINE_COLUMNS)))
            self._store.append(
                {
                    "lines": deduped,
                    "ratings": self._store.versioned(compute_ratings(deduped)),
                }
            )

    def apply(self, lines: DataFrame) -> None:
        """Insert, update and delete ratings so that the table matches a full rebuild that includes `lines`.

        Only the baskets in `lines` and their owners' ratings are read. Duplicates that do not
        take priority over the stored line have no effect, so reapplying a batch is idempotent.
        """
        basket_keys = distinct_keys(lines, "basket_key")
        existing = checkpoint(self._store.read("lines", keys=basket_keys))
        merged = checkpoint(
            keep_preferred(existing.unionByName(lines.select(*LINE_COLUMNS)))
        )
        owner_keys = distinct_keys(existing.unionByName(merged), "owner_key")
        rating_updates = compute_rating_updates(
            self._ratings(owners=owner_keys), existing, merged
        )
        self._store.append(
            {
                "lines": merged.subtract(existing),
                "ratings": self._store.versioned(rating_updates),
            }
        )
        self._store.compact_if_due()

    def read(self) -> DataFrame:
        return self._ratings()

    def read_start(self) -> DataFrame:
        """Read the initial ratings written by `start`."""
        return self._ratings(as_of=0)

    def _ratings(
        self, as_of: int | None = None, owners: DataFrame | None = None
    ) -> DataFrame:
        return (
            self._store.read("ratings", as_of=as_of, keys=owners)
            .filter("n_product > 0")
            .select(*RATING_COLUMNS)
        )


class RatingHistory:
    """Rating snapshots under `<out_dir>/rating_history`, partitioned by cutoff time."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self._store = Store(spark, f"{out_dir}/rating_history")

    def rebuild(self, deduped_lines: DataFrame, cutoffs: Sequence[datetime]) -> None:
        """Write or overwrite the snapshots for the given UTC cutoffs, leaving other snapshots unchanged."""
        cutoffs = sorted(set(cutoffs))
        info = {"cutoffs": [cutoff.isoformat() for cutoff in cutoffs]}
        self._store.append(
            {"ratings": compute_ratings_as_of(deduped_lines, cutoffs)},
            info=info,
            partition_by="cutoff",
        )

    def read(self) -> DataFrame:
        snapshots, seen_cutoffs = [], set()
        for commit in reversed(self._store.live_commits()):
            if cutoffs := set(commit.info["cutoffs"]) - seen_cutoffs:
                is_current = col("cutoff").isin(
                    [timestamp_literal(datetime.fromisoformat(ts)) for ts in cutoffs]
                )
                snapshots.append(
                    self._store.read_commits("ratings", [commit]).filter(is_current)
                )
                seen_cutoffs |= cutoffs
        return union_all(snapshots).select("cutoff", *RATING_COLUMNS)
