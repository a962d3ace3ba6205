"""Streaming job that matches live offers to the basket lines added shortly afterwards."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from pannier.functions.times import time_bucket_index
from pannier.models.recommender import Recommender
from pannier.operators.joins import filter_by_keys, distinct_keys, union_all
from pannier.operators.lines import PAIR_KEY, filter_valid_lines
from pannier.operators.requests import REQUEST_COLUMNS, deduplicate_requests
from pannier.operators.scoring import explode_ranked_products
from pannier.operators.timeline import with_next_event
from pannier.session import checkpoint, resolve_output_dir
from pannier.settings import SERVED_RUN
from pannier.sinks.keyed import make_keyed_writer
from pannier.sinks.store import Store
from pannier.sources.runs import load_run
from pannier.sources.tables import stream_table
from pannier.streaming.runner import run_foreach_batch

_OFFER_KEYS = ["request_id", "rank", "basket_key", "product_name"]
_JOIN_KEYS = ["basket_key", "slot"]


def stream_uptake(
    spark: SparkSession,
    data_dir: str,
    *,
    within_minutes: int = 60,
    run_id: str = SERVED_RUN,
    registry: str | None = None,
    interval: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of accepted offers: those added to their basket within `within_minutes` of the request.

    Requests and lines are both streams and may arrive in either order. `added_at` is the
    timestamp of the earliest line that matches the offer.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    recommender = Recommender(
        load_run(spark, data_dir, run_id, registry), for_stream=True
    )
    table = UptakeTable(spark, out_dir, recommender, timedelta(minutes=within_minutes))
    lines = filter_valid_lines(stream_table(spark, data_dir, "line_feed")).filter(
        "created_at is not null"
    )
    events = union_all(
        [
            stream_table(spark, data_dir, "predict_requests"),
            lines.select(*PAIR_KEY, "created_at"),
        ]
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = checkpoint(batch_df.distinct())
        table.absorb(
            batch_df.filter("request_id is not null"),
            batch_df.filter("request_id is null"),
        )

    run_foreach_batch(events, process_batch, out_dir, "uptake", interval)
    return table.read()


class UptakeTable:
    """Accepted offers stored under `<out_dir>/uptake`, with the requests and lines retained as join state.

    Time is bucketed into slots of length `horizon`, so a line can only match offers in its own slot or
    the previous one. Each row is stored under its join key, (basket, slot). A batch is joined only on
    the keys it affects, and lines with no request in range are excluded from the join.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        recommender: Recommender,
        horizon: timedelta,
    ):
        keyed_writers = dict.fromkeys(
            ("requests", "lines"), make_keyed_writer(*_JOIN_KEYS)
        )
        self._store = Store(
            spark,
            f"{out_dir}/uptake",
            {"matches": _earliest_match_per_offer},
            keyed_writers,
        )
        self._recommender = recommender
        self._horizon = horizon

    def read(self) -> DataFrame:
        return self._store.read("matches")

    def absorb(self, requests: DataFrame, lines: DataFrame) -> None:
        requests = requests.select(
            *REQUEST_COLUMNS,
            time_bucket_index(col("requested_at"), self._horizon).alias("slot"),
        )
        lines = lines.select(
            *PAIR_KEY,
            "created_at",
            time_bucket_index(col("created_at"), self._horizon).alias("slot"),
        )

        affected_requests = self._affected_requests(requests, lines)
        candidate_lines = checkpoint(
            self._in_cells(
                "lines",
                lines,
                distinct_keys(
                    _replicate_to_offset_slot(affected_requests, +1), *_JOIN_KEYS
                ),
            )
        )
        candidate_requests = filter_by_keys(
            affected_requests,
            _replicate_to_offset_slot(candidate_lines, -1).select(*_JOIN_KEYS),
        )
        offers = explode_ranked_products(
            self._recommender.rank(checkpoint(deduplicate_requests(candidate_requests)))
        )

        match_keys = ["basket_key", "product_name"]
        additions = candidate_lines.withColumnsRenamed(
            {"product": "product_name", "created_at": "added_at"}
        )
        slot_matched_offers = filter_by_keys(
            offers, _replicate_to_offset_slot(additions, -1).select(*match_keys, "slot")
        )
        candidate_offers = checkpoint(
            slot_matched_offers.select(*_OFFER_KEYS, "requested_at")
        )
        with_next_addition = with_next_event(
            candidate_offers, additions, match_keys, "requested_at", "added_at"
        )
        matches = with_next_addition.filter(
            col("added_at") <= col("requested_at") + self._horizon
        ).drop("requested_at")
        self._store.append({"requests": requests, "lines": lines, "matches": matches})
        self._store.compact_if_due()

    def _affected_requests(self, requests: DataFrame, lines: DataFrame) -> DataFrame:
        """Return the incoming requests plus the stored requests whose offers may match an incoming line."""
        if self._store.is_empty():
            return requests
        stored_requests = self._store.read(
            "requests",
            keys=distinct_keys(_replicate_to_offset_slot(lines, -1), *_JOIN_KEYS),
        )
        return checkpoint(requests.unionByName(stored_requests))

    def _in_cells(
        self, table: str, incoming_df: DataFrame, keys_df: DataFrame
    ) -> DataFrame:
        """Return the incoming and stored rows whose join key is in `keys_df`. Stored rows with other keys are not read."""
        incoming_df = filter_by_keys(incoming_df, keys_df)
        return (
            incoming_df
            if self._store.is_empty()
            else incoming_df.unionByName(self._store.read(table, keys=keys_df))
        )


def _replicate_to_offset_slot(df: DataFrame, offset: int) -> DataFrame:
    """Emit each row twice: once in its own `slot` and once in `slot + offset`."""
    return df.withColumn("slot", explode(array("slot", col("slot") + offset)))


def _earliest_match_per_offer(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*_OFFER_KEYS).agg(F.min("added_at").alias("added_at"))
