"""Prediction log for served requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pannier.operators.joins import distinct_keys
from pannier.operators.requests import deduplicate_requests, flatten_records
from pannier.session import checkpoint
from pannier.sinks.keyed import make_keyed_writer
from pannier.sinks.store import Store

SEEN_ID_WRITERS = {"seen_ids": make_keyed_writer("request_id")}


class PredictionLog:
    """Log under `<out_dir>/predictions` with exactly one record per request, even if a request is redelivered."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self._store = Store(spark, f"{out_dir}/predictions", writers=SEEN_ID_WRITERS)

    def answer_new(
        self, requests: DataFrame, predict: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Run `predict` on the requests that are not yet logged and append the resulting records."""
        append_once_per_request(self._store, "records", requests, predict)

    def read(self) -> DataFrame:
        return self._store.read("records")

    def flattened(self) -> DataFrame:
        return flatten_records(self.read())


def append_once_per_request(
    store: Store,
    table: str,
    requests: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply `transform` to unprocessed requests and append the output and their IDs in a single commit.

    The store must be opened with `SEEN_ID_WRITERS` so that the duplicate check reads only this batch's IDs.
    """
    requests = checkpoint(deduplicate_requests(requests))
    if not store.is_empty():
        seen_ids = store.read("seen_ids", keys=distinct_keys(requests, "request_id"))
        requests = checkpoint(requests.join(seen_ids, "request_id", "left_anti"))
    store.append(
        {table: transform(requests), "seen_ids": requests.select("request_id")}
    )
    store.compact_if_due()
