"""Streaming jobs that aggregate incoming requests. Each request is counted exactly once, even if late or duplicated."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from pannier.functions.times import time_bucket_start
from pannier.operators.encoding import BASKET
from pannier.operators.joins import HotKeys, distinct_keys
from pannier.operators.requests import (
    INVALID_TOP_N,
    OK,
    UNKNOWN_BASKET,
    validate_requests,
)
from pannier.operators.timeline import merge_sessions, request_sessions
from pannier.session import resolve_output_dir
from pannier.settings import SERVED_RUN
from pannier.sinks.keyed import KeyedFiles
from pannier.sinks.prediction_log import SEEN_ID_WRITERS, append_once_per_request
from pannier.sinks.store import MergeFunction, Store
from pannier.sources.runs import load_run
from pannier.sources.tables import stream_table
from pannier.streaming.runner import run_foreach_batch

_OUTCOME_CONDITIONS = {
    "n_requests": "true",
    "n_unknown": f"status = '{UNKNOWN_BASKET}'",
    "n_invalid": f"status = '{INVALID_TOP_N}'",
    "n_cold": f"status = '{OK}' and is_cold",
    "n_trained": f"status = '{OK}' and not is_cold",
}


def stream_request_health(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: str = SERVED_RUN,
    registry: str | None = None,
    interval: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of the requests that a run scores fully, scores from bias only (cold start), or rejects.

    A rising `unknown_share` indicates that the model needs retraining.
    """
    baskets = KeyedFiles.copy_of(
        load_run(spark, data_dir, run_id, registry).states(BASKET), "basket_key"
    )

    def count_outcomes(requests: DataFrame) -> DataFrame:
        requested_baskets = baskets.having(distinct_keys(requests, "basket_key"))
        return (
            validate_requests(
                requests, requested_baskets, HotKeys.of(requests, "basket_key")
            )
            .groupBy(
                time_bucket_start(col("requested_at"), timedelta(hours=1)).alias(
                    "hour_start"
                )
            )
            .agg(
                *(
                    count_if(expr(condition)).alias(name)
                    for name, condition in _OUTCOME_CONDITIONS.items()
                )
            )
        )

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in _OUTCOME_CONDITIONS)
        )

    hourly_counts = _summarise_requests(
        spark,
        data_dir,
        "request_health",
        count_outcomes,
        merge_counts,
        interval,
        out_dir,
    )
    return hourly_counts.withColumn(
        "unknown_share", col("n_unknown") / col("n_requests")
    )


def stream_request_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_minutes: int = 30,
    interval: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Sessionise each basket's requests, to measure how often recommendations are requested again.

    An inactivity gap longer than `gap_minutes` ends a session. A late request can merge two sessions.
    """
    gap = timedelta(minutes=gap_minutes)
    sessionise = partial(request_sessions, gap=gap)
    merge = partial(merge_sessions, gap=gap)
    return _summarise_requests(
        spark, data_dir, "request_sessions", sessionise, merge, interval, out_dir
    )


def _summarise_requests(
    spark: SparkSession,
    data_dir: str,
    name: str,
    summarise: Callable[[DataFrame], DataFrame],
    merge: MergeFunction,
    interval: str | None,
    out_dir: str | None,
) -> DataFrame:
    """Merge a summary of each batch's new requests into a stored table, committing it atomically with their ids."""
    out_dir = resolve_output_dir(spark, out_dir)
    store = Store(spark, f"{out_dir}/{name}", {"summary": merge}, SEEN_ID_WRITERS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        append_once_per_request(store, "summary", batch_df, summarise)

    run_foreach_batch(
        stream_table(spark, data_dir, "predict_requests"),
        process_batch,
        out_dir,
        name,
        interval,
    )
    return store.read("summary")
