"""Streaming jobs that serve incoming recommendation requests."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from pannier.functions.times import timestamp_literal
from pannier.models.recommender import Recommender
from pannier.operators.joins import union_all
from pannier.operators.requests import (
    RESPONSE_COLUMNS,
    NO_MODEL,
    build_rejection_records,
)
from pannier.session import parallel_map, resolve_output_dir
from pannier.settings import SERVED_RUN
from pannier.sinks.prediction_log import PredictionLog
from pannier.sinks.run_log import RunLog
from pannier.sources.runs import load_run, list_saved_run_ids
from pannier.sources.tables import read_table, stream_table
from pannier.streaming.runner import run_foreach_batch

_MAX_LOADED_RUNS = 8


def stream_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: str = SERVED_RUN,
    registry: str | None = None,
    interval: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Serve incoming requests from a run that is loaded once, and log each request exactly once.

    The responses and the returned log match those of `answer_requests`.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    recommender = Recommender(
        load_run(spark, data_dir, run_id, registry), for_stream=True
    )
    predictions = PredictionLog(spark, out_dir)
    requests = stream_table(spark, data_dir, "predict_requests")
    run_foreach_batch(
        requests,
        lambda batch, _: predictions.answer_new(batch, recommender.answer),
        out_dir,
        "answers",
        interval,
    )
    return predictions.flattened().select(*RESPONSE_COLUMNS)


def stream_model_rollover(
    spark: SparkSession,
    data_dir: str,
    *,
    registry: str | None = None,
    interval: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Serve incoming requests across model rollovers, and log which run produced each response.

    Each request uses both the model and the dictionaries of the latest saved run completed as of the
    request time, or gets the status 'no_model' if there is none. Every micro-batch checks for new runs,
    so the stream needs no restart after retraining.
    """
    out_dir = resolve_output_dir(spark, out_dir)

    @lru_cache(_MAX_LOADED_RUNS)
    def get_recommender(run_id: str) -> Recommender:
        return Recommender(load_run(spark, data_dir, run_id, registry), for_stream=True)

    def serve_requests(requests: DataFrame) -> DataFrame:
        active_run = _active_run_id(spark, data_dir, registry)
        run_ids = [
            run_id
            for (run_id,) in requests.select(active_run).dropna().distinct().collect()
        ]
        responses = parallel_map(
            spark,
            lambda run_id: get_recommender(run_id).answer(
                requests.filter(active_run == run_id)
            ),
            run_ids,
        )
        return union_all(
            [
                build_rejection_records(requests.filter(active_run.isNull()), NO_MODEL),
                *responses,
            ]
        )

    predictions = PredictionLog(spark, out_dir)
    requests = stream_table(spark, data_dir, "predict_requests")
    run_foreach_batch(
        requests,
        lambda batch, _: predictions.answer_new(batch, serve_requests),
        out_dir,
        "rollover",
        interval,
    )
    return predictions.flattened().select(
        "request_id", "rank", "run_id", "status", "product_name", "score"
    )


def _active_run_id(spark: SparkSession, data_dir: str, registry: str | None) -> Column:
    """Return the id of the latest saved run that ended at or before `requested_at`, breaking ties by highest id."""
    trials = (
        read_table(spark, data_dir, "trial_results")
        if registry is None
        else RunLog(spark, registry).read()
    )
    saved_runs = trials.filter(
        col("run_id").isin(list_saved_run_ids(spark, data_dir, registry))
        & isnotnull("ended_at")
    )
    newest_first = sorted(
        saved_runs.select("ended_at", "run_id").collect(), reverse=True
    )
    candidates = (
        when(col("requested_at") >= timestamp_literal(ended_at), run_id)
        for ended_at, run_id in newest_first
    )
    return coalesce(*candidates, lit(None).cast("string")).alias("run_id")
