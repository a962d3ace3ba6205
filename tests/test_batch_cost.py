"""Tests that a small micro-batch scans only a fraction of a large state table."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from pannier.models.recommender import Recommender
from pannier.models.run import Run
from pannier.operators.encoding import BASKET, PRODUCT
from pannier.session import create_local_df
from pannier.sinks import keyed, store
from pannier.sinks.model_versions import ModelVersions
from pannier.sinks.prediction_log import PredictionLog
from pannier.sinks.rating_tables import RatingTable
from pannier.sources.tables import SCHEMAS
from pannier.streaming.model_updates import train_incrementally
from pannier.streaming.uptake import UptakeTable
from tests.helpers import (
    counting_input,
    line,
    create_lines_df,
    get_executed_plan,
    collect_sorted_rows,
)

N_BASKETS = 60_000
START = datetime(2024, 1, 1)
RESET_CLOCK = datetime(1970, 1, 1)


@pytest.fixture(autouse=True)
def small_row_groups(monkeypatch):
    monkeypatch.setattr(keyed, "ROW_GROUP_BYTES", 8_000)


def per_basket(spark, *columns: str) -> DataFrame:
    time_expr = f"timestamp_ntz'{START}' + id * interval 1 second as time"
    return (
        spark.range(N_BASKETS)
        .selectExpr("id", "'b' || id as basket_key", time_expr)
        .selectExpr(*columns)
    )


def create_all_lines_df(spark) -> DataFrame:
    line_exprs = [
        "'milk' as product",
        "true as selected",
        "time as created_at",
        "time as updated_at",
    ]
    return per_basket(spark, "basket_key", "'o' || id as owner_key", *line_exprs)


def create_requests_df(spark, *requests: tuple) -> DataFrame:
    return create_local_df(spark, requests, SCHEMAS["predict_requests"])


@pytest.fixture
def run(spark) -> Run:
    products = create_local_df(
        spark, [("milk", 0), ("tea", 1)], "product string, product_id bigint"
    )
    return Run(
        "large",
        {BASKET: per_basket(spark, "basket_key", "id as basket_id"), PRODUCT: products},
        per_basket(spark, "id as basket_id", "array(1 / (id + 1)) as features"),
        products.selectExpr(
            "product_id", "array(double(product_id)) as features", "0d as bias"
        ),
    )


def test_prediction_scan_is_bounded(spark, run):
    recommender = Recommender(run, for_stream=True)
    with counting_input(spark) as input_counts:
        predictions = recommender.answer(
            create_requests_df(spark, (1, "b3", 1, START), (2, "none", 1, RESET_CLOCK))
        )
        assert sorted(
            predictions.select("request_id", "prediction.score").collect()
        ) == [(1, {"1": 0.25}), (2, None)]
    assert 0 < sum(input_counts) < N_BASKETS / 10


def test_redelivered_request_deduplication_scan_is_bounded(spark, out_dir):
    predictions = PredictionLog(spark, out_dir)
    predictions.answer_new(
        per_basket(spark, "id as request_id"), lambda requests: requests
    )
    with counting_input(spark) as input_counts:
        predictions.answer_new(
            create_local_df(spark, [(0,), (N_BASKETS,)], "request_id bigint"),
            lambda requests: requests,
        )
    assert 0 < sum(input_counts) < N_BASKETS / 10
    assert predictions.read().count() == N_BASKETS + 1


def test_rating_update_scan_is_bounded_after_compaction(spark, out_dir, monkeypatch):
    table = RatingTable(spark, out_dir)
    table.start(create_all_lines_df(spark))
    with monkeypatch.context() as patch:
        patch.setattr(store, "MAX_LIVE_COMMITS", 1)
        table.apply(create_lines_df(spark, [line("b1", "o1", "tea")]))
    with counting_input(spark) as input_counts:
        table.apply(
            create_lines_df(spark, [line("b2", "o1", "tea", created=RESET_CLOCK)])
        )
    assert 0 < sum(input_counts) < N_BASKETS / 10
    assert collect_sorted_rows(
        table.read().filter("owner_key = 'o1'").select("product", "rating")
    ) == [("milk", 0.5), ("tea", 1.0)]


def test_offer_matching_scan_is_bounded_with_outlier_timestamps(spark, run, out_dir):
    table = UptakeTable(
        spark, out_dir, Recommender(run, for_stream=True), timedelta(hours=1)
    )
    table.absorb(create_requests_df(spark), create_all_lines_df(spark))
    requests = create_requests_df(
        spark,
        (1, "b5", 2, START),
        (2, "b6", 2, RESET_CLOCK),
        (3, "b7", 2, datetime(2030, 1, 1)),
    )
    with counting_input(spark) as input_counts:
        table.absorb(requests, create_lines_df(spark, []))
    assert 0 < sum(input_counts) < N_BASKETS / 10
    assert collect_sorted_rows(table.read().select("request_id", "product_name")) == [
        (1, "milk")
    ]


def test_incremental_training_scan_is_bounded(spark, run, out_dir):
    versions = ModelVersions(spark, out_dir)
    versions.start(run)
    with counting_input(spark) as input_counts:
        lines = create_lines_df(
            spark, [line("b1", "ann", "tea"), line("new", "ann", "tea")]
        )
        versions.publish(train_incrementally(versions, lines, passes=2), "first")
    assert 0 < sum(input_counts) < N_BASKETS / 10
    assert (
        versions.load(1).codes(BASKET).filter("basket_key = 'new'").first().basket_id
        == N_BASKETS
    )


def test_keyed_writer_does_not_shuffle_hash_columns(spark, out_dir, monkeypatch):
    written_dfs = []
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda writer, path: written_dfs.append(writer._df)
    )
    keyed.make_keyed_writer("basket_key")(per_basket(spark, "basket_key"), out_dir)
    _, pre_shuffle_plan = get_executed_plan(*written_dfs).split("Exchange")
    assert written_dfs[0].columns == ["basket_key", "_coarse", "_fine"]
    assert "_coarse" not in pre_shuffle_plan and "_fine" not in pre_shuffle_plan
