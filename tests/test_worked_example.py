"""Tests against hand-computed results for a small set of basket lines and a rank-2 model."""

from datetime import datetime, timedelta

import pytest

from pannier.models.recommender import Recommender
from pannier.models.run import Factors, Run
from pannier.operators.encoding import BASKET, PRODUCT, build_dictionaries
from pannier.operators.lines import keep_preferred
from pannier.operators.metrics import Holdout, mean_metrics
from pannier.operators.ratings import RatedSplit
from pannier.operators.requests import UnknownBasketError
from pannier.plans.history import flatten_prediction_log
from pannier.session import create_local_df
from pannier.streaming.answers import stream_model_rollover
from pannier.streaming.traffic import stream_request_sessions
from pannier.streaming.uptake import stream_uptake
from tests.helpers import (
    add_rows,
    assert_same_rows,
    line,
    create_lines_df,
    collect_sorted_rows,
)

LATER = datetime(2024, 2, 1)
TRAIN = [
    line("b1", "u1", "milk"),
    line("b1", "u1", "apple", False),
    line("b2", "u1", "cheese", False, updated=LATER),
    line("b2", "u1", "cheese", True),
    line("b2", "u1", "dish cloth"),
    line("b3", "u1", "milk", None, updated=LATER),
    line("b3", "u1", "milk", False),
    line("b10", "u3", "Oats", False),
]
HELD_OUT = {
    "b1": "cheese",
    "b10": "apple",
    "b2": "milk",
    "b3": "cheese",
    "b4": "éclair",
    "b5": "Oats",
}
TEST = [
    line(basket, {"b10": "u3", "b4": "u2"}.get(basket, "u1"), product)
    for basket, product in HELD_OUT.items()
]

BASKET_FACTORS = [("b1", [1, 0]), ("b10", [0, 1]), ("b2", [0.5, 0]), ("b3", [-1, 0.5])]
PRODUCT_FACTORS = [
    ("Oats", [0, 1], 0),
    ("apple", [0.5, 0.5], 0),
    ("cheese", [1, 0], 0.5),
    ("dish cloth", [-1, 0], -0.25),
    ("milk", [0.5, -0.5], 0.25),
]


@pytest.fixture(scope="module")
def split(spark) -> RatedSplit:
    return RatedSplit.given(create_lines_df(spark, TRAIN), create_lines_df(spark, TEST))


@pytest.fixture(scope="module")
def run(spark) -> Run:
    factors = Factors(
        create_local_df(
            spark, BASKET_FACTORS, "basket_key string, features array<double>"
        ),
        create_local_df(
            spark,
            PRODUCT_FACTORS,
            "product string, features array<double>, bias double",
        ),
    )
    return Run.of_factors(
        "example", build_dictionaries(create_lines_df(spark, TRAIN + TEST)), factors
    )


def test_deduplication_prioritizes_flag_over_update_time(spark):
    deduplicated_df = keep_preferred(create_lines_df(spark, TRAIN))
    assert_same_rows(deduplicated_df, [row for row in TRAIN if row[-1] != LATER])


def test_codes_are_assigned_in_unicode_code_point_order(run):
    assert [
        key
        for key, _ in sorted(run.codes(BASKET).collect(), key=lambda row: row.basket_id)
    ] == list(HELD_OUT)
    names = ["Oats", "apple", "cheese", "dish cloth", "milk", "éclair"]
    assert dict(run.codes(PRODUCT).collect()) == {
        name: code for code, name in enumerate(names)
    }


def test_held_out_lines_are_rated_with_fallbacks(split):
    assert collect_sorted_rows(
        split.rated_test().select("basket_key", "basis", "rating")
    ) == [
        ("b1", "seen", 1 / 3),
        ("b10", "new_product", 1.0),
        ("b2", "seen", 2 / 3),
        ("b3", "seen", 1 / 3),
        ("b4", "new_owner", 1.0),
        ("b5", "new_product", 1 / 3),
    ]


def test_all_eight_metrics_match_expected_values(split, run):
    metrics = mean_metrics(
        Holdout.of(split).measure(run.trained_baskets(), run.catalogue)
    )
    precisions = {
        "precision_1": 1 / 6,
        "precision_3": 2 / 9,
        "precision_5": 1 / 6,
        "precision_10": 0.1,
    }
    assert metrics == pytest.approx(
        {
            "rmse": 1 / 3,
            **precisions,
            "recall_10": 1.0,
            "ndcg_10": 0.591457,
            "auc": 0.525,
        }
    )


@pytest.mark.parametrize(
    ("basket", "top_n", "products"),
    [
        ("b1", 3, ["cheese", "milk", "apple"]),
        ("b10", 3, ["Oats", "apple", "cheese"]),
        ("b3", 3, ["dish cloth", "Oats", "apple"]),
        ("b4", 99, ["cheese", "milk", "Oats", "apple", "dish cloth"]),
        ("b1", 0, []),
    ],
)
def test_recommends_top_n_products_for_a_single_basket(run, basket, top_n, products):
    assert [
        row.product_name
        for row in Recommender(run).recommend(basket, top_n).sort("rank").collect()
    ] == products


def test_unknown_basket_raises_error(run):
    with pytest.raises(UnknownBasketError, match="'B1'"):
        Recommender(run).recommend("B1")


def test_prediction_log_parses_both_response_formats_and_skips_malformed_json(
    spark, tmp_path
):
    # Synthetic responses; the last three are intentionally malformed.
    responses = {
        "by id": '{"product_name": {"41": "milk", "7": "tea"}, "score": {"41": 1.5, "7": 2}}',
        "by row": '{"product_id": {"0": 41.0}, "product_name": {"0": "milk"}, "score": {"0": 0.5}}',
        "repeated key": '{"product_name": {"1": "tea", "1": "milk"}, "note": 1, "note": 2}',
        "closes early": '{"product_name": {"1": "tea"}},0] junk',
        "two values": '{"product_name": {"1": "tea"}},"x"',
        "cut off": '{"product_name": {"1": "tea"}',
    }
    add_rows(
        tmp_path,
        "prediction_log",
        [(key, LATER, "b1", 5, response) for key, response in responses.items()],
    )
    assert collect_sorted_rows(
        flatten_prediction_log(spark, str(tmp_path)).drop("logged_at", "basket_key")
    ) == [
        ("by id", 1, 7, "tea", 2.0),
        ("by id", 2, 41, "milk", 1.5),
        ("by row", 1, 41, "milk", 0.5),
        ("repeated key", 1, 1, "milk", None),
    ]


def at(minutes: int, microseconds: int = 0) -> datetime:
    return LATER + timedelta(minutes=minutes, microseconds=microseconds)


def add_run(data_dir, run_id: str, products: list[str], ended_at: datetime) -> None:
    """Write a run that contains basket b1 and recommends the given products to it in order."""
    add_rows(data_dir, "basket_codes", [(run_id, "b1", 0)])
    add_rows(data_dir, "basket_factors", [])
    add_rows(
        data_dir,
        "product_codes",
        [(run_id, product, code) for code, product in enumerate(products)],
    )
    add_rows(
        data_dir,
        "product_factors",
        [(run_id, code, [0.0], -code) for code in range(len(products))],
    )
    add_rows(
        data_dir, "trial_results", [(run_id, "", "", 0, ended_at, ended_at, {}, {})]
    )


def test_gap_of_exactly_thirty_minutes_does_not_end_a_session(spark, tmp_path):
    add_rows(
        tmp_path,
        "predict_requests",
        [(1, "b1", 2, at(0)), (2, "b1", None, at(30)), (3, "b1", 1, at(60, 1))],
    )
    sessions_df = stream_request_sessions(spark, str(tmp_path))
    assert collect_sorted_rows(sessions_df) == [
        ("b1", at(0), at(30), 2, 5),
        ("b1", at(60, 1), at(60, 1), 1, 1),
    ]


def test_model_rollover_occurs_exactly_at_run_end_time(spark, tmp_path):
    add_run(tmp_path, "old", ["tea"], at(0))
    add_run(tmp_path, "new", ["milk"], at(10))
    request_times = [at(0, -1), at(0), at(10, -1), at(10)]
    add_rows(
        tmp_path,
        "predict_requests",
        [(request_id, "b1", 1, time) for request_id, time in enumerate(request_times)],
    )
    responses_df = stream_model_rollover(spark, str(tmp_path)).select(
        "request_id", "run_id", "product_name"
    )
    assert collect_sorted_rows(responses_df) == [
        (0, None, None),
        (1, "old", "tea"),
        (2, "old", "tea"),
        (3, "new", "milk"),
    ]


def test_uptake_only_counts_lines_added_within_one_hour_after_the_request(
    spark, tmp_path
):
    creation_times = {
        "at once": at(20),
        "just after": at(20, 1),
        "on the hour": at(80),
        "too late": at(80, 1),
    }
    add_run(tmp_path, "run", list(creation_times), at(0))
    add_rows(tmp_path, "predict_requests", [(1, "b1", None, at(20))])
    add_rows(
        tmp_path,
        "line_feed",
        [
            (*line("b1", "ann", name, created=time), at(99))
            for name, time in creation_times.items()
        ],
    )
    uptake_df = stream_uptake(spark, str(tmp_path), run_id="run")
    assert collect_sorted_rows(uptake_df) == [
        (1, 2, "b1", "just after", at(20, 1)),
        (1, 3, "b1", "on the hour", at(80)),
    ]
