"""Uptake cost tests: lines outside every request window are only stored, but still match late-arriving requests."""

from datetime import datetime, timedelta

import pytest

from pannier.session import checkpoint, create_local_df
from pannier.settings import SERVED_RUN
from pannier.sinks.keyed import make_keyed_writer
from pannier.sinks.store import Store
from pannier.streaming.results_sql import STREAM_UPTAKE
from pannier.streaming.uptake import stream_uptake
from tests.helpers import (
    add_rows,
    assert_matches_sql,
    configured,
    counting_input,
    line,
    get_executed_plan,
    collect_sorted_rows,
)

NOON = datetime(2024, 7, 1, 12)


def at(minutes: int) -> datetime:
    return NOON + timedelta(minutes=minutes)


def added(basket, product, created_at, owner="ann") -> tuple:
    return *line(basket, owner, product, created=created_at), NOON


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    """Write a run that ranks milk above tea for basket b1, along with empty request and line tables."""
    add_rows(tmp_path, "basket_codes", [(SERVED_RUN, "b1", 0)])
    add_rows(
        tmp_path, "product_codes", [(SERVED_RUN, "milk", 0), (SERVED_RUN, "tea", 1)]
    )
    add_rows(
        tmp_path,
        "product_factors",
        [(SERVED_RUN, 0, [0.0], 1.0), (SERVED_RUN, 1, [0.0], 0.5)],
    )
    for table in ("basket_factors", "predict_requests", "line_feed"):
        add_rows(tmp_path, table, [])
    return str(tmp_path)


def test_lines_outside_request_windows_are_shuffled_only_for_a_single_write(
    spark, data_dir, out_dir
):
    lines = [added("b1", "milk", at(10 + 180 * step)) for step in range(2000)]
    add_rows(data_dir, "line_feed", lines)
    add_rows(data_dir, "predict_requests", [(1, "b1", None, at(0))])
    with counting_input(spark, shuffled=True) as counts:
        assert collect_sorted_rows(stream_uptake(spark, data_dir, out_dir=out_dir)) == [
            (1, 1, "b1", "milk", at(10))
        ]
    assert sum(counts) < 2.1 * len(lines)
    assert Store(spark, f"{out_dir}/uptake").read("lines").count() == len(lines)


def test_requests_and_recommendations_join_lines_without_a_hash_table(
    spark, data_dir, monkeypatch
):
    add_rows(
        data_dir,
        "line_feed",
        [added("b1", "milk", at(minutes)) for minutes in (10, 11)],
    )
    add_rows(data_dir, "predict_requests", [(1, "b1", None, at(0))])
    plans = []

    def record_plan_and_checkpoint(df):
        plans.append(get_executed_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(
        "pannier.streaming.uptake.checkpoint", record_plan_and_checkpoint
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert collect_sorted_rows(stream_uptake(spark, data_dir)) == [
            (1, 1, "b1", "milk", at(10))
        ]
    *_, requests_plan, recommendations_plan = plans
    assert (
        "Broadcast" not in requests_plan
        and "HashAggregate" not in requests_plan + recommendations_plan
    )


@pytest.mark.parametrize(
    "order", [("predict_requests", "line_feed"), ("line_feed", "predict_requests")]
)
def test_edge_case_rows_match_across_time_slots_in_either_arrival_order(
    spark, data_dir, out_dir, order
):
    rows_by_table = {
        "predict_requests": [
            *[(1, "b1", None, at(50))] * 2,
            (2, None, 2, at(50)),
            (3, "b1", 2, at(110)),
        ],
        "line_feed": [
            *[
                added("b1", "milk", at(55)),
                added("b1", "milk", at(65)),
                added("b1", "tea", at(110)),
            ]
            * 2,
            *(
                added(None, "tea", at(51)),
                added("b1", None, at(51)),
                added("b1", "tea", at(51), owner=None),
            ),
            *(added("b1", "tea", None), added("b1", "milk", at(171))),
        ],
    }
    for table in order:
        add_rows(data_dir, table, rows_by_table[table])
        uptake_df = stream_uptake(spark, data_dir, out_dir=out_dir)
    assert collect_sorted_rows(uptake_df) == [
        (1, 1, "b1", "milk", at(55)),
        (1, 2, "b1", "tea", at(110)),
    ]
    assert_matches_sql(uptake_df, data_dir, STREAM_UPTAKE)


def test_resumes_from_state_with_lines_duplicated_in_previous_time_slot(
    spark, data_dir, out_dir
):
    slot = (at(70) - datetime.min) // timedelta(hours=1)
    lines_schema = (
        "basket_key string, product string, created_at timestamp_ntz, slot bigint"
    )
    stored_lines_df = create_local_df(
        spark,
        [("b1", "tea", at(70), slot - 1), ("b1", "tea", at(70), slot)],
        lines_schema,
    )
    requests_schema = "request_id bigint, basket_key string, top_n int, requested_at timestamp_ntz, slot bigint"
    tables = {
        "lines": stored_lines_df,
        "requests": create_local_df(spark, [], requests_schema),
    }
    Store(
        spark,
        f"{out_dir}/uptake",
        writers=dict.fromkeys(tables, make_keyed_writer("basket_key", "slot")),
    ).append(tables)

    add_rows(
        data_dir,
        "predict_requests",
        [(minutes, "b1", None, at(minutes)) for minutes in (-5, 5, 10, 65, 70)],
    )
    uptake_df = stream_uptake(spark, data_dir, out_dir=out_dir)
    assert collect_sorted_rows(uptake_df) == [
        (10, 2, "b1", "tea", at(70)),
        (65, 2, "b1", "tea", at(70)),
    ]
