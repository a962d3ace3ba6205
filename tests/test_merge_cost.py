"""Tests that merging reports every change without rescanning the feed per day or scanning the initial table twice."""

from datetime import datetime, timedelta

import pytest

from pannier.plans.ingestion import merge_line_feed
from pannier.plans.ingestion_sql import MERGE_LINE_FEED
from pannier.sinks import store
from pannier.sinks.store import Store
from tests.helpers import (
    add_rows,
    assert_matches_sql,
    counting_input,
    line,
    get_executed_plan,
)

DAYS = [datetime(2024, 7, 1) + timedelta(days=day) for day in range(8)]
N_START, N_FEED = 1000, 400


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    add_rows(
        tmp_path, "basket_lines", [line(f"b{n}", "ann", "milk") for n in range(N_START)]
    )
    add_rows(
        tmp_path,
        "line_feed",
        [(*line(f"b{n}", "ann", "tea"), DAYS[n % len(DAYS)]) for n in range(N_FEED)],
    )
    return str(tmp_path)


def test_merge_commits_once_per_day_and_reads_only_that_days_lines(
    spark, data_dir, out_dir
):
    with counting_input(spark) as counts:
        merge_line_feed(spark, data_dir, out_dir=out_dir)
    assert sum(counts) <= N_START + 3 * N_FEED
    assert len(Store(spark, f"{out_dir}/lines").live_commits()) == 1 + len(DAYS)


def test_merge_result_scans_stored_lines_once(spark, data_dir):
    merged = merge_line_feed(spark, data_dir)
    assert (
        get_executed_plan(merged).count("Exchange"),
        get_executed_plan(merged).count("Sort "),
    ) == (1, 1)
    with counting_input(spark) as counts:
        merged.collect()
    assert sum(counts) == N_START + N_FEED


def test_late_arriving_line_reprocesses_only_its_day(spark, data_dir, out_dir):
    merge_line_feed(spark, data_dir, out_dir=out_dir)
    add_rows(data_dir, "line_feed", [(*line("late", "bo", "tea"), DAYS[2])])
    with counting_input(spark) as counts:
        merged = merge_line_feed(spark, data_dir, out_dir=out_dir)
    assert sum(counts) <= 2 * (N_FEED + 1)
    assert_matches_sql(merged, data_dir, MERGE_LINE_FEED)


@pytest.mark.parametrize("max_live_commits", [2, store.MAX_LIVE_COMMITS])
def test_merge_handles_edge_case_lines_and_dates_with_and_without_compaction(
    spark, tmp_path, monkeypatch, max_live_commits
):
    monkeypatch.setattr(store, "MAX_LIVE_COMMITS", max_live_commits)
    blank_line = line("resent", "ann", "", None, None, None)
    null_line = (None,) * 6
    initial_lines = [
        blank_line,
        blank_line,
        null_line,
        line("tied", "bo", "milk"),
        line("worse", "bo", "milk"),
        line("new", None, "milk"),
    ]
    feed_lines = [
        *[(*blank_line, datetime(1500, 3, 1))] * 2,
        (*line("tied", "ann", "milk"), datetime(1582, 10, 10)),
        (*line("worse", "bo", "milk", False, updated=DAYS[0]), DAYS[0]),
        (*line("new", "ann", "milk", None), DAYS[1] - timedelta(microseconds=1)),
        (*null_line, DAYS[1]),
    ]
    add_rows(tmp_path, "basket_lines", initial_lines)
    add_rows(tmp_path, "line_feed", feed_lines)
    merged = merge_line_feed(spark, str(tmp_path))
    changes = sorted(merged.select("basket_key", "change").collect())
    assert changes == [
        ("new", "inserted"),
        ("resent", "unchanged"),
        ("tied", "updated"),
        ("worse", "unchanged"),
    ]
    assert_matches_sql(merged, tmp_path, MERGE_LINE_FEED)
