"""Tests that profiling shuffles each line once, avoids skew, and counts edge cases exactly with or without hot keys."""

import pytest

from pannier.operators.profiling import profile_tables
from pannier.plans.quality import profile_lines
from pannier.plans.quality_sql import PROFILE_LINES
from pannier.settings import HOT_KEY_ROWS
from tests.helpers import (
    assert_matches_sql,
    configured,
    counting_input,
    line,
    create_lines_df,
    collect_sorted_rows,
)


def test_each_line_is_shuffled_once(spark, medium_dir):
    with counting_input(spark, shuffled=True) as counts:
        n_lines = sum(
            profile.n_rows for profile in profile_lines(spark, medium_dir).collect()
        )
    assert sum(counts) < 1.25 * n_lines


@pytest.mark.parametrize("basket", ["busy", None])
def test_hot_basket_duplicates_are_aggregated_before_shuffle(spark, basket):
    lines = create_lines_df(
        spark, [line(basket, "ann", "milk")] * 5000 + [line("b1", "bo", "tea")]
    )
    with configured(spark, {HOT_KEY_ROWS: 100}), counting_input(
        spark, shuffled=True
    ) as counts:
        assert profile_tables({"lines": lines}).first().n_repeats == 4999
    assert sum(counts) < 1000


@pytest.mark.parametrize("hot_key_rows", [1, 3, HOT_KEY_ROWS.default])
def test_null_key_lines_count_as_duplicates_but_not_in_basket_metrics(
    spark, hot_key_rows
):
    edge_case_lines = [
        *[(None,) * 6] * 3,
        *[line("single", "ann", "milk", True, None, None)] * 2,
        *(
            line("single", None, "milk", False),
            line("single", None, "tea"),
            line("single", "bo", None),
        ),
        *(
            line("shared", "ann", "milk", True),
            line("shared", "bo", "milk", False),
            line("shared", "bo", "", None),
        ),
        *(line(None, "cy", "tea", True), line(None, "bo", "tea", False)),
    ]
    with configured(spark, {HOT_KEY_ROWS: hot_key_rows}):
        profiles = collect_sorted_rows(
            profile_tables(
                {
                    "odd": create_lines_df(spark, edge_case_lines),
                    "empty": create_lines_df(spark, []),
                }
            )
        )
    assert profiles == [("empty", *[0] * 10), ("odd", 13, 3, 8, 4, 5, 0, 1, 1, 1, 3)]


def test_hot_baskets_do_not_change_the_profile(spark, awkward_dir):
    with configured(spark, {HOT_KEY_ROWS: 10}):
        assert_matches_sql(
            profile_lines(spark, awkward_dir), awkward_dir, PROFILE_LINES
        )
