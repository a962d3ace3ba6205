"""Tests for the random sampling jobs: invariants, uniformity and reproducibility."""

import logging
from collections import Counter

import numpy as np
import pytest

from pannier.plans import datasets
from pannier.plans.dictionaries_sql import PREPROCESS_LINES
from pannier.plans.quality import profile_lines
from pannier.plans.ratings_sql import RATED_TRIPLETS
from pannier.plans.shared_sql import kept, rated
from pannier.sinks.registry import load_dictionaries
from pannier.sinks.store import load_table
from tests.awkward import generate_edge_case_tables
from tests.brute_force import load_baskets, is_within_binomial_tolerance
from tests.helpers import (
    TIGHT_LIMITS,
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    configured,
    counting_input,
    query,
    collect_sorted_rows,
)


def assert_one_uniform_sample_per_basket(
    data_dir, split_df, basket_col: str, order_by: str
):
    positions_sql = f"""
        SELECT count(*) OVER (PARTITION BY {basket_col}) AS size,
               row_number() OVER (PARTITION BY {basket_col} ORDER BY {order_by}) AS place
        FROM split QUALIFY is_test"""
    assert query(
        data_dir,
        f"SELECT DISTINCT count_if(is_test) FROM split GROUP BY {basket_col}",
        split=split_df,
    ) == [(1,)]
    sample_counts = Counter(query(data_dir, positions_sql, split=split_df))
    for size, n_baskets in Counter(
        size for size, _ in sample_counts.elements()
    ).items():
        assert all(
            is_within_binomial_tolerance(
                sample_counts[size, position], n_baskets, 1 / size
            )
            for position in range(1, size + 1)
        )


def test_random_split_keeps_all_deduplicated_lines_and_samples_uniformly(
    spark, medium_dir, out_dir
):
    split_df = datasets.leave_one_out_split(spark, medium_dir, out_dir=out_dir)
    assert_matches_sql(
        split_df.drop("is_test"), medium_dir, f"FROM {kept('basket_lines')}"
    )
    assert_one_uniform_sample_per_basket(medium_dir, split_df, "basket_key", "product")
    assert_one_uniform_sample_per_basket(
        medium_dir, split_df, "basket_key", "created_at NULLS LAST, product"
    )
    assert_same_rows(load_table(spark, out_dir, "random_split"), split_df)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_training_set_ratings_use_only_train_split(
    spark, tables, request, out_dir, caplog
):
    data_dir = request.getfixturevalue(tables)
    with caplog.at_level(logging.INFO, "pannier"):
        triplets = datasets.build_training_set(spark, data_dir, out_dir=out_dir)
    decoded = triplets
    for kind, codes in load_dictionaries(spark, out_dir, "latest").items():
        decoded = decoded.join(codes.select(kind.value, kind.code), kind.code, "left")

    columns = "basket_key, owner_key, product, basket_id, user_id, product_id"
    encoded_sql = f"SELECT {columns} FROM {kept(f'({PREPROCESS_LINES})')}"
    assert_matches_sql(decoded.select(*columns.split(", ")), data_dir, encoded_sql)
    lines_sql = "(SELECT basket_key, owner_key, product, is_test FROM split)"
    expected_sql = f"SELECT basket_key, product, rating FROM {rated(lines_sql, f'(FROM {lines_sql} WHERE NOT is_test)')}"
    assert_same_rows(
        decoded.select("basket_key", "product", "rating"),
        query(data_dir, expected_sql, split=decoded),
    )
    assert_one_uniform_sample_per_basket(data_dir, triplets, "basket_id", "product_id")

    n_ignored = len(
        query(
            data_dir,
            "FROM basket_lines WHERE basket_key || owner_key || product IS NULL",
        )
    )
    assert f"Ignoring {n_ignored} lines" in caplog.text
    assert f"Wrote {len(load_baskets(data_dir))} rows with is_test=True" in caplog.text


def test_logs_first_two_triplets_of_each_split(spark, small_dir, caplog):
    with caplog.at_level(logging.INFO, "pannier"):
        first_rows = (
            datasets.shuffle_triplets(spark, small_dir).where("position < 2").collect()
        )
    logged = [
        message for message in caplog.messages if message.startswith("Leading triplet")
    ]
    assert len(first_rows) == 4 and sorted(logged) == sorted(
        f"Leading triplet: {row.asDict()}" for row in first_rows
    )


@pytest.mark.parametrize(
    ("job", "tables", "n_scans"),
    [
        (datasets.build_training_set, ["basket_lines"], 2),
        (profile_lines, ["basket_lines", "test_lines", "line_feed"], 1),
    ],
)
def test_jobs_avoid_redundant_input_scans(spark, medium_dir, job, tables, n_scans):
    n_lines = sum(
        query(medium_dir, f"SELECT count(*) FROM {table}")[0][0] for table in tables
    )
    with counting_input(spark) as counts:
        job(spark, medium_dir).count()
    assert sum(count for count in counts if count >= n_lines) == n_scans * n_lines


def test_hot_keys_do_not_change_the_training_set(spark, awkward_dir):
    expected = collect_sorted_rows(datasets.build_training_set(spark, awkward_dir))
    with configured(spark, TIGHT_LIMITS):
        assert (
            collect_sorted_rows(datasets.build_training_set(spark, awkward_dir))
            == expected
        )


def test_shuffle_assigns_consecutive_positions_in_random_order_per_split(
    spark, medium_dir
):
    shuffled = datasets.shuffle_triplets(spark, medium_dir)
    unshuffled_sql = (
        f"SELECT is_test, basket_key, product, rating FROM ({RATED_TRIPLETS})"
    )
    assert_matches_sql(shuffled.drop("position"), medium_dir, unshuffled_sql)
    for _, split_pdf in shuffled.toPandas().sort_values("position").groupby("is_test"):
        assert split_pdf.position.tolist() == list(range(len(split_pdf)))
        for column in ("basket_key", "product", "rating"):
            assert abs(
                split_pdf.position.corr(split_pdf[column].rank())
            ) <= 6 / np.sqrt(len(split_pdf))
        basket_sizes = split_pdf.basket_key.value_counts()
        expected_adjacent = (basket_sizes * (basket_sizes - 1)).sum() / len(split_pdf)
        assert (
            split_pdf.basket_key == split_pdf.basket_key.shift()
        ).sum() <= expected_adjacent + 6 * np.sqrt(expected_adjacent) + 5


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_negative_samples_are_uniform_independent_and_skipped_if_in_basket(
    spark, tables, request
):
    data_dir = request.getfixturevalue(tables)
    samples = datasets.sample_negatives(spark, data_dir).collect()
    baskets = load_baskets(data_dir)
    products = set().union(*baskets.values())

    expected = [
        (basket, product, epoch)
        for basket, positives in baskets.items()
        for product in positives
        for epoch in (0, 1)
    ]
    assert sorted(sample[:3] for sample in samples) == sorted(expected)
    assert all(
        sample.skipped == (sample.negative in baskets[sample.basket_key])
        for sample in samples
    )
    counts = Counter(sample.negative for sample in samples)
    assert set(counts) == products
    assert all(
        is_within_binomial_tolerance(count, len(samples), 1 / len(products))
        for count in counts.values()
    )
    n_collisions = len(samples) - len(
        {(sample.basket_key, sample.product, sample.negative) for sample in samples}
    )
    assert is_within_binomial_tolerance(
        n_collisions, len(samples) // 2, 1 / len(products)
    )


@pytest.mark.parametrize(
    "job",
    [
        datasets.leave_one_out_split,
        datasets.build_training_set,
        datasets.shuffle_triplets,
        datasets.sample_negatives,
    ],
)
def test_sampling_depends_on_seed_but_not_on_row_order_or_duplicates(
    spark, awkward_dir, tmp_path, job
):
    for table in ("basket_lines", "test_lines"):
        rows = generate_edge_case_tables()[table]
        add_rows(tmp_path, table, reversed(rows))
        add_rows(tmp_path, table, rows[::3])
    baseline = collect_sorted_rows(job(spark, awkward_dir))
    assert collect_sorted_rows(job(spark, str(tmp_path))) == baseline
    assert collect_sorted_rows(job(spark, awkward_dir, seed=7)) != baseline
