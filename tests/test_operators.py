"""Tests for the shared operators that jobs rely on for skew handling and exact results."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from pannier.functions.arrays import top_k_indices
from pannier.operators import cooccurrence
from pannier.operators.catalogue import Catalogue
from pannier.operators.joins import HotKeys, broadcast_if_small
from pannier.operators.numbering import number_rows
from pannier.operators.scoring import top_products
from pannier.operators.timeline import with_latest_event, with_next_event
from pannier.session import create_local_df
from pannier.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.helpers import assert_same_rows, configured, get_executed_plan

TIED_SCORES = st.sampled_from([-np.inf, -1.0, -0.0, 0.0, 2.0])
NO_AUTO_BROADCAST_OR_AQE = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


@given(
    arrays(
        float, st.sampled_from([(4, 30), (4, 1500), (4, 11_000)]), elements=TIED_SCORES
    ),
    arrays(int, 4, elements=st.integers(-1, 40)),
)
@settings(deadline=None)
def test_top_k_indices_match_stable_sort(scores, k_per_row):
    expected = [
        (row, column)
        for row in range(len(scores))
        for column in sorted(
            np.flatnonzero(scores[row] > -np.inf), key=(-scores[row]).item
        )[: max(k_per_row[row], 0)]
    ]
    assert list(zip(*top_k_indices(scores, k_per_row))) == expected


@given(
    st.lists(st.sets(st.sampled_from("abcdefgh"), min_size=1), min_size=1),
    st.integers(1, 100),
)
@settings(deadline=None)
def test_cooccurrence_counts_are_exact_for_any_matrix_size_limit(baskets, max_cells):
    counts = np.zeros((128, 128), int)
    for batch in cooccurrence.gram_entries(pa.array(map(sorted, baskets)), max_cells):
        for entry in batch.to_pylist():
            counts[ord(entry["product"]), ord(entry["other_product"])] += entry[
                "n_both"
            ]
    for left in "abcdefgh":
        for right in "abcdefgh":
            assert counts[ord(left), ord(right)] == sum(
                {left, right} <= basket for basket in baskets
            )


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000).select(
        (col("id") % 3 == 0).alias("side"), xxhash64("id").alias("value")
    )
    with configured(spark, NO_AUTO_BROADCAST_OR_AQE):
        numbered = number_rows(df, ["value"], "number", within="side")
        assert numbered.select(spark_partition_id()).distinct().count() == 8
    for _, group in numbered.toPandas().sort_values("value").groupby("side"):
        assert group.number.tolist() == list(range(len(group)))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_distributes_hot_key_and_matches_plain_join(spark, how):
    skewed_df = spark.range(0, 30_000, numPartitions=40).selectExpr(
        "case id % 3 when 0 then 7 when 1 then id end as key"
    )
    lookup_df = spark.range(15_000).selectExpr("id as key", "-id as value")
    with configured(spark, {**NO_AUTO_BROADCAST_OR_AQE, HOT_KEY_ROWS: 1000}):
        joined = HotKeys.of(skewed_df, "key").join(skewed_df, lookup_df, ["key"], how)
        assert_same_rows(joined, skewed_df.join(lookup_df, "key", how))
        assert (
            joined.groupBy("key", spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 4000
        )


def test_hot_keys_are_detected_from_aggregated_counts(spark):
    totals = spark.range(1000).selectExpr("id as key", "if(id = 7, 5000, 10) as n")
    with configured(spark, {HOT_KEY_ROWS: 1000}):
        assert list(HotKeys.of_totals({"key": totals}, "n").parts["key"]) == [
            *spark.sql("select xxhash64(7L)").first()
        ]


def test_table_is_broadcast_only_within_size_limit(spark):
    products = spark.range(100).selectExpr("repeat('x', 100) || id as product")
    for limit, should_broadcast in ((20_000, True), (10_000, False)):
        with configured(spark, {**NO_AUTO_BROADCAST_OR_AQE, BROADCAST_BYTES: limit}):
            assert (
                "BroadcastHashJoin"
                in get_executed_plan(
                    products.join(broadcast_if_small(products), "product")
                )
            ) == should_broadcast
            assert Catalogue.of(products).is_sharded != should_broadcast


def test_as_of_joins_match_across_empty_time_buckets(spark):
    def make_timestamp(hours: float) -> datetime:
        return datetime(1969, 12, 31) + timedelta(hours=hours)

    event_times = [make_timestamp(hours) for hours in (1, 1, 1.5, 24, 500)]
    events = create_local_df(
        spark, [("a", time) for time in event_times], "key string, event timestamp_ntz"
    )
    probe_rows = [
        (key, make_timestamp(hours))
        for key in ("a", "b", None)
        for hours in (0, 1, 1.25, 1.75, 23.99, 24, 499, 900)
    ]
    probes = create_local_df(spark, probe_rows, "key string, at timestamp_ntz")
    assert_same_rows(
        with_latest_event(probes, events, ["key"], "at", "event"),
        [
            (
                key,
                as_of,
                max(
                    (time for time in event_times if key == "a" and time <= as_of),
                    default=None,
                ),
            )
            for key, as_of in probe_rows
        ],
    )
    assert_same_rows(
        with_next_event(probes, events, ["key"], "at", "event"),
        [
            (
                key,
                as_of,
                min(
                    (time for time in event_times if key == "a" and time > as_of),
                    default=None,
                ),
            )
            for key, as_of in probe_rows
        ],
    )


@pytest.mark.parametrize("broadcast_bytes", [10**7, 10**5])
def test_top_products_are_exact_for_large_catalogue(spark, broadcast_bytes):
    rng = np.random.default_rng(0)
    basket_factors = rng.integers(-3, 4, (40, 3)) / 2
    product_factors = rng.integers(-3, 4, (3000, 3)) / 2
    baskets_df = create_local_df(
        spark, enumerate(basket_factors), "basket_id bigint, features array<double>"
    )
    product_rows = (
        (product_id, f"p{product_id}", features, 0.0)
        for product_id, features in enumerate(product_factors)
    )
    products_df = create_local_df(
        spark,
        product_rows,
        "product_id bigint, product string, features array<double>, bias double",
    )
    with configured(spark, {BROADCAST_BYTES: broadcast_bytes}):
        result = top_products(baskets_df, Catalogue.of(products_df), 5).select(
            "basket_id", "top.product_id"
        )
    assert_same_rows(
        result,
        enumerate(
            np.argsort(-basket_factors @ product_factors.T, kind="stable")[
                :, :5
            ].tolist()
        ),
    )
