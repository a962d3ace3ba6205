"""Tests for point-in-time ratings at historical cutoffs."""

from datetime import datetime

from pyspark.sql.functions import spark_partition_id

from pannier.operators.ratings import compute_ratings_as_of
from pannier.settings import SNAPSHOT_ROWS
from tests.helpers import assert_same_rows, configured, line, create_lines_df

MONTHS = [datetime(2024, month, 15) for month in range(1, 13)]


def test_partitions_are_sized_by_snapshot_output_rows(spark):
    lines_df = create_lines_df(
        spark, [line(f"b{i}", f"owner {i}", "milk") for i in range(2000)]
    )
    with configured(spark, {SNAPSHOT_ROWS: 1000}):
        sizes = [
            size
            for _, size in compute_ratings_as_of(lines_df, MONTHS)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(sizes) == 2000 * len(MONTHS) and max(sizes) < 2000


def test_ratings_use_lines_created_before_cutoff_and_ignore_null_timestamps(spark):
    first, second = MONTHS[:2]
    dated_rows = [
        ("b1", "tea", first),
        ("b2", "jam", None),
        ("b2", "milk", first),
        ("b3", "milk", second),
    ]
    lines = [
        line("b1", "ann", "milk"),
        *(
            line(key, "ann", product, created=created_at)
            for key, product, created_at in dated_rows
        ),
    ]
    assert_same_rows(
        compute_ratings_as_of(create_lines_df(spark, lines), [second, first]),
        [
            (first, "ann", "milk", 1, 1, 1.0),
            (second, "ann", "milk", 2, 2, 1.0),
            (second, "ann", "tea", 1, 2, 0.5),
        ],
    )
