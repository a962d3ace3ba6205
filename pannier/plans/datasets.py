"""Jobs that build training and test sets from basket lines."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from pannier.operators.encoding import (
    BASKET,
    OWNER,
    PRODUCT,
    build_dictionaries,
    encode,
)
from pannier.operators.joins import HotKeys
from pannier.operators.lines import has_keys, deduplicate_by_basket, filter_valid_lines
from pannier.operators.ratings import RatedSplit
from pannier.operators.splits import (
    split_leave_last_out,
    split_leave_one_out,
    compute_split_stats,
    union_train_test,
    exclude_holdout_pairs,
)
from pannier.operators.triplets import (
    sample_negative_products,
    build_sparse_rows,
    shuffle,
)
from pannier.session import resolve_output_dir, run_concurrently
from pannier.settings import SEED
from pannier.sinks.registry import save_dictionaries
from pannier.sinks.store import save_table
from pannier.sources.tables import read_train_test, read_table

log = logging.getLogger(__name__)


def leave_one_out_split(
    spark: SparkSession, data_dir: str, *, seed: int = SEED, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the lines and hold out one random product per basket as the test set.

    The output table is partitioned by `is_test`. The split is deterministic for a given seed.
    """
    split = split_leave_one_out(
        deduplicate_by_basket(read_table(spark, data_dir, "basket_lines")), seed
    )
    return _save_split(
        split, resolve_output_dir(spark, out_dir), "random_split", "is_test"
    )


def leave_last_out_split(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Split each basket by time: the latest line for testing, the second latest for validation, the rest for training.

    The validation set allows tuning without using the test set. The output table is partitioned by `side`.
    """
    split = split_leave_last_out(
        deduplicate_by_basket(read_table(spark, data_dir, "basket_lines"))
    )
    output = split.select("basket_key", "product", "owner_key", "created_at", "side")
    return _save_split(output, resolve_output_dir(spark, out_dir), "time_split", "side")


def remove_holdout(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the input lines without the held-out (basket, product) pairs, to prevent leakage into training."""
    lines, holdout = read_train_test(spark, data_dir)
    training_lines = save_table(
        exclude_holdout_pairs(lines, holdout),
        resolve_output_dir(spark, out_dir),
        "training_lines",
    )
    log.info("Removed %d held-out lines", lines.count() - training_lines.count())
    return training_lines


def split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and density of the training set, the test set and their union."""
    return compute_split_stats(union_train_test(*read_train_test(spark, data_dir)))


def build_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = SEED,
    run_id: str = "latest",
    out_dir: str | None = None
) -> DataFrame:
    """Convert raw lines into encoded, rated triplets, holding out one random product per basket.

    Ratings are computed from the training set only. The dictionaries are saved under `run_id`, and the
    output table is partitioned by `is_test`.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    lines = read_table(spark, data_dir, "basket_lines")
    # Count invalid lines during the dictionary scan, and reuse the dictionaries' line counts to detect hot keys.
    observation = Observation()
    dictionaries = build_dictionaries(
        filter_valid_lines(lines.observe(observation, count_if(~has_keys()).alias("n")))
    )
    hot_keys = HotKeys.of_totals(
        {kind.value: dictionaries[kind] for kind in (BASKET, OWNER)}, "n_lines"
    )
    saved_dictionaries, split = run_concurrently(
        spark,
        lambda: save_dictionaries(dictionaries, out_dir, run_id),
        lambda: RatedSplit.drawn(lines, seed, hot_keys),
    )
    # Spark optimises away a scan that returns no rows, along with its observation.
    n_ignored = (
        lines.count() if saved_dictionaries[PRODUCT].isEmpty() else observation.get["n"]
    )
    log.info("Ignoring %d lines without a basket, owner or product", n_ignored)
    encoded = encode(split.rated(), saved_dictionaries, split.hot)
    triplets = encoded.select("basket_id", "product_id", "user_id", "is_test", "rating")
    return _save_split(triplets, out_dir, "triplets", "is_test")


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse basket-by-product rating matrices for the training and test sets, using shared dictionaries."""
    train, test = read_train_test(spark, data_dir)
    dictionaries, split = run_concurrently(
        spark,
        lambda: build_dictionaries(
            filter_valid_lines(train.unionByName(test)), [BASKET, PRODUCT]
        ),
        lambda: RatedSplit.given(train, test),
    )
    return build_sparse_rows(split.rated(), dictionaries, split.hot)


def shuffle_triplets(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Number the training and test triplets separately in a seeded random order, and log the first two of each."""
    rated = RatedSplit.given(*read_train_test(spark, data_dir)).rated()
    shuffled = shuffle(rated.select("is_test", "basket_key", "product", "rating"), seed)
    for triplet in shuffled.filter(col("position") < 2).collect():
        log.info("Leading triplet: %s", triplet.asDict())
    return shuffled


def sample_negatives(
    spark: SparkSession, data_dir: str, *, epochs: int = 2, seed: int = SEED
) -> DataFrame:
    """Build pairwise ranking examples by uniformly sampling one negative per (basket, product) pair and epoch."""
    return sample_negative_products(
        filter_valid_lines(read_table(spark, data_dir, "basket_lines")), epochs, seed
    )


def _save_split(
    split: DataFrame, out_dir: str, table_name: str, partition_col: str
) -> DataFrame:
    saved = save_table(split, out_dir, table_name, partition_by=partition_col)
    for value, n_rows in sorted(saved.groupBy(partition_col).count().collect()):
        log.info("Wrote %d rows with %s=%s", n_rows, partition_col, value)
    return saved
