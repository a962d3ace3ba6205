"""Implicit ratings: the fraction of an owner's baskets that contain a product.

Unless noted otherwise, input lines must already be deduplicated, as returned by `keep_preferred`.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    when,
    xxhash64,
)

from pannier.functions.times import timestamp_literal
from pannier.operators.joins import HotKeys, union_all
from pannier.operators.lines import KEYS, deduplicate_by_basket
from pannier.operators.splits import split_leave_one_out, union_train_test
from pannier.session import checkpoint
from pannier.settings import SEED, SNAPSHOT_ROWS

RATING_KEY = ["owner_key", "product"]
RATING_COLUMNS = [*RATING_KEY, "n_product", "n_baskets", "rating"]


def owner_product_counts(lines: DataFrame) -> DataFrame:
    """Count the baskets for each owner and product as `n_product`."""
    return lines.groupBy(*RATING_KEY).agg(count("*").alias("n_product"))


def owner_basket_counts(lines: DataFrame) -> DataFrame:
    """Count the distinct baskets for each owner as `n_baskets`."""
    return lines.groupBy("owner_key").agg(
        count_distinct("basket_key").alias("n_baskets")
    )


def compute_ratings(lines: DataFrame) -> DataFrame:
    """Compute one rating per owner and product. Both counts are aggregated before the join to avoid owner skew."""
    return _with_rating(
        owner_product_counts(lines).join(owner_basket_counts(lines), "owner_key")
    )


@dataclass(frozen=True)
class RatedSplit:
    """Deduplicated train and test `lines`, with `ratings` for both computed from the training set only.

    A product that is new to its owner counts as bought once, and a new owner as having one basket;
    `basis` records which case applied.
    """

    lines: DataFrame
    ratings: DataFrame
    hot: HotKeys

    @classmethod
    def given(
        cls, train_lines: DataFrame, test_lines: DataFrame | None = None
    ) -> "RatedSplit":
        """Build a split from raw training lines and optional test lines, cleaning each set separately."""
        test_lines = train_lines.limit(0) if test_lines is None else test_lines
        hot_keys = HotKeys.of(
            train_lines.unionByName(test_lines), "basket_key", "owner_key"
        )
        subsets = (
            _flag_first_lines(deduplicate_by_basket(df, hot_keys))
            for df in (train_lines, test_lines)
        )
        return cls._of(union_train_test(*subsets), hot_keys)

    @classmethod
    def drawn(
        cls, lines: DataFrame, seed: int = SEED, hot_keys: HotKeys | None = None
    ) -> "RatedSplit":
        """Build a leave-one-out split from raw lines, holding out one product per basket."""
        hot_keys = hot_keys or HotKeys.of(lines, "basket_key", "owner_key")
        return cls._of(
            _flag_first_lines(
                split_leave_one_out(deduplicate_by_basket(lines, hot_keys), seed),
                "is_test",
            ),
            hot_keys,
        )

    @classmethod
    def _of(cls, split: DataFrame, hot_keys: HotKeys) -> "RatedSplit":
        split = checkpoint(split)
        return cls(
            split.drop("is_first"), checkpoint(_compute_split_ratings(split)), hot_keys
        )

    @property
    def train(self) -> DataFrame:
        return self.lines.filter("not is_test").drop("is_test")

    def rated(self) -> DataFrame:
        """Return the train and test lines with `is_test`, both counts, `rating` and `basis`."""
        return self._rate(self.lines, self.ratings)

    def rated_train(self) -> DataFrame:
        return self._rate(self.train, self.ratings)

    def rated_test(self) -> DataFrame:
        return self._rate(
            self.lines.filter("is_test").drop("is_test"),
            self.ratings.filter("is_held_out"),
        )

    def rating_range(self) -> tuple[float | None, float | None]:
        """Return the minimum and maximum training rating, or `(None, None)` if there are no training lines."""
        return tuple(
            self.ratings.filter("basis = 'seen'")
            .agg(F.min("rating"), F.max("rating"))
            .first()
        )

    def _rate(self, lines: DataFrame, ratings: DataFrame) -> DataFrame:
        return self.hot.join(lines, ratings.drop("is_held_out"), RATING_KEY)


def compute_ratings_as_of(lines: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Compute a ratings snapshot at each `cutoff` from the lines created before it.

    Lines are aggregated once, by the *period* between consecutive cutoffs. These small aggregates expand to
    one row per cutoff, so partitions are sized by estimated output rows rather than input bytes.
    """
    spark = lines.sparkSession
    cutoff_literals = [timestamp_literal(cutoff) for cutoff in sorted(cutoffs)]
    period = sum(
        ((col("created_at") >= literal).cast("int") for literal in cutoff_literals),
        lit(0),
    )
    with_period = lines.select(*KEYS, period.alias("period")).filter(
        col("period") < len(cutoff_literals)
    )
    row_number = F.row_number().over(
        Window.partitionBy("basket_key", "owner_key").orderBy("period", "product")
    )
    period_counts = checkpoint(
        with_period.withColumn("is_first", row_number == 1)
        .groupBy(*RATING_KEY, "period")
        .agg(count("*").alias("n_product"), count_if("is_first").alias("n_baskets"))
    )
    n_rows = (
        len(cutoff_literals)
        * period_counts.agg(approx_count_distinct(xxhash64(*RATING_KEY))).first()[0]
    )
    n_partitions = max(
        math.ceil(n_rows / SNAPSHOT_ROWS.of(spark)),
        spark.sparkContext.defaultParallelism,
    )

    def compute_running_totals(count_col: str, *keys: str) -> DataFrame:
        """Sum `count_col` up to each cutoff. Owners have at most one row per product and period, so none is hot."""
        sums = (
            expr(f"sum(if(period <= {index}, {count_col}, 0))")
            for index in range(len(cutoff_literals))
        )
        by_owner = period_counts.filter(col(count_col) > 0).repartition(
            n_partitions, "owner_key"
        )
        return by_owner.groupBy(*keys).agg(array(*sums).alias(count_col))

    snapshots = (
        compute_running_totals("n_product", *RATING_KEY)
        .join(
            compute_running_totals("n_baskets", "owner_key").hint("shuffle_hash"),
            "owner_key",
        )
        .withColumn("cutoff", array(*cutoff_literals))
        .select(*RATING_KEY, inline(arrays_zip("cutoff", "n_product", "n_baskets")))
    )
    return _with_rating(snapshots.filter("n_product > 0")).select(
        "cutoff", *RATING_COLUMNS
    )


def compute_rating_updates(
    ratings: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return the rating rows that change when a set of baskets is updated from `before` to `after`.

    `before` and `after` must contain all deduplicated lines of those baskets, and `ratings` at least the
    rows of their owners. Only deltas are computed, so an owner's other baskets are never read. A deleted
    rating is returned with `n_product` 0 and a null `rating`.
    """

    def compute_deltas(lines: DataFrame, sign: int) -> list[DataFrame]:
        return [
            lines.select(*RATING_KEY, lit(sign).alias("more_product")),
            owner_basket_counts(lines).select(
                "owner_key", (sign * col("n_baskets")).alias("more_baskets")
            ),
        ]

    # Basket count deltas have a null product; a window propagates their sum to the owner's product rows.
    count_cols = ("n_product", "n_baskets", "more_product", "more_baskets")
    window = Window.partitionBy("owner_key")
    updated_counts = (
        union_all(
            [
                ratings.select(*RATING_KEY, "n_product", "n_baskets"),
                *compute_deltas(before, -1),
                *compute_deltas(after, 1),
            ]
        )
        .groupBy(*RATING_KEY)
        .agg(*(coalesce(F.sum(column), lit(0)).alias(column) for column in count_cols))
        .withColumns(
            {
                "n_baskets": F.max("n_baskets").over(window),
                "more_baskets": F.sum("more_baskets").over(window),
            }
        )
        .filter("product is not null and (more_product != 0 or more_baskets != 0)")
        .selectExpr(
            *RATING_KEY,
            "n_product + more_product as n_product",
            "n_baskets + more_baskets as n_baskets",
        )
    )
    return _with_rating(updated_counts)


def compare_ratings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserted, updated and deleted ratings, comparing them as exact fractions."""
    joined = old.alias("old").join(new.alias("new"), RATING_KEY, "full")
    is_unchanged = expr(
        "cast(old.n_product as decimal(19)) * new.n_baskets = cast(new.n_product as decimal(19)) * old.n_baskets"
    )
    change = (
        when(isnull("old.rating"), "inserted")
        .when(isnull("new.rating"), "deleted")
        .otherwise("updated")
    )
    return joined.filter(~coalesce(is_unchanged, lit(False))).select(
        *RATING_KEY,
        col("old.rating").alias("old_rating"),
        col("new.rating").alias("new_rating"),
        change.alias("change"),
    )


def _flag_first_lines(lines: DataFrame, *split_cols: str) -> DataFrame:
    """Select the line keys and set `is_first` on one line per basket, owner and split.

    This needs no shuffle if the lines are partitioned by basket, and lets baskets be counted later without regrouping.
    """
    row_number = F.row_number().over(
        Window.partitionBy("basket_key", "owner_key", *split_cols).orderBy("product")
    )
    return lines.select(*KEYS, *split_cols, (row_number == 1).alias("is_first"))


def _compute_split_ratings(split: DataFrame) -> DataFrame:
    """Compute one rating per owner and product in train or test. Owner windows are bounded by the catalogue size."""
    return (
        split.groupBy(*RATING_KEY)
        .agg(
            expr("count_if(not is_test) as n_product"),
            expr("count_if(is_first and not is_test) as n_first"),
            F.max("is_test").alias("is_held_out"),
        )
        .withColumn("n_baskets", F.sum("n_first").over(Window.partitionBy("owner_key")))
        .selectExpr(
            *RATING_KEY,
            "is_held_out",
            "case when n_baskets = 0 then 'new_owner' when n_product = 0 then 'new_product' else 'seen' end as basis",
            "greatest(n_product, 1) as n_product",
            "greatest(n_baskets, 1) as n_baskets",
        )
        .transform(_with_rating)
    )


def _with_rating(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "rating", expr("if(n_product > 0, n_product / n_baskets, null)")
    )
