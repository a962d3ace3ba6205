"""Train/test splitting. A *split* is a single DataFrame with both sets, distinguished by `is_test`.

The window functions run over deduplicated lines, so a basket has at most one row per catalogue product.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc_nulls_last,
    expr,
    grouping,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from pannier.functions.draws import random_bits
from pannier.operators.joins import HotKeys
from pannier.operators.lines import KEYS, PAIR_KEY, has_keys
from pannier.settings import SEED


def split_leave_one_out(lines: DataFrame, seed: int = SEED) -> DataFrame:
    """Flag one uniformly sampled line per basket with `is_test`."""
    window = Window.partitionBy("basket_key").orderBy(
        random_bits(seed, "holdout", *PAIR_KEY), "product"
    )
    return lines.withColumn("is_test", row_number().over(window) == 1)


def split_leave_last_out(lines: DataFrame) -> DataFrame:
    """Add `side`: 'test' for a basket's latest line, 'validation' for the second latest, otherwise 'train'."""
    row_num = row_number().over(
        Window.partitionBy("basket_key").orderBy(
            desc_nulls_last("created_at"), "product"
        )
    )
    return lines.withColumn(
        "side",
        when(row_num == 1, "test").when(row_num == 2, "validation").otherwise("train"),
    )


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    return train.withColumn("is_test", lit(False)).unionByName(
        test.withColumn("is_test", lit(True))
    )


def separate_train_test(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets as separate DataFrames."""
    return split.filter("not is_test").drop("is_test"), split.filter("is_test").drop(
        "is_test"
    )


def exclude_holdout_pairs(lines: DataFrame, holdout: DataFrame) -> DataFrame:
    """Remove lines whose (basket, product) pair appears in `holdout`. Null join keys never match."""
    pairs = holdout.select(*PAIR_KEY).distinct()
    return (
        HotKeys.of(lines, "basket_key")
        .join(lines, pairs, PAIR_KEY, "left_anti")
        .select(*lines.columns)
    )


def compute_split_stats(split: DataFrame) -> DataFrame:
    """Compute row count, distinct pairs, baskets, owners and products, and density for 'train', 'test' and 'all'.

    One grouping-sets aggregation counts the train and test rows per key; all statistics derive from its result.
    """
    groupings = [PAIR_KEY, ["basket_key"], ["owner_key"], ["product"]]
    key_counts = (
        split.withColumn("is_usable", has_keys())
        .groupingSets([["is_usable", *keys] for keys in groupings], "is_usable", *KEYS)
        .agg(
            count_if(~col("is_test")).alias("train"),
            count_if("is_test").alias("test"),
            *((grouping(key) == 0).alias(f"by_{key}") for key in KEYS),
        )
    )
    conditions = {
        "n_pairs": "by_basket_key and by_product",
        "n_baskets": "by_basket_key and not by_product",
        "n_owners": "by_owner_key",
        "n_products": "by_product and not by_basket_key",
    }
    side_stats = [
        struct(
            lit(side).alias("side"),
            expr(f"coalesce(sum({count_expr}) filter (where by_owner_key), 0)").alias(
                "n_rows"
            ),
            *(
                expr(f"count_if(is_usable and {count_expr} > 0 and {condition})").alias(
                    name
                )
                for name, condition in conditions.items()
            ),
        )
        for side, count_expr in {
            "train": "train",
            "test": "test",
            "all": "train + test",
        }.items()
    ]
    matrix_size = col("n_baskets").cast("double") * col("n_products")
    return (
        key_counts.agg(array(*side_stats).alias("sides"))
        .select(inline("sides"))
        .withColumn("density", try_divide("n_pairs", matrix_size))
    )
