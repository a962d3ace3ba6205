"""Convert (basket, product, rating) triplets into model training inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
)

from pannier.functions.draws import random_bits, random_index
from pannier.operators.encoding import (
    BASKET,
    PRODUCT,
    Dictionaries,
    build_dictionaries,
    encode,
)
from pannier.operators.joins import HotKeys, broadcast_if_small
from pannier.operators.lines import PAIR_KEY, collect_basket_products
from pannier.operators.numbering import number_rows
from pannier.settings import SEED


def filter_relevant(triplets: DataFrame, threshold: float | Column = 0.0) -> DataFrame:
    """Return the triplets whose rating meets the relevance `threshold`."""
    return triplets.filter(col("rating") >= threshold)


def shuffle(split: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `position`, a zero-based row index in random order, assigned separately for training and test rows."""
    with_random_key = split.withColumn(
        "_draw", random_bits(seed, "shuffle", "is_test", *PAIR_KEY)
    )
    return number_rows(
        with_random_key, ["_draw", *PAIR_KEY], "position", within="is_test"
    ).drop("_draw")


def build_sparse_rows(
    split: DataFrame, dictionaries: Dictionaries, hot_keys: HotKeys
) -> DataFrame:
    """Build sparse rows of the train and test basket-by-product matrices: ascending `product_ids` and `ratings`."""
    return (
        encode(
            split.select("is_test", *PAIR_KEY, "rating"),
            {PRODUCT: dictionaries[PRODUCT]},
            hot_keys,
        )
        .groupBy("is_test", "basket_key")
        .agg(sort_array(collect_list(struct("product_id", "rating"))).alias("cells"))
        .join(dictionaries[BASKET], "basket_key")
        .selectExpr(
            "is_test",
            "basket_id",
            "basket_key",
            "cells.product_id as product_ids",
            "cells.rating as ratings",
        )
    )


def sample_negative_products(
    pairs: DataFrame, epochs: int, seed: int = SEED
) -> DataFrame:
    """Uniformly sample one `negative` per distinct pair and epoch, flagged as `skipped` if the basket contains it."""
    products = build_dictionaries(pairs, [PRODUCT])[PRODUCT].select(
        "product_id", col("product").alias("negative")
    )
    sampled_id = random_index(
        max(products.count(), 1), seed, "negative", *PAIR_KEY, "epoch"
    )
    return (
        collect_basket_products(pairs)
        .withColumn("product", explode("products"))
        .withColumn("epoch", explode(lit(list(range(epochs)))))
        .withColumn("product_id", sampled_id)
        .join(broadcast_if_small(products), "product_id")
        .select(
            *PAIR_KEY,
            "epoch",
            "negative",
            array_contains("products", col("negative")).alias("skipped")
        )
    )
