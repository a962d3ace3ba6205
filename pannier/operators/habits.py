"""Repeat-purchase recommendations based only on an owner's ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    least,
    mode,
    posexplode,
    size,
    sort_array,
    struct,
)

from pannier.operators.joins import HotKeys


def recommend_repeat_products(
    line_items: DataFrame, ratings: DataFrame, top_n: int, hot_keys: HotKeys
) -> DataFrame:
    """Recommend the top-rated products of each basket's most frequent owner, excluding those already in the basket.

    Each owner's products are ranked once into an array. A basket only needs the first
    `top_n + size(products)` entries, because at most `size(products)` of them can be excluded.
    """
    sorted_by_rating = sort_array(
        collect_list(struct((-col("rating")).alias("negated"), "product"))
    )
    owner_rankings = ratings.groupBy("owner_key").agg(sorted_by_rating.alias("habits"))
    baskets = line_items.groupBy("basket_key").agg(
        mode("owner_key", deterministic=True).alias("owner_key"),
        collect_list("product").alias("products"),
    )
    candidates = F.slice(
        "habits",
        1,
        least(size("habits"), size("products").cast("bigint") + top_n).cast("int"),
    )
    not_in_basket = F.filter(
        candidates, lambda candidate: ~array_contains("products", candidate["product"])
    )
    return (
        hot_keys.join(baskets, owner_rankings, ["owner_key"])
        .select(
            "basket_key",
            "owner_key",
            posexplode(F.slice(not_in_basket, 1, top_n)).alias("place", "habit"),
        )
        .selectExpr(
            "basket_key",
            "place + 1 as rank",
            "owner_key",
            "habit.product",
            "-habit.negated as rating",
        )
    )
