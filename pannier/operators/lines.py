"""Validation and deduplication of basket lines. A line records an owner adding a product to a basket."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    desc_nulls_last,
    expr,
    isnull,
    lit,
    when,
    xxhash64,
)

from pannier.operators.joins import HotKeys, union_all

KEYS = ["basket_key", "owner_key", "product"]
PAIR_KEY = ["basket_key", "product"]
LINE_COLUMNS = [*KEYS, "selected", "created_at", "updated_at"]

# Deduplication keeps the first line per basket and product by these columns, descending with nulls last:
# selected first, then latest updated, then latest created. Ties are broken by the lowest owner key.
_DEDUP_ORDER_COLUMNS = ("selected", "updated_at", "created_at")


def has_keys() -> Column:
    return expr(" and ".join(f"{key} is not null" for key in KEYS))


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null basket, owner and product."""
    return lines.filter(has_keys())


def count_invalid_lines(lines: DataFrame) -> int:
    return lines.filter(~has_keys()).count()


def keep_preferred(lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines, keeping the highest-priority row for each basket and product.

    Spark also applies the one-row limit before the shuffle, so heavily duplicated pairs do not cause skew.
    """
    order_by = ", ".join(f"{column} desc nulls last" for column in _DEDUP_ORDER_COLUMNS)
    row_number = f"row_number() over (partition by basket_key, product order by {order_by}, owner_key) as _place"
    return (
        filter_valid_lines(lines)
        .selectExpr("*", row_number)
        .filter("_place = 1")
        .drop("_place")
    )


def deduplicate_by_basket(
    lines: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Deduplicate with `keep_preferred` and partition by basket, so per-basket operations need no further shuffle.

    Only hot baskets are also deduplicated before repartitioning; all other lines are sorted just once.
    """
    hot_keys = hot_keys or HotKeys.of(lines, "basket_key")
    return keep_preferred(
        hot_keys.gather(filter_valid_lines(lines), "basket_key", keep_preferred)
    )


def deduplicate_with_aggregates(lines: DataFrame, **aggregates: Column) -> DataFrame:
    """Deduplicate as `keep_preferred` does, adding aggregates over all valid lines of each basket and product."""
    flag, *time_cols = _DEDUP_ORDER_COLUMNS
    # Structs sort ascending with nulls first, so invert the flag and the timestamps.
    sort_keys = [
        f"{flag} is null, not {flag}",
        *(f"{ts} is null, timestamp_ntz'1970-01-01' - {ts}" for ts in time_cols),
    ]
    value_cols = [column for column in LINE_COLUMNS if column not in PAIR_KEY]
    preferred = expr(f"min(struct({', '.join([*sort_keys, *value_cols])})) as line")
    return (
        filter_valid_lines(lines)
        .groupBy(*PAIR_KEY)
        .agg(
            preferred, *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
        )
        .select(
            *(
                f"line.{column}" if column in value_cols else column
                for column in LINE_COLUMNS
            ),
            *aggregates,
        )
    )


def deduplicate_with_change_type(baseline: DataFrame, updates: DataFrame) -> DataFrame:
    """Deduplicate both inputs together and add `change`: inserted, updated or unchanged relative to `baseline`.

    Both inputs consist of deduplicated batches (a single one for `baseline`), so each pair has few lines.
    """
    lines = union_all(
        df.select(*LINE_COLUMNS, lit(is_start).alias("is_start"))
        for df, is_start in ((baseline, True), (updates, False))
    )
    # Match the ordering of `keep_preferred` so it reuses this shuffle and sort. Only identical lines tie.
    priority_window = Window.partitionBy(*PAIR_KEY).orderBy(
        *map(desc_nulls_last, _DEDUP_ORDER_COLUMNS), "owner_key"
    )
    pair_window = priority_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    change_type = (
        when(F.max("is_start").over(priority_window), "unchanged")
        .when(F.max("is_start").over(pair_window), "updated")
        .otherwise("inserted")
    )
    return keep_preferred(lines.select(*LINE_COLUMNS, change_type.alias("change")))


def collect_basket_products(pairs: DataFrame) -> DataFrame:
    """Return one row per basket with its distinct `products`.

    Partial aggregation removes duplicates before the shuffle, so row size is bounded by the catalogue
    size regardless of how many lines a basket has.
    """
    return pairs.groupBy("basket_key").agg(collect_set("product").alias("products"))


def distinct_pairs(lines: DataFrame) -> DataFrame:
    """Return the distinct `(basket_key, product)` pairs, partitioned by basket."""
    return collect_basket_products(lines).selectExpr(
        "basket_key", "explode(products) as product"
    )


def fingerprint(columns: list[str]) -> Column:
    """Build an aggregate that computes an order-independent hex checksum of the rows."""
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return F.hex(xxhash64(count("*"), F.sum(row_hash.cast("decimal(28,0)"))))
