"""Data profiling of raw lines before training."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    desc,
    explode,
    expr,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    to_date,
    trunc,
    xxhash64,
)

from pannier.functions.text import fold_name
from pannier.operators.joins import HotKeys, join_products, union_all
from pannier.operators.lines import (
    LINE_COLUMNS,
    PAIR_KEY,
    distinct_pairs,
    has_keys,
    filter_valid_lines,
)
from pannier.session import checkpoint, create_local_df

# HyperLogLog sketches use 2**13 registers, for a standard error of about 1.1%.
_SKETCH_BITS = 13


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of data quality counts per named table of lines. Each is read once and shuffled once by basket."""
    lines = checkpoint(
        union_all(
            table.select(lit(name).alias("source"), *LINE_COLUMNS)
            for name, table in tables.items()
        )
    )
    row_aggs = {
        "n_null_key": "count_if(not has_keys)",
        "n_null_selected": "count_if(selected is null)",
        "n_null_time": "count_if(created_at is null or updated_at is null)",
        "n_backwards": "count_if(updated_at < created_at)",
    }
    row_stats = _aggregate_by(
        lines.withColumn("has_keys", has_keys()),
        ["source"],
        n_rows="count(*)",
        **row_aggs,
    )

    baskets = HotKeys.of(lines, "basket_key").aggregate(
        lines, "basket_key", _count_basket_defects
    )
    basket_aggs = {
        "n_conflicts": "sum(n_conflicts) filter (where has_keys)",
        "n_shared_baskets": "count_if(has_keys and is_shared)",
        "n_single_baskets": "count_if(has_keys and size = 1)",
    }
    basket_stats = _aggregate_by(
        baskets, ["source"], n_repeats="sum(n_repeats)", **basket_aggs
    )

    owners = _aggregate_by(
        filter_valid_lines(lines), ["source", "owner_key"], n_lines="count(*)"
    )
    owner_stats = _aggregate_by(owners, ["source"], top_owner_lines="max(n_lines)")

    sources = create_local_df(lines.sparkSession, zip(tables), "source string")
    count_cols = ["n_rows", "n_repeats", *row_aggs, *basket_aggs, "top_owner_lines"]
    all_stats = union_all([sources, row_stats, basket_stats, owner_stats])
    return _aggregate_by(
        all_stats,
        ["source"],
        **{name: f"coalesce(max({name}), 0)" for name in count_cols},
    )


def group_spelling_variants(lines: DataFrame) -> DataFrame:
    """Return each product with its normalised (`folded`) name and its group's most common spelling and basket count."""
    pairs = distinct_pairs(lines)
    product_counts = pairs.groupBy("product").agg(count("*").alias("n_baskets"))
    names = checkpoint(product_counts.withColumn("folded", fold_name(col("product"))))
    group_counts = (
        join_products(pairs, names.select("product", "folded"))
        .groupBy("folded")
        .agg(count_distinct("basket_key").alias("group_baskets"))
    )
    canonical_name = first("product").over(
        Window.partitionBy("folded").orderBy(desc("n_baskets"), "product")
    )
    return names.join(group_counts, "folded").select(
        "product",
        "folded",
        canonical_name.alias("usual_name"),
        "n_baskets",
        "group_baskets",
    )


def product_reach(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct baskets and owners per product, by month and overall ('all').

    Lines are scanned once to build monthly HLL sketches, which are merged for the overall estimates.
    """
    sketch_keys = {"n_baskets": "basket_key", "n_owners": "owner_key"}
    # HLL sketches ignore empty strings, so hash the keys first.
    monthly = lines.groupBy(
        "product", trunc(to_date("created_at"), "month").alias("month")
    ).agg(
        count("*").alias("n_lines"),
        *(
            hll_sketch_agg(xxhash64(key), _SKETCH_BITS).alias(name)
            for name, key in sketch_keys.items()
        ),
    )
    periods = array(
        coalesce(date_format("month", "yyyy-MM"), lit("unknown")), lit("all")
    )
    return (
        monthly.withColumn("period", explode(periods))
        .groupBy("product", "period")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_keys
            ),
        )
    )


def _count_basket_defects(lines: DataFrame) -> DataFrame:
    """Count data quality issues per source and basket, in separate rows for lines with and without null keys."""
    # The basket keys are a prefix of the pair keys, so one sort serves both aggregations.
    basket_keys = ["basket_key", "source", "has_keys"]
    # `count(distinct ...)` skips rows with a null column but counts structs with null fields.
    version = struct(*(column for column in LINE_COLUMNS if column not in PAIR_KEY))
    pair_stats = _aggregate_by(
        lines.withColumns({"has_keys": has_keys(), "version": version}),
        [*basket_keys, "product"],
        n_repeats="count(*) - count(distinct version)",
        is_conflict="min(version.selected) != max(version.selected)",
        first="min(version.owner_key)",
        last="max(version.owner_key)",
    )
    return _aggregate_by(
        pair_stats,
        basket_keys,
        n_repeats="sum(n_repeats)",
        n_conflicts="count_if(is_conflict)",
        size="count(*)",
        is_shared="min(first) != max(last)",
    )


def _aggregate_by(rows: DataFrame, keys: list[str], **aggregates: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} as {name}") for name, sql in aggregates.items())
    )
