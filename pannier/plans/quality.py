"""Data quality jobs that check basket lines before model training."""

from pyspark.sql import DataFrame, SparkSession

from pannier.operators.lines import filter_valid_lines
from pannier.operators.profiling import (
    product_reach,
    profile_tables,
    group_spelling_variants,
)
from pannier.sources.tables import read_table


def profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicates, conflicting flags, multi-owner baskets and inconsistent timestamps per line table."""
    return profile_tables(
        {
            name: read_table(spark, data_dir, name)
            for name in ("basket_lines", "test_lines", "line_feed")
        }
    )


def product_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product names that differ only in case, whitespace or Unicode form, and report the most common variant.

    Each variant is encoded as a separate ID, which fragments the product's training data.
    """
    return group_spelling_variants(
        filter_valid_lines(read_table(spark, data_dir, "basket_lines"))
    )


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct basket and owner counts for each product, per month and overall."""
    return product_reach(
        filter_valid_lines(read_table(spark, data_dir, "basket_lines"))
    )
