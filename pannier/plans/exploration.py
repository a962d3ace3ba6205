"""Exploratory analysis jobs for products and baskets, based on the source data and the learned factors."""

from pyspark.sql import DataFrame, SparkSession

from pannier.models.segments import segment_baskets
from pannier.operators.cooccurrence import association_rules
from pannier.operators.lines import collect_basket_products, filter_valid_lines
from pannier.operators.similarity import (
    NEIGHBOURHOOD,
    find_nearest_baskets,
    find_nearest_products,
)
from pannier.session import resolve_output_dir
from pannier.settings import SEED, SERVED_RUN
from pannier.sinks.store import save_table
from pannier.sources.runs import union_run_reports, load_run
from pannier.sources.tables import read_table


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basket co-occurrence count, confidence and lift for each ordered pair of products."""
    return association_rules(
        collect_basket_products(
            filter_valid_lines(read_table(spark, data_dir, "basket_lines"))
        )
    )


def similar_products(
    spark: SparkSession, data_dir: str, *, top_n: int = 10, registry: str | None = None
) -> DataFrame:
    """Find each product's nearest neighbours (substitutes or related items) by cosine similarity in every saved run."""
    return union_run_reports(
        spark,
        data_dir,
        registry,
        lambda run: find_nearest_products(run.trained_products(), top_n),
    )


def similar_baskets(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = 5,
    recall: float = 0.9,
    neighbourhood: int = NEIGHBOURHOOD,
    run_id: str = SERVED_RUN,
    registry: str | None = None,
) -> DataFrame:
    """Find each basket's approximate nearest neighbours by cosine similarity, targeting the given `recall`."""
    baskets = load_run(spark, data_dir, run_id, registry).trained_baskets()
    return find_nearest_baskets(
        baskets, top_n, recall=recall, neighbourhood=neighbourhood
    )


def basket_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    n_segments: int = 10,
    seed: int = SEED,
    run_id: str = SERVED_RUN,
    registry: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Cluster baskets into shopping trip segments by their factors, and write the centroids.

    Returns each basket's `segment` and its `squared_distance` from that segment's centroid.
    """
    baskets = load_run(spark, data_dir, run_id, registry).trained_baskets()
    segments, centroids = segment_baskets(baskets, n_segments, seed)
    save_table(centroids, resolve_output_dir(spark, out_dir), "segment_centres")
    return segments
