"""Jobs that monitor deployed runs: product exposure, recommendation churn, cold starts and score distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    size,
    to_date,
    when,
)

from pannier.models.run import Run
from pannier.operators.catalogue import Catalogue
from pannier.operators.encoding import BASKET, PRODUCT
from pannier.operators.joins import HotKeys, filter_by_keys, join_products
from pannier.operators.lines import (
    PAIR_KEY,
    collect_basket_products,
    filter_valid_lines,
)
from pannier.operators.scoring import (
    explode_ranked_products,
    score_quantiles,
    top_products,
)
from pannier.session import checkpoint
from pannier.settings import PREVIOUS_RUN, SERVED_RUN
from pannier.sources.runs import union_run_reports, load_run
from pannier.sources.tables import read_table


def catalogue_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: str = SERVED_RUN,
    registry: str | None = None,
) -> DataFrame:
    """Compare how often each product ranks in the top five with how many baskets contain it, to show popularity bias."""
    run = load_run(spark, data_dir, run_id, registry)
    exposure = (
        explode_ranked_products(
            top_products(run.baskets().drop("basket_key"), run.catalogue, 5)
        )
        .groupBy("product_id")
        .agg(
            count_if(col("rank") == 1).alias("n_first"),
            count("*").alias("n_top5"),
            avg("rank").alias("mean_rank"),
        )
    )
    baskets = collect_basket_products(
        filter_valid_lines(read_table(spark, data_dir, "basket_lines"))
    )
    basket_counts = (
        filter_by_keys(baskets, run.codes(BASKET).select("basket_key"))
        .select(explode("products").alias("product"))
        .groupBy("product")
        .agg(count("*").alias("n_holding"))
    )
    return (
        run.codes(PRODUCT)
        .join(exposure, "product_id", "left")
        .join(basket_counts, "product", "left")
        .fillna(0, ["n_first", "n_top5", "n_holding"])
        .selectExpr(
            "product_id",
            "product as product_name",
            "n_first",
            "n_top5",
            "mean_rank",
            "n_holding",
        )
    )


def recommendation_churn(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = 10,
    old_run_id: str = PREVIOUS_RUN,
    new_run_id: str = SERVED_RUN,
    registry: str | None = None,
) -> DataFrame:
    """Measure how much each basket's top-N recommendations change between two runs.

    Encoded IDs differ between runs, so baskets are matched by key and products by name.
    """
    old_run, new_run = (
        load_run(spark, data_dir, run_id, registry)
        for run_id in (old_run_id, new_run_id)
    )
    # Join before ranking because feature vectors are smaller than lists of product names.
    baskets = (
        old_run.baskets()
        .drop("basket_id")
        .join(
            new_run.baskets().select(
                "basket_key", col("features").alias("new_features")
            ),
            "basket_key",
        )
    )
    old_rankings = top_products(baskets, old_run.catalogue, top_n).selectExpr(
        "basket_key", "top.product_name as old", "new_features as features"
    )
    rankings = top_products(old_rankings, new_run.catalogue, top_n).withColumn(
        "new", col("top.product_name")
    )
    return rankings.withColumn(
        "n_common", size(array_intersect("old", "new"))
    ).selectExpr(
        "basket_key",
        "n_common",
        "try_divide(n_common, size(old) + size(new) - n_common) as jaccard",
        "get(old, 0) as old_first",
        "get(new, 0) as new_first",
    )


def cold_start_report(
    spark: SparkSession, data_dir: str, *, registry: str | None = None
) -> DataFrame:
    """Count feed lines by saved run, day, basket state and product state (trained, cold or unknown).

    A growing share of unknown baskets indicates that the model needs retraining.
    """
    feed = filter_valid_lines(read_table(spark, data_dir, "line_feed"))
    hot_keys = HotKeys.of(feed, "basket_key")
    daily_counts = checkpoint(
        feed.groupBy(to_date("arrived_at").alias("day"), *PAIR_KEY).agg(
            count("*").alias("n_lines")
        )
    )
    state = (
        when(isnull("is_cold"), "unknown")
        .when(col("is_cold"), "cold")
        .otherwise("trained")
    )

    def count_by_state(run: Run) -> DataFrame:
        lines = hot_keys.join(
            daily_counts, run.states(BASKET), ["basket_key"], "left"
        ).withColumn("basket_state", state)
        lines = join_products(
            lines.drop("is_cold"), run.states(PRODUCT), "left"
        ).withColumn("product_state", state)
        return lines.groupBy("day", "basket_state", "product_state").agg(
            F.sum("n_lines").alias("n_lines"),
            count_distinct("basket_key").alias("n_baskets"),
        )

    return union_run_reports(spark, data_dir, registry, count_by_state)


def approx_score_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
    registry: str | None = None,
) -> DataFrame:
    """Estimate score percentiles for each run, to compare score scales and choose thresholds."""

    def estimate_quantiles(run: Run) -> DataFrame:
        return score_quantiles(
            run.basket_factors, Catalogue.of(run.trained_products()), percents
        )

    return union_run_reports(spark, data_dir, registry, estimate_quantiles)
