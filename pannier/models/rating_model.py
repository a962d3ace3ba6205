"""Rating prediction model: a baseline rating per product multiplied by a scale factor per basket.

Ratings are proportions that span orders of magnitude, so both terms are fitted in log space using
alternating ridge regression.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, expm1, log

from pannier.models.run import Factors
from pannier.operators.joins import join_products
from pannier.operators.metrics import deterministic_mean
from pannier.session import checkpoint

# Shrinks a basket's scale towards 1, equivalent to adding this many line items with baseline ratings.
SHRINKAGE = 1.0


def fit_ratings(
    ratings: DataFrame, n_iterations: int = 2, shrinkage: float = SHRINKAGE
) -> Factors:
    """Fit a rank-1 model to `(basket_key, product, rating)` rows. Its scores are the predicted ratings."""
    log_ratings = checkpoint(
        ratings.select("basket_key", "product", log("rating").alias("level"))
    )
    residual_sum = F.sum((col("level") - col("typical")).cast("decimal(28,18)"))

    def compute_baselines(df: DataFrame) -> DataFrame:
        return checkpoint(
            df.groupBy("product").agg(deterministic_mean("level").alias("typical"))
        )

    baselines = compute_baselines(log_ratings)
    basket_window = Window.partitionBy("basket_key")
    for _ in range(n_iterations - 1):
        offset = residual_sum.over(basket_window).cast("double") / (
            count("*").over(basket_window) + shrinkage
        )
        baselines = compute_baselines(
            join_products(log_ratings, baselines).withColumn(
                "level", col("level") - offset
            )
        )

    # Express baseline * scale as baseline + (scale - 1) * baseline, so a cold-start basket gets scale 1.
    scale_delta = expm1(residual_sum.cast("double") / (count("*") + shrinkage))
    return Factors(
        join_products(log_ratings, baselines)
        .groupBy("basket_key")
        .agg(array(scale_delta).alias("features")),
        baselines.select(
            "product",
            array(exp("typical")).alias("features"),
            exp("typical").alias("bias"),
        ),
    )
