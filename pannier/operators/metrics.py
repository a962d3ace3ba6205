"""Rating and ranking metrics, computed per basket and then macro-averaged across baskets."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from pannier.operators.catalogue import Catalogue
from pannier.operators.lines import collect_basket_products
from pannier.operators.ratings import RatedSplit
from pannier.operators.standings import build_holdout_baskets, rank_holdout_pairs
from pannier.operators.triplets import filter_relevant
from pannier.session import checkpoint, create_local_df

PRECISION_K_VALUES = (1, 3, 5, 10)
RANKING_K = 10

# Maps each metric's column name to its display name.
METRIC_NAMES = {
    "rmse": "RMSE",
    **{f"precision_{k}": f"Precision{k}" for k in PRECISION_K_VALUES},
    f"recall_{RANKING_K}": f"Recall{RANKING_K}",
    f"ndcg_{RANKING_K}": f"NDCG{RANKING_K}",
    "auc": "AUC",
}

RatingRange = tuple[float | None, float | None]


@dataclass(frozen=True)
class Holdout:
    """A test set prepared for evaluating any number of models."""

    baskets: DataFrame
    rating_range: RatingRange = (None, None)

    @classmethod
    def of(cls, split: RatedSplit, train_baskets: DataFrame | None = None) -> "Holdout":
        """Build a holdout from a split. Pass `train_baskets`, if available, to avoid regrouping the training set."""
        train_baskets = (
            collect_basket_products(split.train)
            if train_baskets is None
            else train_baskets
        )
        return cls(
            build_holdout_baskets(split.rated_test(), train_baskets),
            split.rating_range(),
        )

    def for_reuse(self) -> "Holdout":
        return replace(self, baskets=checkpoint(self.baskets))

    def measure(self, basket_factors: DataFrame, catalogue: Catalogue) -> DataFrame:
        """Compute all metrics for each test basket from a model's basket and product factors."""
        return basket_metrics(
            rank_holdout_pairs(self.baskets, basket_factors, catalogue),
            self.rating_range,
        )


def metric_direction(column: str) -> int:
    """Return 1 for metrics where higher is better, and -1 for RMSE."""
    if column not in METRIC_NAMES:
        raise ValueError(f"'{column}' is none of the metrics {', '.join(METRIC_NAMES)}")
    return -1 if column == "rmse" else 1


def predicted_rating(rating_range: RatingRange) -> Column:
    """Clip `score` to the range of the training ratings."""
    min_rating, max_rating = (lit(bound).cast("double") for bound in rating_range)
    return least(greatest("score", min_rating), max_rating)


def basket_metrics(
    pairs: DataFrame, rating_range: RatingRange = (None, None), by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `rank_holdout_pairs` output to one row per basket: `n_relevant`, `n_negative` and all metrics."""
    rank, n_relevant = col("rank"), count("*")
    dcg = F.sum(when(rank <= RANKING_K, 1 / log2(rank + 1)).otherwise(0.0))
    ideal_dcg_by_k = lit(
        list(
            accumulate(
                1 / math.log2(position + 1) for position in range(1, RANKING_K + 1)
            )
        )
    )
    ideal_dcg = element_at(
        ideal_dcg_by_k, least(n_relevant, lit(RANKING_K)).cast("int")
    )
    error = col("rating") - predicted_rating(rating_range)
    return pairs.groupBy(*by, "basket_key").agg(
        n_relevant.alias("n_relevant"),
        F.max("n_negative").alias("n_negative"),
        sqrt(avg(error * error)).alias("rmse"),
        *(
            (count_if(rank <= k) / k).alias(f"precision_{k}")
            for k in PRECISION_K_VALUES
        ),
        (count_if(rank <= RANKING_K) / n_relevant).alias(f"recall_{RANKING_K}"),
        least(dcg / ideal_dcg, lit(1.0)).alias(f"ndcg_{RANKING_K}"),
        try_divide(F.sum("n_beaten"), F.sum("n_negative")).alias("auc"),
    )


def deterministic_mean(column: str) -> Column:
    """Build a mean aggregate that sums as 18-place decimals, so the result does not depend on row order."""
    return try_divide(
        F.sum(col(column).cast("decimal(28,18)")).cast("double"), count(column)
    )


def mean_metrics(per_basket: DataFrame) -> dict[str, float | None]:
    """Return the mean of each metric across baskets, keyed by column name."""
    return (
        per_basket.agg(
            *(deterministic_mean(column).alias(column) for column in METRIC_NAMES)
        )
        .first()
        .asDict()
    )


def metric_rows(
    per_basket: DataFrame, columns: Sequence[str] = tuple(METRIC_NAMES)
) -> DataFrame:
    """Return one `(metric, value, n_baskets)` row per metric, averaged over the baskets where it is not null."""
    metrics = (
        struct(
            lit(METRIC_NAMES[column]).alias("metric"),
            deterministic_mean(column).alias("value"),
            count(column).alias("n_baskets"),
        )
        for column in columns
    )
    return per_basket.agg(array(*metrics).alias("metrics")).select(inline("metrics"))


def metrics_by_threshold(pairs: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Compute precision and recall of ranked holdout pairs, treating ratings at or above each threshold as relevant."""
    thresholds = [float(threshold) for threshold in thresholds]
    relevant_pairs = filter_relevant(
        pairs.withColumn("threshold", explode(lit(thresholds))), col("threshold")
    )
    metrics = (
        basket_metrics(relevant_pairs, by=["threshold"])
        .groupBy("threshold")
        .agg(
            F.sum("n_relevant").alias("n_relevant"),
            count("*").alias("n_baskets"),
            *(
                deterministic_mean(column).alias(column)
                for column in (f"precision_{RANKING_K}", f"recall_{RANKING_K}")
            ),
        )
    )
    thresholds_df = create_local_df(
        pairs.sparkSession, zip(thresholds), "threshold double"
    )
    return thresholds_df.join(metrics, "threshold", "left").fillna(
        0, ["n_relevant", "n_baskets"]
    )


def rank_runs(metrics: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Rank runs per metric, adding `place`: 1 plus the number of runs that are better by more than `tolerance`."""
    signed_value = when(col("metric") == METRIC_NAMES["rmse"], -col("value")).otherwise(
        col("value")
    )
    n_better = size(F.filter("_merits", lambda other: other - signed_value > tolerance))
    return (
        metrics.withColumn(
            "_merits", collect_list(signed_value).over(Window.partitionBy("metric"))
        )
        .withColumn("place", when(isnotnull("value"), n_better + 1))
        .drop("_merits")
    )
