"""Jobs for challenger models, used as baselines or fallbacks for the pairwise ranking model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp

from pannier.models.biases import fit_biases
from pannier.models.blocks import TrainingSet
from pannier.models.implicit import ImplicitParams, fit_implicit
from pannier.models.rating_model import fit_ratings
from pannier.models.run import Run, derive_run_id
from pannier.operators.cooccurrence import top_co_occurring_products
from pannier.operators.encoding import BASKET, PRODUCT, build_dictionaries
from pannier.operators.habits import recommend_repeat_products
from pannier.operators.joins import HotKeys
from pannier.operators.lines import (
    KEYS,
    collect_basket_products,
    fingerprint,
    deduplicate_by_basket,
    filter_valid_lines,
)
from pannier.operators.metrics import predicted_rating
from pannier.operators.ratings import RatedSplit, compute_ratings
from pannier.operators.scoring import explode_ranked_products, top_products
from pannier.operators.standings import score_holdout_pairs, build_holdout_baskets
from pannier.session import checkpoint, resolve_output_dir, run_concurrently
from pannier.settings import DEFAULT_TOP_N
from pannier.sinks.registry import RunRegistry
from pannier.sources.tables import read_train_test, read_table


def fit_product_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a bias-only pairwise model, which provides the fallback ranking for baskets without factors.

    `strength` is `exp(bias)`. If a basket contains exactly one of two products, the probability
    of each is proportional to its strength.
    """
    biases = fit_biases(
        collect_basket_products(
            filter_valid_lines(read_table(spark, data_dir, "basket_lines"))
        )
    )
    return biases.select("product", "n_baskets", exp("bias").alias("strength"))


def fit_rating_model(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a rating prediction model as a challenger on RMSE, and predict the held-out ratings."""
    train, test = read_train_test(spark, data_dir)
    dictionaries, split = run_concurrently(
        spark,
        lambda: build_dictionaries(
            filter_valid_lines(train.unionByName(test)), [BASKET, PRODUCT]
        ),
        lambda: RatedSplit.given(train, test),
    )
    factors = fit_ratings(split.rated_train())
    run_id = derive_run_id("ratings", split.train.agg(fingerprint(KEYS)).first()[0])
    run = RunRegistry(spark, resolve_output_dir(spark, out_dir)).publish(
        Run.of_factors(run_id, dictionaries, factors)
    )

    scored = score_holdout_pairs(
        build_holdout_baskets(split.rated_test()), run.trained_baskets(), run.catalogue
    )
    return scored.select(
        "basket_key",
        "product",
        "rating",
        predicted_rating(split.rating_range()).alias("prediction"),
    )


def fit_implicit_challenger(
    spark: SparkSession,
    data_dir: str,
    *,
    params: ImplicitParams = ImplicitParams(),
    top_n: int = 10,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit and save an implicit-feedback least-squares model, and recommend products not already in each basket."""
    lines = filter_valid_lines(read_table(spark, data_dir, "basket_lines"))
    training_set = TrainingSet.of(lines)
    dictionaries, factors = run_concurrently(
        spark,
        lambda: build_dictionaries(lines, [BASKET, PRODUCT]),
        lambda: fit_implicit(training_set, params),
    )
    fitted_run = Run.of_factors(
        derive_run_id(training_set.fingerprint, params), dictionaries, factors
    )
    run = RunRegistry(spark, resolve_output_dir(spark, out_dir)).publish(fitted_run)

    baskets = training_set.baskets.join(run.trained_baskets(), "basket_key")
    ranked = explode_ranked_products(
        top_products(baskets, run.catalogue, top_n, exclude="products")
    )
    return ranked.selectExpr("basket_key", "rank", "product_name as product", "score")


def bought_together_recommend(
    spark: SparkSession, data_dir: str, *, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Recommend the products that co-occur most often with each basket's products. Requires no training.

    A candidate's score is the sum of its co-occurrence counts with each product in the basket.
    """
    return top_co_occurring_products(
        collect_basket_products(
            filter_valid_lines(read_table(spark, data_dir, "basket_lines"))
        ),
        top_n,
    )


def owner_habit_recommend(
    spark: SparkSession, data_dir: str, *, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Recommend products that each basket's owner buys frequently but has not yet added.

    A shared basket is attributed to the owner with the most lines in it.
    """
    lines = read_table(spark, data_dir, "basket_lines")
    hot_keys = HotKeys.of(lines, "basket_key", "owner_key")
    deduplicated = checkpoint(deduplicate_by_basket(lines, hot_keys).select(*KEYS))
    return recommend_repeat_products(
        deduplicated, compute_ratings(deduplicated), top_n, hot_keys
    )
