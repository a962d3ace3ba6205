"""Jobs that recommend products from a saved run.

Products are ranked by score, with ties broken by product ID. Baskets without factors are scored using
product bias only, and products without factors are never recommended.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from pannier.functions.vectors import vector_mean
from pannier.models.fold_in import average_features, fit_features
from pannier.models.recommender import Recommender
from pannier.operators.encoding import BASKET
from pannier.operators.joins import HotKeys, filter_by_keys
from pannier.operators.lines import collect_basket_products, filter_valid_lines
from pannier.operators.requests import (
    RESPONSE_COLUMNS,
    OK,
    validate_requests,
    deduplicate_requests,
    require_known_baskets,
)
from pannier.operators.scoring import (
    score_all_pairs,
    explode_ranked_products,
    top_baskets,
    top_products,
)
from pannier.session import checkpoint, resolve_output_dir
from pannier.settings import DEFAULT_TOP_N, SERVED_RUN
from pannier.sinks.prediction_log import PredictionLog
from pannier.sinks.store import save_table
from pannier.sources.runs import load_run
from pannier.sources.tables import read_table


def recommend_baskets(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = DEFAULT_TOP_N,
    run_id: str = SERVED_RUN,
    registry: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the top-N products, with names, for every basket in a run, including products already in the basket."""
    run = load_run(spark, data_dir, run_id, registry)
    ranked = explode_ranked_products(
        top_products(run.baskets().drop("basket_id"), run.catalogue, top_n)
    )
    return save_table(ranked, resolve_output_dir(spark, out_dir), "recommendations")


def recommend_unseen(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = DEFAULT_TOP_N,
    run_id: str = SERVED_RUN,
    registry: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the top-N products for every basket in a run, excluding products already in the basket."""
    run = load_run(spark, data_dir, run_id, registry)
    basket_products = collect_basket_products(
        filter_valid_lines(read_table(spark, data_dir, "basket_lines"))
    )
    baskets = (
        run.baskets().drop("basket_id").join(basket_products, "basket_key", "left")
    )
    ranked = explode_ranked_products(
        top_products(baskets, run.catalogue, top_n, exclude="products")
    )
    return save_table(
        ranked, resolve_output_dir(spark, out_dir), "unseen_recommendations"
    )


def recommend_one_basket(
    spark: SparkSession,
    data_dir: str,
    *,
    basket_key: str,
    top_n: int = DEFAULT_TOP_N,
    run_id: str = SERVED_RUN,
    registry: str | None = None,
) -> DataFrame:
    """Return the top-N products for one basket, or raise an error if the basket is not in the run."""
    return Recommender(load_run(spark, data_dir, run_id, registry)).recommend(
        basket_key, top_n
    )


def recommend_new_baskets(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = DEFAULT_TOP_N,
    run_id: str = SERVED_RUN,
    registry: str | None = None,
) -> DataFrame:
    """Recommend products for feed baskets without factors, using the mean feature vector of their products.

    `n_known` is the number of the basket's products included in that mean.
    """
    run = load_run(spark, data_dir, run_id, registry)
    baskets = average_features(
        filter_valid_lines(read_table(spark, data_dir, "line_feed")), run
    )
    ranked = explode_ranked_products(
        top_products(baskets, run.catalogue, top_n, exclude="products")
    )
    return ranked.select(
        "basket_key", "rank", "product_id", "product_name", "score", "n_known"
    )


def fold_in_baskets(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: str = SERVED_RUN,
    registry: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit and write factors for new baskets in the feed without waiting for the next retraining.

    The product factors are held fixed, and the saved run is not modified.
    """
    run = load_run(spark, data_dir, run_id, registry)
    basket_factors = fit_features(
        filter_valid_lines(read_table(spark, data_dir, "line_feed")), run
    )
    return save_table(
        basket_factors, resolve_output_dir(spark, out_dir), "folded_baskets"
    )


def recommend_owners(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = DEFAULT_TOP_N,
    run_id: str = SERVED_RUN,
    registry: str | None = None,
) -> DataFrame:
    """Recommend products for each owner's next basket, ranked by mean score across the owner's trained baskets.

    Scores are linear in the features, so only each owner's mean vector needs to be scored.
    """
    run = load_run(spark, data_dir, run_id, registry)
    lines = filter_valid_lines(read_table(spark, data_dir, "basket_lines"))
    owners = (
        HotKeys.of(lines, "basket_key")
        .join(
            lines.select("basket_key", "owner_key").distinct(),
            run.trained_baskets(),
            ["basket_key"],
        )
        .groupBy("owner_key")
        .agg(
            count("*").alias("n_baskets"),
            vector_mean("features", run.catalogue.k).alias("features"),
        )
    )
    ranked = explode_ranked_products(top_products(owners, run.catalogue, top_n))
    return ranked.select(
        "owner_key", "rank", "product_id", "product_name", "score", "n_baskets"
    )


def product_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = 100,
    run_id: str = SERVED_RUN,
    registry: str | None = None,
) -> DataFrame:
    """Find promotion targets for each product: the highest-scoring baskets that do not already contain it."""
    run = load_run(spark, data_dir, run_id, registry)
    basket_products = collect_basket_products(
        filter_valid_lines(read_table(spark, data_dir, "basket_lines"))
    )
    return top_baskets(
        run.trained_baskets().join(basket_products, "basket_key", "left"),
        run.catalogue,
        top_n,
    )


def score_catalogue(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: str = SERVED_RUN,
    registry: str | None = None,
) -> DataFrame:
    """Score every trained product for each known basket referenced by a request."""
    run = load_run(spark, data_dir, run_id, registry)
    requested_keys = (
        read_table(spark, data_dir, "predict_requests").select("basket_key").distinct()
    )
    return score_all_pairs(filter_by_keys(run.baskets(), requested_keys), run.catalogue)


def encode_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    run_id: str = SERVED_RUN,
    registry: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Encode each request's basket key with the run's ID mapping, and write rejected requests to a separate table.

    `is_cold` marks a known basket without factors. With `strict`, an unknown basket fails the job.
    """
    run = load_run(spark, data_dir, run_id, registry)
    requests = read_table(spark, data_dir, "predict_requests")
    validated = validate_requests(
        deduplicate_requests(requests),
        run.states(BASKET),
        HotKeys.of(requests, "basket_key"),
    )
    validated = checkpoint(
        validated.select(
            "request_id", "basket_key", "basket_id", "top_n", "status", "is_cold"
        )
    )
    save_table(
        validated.filter(col("status") != OK),
        resolve_output_dir(spark, out_dir),
        "refused_requests",
    )
    if strict:
        require_known_baskets(validated)
    return validated


def answer_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: str = SERVED_RUN,
    registry: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Serve each request once with its `top_n` products, and append the responses to the prediction log.

    Requests with an unknown basket or a negative `top_n` are logged with the matching status and no
    prediction. Returns the log with one row per product, or a single rank-0 row for a request with no products.
    """
    recommender = Recommender(load_run(spark, data_dir, run_id, registry))
    prediction_log = PredictionLog(spark, resolve_output_dir(spark, out_dir))
    prediction_log.answer_new(
        read_table(spark, data_dir, "predict_requests"), recommender.answer
    )
    return prediction_log.flattened().select(*RESPONSE_COLUMNS)


def answer_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: str = SERVED_RUN,
    registry: str | None = None,
) -> DataFrame:
    """Return the client-facing JSON response for each request, or null if the request is rejected.

    The output matches the `prediction_log` schema, so jobs that read that table can also consume it.
    """
    recommender = Recommender(load_run(spark, data_dir, run_id, registry))
    requests = checkpoint(
        deduplicate_requests(read_table(spark, data_dir, "predict_requests"))
    )
    return recommender.answer(requests).selectExpr(
        "string(request_id) as log_key",
        "requested_at as logged_at",
        "basket_key",
        "top_n",
        "to_json(prediction) as prediction",
    )
