"""Jobs that analyse historical requests and their logged responses."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    size,
    to_date,
    trunc,
    try_divide,
    when,
)

from pannier.operators.joins import HotKeys
from pannier.operators.lines import PAIR_KEY, filter_valid_lines
from pannier.operators.requests import (
    validate_requests,
    basket_contents_as_of_request,
    deduplicate_requests,
    rank_requests,
)
from pannier.operators.scoring import explode_ranked_products
from pannier.session import checkpoint, resolve_output_dir
from pannier.settings import SERVED_RUN
from pannier.sinks.store import Store
from pannier.sources.logged_answers import extract_logged_products, parse_answers
from pannier.sources.runs import load_run
from pannier.sources.tables import read_all_lines, read_table


def flatten_prediction_log(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the logged JSON responses as a typed table with one ranked row per recommended product.

    Rows with a null or malformed JSON response are written to a separate quarantine table.
    """
    log = read_table(spark, data_dir, "prediction_log")
    malformed_prediction = when(~col("is_readable"), col("prediction"))
    parsed = checkpoint(
        parse_answers(log).withColumn("prediction", malformed_prediction)
    )
    products = explode_ranked_products(parsed).select(
        "log_key",
        "rank",
        "logged_at",
        "basket_key",
        "product_id",
        "product_name",
        "score",
    )
    store = Store(spark, f"{resolve_output_dir(spark, out_dir)}/logged_answers")
    store.replace(
        {
            "products": products,
            "quarantine": parsed.filter("not is_readable").select(*log.columns),
        }
    )
    return store.read("products")


def replay_prediction_log(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: str = SERVED_RUN,
    registry: str | None = None,
) -> DataFrame:
    """Replay each logged request against a run and count the overlapping products, as a regression check.

    Responses are compared by product name because the logged IDs come from runs that no longer exist.
    """
    run = load_run(spark, data_dir, run_id, registry)
    log = read_table(spark, data_dir, "prediction_log")
    validated = validate_requests(
        extract_logged_products(log), run.baskets(), HotKeys.of(log, "basket_key")
    )
    return rank_requests(
        validated.select("log_key", "top_n", "status", "logged", "features"),
        run.catalogue,
    ).select(
        "log_key",
        "status",
        size("logged").alias("n_logged"),
        size("top").alias("n_replayed"),
        size(array_intersect("logged", "top.product_name")).alias("n_common"),
    )


def logged_uptake(
    spark: SparkSession, data_dir: str, *, within_hours: int = 24
) -> DataFrame:
    """Measure per month how often a recommended product was already in the basket or was added soon afterwards.

    `uptake` is the fraction of recommendations added within `within_hours`, excluding those already in the basket.
    """
    log = read_table(spark, data_dir, "prediction_log")
    exploded_products = posexplode_outer("logged").alias("place", "product")
    recommendations = extract_logged_products(log).select(
        "basket_key", "logged_at", exploded_products
    )
    lines = filter_valid_lines(read_table(spark, data_dir, "basket_lines"))
    first_added = lines.groupBy(*PAIR_KEY).agg(F.min("created_at").alias("added_at"))
    delay = col("added_at") - col("logged_at")
    return (
        HotKeys.of(log, "basket_key")
        .join(recommendations, first_added, PAIR_KEY, "left")
        .groupBy(trunc(to_date("logged_at"), "month").alias("month"))
        .agg(
            count_if(coalesce("place", lit(0)) == 0).alias("n_answers"),
            count("product").alias("n_offers"),
            count_if(delay <= timedelta(0)).alias("n_held"),
            count_if(
                (delay > timedelta(0)) & (delay <= timedelta(hours=within_hours))
            ).alias("n_taken"),
        )
        .withColumn("uptake", try_divide("n_taken", col("n_offers") - col("n_held")))
    )


def request_basket_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's basket contents as of the request time, using the export and the change feed."""
    requests = read_table(spark, data_dir, "predict_requests")
    lines = filter_valid_lines(read_all_lines(spark, data_dir))
    return basket_contents_as_of_request(
        checkpoint(deduplicate_requests(requests)), lines
    )
