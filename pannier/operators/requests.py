"""Recommendation request handling and response log records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    sort_array,
    struct,
    when,
)

from pannier.operators.catalogue import Catalogue
from pannier.operators.joins import HotKeys
from pannier.operators.lines import PAIR_KEY
from pannier.operators.scoring import TOP_TYPE, explode_ranked_products, top_products
from pannier.operators.timeline import with_latest_event
from pannier.session import checkpoint
from pannier.settings import DEFAULT_TOP_N

OK = "ok"
UNKNOWN_BASKET = "unknown_basket"
INVALID_TOP_N = "invalid_top_n"
NO_MODEL = "no_model"

REQUEST_COLUMNS = ["request_id", "basket_key", "top_n", "requested_at"]
RESPONSE_COLUMNS = [
    "request_id",
    "rank",
    "basket_key",
    "top_n",
    "status",
    "product_id",
    "product_name",
    "score",
]


class UnknownBasketError(LookupError):
    """Raised when a request references a basket that has no encoded ID in the run."""


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop redelivered requests, keeping one row per `request_id`."""
    return requests.dropDuplicates(["request_id"])


def validate_requests(
    requests: DataFrame, baskets: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join requests to the run's encoded `baskets`, fill in the default `top_n`, and add a validation `status`."""
    status = (
        when(isnull("basket_id"), UNKNOWN_BASKET)
        .when(col("top_n") < 0, INVALID_TOP_N)
        .otherwise(OK)
    )
    joined = hot_keys.join(requests, baskets, ["basket_key"], "left")
    return joined.withColumns(
        {"top_n": coalesce("top_n", lit(DEFAULT_TOP_N)), "status": status}
    )


def require_known_baskets(validated: DataFrame) -> None:
    """Raise `UnknownBasketError` if any validated request references an unknown basket."""
    unknown = validated.filter(col("status") == UNKNOWN_BASKET).first()
    if unknown is not None:
        raise UnknownBasketError(
            f"Request {unknown.request_id} names the unknown basket {unknown.basket_key!r}"
        )


def rank_requests(validated: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Add `top`, the recommended products for each validated request. Rejected requests get an empty list."""
    return top_products(
        validated, catalogue, when(col("status") == OK, col("top_n")).otherwise(0)
    )


def build_log_records(ranked: DataFrame, run_id: str | None) -> DataFrame:
    """Build one log record per request with its fields, run ID, status and `prediction` (null if rejected)."""
    prediction = when(col("status") == OK, format_response(col("top")))
    run_id_literal = lit(run_id).cast("string")
    return ranked.select(
        *REQUEST_COLUMNS,
        run_id_literal.alias("run_id"),
        "status",
        prediction.alias("prediction"),
    )


def build_rejection_records(requests: DataFrame, status: str) -> DataFrame:
    """Build log records that reject all `requests` with `status`, without using a model run."""
    rejection_cols = {"status": lit(status), "top": lit(None).cast(TOP_TYPE)}
    return build_log_records(
        requests.fillna(DEFAULT_TOP_N, ["top_n"]).withColumns(rejection_cols), None
    )


def format_response(top: Column) -> Column:
    """Convert a top-N list to the response format: `product_name` and `score` maps keyed by string product ID."""
    product_ids = top["product_id"].cast("array<string>")
    return struct(
        *(
            map_from_arrays(product_ids, top[field]).alias(field)
            for field in ("product_name", "score")
        )
    )


def flatten_records(records: DataFrame) -> DataFrame:
    """Return one row per recommended product, in logged order. A record with no products yields one row of rank 0."""
    recommendations = arrays_zip(
        map_keys("prediction.score").cast("array<bigint>").alias("product_id"),
        map_values("prediction.product_name").alias("product_name"),
        map_values("prediction.score").alias("score"),
    )
    return explode_ranked_products(
        records.withColumn("top", recommendations).drop("prediction"), keep_empty=True
    )


def basket_contents_as_of_request(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the basket contents and last addition time as of each request. `requests` must be checkpointed.

    Requests are never joined directly to lines. Contents come from a per-basket array of product
    first-seen timestamps, and the last addition from an as-of lookup.
    """
    dated_lines = lines.select(*PAIR_KEY, "created_at").filter("created_at is not null")
    line_hot_keys, request_hot_keys = (
        HotKeys.of(df, "basket_key") for df in (dated_lines, requests)
    )
    requested_baskets = requests.select("basket_key").distinct()
    additions = checkpoint(
        line_hot_keys.join(
            dated_lines, requested_baskets, ["basket_key"], "left_semi"
        ).distinct()
    )
    histories = (
        additions.groupBy(*PAIR_KEY)
        .agg(F.min("created_at").alias("since"))
        .groupBy("basket_key")
        .agg(sort_array(collect_list(struct("product", "since"))).alias("history"))
    )
    with_last_added = with_latest_event(
        requests, additions, ["basket_key"], "requested_at", "created_at"
    )
    products_as_of = F.filter(
        "history", lambda entry: entry["since"] <= col("requested_at")
    )["product"]
    return (
        request_hot_keys.join(with_last_added, histories, ["basket_key"], "left")
        .withColumn("products", coalesce(products_as_of, array().cast("array<string>")))
        .selectExpr(
            "request_id",
            "basket_key",
            "bigint(size(products)) as n_products",
            "products",
            "created_at as last_added_at",
        )
    )
