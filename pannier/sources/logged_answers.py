"""Parse the JSON responses in the `prediction` column of the legacy prediction log.

A response is `{"product_name": {"41": "milk"}, "score": {"41": 4.2}}`, with entries keyed by product
id. Older responses are keyed by row number and add `"product_id": {"7": 41.0}`. Responses are parsed
as variants, which, unlike a fixed schema, distinguish the string "7" from the number 7.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    expr,
    isnull,
    map_entries,
    map_values,
    schema_of_variant,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

_PRODUCTS_TYPE = "array<struct<product_id:bigint,product_name:string,score:double>>"


def parse_answers(log: DataFrame) -> DataFrame:
    """Add `is_readable` and `top`, the response's products by descending score (empty if it cannot be parsed)."""
    # Spark re-evaluates an expression at each reference inside a lambda, so each step passes its results to the next.
    entries = map_entries(_valid_product_names())
    for step in (
        _lookup_entry_fields,
        _parse_numeric_fields,
        _to_product_struct,
        _to_sortable_struct,
    ):
        entries = transform(entries, step)
    top_products = coalesce(
        sort_array(entries)["product"], array().cast(_PRODUCTS_TYPE)
    )
    return _parse_json_objects(log).select(
        *log.columns, "is_readable", top_products.alias("top")
    )


def extract_logged_products(log: DataFrame) -> DataFrame:
    """Replace `prediction` with `logged`, the distinct product names in the response."""
    names = coalesce(
        array_distinct(map_values(_valid_product_names()).cast("array<string>")),
        array(),
    )
    return _parse_json_objects(log).select(
        *log.drop("prediction").columns, names.alias("logged")
    )


def _parse_json_objects(log: DataFrame) -> DataFrame:
    """Add `is_readable` and the three JSON objects as maps of variants. Duplicate keys keep their last value."""
    # The parser has no per-call option for duplicate keys, and would otherwise reject valid JSON as malformed.
    log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores anything after the first value, so wrap the input in an array with a sentinel it cannot forge.
    # The sentinel is parsed as the second element only if the input is exactly one complete value.
    sentinel = "sha2(prediction, 256)"
    values = f"""cast(try_parse_json('[' || prediction || ',"' || {sentinel} || '"]') as array<variant>) as _values"""
    document = f"if(array_size(_values) = 2 and try_cast(get(_values, 1) as string) = {sentinel}, _values[0], null)"
    objects = (
        f"try_variant_get({document}, '$.{name}', 'map<string,variant>') as _{name}"
        for name in ("product_id", "product_name", "score")
    )
    return log.selectExpr("*", values).selectExpr(
        "*", f"{document} is not null as is_readable", *objects
    )


def _valid_product_names() -> Column:
    return expr(
        "map_filter(_product_name, (entry, value) -> schema_of_variant(value) = 'STRING')"
    )


def _lookup_entry_fields(entry: Column) -> Column:
    fields = (
        try_element_at(f"_{name}", entry["key"]).alias(name)
        for name in ("product_id", "score")
    )
    return struct(
        entry["key"].alias("key"), entry["value"].cast("string").alias("name"), *fields
    )


def _parse_numeric_fields(entry: Column) -> Column:
    def cast_numeric(value: Column, data_type: str) -> Column:
        return when(
            schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
            value.try_cast(data_type),
        )

    decimal_type = "decimal(38,18)"
    code = when(isnull("_product_id"), entry["key"].try_cast(decimal_type)).otherwise(
        cast_numeric(entry["product_id"], decimal_type)
    )
    return struct(
        code.alias("code"),
        entry["name"].alias("name"),
        cast_numeric(entry["score"], "double").alias("score"),
    )


def _to_product_struct(entry: Column) -> Column:
    integer_code = entry["code"].try_cast("bigint")
    product_id = when(entry["code"] == integer_code, integer_code).alias("product_id")
    return struct(
        product_id, entry["name"].alias("product_name"), entry["score"].alias("score")
    )


def _to_sortable_struct(product: Column) -> Column:
    """Prepend sort keys that order products by score descending and then by id, with nulls last."""
    score = product["score"]
    return struct(
        score.isNull(), -score, product["product_id"].isNull(), product.alias("product")
    )
