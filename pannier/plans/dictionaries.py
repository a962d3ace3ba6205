"""Jobs that dictionary-encode baskets, owners and products as integer ids."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pannier.operators.encoding import (
    BASKET,
    PRODUCT,
    build_dictionaries,
    compare_dictionaries,
    encode,
    union_dictionaries,
    assign_new_codes,
)
from pannier.operators.joins import HotKeys
from pannier.operators.lines import count_invalid_lines, filter_valid_lines
from pannier.session import resolve_output_dir, run_concurrently
from pannier.settings import PREVIOUS_RUN, SERVED_RUN
from pannier.sinks.registry import save_dictionaries
from pannier.sources.runs import load_run
from pannier.sources.tables import read_all_lines, read_table

log = logging.getLogger(__name__)


def fit_dictionaries(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: str = "latest",
    out_dir: str | None = None,
) -> DataFrame:
    """Assign zero-based ids to the distinct baskets, owners and products in code point order, and save the result.

    Returns the saved entries as `(kind, value, id, n_lines)`.
    """
    dictionaries = build_dictionaries(
        filter_valid_lines(read_table(spark, data_dir, "basket_lines"))
    )
    return union_dictionaries(
        save_dictionaries(dictionaries, resolve_output_dir(spark, out_dir), run_id)
    )


def preprocess_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: str = "latest",
    out_dir: str | None = None,
) -> DataFrame:
    """Add `basket_id`, `user_id` and `product_id` to every valid line, and save the three dictionaries."""
    raw_lines = read_table(spark, data_dir, "basket_lines")
    lines, out_dir = filter_valid_lines(raw_lines), resolve_output_dir(spark, out_dir)
    n_ignored, dictionaries, hot_keys = run_concurrently(
        spark,
        lambda: count_invalid_lines(raw_lines),
        lambda: save_dictionaries(build_dictionaries(lines), out_dir, run_id),
        lambda: HotKeys.of(lines, "basket_key", "owner_key"),
    )
    log.info("Ignoring %d lines without a basket, owner or product", n_ignored)
    return encode(lines, dictionaries, hot_keys)


def extend_dictionaries(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: str = SERVED_RUN,
    registry: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Assign ids to baskets and products missing from a run's dictionaries, preserving existing ids.

    The run's factors remain valid for the extended dictionaries, which are saved separately as
    `<run_id>-extended`. Returns `(kind, value, id, is_new)`.
    """
    run = load_run(spark, data_dir, run_id, registry)
    existing = {kind: run.codes(kind) for kind in (BASKET, PRODUCT)}
    added = assign_new_codes(
        existing, filter_valid_lines(read_all_lines(spark, data_dir))
    )
    extended = {
        kind: existing[kind]
        .withColumn("is_new", lit(False))
        .union(added[kind].withColumn("is_new", lit(True)))
        for kind in existing
    }
    return union_dictionaries(
        save_dictionaries(
            extended, resolve_output_dir(spark, out_dir), f"{run_id}-extended"
        )
    )


def dictionary_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    old_run_id: str = PREVIOUS_RUN,
    new_run_id: str = SERVED_RUN,
    registry: str | None = None,
) -> DataFrame:
    """Map ids from one run to another, so consumers can migrate stored ids that retraining may have changed."""
    old_run, new_run = (
        load_run(spark, data_dir, run_id, registry)
        for run_id in (old_run_id, new_run_id)
    )
    return compare_dictionaries(old_run.dictionaries, new_run.dictionaries)
