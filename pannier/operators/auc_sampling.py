"""Estimate per-basket AUC by negative sampling when scoring the full catalogue is too expensive.

Products are indexed once, trained products first, and each basket samples indices. Every catalogue shard generates
the same samples and scores only those it contains, so the estimate is independent of sharding.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_union, coalesce, isnull

from pannier.functions.arrays import (
    list_parent_indices,
    list_sizes,
    list_values,
    to_list_array,
    to_matrix,
)
from pannier.functions.draws import random_bits
from pannier.operators.catalogue import (
    Catalogue,
    Columns,
    KernelOutput,
    Shard,
    elementwise_max,
)
from pannier.operators.numbering import number_rows
from pannier.operators.standings import join_basket_features
from pannier.settings import SEED

_LOOKUP_OUTPUTS = [
    KernelOutput("own_score", "array<double>", elementwise_max),
    KernelOutput("taken", "array<bigint>", elementwise_max),
]
_SAMPLING_OUTPUTS = [
    KernelOutput("n_beaten", "bigint", F.sum),
    KernelOutput("is_above_lowest", "array<boolean>", elementwise_max),
    KernelOutput("n_drawable", "bigint", F.max),
    KernelOutput("n_negative", "bigint", F.max),
]
_SCORE_BATCH_SIZE = 2**20


def sampled_basket_auc(
    holdout: DataFrame,
    baskets: DataFrame,
    products: DataFrame,
    n_draws: int,
    seed: int = SEED,
) -> DataFrame:
    """Return an unbiased `auc` estimate per basket from `n_draws` sampled negatives; null if it has no negatives.

    Untrained negatives need no sampling: they tie for the lowest score, so a positive outranks all or none of them.
    """
    indexed_products = number_rows(
        products.withColumn("is_cold", isnull("bias")),
        ["is_cold", "product_id"],
        "number",
    )
    catalogue = Catalogue.of(
        indexed_products.selectExpr(
            "number as product_id", "product", "features", "bias"
        )
    )
    product_counts = {
        "n_trained": indexed_products.filter("not is_cold").count(),
        "n_products": catalogue.size,
    }

    all_basket_products = array_union("held_out", coalesce("products", array()))
    eval_df = join_basket_features(holdout.drop("rating"), baskets).withColumns(
        {
            "products": all_basket_products,
            "seed": random_bits(seed, "negatives", "basket_key"),
        }
    )
    if catalogue.is_sharded:
        eval_df = catalogue.annotate(eval_df, _look_up_basket_products, _LOOKUP_OUTPUTS)
    drop_cols = ["held_out", "products", "features", "seed", "own_score", "taken"]
    counts_df = catalogue.annotate(
        eval_df,
        partial(_sample_negatives, n_draws=n_draws, **product_counts),
        _SAMPLING_OUTPUTS,
        drop_cols,
    )
    sampled_term = f"n_beaten / {n_draws} * n_drawable"
    untrained_term = (
        "size(array_remove(is_above_lowest, false)) * (n_negative - n_drawable)"
    )
    auc_expr = f"try_divide({sampled_term} + {untrained_term}, size(is_above_lowest) * n_negative) as auc"
    return counts_df.selectExpr("basket_key", auc_expr)


def _score_selected_columns(
    features: np.ndarray, columns: np.ndarray, shard: Shard
) -> np.ndarray:
    """Score each row against only its selected `columns`, at a cost independent of catalogue size."""
    scores = np.zeros((len(features), columns.shape[1]))
    for feature, factor in zip(features.T, shard.factors):
        scores += feature[:, None] * factor[columns]
    return scores + shard.bias[columns]


def _look_up_basket_products(chunk: pa.RecordBatch, shard: Shard) -> Columns:
    """Return each basket's held-out scores and the indices of all its products, where present in this shard."""
    rows, columns = shard.locate(chunk["held_out"])
    scores = _score_selected_columns(
        to_matrix(chunk["features"], shard.k)[rows], columns[:, None], shard
    ).ravel()
    scores[(columns < 0) | ~shard.is_trained[columns]] = -np.inf
    _, product_columns = shard.locate(chunk["products"])
    return {
        "own_score": to_list_array(scores, list_sizes(chunk["held_out"])),
        "taken": to_list_array(
            np.where(product_columns < 0, -1, shard.ids[product_columns]),
            list_sizes(chunk["products"]),
        ),
    }


def _sample_negatives(
    chunk: pa.RecordBatch, shard: Shard, n_draws: int, n_trained: int, n_products: int
) -> Columns:
    lookup = (
        chunk
        if "own_score" in chunk.schema.names
        else _look_up_basket_products(chunk, shard)
    )
    features = to_matrix(chunk["features"], shard.k)
    basket_rows = np.arange(chunk.num_rows)
    positive_rows = list_parent_indices(chunk["held_out"])
    positive_scores = list_values(lookup["own_score"])
    excluded_rows = list_parent_indices(lookup["taken"])
    excluded_ids = list_values(lookup["taken"])

    # Flatten the basket-by-trained-product matrix and sample by rank among eligible cells, skipping excluded ones.
    excluded_cells = np.sort(
        (excluded_rows * n_trained + excluded_ids)[
            (excluded_ids >= 0) & (excluded_ids < n_trained)
        ]
    )
    n_candidates = n_trained - np.bincount(
        excluded_cells // max(n_trained, 1), minlength=len(basket_rows)
    )
    quantiles = (
        np.arange(n_draws) + _hash_to_uniform(chunk["seed"].to_numpy(), n_draws)
    ) / n_draws
    ranks = (np.cumsum(n_candidates) - n_candidates)[:, None] + (
        quantiles * n_candidates[:, None]
    ).astype(np.int64)
    sampled_ids = (
        ranks
        + np.searchsorted(
            excluded_cells - np.arange(len(excluded_cells)), ranks, "right"
        )
        - basket_rows[:, None] * n_trained
    )

    columns = np.searchsorted(shard.ids, sampled_ids).clip(max=shard.size - 1)
    is_in_shard = (shard.ids[columns] == sampled_ids) & (n_candidates > 0)[:, None]
    n_concordant = (
        np.where(
            is_in_shard, _score_selected_columns(features, columns, shard), np.inf
        )[positive_rows]
        < positive_scores[:, None]
    ).sum(axis=1)
    is_above_lowest = n_concordant > 0
    unresolved = np.flatnonzero(
        ~is_above_lowest & (positive_scores > -np.inf) & (n_trained < n_products)
    )
    is_above_lowest[unresolved] = _exceeds_min_score(
        features[positive_rows[unresolved]], positive_scores[unresolved], shard
    )
    return {
        "n_beaten": np.bincount(positive_rows, n_concordant, len(basket_rows)).astype(
            np.int64
        ),
        "is_above_lowest": to_list_array(
            is_above_lowest, list_sizes(chunk["held_out"])
        ),
        "n_drawable": n_candidates,
        "n_negative": n_products
        - np.bincount(excluded_rows[excluded_ids >= 0], minlength=len(basket_rows)),
    }


def _exceeds_min_score(
    features: np.ndarray, scores: np.ndarray, shard: Shard
) -> np.ndarray:
    """Check whether each score exceeds some trained product's. Most resolve early, so batches start small and grow."""
    exceeds_min = np.zeros(len(scores), bool)
    start = 0
    while start < shard.size and not exceeds_min.all():
        unresolved = np.flatnonzero(~exceeds_min)
        columns = np.arange(
            start,
            min(
                shard.size,
                2 * start + 64,
                start + 1 + _SCORE_BATCH_SIZE // len(unresolved),
            ),
        )
        is_lower = (
            _score_selected_columns(features[unresolved], columns[None, :], shard)
            < scores[unresolved, None]
        )
        exceeds_min[unresolved], start = (is_lower & shard.is_trained[columns]).any(
            axis=1
        ), columns[-1] + 1
    return exceeds_min


def _hash_to_uniform(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate `count` uniform values in [0, 1) per 64-bit seed using multiply-shift hashing."""
    multipliers = np.random.default_rng(0).integers(
        2**64, size=count, dtype=np.uint64
    ) | np.uint64(1)
    return (seeds.view(np.uint64)[:, None] * multipliers >> np.uint64(32)) / 2.0**32
