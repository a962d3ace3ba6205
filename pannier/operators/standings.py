"""Score and rank each basket's held-out products against the full catalogue.

Ranks are computed by counting higher-ranked products, which avoids a sort. A product without factors
gets the basket's lowest score, or 0 if no product has factors. A *negative* is an encoded product that
appears in neither the basket's training set nor its test set.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_set,
    inline,
    lit,
    sort_array,
    struct,
)

from pannier.functions.arrays import (
    list_parent_indices,
    list_sizes,
    list_values,
    iter_slices,
    softplus,
    to_list_array,
)
from pannier.operators.catalogue import (
    Catalogue,
    Columns,
    KernelOutput,
    Shard,
    elementwise_max,
    elementwise_sum,
)
from pannier.operators.joins import over_all_tasks

_SCORE_LOOKUP_RESULTS = [
    KernelOutput("lowest", "double", F.min),
    KernelOutput("own_score", "array<double>", elementwise_max),
    KernelOutput("own_id", "array<bigint>", elementwise_max),
]
_RANK_COUNT_RESULTS = [
    KernelOutput("score", "array<double>", elementwise_max),
    KernelOutput("n_ahead", "array<bigint>", elementwise_sum),
    KernelOutput("n_beaten", "array<bigint>", elementwise_sum),
    KernelOutput("n_negative", "bigint", F.sum),
]


def build_holdout_baskets(
    test: DataFrame, train_baskets: DataFrame | None = None
) -> DataFrame:
    """Return one row per test basket with its distinct `held_out` products, their `rating` and its training `products`.

    Ratings are null if `test` has no `rating` column. `train_baskets` is only needed for metrics that use negatives.
    """
    rating = (
        col("rating")
        if "rating" in test.columns
        else lit(None).cast("double").alias("rating")
    )
    baskets = (
        test.groupBy("basket_key")
        .agg(sort_array(collect_set(struct("product", rating))).alias("pairs"))
        .selectExpr("basket_key", "pairs.product as held_out", "pairs.rating as rating")
    )
    if train_baskets is None:
        return baskets.withColumn("products", array().cast("array<string>"))
    return baskets.join(train_baskets, "basket_key", "left")


def score_holdout_pairs(
    holdout: DataFrame, baskets: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Return `(basket_key, product, rating, score)` for every held-out pair."""
    scored = catalogue.annotate(
        join_basket_features(holdout, baskets),
        _lookup_shard_scores,
        _SCORE_LOOKUP_RESULTS,
        ["features", "products"],
    )
    pairs = scored.select(
        "basket_key", "lowest", inline(arrays_zip("held_out", "rating", "own_score"))
    )
    score_expr = "greatest(own_score, if(lowest = double('inf'), 0, lowest)) as score"
    return pairs.selectExpr("basket_key", "held_out as product", "rating", score_expr)


def rank_holdout_pairs(
    holdout: DataFrame, baskets: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Return each held-out pair's `score`, `rank` and how many of its `n_negative` negatives score lower (`n_beaten`).

    The rank is null for products missing from the dictionary.
    """
    rows = join_basket_features(holdout, baskets)
    if catalogue.is_sharded:
        rows = catalogue.annotate(rows, _lookup_shard_scores, _SCORE_LOOKUP_RESULTS)
    drop_columns = [
        "features",
        "products",
        *(output.name for output in _SCORE_LOOKUP_RESULTS),
    ]
    rank_counts = catalogue.annotate(
        rows, _compute_rank_counts, _RANK_COUNT_RESULTS, drop_columns
    )
    per_pair = inline(arrays_zip("held_out", "rating", "score", "n_ahead", "n_beaten"))
    return rank_counts.select("basket_key", "n_negative", per_pair).selectExpr(
        "basket_key",
        "held_out as product",
        "rating",
        "score",
        "int(n_ahead + 1) as rank",
        "n_beaten",
        "n_negative",
    )


def compute_pairwise_losses(baskets: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Compute each basket's exact ranking loss over all (positive, negative) pairs of trained products."""
    outputs = [
        KernelOutput("n_products", "bigint", F.sum),
        KernelOutput("n_lacking", "bigint", F.sum),
        KernelOutput("total_loss", "double", F.sum),
        KernelOutput("n_misordered", "bigint", F.sum),
    ]
    rows = over_all_tasks(
        baskets.selectExpr("basket_key", "features", "products as held_out")
    )
    if catalogue.is_sharded:
        rows = catalogue.annotate(rows, _lookup_shard_scores, _SCORE_LOOKUP_RESULTS)
    drop_columns = [
        "features",
        "held_out",
        *(output.name for output in _SCORE_LOOKUP_RESULTS),
    ]
    return (
        catalogue.annotate(rows, _sum_losses, outputs, drop_columns)
        .filter("n_products > 0 and n_lacking > 0")
        .selectExpr(
            "basket_key",
            "n_products",
            "total_loss / (n_products * n_lacking) as loss",
            "n_misordered",
        )
    )


def join_basket_features(holdout: DataFrame, baskets: DataFrame) -> DataFrame:
    return holdout.join(baskets.select("basket_key", "features"), "basket_key", "left")


def negatives(chunk: pa.RecordBatch, shard: Shard) -> np.ndarray:
    """Return a basket-by-product mask that is true where the product is a negative for the basket."""
    return ~(shard.marks(chunk["products"]) | shard.marks(chunk["held_out"]))


def _lookup_shard_scores(
    chunk: pa.RecordBatch, shard: Shard, scores: np.ndarray | None = None
) -> Columns:
    """Return each basket's lowest score and the scores and ids of its held-out products within this shard."""
    scores = shard.scores(chunk["features"]) if scores is None else scores
    rows, columns = shard.locate(chunk["held_out"])
    sizes = list_sizes(chunk["held_out"])
    return {
        "lowest": pa.array(scores.min(axis=1, where=shard.is_trained, initial=np.inf)),
        "own_score": to_list_array(
            np.where(columns >= 0, scores[rows, columns], -np.inf), sizes
        ),
        "own_id": to_list_array(pa.array(shard.ids[columns], mask=columns < 0), sizes),
    }


def _lookup_catalogue_scores(
    chunk: pa.RecordBatch, shard: Shard, scores: np.ndarray
) -> Columns | pa.RecordBatch:
    """Return `_lookup_shard_scores` for the full catalogue, reusing an earlier scan's merged results if sharded."""
    return (
        chunk
        if "own_score" in chunk.schema.names
        else _lookup_shard_scores(chunk, shard, scores)
    )


def _compute_rank_counts(chunk: pa.RecordBatch, shard: Shard) -> Columns:
    scores = shard.scores(chunk["features"])
    lookup = _lookup_catalogue_scores(chunk, shard, scores)
    rows = list_parent_indices(chunk["held_out"])
    min_scores = np.nan_to_num(lookup["lowest"].to_numpy(), posinf=0.0)
    scores[:, ~shard.is_trained] = min_scores[:, None]
    holdout_scores = np.maximum(list_values(lookup["own_score"]), min_scores[rows])
    nullable_ids = pc.list_flatten(lookup["own_id"])
    holdout_ids = nullable_ids.fill_null(0).to_numpy()
    is_negative = negatives(chunk, shard)

    n_ranked_above, n_negatives_below = np.zeros((2, len(rows)), np.int64)
    for batch in iter_slices(len(rows), shard.chunk_rows):
        candidate_scores = scores[rows[batch]]
        target_scores = holdout_scores[batch, None]
        wins_tie = (candidate_scores == target_scores) & (
            shard.ids < holdout_ids[batch, None]
        )
        n_ranked_above[batch] = np.count_nonzero(
            (candidate_scores > target_scores) | wins_tie, axis=1
        )
        n_negatives_below[batch] = np.count_nonzero(
            (candidate_scores < target_scores) & is_negative[rows[batch]], axis=1
        )

    sizes = list_sizes(chunk["held_out"])
    return {
        "score": to_list_array(holdout_scores, sizes),
        "n_ahead": to_list_array(
            pc.if_else(nullable_ids.is_valid(), n_ranked_above, None), sizes
        ),
        "n_beaten": to_list_array(n_negatives_below, sizes),
        "n_negative": np.count_nonzero(is_negative, axis=1),
    }


def _sum_losses(chunk: pa.RecordBatch, shard: Shard) -> Columns:
    scores = shard.scores(chunk["features"])
    positive_scores = list_values(
        _lookup_catalogue_scores(chunk, shard, scores)["own_score"]
    )
    rows = list_parent_indices(chunk["held_out"])[positive_scores > -np.inf]
    positive_scores = positive_scores[positive_scores > -np.inf]
    is_positive = shard.marks(chunk["held_out"]) & shard.is_trained
    is_negative = shard.is_trained & ~is_positive
    scores[:, ~shard.is_trained] = 0.0

    total_loss = np.zeros(chunk.num_rows)
    n_misordered = np.zeros(chunk.num_rows, np.int64)
    for batch in iter_slices(len(rows), shard.chunk_rows):
        score_diff = scores[rows[batch]] - positive_scores[batch, None]
        negative_mask = is_negative[rows[batch]]
        np.add.at(
            total_loss, rows[batch], (softplus(score_diff) * negative_mask).sum(axis=1)
        )
        np.add.at(
            n_misordered,
            rows[batch],
            np.count_nonzero((score_diff >= 0) & negative_mask, axis=1),
        )
    return {
        "n_products": np.count_nonzero(is_positive, axis=1),
        "n_lacking": np.count_nonzero(is_negative, axis=1),
        "total_loss": total_loss,
        "n_misordered": n_misordered,
    }
