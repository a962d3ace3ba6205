"""Fold-in: compute features for baskets unseen in training, keeping the run's product factors fixed."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from pannier.functions.arrays import (
    from_matrix,
    list_parent_indices,
    list_values,
    sigmoid,
    iter_slices,
    softplus,
    to_matrix,
)
from pannier.functions.vectors import vector_mean
from pannier.models.run import Run
from pannier.operators.catalogue import (
    Catalogue,
    Columns,
    KernelOutput,
    Shard,
    elementwise_sum,
)
from pannier.operators.joins import join_products, over_all_tasks
from pannier.operators.lines import distinct_pairs
from pannier.session import checkpoint

L2_PENALTY = 0.01

_RELATIVE_TOLERANCE = 1e-5
MAX_STEPS = 200

# Layout of the optimiser state (the `search` column): the best loss so far, an upper bound on its
# optimality gap, the k features that achieved it, and the k candidate features to evaluate next.
_LOSS, _GAP, _BEST = 0, 1, 2


def average_features(lines: DataFrame, run: Run) -> DataFrame:
    """Return each unseen basket's `products` and the mean `features` of its `n_known` trained products."""
    return (
        _get_new_basket_pairs(lines, run, "left")
        .groupBy("basket_key")
        .agg(
            collect_list("product").alias("products"),
            count("bias").alias("n_known"),
            when(count("bias") > 0, vector_mean("features", run.catalogue.k)).alias(
                "features"
            ),
        )
    )


def fit_features(lines: DataFrame, run: Run, penalty: float = L2_PENALTY) -> DataFrame:
    """Fit `features` for each unseen basket by minimising its exact pairwise loss plus an L2 penalty.

    Each basket is a small strictly convex problem, solved by Newton's method until its gradient
    guarantees that `loss` is within 0.001% of the minimum.
    """
    catalogue = Catalogue.of(run.trained_products())
    k = catalogue.k
    basket_products = sort_array(collect_list(struct("product", "features", "bias")))
    baskets = (
        _get_new_basket_pairs(lines, run, "inner")
        .groupBy("basket_key")
        .agg(count("*").alias("n_products"), basket_products.alias("held"))
        .filter(col("n_products") < catalogue.size)
        .selectExpr(
            "basket_key",
            "n_products",
            "held.product as products",
            "flatten(held.features) as factors",
            "held.bias",
        )
        .transform(over_all_tasks)
        .withColumn("search", lit([np.inf, np.inf, *[0.0] * (2 * k)]))
    )
    if catalogue.is_sharded:
        fitted = _optimise_distributed(baskets, catalogue, penalty)
    else:
        schema = "basket_key string, n_products bigint, search array<double>"
        fitted = catalogue.scan(
            baskets, partial(_optimise_local, penalty=penalty), schema
        )
    state = col("search")
    return fitted.select(
        "basket_key",
        "n_products",
        F.slice(state, _BEST + 1, k).alias("features"),
        state[_LOSS].alias("loss"),
    )


def _get_new_basket_pairs(lines: DataFrame, run: Run, how: str) -> DataFrame:
    """Return the distinct basket-product pairs of unseen baskets, joined to the trained products."""
    pairs = distinct_pairs(lines).join(run.trained_baskets(), "basket_key", "left_anti")
    return join_products(pairs, run.trained_products(), how)


def _optimise_local(
    batches: Iterable[pa.RecordBatch], shard: Shard, penalty: float
) -> Iterator[Columns]:
    for chunk in shard.chunks(batches):
        state = to_matrix(chunk["search"], _BEST + 2 * shard.k)
        for _ in range(MAX_STEPS):
            unconverged = np.flatnonzero(
                state[:, _GAP]
                >= _RELATIVE_TOLERANCE * state[:, _LOSS] + np.finfo(float).tiny
            )
            if not len(unconverged):
                break
            baskets = chunk.take(unconverged)
            loss_terms = _compute_loss_terms(
                baskets, state[unconverged, -shard.k :], shard
            )
            state[unconverged] = _newton_step(
                baskets, state[unconverged], loss_terms, shard.size, penalty
            )
        else:
            raise RuntimeError(
                f"The features of some baskets did not converge in {MAX_STEPS} steps"
            )
        yield {
            "basket_key": chunk["basket_key"],
            "n_products": chunk["n_products"],
            "search": from_matrix(state),
        }


def _optimise_distributed(
    baskets: DataFrame, catalogue: Catalogue, penalty: float
) -> DataFrame:
    """Run the iterations of `_optimise_local` as Spark jobs, each summing the loss terms across all shards."""
    k, n_trained = catalogue.k, catalogue.size

    def compute_shard_terms(chunk: pa.RecordBatch, shard: Shard) -> Columns:
        return {
            "sums": from_matrix(
                _compute_loss_terms(
                    chunk, to_matrix(chunk["search"], _BEST + 2 * k)[:, -k:], shard
                )
            )
        }

    def update_state(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state = to_matrix(batch["search"], _BEST + 2 * k)
            loss_terms = to_matrix(batch["sums"], 1 + k + k * k)
            next_state = from_matrix(
                _newton_step(batch, state, loss_terms, n_trained, penalty)
            )
            yield batch.drop_columns(["search", "sums"]).append_column(
                "search", next_state
            )

    is_unconverged = col("search")[_GAP] >= _RELATIVE_TOLERANCE * col("search")[
        _LOSS
    ] + float(np.finfo(float).tiny)
    for _ in range(MAX_STEPS):
        baskets = checkpoint(baskets)
        if baskets.filter(is_unconverged).isEmpty():
            return baskets
        with_loss_terms = catalogue.annotate(
            baskets.filter(is_unconverged),
            compute_shard_terms,
            [KernelOutput("sums", "array<double>", elementwise_sum)],
        )
        baskets = with_loss_terms.mapInArrow(update_state, baskets.schema).union(
            baskets.filter(~is_unconverged)
        )
    raise RuntimeError(
        f"The features of some baskets did not converge in {MAX_STEPS} steps"
    )


def _compute_loss_terms(
    baskets: pa.RecordBatch, features: np.ndarray, shard: Shard
) -> np.ndarray:
    """Sum each basket's loss, gradient and Hessian at `features` over its pairwise comparisons with this shard."""
    k, neg_factors = shard.k, shard.factors.T
    rows = list_parent_indices(baskets["products"])
    pos_factors = list_values(baskets["factors"]).reshape(-1, k)
    pos_scores = (features[rows] * pos_factors).sum(axis=1) + list_values(
        baskets["bias"]
    )
    neg_scores = np.where(
        shard.marks(baskets["products"]), -np.inf, features @ shard.factors + shard.bias
    )

    loss_terms = np.zeros((len(features), 1 + k + k * k))
    for chunk in iter_slices(len(rows), shard.chunk_rows):
        score_diff = neg_scores[rows[chunk]] - pos_scores[chunk, None]
        pos_chunk = pos_factors[chunk]
        grad_weights = sigmoid(score_diff)
        hess_weights = grad_weights * (1 - grad_weights)
        gradient = (
            grad_weights @ neg_factors
            - grad_weights.sum(axis=1, keepdims=True) * pos_chunk
        )

        # Sum of hess_weights * (neg - pos)(neg - pos)', expanded to avoid materialising the pairwise differences.
        cross_terms = (
            pos_chunk[:, :, None]
            * (
                0.5 * hess_weights.sum(axis=1, keepdims=True) * pos_chunk
                - hess_weights @ neg_factors
            )[:, None, :]
        )
        per_pair = [
            softplus(score_diff).sum(axis=1),
            gradient,
            (cross_terms + cross_terms.swapaxes(1, 2)).reshape(-1, k * k),
        ]
        basket_indices, starts = np.unique(rows[chunk], return_index=True)
        loss_terms[basket_indices] += np.add.reduceat(np.column_stack(per_pair), starts)
        neg_hessian = (
            shard.factors * np.add.reduceat(hess_weights, starts)[:, None, :]
        ) @ neg_factors
        loss_terms[basket_indices, 1 + k :] += neg_hessian.reshape(-1, k * k)
    return loss_terms


def _newton_step(
    baskets: pa.RecordBatch,
    state: np.ndarray,
    loss_terms: np.ndarray,
    n_trained: int,
    penalty: float,
) -> np.ndarray:
    """Take a Newton step from each candidate that lowered the loss; otherwise backtrack halfway to the best features."""
    best, candidate = np.hsplit(state[:, _BEST:], 2)
    k = candidate.shape[1]
    n_positives = baskets["n_products"].to_numpy()
    means = loss_terms / (n_positives * (n_trained - n_positives))[:, None]
    loss = means[:, 0] + penalty * (candidate**2).sum(axis=1)
    gradient = means[:, 1 : 1 + k] + 2 * penalty * candidate
    hessian = means[:, 1 + k :].reshape(-1, k, k) + 2 * penalty * np.eye(k)

    next_candidate = candidate - np.linalg.solve(hessian, gradient[:, :, None])[:, :, 0]
    accepted_state = np.column_stack(
        [loss, (gradient**2).sum(axis=1) / (4 * penalty), candidate, next_candidate]
    )
    backtracked_state = np.column_stack(
        [state[:, :_BEST], best, (best + candidate) / 2]
    )
    return np.where(
        (loss < state[:, _LOSS])[:, None], accepted_state, backtracked_state
    )
