"""Alternating least squares for implicit feedback (Hu, Koren and Volinsky, 2008).

MLlib's ALS requires 32-bit IDs and sends the features of all baskets containing a product to that
product's task, which for a popular product is most of the model. Here each block solves for its own
baskets and emits only per-product partial sums, so basket features are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from pannier.functions.arrays import from_matrix, quantize, iter_slices, to_matrix
from pannier.functions.vectors import vector_sum
from pannier.models.blocks import TrainingSet, starting_features
from pannier.models.run import Factors
from pannier.operators.catalogue import Catalogue, Shard
from pannier.session import checkpoint
from pannier.settings import SEED

# Each basket's normal equations have k * k entries, so blocks are solved in chunks of about this many entries.
_NUMBERS_PER_CHUNK = 2**18


@dataclass(frozen=True)
class ImplicitParams:
    """ALS hyperparameters. An observed basket-product pair has `1 + alpha` times the weight of an unobserved one."""

    k: int = 8
    alpha: float = 2.0
    lambda_reg: float = 1.0
    iterations: int = 6
    seed: int = SEED


def fit_implicit(
    training: TrainingSet, params: ImplicitParams = ImplicitParams()
) -> Factors:
    """Learn factors whose dot product is near 1 for observed pairs and near 0 otherwise. All biases are 0."""
    initial_factors = training.products.select(
        "product",
        starting_features(params.k, params.seed).alias("features"),
        lit(0.0).alias("bias"),
    )
    catalogue = Catalogue.of(initial_factors)
    blocks = checkpoint(training.in_blocks(training.baskets))
    for _ in range(params.iterations):
        kernel = partial(_sum_moments, params=params, gram=_compute_gram(catalogue))
        moment_sums = checkpoint(
            training.visit(
                blocks,
                catalogue,
                kernel,
                "product string, moments array<double>",
                held_only=True,
            )
            .groupBy("product")
            .agg(vector_sum("moments", params.k * (params.k + 1)).alias("moments"))
        )
        total_moments = [
            row.moments for row in moment_sums.filter("product is null").collect()
        ]
        solve = partial(
            _solve_products, params=params, of_all_baskets=np.ravel(total_moments)
        )
        catalogue = catalogue.revised(
            moment_sums.filter("product is not null").mapInArrow(
                solve, initial_factors.schema
            )
        )

    kernel = partial(
        _build_basket_factors, params=params, gram=_compute_gram(catalogue)
    )
    baskets = training.visit(
        blocks,
        catalogue,
        kernel,
        "basket_key string, features array<double>",
        held_only=True,
    )
    return Factors(baskets, catalogue.products)


def _compute_gram(catalogue: Catalogue) -> np.ndarray | None:
    """Sum the moments of a sharded catalogue. Return None if unsharded, since each block then sums them locally."""
    if not catalogue.is_sharded:
        return None
    k = catalogue.k

    def compute_batch_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "moments": from_matrix(
                        quantize(_compute_moments(to_matrix(batch["features"], k)))
                    )
                }
            )

    moments_df = catalogue.products.mapInArrow(
        compute_batch_moments, "moments array<double>"
    )
    return np.array(moments_df.agg(vector_sum("moments", k * (k + 1))).first()[0])


def _compute_moments(vectors: np.ndarray) -> np.ndarray:
    """Concatenate each vector with its flattened k * k outer product."""
    outer = vectors[:, :, None] * vectors[:, None, :]
    return np.hstack([vectors, outer.reshape(len(vectors), vectors.shape[1] ** 2)])


def _sum_by_group(
    group_ids: np.ndarray, member_indices: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the columns of `values` selected by `member_indices`, grouped by `group_ids`."""
    return np.column_stack(
        [np.bincount(group_ids, row[member_indices], n_groups) for row in values]
    )


def _solve_least_squares(
    observed_moments: np.ndarray, total_moments: np.ndarray, params: ImplicitParams
) -> np.ndarray:
    """Solve each row's normal equations from the moments summed over its observed pairs and over all fixed factors."""
    k = params.k
    normal_matrices = (
        total_moments[k:] + params.alpha * observed_moments[:, k:]
    ).reshape(-1, k, k) + params.lambda_reg * np.eye(k)
    return np.linalg.solve(
        normal_matrices, (1 + params.alpha) * observed_moments[:, :k, None]
    )[:, :, 0]


def _solve_baskets(
    block: pa.Table, shard: Shard, params: ImplicitParams, gram: np.ndarray | None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk of the block, yield the basket features and the row and column indices of the observed pairs."""
    moments = _compute_moments(shard.factors.T)
    total_moments = moments.sum(axis=0) if gram is None else gram
    moments = moments.T.copy()
    for chunk in iter_slices(block.num_rows, max(_NUMBERS_PER_CHUNK // params.k**2, 1)):
        products = block["products"][chunk]
        rows, columns = shard.locate(products)
        yield _solve_least_squares(
            _sum_by_group(rows, columns, moments, len(products)), total_moments, params
        ), rows, columns


def _build_basket_factors(
    block: pa.Table, shard: Shard, params: ImplicitParams, gram: np.ndarray | None
) -> pa.Table:
    features = [
        from_matrix(features)
        for features, _, _ in _solve_baskets(block, shard, params, gram)
    ]
    return pa.table(
        {"basket_key": block["basket_key"], "features": pa.chunked_array(features)}
    )


def _sum_moments(
    block: pa.Table, shard: Shard, params: ImplicitParams, gram: np.ndarray | None
) -> pa.Table:
    """Sum the block's basket moments per product, adding a null-product row with the total over all its baskets."""
    n_moments = params.k * (params.k + 1)
    moments_by_product = np.zeros((n_moments, shard.size))
    total_moments = np.zeros(n_moments)
    for features, rows, columns in _solve_baskets(block, shard, params, gram):
        # Accumulate baskets sequentially so the sums do not depend on chunk boundaries.
        moments = _compute_moments(features)
        total_moments = np.vstack([total_moments, moments]).sum(axis=0)
        for product_sums, moment in zip(moments_by_product, moments.T.copy()):
            np.add.at(product_sums, columns, moment[rows])
    moment_sums = np.vstack([moments_by_product.T, total_moments])
    names = pa.concat_arrays([shard.names, pa.nulls(1, shard.names.type)])
    return pa.table({"product": names, "moments": from_matrix(quantize(moment_sums))})


def _solve_products(
    batches: Iterator[pa.RecordBatch],
    params: ImplicitParams,
    of_all_baskets: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = _solve_least_squares(
            to_matrix(batch["moments"], len(of_all_baskets)), of_all_baskets, params
        )
        yield pa.record_batch(
            {
                "product": batch["product"],
                "features": from_matrix(features),
                "bias": np.zeros(len(features)),
            }
        )
