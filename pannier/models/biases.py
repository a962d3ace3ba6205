"""The bias-only pairwise ranking model, fitted to convergence.

The loss depends only on how many baskets contain one product but not another, which can be
derived from co-occurrence counts. The baskets are therefore read once, and every iteration
works on one row per product.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, greatest, least, lit

from pannier.functions.arrays import list_values, sigmoid
from pannier.operators.catalogue import Catalogue, Columns, KernelOutput, Shard
from pannier.operators.cooccurrence import co_occurrence_by_product
from pannier.session import checkpoint
from pannier.settings import BROADCAST_BYTES

L2_PENALTY = 1e-5

_TOLERANCE = 1e-6
_MAX_STEPS = 1000
# All biases are updated simultaneously with independent Newton steps, so the steps are damped and clipped.
_DAMPING = 0.7
_MAX_STEP_SIZE = 1.0


def fit_biases(baskets: DataFrame, penalty: float = L2_PENALTY) -> DataFrame:
    """Return `(product, n_baskets, bias)`, minimising the mean pairwise loss plus `penalty` times the squared biases.

    If the product-by-product matrix fits within the broadcast limit, the fit runs in a single task.
    Otherwise every iteration is a distributed scan over all product pairs.
    """
    cooccurrence = checkpoint(co_occurrence_by_product(baskets))
    cooccurrence_sum = aggregate("n_both", lit(0.0), lambda acc, count: acc + count)
    n_products, n_pairs, n_both = cooccurrence.agg(
        F.count("*"), F.sum("n_baskets"), F.sum(cooccurrence_sum)
    ).first()
    # Second derivative of the L2 penalty, scaled to match the summed loss.
    l2_curvature = 2 * penalty * max(n_products * (n_pairs or 0) - (n_both or 0), 1)

    if 8 * n_products**2 > BROADCAST_BYTES.of(baskets.sparkSession):
        return _fit_distributed(cooccurrence, l2_curvature)

    def fit_group(products: pa.Table) -> pa.Table:
        return _fit_local(Shard(products, 0), l2_curvature)

    return cooccurrence.groupBy().applyInArrow(
        fit_group, "product string, n_baskets bigint, bias double"
    )


def _fit_local(shard: Shard, l2_curvature: float) -> pa.Table:
    n_wins, n_losses = _count_pairwise_outcomes(shard.table, shard)
    bias = np.zeros(shard.size)
    for _ in range(_MAX_STEPS):
        gradient, curvature = _loss_derivatives(n_wins, n_losses, bias, bias)
        step = (gradient + l2_curvature * bias) / (curvature + l2_curvature)
        bias -= np.clip(_DAMPING * step, -_MAX_STEP_SIZE, _MAX_STEP_SIZE)
        # The optimal biases sum to 0. Re-centre them, mainly shifting those constrained more by data than by the penalty.
        centring_weights = curvature / (curvature + l2_curvature)
        bias -= centring_weights * bias.sum() / (centring_weights.sum() or 1.0)
        if np.abs(step).max() < _TOLERANCE:
            return shard.table.select(["product", "n_baskets"]).append_column(
                "bias", pa.array(bias)
            )
    raise ArithmeticError(f"The biases did not converge in {_MAX_STEPS} steps")


def _fit_distributed(cooccurrence: DataFrame, l2_curvature: float) -> DataFrame:
    """Run the iterations of `_fit_local` as Spark jobs."""
    outputs = [
        KernelOutput("slope", "double", F.sum),
        KernelOutput("curve", "double", F.sum),
    ]
    step = (col("slope") + l2_curvature * col("bias")) / (col("curve") + l2_curvature)
    updates = {
        "step": step,
        "bias": col("bias")
        - greatest(least(_DAMPING * step, lit(_MAX_STEP_SIZE)), lit(-_MAX_STEP_SIZE)),
        "freedom": col("curve") / (col("curve") + l2_curvature),
    }
    products = cooccurrence.select("product", "n_baskets", lit(0.0).alias("bias"))
    for _ in range(_MAX_STEPS):
        counts_with_bias = cooccurrence.join(
            products.select("product", "bias"), "product"
        )
        derivatives = Catalogue.of(products).annotate(
            counts_with_bias, _shard_derivatives, outputs, ["partners", "n_both"]
        )
        updated = checkpoint(derivatives.withColumns(updates))
        bias_sum, weight_sum, max_abs_step = updated.agg(
            F.sum("bias"), F.sum("freedom"), F.max(F.abs("step"))
        ).first()
        centred = col("bias") - col("freedom") * bias_sum / (weight_sum or 1.0)
        products = updated.select("product", "n_baskets", centred.alias("bias"))
        if max_abs_step < _TOLERANCE:
            return products
    raise ArithmeticError(f"The biases did not converge in {_MAX_STEPS} steps")


def _shard_derivatives(chunk: pa.RecordBatch, shard: Shard) -> Columns:
    gradient, curvature = _loss_derivatives(
        *_count_pairwise_outcomes(chunk, shard), chunk["bias"].to_numpy(), shard.bias
    )
    return {"slope": gradient, "curve": curvature}


def _count_pairwise_outcomes(
    cooccurrence: pa.Table | pa.RecordBatch, shard: Shard
) -> tuple[np.ndarray, np.ndarray]:
    """Count the baskets that contain the row's product but not the column's, and vice versa."""
    rows, columns = shard.locate(cooccurrence["partners"])
    n_both = np.zeros((cooccurrence.num_rows, shard.size))
    n_both[rows[columns >= 0], columns[columns >= 0]] = list_values(
        cooccurrence["n_both"]
    )[columns >= 0]
    return (
        cooccurrence["n_baskets"].to_numpy()[:, None] - n_both,
        shard.table["n_baskets"].to_numpy() - n_both,
    )


def _loss_derivatives(
    n_wins: np.ndarray,
    n_losses: np.ndarray,
    row_bias: np.ndarray,
    column_bias: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second derivatives of the summed loss with respect to each row's bias."""
    win_prob = sigmoid(row_bias[:, None] - column_bias)
    expected_wins = (n_wins + n_losses) * win_prob
    return (expected_wins - n_wins).sum(axis=1), (expected_wins * (1 - win_prob)).sum(
        axis=1
    )
