"""Tests for challenger models, checked against their training objectives and held-out basket lines."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from pannier.models import implicit
from pannier.models.implicit import ImplicitParams
from pannier.operators.catalogue import Shard
from pannier.plans import challengers, serving
from pannier.plans.ratings_sql import RATED_TRIPLETS
from pannier.settings import BLOCK_PAIRS, BROADCAST_BYTES, SERVED_RUN
from pannier.sinks.registry import RunRegistry
from pannier.sources.runs import load_run
from tests.brute_force import Model, load_baskets, count_hits
from tests.helpers import (
    TIGHT_LIMITS,
    add_rows,
    assert_matches_sql,
    configured,
    line,
    query,
    collect_sorted_rows,
)


def load_single_model(spark, out_dir: str) -> Model:
    registry = RunRegistry(spark, out_dir)
    [run_id] = registry.run_ids()
    return Model.of(registry.load(run_id).factors().listed())


def assert_optimal_strengths(spark, data_dir: str) -> None:
    """Check Bradley-Terry strengths against a full-Hessian Newton fit on per-basket pairwise comparisons."""
    baskets = load_baskets(data_dir)
    popularity = Model.popularity(baskets)
    interactions = np.array(
        [popularity.marks(products) for products in baskets.values()], float
    )
    wins = interactions.T @ (1 - interactions)
    wins /= max(wins.sum(), 1)
    bias = np.zeros(len(wins))
    for _ in range(100):
        lose_prob = 1 / (1 + np.exp(bias[:, None] - bias))
        pair_gradients = wins * lose_prob
        curvature = (wins + wins.T) * lose_prob * (1 - lose_prob)
        gradient = pair_gradients.sum(axis=0) - pair_gradients.sum(axis=1) + 2e-5 * bias
        bias -= 0.5 * np.linalg.solve(
            np.diag(curvature.sum(axis=1) + 2e-5) - curvature, gradient
        )

    products, counts, strengths = zip(
        *sorted(challengers.fit_product_biases(spark, data_dir).collect())
    )
    assert (list(products), list(counts)) == (
        popularity.products,
        popularity.bias.tolist(),
    )
    np.testing.assert_allclose(strengths, np.exp(bias), rtol=1e-4)


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "medium_dir"])
def test_biases_converge_to_optimum(spark, tables, request):
    assert_optimal_strengths(spark, request.getfixturevalue(tables))


def test_biases_converge_to_optimum_above_broadcast_limit(spark, awkward_dir):
    with configured(spark, {BROADCAST_BYTES: 700}):
        assert_optimal_strengths(spark, awkward_dir)


@pytest.mark.parametrize(
    "baskets",
    [["a"], ["ab", "ab"], ["ab", "a"], ["a", "b", "b"], ["abcd", "abc", "ab", "a"]],
)
def test_biases_converge_to_optimum_on_degenerate_baskets(spark, tmp_path, baskets):
    lines = [
        line(f"b{i}", "ann", product)
        for i, products in enumerate(baskets)
        for product in products
    ]
    add_rows(tmp_path, "basket_lines", lines)
    assert_optimal_strengths(spark, str(tmp_path))


def test_rating_model_beats_mean_rating_baseline(spark, medium_dir):
    predicted = challengers.fit_rating_model(spark, medium_dir)
    rmse_sql = f"""
        WITH known AS (SELECT avg(rating) AS mean FROM ({RATED_TRIPLETS}) WHERE NOT is_test)
        SELECT sqrt(avg((rating - prediction) ** 2)) AS model, sqrt(avg((rating - mean) ** 2)) AS constant
        FROM predicted, known GROUP BY basket_key"""
    [(rmse_ratio,)] = query(
        medium_dir,
        f"SELECT avg(model) / avg(constant) FROM ({rmse_sql})",
        predicted=predicted,
    )
    assert rmse_ratio <= 0.9


def test_rating_predictions_are_complete_in_range_and_deterministic(spark, awkward_dir):
    predicted = challengers.fit_rating_model(spark, awkward_dir)
    test_set_sql = (
        f"SELECT basket_key, product, rating FROM ({RATED_TRIPLETS}) WHERE is_test"
    )
    assert_matches_sql(predicted.drop("prediction"), awkward_dir, test_set_sql)
    [(low, high)] = query(
        awkward_dir,
        f"SELECT min(rating), max(rating) FROM ({RATED_TRIPLETS}) WHERE NOT is_test",
    )
    assert all(low <= row.prediction <= high for row in predicted.collect())
    with configured(spark, TIGHT_LIMITS):
        assert collect_sorted_rows(
            challengers.fit_rating_model(spark, awkward_dir)
        ) == collect_sorted_rows(predicted)


def test_implicit_model_recommends_top_unseen_products_and_beats_popularity_baseline(
    spark, medium_dir, out_dir
):
    offers = sorted(
        challengers.fit_implicit_challenger(
            spark, medium_dir, out_dir=out_dir
        ).collect()
    )
    train = load_baskets(medium_dir)
    test = load_baskets(medium_dir, "test_lines")

    def recommend_top_ten(model: Model) -> list[tuple]:
        return [
            (basket, product)
            for basket in sorted(train)
            for product in model.top(basket, 10, train[basket])
        ]

    recommended = [(offer.basket_key, offer.product) for offer in offers]
    assert recommended == recommend_top_ten(load_single_model(spark, out_dir))
    assert count_hits(recommended, test) >= 1.3 * count_hits(
        recommend_top_ten(Model.popularity(train)), test
    )


def test_chunking_large_block_bounds_memory_and_preserves_moment_sums(monkeypatch):
    rng = np.random.default_rng(0)
    names = [f"p{i}" for i in range(30)]
    n_baskets = 60_000
    shard = Shard(
        pa.table(
            {
                "product": names,
                "features": rng.random((30, 8)).tolist(),
                "bias": [0.0] * 30,
            }
        ),
        k=8,
    )
    block = pa.table(
        {
            "products": [
                names[start : start + 3] for start in rng.integers(28, size=n_baskets)
            ]
        }
    )
    tracemalloc.start()
    moment_sums = implicit._sum_moments(block, shard, ImplicitParams(), None)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 20 * 2**20

    monkeypatch.setattr(implicit, "_NUMBERS_PER_CHUNK", 64 * n_baskets)
    assert moment_sums == implicit._sum_moments(block, shard, ImplicitParams(), None)


@pytest.mark.parametrize(
    "limits", [{}, {BLOCK_PAIRS: 60, BROADCAST_BYTES: 1000}], ids=["whole", "sharded"]
)
def test_implicit_model_approaches_stationary_point(
    spark, awkward_dir, out_dir, limits
):
    params = ImplicitParams(k=2, iterations=12)
    baskets = load_baskets(awkward_dir)
    with configured(spark, limits):
        challengers.fit_implicit_challenger(
            spark, awkward_dir, params=params, out_dir=out_dir
        )
    model = load_single_model(spark, out_dir)
    interactions = np.array(
        [model.marks(products) for products in baskets.values()], float
    )
    features = np.array([model.baskets[basket] for basket in baskets])
    residual = (1 + params.alpha * interactions) * (
        interactions - features @ model.features.T
    )

    np.testing.assert_allclose(
        residual @ model.features, params.lambda_reg * features, atol=1e-5
    )
    gradient = residual.T @ features - params.lambda_reg * model.features
    assert np.linalg.norm(gradient) < 0.02 * np.linalg.norm(
        (1 + params.alpha) * interactions.T @ features
    )


@pytest.mark.parametrize(
    ("tables", "limits"),
    [("small_dir", {}), ("awkward_dir", {}), ("awkward_dir", TIGHT_LIMITS)],
)
def test_basket_fold_in_converges_to_optimum(spark, tables, limits, request):
    data_dir = request.getfixturevalue(tables)
    with configured(spark, limits):
        fitted = serving.fold_in_baskets(spark, data_dir).collect()
    model = Model.of(load_run(spark, data_dir, SERVED_RUN).factors().listed())
    masks = {
        basket: model.marks(products)
        for basket, products in load_baskets(data_dir, "line_feed").items()
    }
    new_keys = [
        basket
        for basket, mask in masks.items()
        if basket not in model.baskets and mask.any() and not mask.all()
    ]
    assert new_keys and sorted(row.basket_key for row in fitted) == sorted(new_keys)

    for basket, n_products, features, loss in fitted:
        mask, features = masks[basket], np.array(features)
        scores = model.bias + model.features @ features
        score_diffs = scores[~mask] - scores[mask, None]
        feature_diffs = model.features[~mask] - model.features[mask, None]
        gradient = (feature_diffs / (1 + np.exp(-score_diffs[:, :, None]))).mean(
            axis=(0, 1)
        ) + 0.02 * features
        assert n_products == mask.sum()
        assert loss == pytest.approx(
            np.logaddexp(0, score_diffs).mean() + 0.01 * features @ features
        )
        # The L2 penalty makes the objective strongly convex, so its gradient bounds the optimality gap.
        assert gradient @ gradient / 0.04 <= 1e-4 * loss
