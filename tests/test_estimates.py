"""Tests that compare the approximate jobs with exact results."""

import numpy as np
import pytest

from pannier.models.segments import segment_baskets
from pannier.operators import similarity
from pannier.operators.similarity import find_nearest_baskets
from pannier.plans import exploration, monitoring, quality, serving
from pannier.plans.shared_sql import valid_lines_sql
from pannier.session import create_local_df
from pannier.settings import BROADCAST_BYTES, SERVED_RUN
from pannier.sinks.store import load_table
from pannier.sources.runs import load_run
from tests.brute_force import Model
from tests.helpers import TIGHT_LIMITS, assert_same_rows, configured, query

SETTINGS = [
    pytest.param("medium_dir", {}, id="typical"),
    pytest.param("medium_dir", {BROADCAST_BYTES: 30_000}, id="typical, sharded"),
    pytest.param("awkward_dir", {}, id="awkward"),
    pytest.param("awkward_dir", TIGHT_LIMITS, id="awkward, sharded"),
]


def load_served_vectors(spark, data_dir: str) -> dict[str, np.ndarray]:
    return Model.of(load_run(spark, data_dir, SERVED_RUN).factors().listed()).baskets


def create_vectors_df(spark, vectors: dict[str, np.ndarray]):
    return create_local_df(
        spark, vectors.items(), "basket_key string, features array<double>"
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_reach_is_close_to_exact_distinct_counts(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""
        SELECT product, period, count(*), count(DISTINCT basket_key), count(DISTINCT owner_key)
        FROM {valid_lines_sql("basket_lines")}, unnest([coalesce(strftime(created_at, '%Y-%m'), 'unknown'), 'all']) t(period)
        GROUP BY ALL"""
    estimates = sorted(quality.approx_product_reach(spark, data_dir).collect())
    expected = sorted(query(data_dir, exact_sql))
    assert [row[:3] for row in estimates] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in estimates], [row[3:] for row in expected], rtol=0.05
    )


@pytest.mark.parametrize(("tables", "limits"), SETTINGS)
def test_score_quantiles_are_within_rank_error_tolerance(
    spark, tables, limits, request
):
    data_dir = request.getfixturevalue(tables)
    with configured(spark, limits):
        estimates = monitoring.approx_score_quantiles(spark, data_dir).toPandas()
    assert len(estimates) == 3 * 7
    for run_id, rows in estimates.sort_values("percent").groupby("run_id"):
        model = Model.of(load_run(spark, data_dir, run_id).factors().listed())
        scores = np.concatenate([model.scores(basket) for basket in model.baskets])
        assert rows.score.is_monotonic_increasing and set(rows.n_scores) == {
            len(scores)
        }
        for percent, score in zip(rows.percent, rows.score):
            assert (
                (scores < score).mean() - 0.002
                <= percent / 100
                <= (scores <= score).mean() + 0.002
            )


def test_neighbour_search_raises_when_recall_is_below_target(spark, monkeypatch):
    monkeypatch.setattr(similarity, "MAX_ORDERINGS", 3)
    vectors = {
        f"b{i}": point
        for i, point in enumerate(np.random.default_rng(0).normal(size=(600, 20)))
    }
    with pytest.raises(RuntimeError, match="recall of only"):
        find_nearest_baskets(create_vectors_df(spark, vectors), 5, neighbourhood=20)


@pytest.mark.parametrize(
    ("job", "limit", "settings"),
    [
        (exploration.basket_segments, "segments.MAX_REFINEMENTS", {}),
        (serving.fold_in_baskets, "fold_in.MAX_STEPS", {}),
        (serving.fold_in_baskets, "fold_in.MAX_STEPS", TIGHT_LIMITS),
    ],
)
def test_fit_raises_on_non_convergence(
    spark, awkward_dir, monkeypatch, job, limit, settings
):
    monkeypatch.setattr(f"pannier.models.{limit}", 1)
    with configured(spark, settings), pytest.raises(
        Exception, match="did not converge"
    ):
        job(spark, awkward_dir)


def validate_and_compute_recall(neighbours, vectors: dict[str, np.ndarray]) -> float:
    """Check the exact invariants, then return the fraction of rows at least as similar as the true k-th neighbour."""
    unit_vectors = {
        key: vector / np.linalg.norm(vector)
        for key, vector in vectors.items()
        if vector.any()
    }
    matrix = np.array(list(unit_vectors.values()))
    k = min(5, len(unit_vectors) - 1)
    hits = []
    neighbours_by_basket = (
        neighbours.toPandas().sort_values("rank").groupby("basket_key")
    )
    assert set(neighbours_by_basket.groups) == set(unit_vectors)
    for key, rows in neighbours_by_basket:
        assert rows["rank"].tolist() == list(range(1, k + 1))
        assert len(set(rows.neighbor_key) - {key}) == k
        sort_keys = list(zip(-rows.similarity, rows.neighbor_key))
        assert sort_keys == sorted(sort_keys)
        cosines = [
            unit_vectors[key] @ unit_vectors[neighbour_key]
            for neighbour_key in rows.neighbor_key
        ]
        np.testing.assert_allclose(rows.similarity, cosines, atol=1e-12)
        hits.extend(
            rows.similarity >= np.sort(matrix @ unit_vectors[key])[-k - 1] - 1e-9
        )
    return np.mean(hits)


@pytest.mark.parametrize(
    ("tables", "least"), [("medium_dir", 0.85), ("awkward_dir", 1.0)]
)
def test_similar_baskets_meets_minimum_recall(spark, tables, least, request):
    data_dir = request.getfixturevalue(tables)
    assert (
        validate_and_compute_recall(
            exploration.similar_baskets(spark, data_dir),
            load_served_vectors(spark, data_dir),
        )
        >= least
    )


def test_neighbour_search_meets_minimum_recall_with_many_neighbourhoods(
    spark, medium_dir
):
    vectors = load_served_vectors(spark, medium_dir)
    assert (
        validate_and_compute_recall(
            find_nearest_baskets(
                create_vectors_df(spark, vectors), 5, neighbourhood=200
            ),
            vectors,
        )
        >= 0.85
    )


def test_neighbour_search_expands_to_meet_minimum_recall_with_many_duplicates(spark):
    points = np.random.default_rng(0).normal(size=(1500, 12))
    points[:500] = points[0]
    vectors = {f"b{i}": point for i, point in enumerate(points)}
    assert (
        validate_and_compute_recall(
            find_nearest_baskets(
                create_vectors_df(spark, vectors), 5, neighbourhood=40
            ),
            vectors,
        )
        >= 0.85
    )


@pytest.mark.parametrize(("n_baskets", "n_rows"), [(0, 0), (1, 0), (3, 6)])
def test_neighbour_search_handles_fewer_baskets_than_top_n(spark, n_baskets, n_rows):
    vectors = {f"b{i}": np.array([1.0, i]) for i in range(n_baskets)}
    assert find_nearest_baskets(create_vectors_df(spark, vectors), 5).count() == n_rows


def k_means_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 10, replace=False
    )
    for _ in range(30):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return distances.min(axis=1).sum()


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_segmentation_converges_and_is_deterministic(spark, tables, request, out_dir):
    data_dir = request.getfixturevalue(tables)
    result = exploration.basket_segments(spark, data_dir, out_dir=out_dir)
    vectors = load_served_vectors(spark, data_dir)
    keys, segments, distances = zip(*sorted(result.collect()))
    points, segments = np.array([vectors[key] for key in keys]), np.array(segments)
    assert list(keys) == sorted(vectors) and set(segments) == set(range(10))
    assert len({(*point, segment) for point, segment in zip(points, segments)}) == len(
        np.unique(points, axis=0)
    )

    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(10)]
    )
    centroid_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(points)), segments], atol=1e-9
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.95
    assert sum(distances) <= 1.5 * min(k_means_cost(points, seed) for seed in range(20))
    saved_centroids = sorted(load_table(spark, out_dir, "segment_centres").collect())
    np.testing.assert_allclose(
        [row.centre for row in saved_centroids], centroids, atol=1e-9
    )
    assert_same_rows(exploration.basket_segments(spark, data_dir), result)


def test_segmentation_recovers_imbalanced_synthetic_clusters(spark):
    rng = np.random.default_rng(0)
    true_labels = np.repeat(np.arange(10), 2 ** np.arange(1, 11))
    points = 10 * np.eye(10)[true_labels] + 0.1 * rng.normal(
        size=(len(true_labels), 10)
    )
    segments, _ = segment_baskets(
        create_vectors_df(spark, {str(i): point for i, point in enumerate(points)}), 10
    )
    label_pairs = {
        (true_labels[int(row.basket_key)], row.segment) for row in segments.collect()
    }
    assert len(label_pairs) == len({segment for _, segment in label_pairs}) == 10


@pytest.mark.parametrize("n_vectors", [1, 4, 10])
def test_up_to_k_distinct_vectors_get_one_segment_each(spark, n_vectors):
    vectors = {
        f"b{i}": np.array([10.0 ** -min(i, n_vectors - 1), 1.0]) for i in range(300)
    }
    segments, _ = segment_baskets(create_vectors_df(spark, vectors), 10)
    assert segments.select("segment").distinct().count() == n_vectors
