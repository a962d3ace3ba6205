"""Tests for partitioning baskets into neighbourhoods and for nearest neighbour search within a partition."""

import numpy as np
import pyarrow as pa
import pytest

from pannier.functions.arrays import from_matrix
from pannier.functions.halving import Halvings
from pannier.operators import similarity


def generate_points_with_duplicates(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return random unit vectors, a third of them identical, and a tie-breaking jitter value for each."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(count, 6))
    vectors[: count // 3] = vectors[0]
    return (
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
        rng.random(count) * 1e-9,
    )


def create_partition_table(vectors: np.ndarray, jitter: np.ndarray) -> pa.Table:
    keys = [f"b{i:05d}" for i in range(len(vectors))]
    return pa.table(
        {
            "basket_key": keys,
            "features": from_matrix(vectors),
            "nudge": jitter,
            "part": [0] * len(keys),
        }
    )


def test_partitions_fitted_on_sample_are_balanced_despite_duplicates():
    vectors, jitter = generate_points_with_duplicates(32_000)
    tree = Halvings.fit(vectors[::10], jitter[::10], 5, np.random.default_rng(1))
    sizes = np.bincount(tree.cells(vectors, jitter))
    assert len(sizes) == 32 and 600 < sizes.min() and sizes.max() < 1500


@pytest.mark.parametrize("count", [1, 4, 160, 161, 1003])
def test_search_within_neighbourhood_is_exact(count):
    vectors, jitter = generate_points_with_duplicates(count)
    result = similarity._search_partition(
        create_partition_table(vectors, jitter), top_n=5, size=count, seed=0
    )
    assert result.num_rows == count
    for i, row in enumerate(result.to_pylist()):
        expected = np.sort(-np.delete(vectors @ vectors[i], i))[:5]
        assert len(
            {entry["neighbor_key"] for entry in row["nearest"]} - {row["basket_key"]}
        ) == len(expected)
        np.testing.assert_allclose(
            sorted(entry["negated"] for entry in row["nearest"]), expected, atol=1e-12
        )


def test_oversized_partition_is_split_without_dropping_baskets(monkeypatch):
    original_search = similarity._search_exhaustively
    sizes = []
    monkeypatch.setattr(
        similarity,
        "_search_exhaustively",
        lambda partition, n: sizes.append(len(partition))
        or original_search(partition, n),
    )
    partition = create_partition_table(*generate_points_with_duplicates(4000))
    result = similarity._search_partition(partition, top_n=5, size=200, seed=0)
    assert (
        sorted(result["basket_key"].to_pylist()) == partition["basket_key"].to_pylist()
    )
    assert max(sizes) < 400
