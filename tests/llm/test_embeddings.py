import itertools
import math

import numpy as np
import pytest

from pannier.llm import embeddings
from pannier.llm.embeddings import ProductCode, group_similar_vectors
from pannier.session import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.llm.test_components import brute_force_components

SCHEMA = "vec_id bigint, embedding array<double>, label int"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_list_decoding_returns_exactly_the_filters_above_threshold():
    code = ProductCode(n_words=20, threshold=0.98)
    directions = np.array(
        [sum(codewords) for codewords in itertools.product(*code.words(64))]
    )
    for vector in l2_normalise(np.random.default_rng(0).normal(size=(50, 64))):
        scores = directions @ vector
        min_score = min(
            code.cap_height(64),
            scores.max() - code.margin(64),
            np.sort(scores)[-code.least_filters],
        )
        assert (
            code.decode(vector).tolist() == np.flatnonzero(scores >= min_score).tolist()
        )


@pytest.mark.parametrize(
    ("length", "n_vectors"), [(2, 100), (64, 10**4), (64, 10**8), (300, 10**6)]
)
def test_pairs_at_threshold_collide_with_few_filters_per_vector(length, n_vectors):
    code = ProductCode.for_size(n_vectors, 0.98)
    vectors, noise = l2_normalise(
        np.random.default_rng(0).normal(size=(2, 1000, length))
    )
    neighbours = 0.98 * vectors + math.sqrt(1 - 0.98**2) * l2_normalise(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    decoded_pairs = [
        (code.decode(a), code.decode(b)) for a, b in zip(vectors, neighbours)
    ]
    assert (
        all(np.intersect1d(a, b).size for a, b in decoded_pairs)
        and np.mean([len(a) for a, _ in decoded_pairs]) < 60
    )


def test_links_and_components_match_brute_force_with_dense_cluster(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_SIDES", (40, 40))
    rng = np.random.default_rng(0)
    vectors = l2_normalise(rng.normal(size=(450, 32)))
    labels = rng.integers(2, size=450)
    vectors[:150] = vectors[0] + 0.025 * rng.normal(size=(150, 32))
    vectors[150:200] = vectors[rng.integers(145, 155, size=50)]
    for index in range(201, 260):
        vectors[index], labels[index] = (
            l2_normalise(vectors[index - 1] + 0.03 * rng.normal(size=32)),
            0,
        )
    adjacency = (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    roots = brute_force_components(np.argwhere(adjacency).tolist())

    df = create_local_df(spark, zip(range(450), vectors, labels), SCHEMA)
    expected = [
        (i, int(adjacency[i].sum()) - 1, roots[i], roots[i] == i) for i in range(450)
    ]
    assert_same_rows(
        group_similar_vectors(df, within="label").select(*RESULT_COLUMNS), expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    isolated_rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    isolated_rows += [
        (20, [1, 2], None),
        (21, [1, 2], None),
        (22, [1, 2], 1),
        (23, [1, 2, 0], 0),
        (None, [1, 2], 0),
    ]
    linked_rows = [
        (30, [1e300, 2e300], 0),
        (31, [1e-300, 2e-300], 0),
        (32, [1, 2], 0),
        (32, [1, 2], 0),
    ]
    result = group_similar_vectors(
        with_conflicting_columns(
            create_local_df(spark, isolated_rows + linked_rows, SCHEMA)
        ),
        within="label",
    )
    expected = [(row[0], 0, row[0], True) for row in isolated_rows] + [
        (row[0], 3, 30, row[0] == 30) for row in linked_rows
    ]
    assert_same_rows(result.select(*RESULT_COLUMNS), expected)
    assert_conflicting_columns_preserved(result)
    assert group_similar_vectors(create_local_df(spark, [], SCHEMA)).collect() == []
