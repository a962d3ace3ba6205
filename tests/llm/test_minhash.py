import itertools

import numpy as np
import pyarrow as pa
import pytest

from pannier.llm.minhash import LSHForest, NearDuplicates
from pannier.llm.overlap import PrefixIndex
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    mutate_text,
    generate_text,
)
from tests.llm.test_components import brute_force_components


def brute_force_near_dedup(texts: list[str | None]) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words}
        for words in tokenized
    ]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    roots = brute_force_components(
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    )
    return [
        (i, len(shingles), roots.get(i, i), roots.get(i, i) == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def test_signature_agreement_estimates_jaccard_similarity():
    forest = LSHForest(n_trees=500)
    words = generate_text(404, 0).split()
    sig_a, sig_b = (
        forest.sketch(" ".join(part).encode())[2].view(np.uint16)
        for part in (words[:354], words[50:])
    )
    assert np.mean(sig_a == sig_b) == pytest.approx(0.75, abs=0.04)


def test_dense_regions_are_searched_deeper_than_sparse_regions():
    regions = {
        0: [0],
        1: [1 << 48, 2 << 48],
        2: [1 << 48, (1 << 48) + 1, 2 << 48, (2 << 48) + 1],
        3: [0],
        4: [0],
    }
    entries = [
        {"tree": 0, "region": region, "path": path}
        for region, paths in regions.items()
        for path in paths
    ]
    pairs = (
        LSHForest(leaf_size=2)
        .neighbours(pa.Table.from_pylist(entries).append_column("id", [range(9)]))
        .to_pandas()
    )
    assert set(zip(pairs.id, pairs.other)) == {
        (0, 0),
        (1, 2),
        (2, 1),
        (3, 4),
        (4, 3),
        (5, 6),
        (6, 5),
        (8, 8),
    }
    assert set(pairs.id[pairs.crowded]) == {0, 3, 4, 5, 6, 8}


def test_dedup_matches_brute_force_on_duplicates_chains_and_edge_cases(spark):
    words = generate_text(400, "chain").split()
    long_text = generate_text(30_000, "long")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b c d",
        "a\tB\nc  d ",
        "a b c d e",
    ]
    texts += [long_text, mutate_text(long_text, 500, 0)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    for seed in range(20):
        texts += [generate_text(44, seed), generate_text(34 - seed % 2, seed)]
    docs = documents(spark, enumerate(texts))
    duplicates = NearDuplicates.among(docs)
    expected = brute_force_near_dedup(texts)
    assert_same_rows(duplicates.report(), expected)
    assert_same_rows(
        duplicates.drop_from(docs).select("doc_id"),
        [row[:1] for row in expected if row[-1]],
    )
    assert_conflicting_columns_preserved(duplicates.drop_from(docs))


@pytest.mark.parametrize("use_hubs", [True, False])
def test_finds_all_duplicates_among_near_misses_and_boilerplate(
    spark, monkeypatch, use_hubs
):
    if not use_hubs:
        monkeypatch.setattr(
            PrefixIndex,
            "likely_pairs",
            lambda index: index.entries.select("id", "id").limit(0),
        )
    base = generate_text(100, "base")
    footer = generate_text(40, "footer")
    texts = [mutate_text(base, 1 + seed % 5, seed) for seed in range(300)] + [base] * 50
    texts += [f"{generate_text(2 + seed % 20, seed)} {footer}" for seed in range(150)]
    assert_same_rows(
        NearDuplicates.among(documents(spark, enumerate(texts))).report(),
        brute_force_near_dedup(texts),
    )


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    rows = [(None, "a"), (1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "b")]
    expected = [
        (None, 1, None, True),
        *((doc_id, 1, 1, doc_id == 1) for doc_id, _ in rows[1:]),
    ]
    assert_same_rows(NearDuplicates.among(documents(spark, rows)).report(), expected)
    assert (
        collect_sorted_rows(NearDuplicates.among(documents(spark, [])).report()) == []
    )
