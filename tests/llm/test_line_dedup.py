import random

import pytest

from pannier.llm.line_dedup import TwiceSeen, dedup_lines
from pannier.settings import BROADCAST_BYTES
from tests.helpers import assert_same_rows, configured
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
)

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]
FOOTER = "All rights reserved here"


def brute_force_line_dedup(texts: list[str | None], choose_doc_id) -> list[tuple]:
    line_keys = [
        [line.encode().strip().lower().decode() for line in (text or "").split("\n")]
        for text in texts
    ]
    key_sets = [set(doc_keys) for doc_keys in line_keys]
    rows = []
    for doc_id, text in enumerate(texts):
        doc_ids_per_line = (
            [
                other_id
                for other_id, doc_keys in enumerate(key_sets)
                if key in doc_keys and len(key) >= 20
            ]
            for key in line_keys[doc_id]
        )
        retained_lines = [
            line
            for line, ids in zip((text or "").split("\n"), doc_ids_per_line)
            if len(ids) < 3 or choose_doc_id(ids) == doc_id
        ]
        rows.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(line_keys[doc_id]),
                len(line_keys[doc_id]) - len(retained_lines),
            )
        )
    return rows


@pytest.mark.parametrize(
    ("choose", "bits", "limit"),
    [(min, 16, 10**7), (max, 0.01, 10**7), (max, 16, 1)],
    ids=["first", "full", "folded"],
)
def test_matches_brute_force_regardless_of_filter_size(spark, choose, bits, limit):
    rng = random.Random(0)
    line_pool = [FOOTER, f"\t{FOOTER.upper()} \r", "", "é" * 19, "é" * 20, "É" * 20]
    line_pool += [generate_text(5, seed) for seed in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(line_pool, k=5)) for _ in range(100)),
        f"{FOOTER}\n" * 3000,
        FOOTER,
    ]
    texts += [f"{generate_text(9, 'only here')}\n" * 3] * 2
    with configured(spark, {BROADCAST_BYTES: limit}):
        result = dedup_lines(
            documents(spark, enumerate(texts)),
            keep_last=choose is max,
            bits_per_line=bits,
        )
        assert_same_rows(
            result.select(*RESULT_COLUMNS), brute_force_line_dedup(texts, choose)
        )
    assert_conflicting_columns_preserved(result)


def test_duplicate_filter_has_few_false_positives(spark, monkeypatch):
    original_suspects = TwiceSeen.suspects
    candidate_dfs = []
    monkeypatch.setattr(
        TwiceSeen,
        "suspects",
        lambda *args: candidate_dfs.append(original_suspects(*args))
        or candidate_dfs[-1],
    )
    dedup_lines(
        documents(
            spark, ((doc_id, generate_text(9, doc_id % 5000)) for doc_id in range(5050))
        )
    )
    assert 100 <= candidate_dfs[0].count() < 150


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    result = dedup_lines(
        documents(spark, [(None, FOOTER), (7, FOOTER), (7, FOOTER), (None, "other")])
    )
    assert_same_rows(
        result.select(*RESULT_COLUMNS),
        [(None, "", 1, 1), *[(7, FOOTER, 1, 0)] * 2, (None, "other", 1, 0)],
    )
    assert dedup_lines(documents(spark, [])).collect() == []
