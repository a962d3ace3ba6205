import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pannier.llm.jobs import mix_documents
from pannier.llm.mixing import MixPlan, round_robin_weights, mix_sources, permute_index
from tests.helpers import configured, get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
)

WEIGHTS = round_robin_weights([3, 1, 2])
SMALL_MIX_PLAN = MixPlan(block_words=16, shard_blocks=50)


def test_permute_index_is_bijective_and_varies_by_key(spark):
    indices = spark.range(1, 40).selectExpr(
        "id as size", "explode(sequence(0, id - 1)) as place"
    )
    permuted = indices.select(
        "size", *(permute_index(col("place"), col("size"), lit(key)) for key in (1, 2))
    ).collect()
    for column in (1, 2):
        assert sorted((row.size, row[column]) for row in permuted) == [
            (n, i) for n in range(40) for i in range(n)
        ]
    assert np.mean([row[1] == row[2] for row in permuted]) < 0.15


def test_redistributes_budget_from_capped_sources_and_meets_targets(spark):
    # Source weights are 3, 1, 2, 3 in order. 'B' is capped at 200 words, then null at 6,000, leaving 8,800 for 'a' and 'é'.
    sizes_by_source = {"B": [60, 40, 0], "a": [100] * 39, "é": [3000], None: [30] * 98}
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (doc_id, generate_text(size, doc_id), None, source)
        for doc_id, (source, size) in enumerate(rows)
    ]
    docs = documents(
        spark, [*rows, *[(None, "\t x\n" * 30)] * 2, (-1, None, None, "a")]
    )
    mix = mix_sources(docs, WEIGHTS, SMALL_MIX_PLAN)
    report = mix.taken_words().collect()
    targets = {"B": 200, "a": 8800 / 3, "é": 17_600 / 3, None: 6000}

    assert len(report) == len(rows) + 3 and all(
        row.taken <= 2 * row.size for row in report
    )
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert sum(row.taken for row in source_rows) == round(target)

    mixed = mix.documents(docs)
    word_counts = Counter()
    texts = {row[0]: row[1] for row in rows}
    for row in mixed.collect():
        word_counts[row.doc_id] += len(row.text.split())
        remaining_words = iter(texts.get(row.doc_id, "x " * 30).split())
        assert all(word in remaining_words for word in row.text.split())
    assert word_counts == sum(
        (Counter({row.doc_id: row.taken}) for row in report), Counter()
    )
    assert mixed.columns == docs.columns
    assert_conflicting_columns_preserved(mixed)


def test_shards_have_full_blocks_with_multinomial_source_counts(spark):
    docs = documents(
        spark, ((doc_id, "w " * 400, None, "ab"[doc_id % 2]) for doc_id in range(800))
    )
    spans = mix_sources(
        docs, WEIGHTS, MixPlan(budget=0.5, block_words=16, shard_blocks=50)
    ).spans
    blocks = (
        spans.groupBy("shard", "slot_order", "stream.source")
        .agg(F.sum("n_words").alias("n"))
        .toPandas()
    )
    counts = (
        blocks.groupby("shard")
        .source.agg(["size", lambda sources: (sources == "a").sum()])
        .to_numpy()
    )
    assert (
        set(blocks.n) == {16}
        and counts[:, 0].max() == 50
        and set(counts[:180, 0]) == {50}
    )
    assert counts[:180, 1].mean() == pytest.approx(50 * 0.75, abs=1)
    assert counts[:180, 1].var() == pytest.approx(50 * 0.75 * 0.25, rel=0.4)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_samples_no_words_from_empty_input(spark, rows):
    report = mix_sources(documents(spark, rows), WEIGHTS).taken_words()
    assert collect_sorted_rows(report) == [
        (doc_id, 0, 0, 0.0, 0, None) for doc_id, _ in rows
    ]


def test_job_uses_native_operators_and_is_independent_of_partitioning(spark, small_dir):
    baseline = mix_documents(spark, small_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(baseline)
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 13}):
        assert collect_sorted_rows(
            mix_documents(spark, small_dir)
        ) == collect_sorted_rows(baseline)
