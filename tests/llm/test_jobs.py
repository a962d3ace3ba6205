"""Tests for the jobs that have reference SQL, and for the corpus pipeline."""

import pytest

import corpus_pipeline
from pannier.llm import jobs, jobs_sql
from pannier.llm.__main__ import main
from tests.helpers import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    mutate_text,
    generate_text,
)
from tests.test_lost_executors import losing_shuffle_output


@pytest.mark.parametrize(
    "name", ["group_embeddings", "group_documents", "strip_shared_lines"]
)
def test_job_matches_reference_sql_despite_lost_shuffle_output(spark, medium_dir, name):
    with losing_shuffle_output(spark, n_losses=10):
        assert_matches_sql(
            getattr(jobs, name)(spark, medium_dir),
            medium_dir,
            getattr(jobs_sql, name.upper()),
        )


def test_cli_writes_job_result(spark, small_dir, out_dir, monkeypatch):
    monkeypatch.setattr("pannier.llm.__main__.build_session", lambda: spark)
    main(["screen_documents", small_dir, out_dir])
    assert_same_rows(
        spark.read.parquet(out_dir), jobs.screen_documents(spark, small_dir)
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    footer = generate_text(6, "footer")
    rows = [
        (doc_id, f"{generate_text(80, doc_id)}\n{footer}", "aa", "ab"[doc_id % 2])
        for doc_id in range(20)
    ]
    rows += [
        (20, generate_text(80, 20, "unknown")),
        (21, mutate_text(generate_text(80, 3), 1, 0), "aa", "a"),
        (22, generate_text(80, 22)),
    ]
    rows += [(None, text, "aa", "a") for text in EDGE_CASE_TEXTS[:4]]
    docs = documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) as n_chars", "'own' as score", "0 as n_lines"
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        assert_conflicting_columns_preserved(docs)
        stage(spark, docs, "unused").write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs.append(docs.sort("doc_id").collect())

    language_filtered, stripped, deduplicated, mixed, encoded = stage_outputs
    assert [(row.doc_id, row.lang) for row in language_filtered] == [
        (doc_id, "aa") for doc_id in (*range(20), 21, 22)
    ]
    assert [row.doc_id for row in stripped if footer in row.text] == [19] and len(
        stripped
    ) == len(language_filtered)
    assert [row.doc_id for row in deduplicated] == [*range(20), 22]
    n_words = [
        sum(len(row.text.split()) for row in rows) for rows in (deduplicated, mixed)
    ]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], abs=2)
    assert all(row.n_chars == len(row.text) for row in stripped + mixed)
    assert [(row.doc_id, row.round_trip) for row in encoded] == [
        (row.doc_id, True) for row in mixed
    ]


def test_pipeline_is_deterministic_despite_lost_shuffle_output(spark, small_dir):
    expected = sorted(corpus_pipeline.run(spark, small_dir).collect())
    with losing_shuffle_output(spark):
        assert sorted(corpus_pipeline.run(spark, small_dir).collect()) == expected


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
