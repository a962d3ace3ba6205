import numpy as np
import pytest
from pyspark.sql.functions import expr

from pannier.llm.frames import read_corpus_table
from pannier.llm.jobs import label_languages
from pannier.llm.language import LanguageModel, fit_language_model, identify_languages
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
)

# One synthetic language is written in two scripts, which a single centroid would fit poorly.
SCRIPTS = {"aa": "two", "cc": "two", "bb": "one"}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (None, generate_text(5 + 5 * seed, seed, script), lang)
        for script, lang in SCRIPTS.items()
        for seed in range(30)
    ]
    rows += [
        *rows[:5],
        (1, None, "one"),
        (2, "12 34", "digits"),
        (3, generate_text(50, 0, "unknown"), None),
    ]
    return fit_language_model(documents(spark, rows), sample_rows=40)


def test_fits_separate_centroid_for_each_script(model):
    assert set(model.languages) == {"one", "two"}
    np.testing.assert_allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-5)
    for script, language in SCRIPTS.items():
        assert model.nearest(generate_text(300, "new", script))[:2] == (
            language,
            pytest.approx(1, abs=0.05),
        )


def test_rejects_unknown_language_and_non_alphabetic_texts_but_not_short_or_long_ones(
    spark, model
):
    long_prefix_text = "1 " * 50_000 + generate_text(50_000, 1, "bb").upper()
    texts = [
        None,
        "",
        " \n",
        "12 -- \U0001f9fa",
        generate_text(80, 1, "unknown"),
        generate_text(3, 1),
        generate_text(3, 1),
        long_prefix_text,
    ]
    result = identify_languages(
        documents(spark, ((None, text) for text in texts)), model
    )
    rows = result.select("lang_pred", "score", "rejected").collect()
    assert (
        rows[:4] == [("und", 0.0, True)] * 4
        and rows[4].rejected
        and rows[4].lang_pred in model.languages
    )
    assert [row[::2] for row in rows[5:]] == [
        ("two", False),
        ("two", False),
        ("one", False),
    ]
    assert_conflicting_columns_preserved(result)


def test_breaks_ties_by_language_name(spark):
    assert (
        fit_language_model(
            documents(spark, [(1, "kato", "zz"), (2, "kato", "yy")])
        ).nearest("kato")[0]
        == "yy"
    )


@pytest.mark.parametrize("training", [[], [(1, "words without a language")]])
def test_predicts_undetermined_without_labelled_training_data(spark, training):
    result = identify_languages(
        documents(spark, [(1, "kato")]), fit_language_model(documents(spark, training))
    )
    assert result.select("lang_pred", "score", "rejected").collect() == [
        ("und", 0.0, True)
    ]


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = read_corpus_table(spark, medium_dir, "documents")
    result = label_languages(spark, medium_dir)
    held_out = result.where("held_out").join(docs, "doc_id").toPandas()
    assert (
        held_out.lang == held_out.lang_pred
    ).mean() > 0.98 and held_out.rejected.mean() < 0.02
    assert held_out.score.between(0, 1).all()

    mislabelled_docs = docs.join(result, "doc_id").withColumn(
        "lang", expr("if(held_out, 'wrong', lang)")
    )
    mislabelled_docs.select(*docs.columns).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(
        label_languages(spark, str(tmp_path))
    ) == collect_sorted_rows(result)
