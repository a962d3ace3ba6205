"""Build a tokenized training mix from raw documents: `spark-submit corpus_pipeline.py DATA_DIR OUT_DIR`.

Each stage consumes the full output of the previous one. Every stage except the last preserves its input columns.
"""

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from pannier.llm.frames import read_documents
from pannier.llm.jobs import SOURCE_WEIGHTS, tokenize_and_verify
from pannier.llm.language import fit_language_model, identify_languages
from pannier.llm.line_dedup import dedup_lines
from pannier.llm.minhash import NearDuplicates
from pannier.llm.mixing import round_robin_weights, mix_sources
from pannier.llm.pieces import Vocabulary
from pannier.session import build_session, resolve_output_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match no corpus language. Fill a null `lang` with the prediction."""
    packed_df = docs.select("text", struct("*").alias("row"))
    accepted_df = identify_languages(packed_df, fit_language_model(docs)).filter(
        "not rejected"
    )
    return _restore_row_columns(accepted_df, lang=coalesce("row.lang", "lang_pred"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the last. Documents left empty are retained."""
    deduped_df = dedup_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("row")),
        keep_last=True,
    )
    return _with_text_lengths(
        _restore_row_columns(deduped_df, text=col("text")), like=docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact or near duplicates. Documents with no words are never matched."""
    return NearDuplicates.among(docs).drop_from(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words.

    A document appears at most twice, in full or in part. Documents with no words are dropped.
    """
    return _with_text_lengths(
        mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS)).documents(docs),
        like=docs,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and verify that they decode back to the original text."""
    return tokenize_and_verify(docs, Vocabulary.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared scratch space."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = resolve_output_dir(spark, None)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def _restore_row_columns(df: DataFrame, **overrides: Column) -> DataFrame:
    """Apply `overrides` and unpack the `row` struct, which protects input columns from being overwritten by operators."""
    row = col("row")
    for name, value in overrides.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def _with_text_lengths(docs: DataFrame, like: DataFrame) -> DataFrame:
    with_lengths_df = docs.withColumn("n_chars", length("text").cast("bigint"))
    return with_lengths_df.select(*(f"`{name}`" for name in like.columns))


if __name__ == "__main__":
    data_dir, out_dir = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(out_dir)
