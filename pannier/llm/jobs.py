"""Jobs that run each corpus operator on its input table with production settings and return one row per item."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    transform,
)

from pannier.llm.chats import build_prefix_trees, decode_conversations
from pannier.llm.embeddings import group_similar_vectors
from pannier.llm.frames import read_corpus_table, read_documents, encode_utf8
from pannier.llm.language import fit_language_model, identify_languages
from pannier.llm.line_dedup import dedup_lines
from pannier.llm.minhash import NearDuplicates
from pannier.llm.mixing import round_robin_weights, mix_sources
from pannier.llm.pieces import Vocabulary, encode_texts
from pannier.llm.pii import find_personal_data, fit_span_classifier
from pannier.llm.pii_labelers import BASE_KINDS
from pannier.llm.quality import apply_cascade, order_rules
from pannier.llm.urls import (
    ALLOW,
    BLOCK,
    classify_urls,
    create_listed_rules,
    mine_rules,
    extract_path,
)
from pannier.operators.joins import HotKeys

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def tokenize_documents(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Tokenize every document and verify that the token ids decode to the original text."""
    return tokenize_and_verify(
        read_documents(spark, data_dir), Vocabulary.load(model_path)
    )


def tokenize_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_tokens` (0 for null text), `token_ids` and the `round_trip` check result for each row."""
    n_tokens = (
        coalesce(array_size("token_ids"), lit(0)).cast("bigint").alias("n_tokens")
    )
    return encode_texts(docs, vocabulary, verify=True).select(
        "doc_id", n_tokens, "token_ids", "round_trip"
    )


def format_conversations(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Format all conversations as prefix trees of tokens, ready for training."""
    return build_prefix_trees(
        read_corpus_table(spark, data_dir, "conversations"), Vocabulary.load(model_path)
    )


def audit_formatting(turns: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Round-trip each conversation through its prefix tree and return digests of its turns and loss text."""
    decoded = decode_conversations(build_prefix_trees(turns, vocabulary), vocabulary)
    turn_texts = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return decoded.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(turn_texts, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("bigint").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report the number of words taken from each document."""
    return mix_sources(
        read_documents(spark, data_dir), round_robin_weights(SOURCE_WEIGHTS)
    ).taken_words()


def locate_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in every document, returning counts and a digest of the base spans plus a list of all spans."""

    def serialize_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    docs = read_documents(spark, data_dir)
    return find_personal_data(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(spans, s -> s.is_base and s.kind = '{k}'))) as n_{k}"
            )
            for k in BASE_KINDS
        ),
        sha2(
            serialize_spans(F.filter("spans", lambda span: span["is_base"])), 256
        ).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def screen_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document and report the counts used by the two base rules."""
    docs = read_documents(spark, data_dir)
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words").alias(
        "base_failed"
    )
    return apply_cascade(docs, order_rules(docs), report=metrics).select(
        "doc_id", *metrics, base_failed, "kept"
    )


def group_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label and mark the first of each group as kept."""
    grouped = group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), within="label"
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL using the listed rules, falling back to rules mined from labelled pages.

    A page inherits the label of the document whose id is the last number in its path. It is bad if that
    document is low quality or toxic.
    """
    pages, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("pages", "labels")
    )
    path_doc_id = regexp_extract(
        extract_path(col("url")), r"/([0-9]++)[^0-9]*+$", 1
    ).try_cast("bigint")
    urls = pages.select("url", path_doc_id.alias("doc_id")).dropna()
    doc_flags = labels.selectExpr("doc_id", "quality = 0 or toxic = 1 as is_bad")
    labelled = HotKeys.of(urls, "doc_id").join(urls, doc_flags, ["doc_id"])
    result = classify_urls(
        pages, create_listed_rules(spark, URL_RULES), mine_rules(labelled)
    )
    return result.selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "array_join(mined_rule, ' ') as mined_rule",
    )


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents and mark the first of each group as kept."""
    return NearDuplicates.among(read_documents(spark, data_dir)).report()


def label_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on an 80% split and predict the language of every document."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = fit_language_model(docs.filter("not held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def strip_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping each only in the last of those documents.

    Returns line counts and a digest of the remaining text for each document.
    """
    deduped = dedup_lines(read_documents(spark, data_dir), keep_last=True)
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(encode_utf8("text"), 256).alias("kept_sha256"),
    )
