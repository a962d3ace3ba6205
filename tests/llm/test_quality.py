import re

from hypothesis import given
from hypothesis import strategies as st

from pannier.llm.frames import WORD_PATTERN, read_corpus_table
from pannier.llm.jobs import screen_documents
from pannier.llm.quality import (
    RULES,
    TextMetrics,
    apply_cascade,
    greedy_rule_order,
    order_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
)

WORDS = generate_text(120, 0).split()
# One text per quality rule, constructed to fail that rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(49, 0),
    "repeated_phrases": f"{generate_text(40, 0)} " * 2,
    "repeated_lines": generate_text(60, 0) + "\nsubscribe-to-our-newsletter-today" * 6,
    "doubled_words": " ".join(f"{word} {word}" for word in WORDS),
    "odd_word_length": " ".join(word * 3 for word in WORDS),
    "symbols": "# ".join(WORDS),
    "few_letters": " ".join(f"{word} {1000 + i}" for i, word in enumerate(WORDS)),
    "capitals": " ".join(WORDS).upper(),
    "exclamations": "! ".join(WORDS),
    "bullets": "".join(f"- {generate_text(9, seed)}\n" for seed in range(9)),
    "cut_off_lines": "".join(f"{generate_text(9, seed)}...\n" for seed in range(9)),
}


@given(st.text("ab#| \n\r\u00a0é"))
def test_text_metrics_match_reference_implementation(text):
    words = re.findall(WORD_PATTERN, text)
    lines = text.split("\n")
    metrics = TextMetrics(text.encode())
    trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for i in range(3)
    }
    n_dup_lines = sum(
        bool(re.search(WORD_PATTERN, line)) and line in lines[:i]
        for i, line in enumerate(lines)
    )
    assert (metrics.n_words, metrics.word_chars) == (len(words), len("".join(words)))
    assert (metrics.n_dup_lines, metrics.n_repeat_words) == (n_dup_lines, len(repeated))
    assert metrics.n_symbols == len(re.findall("[#*$%&|<>]", text))


def test_greedy_rule_order_ignores_already_rejected_documents():
    costs = {"dear": 50, "cheap": 1, "redundant": 2, "idle": 1}
    outcomes = {
        frozenset({"cheap", "redundant"}): 10,
        frozenset({"dear"}): 30,
        frozenset(): 60,
    }
    assert greedy_rule_order(costs, outcomes) == ["cheap", "dear", "idle", "redundant"]


def test_cheap_selective_rule_runs_first_and_short_circuits_cascade(spark):
    docs = documents(spark, ((doc_id, "again! " * 5000) for doc_id in range(60)))
    ordered_rules = order_rules(
        docs,
        {name: RULES[name] for name in ("bullets", "repeated_phrases", "exclamations")},
    )
    assert list(ordered_rules)[0] == "exclamations"
    result = apply_cascade(docs, {**ordered_rules, "never reached": lambda text: 1 / 0})
    assert result.select("rejected_by").distinct().collect() == [("exclamations",)]


def test_each_rule_rejects_its_example_and_filtering_is_order_independent(spark):
    clean_texts = [
        generate_text(50, 1),
        generate_text(50, 1),
        generate_text(100_000, 2),
        generate_text(80, 3, "cc"),
    ]
    docs = documents(
        spark,
        (
            (None, text)
            for text in [*LOW_QUALITY_TEXTS.values(), *EDGE_CASE_TEXTS, *clean_texts]
        ),
    )
    result = apply_cascade(docs, RULES)
    assert [row.rejected_by for row in result.collect()] == [
        *LOW_QUALITY_TEXTS,
        *["too_short"] * len(EDGE_CASE_TEXTS),
        *[None] * 4,
    ]
    assert (
        apply_cascade(docs, order_rules(docs)).select("kept").collect()
        == result.select("kept").collect()
    )
    assert_conflicting_columns_preserved(result)
    assert list(order_rules(documents(spark, []))) == list(RULES)


def test_job_matches_quality_labels(spark, medium_dir):
    result = (
        screen_documents(spark, medium_dir)
        .join(read_corpus_table(spark, medium_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert not (result.kept & result.base_failed).any()
    assert (result.kept == (result.quality == 1))[~result.base_failed].mean() > 0.98
