"""Tests for PII detection and redaction. All names, numbers, addresses and keys are synthetic."""

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pannier.llm.frames import read_corpus_table
from pannier.llm.jobs import locate_personal_data
from pannier.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    fit_span_classifier,
    redact,
)
from pannier.llm.pii_labelers import BASE_KINDS, Candidate, find_base_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
)

KEY = "3fdf5a35c7b8d733c0b5c7d364eda8ac88d929d1"
REDACTIONS = {
    "é ann.b@mail.example.com, 10.0.0.255": "é [EMAIL], [IP]",
    "4111 1111 1111 1111 or +1 (202) 555-0143.": "[CARD] or [PHONE].",
    "1.2.3.4@example.com": "[EMAIL]",
    "write to ann [at] example [dot] org": "write to [EMAIL]",
    "call (202) 555-0143 now": "call [PHONE] now",
    "SSN: 219-09-9999": "SSN: [NATIONAL_ID]",
    "pay to GB82 WEST 1234 5698 7654 32": "pay to [IBAN]",
    "from 2001:db8:85a3::8a2e:370:7334": "from [IP]",
    f'token = "{KEY}"': 'token = "[SECRET]"',
    "ask Dr. Quillfeather or Maria Quillfeather": "ask [NAME] or [NAME]",
    "at 12 Acacia Avenue": "at [ADDRESS]",
}
NON_PII_TEXTS = [
    f"commit {KEY}",
    "order 1234567812345678",
    "on 2024-01-15 at 10:15:00",
    "pi 3.14159265",
    "999.1.1.1",
]


def reference_pii_spans(text: str) -> list[tuple]:
    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
        ) % 10 == 0

    detectors = [
        (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 10 <= len(digits) <= 15),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(BASE_KINDS, detectors)
        for match in re.finditer(pattern, text)
        if is_valid(match[0], [int(c) for c in match[0] if c.isdigit()])
    ]
    return sorted(spans, key=lambda span: span[1])


@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.-+ (é\n01",
                "b.c",
                "255.",
                "0256",
                "1.2.3",
                "4111111111111111",
                "+1202555",
            ]
        )
    )
)
@settings(max_examples=2000, deadline=None)
def test_base_spans_match_reference_implementation(parts):
    assert sorted(find_base_spans("".join(parts))) == sorted(
        reference_pii_spans("".join(parts))
    )


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.8, 0.6, 0.7])
    labels = rng.choice([-1, 1], (40_000, 1))
    votes = (
        labels
        * np.where(rng.random((40_000, 4)) < true_reliabilities, 1, -1)
        * (rng.random((40_000, 4)) < 0.7)
    )
    estimated = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(estimated, true_reliabilities, atol=0.02)


def test_redacts_pii_without_false_positives(spark):
    clean_texts = [
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(50_000, 0),
        "a" * 10**6 + "@",
        "1" * 10**6,
        "a.:" * 10**5,
        "+1 " * 10**5,
    ]
    docs = documents(
        spark, ((None, text) for text in [*REDACTIONS, *REDACTIONS, *clean_texts])
    )
    result = redact(find_personal_data(docs, fit_span_classifier(docs)))
    texts = [row.text for row in result.collect()]
    assert (
        texts[: 2 * len(REDACTIONS) + len(NON_PII_TEXTS)]
        == [*REDACTIONS.values()] * 2 + NON_PII_TEXTS
    )
    assert all(
        text == expected
        for text, expected in zip(
            texts[2 * len(REDACTIONS) :], clean_texts, strict=True
        )
    )
    assert_conflicting_columns_preserved(result)


def test_classifier_generalizes_to_candidates_where_all_labelers_abstain(spark):
    keys = [hashlib.sha1(bytes(i)).hexdigest() for i in range(500)]
    trained = fit_span_classifier(
        documents(spark, enumerate(f'token = "{key}"' for key in keys))
    )
    untrained = fit_span_classifier(documents(spark, []))
    no_context_candidate = Candidate("secret", KEY, "", "")
    assert (
        untrained.probability(no_context_candidate) == 0.5
        and trained.probability(no_context_candidate) > 0.55
    )


def test_job_reports_base_spans_and_does_not_flag_plain_prose(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents")
    for row in (
        locate_personal_data(spark, medium_dir).join(docs, "doc_id", "full").collect()
    ):
        spans = reference_pii_spans(row.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in BASE_KINDS] == [
            sum(span[0] == k for span in spans) for k in BASE_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and (
            row.spans == "" or re.search("[0-9@]", row.text)
        )
