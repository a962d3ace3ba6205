"""PII detection by weak supervision, with no hand-labelled spans (Ratner et al., Data Programming, 2016).

The labelers in `pii_labelers` vote on every candidate span in the corpus. Expectation-maximisation estimates each
labeler's reliability from the vote pattern counts, which gives every span a soft label. A logistic regression
classifier is fitted to these labels. Dropout is applied to the votes during training, so that it also learns from
a span's shape and context and can classify spans on which the labelers abstain.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pannier.functions.arrays import sigmoid, to_matrix
from pannier.functions.rows import map_rows
from pannier.llm.frames import with_udf_columns
from pannier.llm.pii_labelers import (
    KINDS,
    LABELERS,
    Candidate,
    Span,
    find_base_spans,
    find_candidate_spans,
)
from pannier.session import checkpoint
from pannier.settings import SEED

SPANS_TYPE = "array<struct<kind:string, start:int, end:int, is_base:boolean, probability:double>>"

# Prior on each labeler's reliability, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 50
# Assume that every labeler is better than chance but never perfect.
_RELIABILITY_RANGE = (0.55, 0.99)
_N_TRAITS, _TRAIT_BUCKETS = 4, 2**14
_DROPOUT_RATE = 0.25
_L2_PENALTY = 20.0
_TRAINING_STEPS = 150


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic classifier for PII spans. `reliabilities` holds each labeler's estimated accuracy when it votes."""

    reliabilities: dict[str, float]
    vote_weights: np.ndarray
    trait_weights: np.ndarray

    def probability(self, candidate: Candidate) -> float:
        return float(
            sigmoid(
                self.vote_weights @ _apply_labelers(candidate)
                + self.trait_weights[_extract_features(candidate)].sum()
            )
        )


def fit_span_classifier(
    docs: DataFrame, *, sample_spans: int = 50_000, text: str = "text"
) -> SpanClassifier:
    """Estimate labeler reliabilities on all spans, and fit the classifier on at most `sample_spans` of them.

    If there are no spans, the labelers keep their prior reliability and the classifier is their weighted vote.
    """

    def featurize_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (value,) in rows:
            for span in {*find_base_spans(value), *find_candidate_spans(value)}:
                candidate = Candidate.at(value, span)
                yield _apply_labelers(candidate), _extract_features(
                    candidate
                ), xxhash.xxh3_64_intdigest(repr(candidate).encode()) / 2**64

    texts = docs.select(text).dropna()
    spans = checkpoint(
        map_rows(
            texts,
            featurize_spans,
            "votes array<tinyint>, traits array<int>, draw double",
        )
    )
    patterns = sorted(spans.groupBy("votes").count().collect())
    counts = np.array([count for _, count in patterns])
    reliabilities = estimate_reliabilities(
        np.reshape([votes for votes, _ in patterns], (-1, len(LABELERS))), counts
    )

    sampled_df = spans.filter(
        col("draw") < sample_spans / max(1.0, float(counts.sum()))
    ).distinct()
    sample = sampled_df.orderBy("draw").limit(sample_spans).toArrow()
    votes = to_matrix(sample["votes"], len(LABELERS))
    features = to_matrix(sample["traits"], _N_TRAITS).astype(int)
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())),
        *_fit_logistic_regression(votes, features, _log_odds(reliabilities)),
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Run expectation-maximisation on distinct vote patterns, assuming that labeler errors are independent."""
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    while True:
        pii_probability = sigmoid(votes @ _log_odds(reliabilities))[:, None]
        expected_correct = counts @ (
            (votes > 0) * pii_probability + (votes < 0) * (1 - pii_probability)
        )
        estimate = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        reliabilities, prev_reliabilities = (
            np.clip(estimate, *_RELIABILITY_RANGE),
            reliabilities,
        )
        if np.abs(reliabilities - prev_reliabilities).max() < 1e-6:
            return reliabilities


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier,
    *,
    min_probability: float = 0.7,
    text: str = "text",
) -> DataFrame:
    """Add the PII `spans` of each full text, as code point offsets sorted by start and kind. Needs no shuffle.

    Base spans are always kept. Candidates that reach `min_probability` are added in descending probability, unless
    they overlap an accepted span. Null or empty text has no spans, and duplicate rows get identical spans.
    """

    def detect_spans(value: str | None) -> tuple:
        value = value or ""
        accepted = {span: (True, 1.0) for span in find_base_spans(value)}
        coverage_mask = bytearray(len(value))
        for span in accepted:
            _mark_span_covered(coverage_mask, span)
        scored = [
            (classifier.probability(Candidate.at(value, span)), span)
            for span in find_candidate_spans(value)
        ]
        for probability, span in sorted(scored, reverse=True):
            if probability >= min_probability and not any(
                coverage_mask[span.start : span.end]
            ):
                accepted[span] = (False, probability)
                _mark_span_covered(coverage_mask, span)
        sorted_spans = sorted(
            accepted, key=lambda span: (span.start, KINDS.index(span.kind))
        )
        return ([(*span, *accepted[span]) for span in sorted_spans],)

    return with_udf_columns(docs, detect_spans, f"spans {SPANS_TYPE}", text)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each of `spans` with a placeholder such as [EMAIL]; overlapping spans share the first placeholder."""

    def redact_spans(value: str | None, spans: Iterable[dict]) -> tuple:
        parts, end = [], 0
        for span in spans:
            if span["start"] >= end:
                parts += [value[end : span["start"]], f"[{span['kind'].upper()}]"]
            end = max(end, span["end"])
        return (value and "".join([*parts, value[end:]]),)

    return with_udf_columns(docs, redact_spans, f"`{text}` string", text, "spans")


def _apply_labelers(candidate: Candidate) -> list[int]:
    return [labeler(candidate) for labeler in LABELERS.values()]


def _extract_features(candidate: Candidate) -> list[int]:
    """Return hashed features for the span's shape, length and adjacent words, each crossed with its kind."""
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d+", "9", candidate.value))
    context_words = [
        re.findall(r"\w+", candidate.before)[-1:],
        re.findall(r"\w+", candidate.after)[:1],
    ]
    features = [
        re.sub(r"[a9]{2,}", "x", shape),
        min(len(candidate.value), 64),
        *context_words,
    ]
    feature_keys = (
        f"{candidate.kind} {index} {feature}".encode()
        for index, feature in enumerate(features)
    )
    return [xxhash.xxh3_64_intdigest(key) % _TRAIT_BUCKETS for key in feature_keys]


def _fit_logistic_regression(
    votes: np.ndarray, features: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on soft labels, regularising towards the weighted vote so that rare kinds fall back on it."""
    labels = sigmoid(votes @ log_odds)
    masked_votes = votes * (
        np.random.default_rng(SEED).random(votes.shape) >= _DROPOUT_RATE
    )
    vote_weights = log_odds.copy()
    feature_weights = np.zeros(_TRAIT_BUCKETS)
    # Scale each weight's gradient by an upper bound on its curvature so that updates cannot overshoot.
    curvature_scale = (_N_TRAITS + len(log_odds)) / 4
    vote_curvature = curvature_scale * np.abs(masked_votes).sum(axis=0) + _L2_PENALTY
    feature_curvature = (
        curvature_scale * np.bincount(features.ravel(), minlength=_TRAIT_BUCKETS)
        + _L2_PENALTY
    )
    for _ in range(_TRAINING_STEPS):
        errors = labels - sigmoid(
            masked_votes @ vote_weights + feature_weights[features].sum(axis=1)
        )
        feature_gradient = np.bincount(
            features.ravel(), np.repeat(errors, _N_TRAITS), _TRAIT_BUCKETS
        )
        vote_weights += (
            errors @ masked_votes - _L2_PENALTY * (vote_weights - log_odds)
        ) / vote_curvature
        feature_weights += (
            feature_gradient - _L2_PENALTY * feature_weights
        ) / feature_curvature
    return vote_weights, feature_weights


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _mark_span_covered(coverage_mask: bytearray, span: Span) -> None:
    coverage_mask[span.start : span.end] = b"\1" * (span.end - span.start)
