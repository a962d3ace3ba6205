"""Nearest-centroid language identification with several centroids per language and distance-based rejection.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Document frequencies and
rejection thresholds are computed from all labelled texts; only the centroids are fitted on a bounded sample.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, create_map, floor, lit, row_number

from pannier.functions.arrays import from_matrix, to_matrix
from pannier.functions.draws import random_fraction
from pannier.functions.rows import map_rows
from pannier.llm.frames import with_udf_columns
from pannier.settings import BROADCAST_BYTES, SEED

UNDETERMINED_LANGUAGE = "und"

_FEATURE_BITS = 14
N_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

SparseVector = tuple[np.ndarray, np.ndarray]


def count_ngrams(text: str | None) -> SparseVector:
    """Return the hashed feature indices and counts of the character 1- to 3-grams in `text`.

    The text is lowercased, and each run of non-letters is collapsed to one space.
    """
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), np.uint32)
    is_letter = np.char.isalpha(codes.view("U1"))
    keep_mask = is_letter | np.append(True, is_letter[:-1])
    codes = np.where(is_letter, codes, ord(" "))[keep_mask]
    ngrams = codes * _HASH_MULTIPLIER
    hashes = [ngrams[is_letter[keep_mask]]]
    for n in range(1, _MAX_NGRAM_LENGTH):
        ngrams = (ngrams[:-1] ^ codes[n:]) * _HASH_MULTIPLIER
        hashes.append(ngrams)
    counts = np.bincount(np.concatenate(hashes) >> (32 - _FEATURE_BITS))
    features = np.flatnonzero(counts > 0)
    return features, counts[features]


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier. `centroids` has one column per entry of `languages`.

    Short texts are further from every centroid than long ones, so `usual_scores` stores a baseline curve per
    language: (log2 of the n-gram count, mean cosine similarity) points computed from its training texts.
    """

    idf: np.ndarray
    languages: Sequence[str] = ()
    centroids: np.ndarray | None = None
    usual_scores: dict[str, list[tuple[float, float]]] = field(default_factory=dict)

    def weights(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts, dtype=np.float32)) * self.idf[features]
        return weights / np.linalg.norm(weights)

    def nearest(self, text: str | None) -> tuple[str, float, float | None]:
        """Return the nearest centroid's language, its cosine similarity and log2 of the text's n-gram count.

        The last value is None if the text has no letters or the model has no languages.
        """
        features, counts = count_ngrams(text)
        if not len(features) or not self.languages:
            return UNDETERMINED_LANGUAGE, 0.0, None
        cosines = self.weights(features, counts) @ self.centroids.take(features, axis=0)
        return (
            self.languages[cosines.argmax()],
            min(1.0, float(cosines.max())),
            float(np.log2(counts.sum())),
        )


def fit_language_model(
    docs: DataFrame,
    *,
    n_centroids: int = 4,
    sample_rows: int = 1000,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit a model on labelled rows with at least one letter. If there are none, the model has no languages.

    Spherical k-means fits up to `n_centroids` centroids per language on at most `sample_rows` distinct texts.
    """
    labelled = docs.select(col(text).alias("text"), col(lang).alias("lang"))
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    max_languages = BROADCAST_BYTES.of(docs.sparkSession) // (
        4 * N_FEATURES * n_centroids
    )
    n_texts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(n_texts) > max_languages:
        raise ValueError(
            f"The centroids of more than {max_languages} languages exceed {BROADCAST_BYTES.key}"
        )

    model = LanguageModel(_compute_idf(labelled.select("text"), sum(n_texts.values())))
    if not n_texts:
        return model
    centroid_table = (
        _fit_centroids(labelled, model, n_texts, n_centroids, sample_rows)
        .toArrow()
        .sort_by("lang")
    )
    centroids = np.ascontiguousarray(
        to_matrix(centroid_table["centroid"], N_FEATURES).T, np.float32
    )
    model = replace(
        model, languages=centroid_table["lang"].to_pylist(), centroids=centroids
    )
    return replace(model, usual_scores=_fit_score_baselines(labelled, model))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score_ratio: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add `lang_pred`, `score` (cosine similarity) and `rejected`, scoring each full text without a shuffle.

    A text is rejected if its score is at most `min_score_ratio` times the baseline for its length and language;
    `lang_pred` still holds the nearest language, with ties broken by name. If the text is null or has no letters,
    or the model has no languages, the row is rejected as `und` with score 0. Rows are scored independently, so
    duplicate rows get identical results.
    """
    curves = {
        language: np.array(points).T for language, points in model.usual_scores.items()
    }

    def predict(value: str | None) -> tuple:
        language, score, log_size = model.nearest(value)
        baseline = (
            np.interp(log_size, *curves[language])
            if log_size is not None and language in curves
            else 0.0
        )
        return language, score, bool(score <= min_score_ratio * baseline)

    return with_udf_columns(
        docs, predict, "lang_pred string, score double, rejected boolean", text
    )


def _compute_idf(texts: DataFrame, n_texts: int) -> np.ndarray:
    def count_doc_frequencies(rows: Iterator[tuple]) -> Iterator[tuple]:
        doc_counts = np.zeros(N_FEATURES, np.int64)
        for (text,) in rows:
            doc_counts[count_ngrams(text)[0]] += 1
        return zip(
            np.flatnonzero(doc_counts).tolist(), doc_counts[doc_counts > 0].tolist()
        )

    totals = (
        map_rows(texts, count_doc_frequencies, "feature int, n bigint")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    doc_frequencies = np.zeros(N_FEATURES)
    doc_frequencies[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + n_texts) / (1 + doc_frequencies))).astype(np.float32)


def _fit_centroids(
    labelled: DataFrame,
    model: LanguageModel,
    n_texts: dict[str, int],
    n_centroids: int,
    sample_rows: int,
) -> DataFrame:
    def vectorize(text: str) -> tuple:
        features, counts = count_ngrams(text)
        return features.astype(np.int32), model.weights(features, counts)

    def cluster_sample(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("draw")
        vectors = [
            (a.values.to_numpy(), b.values.to_numpy())
            for a, b in zip(sample["features"], sample["weights"])
        ]
        centroids = spherical_k_means(vectors, n_centroids)
        return pa.table(
            {
                "lang": sample["lang"][: len(centroids)],
                "centroid": from_matrix(centroids),
            }
        )

    # Pre-sample with a wide margin to avoid vectorizing texts that will not rank among the lowest draws.
    rates = create_map(
        *(
            lit(x)
            for lang, n in n_texts.items()
            for x in (lang, (2 * sample_rows + 50) / n)
        )
    )
    sampled = labelled.withColumn(
        "draw", random_fraction(SEED, "centroid sample", "text")
    )
    sampled = sampled.filter(col("draw") < rates[col("lang")])
    return (
        with_udf_columns(
            sampled, vectorize, "features array<int>, weights array<float>", "text"
        )
        .drop("text")
        .dropDuplicates(["lang", "draw"])
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= sample_rows)
        .groupBy("lang")
        .applyInArrow(cluster_sample, "lang string, centroid array<double>")
    )


def spherical_k_means(vectors: Sequence[SparseVector], k: int) -> np.ndarray:
    """Fit up to `k` unit centroids to sparse unit vectors, iterating until the mean cosine similarity converges."""
    assignments = np.arange(len(vectors)) % k
    score = -1.0
    while True:
        sums = np.zeros((k, N_FEATURES))
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        norms = np.linalg.norm(sums, axis=1)
        centroids = sums[norms > 0] / norms[norms > 0, None]
        cosines = np.array(
            [
                centroids.take(features, axis=1) @ weights
                for features, weights in vectors
            ]
        )
        assignments, score, prev_score = (
            cosines.argmax(axis=1),
            cosines.max(axis=1).mean(),
            score,
        )
        if score - prev_score < 1e-5:
            return centroids


def _fit_score_baselines(
    labelled: DataFrame, model: LanguageModel
) -> dict[str, list[tuple[float, float]]]:
    # Decimal sums are exact, so the thresholds do not depend on how the rows are partitioned.
    avg_size, avg_score = (
        avg(col(name).cast("decimal(12, 6)")).cast("double")
        for name in ("size", "score")
    )
    size_buckets = (
        with_udf_columns(
            labelled, model.nearest, "nearest string, score double, size double", "text"
        )
        .filter("nearest = lang and size is not null")
        .groupBy("lang", floor("size"))
        .agg(avg_size, avg_score)
    )
    curves: dict[str, list[tuple[float, float]]] = {}
    for language, _, *point in sorted(size_buckets.collect()):
        curves.setdefault(language, [(0.0, 0.0)]).append(tuple(point))
    return curves
