"""Nearest-centroid language identification with several centroids per language.

Each text is represented as the L2-normalized TF-IDF vector of its hashed letter 2-, 3- and 4-grams.
Spherical k-means fits a few centroids per language to cover different scripts, registers and text
lengths. A text is assigned the language of the centroid with the highest cosine similarity, and is
rejected if that similarity is too low.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktrail.llm.batches import map_rows, map_values, encode_utf8
from ticktrail.llm.hashing import IS_LETTER, to_code_points, decode_lowercase
from ticktrail.llm.staging import with_struct_fields
from ticktrail.session import create_local_dataframe

UNDETERMINED = "und"

_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_MULTIPLIER = np.uint32(0x9E3779B1)
_CLUSTER_ITERATIONS = 10
_MAX_SAMPLE_HASH = (1 << 63) - 1
_MAX_MODEL_BYTES = 256 << 20

# Text sizes (log2 of the distinct n-gram count) at which a typical cosine similarity is recorded.
_SIZE_STEPS = np.arange(_FEATURE_BITS + 1)


def _count_ngrams(body: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct features and their counts. A run of non-letters is one separator."""
    code_points = to_code_points(f" {decode_lowercase(body)} ")
    is_letter = IS_LETTER.take(code_points, mode="clip")
    keep_mask = np.ones(len(code_points), bool)
    np.logical_or(is_letter[1:], is_letter[:-1], out=keep_mask[1:])
    letters = (code_points * is_letter + 1).compress(keep_mask)
    hashes, ngrams = letters * _MULTIPLIER, []
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ letters[offset:]) * _MULTIPLIER
        ngrams.append(hashes)
    return np.unique(np.concatenate(ngrams) >> (32 - _FEATURE_BITS), return_counts=True)


def _compute_tfidf_vector(
    body: bytes, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features, counts = _count_ngrams(body)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, values / (np.sqrt(values @ values) or 1)


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies and one column of ``centroids`` per entry in ``languages``.

    Short texts are far from every centroid, so ``typical`` stores, per centroid, the median cosine
    similarity of its language's texts at each of several text sizes.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    typical: np.ndarray

    def classify(self, body: bytes, tolerance: float) -> tuple[str, float, bool]:
        """Return (nearest language, cosine similarity, is rejected) for a UTF-8 text."""
        features, values = _compute_tfidf_vector(body, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, not len(features)
        cosines = values @ self.centroids.take(features, axis=0)
        nearest = cosines.argmax()
        cosine = min(float(cosines[nearest]), 1.0)
        typical_cosine = np.interp(
            np.log2(len(features)), _SIZE_STEPS, self.typical[nearest]
        )
        return (
            self.languages[nearest],
            cosine,
            bool(cosine < (1 - tolerance) * typical_cosine),
        )


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_doc_freqs(rows: Iterator[tuple]) -> Iterator[tuple]:
        # The extra last slot holds the total document count.
        doc_freqs = np.zeros(_FEATURES + 1, np.int64)
        for (body,) in rows:
            doc_freqs[_count_ngrams(body)[0]] += 1
            doc_freqs[-1] += 1
        if doc_freqs[-1]:
            yield (doc_freqs,)

    partial_counts = map_rows(
        texts.select("body"), count_doc_freqs, "holders array<long>"
    )
    totals = (
        partial_counts.select(F.posexplode("holders"))
        .filter("col > 0")
        .groupBy("pos")
        .sum("col")
    )
    features, counts = (column.to_numpy() for column in totals.toArrow().columns)
    doc_freqs = np.zeros(_FEATURES + 1)
    doc_freqs[features] = counts
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _compute_sample_cutoffs(
    hashed_texts: DataFrame, sample_size: int, centroids: int
) -> list[tuple[str, int]]:
    """Return per-language ``draw`` cutoffs that select slightly over ``sample_size`` distinct texts."""
    max_languages = _MAX_MODEL_BYTES // (4 * _FEATURES * centroids)
    language_counts = hashed_texts.groupBy("language").agg(F.count_distinct("draw"))
    counts = language_counts.orderBy("language").take(max_languages + 1)
    if len(counts) > max_languages:
        raise ValueError(
            f"A model with {centroids} centroids each holds up to {max_languages} languages."
        )
    target_size = sample_size + 4 * math.isqrt(sample_size) + 16
    return [
        (language, _MAX_SAMPLE_HASH * min(target_size, count) // count)
        for language, count in counts
    ]


def _cluster_vectors(
    vectors: list[tuple[np.ndarray, np.ndarray]], k: int
) -> tuple[np.ndarray, ...]:
    """Return up to ``k`` unit centroids and each vector's cosine similarity to the nearest one.

    Similarities are leave-one-out: a vector is excluded from its own centroid, like an unseen text.
    """
    # Initializing from groups of similar size is deterministic and avoids seeding on an outlier.
    size_order = np.argsort([len(features) for features, _ in vectors], kind="stable")
    nearest = size_order.argsort() * k // len(vectors)
    for _ in range(_CLUSTER_ITERATIONS):
        cluster_ids = np.unique(nearest, return_inverse=True)[1]
        sums = np.zeros((cluster_ids.max() + 1, _FEATURES))
        for cluster_id, (features, values) in zip(cluster_ids, vectors):
            sums[cluster_id, features] += values
        norms = np.linalg.norm(sums, axis=1)
        dot_products = np.array(
            [sums.take(features, axis=1) @ values for features, values in vectors]
        )
        nearest = (dot_products / norms).argmax(axis=1)
        if (nearest == cluster_ids).all():
            break
    is_member = cluster_ids[:, None] == np.arange(len(sums))
    leave_one_out_norms = np.sqrt(
        np.maximum(norms**2 - is_member * (2 * dot_products - 1), 1)
    )
    return sums / norms[:, None], (
        (dot_products - is_member) / leave_one_out_norms
    ).max(axis=1)


def _compute_median_cosines(sizes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Compute the median cosine by text size, scaling with sqrt(size) below the observed range."""
    buckets = np.log2(sizes).round()
    observed = np.unique(buckets)
    medians = [np.median(cosines[buckets == bucket]) for bucket in observed]
    return np.interp(_SIZE_STEPS, observed, medians) * 2 ** (
        np.minimum(_SIZE_STEPS - observed[0], 0) / 2
    )


def fit_language_model(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on the labelled rows. Rows with no language or no letters add no features.

    Document frequencies are computed over all labelled rows. Each language is clustered in a
    separate task, on at most ``sample_per_language`` distinct texts sampled by text hash.
    """
    texts = labelled.select(language_column, encode_utf8(text_column)).toDF(
        "language", "body"
    )
    texts = texts.filter(F.col("language").isNotNull() & (F.length("body") > 0))
    idf = _compute_idf(texts)
    hashed_texts = texts.withColumn(
        "draw", F.xxhash64("body").bitwiseAND(_MAX_SAMPLE_HASH)
    )
    cutoffs = _compute_sample_cutoffs(
        hashed_texts, sample_per_language, centroids_per_language
    )

    def vectorize(rows: Iterator[tuple]) -> Iterator[tuple]:
        for language_id, sample_hash, body in rows:
            features, values = _compute_tfidf_vector(body, idf)
            if len(features):
                yield language_id, sample_hash, features.tobytes(), values.tobytes()

    def fit_centroids(rows: Iterator[tuple]) -> Iterator[tuple]:
        for language_id, sample in groupby(rows, itemgetter(0)):
            vectors = [
                (np.frombuffer(features, np.uint32), np.frombuffer(values, np.float32))
                for _, _, features, values in islice(sample, sample_per_language)
            ]
            centroids, cosines = _cluster_vectors(vectors, centroids_per_language)
            median_cosines = _compute_median_cosines(
                np.array([len(features) for features, _ in vectors]), cosines
            )
            yield from (
                (cutoffs[language_id][0], median_cosines, np.float32(centroid))
                for centroid in centroids
            )

    cutoff_rows = [(language_id, *cutoff) for language_id, cutoff in enumerate(cutoffs)]
    cutoffs_df = create_local_dataframe(
        texts.sparkSession, cutoff_rows, "number int, language string, cutoff long"
    )
    sample = hashed_texts.join(F.broadcast(cutoffs_df), "language").filter(
        "draw <= cutoff"
    )
    sample = sample.select("number", "draw", "body").distinct()
    vectors = map_rows(
        sample, vectorize, "number int, draw long, features binary, values binary"
    )
    vectors = vectors.repartitionById(len(cutoffs) or 1, "number")
    schema = "language string, typical array<double>, centroid array<float>"
    fitted = map_rows(
        vectors.sortWithinPartitions("number", "draw"), fit_centroids, schema
    )
    languages, median_cosines, centroids = fitted.toArrow().sort_by("language").columns
    return LanguageModel(
        idf,
        languages.to_pylist(),
        centroids.combine_chunks().flatten().to_numpy().reshape(-1, _FEATURES).T.copy(),
        median_cosines.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_SIZE_STEPS)),
    )


def _predict_language(
    model: LanguageModel, tolerance: float, text_column: str
) -> Column:
    return_type = "struct<lang_pred: string, score: double, rejected: boolean>"
    return map_values(
        lambda body: model.classify(body, tolerance),
        return_type,
        encode_utf8(text_column),
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    tolerance: float = 0.6,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity to the nearest centroid) and ``rejected``.

    A text is rejected if its score is more than the fraction ``tolerance`` below the typical score
    for its size and language; it is still assigned its nearest language. A text with no letters,
    including null or empty text, is labelled ``und`` with score 0 and rejected. A model fitted on
    no data labels all other texts ``und`` too, but does not reject them. Ties go to the language
    that sorts first. Predictions depend only on the full text, so duplicate rows get equal results.
    """
    return with_struct_fields(
        documents, _predict_language(model, tolerance, text_column)
    )


def drop_rejected(
    documents: DataFrame,
    model: LanguageModel,
    tolerance: float = 0.6,
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents that :func:`identify_languages` rejects, without adding columns."""
    return documents.filter(
        ~_predict_language(model, tolerance, text_column)["rejected"]
    )
