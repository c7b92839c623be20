"""Nearest-centroid language identification with multiple centroids per language.

Texts are represented as normalised TF-IDF vectors of hashed byte n-grams. Each language's training vectors
are clustered with spherical k-means, and a text is assigned the language of the centroid with the highest
cosine similarity. The prediction is rejected if that similarity is far below what is typical for texts of
the same language and length.
"""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, xxhash64

from flowcast.llm.batches import (
    as_lists,
    as_struct,
    flatten_bytes,
    flatten_lists,
    sizes_to_offsets,
    owners,
    batched_udf,
)
from flowcast.llm.documents import clean_text, sample_per_label
from flowcast.operators.shipping import register_pickle_by_value
from flowcast.sources.folders import scratch_tables

register_pickle_by_value(__name__)

UNDETERMINED = "und"
NGRAM_BYTES = (2, 3, 4)
FEATURE_BITS = 14
FEATURES = 1 << FEATURE_BITS
REJECTION_RATIO = 0.3

_KMEANS_STEPS = 10
_MINOR_CLUSTER_FRACTION = 0.25
_SLICE_BYTES, _SLICE_ROWS = 1 << 18, 64
_BYTES_PER_CHUNK = 1 << 19
_SPACE = 32
_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageProfile(NamedTuple):
    """A language's centroids and its typical cosine similarity by text length (in bytes after normalisation)."""

    name: str
    centroids: np.ndarray
    lengths: np.ndarray
    typical_cosines: np.ndarray


class LanguageModel(NamedTuple):
    """Per-feature inverse document frequencies and the language profiles, sorted by name."""

    idf: np.ndarray
    languages: list[LanguageProfile]


def fit_language_model(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    texts_per_language: int = 1000,
    centroids_per_language: int = 4,
) -> LanguageModel:
    """Fit a model on up to ``texts_per_language`` full texts per language, sampled by a hash of the id.

    The IDF weights, centroids and typical cosine similarities are all computed from this sample.
    Rows with a null language or no letters are ignored, and duplicate texts count once. If no rows
    remain, the model has no languages.
    """
    labelled = documents.filter(col(language_column).isNotNull()).select(
        col(id_column).alias("id"),
        col(language_column).cast("string").alias("label"),
        clean_text(text_column).alias("text"),
    )
    texts = (
        sample_per_label(labelled, texts_per_language)
        .drop("id")
        .filter(col("text").rlike(r"\p{L}"))
        .distinct()
    )
    tf_udf = batched_udf(
        _sparse_term_frequencies,
        "features array<int>, tf array<float>, length long",
        _SLICE_BYTES,
        _SLICE_ROWS,
    )
    with scratch_tables(documents.sparkSession) as materializer:
        sample = materializer(
            texts.select(
                "label", xxhash64("text").alias("draw"), tf_udf("text").alias("terms")
            )
        )
        doc_frequency = np.zeros(FEATURES)
        feature_counts = (
            sample.select(explode("terms.features").alias("feature"))
            .groupBy("feature")
            .count()
            .toArrow()
        )
        doc_frequency[feature_counts["feature"].to_numpy()] = feature_counts[
            "count"
        ].to_numpy()
        idf = (1 + np.log((1 + sample.count()) / (1 + doc_frequency))).astype(
            np.float32
        )
        clusters = (
            sample.select("label", "draw", "terms.*")
            .groupBy("label")
            .applyInArrow(
                lambda group: _cluster_language(idf, centroids_per_language, group),
                "name string, sums binary, shares array<double>, lengths array<double>, cosines array<double>",
            )
        )
        return LanguageModel(idf, _build_language_profiles(sorted(clusters.collect())))


def predict_language(
    model: LanguageModel,
    text_column: str = "text",
    rejection_ratio: float = REJECTION_RATIO,
) -> Column:
    """Return a struct of ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and ``rejected`` for the full text.

    A text scoring below ``rejection_ratio`` times the typical similarity is rejected but keeps its predicted
    language. Ties go to the first language by name. Null texts and texts without letters are labelled ``und``,
    score 0 and are rejected. A model with no languages labels every text ``und`` and rejects only those
    without letters.
    """
    classify = partial(_classify, model, rejection_ratio)
    return_type = "lang_pred string, score double, rejected boolean"
    return batched_udf(classify, return_type, _SLICE_BYTES, _SLICE_ROWS)(
        clean_text(text_column)
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    rejection_ratio: float = REJECTION_RATIO,
) -> DataFrame:
    """Add the fields of :func:`predict_language` as columns, replacing any existing columns with those names."""
    prediction = predict_language(model, text_column, rejection_ratio)
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def term_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of square-root-scaled n-gram counts per text, and each normalised text's length in bytes.

    Texts are lower-cased and padded with a space at both ends. Runs of ASCII non-letters collapse to one space.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    letters = np.insert(_LETTER_OR_SPACE[data], np.repeat(offsets, 2)[1:-1], _SPACE)
    starts = offsets[:-1] + 2 * np.arange(len(texts))
    keep_mask = letters != _SPACE
    keep_mask[1:] |= letters[:-1] != _SPACE
    keep_mask[starts] = True
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
    return np.sqrt(_count_ngrams(letters[keep_mask], lengths)), lengths


def _count_ngrams(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count the hashed n-grams of concatenated texts, processing them in bounded chunks."""
    offsets = sizes_to_offsets(lengths)
    discard_bin = len(lengths) * FEATURES
    windows = np.ndarray(
        len(letters), "<u4", np.concatenate([letters, np.zeros(3, np.uint8)]), strides=1
    )

    def count_chunk(start: int) -> np.ndarray:
        chunk = windows[start : start + _BYTES_PER_CHUNK].copy()
        row_start = owners((offsets - start).clip(0, len(chunk))) * FEATURES
        bins_by_size = np.empty((len(NGRAM_BYTES), len(chunk)), np.intp)
        for bins, size in zip(bins_by_size, NGRAM_BYTES):
            np.add(
                row_start,
                (chunk & (256**size - 1)) * _HASH_MULTIPLIER >> (32 - FEATURE_BITS),
                out=bins,
            )
            cross_boundary = (
                offsets[1:, None]
                - np.minimum(np.arange(1, size), lengths[:, None])
                - start
            )
            bins[
                cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(chunk))]
            ] = discard_bin
        return np.bincount(bins_by_size.ravel(), minlength=discard_bin + 1)

    return reduce(np.add, map(count_chunk, range(0, len(letters), _BYTES_PER_CHUNK)))[
        :discard_bin
    ].reshape(-1, FEATURES)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norms(vectors)[:, None]


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-6)


def _sparse_term_frequencies(texts: pa.Array) -> pa.Array:
    tf, lengths = term_frequencies(texts)
    rows, features = np.nonzero(tf)
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
    nonzero_tf = as_lists(tf[rows, features].astype(np.float32), offsets)
    return as_struct(
        features=as_lists(features.astype(np.int32), offsets),
        tf=nonzero_tf,
        length=lengths,
    )


def _cluster_language(idf: np.ndarray, num_clusters: int, sample: pa.Table) -> pa.Table:
    """Run spherical k-means on one language's sample and compute the median similarity per log2 length bucket."""
    sample = sample.sort_by("draw")
    features, offsets = flatten_lists(sample["features"].combine_chunks())
    vectors = np.zeros((len(sample), FEATURES), np.float32)
    vectors[owners(offsets), features] = (
        flatten_lists(sample["tf"].combine_chunks())[0] * idf[features]
    )
    vectors /= _norms(vectors)[:, None]

    cluster_sums = vectors[:num_clusters]
    for _ in range(_KMEANS_STEPS):
        assignments = (vectors @ _l2_normalise(cluster_sums).T).argmax(1)
        membership = (assignments[:, None] == np.unique(assignments)).astype(np.float32)
        cluster_sums = membership.T @ vectors

    # Use leave-one-out centroids so that each training text is scored like an unseen one.
    squared_norms = _norms(cluster_sums) ** 2 - membership * (
        2 * (dot_products := vectors @ cluster_sums.T) - 1
    )
    cosines = ((dot_products - membership) / np.sqrt(np.maximum(squared_norms, 1))).max(
        1
    )
    lengths = sample["length"].to_numpy()
    length_buckets = np.log2(lengths).astype(int)
    bucket_masks = [length_buckets == bucket for bucket in np.unique(length_buckets)]
    cluster_stats = {
        "name": sample["label"][0].as_py(),
        "sums": cluster_sums.tobytes(),
        "shares": membership.mean(0).tolist(),
        "lengths": [float(np.median(lengths[mask])) for mask in bucket_masks],
        "cosines": [float(np.median(cosines[mask])) for mask in bucket_masks],
    }
    return pa.Table.from_pylist([cluster_stats])


def _build_language_profiles(cluster_stats: list) -> list[LanguageProfile]:
    """Build the profiles, dropping small clusters as mislabelled if they are closer to another language's centroid."""
    sums_by_language = [
        np.frombuffer(row.sums, np.float32).astype(np.float64).reshape(-1, FEATURES)
        for row in cluster_stats
    ]
    language_centroids = _l2_normalise(
        np.array([sums.sum(0) for sums in sums_by_language]).reshape(-1, FEATURES)
    )
    profiles = []
    for i, (row, sums) in enumerate(zip(cluster_stats, sums_by_language)):
        shares = np.array(row.shares)
        is_valid = (shares >= min(_MINOR_CLUSTER_FRACTION, shares.max())) | (
            (sums @ language_centroids.T).argmax(1) == i
        )
        # Make the typical similarity non-decreasing in text length, starting from 0 at length 0.
        typical_cosines = np.minimum.accumulate(row.cosines[::-1])[::-1]
        profiles.append(
            LanguageProfile(
                row.name,
                _l2_normalise(sums[is_valid]),
                np.r_[0, row.lengths],
                np.r_[0, typical_cosines],
            )
        )
    return profiles


def _classify(
    model: LanguageModel, rejection_ratio: float, texts: pa.Array
) -> pa.Array:
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    vectors, lengths = term_frequencies(texts)
    vectors *= model.idf
    norms = _norms(vectors)
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.full(len(texts), -1.0)
    typical_cosines = np.zeros(len(texts))
    for language in model.languages:
        # Round off floating-point noise, which depends on summation order and therefore on the batch.
        cosines = ((vectors @ language.centroids.T).max(1) / norms).round(8)
        is_closer = has_letter & (cosines > scores)
        predictions[is_closer], scores[is_closer] = language.name, cosines[is_closer]
        typical_cosines[is_closer] = np.interp(
            lengths[is_closer], language.lengths, language.typical_cosines
        )
    scores = scores.clip(0, 1)
    rejected = ~has_letter | (scores < rejection_ratio * typical_cosines)
    return as_struct(
        lang_pred=pa.array(predictions, pa.string()), score=scores, rejected=rejected
    )
