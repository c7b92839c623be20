"""Test the language and quality classifiers on held-out data and against pure-Python reference implementations."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import cycle

import numpy as np
import pyarrow as pa
import pytest

from flowcast.llm import jobs, language_id, quality
from flowcast.llm.documents import sample_per_label
from tests.comparison import records, to_sorted_tuples
from tests.llm import corpus

pytestmark = pytest.mark.side_by_side

TRAINED_LANGUAGES = ["ka", "wb"]


def _held_out_accuracy(rows, prediction_col, true_labels, fold, num_folds):
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % num_folds == fold)
        for row in rows
    )
    held_out_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    return np.mean(
        [row[prediction_col] == true_labels[row["doc_id"]] for row in held_out_rows]
    )


def _make_multilingual_documents(count):
    rng = random.Random(6)
    return [
        (n, corpus.generate_text(rng, rng.randint(5, 200), lang), lang)
        for n, lang in zip(range(count), cycle(TRAINED_LANGUAGES))
    ]


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in corpus.stored(sample_dir, "documents")
    }
    rows = records(jobs.document_languages(spark, sample_dir))
    assert len(rows) == len(true_labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert _held_out_accuracy(rows, "lang_pred", true_labels, 2, 4) >= 0.98


def test_quality_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in corpus.stored(sample_dir, "labels")
    }
    rows = records(jobs.quality_scores(spark, sample_dir))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    assert _held_out_accuracy(rows, "predicted", true_labels, 0, 5) >= 0.97


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    def mask_held_out_labels(rows, fold, num_folds, value):
        return [
            (
                (*row[:-1], value)
                if zlib.crc32(str(row[0]).encode()) % num_folds == fold
                else row
            )
            for row in rows
        ]

    documents = _make_multilingual_documents(80)
    labels = [(n, n % 2) for n in range(80)]
    original_dir = corpus.write_data_dir(
        spark, tmp_path / "plain", documents=documents, labels=labels
    )
    masked_tables = {
        "documents": mask_held_out_labels(documents, 2, 4, "xx")[::-1],
        "labels": mask_held_out_labels(labels, 0, 5, 0)[::-1],
    }
    masked_dir = corpus.write_data_dir(spark, tmp_path / "other", **masked_tables)
    assert to_sorted_tuples(
        jobs.quality_scores(spark, original_dir)
    ) == to_sorted_tuples(jobs.quality_scores(spark, masked_dir))
    assert to_sorted_tuples(
        jobs.document_languages(spark, original_dir)
    ) == to_sorted_tuples(jobs.document_languages(spark, masked_dir))


def test_unknown_languages_and_texts_without_letters_are_rejected(spark):
    rng = random.Random(7)
    mislabelled = [
        (200 + n, corpus.generate_text(rng, 100, "ka"), "wb") for n in range(12)
    ]
    edge_cases = [
        (None, text, language)
        for text in corpus.EDGE_CASE_TEXTS[:4]
        for language in (None, "ka", "blank")
    ]
    model = language_id.fit_language_model(
        corpus.table(
            spark,
            "documents",
            _make_multilingual_documents(200) * 2 + mislabelled + edge_cases,
        )
    )
    assert [language.name for language in model.languages] == TRAINED_LANGUAGES

    lang_by_text = {
        corpus.generate_text(rng, num_words, lang): lang
        for num_words in (4, 30, 3000)
        for lang in TRAINED_LANGUAGES
        for _ in range(5)
    }
    lang_by_text |= {
        corpus.very_long_text(): "ka",
        corpus.generate_text(rng, 20, "wb").upper(): "wb",
    }
    unknown_lang_texts = [corpus.generate_text(rng, 100, "zh"), "qxj zzq jqx " * 40]
    df = corpus.table(
        spark,
        "documents",
        [
            (1, text)
            for text in [*lang_by_text, *unknown_lang_texts, *corpus.EDGE_CASE_TEXTS]
        ],
    )
    predictions = language_id.identify_languages(df, model).select(
        "text", "lang_pred", "rejected"
    )
    actual = {row[0]: row[1:] for row in to_sorted_tuples(predictions)}
    assert all(actual[text] == (lang, False) for text, lang in lang_by_text.items())
    assert all(
        actual[text][0] in TRAINED_LANGUAGES and actual[text][1]
        for text in unknown_lang_texts
    )
    assert all(actual[text] == ("und", True) for text in corpus.EDGE_CASE_TEXTS[:4])


def test_empty_language_model_rejects_only_texts_without_letters(spark):
    df = corpus.table(spark, "documents", [(1, "word"), (2, "12")])
    actual = language_id.identify_languages(df, language_id.fit_language_model(df))
    assert to_sorted_tuples(actual["doc_id", "lang_pred", "score", "rejected"]) == [
        (1, "und", 0, False),
        (2, "und", 0, True),
    ]


def test_language_ties_are_broken_alphabetically(spark):
    df = corpus.table(
        spark, "documents", [(1, "same words", "b"), (2, "same words", "a")]
    )
    actual = language_id.identify_languages(df, language_id.fit_language_model(df))
    assert to_sorted_tuples(actual.select("lang_pred")) == [("a",), ("a",)]


def test_ngrams_are_counted_within_each_text():
    texts = ["", "Ab, ab!", "x", "", "7 Éa", "abc " * 200_000, "z"]
    frequencies, _ = language_id.term_frequencies(pa.array(texts))
    for text, row in zip(texts, frequencies):
        letters = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
        ngrams = Counter(
            letters[i : i + size]
            for size in (2, 3, 4)
            for i in range(len(letters) - size + 1)
        )
        assert sorted(row[row > 0] ** 2) == pytest.approx(sorted(ngrams.values()))
        assert (row == language_id.term_frequencies(pa.array([text]))[0]).all()


def test_sample_per_label_caps_size_and_keeps_all_rare_label_rows(spark):
    df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS id", "IF(id < 5, 'rare', 'common') AS label"
    )
    counts = dict(to_sorted_tuples(sample_per_label(df, 100).groupBy("label").count()))
    assert counts["rare"] == 5 and 40 <= counts["common"] <= 100


def test_ftrl_updates_match_published_algorithm():
    rng = np.random.default_rng(8)
    ftrl = quality.FtrlParams(alpha=0.5, beta=1, l1=0.3, l2=0.2)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6
    for label in rng.integers(0, 2, 40):
        features, values = rng.choice(6, 3, replace=False), rng.random(3)
        ftrl.update(*state, features, values, label)
        thresholded = {
            i: 0 if abs(z[i]) <= 0.3 else z[i] - math.copysign(0.3, z[i])
            for i in features
        }
        weights = {
            i: -thresholded[i] / ((1 + math.sqrt(n[i])) / 0.5 + 0.2) for i in features
        }
        error = (
            1 / (1 + math.exp(-sum(weights[i] * x for i, x in zip(features, values))))
            - label
        )
        for i, gradient in zip(features, error * values):
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * weights[i]
            )
            n[i] += gradient**2
    assert state == pytest.approx(np.array([z, n]))


def test_quality_model_trains_in_shards_on_dirty_labels_and_scores_full_texts(
    shuffling_spark,
):
    rng = random.Random(9)

    def generate_junk_text(num_words):
        return corpus.generate_text(rng, num_words).replace(" ", "!! ")

    texts = [
        (n, corpus.generate_text(rng, 20) if n % 3 else generate_junk_text(20))
        for n in range(4000)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(4100)] + [
        (None, 1),
        (1, None),
        (1, 1),
        (2, 0),
        (4, 7),
    ]
    documents = corpus.table(
        shuffling_spark,
        "documents",
        [*texts, *texts[:9], (4001, None), (None, "no id")],
    )
    weights = quality.fit_quality_model(
        documents, corpus.table(shuffling_spark, "labels", labels), max_examples=3000
    )

    text_with_junk_suffix = corpus.generate_text(rng, 2000) + generate_junk_text(30_000)
    test_rows = list(
        enumerate(
            [corpus.very_long_text(), text_with_junk_suffix, *corpus.EDGE_CASE_TEXTS]
        )
    )
    scored = quality.score_quality(
        corpus.table(shuffling_spark, "documents", test_rows), weights
    )
    long_good_row, long_bad_row, null_row, empty_row, *other_rows = to_sorted_tuples(
        scored.select("doc_id", "score", "predicted")
    )
    assert (long_good_row[2], long_bad_row[2]) == (1, 0)
    assert null_row[1:] == empty_row[1:] and all(
        0 <= row[1] <= 1 for row in [null_row, *other_rows]
    )


def test_quality_score_defaults_to_one_half_without_labels(spark):
    df = corpus.table(spark, "documents", [(1, "word"), (2, None)])
    weights = quality.fit_quality_model(df, corpus.table(spark, "labels", []))
    assert (
        to_sorted_tuples(quality.score_quality(df, weights)["score", "predicted"])
        == [(0.5, 1)] * 2
    )
