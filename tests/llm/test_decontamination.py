"""Test decontamination against a brute-force comparison of every n-gram window at every position."""

import random
import re

import pytest
from pyspark.sql.functions import array_join

from flowcast.llm import decontamination, jobs
from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.llm import corpus
from tests.plans import run_with_plans

pytestmark = pytest.mark.side_by_side

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def _make_repetitive_tables():
    rng = random.Random(10)

    def make_text(num_words):
        return "".join(
            rng.choice("aaaaBBéÉ") + rng.choice(" ,_\n") for _ in range(num_words)
        )

    items = [
        (n, make_text(num_words))
        for n, num_words in enumerate([0, 2, 3, 4, 7, 9, 10, 10, 11, 14, 25, 40])
    ]
    items += [(100, items[8][1]), items[9], (None, "zz"), (101, None), (102, "solo")]
    texts = [
        make_text(rng.randint(0, 40)) + rng.choice([item[1] or "" for item in items])
        for _ in range(150)
    ]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        *(make_text(30) for _ in range(50)),
        f"{corpus.very_long_text()} {items[11][1]}",
    ]
    return {"documents": list(enumerate(texts)), "benchmark": items}


def test_sample_overlap_matches_sql_without_python_in_any_plan(spark, sample_dir):
    result, plans = run_with_plans(jobs.benchmark_overlap, spark, sample_dir)
    corpus.assert_matches_sql(result, "benchmark_overlap", sample_dir)
    assert not [
        plan for plan in plans if re.search("Python|Pandas|Arrow|ExistingRDD", plan)
    ]


def test_short_duplicate_and_overlapping_items_match_sql(shuffling_spark, tmp_path):
    data_dir = corpus.write_data_dir(
        shuffling_spark, tmp_path, **_make_repetitive_tables()
    )
    corpus.assert_matches_sql(
        jobs.benchmark_overlap(shuffling_spark, data_dir), "benchmark_overlap", data_dir
    )


def test_chunked_broadcast_matches_single_broadcast(spark):
    tables = [
        corpus.table(spark, name, rows[:200])
        for name, rows in _make_repetitive_tables().items()
    ]
    chunked_df = decontamination.detect_contamination(*tables, windows_per_broadcast=25)
    assert_same_rows(chunked_df, decontamination.detect_contamination(*tables))


def test_detects_spans_and_drops_contaminated_rows_with_null_or_duplicate_ids(spark):
    nine_words = " ".join(PASSAGE.split()[:9])
    rows = [
        (1, f"x {PASSAGE.upper()} y {nine_words} ten"),
        (None, PASSAGE),
        (None, nine_words),
        (2, None),
    ]
    documents = corpus.table(spark, "documents", rows * 2)
    benchmark = corpus.table(spark, "benchmark", [(5, PASSAGE)])
    assert to_sorted_tuples(
        decontamination.detect_contamination(documents, benchmark)
    ) == [
        (None, 9, 0, [], []),
        (None, 12, 12, [{"start": 0, "end": 12}], [5]),
        (1, 24, 22, [{"start": 1, "end": 13}, {"start": 14, "end": 24}], [5]),
        (2, 0, 0, [], []),
    ]
    clean_df = decontamination.drop_contaminated(documents, benchmark)
    assert_same_rows(clean_df, corpus.table(spark, "documents", rows[2:] * 2))


def test_empty_benchmark_yields_no_matches(spark):
    tables = corpus.table(spark, "documents", [(1, PASSAGE)]), corpus.table(
        spark, "benchmark", []
    )
    assert to_sorted_tuples(decontamination.detect_contamination(*tables)) == [
        (1, 12, 0, [], [])
    ]


def test_tokenizer_avoids_negated_character_class_and_splits_only_on_ascii_separators(
    spark,
):
    assert "[^" not in decontamination.WORD_PATTERN
    # Synthetic text that places every non-surrogate code point between two letters.
    text = " ".join(
        f"A{chr(code_point)}z"
        for code_point in range(0x110000)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    expected = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    words = array_join(decontamination.tokenize_words("text"), " ")
    assert (
        corpus.table(spark, "documents", [(1, text)])
        .select(words)
        .first()[0]
        .split(" ")
        == expected
    )
