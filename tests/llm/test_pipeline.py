"""Tests for each corpus pipeline stage on synthetic documents, and for every job on empty tables."""

import random

import pytest

import corpus_pipeline
from flowcast import cli
from flowcast.llm import jobs
from flowcast.sources.folders import materialize
from tests.comparison import records, to_sorted_tuples
from tests.llm import corpus
from tests.plans import assert_scalable, run_with_plans

pytestmark = pytest.mark.side_by_side


def test_each_stage_drops_exactly_the_expected_documents(spark, tmp_path):
    rng = random.Random(14)
    benchmark_text = corpus.generate_text(rng, 30)
    clean = [
        (n, corpus.generate_text(rng, rng.randint(30, 300), lang), lang)
        for n, lang in enumerate(["ka", "wb"] * 60)
    ]
    clean += [
        (120, corpus.very_long_text(), "ka"),
        (None, corpus.generate_text(rng, 99), None),
    ]
    low_quality = [
        (200 + n, corpus.generate_text(rng, 80).replace(" ", "*** "), "ka")
        for n in range(30)
    ]
    other_language = [
        (300 + n, corpus.generate_text(rng, 80, "zh"), None) for n in range(5)
    ]
    duplicates = [
        clean[3],
        (400, clean[4][1].replace(" ", "\n"), None),
        (401, f"{corpus.very_long_text()} kami", "ka"),
    ]
    contaminated = [
        (
            500,
            f"{corpus.generate_text(rng, 200)} {benchmark_text} {corpus.generate_text(rng, 9)}",
            "ka",
        )
    ]
    labels = [
        (row[0], int(row not in low_quality))
        for row in [*clean[::3], *low_quality[::2], *other_language]
    ]
    rows = clean + low_quality + other_language + duplicates + contaminated
    data_dir = corpus.write_data_dir(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(0, benchmark_text)]
    )

    docs_df = input_df = jobs.read_table(spark, data_dir, "documents")
    for (_, stage), dropped_rows in zip(
        corpus_pipeline.STAGES, [low_quality, other_language, duplicates, contaminated]
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for row in dropped_rows:
            rows.remove(row)
        assert docs_df.dtypes == input_df.dtypes
        assert to_sorted_tuples(docs_df.select("doc_id")) == to_sorted_tuples(
            corpus.table(spark, "documents", rows).select("doc_id")
        )

    result_df = corpus_pipeline.run(spark, data_dir)
    assert to_sorted_tuples(result_df.select("doc_id")) == to_sorted_tuples(
        docs_df.select("doc_id")
    )
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in records(result_df)
    )


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    rows = [(None, None), (1, None), (2, ""), (3, "12"), (4, "word"), (4, "word")]
    data_dir = corpus.write_data_dir(spark, tmp_path, documents=rows)
    docs_df = jobs.read_table(spark, data_dir, "documents")
    ids_per_stage = [
        [row[0] for row in to_sorted_tuples(stage(spark, docs_df, data_dir))]
        for _, stage in corpus_pipeline.STAGES
    ]
    all_ids = [None, 1, 2, 3, 4, 4]
    assert ids_per_stage == [all_ids, [4, 4], [1, 3, 4], all_ids, all_ids]


@pytest.mark.parametrize(
    "job",
    [*cli.discover_jobs([jobs]).values(), corpus_pipeline.run],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_no_rows_and_uses_scalable_plans(
    shuffling_spark, tmp_path, job
):
    result_df, plans = run_with_plans(
        job, shuffling_spark, corpus.write_data_dir(shuffling_spark, tmp_path)
    )
    assert result_df.collect() == []
    assert_scalable(plans)
