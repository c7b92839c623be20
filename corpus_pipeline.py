"""Corpus pipeline: quality filtering, language filtering, near-deduplication, decontamination and tokenization.

Each stage consumes the output of the previous one, and all but the last preserve the input schema.
``sf_dir`` is the data directory, which also contains the quality ``labels`` and ``benchmark`` tables.
Every stage accepts an empty DataFrame.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from flowcast.llm import bpe, decontamination, language_id, quality, simhash
from flowcast.llm.documents import clean_text
from flowcast.llm.jobs import read_table
from flowcast.sources.folders import materialize, scratch_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    Rows are scored on their text only, with null treated as empty. If there are no labels, no rows are dropped.
    """
    weights = quality.fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return docs.filter(quality.quality_score(weights) >= quality.THRESHOLD)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that match none of the languages learned from the input's ``lang`` column.

    Texts that are null or contain no letters are also dropped. A null or incorrect ``lang`` alone does not drop a row.
    """
    return docs.filter(
        ~language_id.predict_language(language_id.fit_language_model(docs))["rejected"]
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per SimHash cluster, keeping the smallest id. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a flag for whether the ids decode back to the text.

    A null text produces no tokens.
    """
    return bpe.encode(docs, bpe.load_vocabulary(), with_decoded=True).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded_bytes") == clean_text("text").cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each intermediate result as Parquet.

    Each intermediate table is deleted as soon as the next is written, so at most two copies of the corpus are stored.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in filter_stages:
            with stack.pop_all():
                materializer = stack.enter_context(scratch_tables(spark))
                docs = materializer(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
