"""Exactly-once archiving of the message topic, which has a short retention period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count, expr, shiftright

from flowcast.sources import folders
from flowcast.sources.keyed_table import TableSpec
from flowcast.sources.tables import SENSOR_MESSAGES
from flowcast.streaming.feed import REPLAY, StreamSource

ARCHIVE = TableSpec(
    "archive",
    keys="partition_no int, offset_no bigint",
    values="topic string, msg_key string, payload string, sent_at timestamp, logged_at timestamp",
    time="logged_at",
)

_DATA_FILE_GLOB = "[!_.]*"


def archive_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = REPLAY,
) -> DataFrame:
    """Copy the topic's records, valid or not, into the ``archive`` table, partitioned by arrival date.

    Returns a report of the archived records and missing offsets for each topic partition.
    """
    job_dir = folders.resolve_output_dir(spark, output_dir)
    _archive_messages(feed.messages(spark, data_dir), job_dir, feed)
    return build_offset_report(ARCHIVE.open(spark, job_dir).versions())


def stream_archive_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a restart: archive the topic's first file, stop, and resume from the checkpoint for the rest.

    If the topic is a single file, it is first split in two to provide a stopping point. The offset report
    counts the archive's physical rows, so it reveals any data loss or duplicates. The job can be rerun
    with the same output directory.
    """
    job_dir = folders.resolve_output_dir(spark, output_dir)
    source_path = SENSOR_MESSAGES.path(data_dir)
    split_path = f"{job_dir}/topic"
    if len(folders.matching(spark, source_path, _DATA_FILE_GLOB)) < 2:
        if not folders.is_complete(spark, split_path):
            SENSOR_MESSAGES.read(spark, data_dir).repartitionByRange(
                2, "logged_at"
            ).write.parquet(split_path, "append")
        source_path = split_path
    if not folders.exists(spark, f"{job_dir}/checkpoint"):
        first_file = min(folders.glob_paths(spark, source_path, _DATA_FILE_GLOB))
        _archive_messages(
            REPLAY.files(spark, first_file, SENSOR_MESSAGES), job_dir, REPLAY
        )
    _archive_messages(
        REPLAY.files(spark, source_path, SENSOR_MESSAGES), job_dir, REPLAY
    )
    return build_offset_report(ARCHIVE.open(spark, job_dir).versions())


def build_offset_report(records: DataFrame) -> DataFrame:
    """Count the records, missing offsets and gaps (runs of missing offsets) in each topic partition.

    A partition is far too large to sort in one task, so its offsets are encoded as a bitmap of 64-bit words.
    A run of consecutive offsets starts at each set bit after an unset one, and there is one fewer gap than runs.
    """
    bitmap_df = folders.materialize(
        records.groupBy("partition_no", shiftright("offset_no", 6).alias("word")).agg(
            expr("bit_or(shiftleft(1L, int(offset_no & 63)))").alias("bits"),
            count("*").alias("records"),
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )
    carry_df = bitmap_df.selectExpr(
        "partition_no", "word + 1 AS word", "shiftrightunsigned(bits, 63) AS carry"
    )
    run_starts = expr("bit_count(bits & ~(shiftleft(bits, 1) | coalesce(carry, 0)))")
    return (
        bitmap_df.join(carry_df, ["partition_no", "word"], "left")
        .groupBy("partition_no")
        .agg(
            F.sum("records").alias("records"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (
                F.max("last_offset")
                - F.min("first_offset")
                - (F.sum(bit_count("bits")) - 1)
            ).alias("missing_offsets"),
            (F.sum(run_starts) - 1).alias("gaps"),
            F.max("last_logged_at").alias("last_logged_at"),
        )
    )


def _archive_messages(messages: DataFrame, job_dir: str, feed: StreamSource) -> None:
    archive = ARCHIVE.open(messages.sparkSession, job_dir)
    feed.for_each_batch(
        messages, job_dir, lambda batch_df, _: archive.insert_distinct(batch_df)
    )
