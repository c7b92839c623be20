"""Input sources and micro-batch execution for streaming jobs."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flowcast.operators.messages import convert_to_timezone
from flowcast.sources import folders, topic
from flowcast.sources.tables import SENSOR_MESSAGES, Table


class MicroBatch(NamedTuple):
    """Micro-batch identifiers. ``stamp`` is an idempotency key: unique per batch and stable across retries."""

    number: int
    stamp: int


@dataclass(frozen=True)
class StreamSource:
    """Source and trigger configuration for a streaming job.

    By default, the job reads the table's files in the data directory and stops once all are processed. With
    ``follow``, it runs until stopped, triggering every ``batch_seconds``. If a ``kafka`` address is set, messages
    are read from that topic instead of from files. The first run begins at ``starting_offsets``, which defaults
    to latest with ``follow`` and to earliest otherwise.

    If ``zone`` is set (e.g. ``Europe/Berlin``), message timestamps are converted to that time zone so cells are
    keyed by local time. When daylight saving time ends, both occurrences of the repeated hour map to the same cells.
    """

    follow: bool = False
    batch_seconds: int = 5
    files_per_batch: int | None = None
    kafka: str | None = None
    starting_offsets: str | None = None
    zone: str | None = None

    def table(self, spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
        """Read an input table as a stream."""
        return self.files(spark, table.path(data_dir), table)

    def files(self, spark: SparkSession, path: str, table: Table) -> DataFrame:
        """Read a Parquet file or directory as a stream, using the table's schema."""
        if folders.is_file(spark, path):
            # The file source rejects a single-file path, but accepts a glob that matches only that file.
            path = f"{path[:-1]}[{path[-1]}]"
        rate_limit_options = (
            {}
            if self.files_per_batch is None
            else {"maxFilesPerTrigger": self.files_per_batch}
        )
        # With the default maxFileAge, Spark skips files more than a week older than the newest one it has read.
        return (
            spark.readStream.schema(table.schema)
            .options(**rate_limit_options, maxFileAge="36500d")
            .parquet(path)
        )

    def messages(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read sensor messages as a stream, from either files or Kafka."""
        if self.kafka is None:
            messages = self.table(spark, data_dir, SENSOR_MESSAGES)
        else:
            messages = topic.subscribe(spark, self.kafka, self.first_offsets())
        return convert_to_timezone(messages, self.zone)

    def first_offsets(self) -> str:
        """Return the Kafka starting offsets for a run without a checkpoint."""
        return self.starting_offsets or ("latest" if self.follow else "earliest")

    def for_each_batch(
        self,
        stream: DataFrame,
        output_path: str,
        batch_handler: Callable[[DataFrame, MicroBatch], object],
    ) -> None:
        """Run the stream, calling ``batch_handler`` on each micro-batch. The last batch is replayed after a failure."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            digest = hashlib.blake2b(
                f"{query_id}/{batch_id}".encode(), digest_size=8
            ).digest()
            batch_handler(
                batch_df,
                MicroBatch(batch_id, int.from_bytes(digest, "big", signed=True)),
            )

        trigger = (
            {"processingTime": f"{self.batch_seconds} seconds"}
            if self.follow
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", f"{output_path}/checkpoint"
        )
        query = writer.trigger(**trigger).start()
        try:
            while not query.awaitTermination(1):
                continue
        finally:
            query.stop()


REPLAY = StreamSource()
