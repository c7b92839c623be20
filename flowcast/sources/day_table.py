"""A date-partitioned Parquet table for long-term storage that contains no superseded rows.

Each run rewrites the partitions it changes in full, into a new numbered directory. Each partition is read from
the latest committed directory that contains it, so an interrupted run has no effect and readers never see a
partial write. Older copies are no longer part of the table and are left for a retention policy to remove.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flowcast.functions import clock
from flowcast.functions.clock import TimeRange
from flowcast.sources import folders


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table at ``path`` with the given ``schema``, partitioned by the date of its ``time`` column."""

    spark: SparkSession
    path: str
    schema: str
    time: str

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return any(folders.iter_completed_tables(self.spark, self.path))

    def days(self) -> dict[str, str]:
        """Map each date (``yyyy-MM-dd``) to the path of its current partition."""
        partition_paths = {}
        for run_id in folders.iter_completed_tables(self.spark, self.path):
            for partition in folders.matching(
                self.spark, f"{self.path}/{run_id}", "day=*"
            ):
                partition_paths.setdefault(
                    partition.removeprefix("day="), f"{self.path}/{run_id}/{partition}"
                )
        return partition_paths

    def read(self, time_range: TimeRange | None = None) -> DataFrame:
        """Read all rows, or only those in ``time_range``, pruning partitions outside it."""
        if time_range is None:
            return self._read(list(self.days().values()))
        start_date, end_date = (
            bound.date().isoformat() for bound in (time_range.first, time_range.last)
        )
        paths = [
            path for day, path in self.days().items() if start_date <= day <= end_date
        ]
        return self._read(paths).filter(time_range.covers(self.time))

    def history(self, time_range: TimeRange | None = None) -> DataFrame:
        """Return the rows in the format of a keyed table's history, with a single version per key."""
        return self.read(time_range).selectExpr("*", "0L AS version_id")

    def in_days_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions for all dates present in ``df``. Collects one row per date to the driver."""
        dates = {
            row[0]
            for row in df.select(clock.utc_date(self.time).cast("string"))
            .distinct()
            .collect()
        }
        return self._read([path for day, path in self.days().items() if day in dates])

    def replace_days(self, df: DataFrame) -> None:
        """Replace the partitions for all dates present in ``df`` with its rows."""
        last_run_id = next(folders.iter_completed_tables(self.spark, self.path), "0")
        run_id = f"{int(last_run_id.partition('-')[0]) + 1:08d}-{uuid.uuid4().hex[:8]}"
        folders.write_table(
            df.withColumn("day", clock.utc_date(self.time)),
            f"{self.path}/{run_id}",
            ["day"],
        )

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return folders.empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
