"""Keyed Parquet tables with last-write-wins semantics.

Tables are append-only and merge-on-read: a change appends a new row version and reads select the latest, so no
file is ever overwritten. Each write has an in-progress marker that hides its rows until it commits. Readers never
see a partial write, and a failed write can simply be retried. A table supports one writer at a time.

Rows are partitioned as ``day=.../hour=.../slot=...`` by a timestamp column, which the key must determine.
The slot is the minute if a write touches only a few minutes of the hour, as micro-batches do, and otherwise
``all``. Writers list and read only the slots that can contain their keys, so the cost of a batch grows neither
with the table's history nor with earlier batches in the same hour. Rows with a null timestamp are distributed
over 1970-01-01 by a hash of their key.

Spark sizes tasks by compressed bytes, but a row of a few bytes on disk takes about 200 bytes in a hash table or
a sort. Large reads, and large writes with known row counts, are therefore repartitioned by row count.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    expr,
    floor,
    lit,
    pmod,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from flowcast.functions import clock
from flowcast.functions.clock import TimeRange
from flowcast.sources import folders

ROWS_PER_TASK = 400_000
ROWS_PER_TASK_SETTING = "spark.flowcast.rowsPerTask"

_BYTES_PER_STORED_ROW = 10
_METADATA_SCHEMA = "_version bigint, _batch bigint, _write string, _deleted boolean"
_UNFINISHED = "_unfinished"
_PARTITION_COLUMNS = ["day", "hour", "slot"]
_WHOLE_HOUR_SLOT = "all"
_FEW_MINUTES = 8
_RANGES_PER_FILTER = 24
_NO_BATCH = 0


class HourSlice(NamedTuple):
    """Selected ``minutes`` of one hour, with its ``number`` since the epoch and an optional row count, ``rows``."""

    day: str
    number: int
    minutes: Sequence[int]
    rows: int | None = None


def get_time_span(hours: Sequence[HourSlice]) -> TimeRange:
    """Return the range from the start of the earliest minute in ``hours`` to the start of the latest."""
    minutes = [60 * hour.number + minute for hour in hours for minute in hour.minutes]
    return TimeRange(
        *(clock.EPOCH + timedelta(minutes=bound_fn(minutes)) for bound_fn in (min, max))
    )


def collect_affected_hours(
    df: DataFrame, time_col: Column, by: Column
) -> dict[object, list[HourSlice]]:
    """Find the minutes that contain rows for each value of ``by``. Runs one job and collects one row per hour."""
    epoch_hour = floor(unix_seconds(time_col) / clock.HOUR)
    minute = clock.minute_of_day(time_col) % 60
    # Track minutes in a bitmask, since a task that collects sets for many hours sorts all its rows.
    minute_bit = call_function("shiftleft", lit(1).cast("bigint"), minute.cast("int"))
    hourly_df = df.groupBy(by, epoch_hour).agg(
        clock.utc_date(F.min(time_col)).cast("string"), bit_or(minute_bit), F.count("*")
    )
    hours_by_group = defaultdict(list)
    for group, hour, day, bitmask, count in sorted(
        hourly_df.collect(), key=lambda row: row[1]
    ):
        hours_by_group[group].append(
            HourSlice(
                day, hour, [n for n in range(60) if bitmask and bitmask >> n & 1], count
            )
        )
    return hours_by_group


def split_span_by_hour(span: TimeRange) -> list[HourSlice] | None:
    """Split a span into hour slices. Return None if it exceeds a day, as most minutes may then be empty."""
    if span.last - span.first > timedelta(days=1):
        return None
    first, last = span.minute_numbers()
    return [
        HourSlice(
            (clock.EPOCH + timedelta(hours=epoch_hour)).date().isoformat(),
            epoch_hour,
            range(max(first - 60 * epoch_hour, 0), min(last - 60 * epoch_hour, 59) + 1),
        )
        for epoch_hour in range(first // 60, last // 60 + 1)
    ]


@dataclass(frozen=True)
class TableSpec:
    """A keyed table's directory name, key and value columns (as DDL) and optional partitioning timestamp."""

    name: str
    keys: str
    values: str
    time: str = "timestamp(NULL)"

    def open(self, spark: SparkSession, directory: str) -> KeyedTable:
        """Return the table under ``directory``; it need not exist yet."""
        return KeyedTable(spark, directory, self)


class KeyedTable:
    """A keyed table. DataFrames passed to its methods must have unique, non-null keys.

    Callers that already know the affected ``hours`` can pass them to skip the job that computes them.
    """

    def __init__(self, spark: SparkSession, directory: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{directory}/{spec.name}"
        self.keys = [column.split()[0] for column in spec.keys.split(", ")]
        self.values = [column.split()[0] for column in spec.values.split(", ")]
        self.columns = self.keys + self.values
        self.rows_per_task = int(
            spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK))
        )

    def exists(self) -> bool:
        """Return whether a write to the table has ever started."""
        return folders.exists(self.spark, self.path)

    def read(
        self, span: TimeRange | None = None, exclude_batch: int | None = None
    ) -> DataFrame:
        """Read the current rows, optionally within a span; ``exclude_batch`` ignores one micro-batch's writes."""
        return self._current(self._log_within(span), exclude_batch)

    def versions(self, span: TimeRange | None = None) -> DataFrame:
        """Return all row versions. For an insert-only table, this gives the current rows without a shuffle."""
        return self._log_within(span).selectExpr(*self.columns)

    def history(self, span: TimeRange | None = None) -> DataFrame:
        """Return :meth:`versions` with a ``version_id`` that increases within each key."""
        return self._log_within(span).selectExpr(
            *self.columns, "_version AS version_id"
        )

    def count_by_hour(self, df: DataFrame) -> list[HourSlice]:
        """Count rows per hour in one job. Passing the result to a write as ``hours`` bounds its task size."""
        return collect_affected_hours(df, self._filing_time(df), lit(True))[True]

    def in_hours_of(self, df: DataFrame) -> DataFrame:
        """Return the current rows for every hour present in ``df``."""
        return self._current(
            self._log_of(
                [hour._replace(minutes=range(60)) for hour in self._hours_of(df)]
            )
        )

    def matching(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the current rows that match ``df`` on ``join_keys``, which must determine the timestamp."""
        return self._current(self._log_of(self._hours_of(df))).join(
            df, list(join_keys), "left_semi"
        )

    def insert(self, df: DataFrame, hours: list[HourSlice] | None = None) -> None:
        """Insert the rows whose key is not already in the table."""
        self._write_unless(self._flagged(df), "NOT stored._deleted", _NO_BATCH, hours)

    def insert_distinct(self, df: DataFrame, rows_per_task: int | None = None) -> None:
        """Deduplicate and :meth:`insert` rows, keeping task size bounded regardless of input size.

        The input is scanned twice instead of being cached; the first pass counts the rows per hour.
        """
        hours = self.count_by_hour(df)
        num_tasks = math.ceil(
            sum(hour.rows for hour in hours) / (rows_per_task or self.rows_per_task)
        )
        # Duplicates are rare, so dropping them before the shuffle would only hold a whole split in a hash table.
        deduplicated_df = folders.repartition_by_keys(
            df, num_tasks, *self.keys
        ).distinct()
        # Clear the row counts so that the write does not repartition by them again.
        self.insert(deduplicated_df, [hour._replace(rows=None) for hour in hours])

    def upsert(self, df: DataFrame, hours: list[HourSlice] | None = None) -> None:
        """Insert or update rows, skipping those that are unchanged."""
        self._write_unless(self._flagged(df), self._is_stored(), _NO_BATCH, hours)

    def replace(
        self, old_df: DataFrame, new_df: DataFrame, batch: int = _NO_BATCH
    ) -> None:
        """Upsert ``new_df`` and delete the rows of ``old_df`` whose key is not in ``new_df``."""
        changes = self._flagged(new_df)
        if self.exists():
            changes = changes.union(
                self._flagged(
                    old_df.join(new_df.select(*self.keys), self.keys, "left_anti"), True
                )
            )
        self._write_unless(changes, self._is_stored(), batch)

    def fold(
        self,
        partials: DataFrame,
        aggregates: Sequence[Column],
        batch: int,
        hours: list[HourSlice] | None = None,
    ) -> None:
        """Merge a micro-batch's partial aggregates into the stored ones.

        The merge is idempotent: it ignores earlier writes from the same batch, so a retry is not
        double-counted, even after a partial write.
        """
        partials = partials.selectExpr(*self.columns)
        with self._located(partials, hours) as hours:
            self._append(self._merged(partials, aggregates, batch, hours), batch, hours)

    @contextmanager
    def folded(
        self, partials: DataFrame, aggregates: Sequence[Column], batch: int
    ) -> Iterator[DataFrame]:
        """Yield the merged rows of a :meth:`fold`, then write them when the context exits.

        Each value column has an ``old_<value>`` counterpart, which is null for a new key. The deltas let
        a rollup table be updated incrementally without rereading this one.
        """
        partials = partials.selectExpr(*self.columns)
        with self._located(partials) as hours, folders.cached(
            self._merged(partials, aggregates, batch, hours)
        ) as merged_df:
            yield merged_df
            self._append(merged_df, batch, hours)

    @contextmanager
    def _located(
        self, df: DataFrame, hours: list[HourSlice] | None = None
    ) -> Iterator[list[HourSlice]]:
        """Yield the hours affected by a pending write. The first write has nothing to look up and needs none."""
        if hours is not None or not self.exists():
            yield hours or []
            return
        with folders.cached(df):
            yield self._hours_of(df)

    def _hours_of(self, df: DataFrame) -> list[HourSlice]:
        return self.count_by_hour(df) if self.exists() else []

    def _merged(
        self,
        partials: DataFrame,
        aggregates: Sequence[Column],
        batch: int,
        hours: list[HourSlice],
    ) -> DataFrame:
        if not self.exists():
            null_exprs = [
                f"IF(false, {name}, NULL) AS old_{name}" for name in self.values
            ]
            return partials.selectExpr(
                "*", *null_exprs, "false AS _deleted", "bigint(NULL) AS _version"
            )
        old_exprs = [
            f"max({name}) FILTER (WHERE _version IS NOT NULL) AS old_{name}"
            for name in self.values
        ]
        extra_exprs = [
            *old_exprs,
            "false AS _deleted",
            "max(_version) AS _version",
            "bool_or(_version IS NULL) AS _changed",
        ]
        return (
            self._latest(self._log_of(hours), batch)
            .unionByName(partials, allowMissingColumns=True)
            .groupBy(*self.keys)
            .agg(*aggregates, *map(expr, extra_exprs))
            .filter("_changed")
            .drop("_changed")
        )

    def _flagged(self, df: DataFrame, deleted: bool = False) -> DataFrame:
        return df.selectExpr(*self.columns, f"{deleted} AS _deleted")

    def _is_stored(self) -> str:
        return " AND ".join(
            f"stored.{name} <=> {name}" for name in [*self.values, "_deleted"]
        )

    def _write_unless(
        self,
        changes: DataFrame,
        skip_condition: str,
        batch: int,
        hours: list[HourSlice] | None = None,
    ) -> None:
        if not self.exists():
            self._append(
                changes.selectExpr("*", "bigint(NULL) AS _version"), batch, hours or []
            )
            return
        with self._located(changes, hours) as hours:
            stored_struct = struct(*self.values, "_deleted").alias("stored")
            stored_df = self._latest(self._log_of(hours)).select(
                *self.keys, "_version", stored_struct
            )
            pending_df = changes.join(stored_df, self.keys, "left").filter(
                f"_version IS NULL OR NOT ({skip_condition})"
            )
            self._append(pending_df, batch, hours)

    def _append(self, df: DataFrame, batch: int, hours: list[HourSlice]) -> None:
        """Append new row versions. Each input row carries the ``_version`` it supersedes."""
        time_col = self._filing_time(df)
        write_id = uuid.uuid4().hex
        sparse_hours = {
            hour.number for hour in hours if len(hour.minutes) <= _FEW_MINUTES
        }
        epoch_hour = floor(unix_seconds(time_col) / clock.HOUR)
        by_minute = epoch_hour.isin(sparse_hours)
        output_df = df.select(
            *self.columns,
            expr("coalesce(_version + 1, 0) AS _version"),
            expr(f"bigint({batch}) AS _batch"),
            lit(write_id).alias("_write"),
            "_deleted",
            clock.utc_date(time_col).cast("string").alias("day"),
            clock.hour_of_day(time_col).alias("hour"),
            when(by_minute, (clock.minute_of_day(time_col) % 60).cast("string"))
            .otherwise(_WHOLE_HOUR_SLOT)
            .alias("slot"),
        )
        num_slots = sum(
            len(hour.minutes) if hour.number in sparse_hours else 1 for hour in hours
        )
        num_tasks = math.ceil(
            sum(hour.rows or 0 for hour in hours) / self.rows_per_task
        )
        if num_tasks > folders.get_shuffle_parallelism(output_df):
            partitioned_df = output_df.repartitionById(
                num_tasks, self._task_number(epoch_hour, hours)
            )
        elif 0 < num_slots <= _FEW_MINUTES:
            # With few output partitions, each task writes few files even without a shuffle.
            partitioned_df = output_df
        else:
            partitioned_df = folders.repartition_for_write(
                output_df, _PARTITION_COLUMNS, self.keys
            )
        with folders.marked(self.spark, f"{self.path}/{_UNFINISHED}/{write_id}"):
            partitioned_df.write.partitionBy(*_PARTITION_COLUMNS).parquet(
                self.path, "append"
            )

    def _task_number(self, epoch_hour: Column, hours: list[HourSlice]) -> Column:
        """Assign each task an equal range of rows, ordered by hour and key hash, so it writes to few partitions."""
        offsets = accumulate((hour.rows for hour in hours), initial=0)
        map_entries = ", ".join(
            f"{hour.number}L, array({offset}L, {hour.rows}L)"
            for hour, offset in zip(hours, offsets)
        )
        row_range = expr(f"map({map_entries})")[epoch_hour]
        position = row_range[0] + pmod(xxhash64(*self.keys), row_range[1])
        return floor(position / self.rows_per_task).cast("int")

    def _filing_time(self, df: DataFrame) -> Column:
        if not set(self.keys) <= set(df.columns):
            return col(self.spec.time)
        fallback_time = (
            f"timestamp_seconds(pmod(xxhash64({', '.join(self.keys)}), {clock.DAY}))"
        )
        return expr(f"coalesce({self.spec.time}, {fallback_time})")

    def _log(self, paths: list[str]) -> DataFrame:
        schema = f"{self.spec.keys}, {self.spec.values}, {_METADATA_SCHEMA}"
        if not paths:
            return folders.empty_dataframe(self.spark, schema)
        # Check the markers twice, since a write may start or commit while the files are being listed.
        uncommitted_before = self._unfinished()
        log_df = (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        uncommitted_ids = uncommitted_before + self._unfinished()
        return (
            log_df.filter(~col("_write").isin(uncommitted_ids))
            if uncommitted_ids
            else log_df
        )

    def _unfinished(self) -> list[str]:
        return folders.matching(self.spark, self.path, f"{_UNFINISHED}/*")

    def _log_within(self, span: TimeRange | None) -> DataFrame:
        if span is None:
            return self._log([self.path] if self.exists() else [])
        if (hours := split_span_by_hour(span)) is not None:
            return self._log_of(hours).filter(span.covers(self.spec.time))
        first, last = (
            f"day={bound.date().isoformat()}" for bound in (span.first, span.last)
        )
        day_paths = [
            f"{self.path}/{day}"
            for day in folders.matching(self.spark, self.path, "day=*")
            if first < day <= last
        ]
        first_day_hours = split_span_by_hour(
            TimeRange(span.first, TimeRange(span.first, span.first).whole_days().last)
        )
        return self._log([*self._slots(first_day_hours), *day_paths]).filter(
            span.covers(self.spec.time)
        )

    def _log_of(self, hours: list[HourSlice]) -> DataFrame:
        """Read the row versions in the given minutes. The result may include minutes between them."""
        chunk_size = len(hours) // _RANGES_PER_FILTER + 1
        predicates = [f"{self.spec.time} IS NULL"]
        for chunk in (
            hours[start : start + chunk_size]
            for start in range(0, len(hours), chunk_size)
        ):
            first, last = 60 * chunk[0].number + min(chunk[0].minutes), 60 * chunk[
                -1
            ].number + max(chunk[-1].minutes)
            start_ts, end_ts = (
                f"timestamp_seconds({minute * clock.MINUTE})"
                for minute in (first, last + 1)
            )
            predicates.append(
                f"{self.spec.time} >= {start_ts} AND {self.spec.time} < {end_ts}"
            )
        return self._log(self._slots(hours)).filter(" OR ".join(predicates))

    def _slots(self, hours: list[HourSlice]) -> list[str]:
        """List the partition directories that can contain the given minutes, using a single glob."""
        patterns = [
            f"day={day}/hour={epoch_hour % 24}/slot={{{','.join([_WHOLE_HOUR_SLOT, *map(str, minutes)])}}}"
            for day, epoch_hour, minutes, _ in hours
        ]
        return (
            folders.glob_paths(self.spark, self.path, f"{{{','.join(patterns)}}}")
            if patterns
            else []
        )

    def _latest(self, log_df: DataFrame, exclude_batch: int | None = None) -> DataFrame:
        visible_df = (
            log_df
            if exclude_batch is None
            else log_df.filter(col("_batch") != exclude_batch)
        )
        if folders.get_input_bytes(log_df) > self.rows_per_task * _BYTES_PER_STORED_ROW:
            # Most keys have few versions, so map-side aggregation would only hold a whole split in a hash table.
            visible_df = folders.repartition_at_least(
                visible_df, math.ceil(log_df.count() / self.rows_per_task), *self.keys
            )
        latest_values = [
            expr(f"max_by({name}, _version) AS {name}")
            for name in [*self.values, "_deleted"]
        ]
        return visible_df.groupBy(*self.keys).agg(
            *latest_values, expr("max(_version) AS _version")
        )

    def _current(
        self, log_df: DataFrame, exclude_batch: int | None = None
    ) -> DataFrame:
        return (
            self._latest(log_df, exclude_batch)
            .filter("NOT _deleted")
            .selectExpr(*self.columns)
        )
