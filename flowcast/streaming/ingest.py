"""Streaming jobs that aggregate topic messages into cells.

These jobs keep their running totals in the output table rather than in Spark's state store, so no Spark
watermark is needed: the open minute is visible immediately, messages are counted however late they are
read, and no state accumulates in memory. Each batch is pre-aggregated and then merged only with the stored
rows for the affected minutes.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    first,
    lit,
    struct,
    when,
)

from flowcast.functions import clock
from flowcast.functions.clock import TimeRange
from flowcast.operators.cells import (
    CELL_KEYS,
    pack_cells,
    to_single_vehicle_cells,
    aggregate_sliding_windows,
    sums,
    cell_total_aggs,
)
from flowcast.operators.messages import decode_messages, get_valid_readings
from flowcast.session import side_by_side
from flowcast.sources.folders import cached, resolve_output_dir
from flowcast.sources.keyed_table import (
    HourSlice,
    KeyedTable,
    TableSpec,
    get_time_span,
    collect_affected_hours,
)
from flowcast.sources.progress import ProgressTracker
from flowcast.sources.stores import CELL_STORE
from flowcast.streaming.feed import REPLAY, MicroBatch, StreamSource

_RECORD_KEYS = "partition_no int, offset_no bigint"
_REJECTED_SCHEMA = "payload string, sent_at timestamp, logged_at timestamp, reason string, copies bigint"

QUARANTINE = TableSpec("quarantine", _RECORD_KEYS, _REJECTED_SCHEMA, time="logged_at")
UNTIMELY_MESSAGES = TableSpec(
    "untimely_messages", _RECORD_KEYS, _REJECTED_SCHEMA, time="logged_at"
)
SENDER_CELLS = TableSpec(
    "sender_cells",
    keys=CELL_STORE.keys,
    values=f"{CELL_STORE.values}, late_count bigint",
    time="cell_minute",
)
VEHICLE_CELLS = TableSpec(
    "vehicle_cells",
    keys=CELL_STORE.keys,
    values=f"{CELL_STORE.values}, duplicates bigint",
    time="cell_minute",
)
VEHICLES = TableSpec(
    "vehicles",
    keys="monitor_id string, speed int, seen_at timestamp, record string",
    values="copies bigint",
    time="seen_at",
)
WINDOWS = TableSpec(
    "windows",
    "monitor_id string, window_end timestamp",
    CELL_STORE.values,
    time="window_end",
)
CLOSED_CELLS = TableSpec(
    "closed_cells", CELL_STORE.keys, CELL_STORE.values, time="cell_minute"
)
LATE_MESSAGES = TableSpec(
    "late_messages", _RECORD_KEYS, _REJECTED_SCHEMA, time="logged_at"
)


class CellChanges(NamedTuple):
    """The keys of the cells changed by a batch (``cells``) and the time range they cover (``span``)."""

    cells: DataFrame
    span: TimeRange


def ingest_minute_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = REPLAY,
) -> DataFrame:
    """Sum speeds and count vehicles per monitor and arrival minute, upserting into the ``cells`` table.

    Invalid messages are written to ``quarantine`` without failing the job. Returns the cells in packed form.
    """
    output_path = resolve_output_dir(spark, output_dir)

    def process_batch(messages: DataFrame, batch: MicroBatch) -> None:
        with ingested(messages, batch, output_path):
            pass

    feed.for_each_batch(feed.messages(spark, data_dir), output_path, process_batch)
    return pack_cells(CELL_STORE.open(spark, output_path).read())


@contextmanager
def ingested(
    messages: DataFrame, batch: MicroBatch, folder: str
) -> Iterator[CellChanges | None]:
    """Merge a batch into the cell and quarantine tables in ``folder``; yield the changes, or None if no cell changed."""
    spark = messages.sparkSession
    batch_totals = (
        to_single_vehicle_cells(decode_messages(messages))
        .groupBy(*CELL_KEYS, _rejected_message_key())
        .agg(*cell_total_aggs())
    )
    is_valid = col("set_aside").isNull()
    with cached(batch_totals):
        hours_by_validity = collect_affected_hours(
            batch_totals, coalesce("set_aside.logged_at", "cell_minute"), by=is_valid
        )
        valid_hours = hours_by_validity[True]
        invalid_hours = hours_by_validity[False]
        cell_deltas = batch_totals.filter(is_valid)
        side_by_side(
            spark,
            lambda: valid_hours
            and CELL_STORE.open(spark, folder).fold(
                cell_deltas, cell_total_aggs(), batch.stamp, valid_hours
            ),
            lambda: invalid_hours
            and _write_rejected_messages(
                batch_totals, QUARANTINE.open(spark, folder), batch, invalid_hours
            ),
        )
        yield (
            CellChanges(cell_deltas.select(*CELL_KEYS), get_time_span(valid_hours))
            if valid_hours
            else None
        )


def stream_closed_minutes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = REPLAY,
    wait_seconds: int = 10,
) -> DataFrame:
    """Append each cell once to ``closed_cells`` when its minute closes, for consumers that cannot handle updates.

    A minute closes once a message arrives ``wait_seconds`` after its end. Valid messages for that minute read
    later go to ``late_messages``. Open minutes remain in ``cells`` until a later batch or run closes them.
    """
    output_path = resolve_output_dir(spark, output_dir)
    cells_table, closed_table, late_table = (
        spec.open(spark, output_path)
        for spec in (CELL_STORE, CLOSED_CELLS, LATE_MESSAGES)
    )
    watermark_tracker = ProgressTracker(spark, f"{output_path}/watermark")

    def process_batch(messages: DataFrame, batch: MicroBatch) -> None:
        watermark = watermark_tracker.before(batch.number)
        is_late = (
            lit(False)
            if watermark is None
            else col("cell_minute") <= clock.timestamp_literal(watermark)
        )
        readings = to_single_vehicle_cells(get_valid_readings(messages)).withColumn(
            "reason", when(is_late, "late")
        )
        watermark_agg = F.max(
            clock.period_start(
                clock.add_seconds("logged_at", -wait_seconds), clock.MINUTE
            )
        ).alias("closes")
        with cached(
            readings.groupBy(*CELL_KEYS, _rejected_message_key()).agg(
                *cell_total_aggs(), watermark_agg
            )
        ) as batch_totals:
            _write_rejected_messages(batch_totals, late_table, batch)
            cell_deltas = batch_totals.filter(col("set_aside").isNull())
            cells_table.fold(
                cell_deltas,
                cell_total_aggs(),
                batch.stamp,
                cells_table.count_by_hour(cell_deltas),
            )
            completed_range = TimeRange.of(batch_totals, "closes")
        if completed_range is not None and (
            watermark is None or completed_range.last > watermark
        ):
            range_to_close = TimeRange(
                (
                    completed_range.first
                    if watermark is None
                    else watermark + timedelta(minutes=1)
                ),
                completed_range.last,
            )
            closed_table.insert(
                cells_table.read(range_to_close),
                closed_table.count_by_hour(cells_table.versions(range_to_close)),
            )
            watermark_tracker.record(batch.number, completed_range.last)

    feed.for_each_batch(feed.messages(spark, data_dir), output_path, process_batch)
    return closed_table.versions()


def stream_sliding_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = REPLAY,
    length_seconds: int = 300,
    slide_seconds: int = 60,
) -> DataFrame:
    """Maintain per-monitor totals over sliding windows of arrival time in the ``windows`` table."""
    output_path = resolve_output_dir(spark, output_dir)
    windows_table = WINDOWS.open(spark, output_path)

    def process_batch(messages: DataFrame, batch: MicroBatch) -> None:
        windows_table.fold(
            aggregate_sliding_windows(
                get_valid_readings(messages), length_seconds, slide_seconds
            ),
            cell_total_aggs(),
            batch.stamp,
        )

    feed.for_each_batch(feed.messages(spark, data_dir), output_path, process_batch)
    return windows_table.read()


def stream_late_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = REPLAY,
    allowed_seconds: int = 120,
) -> DataFrame:
    """Build ``sender_cells`` by event time (``sent_at``), counting messages beyond the allowed lateness separately.

    Lateness is measured against each message's own arrival time, so it is independent of batch boundaries.
    Messages flagged ``late``, ``early`` or ``no_clock`` are written to ``untimely_messages``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    cells_table = SENDER_CELLS.open(spark, output_path)
    untimely_table = UNTIMELY_MESSAGES.open(spark, output_path)
    delay_micros = clock.micros_between("sent_at", "logged_at")
    allowed_micros = allowed_seconds * clock.MICROS_PER_SECOND
    reason = (
        when(delay_micros.isNull(), "no_clock")
        .when(delay_micros < -allowed_micros, "early")
        .when(delay_micros > allowed_micros, "late")
    )
    is_on_time = col("set_aside").isNull()
    is_late = col("set_aside.reason") == "late"

    def process_batch(messages: DataFrame, batch: MicroBatch) -> None:
        readings = to_single_vehicle_cells(
            get_valid_readings(messages), "sent_at"
        ).withColumn("reason", reason)
        with cached(
            readings.groupBy(*CELL_KEYS, _rejected_message_key()).agg(
                *cell_total_aggs()
            )
        ) as batch_totals:
            cell_deltas = (
                batch_totals.filter(is_on_time | is_late)
                .groupBy(*CELL_KEYS)
                .agg(
                    _sum_where(is_on_time, "speed_sum").alias("speed_sum"),
                    _sum_where(is_on_time, "car_count").alias("car_count"),
                    _sum_where(is_late, "car_count").alias("late_count"),
                )
            )
            _write_rejected_messages(batch_totals, untimely_table, batch)
            cells_table.fold(cell_deltas, sums(*cells_table.values), batch.stamp)

    feed.for_each_batch(feed.messages(spark, data_dir), output_path, process_batch)
    return cells_table.read()


def stream_deduplicated_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = REPLAY,
) -> DataFrame:
    """Build ``vehicle_cells``, deduplicating messages that were redelivered or resent.

    The deduplication key is monitor, speed and event time, falling back to the record's partition and offset
    if the event time is missing. Duplicates share a timestamp, so the lookup in ``vehicles`` covers a single
    minute however far apart they arrive.
    """
    output_path = resolve_output_dir(spark, output_dir)
    cells_table = VEHICLE_CELLS.open(spark, output_path)
    vehicles_table = VEHICLES.open(spark, output_path)
    dedup_key_cols = {
        "seen_at": coalesce("sent_at", "logged_at"),
        "record": when(
            col("sent_at").isNull(), concat_ws("/", "partition_no", "offset_no")
        ).otherwise(""),
    }
    is_new = col("old_copies").isNull()
    delta_aggs = [
        _sum_where(is_new, "speed_sum").alias("speed_sum"),
        count_if(is_new).alias("car_count"),
        expr("sum(copies - coalesce(old_copies, 1)) AS duplicates"),
    ]

    def process_batch(messages: DataFrame, batch: MicroBatch) -> None:
        readings = get_valid_readings(messages).withColumns(dedup_key_cols)
        counts_by_vehicle = readings.groupBy(*vehicles_table.keys).agg(
            count("*").alias("copies")
        )
        with vehicles_table.folded(
            counts_by_vehicle, sums("copies"), batch.stamp
        ) as merged_vehicles:
            cell_deltas = (
                to_single_vehicle_cells(merged_vehicles, "seen_at")
                .groupBy(*CELL_KEYS)
                .agg(*delta_aggs)
            )
            cells_table.fold(cell_deltas, sums(*cells_table.values), batch.stamp)

    feed.for_each_batch(feed.messages(spark, data_dir), output_path, process_batch)
    return cells_table.read()


def _sum_where(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))


def _rejected_message_key() -> Column:
    """Return a grouping key that isolates each rejected message, so one pass yields both totals and rejections."""
    record = struct(
        "partition_no", "offset_no", "payload", "sent_at", "logged_at", "reason"
    )
    return when(col("reason").isNotNull(), record).alias("set_aside")


def _write_rejected_messages(
    batch_totals: DataFrame,
    table: KeyedTable,
    batch: MicroBatch,
    hours: list[HourSlice] | None = None,
) -> None:
    """Upsert one row per rejected message, with a running count of its occurrences in ``copies``."""
    rejected = batch_totals.filter(col("set_aside").isNotNull()).select(
        "set_aside.*", col("car_count").alias("copies")
    )
    first_value_aggs = [
        first(name).alias(name) for name in table.values if name != "copies"
    ]
    table.fold(rejected, [*first_value_aggs, *sums("copies")], batch.stamp, hours)
