"""Streaming jobs for ingestion health, monitor sessions and congestion alerts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, struct, when

from flowcast.functions import clock
from flowcast.functions.clock import TimeRange
from flowcast.functions.speed import cell_speed, road_status, speed_class
from flowcast.operators.cells import CELL_KEYS, sums
from flowcast.operators.messages import decode_messages, get_valid_readings
from flowcast.operators.runs import merge_spans, sessionize
from flowcast.sources import folders
from flowcast.sources.keyed_table import KeyedTable, TableSpec
from flowcast.sources.stores import CELL_STORE
from flowcast.streaming.feed import REPLAY, MicroBatch, StreamSource
from flowcast.streaming.ingest import ingested

SENDER_MINUTES = TableSpec(
    "sender_minutes",
    keys="arrival_minute timestamp, monitor_id string",
    values="messages bigint",
    time="arrival_minute",
)
HEALTH = TableSpec(
    "health",
    keys="arrival_minute timestamp",
    values="messages bigint, invalid bigint, monitors bigint, no_clock bigint, max_delay_micros bigint",
    time="arrival_minute",
)
ALERTS = TableSpec(
    "alerts",
    keys=CELL_STORE.keys,
    values="status string, speed double, minutes_since_last bigint",
    time="cell_minute",
)
SESSIONS = TableSpec(
    "sessions",
    keys="monitor_id string, last_at timestamp",
    values="first_at timestamp, messages bigint, speed_sum bigint",
    time="last_at",
)

_SNAPSHOT_SCHEMA = "monitor_id string, cell_minute timestamp, status string"
_SNAPSHOT_LAG = timedelta(minutes=15)
_SNAPSHOT_INTERVAL = timedelta(hours=1)
_SNAPSHOT_TIME = "%Y%m%d%H%M"


def stream_ingest_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = REPLAY,
) -> DataFrame:
    """Maintain message volume, invalid count, distinct monitors and maximum delay per arrival minute in ``health``.

    The distinct monitor count is exact because ``sender_minutes`` records the monitors seen in each minute.
    """
    output_path = folders.resolve_output_dir(spark, output_dir)
    senders_table = SENDER_MINUTES.open(spark, output_path)
    health_table = HEALTH.open(spark, output_path)
    sender_key_cols = {
        "arrival_minute": clock.period_end("logged_at", clock.MINUTE),
        "monitor_id": when(col("reason").isNull(), col("monitor_id")),
    }
    batch_aggs = [
        count("*").alias("messages"),
        count("reason").alias("invalid"),
        count_if(col("sent_at").isNull()).alias("no_clock"),
        F.max(clock.micros_between("sent_at", "logged_at")).alias("max_delay_micros"),
    ]
    merge_aggs = [
        *sums("messages", "invalid", "monitors", "no_clock"),
        F.max("max_delay_micros").alias("max_delay_micros"),
    ]

    def process_batch(messages: DataFrame, batch: MicroBatch) -> None:
        batch_totals = (
            decode_messages(messages)
            .withColumns(sender_key_cols)
            .groupBy(*senders_table.keys)
            .agg(*batch_aggs)
        )
        with (
            folders.cached(batch_totals),
            senders_table.folded(
                batch_totals.filter("monitor_id IS NOT NULL"),
                sums("messages"),
                batch.stamp,
            ) as merged_senders,
        ):
            new_monitors = merged_senders.filter("old_messages IS NULL").selectExpr(
                "arrival_minute", "1 AS monitors"
            )
            health_deltas = batch_totals.withColumn("monitors", lit(0)).unionByName(
                new_monitors, allowMissingColumns=True
            )
            health_table.fold(
                health_deltas.groupBy(*health_table.keys).agg(*merge_aggs),
                merge_aggs,
                batch.stamp,
            )

    feed.for_each_batch(feed.messages(spark, data_dir), output_path, process_batch)
    return health_table.read()


def stream_monitor_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = REPLAY,
    gap_seconds: int = 300,
) -> DataFrame:
    """Sessionize each monitor's messages into ``sessions``, splitting on inactivity longer than ``gap_seconds``.

    Sessions are keyed by their last message time, so a batch reads only those it could extend or merge.
    """
    if gap_seconds < clock.MINUTE:
        raise ValueError("the gap must be at least a minute")
    output_path = folders.resolve_output_dir(spark, output_dir)
    sessions_table = SESSIONS.open(spark, output_path)
    session_aggs = sums("messages", "speed_sum")

    def process_batch(messages: DataFrame, batch: MicroBatch) -> None:
        minute_totals = (
            get_valid_readings(messages)
            .groupBy("monitor_id", clock.period_start("logged_at", clock.MINUTE))
            .agg(
                F.min("logged_at").alias("first_at"),
                F.max("logged_at").alias("last_at"),
                count("*").alias("messages"),
                F.sum("speed").alias("speed_sum"),
            )
        )
        with folders.cached(
            sessionize(minute_totals, gap_seconds, session_aggs)
        ) as new_sessions:
            start_range = TimeRange.of(new_sessions, "first_at")
            if start_range is None:
                return
            candidate_sessions = sessions_table.read(
                TimeRange.since(start_range.first - timedelta(seconds=gap_seconds)),
                batch.stamp,
            )
            stored_sessions = candidate_sessions.join(
                new_sessions.select("monitor_id").distinct(), "monitor_id", "left_semi"
            )
            sessions_table.replace(
                stored_sessions,
                merge_spans(
                    new_sessions.unionByName(stored_sessions), gap_seconds, session_aggs
                ),
                batch.stamp,
            )

    feed.for_each_batch(feed.messages(spark, data_dir), output_path, process_batch)
    return sessions_table.read().select(
        "monitor_id", "first_at", "last_at", "messages", "speed_sum"
    )


def stream_congestion_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = REPLAY,
) -> DataFrame:
    """Write an alert to ``alerts`` when a monitor becomes congested, and another when it clears.

    Alerts are raised immediately from a minute's partial data, then updated or retracted if later messages
    change that minute. Every monitor's initial status is clear.
    """
    output_path = folders.resolve_output_dir(spark, output_dir)
    cells_table = CELL_STORE.open(spark, output_path)
    alerts_table = ALERTS.open(spark, output_path)

    def process_batch(messages: DataFrame, batch: MicroBatch) -> None:
        with ingested(messages, batch, output_path) as changes:
            if changes is None:
                return
            changed_range = changes.span
            changed_monitors = changes.cells.select("monitor_id").distinct()
            affected_cells, affected_alerts, prior_alerts = (
                df.join(changed_monitors, "monitor_id", "left_semi")
                for df in (
                    cells_table.read(TimeRange.since(changed_range.first)),
                    alerts_table.read(TimeRange.since(changed_range.first)),
                    _get_latest_alerts_before(
                        alerts_table,
                        changed_range.first,
                        f"{output_path}/standing",
                        batch.number,
                    ),
                )
            )
            alerts_table.replace(
                affected_alerts, status_changes(affected_cells, prior_alerts)
            )

    feed.for_each_batch(feed.messages(spark, data_dir), output_path, process_batch)
    return alerts_table.read()


def status_changes(cells: DataFrame, prior_alerts: DataFrame) -> DataFrame:
    """Return the cells where a monitor's status changes, using its latest prior alert as the initial status.

    Consecutive duplicate statuses are first dropped within each day, so the single task per monitor receives
    only candidate transitions.
    """
    cell_statuses = cells.withColumn("speed", cell_speed()).withColumn(
        "status", road_status(speed_class(col("speed")))
    )
    monitor_day_window = Window.partitionBy(
        "monitor_id", clock.period_start("cell_minute", clock.DAY)
    ).orderBy("cell_minute")
    monitor_window = Window.partitionBy("monitor_id").orderBy("cell_minute")
    return (
        cell_statuses.withColumn("before", lag("status").over(monitor_day_window))
        .filter(~col("status").eqNullSafe(col("before")))
        .unionByName(prior_alerts, allowMissingColumns=True)
        .withColumn("before", lag("status", default="clear").over(monitor_window))
        .filter((col("status") != col("before")) | col("speed").isNull())
        .withColumn(
            "minutes_since_last",
            clock.minutes_between(
                lag("cell_minute").over(monitor_window), "cell_minute"
            ),
        )
        .filter(col("speed").isNotNull())
        .select(*CELL_KEYS, "status", "speed", "minutes_since_last")
    )


def _get_latest_alerts_before(
    alerts_table: KeyedTable, cutoff: datetime, snapshot_dir: str, batch_number: int
) -> DataFrame:
    """Return each monitor's latest alert before ``cutoff``.

    That alert can be arbitrarily old. To avoid a full table scan per batch, the latest alerts as of a slightly
    earlier time are stored in a snapshot that is refreshed hourly. If the cutoff predates the snapshot, the
    batch reads the table directly and writes an earlier snapshot that supersedes it.
    """
    spark = alerts_table.spark
    prior_range = TimeRange.before(cutoff)
    as_of = cutoff - _SNAPSHOT_LAG
    snapshot_name = next(
        (
            name
            for name in folders.iter_completed_tables(spark, snapshot_dir)
            if name < f"{batch_number:012d}"
        ),
        None,
    )
    snapshot_time = snapshot_name and clock.as_utc(
        datetime.strptime(snapshot_name.partition("-")[2], _SNAPSHOT_TIME)
    )
    if snapshot_name is None or snapshot_time > cutoff:
        prior_alerts = alerts_table.read(prior_range)
        needs_snapshot = True
    else:
        snapshot = spark.read.schema(_SNAPSHOT_SCHEMA).parquet(
            f"{snapshot_dir}/{snapshot_name}"
        )
        prior_alerts = snapshot.unionByName(
            alerts_table.read(TimeRange(snapshot_time, prior_range.last)),
            allowMissingColumns=True,
        )
        needs_snapshot = as_of - snapshot_time >= _SNAPSHOT_INTERVAL
    if needs_snapshot:
        new_snapshot = _get_latest_per_monitor(
            prior_alerts.filter(col("cell_minute") < clock.timestamp_literal(as_of))
        )
        new_snapshot.write.parquet(
            f"{snapshot_dir}/{batch_number:012d}-{as_of:{_SNAPSHOT_TIME}}", "append"
        )
    return _get_latest_per_monitor(prior_alerts)


def _get_latest_per_monitor(alerts: DataFrame) -> DataFrame:
    latest_alert_agg = F.max(struct("cell_minute", "status")).alias("last")
    return (
        alerts.groupBy("monitor_id")
        .agg(latest_alert_agg)
        .select("monitor_id", "last.*")
    )
