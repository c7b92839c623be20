"""Jobs that publish sensor readings to the message topic and process its retained messages."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    count_if,
    format_string,
    lit,
    struct,
    when,
)

from flowcast.functions import clock
from flowcast.functions.speed import cell_speed, road_status, speed_class
from flowcast.inputs import Inputs
from flowcast.operators.cells import CELL_KEYS, to_single_vehicle_cells, cell_total_aggs
from flowcast.operators.joins import skew_join_by_count
from flowcast.operators.messages import decode_messages, encode_payload
from flowcast.sources import topic
from flowcast.sources.folders import (
    materialize,
    resolve_output_dir,
    scratch_tables,
    write_split_tables,
    write_table,
)
from flowcast.sources.tables import SENSOR_MESSAGES, SPEED_READINGS

_READING_COLUMNS = [
    "partition_no",
    "offset_no",
    "monitor_id",
    "speed",
    "sent_at",
    "logged_at",
]


def publish_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Encode speed readings as JSON messages and publish them.

    Messages are written to the ``outgoing`` table and, if ``bootstrap_servers`` is set, to a Kafka topic.
    Readings with a null monitor or speed go to ``incomplete_readings`` instead. Returns the outgoing messages.
    """
    output_path = resolve_output_dir(spark, output_dir)
    readings = SPEED_READINGS.read(spark, data_dir)
    is_complete = col("monitor_no").isNotNull() & col("speed").isNotNull()
    messages = readings.filter(is_complete).select(
        "reading_id",
        lit(None).cast("string").alias("msg_key"),
        encode_payload(col("monitor_no"), col("speed")).alias("payload"),
        col("read_at").alias("sent_at"),
    )
    write_table(readings.filter(~is_complete), f"{output_path}/incomplete_readings")
    outgoing = write_table(messages, f"{output_path}/outgoing")
    if bootstrap_servers is not None:
        topic.write_to_kafka(outgoing, bootstrap_servers)
    return outgoing


def parse_readings(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Decode valid messages into typed readings without deduplicating them.

    Invalid messages are dropped. With ``strict``, they fail the job with their partition, offset and reason.
    """
    decoded = decode_messages(SENSOR_MESSAGES.read(spark, data_dir))
    is_valid = col("reason").isNull()
    error_message = format_string(
        "message %d/%d is invalid: %s", "partition_no", "offset_no", "reason"
    )
    return decoded.filter(
        assert_true(is_valid, error_message).isNull() if strict else is_valid
    ).select(*_READING_COLUMNS)


def quarantine_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split messages into ``readings`` and ``quarantine`` in one pass, and return the quarantined rows with reasons."""
    output_path = resolve_output_dir(spark, output_dir)
    is_valid = col("reason").isNull()
    routed = decode_messages(SENSOR_MESSAGES.read(spark, data_dir)).select(
        *_READING_COLUMNS,
        when(~is_valid, col("payload")).alias("payload"),
        "reason",
        when(is_valid, "valid").otherwise("invalid").alias("side"),
    )
    write_split_tables(
        routed, output_path, {"valid": "readings", "invalid": "quarantine"}
    )
    schema = routed.select("partition_no", "offset_no", "payload", "reason").schema
    return spark.read.schema(schema).parquet(f"{output_path}/quarantine")


def strict_batch_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_seconds: int = 5,
) -> DataFrame:
    """Load each topic partition in batches, rejecting any batch that contains an invalid message.

    Readings from accepted batches are written to ``readings``. Messages from rejected batches are written
    unchanged to ``refused``, a separate data directory that can be replayed. Returns one row per batch.
    """
    output_path = resolve_output_dir(spark, output_dir)
    batch_key = struct(
        "partition_no",
        clock.period_start("logged_at", batch_seconds).alias("batch_start"),
    )
    raw_columns = {
        name: when(~col("accepted"), col(name))
        for name in ("topic", "msg_key", "payload")
    }
    with scratch_tables(spark) as materialize_temp:
        decoded = materialize_temp(
            decode_messages(SENSOR_MESSAGES.read(spark, data_dir)).withColumn(
                "batch", batch_key
            )
        )
        report = materialize(
            decoded.groupBy("batch")
            .agg(
                count("*").alias("messages"),
                count("reason").alias("invalid"),
                F.min(when(col("reason").isNotNull(), col("offset_no"))).alias(
                    "first_bad_offset"
                ),
            )
            .withColumn("accepted", col("invalid") == 0)
        )
        with_status = skew_join_by_count(
            decoded,
            report.select("batch", "messages", "accepted"),
            "batch",
            "messages",
            "offset_no",
        )
        routed = (
            with_status.withColumns(raw_columns)
            .withColumnRenamed("accepted", "side")
            .drop("batch", "messages")
        )
        write_split_tables(
            routed,
            output_path,
            {"true": "readings", "false": SENSOR_MESSAGES.path("refused")},
        )
    return report.select("batch.*", *report.columns[1:])


def faulty_monitors(
    spark: SparkSession,
    data_dir: str,
    max_speed: int = 300,
    max_skew_seconds: int = 1800,
) -> DataFrame:
    """Return the monitors that need maintenance, with a count for each fault type.

    A speed is unreadable if it causes its message to be quarantined, and impossible if it is negative or above
    ``max_speed``. Impossible speeds are still aggregated into cells. A clock is wrong if the skew between send
    time and arrival time exceeds ``max_skew_seconds``.
    """
    fault_conditions = {
        "unreadable_speeds": col("reason").isNotNull(),
        "impossible_speeds": ~col("speed").between(0, max_speed),
        "wrong_clocks": F.abs(clock.micros_between("sent_at", "logged_at"))
        > max_skew_seconds * clock.MICROS_PER_SECOND,
    }
    return (
        decode_messages(SENSOR_MESSAGES.read(spark, data_dir))
        .filter(col("monitor_id").isNotNull())
        .groupBy("monitor_id")
        .agg(
            count("*").alias("messages"),
            *[
                count_if(condition).alias(name)
                for name, condition in fault_conditions.items()
            ],
            F.max(when(reduce(or_, fault_conditions.values()), col("logged_at"))).alias(
                "last_fault_at"
            ),
        )
        .filter(col("last_fault_at").isNotNull())
    )


def recount_window_cells(
    spark: SparkSession, data_dir: str, window_seconds: int = 60
) -> DataFrame:
    """Recompute totals, mean speed and status per monitor and arrival-time window from the retained messages.

    Runs as a single batch and writes nothing, so it can preview ingestion with a different window length.
    """
    window_start = clock.period_start("logged_at", window_seconds).alias("window_start")
    window_totals = (
        to_single_vehicle_cells(Inputs(spark, data_dir).readings())
        .groupBy("monitor_id", window_start)
        .agg(*cell_total_aggs())
    )
    return window_totals.select(
        "monitor_id",
        "window_start",
        clock.add_seconds("window_start", window_seconds).alias("window_end"),
        "speed_sum",
        "car_count",
        cell_speed().alias("speed"),
        road_status(speed_class(cell_speed())).alias("status"),
    )


def event_time_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings into cells by event time, deduplicating redelivered records.

    ``moved`` counts the vehicles whose arrival time falls in a different minute than their event time.
    """
    readings = (
        Inputs(spark, data_dir)
        .readings()
        .filter(col("sent_at").isNotNull())
        .select(*_READING_COLUMNS)
    )
    minute_differs = col("cell_minute") != clock.period_end("logged_at", clock.MINUTE)
    cells = to_single_vehicle_cells(readings.distinct(), "sent_at")
    return cells.groupBy(*CELL_KEYS).agg(
        *cell_total_aggs(), count_if(minute_differs).alias("moved")
    )
