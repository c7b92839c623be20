"""Minute cells: the speed sum and vehicle count of one monitor in one minute.

A cell is named by the end of its minute. The key/value store packs it into three texts: the key
``yyyyMMdd_monitor``, the field ``HHmm`` and the value ``sum_count``.
"""

from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, max_by, struct

from flowcast.functions import clock
from flowcast.functions.binding import with_struct_fields
from flowcast.functions.clock import TimeRange
from flowcast.functions.text import INTEGER_PATTERN

CELL_KEYS = ["monitor_id", "cell_minute"]

_PACKED_VALUE_PATTERN = rf"\A{INTEGER_PATTERN}_{INTEGER_PATTERN}\z"


def sums(*columns: str) -> list[Column]:
    """Aggregates that add up the columns under their own names."""
    return [F.sum(column).alias(column) for column in columns]


def cell_total_aggs() -> list[Column]:
    """Aggregates that merge cells."""
    return sums("speed_sum", "car_count")


def to_single_vehicle_cells(
    readings: DataFrame, time: Column | str = "logged_at"
) -> DataFrame:
    """Add to each reading the columns of a cell that holds only its vehicle."""
    return readings.withColumns(
        {
            "cell_minute": clock.period_end(time, clock.MINUTE),
            "speed_sum": col("speed").cast("bigint"),
            "car_count": lit(1).cast("bigint"),
        }
    )


def arrival_cells(readings: DataFrame) -> DataFrame:
    """Cells of readings by their arrival time."""
    return to_single_vehicle_cells(readings).groupBy(*CELL_KEYS).agg(*cell_total_aggs())


def aggregate_sliding_windows(
    readings: DataFrame, length_seconds: int, slide_seconds: int
) -> DataFrame:
    """Totals per monitor and sliding window of arrival time, named by ``window_end``.

    Readings are first summed into the panes that windows are made of, so only panes are repeated.
    """
    pane = clock.period_start("logged_at", gcd(length_seconds, slide_seconds)).alias(
        "pane"
    )
    panes = (
        to_single_vehicle_cells(readings)
        .groupBy("monitor_id", pane)
        .agg(*cell_total_aggs())
    )
    window = F.window("pane", f"{length_seconds} seconds", f"{slide_seconds} seconds")
    return panes.groupBy("monitor_id", window["end"].alias("window_end")).agg(
        *cell_total_aggs()
    )


def downsample_cells(cells: DataFrame, minutes: int) -> DataFrame:
    """Merge cells into cells of several minutes, again named by their end."""
    end = clock.period_ceiling("cell_minute", minutes * clock.MINUTE)
    return cells.groupBy("monitor_id", end.alias("cell_minute")).agg(*cell_total_aggs())


def packed_key() -> Column:
    """A cell's key in the store."""
    return concat_ws("_", clock.format_date("cell_minute"), "monitor_id")


def pack_cells(cells: DataFrame) -> DataFrame:
    """Cells in the form of the store."""
    return cells.select(
        packed_key().alias("cell_key"),
        clock.format_time_of_day("cell_minute").alias("cell_field"),
        concat_ws("_", "speed_sum", "car_count").alias("cell_value"),
    )


def unpack_writes(writes: DataFrame) -> DataFrame:
    """Add the typed cell columns and a ``reason`` to a table or stream of packed writes.

    ``reason`` is null for a well-formed write, else ``no_monitor``, ``bad_time`` or ``bad_value``.
    """
    checked = {
        # Twelve characters can spell a number as large as a valid time only if all of them are digits.
        "_digits": expr(
            "IF(length(cell_field) = 4, try_cast(left(cell_key, 8) || cell_field AS bigint), NULL)"
        ),
        "_numbers": expr(
            f"IF(cell_value RLIKE r'{_PACKED_VALUE_PATTERN}', cell_value, NULL)"
        ),
    }
    typed = struct(
        expr(
            "IF(substr(cell_key, 9, 1) = '_', substr(cell_key, 10), '') AS monitor_id"
        ),
        clock.parse_numeric_minute("_digits").alias("cell_minute"),
        expr("bigint(try_cast(substring_index(_numbers, '_', 1) AS int)) AS speed_sum"),
        expr(
            "bigint(try_cast(substring_index(_numbers, '_', -1) AS int)) AS car_count"
        ),
    )
    reason = expr(
        """
        CASE WHEN monitor_id = '' THEN 'no_monitor'
             WHEN cell_minute IS NULL THEN 'bad_time'
             WHEN speed_sum IS NULL OR car_count IS NULL OR car_count < 1 THEN 'bad_value' END"""
    )
    return (
        with_struct_fields(writes.withColumns(checked), typed)
        .drop(*checked)
        .withColumn("reason", reason)
    )


def well_formed_writes(writes: DataFrame, span: TimeRange | None = None) -> DataFrame:
    """The well-formed writes, unpacked; with a span, only those to cells within it."""
    if span is None:
        return unpack_writes(writes).filter(col("reason").isNull()).drop("reason")
    return well_formed_writes(writes.filter(_time_range_pushdown_filter(span))).filter(
        span.covers("cell_minute")
    )


def is_valid_cell() -> Column:
    """Whether a typed cell has a monitor, a whole minute in 1970 to 2099, a sum and vehicles; never null."""
    years = TimeRange(clock.EPOCH, clock.EPOCH.replace(year=2100)).widened(after=-1)
    timed = years.covers("cell_minute") & clock.is_period_start(
        "cell_minute", clock.MINUTE
    )
    return (
        timed & expr("monitor_id != '' AND speed_sum IS NOT NULL AND car_count > 0")
    ).eqNullSafe(True)


def latest_write_aggs() -> list[Column]:
    """Aggregates that keep the write with the highest ``write_id``.

    Rows that share a ``write_id`` are copies, so each column can be picked by itself. That keeps the
    aggregation hashed, and rewrites of one cell collapse before the shuffle.
    """
    picked = [
        max_by(column, "write_id").alias(column)
        for column in ("speed_sum", "car_count")
    ]
    return [*picked, F.max("write_id").alias("write_id")]


def get_latest_cells(writes: DataFrame) -> DataFrame:
    """The cells that well-formed, unpacked writes leave."""
    return writes.groupBy(*CELL_KEYS).agg(*latest_write_aggs()).drop("write_id")


def _time_range_pushdown_filter(span: TimeRange) -> Column:
    """A test of the packed texts that Parquet can check against its statistics."""
    first_day, last_day = (
        end.date().isoformat().replace("-", "") for end in (span.first, span.last)
    )
    # A key of one day sorts after that day's digits, and before the same digits followed by a tilde.
    return expr(
        f"""
        cell_key > '{first_day}' AND (cell_key > '{first_day}~' OR cell_field >= '{span.first:%H%M}')
        AND cell_key < '{last_day}~' AND (cell_key < '{last_day}' OR cell_field <= '{span.last:%H%M}')"""
    )
