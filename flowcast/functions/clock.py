"""UTC timestamp arithmetic, computed on epoch microseconds to be independent of the session time zone."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

# Period lengths in seconds.
MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Format of user-entered timestamps. As with all dates here, the year must be between 1970 and 2099.
_TIMESTAMP_PATTERN = r"\A(19[7-9][0-9]|20[0-9]{2})-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

Clock = Callable[[], datetime]


def system_time() -> datetime:
    """Return the current system time in UTC."""
    return datetime.now(UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit((as_utc(dt) - EPOCH) // timedelta(microseconds=1)))


def period_start(time: Column | str, seconds: int) -> Column:
    """Round ``time`` down to the start of its period of the given length."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def period_end(time: Column | str, seconds: int) -> Column:
    """Return the end of the period containing ``time``. Periods are start-inclusive and end-exclusive."""
    return add_seconds(period_start(time, seconds), seconds)


def period_ceiling(time: Column | str, seconds: int) -> Column:
    """Return the first period boundary at or after ``time``."""
    micros = unix_micros(time)
    return timestamp_micros(micros + pmod(-micros, lit(seconds * MICROS_PER_SECOND)))


def is_period_start(time: str, seconds: int) -> Column:
    """Check whether ``time`` is the start of a period of the given length."""
    return col(time) == period_start(time, seconds)


def enclosing_periods(time: str, grains: Mapping[str, int]) -> Column:
    """Return an array of (``grain``, ``period_start``) structs for the period containing ``time`` at each grain."""
    periods = [
        (lit(name), period_start(time, seconds)) for name, seconds in grains.items()
    ]
    return array(
        *[
            struct(name.alias("grain"), start.alias("period_start"))
            for name, start in periods
        ]
    )


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add a number of seconds to ``time``."""
    return timestamp_micros(
        unix_micros(time) + lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def add_minutes(time: Column | str, minutes: Column | int) -> Column:
    """Add a number of minutes to ``time``."""
    return add_seconds(time, minutes * MINUTE)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole minutes from ``start`` to ``end``."""
    return call_function(
        "div", micros_between(start, end), lit(MINUTE * MICROS_PER_SECOND)
    )


def minute_of_day(time: Column | str) -> Column:
    """Return the number of whole minutes since midnight."""
    return (pmod(unix_seconds(time), lit(DAY)) / MINUTE).cast("int")


def hour_of_day(time: Column | str) -> Column:
    """Return the number of whole hours since midnight."""
    return (pmod(unix_seconds(time), lit(DAY)) / HOUR).cast("int")


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(floor(unix_seconds(time) / DAY).cast("int"))


def format_date(time: Column | str) -> Column:
    """Format the date of ``time`` as ``yyyyMMdd``."""
    date = utc_date(time)
    return (F.year(date) * 10_000 + F.month(date) * 100 + dayofmonth(date)).cast(
        "string"
    )


def format_time_of_day(time: Column | str) -> Column:
    """Format the time of day as ``HHmm``."""
    return lpad(
        (hour_of_day(time) * 100 + minute_of_day(time) % 60).cast("string"), 4, "0"
    )


def format_compact_timestamp(time: Column | str) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss``."""
    second = lpad(pmod(unix_seconds(time), lit(MINUTE)).cast("string"), 2, "0")
    return concat(lpad(format_date(time), 8, "0"), format_time_of_day(time), second)


def to_local_time(time: str, zone: str) -> Column:
    """Convert a timestamp to local time in ``zone``. Minutes are labelled by their end, so use the UTC offset there."""
    minute_end = period_end(time, MINUTE)
    return timestamp_micros(
        unix_micros(time)
        + micros_between(minute_end, from_utc_timestamp(minute_end, zone))
    )


def get_current_local_time(
    spark: SparkSession, zone: str | None = None, now: Clock = system_time
) -> datetime:
    """Read the clock once and return the local time in ``zone``, truncated to seconds."""
    utc_now = as_utc(now()).replace(microsecond=0)
    return (
        utc_now
        if zone is None
        else TimeRange.of(
            spark.range(1), from_utc_timestamp(timestamp_literal(utc_now), zone)
        ).first
    )


def format_request_time(dt: datetime) -> str:
    """Format a datetime in the request format, ``yyyy-MM-dd HH:mm:ss``."""
    return f"{as_utc(dt):%Y-%m-%d %H:%M:%S}"


def parse_numeric_minute(column: str) -> Column:
    """Parse a ``yyyyMMddHHmm`` number into a timestamp, or return null if it is invalid."""
    year = f"{column} DIV 100000000"
    month = f"{column} DIV 1000000 % 100"
    day = f"{column} DIV 10000 % 100"
    hour = f"{column} DIV 100 % 100"
    minute = f"{column} % 100"
    month_start = (
        f"add_months(DATE '1970-01-01', int(({year} - 1970) * 12 + {month} - 1))"
    )
    return expr(
        f"""
        CASE WHEN {year} BETWEEN 1970 AND 2099 AND {month} BETWEEN 1 AND 12
              AND {day} BETWEEN 1 AND day(last_day({month_start})) AND {hour} < 24 AND {minute} < 60
        THEN timestamp_seconds((unix_date({month_start}) + {day} - 1) * {DAY} + {hour} * {HOUR} + {minute} * {MINUTE}) END"""
    )


def parse_timestamp(column: str) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``. Return null for any other format or an invalid date."""
    epoch_days = f"unix_date(try_cast(left({column}, 10) AS date))"
    hour, minute, second = (
        f"try_cast(substr({column}, {start}, 2) AS int)" for start in (12, 15, 18)
    )
    return expr(
        f"""
        CASE WHEN {column} RLIKE r'{_TIMESTAMP_PATTERN}'
        THEN timestamp_seconds({epoch_days} * {DAY}L + {hour} * {HOUR} + {minute} * {MINUTE} + {second}) END"""
    )


@dataclass(frozen=True)
class TimeRange:
    """A time range with inclusive bounds."""

    first: datetime
    last: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "first", as_utc(self.first))
        object.__setattr__(self, "last", as_utc(self.last))

    @classmethod
    def of(cls, df: DataFrame, time: Column | str) -> TimeRange | None:
        """Return a column's min-to-max range, or None if it has no non-null values. Triggers a Spark job."""
        bounds = df.agg(F.min(unix_micros(time)), F.max(unix_micros(time))).first()
        return (
            None
            if bounds[0] is None
            else cls(*[EPOCH + timedelta(microseconds=bound) for bound in bounds])
        )

    @classmethod
    def since(cls, start: datetime) -> TimeRange:
        """Return the range of all times at or after ``start``."""
        return cls(start, datetime.max)

    @classmethod
    def before(cls, end: datetime) -> TimeRange:
        """Return the range of all times strictly before ``end``."""
        return cls(datetime.min, end - timedelta(microseconds=1))

    def widened(self, before: int = 0, after: int = 0) -> TimeRange:
        """Return the range extended by the given number of minutes on each side."""
        return TimeRange(
            self.first - timedelta(minutes=before), self.last + timedelta(minutes=after)
        )

    def whole_days(self) -> TimeRange:
        """Return the range expanded to cover whole days."""
        return TimeRange(
            datetime.combine(self.first, datetime.min.time()),
            datetime.combine(self.last, datetime.max.time()),
        )

    def period_starts(self, minutes: int) -> TimeRange | None:
        """Return the subrange from the first to the last period boundary, or None if the range contains none."""
        period = timedelta(minutes=minutes)
        first = self.first + (EPOCH - self.first) % period
        last = self.last - (self.last - EPOCH) % period
        return TimeRange(first, last) if first <= last else None

    def minute_numbers(self) -> tuple[int, int]:
        """Return both bounds as whole minutes since the epoch."""
        return tuple(
            (bound - EPOCH) // timedelta(minutes=1) for bound in (self.first, self.last)
        )

    def covers(self, time: str) -> Column:
        """Check whether a timestamp column falls within the range."""
        return col(time).between(
            timestamp_literal(self.first), timestamp_literal(self.last)
        )
