"""Encoding, decoding and validation of the topic's JSON messages."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    regexp_extract,
    struct,
    substring_index,
    to_json,
    transform_values,
    when,
)

from flowcast.functions import clock, json_text
from flowcast.functions.binding import let, with_struct_fields
from flowcast.functions.text import (
    MONITOR_DIGITS,
    SPEED_DIGITS,
    parse_integer,
    zero_pad,
)

# The format written by encode_payload. Nearly all messages match it and are decoded without a JSON parser.
_FAST_PATH_PAYLOAD_PATTERN = r'\A\{"monitor_id":"[0-9]++","speed":"[0-9]{1,9}+"\}\z'

# Equivalent formats from other JSON writers: either field order, extra whitespace, or an unquoted speed.
_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_MONITOR_FIELD_PATTERN = rf'{_WHITESPACE_PATTERN}"monitor_id"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}"[0-9]++"{_WHITESPACE_PATTERN}'
_SPEED_FIELD_PATTERN = rf'{_WHITESPACE_PATTERN}"speed"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:"[0-9]{{1,9}}"|0|[1-9][0-9]{{0,8}}){_WHITESPACE_PATTERN}'
_ALTERNATE_PAYLOAD_PATTERN = rf"\A\{{(?:{_MONITOR_FIELD_PATTERN},{_SPEED_FIELD_PATTERN}|{_SPEED_FIELD_PATTERN},{_MONITOR_FIELD_PATTERN})\}}{_WHITESPACE_PATTERN}\z"


def encode_payload(monitor_no: Column, speed: Column) -> Column:
    """A reading as a message payload, like ``{"monitor_id":"0012","speed":"047"}``."""
    return to_json(
        struct(
            zero_pad(monitor_no, MONITOR_DIGITS).alias("monitor_id"),
            zero_pad(speed, SPEED_DIGITS).alias("speed"),
        )
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``monitor_id``, ``speed`` and ``reason`` to a table or stream with a ``payload`` column.

    ``reason`` is null for a valid message. Otherwise it is the first of ``empty``, ``not_object``,
    ``no_monitor``, ``no_speed`` and ``bad_speed`` that applies.
    """
    return with_struct_fields(messages, _decode_payload())


def get_valid_readings(messages: DataFrame) -> DataFrame:
    """Return the valid messages with their decoded ``monitor_id`` and ``speed``."""
    return decode_messages(messages).filter(col("reason").isNull()).drop("reason")


def convert_to_timezone(messages: DataFrame, timezone: str | None) -> DataFrame:
    """Convert message timestamps to ``timezone``, if given, so that cells are keyed by local time."""
    if timezone is None:
        return messages
    return messages.withColumns(
        {
            time_col: clock.to_local_time(time_col, timezone)
            for time_col in ("sent_at", "logged_at")
        }
    )


def json_field_types(payload: Column) -> Column:
    """Return a map from a payload's field names to their JSON types, or null if it is not a JSON object."""
    fast_path_types = create_map(
        lit("monitor_id"), lit("string"), lit("speed"), lit("string")
    )
    fields = json_text.members(json_text.document(payload))
    return when(payload.rlike(_FAST_PATH_PAYLOAD_PATTERN), fast_path_types).otherwise(
        transform_values(fields, lambda _, value: json_text.json_type(value))
    )


def _decoded_struct(monitor_id: Column, speed: Column, reason: Column) -> Column:
    return struct(
        monitor_id.alias("monitor_id"), speed.alias("speed"), reason.alias("reason")
    )


@cache
def _decode_payload() -> Column:
    payload = col("payload")
    null_reason = lit(None).cast("string")
    fast_path_result = _decoded_struct(
        substring_index(substring_index(payload, '"', 4), '"', -1),
        substring_index(substring_index(payload, '"', -2), '"', 1).try_cast("int"),
        null_reason,
    )
    monitor_id, speed = (
        regexp_extract(payload, rf"{name}\D++(\d++)", 1)
        for name in ("monitor_id", "speed")
    )
    return (
        when(payload.rlike(_FAST_PATH_PAYLOAD_PATTERN), fast_path_result)
        .when(
            payload.rlike(_ALTERNATE_PAYLOAD_PATTERN),
            _decoded_struct(monitor_id, speed.try_cast("int"), null_reason),
        )
        .otherwise(_decode_generic_json(payload))
    )


def _decode_generic_json(payload: Column) -> Column:
    def parse_and_validate(text_fields: Column) -> Column:
        speed = parse_integer(text_fields["speed"])
        reason = (
            when(payload.isNull() | (payload == ""), "empty")
            .when(text_fields.isNull(), "not_object")
            .when(text_fields["monitor_id"].isNull(), "no_monitor")
            .when(text_fields["speed"].isNull(), "no_speed")
            .when(speed.isNull(), "bad_speed")
        )
        return _decoded_struct(text_fields["monitor_id"], speed, reason)

    fields = json_text.members(json_text.document(payload))
    return let(
        transform_values(fields, lambda _, value: json_text.as_text(value)),
        parse_and_validate,
    )
