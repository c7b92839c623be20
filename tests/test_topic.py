"""Test publishing messages and routing them to tables. The malformed payloads are synthetic."""

import json
import re
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from flowcast.operators.messages import decode_messages, get_valid_readings
from flowcast.plans import topic as jobs
from flowcast.sources import topic
from flowcast.sources.tables import SENSOR_MESSAGES, SPEED_READINGS
from tests.comparison import assert_matches_sql, assert_same_rows, to_sorted_tuples
from tests.made_up import at, message, payload

pytestmark = pytest.mark.side_by_side


def test_quarantine_reports_first_matching_reason(spark, folder_with):
    reasons = {
        None: "empty",
        "": "empty",
        "null": "not_object",
        '{"monitor_id":"0001","speed":"5"': "not_object",
        '{"monitor_id":null}': "no_monitor",
        '{"monitor_id":"0001","x":{"speed":5}}': "no_speed",
        '{"monitor_id":"0001","speed":" 5"}': "bad_speed",
    }
    data_dir = folder_with(
        sensor_messages=[
            message(n, text, at("16 00:00")) for n, text in enumerate(reasons)
        ]
    )
    assert (
        dict(
            to_sorted_tuples(
                jobs.quarantine_messages(spark, data_dir).select("payload", "reason")
            )
        )
        == reasons
    )


def test_decoding_matches_python_json_for_all_payload_variants(spark):
    def parse_payload(text):
        try:
            fields = json.loads(text, parse_int=str, parse_float=str)
        except ValueError:
            return None
        is_valid = (
            re.fullmatch("[+-]?[0-9]+", fields["speed"])
            and abs(int(fields["speed"])) < 2**31
        )
        return (text, fields["monitor_id"], int(fields["speed"])) if is_valid else None

    speeds = [
        '"047"',
        "47",
        "047",
        "0",
        "00",
        "-3",
        '"+3"',
        "4.7",
        '"4 7"',
        "999999999",
        "9999999999",
        '"47',
    ]
    payloads = [
        "{"
        + space
        + f"{space},".join(
            [f'"monitor_id":{space}{monitor}', f'"speed"{space}:{speed}'][::order]
        )
        + "}"
        + space
        for monitor, speed, space, order in product(
            ['"0012"', "12", '"a1"'], speeds, ["", " ", "\r\n", "\f"], (1, -1)
        )
    ]
    actual = get_valid_readings(spark.createDataFrame(zip(payloads), "payload string"))
    assert to_sorted_tuples(actual) == sorted(
        filter(None, map(parse_payload, payloads))
    )


def test_strict_parsing_error_identifies_invalid_message(spark, folder_with):
    valid = message(1, payload("0001", 10), at("16 00:00"))
    invalid = message(2, "{}", at("16 00:00"))
    assert (
        jobs.parse_readings(
            spark, folder_with(sensor_messages=[valid]), strict=True
        ).count()
        == 1
    )
    with pytest.raises(
        SparkRuntimeException, match="message 0/2 is invalid: no_monitor"
    ):
        jobs.parse_readings(
            spark, folder_with(sensor_messages=[valid, invalid]), strict=True
        ).count()


def test_published_messages_decode_to_complete_readings(spark, data_dir, output_dir):
    published = decode_messages(jobs.publish_readings(spark, data_dir, output_dir))
    decoded = published.select(
        "reading_id", col("monitor_id").cast("bigint"), "speed", "sent_at"
    )
    incomplete = spark.read.parquet(f"{output_dir}/incomplete_readings")
    assert_same_rows(decoded.union(incomplete), SPEED_READINGS.read(spark, data_dir))


def test_quarantine_job_also_writes_valid_readings(spark, awkward_dir, output_dir):
    jobs.quarantine_messages(spark, awkward_dir, output_dir)
    readings = spark.read.parquet(f"{output_dir}/readings")
    assert_matches_sql(
        readings.drop("payload", "reason"), "parse_readings", awkward_dir
    )
    assert readings.dropna("all", subset=["payload", "reason"]).isEmpty()


def test_strict_load_rejects_entire_batch_on_invalid_message(
    spark, folder_with, output_dir
):
    rejected = [
        message(1, payload("0001", 10), at("16 00:00:00")),
        message(2, "{", at("16 00:00:04")),
    ]
    accepted = [message(3, payload("0001", 30), at("16 00:00:05"))]
    accepted += [message(4, payload("0001", 40), at("16 00:00:00"), partition=1)]
    jobs.strict_batch_load(
        spark, folder_with(sensor_messages=rejected + accepted), output_dir
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{output_dir}/readings").select("speed")
    ) == [(30,), (40,)]
    assert (
        to_sorted_tuples(SENSOR_MESSAGES.read(spark, f"{output_dir}/refused"))
        == rejected
    )


def test_messages_round_trip_through_kafka_records(spark, awkward_dir):
    messages = SENSOR_MESSAGES.read(spark, awkward_dir)
    producer_columns = ["msg_key", "payload", "sent_at"]
    kafka_records = topic.to_kafka_records(messages).selectExpr(
        "*", "0L offset", "0 partition", "'t' topic", "now() timestamp"
    )
    received = topic.from_kafka_records(kafka_records)
    assert received.dtypes == messages.dtypes
    assert_same_rows(
        received.select(*producer_columns), messages.select(*producer_columns)
    )


def test_kafka_address_requires_brokers_and_topic():
    assert topic.split_address("a:9092,b:9092/speeds") == ("a:9092,b:9092", "speeds")
    with pytest.raises(ValueError):
        topic.split_address("a:9092")
