"""Kafka source and sink for the message topic, addressed as ``host:port[,host:port...]/topic``.

Requires Spark's Kafka connector on the classpath. The topic should timestamp records with their log
append time, which becomes ``logged_at``; the producer's timestamp is sent in a header.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

_SENT_AT_HEADER = "sent_at_micros"


def split_address(address: str) -> tuple[str, str]:
    """Split an address into its brokers and topic name."""
    brokers, _, topic = address.partition("/")
    if not brokers or not topic:
        raise ValueError(f"expected host:port/topic, got {address!r}")
    return brokers, topic


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    sent_at = unix_micros("sent_at").cast("string").cast("binary")
    return messages.select(
        col("msg_key").cast("binary").alias("key"),
        col("payload").cast("binary").alias("value"),
        array(struct(lit(_SENT_AT_HEADER).alias("key"), sent_at.alias("value"))).alias(
            "headers"
        ),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the ``sensor_messages`` schema."""
    header = get(F.filter("headers", lambda entry: entry["key"] == _SENT_AT_HEADER), 0)
    return records.select(
        col("offset").alias("offset_no"),
        col("partition").alias("partition_no"),
        "topic",
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
        timestamp_micros(header["value"].cast("string").try_cast("bigint")).alias(
            "sent_at"
        ),
        col("timestamp").alias("logged_at"),
    )


def write_to_kafka(messages: DataFrame, address: str) -> None:
    """Write messages to the topic."""
    brokers, topic = split_address(address)
    to_kafka_records(messages).write.format("kafka").option(
        "kafka.bootstrap.servers", brokers
    ).option("topic", topic).save()


def subscribe(spark: SparkSession, address: str, starting_offsets: str) -> DataFrame:
    """Read the topic as a stream of messages."""
    brokers, topic = split_address(address)
    options = {
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "includeHeaders": "true",
    }
    return from_kafka_records(
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .load(**options)
    )
