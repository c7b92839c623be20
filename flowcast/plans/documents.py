"""Jobs for semi-structured JSON: gateway uploads, topic payloads, and documents built from readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
)

from flowcast.functions import clock, json_text
from flowcast.functions.json_text import as_integer, as_text, parse_array, members
from flowcast.operators.messages import json_field_types
from flowcast.sources.folders import resolve_output_dir
from flowcast.sources.tables import GATEWAY_UPLOADS, SENSOR_MESSAGES, SPEED_READINGS


def json_typed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse status uploads into typed records. A missing or invalid field becomes null without affecting the others."""
    status = col("status")
    uploads = _read_uploads(spark, data_dir, "status").select(
        "upload_id", members(col("json")).alias("status")
    )
    return uploads.select(
        "upload_id",
        status.isNotNull().alias("parsed"),
        as_text(status["monitor_id"]).alias("monitor_id"),
        as_text(status["site"]).alias("site"),
        as_integer(status["lanes"]).alias("lanes"),
        json_text.as_double(status["voltage"]).alias("voltage"),
        json_text.as_boolean(status["online"]).alias("online"),
        as_integer(members(status["radio"])["level"]).alias("radio_level"),
    )


def json_batch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode batch uploads into one typed reading per array element. Non-object elements yield nulls."""
    return (
        _read_uploads(spark, data_dir, "batch")
        .select(
            "upload_id", posexplode(parse_array(col("json"))).alias("pos", "element")
        )
        .withColumn("record", members(col("element")))
        .select(
            "upload_id",
            "pos",
            as_text(col("record")["monitor_id"]).alias("monitor_id"),
            as_integer(col("record")["speed"]).alias("speed"),
        )
    )


def json_string_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse status uploads without a schema, returning one row per field with its value as a string."""
    entries = _read_uploads(spark, data_dir, "status").select(
        "upload_id", _explode_json_fields("json", "member_name")
    )
    return entries.select(
        "upload_id", "member_name", as_text(col("value")).alias("member_text")
    )


def json_nested_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten uploads that map monitors to arrays of vehicle passes into one row per field of each pass."""
    return (
        _read_uploads(spark, data_dir, "passes")
        .select("upload_id", _explode_json_fields("json", "monitor_id"))
        .select(
            "upload_id",
            "monitor_id",
            posexplode(parse_array(col("value"))).alias("pos", "element"),
        )
        .select(
            "upload_id",
            "monitor_id",
            "pos",
            _explode_json_fields("element", "member_name"),
        )
        .select(
            "upload_id",
            "monitor_id",
            "pos",
            "member_name",
            as_text(col("value")).alias("member_text"),
        )
    )


def json_path_lookup(
    spark: SparkSession,
    data_dir: str,
    speed_index: int = 3,
    pass_index: int = 0,
    pass_member: str = "vehicle",
) -> DataFrame:
    """Extract one value per monitor from nested uploads: a speed by index, or a field of one vehicle pass."""
    extracted_value = when(
        col("shape") == "speeds", get("list", speed_index)
    ).otherwise(members(get("list", pass_index))[pass_member])
    return (
        _read_uploads(spark, data_dir, "speeds", "passes")
        .select("upload_id", "shape", _explode_json_fields("json", "monitor_id"))
        .withColumn("list", parse_array(col("value")))
        .select(
            "upload_id",
            "monitor_id",
            array_size("list").alias("list_size"),
            as_text(extracted_value).alias("picked"),
        )
    )


def json_member_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payloads by field name and JSON type to detect schema drift from producers."""
    return (
        SENSOR_MESSAGES.read(spark, data_dir)
        .select(
            "logged_at",
            explode(json_field_types(col("payload"))).alias("member_name", "json_type"),
        )
        .groupBy("member_name", "json_type")
        .agg(
            count("*").alias("messages"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )


def json_build_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serialise readings as one document per monitor and quarter hour, like ``{"0700":[52,48],"0703":[61]}``.

    Each minute's array is sorted and serialised separately, so a high-volume monitor's quarter-hour aggregation
    only collects serialised strings. The rows are written as JSON lines to ``speed_documents`` and read back.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/speed_documents"
    speeds = sort_array(collect_list(struct("read_at", "reading_id", "speed")))["speed"]
    entry = concat(lit('"'), clock.format_time_of_day("minute"), lit('":'), "speeds")
    document = concat(
        lit("{"), array_join(sort_array(collect_list(entry)), ","), lit("}")
    )
    documents = (
        SPEED_READINGS.read(spark, data_dir)
        .filter("monitor_no IS NOT NULL AND speed IS NOT NULL AND read_at IS NOT NULL")
        .distinct()
        .groupBy(
            "monitor_no", clock.period_start("read_at", clock.MINUTE).alias("minute")
        )
        .agg(count("*").alias("readings"), to_json(speeds).alias("speeds"))
        .groupBy(
            "monitor_no",
            clock.period_start("minute", clock.QUARTER_HOUR).alias("period_start"),
        )
        .agg(F.sum("readings").alias("readings"), document.alias("document"))
    )
    documents.write.option("timeZone", "UTC").json(path)
    return spark.read.schema(documents.schema).json(path)


def _read_uploads(spark: SparkSession, data_dir: str, *shapes: str) -> DataFrame:
    """Read deduplicated uploads of the given shapes. ``json`` holds the body if it is valid JSON, otherwise null."""
    uploads = GATEWAY_UPLOADS.read(spark, data_dir).filter(col("shape").isin(*shapes))
    return (
        uploads.select("upload_id", "shape", "body")
        .distinct()
        .withColumn("json", json_text.document(col("body")))
    )


def _explode_json_fields(json_col: str, key_alias: str) -> Column:
    return explode(members(col(json_col))).alias(key_alias, "value")
