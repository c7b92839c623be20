"""Tests for skew joins, broadcast eligibility and as-of joins."""

import random

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id, timestamp_seconds

from flowcast.operators.joins import (
    skew_join_by_count,
    with_max_as_of,
    is_broadcastable,
    salted_join,
)
from flowcast.sources.tables import MONITOR_RELATIONS
from tests.comparison import assert_same_rows, to_sorted_tuples

pytestmark = pytest.mark.side_by_side


def _make_skewed_join_inputs(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    return skewed_df, spark.range(0, 30_000, 2).selectExpr(
        "id AS key", "id * 7 AS found"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(shuffling_spark, how):
    skewed_df, lookup_df = _make_skewed_join_inputs(shuffling_spark)
    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["key"], "id", how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    joined_df = salted_join(*_make_skewed_join_inputs(session), ["key"], "id")
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(col("key") == 0)
    )
    assert max(count for _, count in to_sorted_tuples(partition_counts_df)) < 10_000 / 5


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_by_count_spreads_hot_key_and_matches_plain_join(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df, _ = _make_skewed_join_inputs(session)
    key_counts_df = skewed_df.groupBy("key").count().filter("key % 2 = 0")
    joined_df = skew_join_by_count(skewed_df, key_counts_df, "key", "count", "id", how)
    assert_same_rows(joined_df, skewed_df.join(key_counts_df, "key", how))
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(col("key") == 0)
    )
    assert max(count for _, count in to_sorted_tuples(partition_counts_df)) < 10_000 / 5


def test_is_broadcastable_respects_session_threshold(
    spark, shuffling_spark, sample_dir
):
    assert is_broadcastable(MONITOR_RELATIONS.read(spark, sample_dir))
    assert not is_broadcastable(MONITOR_RELATIONS.read(shuffling_spark, sample_dir))
    assert not is_broadcastable(spark.range(10**9))


def test_as_of_join_returns_running_max_across_days(spark):
    rng = random.Random(3)
    seconds = [
        day * 86_400 + second for day in (0, 1, 2, 9) for second in (0, 1, 2, 86_399)
    ]
    events = [
        (rng.choice("ab"), rng.choice(seconds) + rng.choice([0.0, 0.5]))
        for _ in range(14)
    ]
    events = [(key, ts, int(ts) + rng.randint(-3, 3)) for key, ts in events]
    requests = [(key, float(second)) for key in "abc" for second in seconds]

    def make_df(rows, schema):
        return spark.createDataFrame(rows, schema).withColumn(
            "time", timestamp_seconds("second")
        )

    requests_df = make_df(requests, "key string, second double")
    events_df = make_df(events, "key string, second double, value int")
    expected = [
        (
            key,
            as_of,
            max((v for k, t, v in events if k == key and t <= as_of), default=None),
        )
        for key, as_of in requests
    ]
    assert (
        to_sorted_tuples(
            with_max_as_of(requests_df, events_df, "key", "time", "value").drop("time")
        )
        == expected
    )
