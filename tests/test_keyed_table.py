"""Tests for keyed tables: last-write-wins semantics and idempotent writes."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flowcast.functions.clock import TimeRange
from flowcast.operators.cells import sums
from flowcast.sources.keyed_table import TableSpec
from tests.comparison import to_sorted_tuples
from tests.made_up import at

pytestmark = pytest.mark.side_by_side

SPEC = TableSpec(
    "counts", keys="name string", values="time timestamp, total bigint", time="time"
)
TIMES = {
    "a": "'2024-05-15 23:59:00Z'",
    "b": "'2024-05-16 00:00:00Z'",
    "c": "'2024-05-16 00:30:00Z'",
    "timeless": "NULL",
}


def _make_totals_df(spark, **totals):
    values = ", ".join(
        f"('{name}', timestamp({TIMES[name]}), bigint({total}))"
        for name, total in totals.items()
    )
    return spark.sql(f"VALUES {values} AS rows(name, time, total)")


def _collect_totals(df):
    return dict(to_sorted_tuples(df.select("name", "total")))


def test_upsert_updates_keys_and_writes_only_changed_rows(spark, output_dir):
    table = SPEC.open(spark, output_dir)
    make_df = partial(_make_totals_df, spark)
    assert _collect_totals(table.read()) == {}
    table.upsert(make_df(a=1, b="NULL", timeless=3))
    table.upsert(make_df(a=2, b="NULL", c=5, timeless=4))
    assert _collect_totals(table.read()) == {"a": 2, "b": None, "c": 5, "timeless": 4}
    assert table.versions().count() == 6


def test_insert_accepts_deleted_keys_and_skips_existing_keys(spark, output_dir):
    table = SPEC.open(spark, output_dir)
    make_df = partial(_make_totals_df, spark)
    table.insert(make_df(a=1, b=2))
    table.replace(table.read(), make_df(b=3))
    assert _collect_totals(table.read()) == {"b": 3}
    table.insert(make_df(a=1, b=9))
    assert _collect_totals(table.read()) == {"a": 1, "b": 3}


def test_replaying_partially_written_batch_does_not_double_count(spark, output_dir):
    table = SPEC.open(spark, output_dir)
    make_df = partial(_make_totals_df, spark)
    aggregates = [F.max("time").alias("time"), *sums("total")]
    table.fold(make_df(a=1, b=1), aggregates, batch=1)
    table.fold(make_df(a=10), aggregates, batch=2)
    with table.folded(make_df(a=10, b=10, c=10), aggregates, batch=2) as merged_df:
        assert to_sorted_tuples(merged_df.select("name", "old_total")) == [
            ("a", 1),
            ("b", 1),
            ("c", None),
        ]
    table.fold(make_df(a=100), aggregates, batch=3)
    assert _collect_totals(table.read()) == {"a": 111, "b": 11, "c": 10}


def test_reads_and_writes_prune_unrelated_hour_partitions(spark, output_dir):
    table = SPEC.open(spark, output_dir)
    make_df = partial(_make_totals_df, spark)
    table.upsert(make_df(a=1, b=2))
    # Add a corrupt file so that any scan of this hour's partition fails.
    Path(table.path, "day=2024-05-15", "hour=23", "unreadable.parquet").write_text(
        "no Parquet file"
    )
    table.upsert(make_df(b=3, c=4))
    assert _collect_totals(table.read(TimeRange(at("16 00:00"), at("16 00:29")))) == {
        "b": 3
    }
    assert _collect_totals(table.matching(make_df(c=0), ["name"])) == {"c": 4}
    assert _collect_totals(table.in_hours_of(make_df(c=0))) == {"b": 3, "c": 4}


def test_batch_lookup_skips_files_outside_its_minutes(spark, output_dir):
    table = SPEC.open(spark, output_dir)
    make_df = partial(_make_totals_df, spark)
    aggregates = [F.max("time").alias("time"), *sums("total")]
    for batch_id, name in enumerate(["a", "b", "b", "b", "c", "timeless"], start=1):
        table.fold(make_df(**{name: 1}), aggregates, batch_id)
    for name in ("c", "timeless"):
        matched_df = table.matching(make_df(**{name: 0}), ["name"])
        assert (
            _collect_totals(matched_df) == {name: 1}
            and len(matched_df.inputFiles()) == 1
        )
    assert len(table.read(TimeRange(at("16 00:28"), at("16 00:32"))).inputFiles()) == 1


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, output_dir):
    table = SPEC.open(spark, output_dir)
    make_df = partial(_make_totals_df, spark)
    table.upsert(make_df(a=1))
    table.upsert(make_df(a=2, b=2))
    # Restore the in-progress marker to simulate a crash between writing the data files and committing.
    Path(
        table.path,
        "_unfinished",
        spark.read.parquet(table.path).filter("total = 2").first()["_write"],
    ).mkdir()
    assert _collect_totals(table.read()) == {"a": 1}
    table.upsert(make_df(a=2, b=2))
    assert (
        _collect_totals(table.read()) == {"a": 2, "b": 2}
        and table.versions().count() == 3
    )
