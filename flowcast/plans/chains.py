"""Multi-stage pipelines that run at the current time or in the road's local time zone."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_utc_timestamp

from flowcast.functions import clock
from flowcast.functions.clock import Clock, TimeRange
from flowcast.inputs import Inputs
from flowcast.operators import forecasts
from flowcast.operators.features import (
    get_lookback_label_range,
    with_observed_feature_count,
    build_target_blocks,
)
from flowcast.operators.joins import salted_join
from flowcast.operators.training_runs import run_training
from flowcast.plans.cell_store import replay_into_store
from flowcast.settings import LOOKBACK_MINUTES
from flowcast.sources.folders import materialize, resolve_output_dir
from flowcast.sources.model_store import ModelStore
from flowcast.sources.stores import FORECAST_STORE


def train_and_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cells_dir: str | None = None,
    zone: str | None = None,
    lookback_minutes: int = LOOKBACK_MINUTES,
    min_accuracy: float = 0.0,
    now: Clock = clock.system_time,
) -> DataFrame:
    """Retrain on the lookback window ending now, publish the models, and forecast every target's next minute.

    Intended for scheduled runs. The clock is read once, in ``zone`` if the cells are keyed by local time.
    Forecasts use the current models in the output directory's registry, so a target without a new model keeps
    its previous one. They are upserted into ``forecasts``. A run with no examples logs a warning, and a rerun
    for the same time creates no duplicates.
    """
    output_root = resolve_output_dir(spark, output_dir)
    run_at = clock.get_current_local_time(spark, zone, now)
    inputs = Inputs(spark, data_dir, cells_dir, models_dir=output_root)
    label_range = get_lookback_label_range(run_at, lookback_minutes)
    examples = inputs.examples(label_range).withColumn(
        "run_time", clock.timestamp_literal(run_at)
    )
    store = ModelStore(spark, output_root, base=data_dir)
    training_results = run_training(
        examples, TimeRange(run_at, run_at), store, lookback_minutes, min_accuracy
    )
    if training_results.isEmpty():
        logging.getLogger(__name__).warning(
            "no example in the %d minutes up to %s", lookback_minutes, run_at
        )

    blocks = inputs.blocks(TimeRange(label_range.last, label_range.last))
    predictions = forecasts.answer_all(
        inputs.served_targets(), blocks, run_at, FORECAST_STORE.open(spark, output_root)
    )
    training_stats = training_results.selectExpr(
        "target_id",
        "examples",
        "bigint(size(test_minutes)) AS test_examples",
        "published",
    )
    return (
        predictions.join(training_stats, "target_id", "left")
        .fillna({"examples": 0, "test_examples": 0, "published": False})
        .withColumn("run_at", clock.timestamp_literal(run_at))
        .select(
            "target_id",
            "run_at",
            *training_stats.columns[1:],
            "model_path",
            "weights",
            "forecast_class",
            "status"
        )
    )


def scheduled_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delay_seconds: int = 20,
) -> DataFrame:
    """Simulate a scheduled ``train_and_forecast`` run just after the latest cell. Returns no rows if there are no cells."""
    cell_range = TimeRange.of(Inputs(spark, data_dir).reported_minutes(), "cell_minute")
    run_at = (cell_range.last if cell_range else clock.EPOCH) + timedelta(
        seconds=delay_seconds
    )
    return train_and_forecast(spark, data_dir, output_dir, now=lambda: run_at).filter(
        lit(cell_range is not None)
    )


def local_time_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zone: str = "-01:00",
) -> DataFrame:
    """Replay the topic into a store keyed by local time, and score requests given in local time.

    ``zone`` is an offset or a name such as ``Europe/Berlin``. The merged cells go to ``cells`` and the predictions
    to ``forecasts``; both writes are idempotent. ``forecast_minute`` is a UTC instant, and ``replayed_features``
    counts the features populated by the replay. Feature vectors use wall-clock time: when daylight saving time
    ends, both occurrences of the repeated hour share cells, and an ambiguous time resolves to the first.
    """
    output_root = resolve_output_dir(spark, output_dir)
    replayed = replay_into_store(Inputs(spark, data_dir, zone=zone), output_root)
    inputs = Inputs(spark, data_dir, cells_dir=output_root)
    requests = inputs.requests()
    scored_requests = forecasts.score_requests(
        requests, materialize(inputs.served_targets()), inputs.asked_blocks(requests)
    )
    predictions = materialize(scored_requests.filter(col("forecast_class").isNotNull()))
    FORECAST_STORE.open(spark, output_root).upsert(forecasts.to_store_rows(predictions))

    feature_counts = with_observed_feature_count(
        predictions.select(*forecasts.QUERY_KEYS).distinct(),
        build_target_blocks(replayed, inputs.targets()),
    )
    return salted_join(
        predictions, feature_counts, forecasts.QUERY_KEYS, "request_id"
    ).select(
        "request_id",
        "target_id",
        clock.add_minutes(to_utc_timestamp("minute", zone), 1).alias("forecast_minute"),
        col("real_features").alias("replayed_features"),
        "forecast_class",
        "status",
    )
