"""Streaming forecast jobs."""

from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, when

from flowcast.functions import clock
from flowcast.functions.clock import TimeRange
from flowcast.functions.speed import speed_class
from flowcast.inputs import Inputs
from flowcast.operators import forecasts
from flowcast.operators.features import get_lookback_label_range, build_feature_vectors
from flowcast.operators.relations import join_to_targets
from flowcast.operators.scoring import get_registered_models
from flowcast.operators.training_runs import run_training, run_times_for_example
from flowcast.settings import HISTORY_LENGTH, LOOKBACK_MINUTES
from flowcast.sources.folders import (
    cached,
    materialize,
    resolve_output_dir,
    scratch_tables,
)
from flowcast.sources.keyed_table import KeyedTable, TableSpec, split_span_by_hour
from flowcast.sources.model_store import ModelStore
from flowcast.sources.progress import ProgressTracker
from flowcast.sources.stores import FORECAST_STORE
from flowcast.sources.tables import FORECAST_REQUESTS
from flowcast.streaming.feed import REPLAY, MicroBatch, StreamSource
from flowcast.streaming.ingest import ingest_minute_cells, ingested

LIVE_FORECASTS = TableSpec(
    "live_forecasts",
    keys="target_id string, forecast_minute timestamp",
    values="model_path string, forecast_class int, status string",
    time="forecast_minute",
)
ANSWERS = TableSpec(
    "answers",
    keys="request_id bigint",
    values="minute timestamp, target_id string, model_path string, forecast_class int, status string",
    time="minute",
)


def stream_live_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = REPLAY,
    models_dir: str | None = None,
) -> DataFrame:
    """Forecast each target's next minute directly from the message stream and upsert into ``live_forecasts``.

    Models are loaded once at startup. A forecast is produced as soon as a minute's first messages arrive and
    is recomputed whenever one of its input cells changes.
    """
    output_path = resolve_output_dir(spark, output_dir)
    inputs = Inputs(spark, data_dir, output_path, models_dir)
    forecasts_table = LIVE_FORECASTS.open(spark, output_path)
    models = materialize(inputs.models())

    def process_batch(messages: DataFrame, batch: MicroBatch) -> None:
        with ingested(messages, batch, output_path) as changes:
            if changes is not None:
                _recompute_forecasts(
                    forecasts_table,
                    inputs,
                    changes.span,
                    _get_affected_models(inputs, changes.cells, models),
                )

    feed.for_each_batch(feed.messages(spark, data_dir), output_path, process_batch)
    return forecasts_table.read().drop("model_path")


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = REPLAY,
    retrain_minutes: int = 60,
    lookback_minutes: int = LOOKBACK_MINUTES,
    min_accuracy: float = 0.0,
) -> DataFrame:
    """Produce live forecasts with periodic retraining, switching each target to its new model without a restart.

    When the stream passes a scheduled retraining time, even one within a gap in the data, models are trained on
    the cells so far and published to the registry in the output directory, which is then reloaded. Each minute
    is scored with the registry entry valid at that minute, which prevents leakage of future data.
    ``model_path`` identifies the model that produced each forecast.
    """
    output_path = resolve_output_dir(spark, output_dir)
    inputs = Inputs(spark, data_dir, cells_dir=output_path)
    forecasts_table = LIVE_FORECASTS.open(spark, output_path)
    model_store = ModelStore(spark, output_path, base=data_dir)
    retrain_progress = ProgressTracker(spark, f"{output_path}/retrained")
    get_validity_intervals = cache(
        lambda: materialize(
            forecasts.get_model_validity_intervals(
                model_store.registry(), model_store.models()
            )
        )
    )
    is_model_active = expr(
        "published_at <= minute AND (replaced_at IS NULL OR minute < replaced_at)"
    )

    def retrain_if_due(changed_range: TimeRange, batch: MicroBatch) -> TimeRange | None:
        # A message in a given minute implies that the previous minute is complete.
        completed_range = changed_range.widened(before=1, after=-1)
        watermark = retrain_progress.before(batch.number)
        retrain_range = (
            completed_range
            if watermark is None
            else TimeRange(watermark, completed_range.last).widened(before=-1)
        ).period_starts(retrain_minutes)
        if retrain_range is not None:
            run_time = explode(run_times_for_example(retrain_minutes, lookback_minutes))
            examples = inputs.examples(
                retrain_range.widened(before=lookback_minutes)
            ).withColumn("run_time", run_time)
            run_training(
                examples.filter(retrain_range.covers("run_time")),
                retrain_range,
                model_store,
                lookback_minutes,
                min_accuracy,
            )
            get_validity_intervals.cache_clear()
        if retrain_range is not None or watermark is None:
            retrain_progress.record(batch.number, completed_range.last)
        return retrain_range

    def process_batch(messages: DataFrame, batch: MicroBatch) -> None:
        with ingested(messages, batch, output_path) as changes:
            if changes is None:
                return
            retrain_range = retrain_if_due(changes.span, batch)
            recompute_range = (
                TimeRange(
                    min(retrain_range.first, changes.span.first), changes.span.last
                )
                if retrain_range
                else changes.span
            )
            active_models = get_validity_intervals().filter(
                col("replaced_at").isNull()
                | (col("replaced_at") > clock.timestamp_literal(recompute_range.first))
            )
            _recompute_forecasts(
                forecasts_table,
                inputs,
                recompute_range,
                (
                    active_models
                    if retrain_range
                    else _get_affected_models(inputs, changes.cells, active_models)
                ),
                is_model_active,
            )

    feed.for_each_batch(feed.messages(spark, data_dir), output_path, process_batch)
    return forecasts_table.read()


def stream_request_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = REPLAY,
    cells_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score a stream of requests using the training feature layout, writing each result once to ``answers``.

    Models are loaded once at startup. Each batch reads only the hours and monitors its requests need.
    """
    output_path = resolve_output_dir(spark, output_dir)
    inputs = Inputs(spark, data_dir, cells_dir, models_dir)
    answers_table = ANSWERS.open(spark, output_path)
    targets = materialize(inputs.served_targets())

    def process_batch(raw_requests: DataFrame, _: MicroBatch) -> None:
        with cached(
            forecasts.with_request_minute(raw_requests.distinct())
        ) as requests, scratch_tables(spark) as materialize_temp:
            answers_table.insert(
                forecasts.score_requests(
                    requests,
                    targets,
                    inputs.asked_blocks(requests, keep=materialize_temp),
                )
            )

    feed.for_each_batch(
        feed.table(spark, data_dir, FORECAST_REQUESTS), output_path, process_batch
    )
    return answers_table.versions().drop("minute")


def messages_to_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = datetime(2024, 5, 16, 1, 30),
    lookback_minutes: int = LOOKBACK_MINUTES,
    min_accuracy: float = 0.0,
    zone: str | None = None,
) -> DataFrame:
    """Run the full pipeline: ingest the topic, train and publish models, and forecast the minute after ``run_time``.

    Each stage reads the previous stage's results from the output directory and skips completed work, so the
    job is safe to rerun after any failure. ``actual_class`` is the observed speed class, if available.
    If ``zone`` is set, cells are keyed by its local time. If ``run_time`` is None, the current time is used.
    """
    output_path = resolve_output_dir(spark, output_dir)
    inputs = Inputs(spark, data_dir, cells_dir=output_path)
    model_store = ModelStore(spark, output_path)
    label_range = get_lookback_label_range(
        run_time or clock.get_current_local_time(spark, zone), lookback_minutes
    )
    run_range = TimeRange(label_range.last, label_range.last)

    ingest_minute_cells(spark, data_dir, output_path, StreamSource(zone=zone))

    examples = inputs.examples(label_range).withColumn(
        "run_time", clock.timestamp_literal(label_range.last)
    )
    run_training(examples, run_range, model_store, lookback_minutes, min_accuracy)

    targets = inputs.targets().join(
        get_registered_models(model_store.registry(), model_store.models()),
        "target_id",
        "left",
    )
    predictions = forecasts.answer_all(
        targets,
        inputs.blocks(run_range),
        label_range.last,
        FORECAST_STORE.open(spark, output_path),
    )

    is_label = label_range.covers("cell_minute")
    observed = (
        inputs.cells(label_range.widened(after=1))
        .groupBy(col("monitor_id").alias("target_id"))
        .agg(
            count_if(is_label).alias("examples"),
            F.max(when(~is_label, speed_class(col("speed")))).alias("actual_class"),
        )
    )
    return (
        predictions.join(observed, "target_id", "left")
        .fillna({"examples": 0})
        .select(
            "target_id",
            "examples",
            "weights",
            "forecast_class",
            "status",
            "actual_class",
        )
    )


def _get_affected_models(
    inputs: Inputs, changed_cells: DataFrame, models: DataFrame
) -> DataFrame:
    """Return the models whose targets depend on a monitor with a changed cell."""
    affected_targets = join_to_targets(
        changed_cells.select("monitor_id").distinct(), inputs.targets()
    )
    return models.join(affected_targets, "target_id", "left_semi")


def _recompute_forecasts(
    table: KeyedTable,
    inputs: Inputs,
    changed_range: TimeRange,
    models: DataFrame,
    model_filter: Column | str = "true",
) -> None:
    """Recompute and upsert these models' forecasts for every feature vector that overlaps ``changed_range``."""
    affected_range = changed_range.widened(after=HISTORY_LENGTH - 1)
    vectors = build_feature_vectors(
        inputs.blocks(affected_range).join(models, "target_id")
    ).filter(affected_range.covers("minute"))
    is_backlog = affected_range.last - affected_range.first > timedelta(hours=1)
    updated_forecasts = forecasts.forecast_next_minute(
        vectors.filter(model_filter), unrolled=is_backlog
    )
    table.upsert(
        updated_forecasts,
        split_span_by_hour(affected_range.widened(before=-1, after=1)),
    )
