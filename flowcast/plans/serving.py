"""Jobs that generate forecasts with the registered models."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, posexplode, when

from flowcast.functions import clock
from flowcast.functions.clock import TimeRange
from flowcast.functions.speed import is_congested_class, road_status
from flowcast.inputs import Inputs
from flowcast.operators import forecasts
from flowcast.operators.features import (
    ANY_LAYOUT,
    LEGACY_SERVING_LAYOUT,
    NEXT_MINUTE,
    TRAINING_LAYOUT,
    FeatureLayout,
    feature_columns,
    lookup_feature_vectors,
    build_feature_vectors,
)
from flowcast.operators.forecasts import QUERY_KEYS
from flowcast.operators.joins import lookup_join, salted_join
from flowcast.operators.scoring import score
from flowcast.session import side_by_side
from flowcast.sources.folders import materialize, resolve_output_dir, write_table
from flowcast.sources.stores import FORECAST_STORE
from flowcast.sources.tables import FORECAST_WRITES


def forecast_congestion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests_dir: str | None = None,
    cells_dir: str | None = None,
    models_dir: str | None = None,
    as_trained: bool = False,
) -> DataFrame:
    """Score forecast requests with each target's registered model, and upsert into the ``forecasts`` table.

    Feature vectors use the legacy serving layout (newest minute first, looked up within the request date) for
    consistency with existing forecasts. Set ``as_trained`` to use the training layout instead;
    ``serving_skew_report`` quantifies the difference. Requests that can't be scored are returned with a
    status giving the reason, and are not stored.
    """
    inputs = Inputs(spark, data_dir, cells_dir, models_dir)
    request_inputs = Inputs(spark, requests_dir or data_dir)
    layout, timing = (
        (TRAINING_LAYOUT, NEXT_MINUTE)
        if as_trained
        else (LEGACY_SERVING_LAYOUT, ANY_LAYOUT)
    )
    targets, blocks = side_by_side(
        spark,
        lambda: materialize(inputs.served_targets()),
        lambda: inputs.asked_blocks(request_inputs.questions(), timing),
    )
    predictions = materialize(
        forecasts.score_requests(request_inputs.requests(), targets, blocks, layout)
    )
    FORECAST_STORE.open(spark, resolve_output_dir(spark, output_dir)).upsert(
        forecasts.to_store_rows(predictions)
    )
    return predictions.select(
        "request_id", "request_time", "target_id", "forecast_class", "status"
    )


def forecast_all_targets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    request_time: datetime | None = datetime(2024, 5, 15, 19, 30),
    cells_dir: str | None = None,
    models_dir: str | None = None,
    as_trained: bool = True,
    zone: str | None = None,
) -> DataFrame:
    """Forecast the minute after ``request_time`` for every usable target, and upsert into the ``forecasts`` table.

    Like ``forecast_congestion``, but needs no requests table and defaults to the training feature layout.
    If ``request_time`` is None, the current time is used; set ``zone`` if the cells are keyed by local time.
    Only the minutes needed for the feature vectors are read.
    """
    inputs = Inputs(spark, data_dir, cells_dir, models_dir)
    request_time_utc = clock.as_utc(
        request_time or clock.get_current_local_time(spark, zone)
    )
    layout = TRAINING_LAYOUT if as_trained else LEGACY_SERVING_LAYOUT
    blocks = inputs.blocks(
        layout.needs(TimeRange(request_time_utc, request_time_utc)), ANY_LAYOUT
    )
    store = FORECAST_STORE.open(spark, resolve_output_dir(spark, output_dir))
    predictions = forecasts.answer_all(
        inputs.served_targets(), blocks, request_time_utc, store, layout
    )
    return predictions.select("target_id", "model_path", "forecast_class", "status")


def merge_forecast_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the logged forecasts into the ``forecasts`` table, then upsert new predictions for the requests.

    Returns the full table with the merge action for each key. The job is idempotent.
    """
    inputs = Inputs(spark, data_dir)
    store = FORECAST_STORE.open(spark, resolve_output_dir(spark, output_dir))
    logged_forecasts = forecasts.get_latest_forecasts(inputs.table(FORECAST_WRITES))
    blocks = inputs.asked_blocks(inputs.questions())
    predictions = forecasts.score_requests(
        inputs.requests(), materialize(inputs.served_targets()), blocks
    )
    updates = materialize(forecasts.to_store_rows(predictions))
    store.insert(logged_forecasts)
    store.upsert(updates)

    logged_keys = logged_forecasts.select(*store.keys, lit("replaced").alias("action"))
    actions = (
        updates.select(*store.keys)
        .join(logged_keys, store.keys, "left")
        .fillna({"action": "inserted"})
    )
    return (
        store.read()
        .drop("minute")
        .join(actions, store.keys, "left")
        .fillna({"action": "kept"})
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's fifteen features in both the ``training`` and the legacy ``serving`` layout."""
    inputs = Inputs(spark, data_dir)
    layouts = {"training": TRAINING_LAYOUT, "serving": LEGACY_SERVING_LAYOUT}
    requests = inputs.requests()
    blocks = inputs.asked_blocks(inputs.questions(), ANY_LAYOUT)
    vectors = forecasts.build_query_vectors(requests, inputs.targets(), blocks, layouts)
    return (
        salted_join(requests, vectors, QUERY_KEYS, "request_id")
        .select("request_id", "target_id", _explode_layouts(layouts))
        .select("request_id", "layout", "target_id", *feature_columns())
    )


def serving_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per target, the forecasts changed by each source of training-serving skew.

    The legacy serving layout has two: reversed minute order and lookups restricted to the request date.
    """
    inputs = Inputs(spark, data_dir)
    layouts = {
        "trained": TRAINING_LAYOUT,
        "reversed": FeatureLayout(newest_first=True),
        "same_day": FeatureLayout(same_day=True),
    }
    queries = inputs.requests().dropna(subset=QUERY_KEYS).groupBy(*QUERY_KEYS).count()
    with_models = lookup_join(
        queries,
        materialize(inputs.targets().join(inputs.models(), "target_id")),
        ["target_id"],
        "minute",
    )
    vectors = lookup_feature_vectors(
        with_models, inputs.asked_blocks(inputs.questions(), ANY_LAYOUT), layouts
    )
    scored = (
        score(
            vectors.select(*queries.columns, "weights", _explode_layouts(layouts)),
            unrolled=False,
        )
        .groupBy(*queries.columns)
        .agg(
            *[
                F.max(when(col("layout") == name, col("forecast_class"))).alias(name)
                for name in layouts
            ]
        )
    )
    trained_class, reversed_class, same_day_class = map(col, layouts)
    change_flags = {
        "order_changes": trained_class != reversed_class,
        "status_changes": is_congested_class(trained_class)
        != is_congested_class(reversed_class),
        "day_changes": trained_class != same_day_class,
    }
    counts = [
        F.sum(col("count") * changed.cast("int")).alias(name)
        for name, changed in change_flags.items()
    ]
    return scored.groupBy("target_id").agg(F.sum("count").alias("requests"), *counts)


def forecast_every_minute(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the full history with the current models and write ``minute_forecasts``, partitioned by date."""
    inputs = Inputs(spark, data_dir)
    scored = forecasts.forecast_next_minute(
        build_feature_vectors(inputs.blocks().join(inputs.models(), "target_id"))
    )
    forecast_date = clock.utc_date("forecast_minute").alias("forecast_date")
    predictions = scored.select(
        "target_id",
        "forecast_minute",
        "forecast_class",
        "probability",
        "status",
        forecast_date,
    )
    path = f"{resolve_output_dir(spark, output_dir)}/minute_forecasts"
    return write_table(predictions, path, ["forecast_date"]).drop("forecast_date")


def point_in_time_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each request using only the cell writes and model available as of its request time."""
    inputs = Inputs(spark, data_dir)
    join_keys = ["target_id", "asked_at"]
    requests = inputs.requests()
    queries = materialize(requests.select(*join_keys).dropna().distinct())
    vectors = materialize(
        forecasts.build_vectors_as_of(
            queries, inputs.targets(), inputs.asked_writes(inputs.questions())
        )
    )
    with_models = forecasts.with_model_as_of(
        vectors, "asked_at", inputs.registry(), inputs.saved_models()
    )
    predictions = salted_join(
        requests, score(with_models, unrolled=False), join_keys, "request_id"
    )
    return predictions.select(
        "request_id", "target_id", "model_path", "real_features", "forecast_class"
    )


def recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 5, 15, 19, 0),
    minutes: int = 10,
) -> DataFrame:
    """Forecast the whole network several minutes ahead, feeding each minute's forecasts back in as speeds."""
    inputs = Inputs(spark, data_dir)
    start = start.replace(second=0, microsecond=0)
    target_models = materialize(inputs.targets().join(inputs.models(), "target_id"))
    initial_vectors = forecasts.build_all_target_vectors(
        target_models, inputs.blocks(TimeRange(start, start)), start
    )
    steps = forecasts.forecast_recursively(
        initial_vectors, target_models, minutes
    ).select("target_id", posexplode("classes"))
    return steps.select(
        "target_id",
        (col("pos") + 1).alias("minutes_ahead"),
        col("col").alias("forecast_class"),
        road_status(col("col")).alias("status"),
    )


def _explode_layouts(layouts: Iterable[str]) -> Column:
    return inline(
        array(
            *[
                expr(f"struct('{name}' AS layout, {name} AS features)")
                for name in layouts
            ]
        )
    )
