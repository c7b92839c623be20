"""Forecast request serving and multi-step forecasting."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from flowcast.functions import clock
from flowcast.functions.binding import with_column_no_pushdown
from flowcast.functions.speed import cell_speed, class_midpoint, class_text, road_status
from flowcast.operators.cells import latest_write_aggs
from flowcast.operators.features import (
    TRAINING_LAYOUT,
    FeatureLayout,
    lookup_feature_vectors,
)
from flowcast.operators.joins import (
    fan_out_join,
    with_max_as_of,
    lookup_join,
    salted_join,
)
from flowcast.operators.relations import explode_neighbours
from flowcast.operators.scoring import score, join_model_weights
from flowcast.settings import (
    DEFAULT_SPEED,
    NUM_FEATURES,
    HISTORY_LENGTH,
    NUM_NEIGHBOURS,
)
from flowcast.sources.folders import materialize
from flowcast.sources.keyed_table import KeyedTable

QUERY_KEYS = ["target_id", "minute"]

_STEPS_PER_PLAN = 10


def with_request_minute(requests: DataFrame) -> DataFrame:
    """Parse ``request_time`` into ``asked_at`` (null if invalid) and truncate that to ``minute``."""
    parsed = with_column_no_pushdown(
        requests, "asked_at", clock.parse_timestamp("request_time")
    )
    return parsed.withColumn("minute", clock.period_start("asked_at", clock.MINUTE))


def build_query_vectors(
    requests: DataFrame,
    targets: DataFrame,
    blocks: DataFrame,
    layouts: Mapping[str, FeatureLayout],
) -> DataFrame:
    """Build feature vectors for each distinct query that matches a target, including that target's columns."""
    queries = requests.select(*QUERY_KEYS).dropna().distinct()
    return lookup_feature_vectors(
        lookup_join(queries, targets, ["target_id"], "minute"), blocks, layouts
    )


def build_all_target_vectors(
    targets: DataFrame,
    blocks: DataFrame,
    request_time: datetime,
    layout: FeatureLayout = TRAINING_LAYOUT,
) -> DataFrame:
    """Add ``minute``, the truncated ``request_time``, and the ``features`` at that minute to every target."""
    minute = clock.timestamp_literal(request_time.replace(second=0, microsecond=0))
    return lookup_feature_vectors(
        targets.withColumn("minute", minute), blocks, {"features": layout}
    )


def answer_all(
    targets: DataFrame,
    blocks: DataFrame,
    request_time: datetime,
    store: KeyedTable,
    layout: FeatureLayout = TRAINING_LAYOUT,
) -> DataFrame:
    """Forecast the minute after ``request_time`` for all targets and upsert the results into the store.

    Targets without a model are returned with the status ``no_model``.
    """
    scored = score(
        build_all_target_vectors(targets, blocks, request_time, layout), unrolled=False
    )
    forecasts = materialize(
        scored.select("target_id", "minute", "model_path", "weights", "forecast_class")
    )
    store.upsert(
        to_store_rows(
            forecasts.withColumn(
                "request_time", lit(clock.format_request_time(request_time))
            )
        )
    )
    return forecasts.withColumn(
        "status", coalesce(road_status(col("forecast_class")), lit("no_model"))
    )


def score_requests(
    requests: DataFrame,
    targets: DataFrame,
    blocks: DataFrame,
    layout: FeatureLayout = TRAINING_LAYOUT,
) -> DataFrame:
    """Add ``model_path``, ``forecast_class`` and ``status`` to requests that have a ``minute`` column.

    ``targets`` holds all usable targets, with null ``weights`` for those without a model. Queries are
    deduplicated before scoring. A request that can't be served gets the status ``bad_time``,
    ``unknown_target`` or ``no_model``.
    """
    scored = score(
        build_query_vectors(requests, targets, blocks, {"features": layout}),
        unrolled=False,
    )
    forecasts = scored.select(
        *QUERY_KEYS, "model_path", "forecast_class", lit(True).alias("known")
    )
    status = (
        when(col("minute").isNull(), "bad_time")
        .when(col("known").isNull(), "unknown_target")
        .when(col("forecast_class").isNull(), "no_model")
        .otherwise(road_status(col("forecast_class")))
    )
    return (
        salted_join(requests, forecasts, QUERY_KEYS, "request_id", "left")
        .withColumn("status", status)
        .drop("known")
    )


def to_store_rows(forecasts: DataFrame) -> DataFrame:
    """Convert successfully scored requests to forecast store rows, with the class as text like ``4.0``."""
    formatted_class = class_text(col("forecast_class")).alias("class_text")
    return (
        forecasts.select("request_time", "target_id", "minute", formatted_class)
        .dropna()
        .distinct()
    )


def get_latest_forecasts(forecast_writes: DataFrame) -> DataFrame:
    """Return the latest write per key of the forecast log, valid or not, with its request ``minute``."""
    latest_class = max_by("class_text", "write_id").alias("class_text")
    return with_request_minute(
        forecast_writes.groupBy("request_time", "target_id").agg(latest_class)
    ).drop("asked_at")


def forecast_next_minute(vectors: DataFrame, unrolled: bool = True) -> DataFrame:
    """Score vectors using their ``weights`` column, and add ``forecast_minute`` and ``status``."""
    return score(vectors, unrolled).withColumns(
        {
            "forecast_minute": clock.add_minutes("minute", 1),
            "status": road_status(col("forecast_class")),
        }
    )


def with_model_as_of(
    df: DataFrame, time_col: str, registry: DataFrame, saved_models: DataFrame
) -> DataFrame:
    """Add each target's latest registered ``model_path`` as of ``time_col``, and its ``weights`` if usable."""
    entries = registry.select(
        "target_id",
        col("published_at").alias(time_col),
        struct("publish_id", "model_path").alias("entry"),
    )
    with_model_path = with_max_as_of(
        df, entries, "target_id", time_col, "entry"
    ).select(*df.columns, "entry.model_path")
    # Include target_id in the join key to avoid skew from null or shared model paths.
    model_weights = join_model_weights(
        registry.select("target_id", "model_path").distinct(), saved_models
    )
    return with_model_path.join(model_weights, ["target_id", "model_path"], "left")


def get_model_validity_intervals(
    registry: DataFrame, saved_models: DataFrame
) -> DataFrame:
    """Return the validity interval of each usable model that was ever a target's latest entry.

    An interval runs from ``published_at`` to ``replaced_at``, which is null for the current model.
    """
    later_entries_window = (
        Window.partitionBy("target_id")
        .orderBy(desc("publish_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = (
        registry.distinct()
        .withColumn("replaced_at", F.min("published_at").over(later_entries_window))
        .drop("publish_id")
    )
    return join_model_weights(
        intervals.filter("replaced_at IS NULL OR replaced_at > published_at"),
        saved_models,
    )


def build_vectors_as_of(
    queries: DataFrame, targets: DataFrame, writes: DataFrame
) -> DataFrame:
    """Build point-in-time ``features`` and ``real_features`` per ``target_id`` and ``asked_at``.

    A cell is queried only in the three minutes starting at its own, and only at whole seconds. Its writes can
    therefore be deduplicated to the latest one per second, however often it was rewritten. Each monitor
    is resolved once per queried second, and only then joined to the targets that list it.
    """
    versions = (
        writes.withColumn(
            "visible_from",
            greatest(clock.period_ceiling("written_at", 1), "cell_minute"),
        )
        .filter(col("visible_from") < clock.add_minutes("cell_minute", HISTORY_LENGTH))
        .groupBy("monitor_id", "cell_minute", "visible_from")
        .agg(*latest_write_aggs())
    )
    lookup_keys = ["monitor_id", "asked_at"]
    query_neighbours = explode_neighbours(
        lookup_join(
            queries,
            targets.select("target_id", "neighbours"),
            ["target_id"],
            "asked_at",
        )
    )
    visible_write_id = "IF(visible_from <= asked_at, write_id, NULL)"
    lag_aggs = ", ".join(
        f"max_by(speed, {visible_write_id}) FILTER (WHERE lag = {lag})"
        for lag in range(HISTORY_LENGTH)
    )
    monitor_speeds = (
        query_neighbours.select(*lookup_keys)
        .distinct()
        .withColumn("lag", expr(f"explode(sequence(0, {HISTORY_LENGTH - 1}))"))
        .withColumn(
            "cell_minute",
            clock.add_minutes(
                clock.period_start("asked_at", clock.MINUTE), -col("lag")
            ),
        )
        .join(versions.withColumn("speed", cell_speed()), ["monitor_id", "cell_minute"])
        .groupBy(*lookup_keys)
        .agg(expr(f"array({lag_aggs}) AS speeds"))
    )
    lags = range(HISTORY_LENGTH)[::-1]
    positions = range(NUM_NEIGHBOURS)
    feature_aggs = ", ".join(
        f"max(speeds[{lag}]) FILTER (WHERE pos = {pos})"
        for lag in lags
        for pos in positions
    )
    observed = (
        salted_join(query_neighbours, monitor_speeds, lookup_keys, "target_id", "left")
        .groupBy("target_id", "asked_at")
        .agg(expr(f"array({feature_aggs}) AS observed"))
    )
    return observed.selectExpr(
        "target_id",
        "asked_at",
        f"transform(observed, speed -> coalesce(speed, double({DEFAULT_SPEED}))) AS features",
        "size(array_compact(observed)) AS real_features",
    )


def forecast_recursively(
    initial_vectors: DataFrame, targets: DataFrame, horizon_minutes: int
) -> DataFrame:
    """Forecast each target's ``classes`` for ``horizon_minutes`` steps from its ``features`` and ``weights``.

    After each step, the midpoint of a target's forecast class is fed to every target that lists it;
    a monitor that is not forecast keeps its last speed. A target lists itself once, and that row
    carries its state forward, so each step references the previous one only once and the plan grows linearly.
    """
    dependents = explode_neighbours(
        targets.select(col("target_id").alias("listener"), "neighbours")
    )
    dependents = dependents.withColumnRenamed("monitor_id", "target_id")
    latest_speeds = [
        f"coalesce(max(speed) FILTER (WHERE pos = {pos}), first(own, true).features[{NUM_FEATURES - NUM_NEIGHBOURS + pos}])"
        for pos in range(NUM_NEIGHBOURS)
    ]
    speed = class_midpoint(col("forecast_class")).alias("speed")
    own_state = expr(
        "IF(listener = target_id, struct(weights, features, classes), NULL) AS own"
    )
    shifted_features = f"slice(own.features, {NUM_NEIGHBOURS + 1}, {NUM_FEATURES - NUM_NEIGHBOURS}) || newest AS features"
    state = initial_vectors.select(
        "target_id", "weights", "features", array().cast("array<int>").alias("classes")
    )
    for step in range(1, horizon_minutes + 1):
        state = score(state, unrolled=False).withColumn(
            "classes", expr("array_append(classes, forecast_class)")
        )
        if step == horizon_minutes:
            break
        state = (
            fan_out_join(state, dependents, "target_id", "listener")
            .select("listener", "pos", speed, own_state)
            .groupBy("listener")
            .agg(
                expr("first(own, true) AS own"),
                expr(f"array({', '.join(latest_speeds)}) AS newest"),
            )
            .selectExpr(
                "listener AS target_id", "own.weights", shifted_features, "own.classes"
            )
        )
        if step % _STEPS_PER_PLAN == 0:
            state = materialize(state)
    return state.select("target_id", "classes")
