"""Jobs that evaluate models and forecasts, and maintain the model registry."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    get,
    row_number,
    struct,
    try_divide,
    when,
)

from flowcast.functions import clock
from flowcast.functions.speed import (
    is_congested_class,
    parse_class,
    road_status,
    speed_class,
)
from flowcast.inputs import Inputs
from flowcast.operators.cells import CELL_KEYS
from flowcast.operators.features import build_examples, get_lookback_label_range
from flowcast.operators.forecasts import get_latest_forecasts
from flowcast.operators.joins import fan_out_join, lookup_join
from flowcast.operators.scoring import (
    count_correct,
    is_usable_model,
    get_latest_entries,
    score,
    join_model_weights,
)
from flowcast.settings import (
    NUM_CLASSES,
    DEFAULT_SPEED,
    NUM_FEATURES,
    LOOKBACK_MINUTES,
    NUM_NEIGHBOURS,
)
from flowcast.sources.folders import materialize, resolve_output_dir, write_table
from flowcast.sources.model_store import ModelStore
from flowcast.sources.tables import FORECAST_WRITES, MONITOR_RELATIONS


def current_models(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return each target's latest registered model and whether it can be loaded.

    ``state`` is ``unpublished``, ``missing``, ``broken`` or ``ready``.
    """
    inputs = Inputs(spark, data_dir, models_dir=models_dir)
    registry = inputs.registry()
    publication_counts = registry.groupBy("target_id").agg(
        count_distinct("publish_id").alias("publications")
    )
    saved_models = inputs.saved_models().select(
        "model_path", is_usable_model().alias("usable")
    )
    state = (
        when(col("publications").isNull(), "unpublished")
        .when(col("usable").isNull(), "missing")
        .when(~col("usable"), "broken")
        .otherwise("ready")
    )
    return (
        lookup_join(
            get_latest_entries(registry),
            saved_models,
            ["model_path"],
            "target_id",
            "left",
        )
        .join(publication_counts, "target_id")
        .join(inputs.table(MONITOR_RELATIONS), "target_id", "full")
        .select(
            "target_id",
            "publications",
            "model_path",
            "published_at",
            state.alias("state"),
        )
        .fillna({"publications": 0})
    )


def evaluate_current_models(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compare each current model's accuracy since publication with a persistence (no-change) baseline."""
    inputs = Inputs(spark, data_dir, models_dir=models_dir)
    models = inputs.models()
    counts = (
        score(_get_post_publish_examples(inputs))
        .groupBy("target_id")
        .agg(
            count("*").alias("examples"),
            count_correct().alias("correct"),
            count_correct("guess").alias("unchanged"),
        )
    )
    return (
        inputs.targets()
        .join(models, "target_id")
        .join(counts, "target_id", "left")
        .select(
            "target_id",
            "model_path",
            "examples",
            "correct",
            (col("correct") / col("examples")).alias("accuracy"),
            (col("unchanged") / col("examples")).alias("baseline_accuracy"),
        )
        .fillna({"examples": 0, "correct": 0})
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute the confusion matrix over all current models; shares on the diagonal are recall and precision."""
    inputs = Inputs(spark, data_dir, models_dir=models_dir)
    class_columns = ["label", "forecast_class"]
    counts = (
        score(inputs.examples(per_target=inputs.models()))
        .groupBy(*class_columns)
        .agg(count("*").alias("examples"))
    )
    class_pairs = spark.range(NUM_CLASSES * NUM_CLASSES, numPartitions=1).selectExpr(
        f"int(id DIV {NUM_CLASSES}) AS label",
        f"int(id % {NUM_CLASSES}) AS forecast_class",
    )
    matrix = class_pairs.join(counts, class_columns, "left").fillna({"examples": 0})
    return matrix.withColumns(
        {
            "share_of_label": try_divide(
                "examples", F.sum("examples").over(Window.partitionBy("label"))
            ),
            "share_of_forecast": try_divide(
                "examples", F.sum("examples").over(Window.partitionBy("forecast_class"))
            ),
        }
    )


def forecast_calibration(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compare the current models' mean predicted probability with their precision, per forecast class.

    ``overconfidence`` is the mean probability minus the precision. Unregularized models trained on a short
    lookback tend to be overconfident, so this checks whether their probabilities are reliable enough to report.
    Only minutes after a model's publication are evaluated, since earlier ones may be in its training data.
    """
    inputs = Inputs(spark, data_dir, models_dir=models_dir)
    return (
        score(_get_post_publish_examples(inputs))
        .groupBy("forecast_class")
        .agg(
            count("*").alias("forecasts"),
            avg("probability").alias("mean_probability"),
            (count_correct() / count("*")).alias("hit_share"),
        )
        .withColumn("overconfidence", col("mean_probability") - col("hit_share"))
    )


def status_change_recall(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute the recall of each target's current model on minutes where congestion starts or ends.

    Overall accuracy overstates model quality because the status rarely changes between minutes. A persistence
    baseline is always wrong on these transitions. Minutes that follow a data gap are not treated as
    transitions, and only minutes after the model's publication are evaluated.
    """
    inputs = Inputs(spark, data_dir, models_dir=models_dir)
    previous, actual, forecast = (
        road_status(col(name)) for name in ("guess", "label", "forecast_class")
    )
    has_previous_cell = get(
        "observed", col("self_pos") + (NUM_FEATURES - NUM_NEIGHBOURS)
    ).isNotNull()
    return (
        score(
            _get_post_publish_examples(inputs).filter(
                has_previous_cell & (previous != actual)
            ),
            unrolled=False,
        )
        .groupBy("target_id", actual.alias("new_status"))
        .agg(
            count("*").alias("changes"), count_if(forecast == actual).alias("foreseen")
        )
        .withColumn("recall", col("foreseen") / col("changes"))
    )


def outage_sensitivity(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2024, 5, 15, 19, 30),
    lookback_minutes: int = LOOKBACK_MINUTES,
    models_dir: str | None = None,
) -> DataFrame:
    """Simulate an outage of each listed monitor and measure its effect on a target's forecasts over a lookback window.

    Missing readings default to free-flow speed. ``hidden_jams`` counts congested minutes that the current model
    forecasts correctly but would miss during the outage, which helps prioritize monitor repairs.
    """
    inputs = Inputs(spark, data_dir, models_dir=models_dir)
    target_models = inputs.models().join(inputs.targets().drop("self_pos"), "target_id")
    baseline = score(
        inputs.examples(
            get_lookback_label_range(run_time, lookback_minutes), target_models
        )
    )
    masked_features = [
        expr(
            f"IF(neighbours[{index % NUM_NEIGHBOURS}] = monitor_id, {DEFAULT_SPEED}D, features[{index}])"
        )
        for index in range(NUM_FEATURES)
    ]
    outage_examples = (
        baseline.withColumnRenamed("forecast_class", "intact_class")
        .withColumn("monitor_id", explode(array_distinct("neighbours")))
        .withColumn("features", array(*masked_features))
    )
    actual_jam, baseline_jam, outage_jam = (
        is_congested_class(col(name))
        for name in ("label", "intact_class", "forecast_class")
    )
    return (
        score(outage_examples)
        .groupBy("target_id", "monitor_id")
        .agg(
            count("*").alias("examples"),
            count_if(col("forecast_class") != col("intact_class")).alias(
                "changed_forecasts"
            ),
            count_if(actual_jam & baseline_jam & ~outage_jam).alias("hidden_jams"),
        )
    )


def promote_best_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = datetime(2024, 5, 16, 0, 30),
    lookback_minutes: int = LOOKBACK_MINUTES,
) -> DataFrame:
    """Evaluate all of a target's registered models on its recent examples, and promote the most accurate.

    Ties go to the most recently published model. The registry is copied to the output directory with a new entry
    for each promoted target.
    """
    inputs = Inputs(spark, data_dir)
    registry = inputs.registry()
    registered_models = registry.groupBy("target_id", "model_path").agg(
        F.max("publish_id").alias("publish_id")
    )
    candidates = materialize(
        join_model_weights(registered_models, inputs.saved_models())
    )
    label_range = get_lookback_label_range(run_time, lookback_minutes)
    examples = build_examples(
        fan_out_join(inputs.blocks(label_range), candidates, "target_id", "model_path")
    )
    results = materialize(
        score(examples.filter(label_range.covers("label_minute")))
        .groupBy("target_id", "model_path", "publish_id")
        .agg(count("*").alias("examples"), count_correct().alias("correct"))
        .groupBy("target_id", "examples")
        .agg(
            count("*").alias("candidates"),
            F.max(struct("correct", "publish_id", "model_path")).alias("best"),
        )
        .join(get_latest_entries(registry), "target_id")
        .select(
            "target_id",
            "candidates",
            "examples",
            col("best.model_path").alias("best_path"),
            (col("best.correct") / col("examples")).alias("accuracy"),
            (~col("best.model_path").eqNullSafe(col("model_path"))).alias("promoted"),
        )
    )
    registry_columns = {
        "model_path": col("best_path"),
        "published_at": clock.timestamp_literal(run_time),
    }
    store = ModelStore(spark, resolve_output_dir(spark, output_dir), base=data_dir)
    store.register(results.filter("promoted").withColumns(registry_columns))
    return results


def model_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each saved model as ``current``, ``previous``, ``superseded`` or ``orphan``.

    Superseded and orphaned model paths are written to ``removable_models``. Nothing is deleted.
    """
    inputs = Inputs(spark, data_dir)
    entries = inputs.registry().distinct()
    publication_stats = entries.groupBy("model_path").agg(
        count("*").alias("publications"),
        F.max("published_at").alias("last_published_at"),
    )
    # Spark pushes down the rank filter, keeping only each target's two latest entries before the shuffle.
    recency_window = Window.partitionBy("target_id").orderBy(desc("publish_id"))
    latest_entries = entries.withColumn(
        "place", row_number().over(recency_window)
    ).filter(col("place") <= 2)
    state = (
        when(col("place") == 1, "current")
        .when(col("place") == 2, "previous")
        .when(col("publications").isNotNull(), "superseded")
        .otherwise("orphan")
    )
    model_states = materialize(
        inputs.saved_models()
        .join(publication_stats, "model_path", "left")
        .join(
            latest_entries.groupBy("model_path").agg(F.min("place").alias("place")),
            "model_path",
            "left",
        )
        .select("model_path", "publications", "last_published_at", state.alias("state"))
        .fillna({"publications": 0})
    )
    removable = model_states.filter(col("state").isin("superseded", "orphan")).select(
        "model_path", "state"
    )
    write_table(removable, f"{resolve_output_dir(spark, output_dir)}/removable_models")
    return model_states


def stored_forecast_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate stored forecasts against the next minute's observed speed class, per target and day."""
    inputs = Inputs(spark, data_dir)
    forecast = col("forecast")
    actual = col("actual")
    stored = get_latest_forecasts(inputs.table(FORECAST_WRITES)).withColumn(
        "forecast", parse_class(col("class_text"))
    )
    join_keys = {
        "monitor_id": col("target_id"),
        "cell_minute": clock.add_minutes("minute", 1),
    }
    actuals = inputs.cells().select(
        *CELL_KEYS, speed_class(col("speed")).alias("actual")
    )
    return (
        stored.dropna(subset=["minute", "forecast"])
        .withColumns(join_keys)
        .join(actuals, CELL_KEYS, "left")
        .groupBy("target_id", clock.utc_date("minute").alias("request_date"))
        .agg(
            count("*").alias("forecasts"),
            count(actual).alias("judged"),
            count_if(forecast == actual).alias("class_hits"),
            count_if(~is_congested_class(forecast) & is_congested_class(actual)).alias(
                "missed_jams"
            ),
            count_if(is_congested_class(forecast) & ~is_congested_class(actual)).alias(
                "false_alarms"
            ),
            avg(F.abs(forecast - actual)).alias("mean_class_error"),
        )
    )


def class_drift(
    spark: SparkSession, data_dir: str, recent_from: datetime = datetime(2024, 5, 15)
) -> DataFrame:
    """Measure drift in each monitor's speed class distribution, as an indicator of stale models.

    ``drift`` is the total variation distance between the earlier and recent distributions, from 0 to 1.
    """
    is_recent = col("cell_minute") >= clock.timestamp_literal(recent_from)
    class_counts = (
        Inputs(spark, data_dir)
        .cells()
        .groupBy("monitor_id", speed_class(col("speed")))
        .agg(count_if(~is_recent).alias("earlier"), count_if(is_recent).alias("recent"))
    )
    earlier_share, recent_share = (
        try_divide(period, F.sum(period).over(Window.partitionBy("monitor_id")))
        for period in ("earlier", "recent")
    )
    return (
        class_counts.withColumn("shift", F.abs(earlier_share - recent_share))
        .groupBy("monitor_id")
        .agg(
            F.sum("earlier").alias("earlier_cells"),
            F.sum("recent").alias("recent_cells"),
            (F.sum("shift") / 2).alias("drift"),
        )
    )


def _get_post_publish_examples(inputs: Inputs) -> DataFrame:
    """Return each target's examples from after its current model was published, joined with that model."""
    return inputs.examples(per_target=inputs.models()).filter(
        col("label_minute") > col("published_at")
    )
