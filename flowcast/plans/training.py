"""Jobs that fit one speed-class model per target."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from flowcast.functions import clock
from flowcast.functions.clock import TimeRange
from flowcast.inputs import Inputs
from flowcast.operators.classifiers import fit_and_test
from flowcast.operators.features import (
    EXAMPLE_KEYS,
    NEXT_MINUTE,
    build_examples,
    get_lookback_label_range,
)
from flowcast.operators.scoring import count_correct, score
from flowcast.operators.training_runs import run_training, run_times_for_example
from flowcast.settings import LOOKBACK_MINUTES
from flowcast.sources.folders import materialize, resolve_output_dir, write_table
from flowcast.sources.model_store import ModelStore

_FIT_COLUMNS = ["train_examples", "test_examples", "weights", "correct"]


def train_target_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = datetime(2024, 5, 15, 19, 30),
    lookback_minutes: int = LOOKBACK_MINUTES,
    min_accuracy: float = 0.0,
    cells_dir: str | None = None,
    zone: str | None = None,
) -> DataFrame:
    """Train and evaluate a model per valid target on the lookback window, publishing those that meet ``min_accuracy``.

    Writes the training log, the models and an updated copy of the registry to the output directory. A target
    with too few examples is reported as unpublished and does not block the others. If ``run_time`` is None,
    the current time is used; set ``zone`` if the cells are keyed by local time.
    """
    output_path = resolve_output_dir(spark, output_dir)
    run_time = run_time or clock.get_current_local_time(spark, zone)
    inputs = Inputs(spark, data_dir, cells_dir)
    examples = inputs.examples(get_lookback_label_range(run_time, lookback_minutes))
    results = run_training(
        examples.withColumn("run_time", clock.timestamp_literal(run_time)),
        TimeRange(run_time, run_time),
        ModelStore(spark, output_path, base=data_dir),
        lookback_minutes,
        min_accuracy,
    )
    return (
        inputs.targets()
        .join(results, "target_id", "left")
        .withColumn("test_minutes", coalesce("test_minutes", array()))
        .fillna({"examples": 0, "published": False})
        .select(
            "target_id",
            "examples",
            "test_minutes",
            "weights",
            "accuracy",
            "published",
            "model_path",
        )
    )


def train_history_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_every_minutes: int = 5,
    run_time: datetime | None = None,
) -> DataFrame:
    """Train and save a model per target on its full history, holding out every fifth minute by default.

    Models are saved under ``run_time``, which defaults to the current time, and are not registered.
    """
    is_held_out = clock.is_period_start(
        "label_minute", test_every_minutes * clock.MINUTE
    )
    fit_results = fit_and_test(
        Inputs(spark, data_dir).examples().withColumn("held_out", is_held_out),
        ["target_id"],
    )
    models = fit_results.filter(col("train_examples") > 0)
    saved_at = clock.timestamp_literal(run_time or clock.get_current_local_time(spark))
    ModelStore(spark, resolve_output_dir(spark, output_dir)).save(
        models.withColumn("run_time", saved_at)
    )
    return models.select("target_id", *_FIT_COLUMNS, "baseline_correct")


def tune_lookback_default(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = datetime(2024, 5, 15, 21, 0),
    lookbacks: tuple[int, ...] = (30, 90, 180),
    default_speeds: tuple[int, ...] = (40, 60),
    test_minutes: int = 30,
) -> DataFrame:
    """Grid search the lookback and default speed per target, evaluating on the minutes after ``run_time``.

    The combination with the most correct predictions is flagged as ``chosen`` and written to
    ``chosen_settings``. Ties are broken by the shorter lookback, then the higher default speed.
    """
    keys = ["target_id", "lookback_minutes", "default_speed"]
    label_range = get_lookback_label_range(run_time, max(lookbacks))
    param_grid = [
        struct(lit(lookback), lit(speed))
        for lookback in set(lookbacks)
        for speed in set(default_speeds)
    ]
    blocks = Inputs(spark, data_dir).blocks(label_range.widened(after=test_minutes))
    grid_blocks = blocks.select(
        "*", inline(array(*param_grid)).alias("lookback_minutes", "default_speed")
    )
    age_minutes = clock.minutes_between(
        "label_minute", clock.timestamp_literal(label_range.last)
    )
    examples = (
        build_examples(grid_blocks, default="default_speed")
        .filter(age_minutes <= col("lookback_minutes") - NEXT_MINUTE.reach)
        .withColumn("held_out", age_minutes < 0)
    )
    rank_window = Window.partitionBy("target_id").orderBy(
        desc("correct"), "lookback_minutes", desc("default_speed")
    )
    fit_results = _filter_trained_and_tested(
        fit_and_test(examples, keys, group_bound=max(lookbacks) + test_minutes)
    )
    results = materialize(
        fit_results.select(
            *keys, *_FIT_COLUMNS, (row_number().over(rank_window) == 1).alias("chosen")
        )
    )
    write_table(
        results.filter("chosen").select(*keys),
        f"{resolve_output_dir(spark, output_dir)}/chosen_settings",
    )
    return results


def rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    retrain_minutes: int = 60,
    lookback_minutes: int = LOOKBACK_MINUTES,
) -> DataFrame:
    """Backtest periodic retraining over the history, evaluating each model up to the next retraining time."""
    retrain_seconds = retrain_minutes * clock.MINUTE
    active_run_time = clock.period_start(
        clock.add_minutes("label_minute", -1), retrain_seconds
    )
    run_times = array_append(
        run_times_for_example(retrain_minutes, lookback_minutes), active_run_time
    )
    examples = (
        Inputs(spark, data_dir)
        .examples()
        .withColumn("trained_at", explode(run_times))
        .withColumn("held_out", col("label_minute") > col("trained_at"))
    )
    keys = ["target_id", "trained_at"]
    fit_results = fit_and_test(
        examples, keys, group_bound=lookback_minutes + retrain_minutes, tested_only=True
    )
    return _filter_trained_and_tested(fit_results).select(
        *keys, *_FIT_COLUMNS, "baseline_correct"
    )


def retrain_weak_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = datetime(2024, 5, 16, 0, 30),
    lookback_minutes: int = LOOKBACK_MINUTES,
    min_accuracy: float = 0.4,
    zone: str | None = None,
) -> DataFrame:
    """Retrain and republish only the targets whose model is missing or below ``min_accuracy`` on recent examples.

    New models are trained on all recent examples, so ``new_accuracy`` is training accuracy, not a holdout metric.
    If ``run_time`` is None, the current time is used; set ``zone`` if the cells are keyed by local time.
    """
    inputs = Inputs(spark, data_dir)
    run_time = run_time or clock.get_current_local_time(spark, zone)
    recent_examples = inputs.examples(
        get_lookback_label_range(run_time, lookback_minutes),
        inputs.served_targets().select("target_id", "weights"),
    )
    examples = materialize(
        score(recent_examples).select(
            *EXAMPLE_KEYS, "features", "label", "guess", "forecast_class"
        )
    )
    current_metrics = examples.groupBy("target_id").agg(
        count("*").alias("examples"),
        try_divide(count_correct(), count("forecast_class")).alias("old_accuracy"),
    )
    meets_threshold = col("old_accuracy") >= min_accuracy
    retrain_examples = examples.join(
        current_metrics.filter(meets_threshold), "target_id", "left_anti"
    ).withColumn("held_out", lit(False))
    fit_results = fit_and_test(
        retrain_examples, ["target_id"], group_bound=lookback_minutes
    )
    retrained_models = materialize(
        fit_results.selectExpr(
            "target_id", "weights", "train_correct / train_examples AS new_accuracy"
        )
    )
    store = ModelStore(spark, resolve_output_dir(spark, output_dir), base=data_dir)
    store.publish(
        retrained_models.withColumn("run_time", clock.timestamp_literal(run_time))
    )

    action = (
        when(col("examples").isNull(), "no_data")
        .when(meets_threshold, "kept")
        .otherwise("retrained")
    )
    return (
        inputs.targets()
        .join(current_metrics, "target_id", "left")
        .join(retrained_models, "target_id", "left")
        .select(
            "target_id",
            "examples",
            "old_accuracy",
            action.alias("action"),
            "weights",
            "new_accuracy",
        )
        .fillna({"examples": 0})
    )


def _filter_trained_and_tested(fit_results: DataFrame) -> DataFrame:
    return fit_results.filter((col("train_examples") > 0) & (col("test_examples") > 0))
