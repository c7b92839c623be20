"""Training runs: split, fit, evaluate, log, and publish the models that meet the accuracy threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    try_divide,
    when,
)

from flowcast.functions import clock
from flowcast.functions.clock import TimeRange
from flowcast.operators.classifiers import fit_and_test
from flowcast.operators.features import NEXT_MINUTE, is_held_out
from flowcast.sources.folders import cached
from flowcast.sources.keyed_table import TableSpec, split_span_by_hour
from flowcast.sources.model_store import ModelStore, model_path

_RUN_KEYS = ["target_id", "run_time"]

LOGGED_EXAMPLES = TableSpec(
    "training_examples",
    keys="target_id string, run_time timestamp, label_minute timestamp",
    values="label int, features array<double>, held_out boolean",
    time="run_time",
)
LOGGED_RESULTS = TableSpec(
    "training_results",
    keys="target_id string, run_time timestamp",
    values="lookback_minutes int, examples bigint, test_minutes array<timestamp>, weights array<double>, "
    "converged boolean, accuracy double",
    time="run_time",
)


def run_times_for_example(retrain_minutes: int, lookback_minutes: int) -> Column:
    """Return the scheduled run times whose lookback window contains the example."""
    max_age_minutes = lookback_minutes - NEXT_MINUTE.reach
    first_run = clock.period_ceiling("label_minute", retrain_minutes * clock.MINUTE)
    candidates = array(
        *[
            clock.add_minutes(first_run, offset)
            for offset in range(0, max_age_minutes + 1, retrain_minutes)
        ]
    )
    return F.filter(
        candidates,
        lambda run_time: run_time <= clock.add_minutes("label_minute", max_age_minutes),
    )


def run_training(
    examples: DataFrame,
    run_times: TimeRange,
    store: ModelStore,
    lookback_minutes: int,
    min_accuracy: float,
) -> DataFrame:
    """Train a model per ``target_id`` and ``run_time``, logging examples and results in the model store's directory.

    Returns the logged results with ``published`` and ``model_path``. A model without both training and
    test examples has no accuracy and is never published. Logged results are never overwritten, so a rerun
    only completes an interrupted run. Rerunning with a different lookback raises ``ValueError``.
    """
    results_table = LOGGED_RESULTS.open(store.spark, store.folder)
    hours = split_span_by_hour(run_times)
    if (
        results_table.exists()
        and not results_table.versions(run_times)
        .filter(col("lookback_minutes") != lookback_minutes)
        .isEmpty()
    ):
        raise ValueError(
            f"{store.folder} already holds a run at this time with another lookback"
        )
    split_examples = examples.select(
        *_RUN_KEYS,
        "label_minute",
        "label",
        "features",
        "guess",
        is_held_out().alias("held_out"),
    )
    with cached(
        split_examples.join(results_table.versions(run_times), _RUN_KEYS, "left_anti")
    ) as pending:
        LOGGED_EXAMPLES.open(store.spark, store.folder).upsert(pending, hours)
        test_minutes = sort_array(
            collect_list(when(col("held_out"), col("label_minute")))
        )
        run_stats = pending.groupBy(*_RUN_KEYS).agg(
            count("*").alias("examples"), test_minutes.alias("test_minutes")
        )
        accuracy = when(
            col("weights").isNotNull(), try_divide("correct", "test_examples")
        )
        models = fit_and_test(
            pending, _RUN_KEYS, group_bound=lookback_minutes
        ).withColumn("accuracy", accuracy)
        results_table.insert(
            models.join(run_stats, _RUN_KEYS).withColumn(
                "lookback_minutes", lit(lookback_minutes)
            ),
            hours,
        )

    meets_threshold = coalesce(col("accuracy") >= min_accuracy, lit(False))
    results = results_table.versions(run_times).withColumn("published", meets_threshold)
    store.publish(results.filter("published"))
    return results.withColumn(
        "model_path", when(col("published"), model_path("run_time"))
    )
