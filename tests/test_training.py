"""Test the training jobs by recomputing their metrics and comparing their models with naive baselines."""

import math
from datetime import timedelta
from itertools import product

import pytest

from flowcast.inputs import Inputs
from flowcast.operators.training_runs import LOGGED_EXAMPLES
from flowcast.plans import training
from flowcast.plans.serving import forecast_all_targets
from flowcast.sources.tables import MODEL_REGISTRY, SAVED_MODELS
from tests.brute_force import (
    between,
    majority_label_count,
    correct,
    examples_by_target,
    group_rows,
    label_counts,
    loss,
    unchanged,
)
from tests.comparison import (
    assert_same_rows,
    list_data_files,
    records,
    to_sorted_tuples,
)
from tests.made_up import MINUTE, at

pytestmark = pytest.mark.side_by_side


def _assert_fits_match(fits, keys, expected):
    """Assert that the fits match the expected train/test splits and beat the majority-class baseline overall."""
    expected = {key: splits for key, splits in expected.items() if all(splits)}
    assert sorted(tuple(fit[key] for key in keys) for fit in fits) == sorted(expected)
    gain_over_baseline = 0
    for fit in fits:
        train_set, test_set = expected[tuple(fit[key] for key in keys)]
        assert (fit["train_examples"], fit["test_examples"]) == (
            len(train_set),
            len(test_set),
        )
        assert fit["correct"] == correct(fit["weights"], test_set)
        assert fit.get("baseline_correct", unchanged(test_set)) == unchanged(test_set)
        gain_over_baseline += correct(fit["weights"], train_set) - majority_label_count(
            train_set
        )
    assert gain_over_baseline > 0


def test_training_publishes_only_evaluated_models(spark, data_dir, output_dir):
    results = records(training.train_target_models(spark, data_dir, output_dir))
    lookback_examples = examples_by_target(data_dir, at("15 18:03"), at("15 19:30"))
    current_models = group_rows(
        records(Inputs(spark, data_dir, models_dir=output_dir).models()), "target_id"
    )
    assert sorted(row["target_id"] for row in results) == sorted(lookback_examples)
    gain_over_baseline = 0
    for row in results:
        examples = lookback_examples[row["target_id"]]
        test_set = [
            example
            for example in examples
            if example["label_minute"] in row["test_minutes"]
        ]
        train_set = [example for example in examples if example not in test_set]
        assert row["examples"] == len(examples)
        assert row["test_minutes"] == sorted(
            example["label_minute"] for example in test_set
        )
        assert row["published"] == bool(train_set and test_set)
        if row["published"]:
            assert row["accuracy"] == pytest.approx(
                correct(row["weights"], test_set) / len(test_set)
            )
            assert row["model_path"] == f"models/{row['target_id']}_20240515193000"
            assert current_models[row["target_id"]][0]["weights"] == row["weights"]
            gain_over_baseline += correct(
                row["weights"], train_set
            ) - majority_label_count(train_set)
        else:
            assert row["accuracy"] is None and row["model_path"] is None
    assert gain_over_baseline > 0
    assert LOGGED_EXAMPLES.open(spark, output_dir).read().count() == sum(
        map(len, lookback_examples.values())
    )


def test_training_enforces_min_accuracy_and_is_idempotent(
    spark, sample_dir, output_dir
):
    results = training.train_target_models(
        spark, sample_dir, output_dir, min_accuracy=0.4
    )
    assert set(
        to_sorted_tuples(
            results.dropna(subset="accuracy").selectExpr("accuracy >= 0.4", "published")
        )
    ) == {(0, 0), (1, 1)}
    files_before = list_data_files(output_dir)
    assert_same_rows(
        training.train_target_models(spark, sample_dir, output_dir, min_accuracy=0.4),
        results,
    )
    assert list_data_files(output_dir) == files_before
    forecasts = forecast_all_targets(spark, sample_dir, models_dir=output_dir).filter(
        "model_path LIKE '%20240515193000'"
    )
    assert_same_rows(
        forecasts.select("model_path"), results.filter("published").select("model_path")
    )


def test_history_models_are_saved_and_beat_class_prior_baseline(
    spark, data_dir, output_dir
):
    fits = records(
        training.train_history_models(
            spark, data_dir, output_dir, run_time=at("16 01:00")
        )
    )
    expected = {}
    for target, examples in examples_by_target(data_dir).items():
        expected[(target,)] = [
            [e for e in examples if (e["label_minute"].minute % 5 == 0) == is_test]
            for is_test in (0, 1)
        ]
    _assert_fits_match(fits, ["target_id"], expected)
    train_sets = [expected[(fit["target_id"],)][0] for fit in fits]
    baseline_loss = sum(
        -n * math.log(n / len(examples))
        for examples in train_sets
        for n in label_counts(examples).values()
    )
    assert (
        sum(loss(fit["weights"], examples) for fit, examples in zip(fits, train_sets))
        <= 0.9 * baseline_loss
    )
    assert sum(fit["correct"] - 0.75 * fit["baseline_correct"] for fit in fits) >= 0
    saved = to_sorted_tuples(
        SAVED_MODELS.read(spark, output_dir).select("model_path", "weights")
    )
    assert saved == sorted(
        (f"models/{fit['target_id']}_20240516010000", fit["weights"]) for fit in fits
    )


def test_tuning_searches_full_grid_and_saves_best_params(spark, data_dir, output_dir):
    keys = ["target_id", "lookback_minutes", "default_speed"]
    now = at("15 21:00")
    fits = records(training.tune_lookback_default(spark, data_dir, output_dir))
    expected = {}
    for (target, examples), default in product(
        examples_by_target(data_dir).items(), (40, 60)
    ):
        imputed = [
            e | {"features": [default if x is None else x for x in e["observed"]]}
            for e in examples
        ]
        test_set = between(imputed, now + MINUTE, now + 30 * MINUTE)
        for lookback in (30, 90, 180):
            expected[target, lookback, default] = (
                between(imputed, now - (lookback - 3) * MINUTE, now),
                test_set,
            )
    _assert_fits_match(fits, keys, expected)
    ranked = sorted(
        fits,
        key=lambda fit: (
            -fit["correct"],
            fit["lookback_minutes"],
            -fit["default_speed"],
        ),
    )
    for candidates in group_rows(ranked, "target_id").values():
        assert [fit["chosen"] for fit in candidates] == [True] + [False] * (
            len(candidates) - 1
        )
    best_params = sorted(
        tuple(fit[key] for key in keys) for fit in fits if fit["chosen"]
    )
    assert (
        to_sorted_tuples(spark.read.parquet(f"{output_dir}/chosen_settings"))
        == best_params
    )


def test_backtest_evaluates_each_hourly_model_on_next_hour(spark, data_dir):
    fits = records(training.rolling_backtest(spark, data_dir))
    expected = {}
    for target, examples in examples_by_target(data_dir).items():
        for hour in {
            (example["label_minute"] - MINUTE).replace(minute=0) for example in examples
        }:
            test_set = between(examples, hour + MINUTE, hour + timedelta(hours=1))
            expected[target, hour] = (
                between(examples, hour - 87 * MINUTE, hour),
                test_set,
            )
    _assert_fits_match(fits, ["target_id", "trained_at"], expected)
    assert sum(fit["correct"] - 0.4 * fit["baseline_correct"] for fit in fits) >= 0


def test_only_weak_and_missing_models_are_retrained(spark, data_dir, output_dir):
    results = records(training.retrain_weak_models(spark, data_dir, output_dir))
    recent_examples = examples_by_target(data_dir, at("15 23:03"), at("16 00:30"))
    old_weights, new_weights = (
        dict(
            to_sorted_tuples(
                Inputs(spark, data_dir, models_dir=models_dir)
                .models()
                .select("target_id", "weights")
            )
        )
        for models_dir in (None, output_dir)
    )
    assert sorted(row["target_id"] for row in results) == sorted(recent_examples)
    for row in results:
        target = row["target_id"]
        examples = recent_examples[row["target_id"]]
        accuracy = (
            correct(old_weights[target], examples) / len(examples)
            if examples and target in old_weights
            else None
        )
        assert (row["examples"], row["old_accuracy"]) == (len(examples), accuracy)
        assert row["action"] == (
            "no_data"
            if not examples
            else "kept" if (accuracy or 0) >= 0.4 else "retrained"
        )
        if row["action"] == "retrained":
            assert row["weights"] == new_weights[target]
            assert row["new_accuracy"] == correct(new_weights[target], examples) / len(
                examples
            )
            assert correct(new_weights[target], examples) >= majority_label_count(
                examples
            )
        else:
            assert (row["weights"], row["new_accuracy"], new_weights.get(target)) == (
                None,
                None,
                old_weights.get(target),
            )
    assert (
        MODEL_REGISTRY.read(spark, data_dir)
        .exceptAll(MODEL_REGISTRY.read(spark, output_dir))
        .isEmpty()
    )
