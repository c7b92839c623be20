"""Tests for multinomial logistic regression, using synthetic data drawn from a known model."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from flowcast.operators import classifiers, softmax
from flowcast.operators.classifiers import fit_and_test
from tests import brute_force
from tests.comparison import records

pytestmark = pytest.mark.side_by_side


def _sample_training_data(num_rows):
    rng = np.random.default_rng(7)
    features = rng.normal(0, 30, (num_rows, 15))
    noisy_margins = softmax.compute_margins(
        rng.normal(0, 0.01, 150), features
    ) + rng.gumbel(size=(num_rows, 11))
    return features, noisy_margins.argmax(axis=1).astype("int32")


def _make_examples_df(spark, features, labels):
    row_index = np.arange(len(labels))
    columns = {
        "target_id": np.where(row_index < 50, "small", "large"),
        "label_minute": pa.array(row_index * 60_000_000, pa.timestamp("us", "UTC")),
        "features": features.tolist(),
        "label": labels,
        "guess": np.zeros_like(labels),
        "held_out": row_index % 5 == 0,
    }
    return spark.createDataFrame(pa.table(columns))


def test_derivatives_match_finite_differences():
    features, labels = _sample_training_data(40)
    weights, direction = np.random.default_rng(8).normal(0, 0.01, (2, 150))
    lower, centre, upper = (
        softmax.compute_derivatives(weights + h * direction, features, labels)
        for h in (-1e-5, 0, 1e-5)
    )
    assert centre.gradient @ direction == pytest.approx(
        (upper.loss - lower.loss) / 2e-5
    )
    assert centre.hessian @ direction == pytest.approx(
        (upper.gradient - lower.gradient) / 2e-5, abs=1e-4
    )


def test_fit_matches_spark_ml_loss(spark):
    features, labels = _sample_training_data(2000)
    train_df = (
        _make_examples_df(spark, features, labels)
        .coalesce(1)
        .withColumn("features", array_to_vector("features"))
    )
    expected_loss = (
        LogisticRegression(family="multinomial", fitIntercept=False)
        .fit(train_df)
        .summary.objectiveHistory[-1]
    )
    actual_loss = softmax.compute_derivatives(
        softmax.fit(features, labels).model(), features, labels
    ).loss / len(labels)
    assert actual_loss == pytest.approx(expected_loss, abs=1e-3)


@pytest.mark.parametrize(
    "speeds, labels",
    [([60], [0]), ([60, 60], [7, 7]), ([2e9, 60, -2e9], [10, 10, 0]), ([0], [0])],
)
def test_fits_degenerate_data_with_finite_weights(speeds, labels):
    features = np.outer(speeds, np.ones(15))
    weights = softmax.fit(features, np.array(labels)).model()
    assert weights.shape == (150,) and np.isfinite(weights).all()
    assert softmax.compute_margins(weights, features).argmax(axis=1).tolist() == labels


def test_sharded_fit_of_large_group_matches_single_task_loss(spark):
    examples_df = _make_examples_df(spark, *_sample_training_data(1500))
    splits = brute_force.group_rows(records(examples_df), "target_id", "held_out")
    single_task_fits = brute_force.group_rows(
        records(fit_and_test(examples_df, ["target_id"])), "target_id"
    )
    sharded_fits = records(
        fit_and_test(examples_df, ["target_id"], examples_per_task=400)
    )
    assert len(sharded_fits) == 2
    for fit in sharded_fits:
        train_rows = splits[fit["target_id"], False]
        test_rows = splits[fit["target_id"], True]
        assert (fit["train_examples"], fit["test_examples"]) == (
            len(train_rows),
            len(test_rows),
        )
        assert fit["correct"] == brute_force.correct(fit["weights"], test_rows)
        expected_loss = brute_force.loss(
            single_task_fits[fit["target_id"]][0]["weights"], train_rows
        )
        assert brute_force.loss(fit["weights"], train_rows) == pytest.approx(
            expected_loss, rel=1e-4
        )


def test_sharded_fit_matches_single_task_fit_with_unseen_classes(spark):
    features, labels = _sample_training_data(900)
    examples_df = _make_examples_df(spark, features, labels % 3 * 4 + 1)
    fit_dfs = (
        fit_and_test(examples_df, ["target_id"], examples_per_task=size)
        for size in (900, 300)
    )
    single_task_fits, sharded_fits = (
        records(df.orderBy("target_id")) for df in fit_dfs
    )
    for expected, actual in zip(single_task_fits, sharded_fits, strict=True):
        assert expected["converged"] and actual["converged"]
        assert actual["weights"] == pytest.approx(expected["weights"], abs=1e-6)
        predictions = [
            brute_force.margins(fit["weights"], features).argmax(axis=1).tolist()
            for fit in (expected, actual)
        ]
        assert predictions[0] == predictions[1]


def test_fit_many_matches_individual_fits():
    features, labels = _sample_training_data(1200)
    groups = [
        (features[n : n + 40], labels[n : n + 40] % (2 + n % 3) + n % 7)
        for n in range(0, 1200, 40)
    ]
    groups += [
        (features, labels),
        (np.outer([2e9, 60, -2e9], np.ones(15)), np.array([10, 10, 0])),
    ]
    models, converged = softmax.fit_many(groups)
    individual_fits = [softmax.fit(*group) for group in groups]
    assert models.tolist() == [fit.model().tolist() for fit in individual_fits]
    assert converged.tolist() == [fit.converged for fit in individual_fits]


@pytest.mark.parametrize("size", [1, 4, 100])
def test_rebatching_does_not_split_groups(size):
    input_table = pa.table(
        {"name": [None] * 5 + ["a"] * 7 + ["b"], "run": [1, 1, 1, 2, 2] + [2] * 8}
    )
    tables = list(
        classifiers._rebatch_by_group(
            iter(input_table.to_batches(2)), ["name", "run"], size
        )
    )
    assert pa.concat_tables(tables) == input_table
    group_sizes = [
        np.diff(classifiers._group_bounds(table, ["name", "run"])) for table in tables
    ]
    assert np.concatenate(group_sizes).tolist() == [3, 2, 7, 1]


def test_tested_only_skips_groups_without_test_examples(spark):
    examples_df = _make_examples_df(spark, *_sample_training_data(100)).filter(
        "held_out = (target_id = 'small')"
    )
    for tested_only, expected in (
        (False, {"small": False, "large": True}),
        (True, {"small": False}),
    ):
        fits = records(
            fit_and_test(
                examples_df, ["target_id"], group_bound=50, tested_only=tested_only
            )
        )
        assert {
            fit["target_id"]: fit["weights"] is not None for fit in fits
        } == expected
