"""Test the pooled models, speed regression and clustering against NumPy reference implementations."""

from collections import Counter
from itertools import compress

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from flowcast.plans import other_models
from tests.brute_force import examples_by_target, group_rows, label_counts, view
from tests.comparison import records, to_sorted_tuples
from tests.made_up import MINUTE, at, make_cell_write, minutes

pytestmark = pytest.mark.side_by_side

TRAIN_CUTOFF = at("15 21:00")


def _build_design_matrix(vectors):
    return np.hstack([np.ones((len(vectors), 1)), np.clip(vectors, 0, 150)])


def _write_steady_road_dataset(folder_with, start, speeds):
    keys = [
        (monitor, minute) for monitor in speeds for minute in minutes(start, "15 21:09")
    ]
    writes = [
        make_cell_write(n, monitor, minute, f"{speeds[monitor]}_1")
        for n, (monitor, minute) in enumerate(keys)
    ]
    return folder_with(cell_writes=writes, monitor_relations=[("a", list("abcde"))])


def _log_loss(probs):
    return -np.log(np.maximum(probs, 1e-6)).mean()


def _newton_reference_probabilities(design, labels, train_mask):
    """Return each label's probability from a Newton's method fit with the job's L2 penalty on standardised features."""
    speeds = design[:, 1:]
    scaled = np.column_stack(
        [
            design[:, 0],
            (speeds - speeds[train_mask].mean(axis=0)) / speeds[train_mask].std(axis=0),
        ]
    )
    weights = np.zeros(11 * 16)
    penalty = np.diag(np.tile([1e-9] + [1e-4] * 15, 11))
    x_train = scaled[train_mask]
    for _ in range(40):
        margins = scaled @ weights.reshape(11, 16).T
        probs = np.exp(margins - np.logaddexp.reduce(margins, axis=1, keepdims=True))
        weighted = (probs[train_mask][:, :, None] * x_train[:, None, :]).reshape(
            len(x_train), -1
        )
        hessian = (
            np.tile(weighted.T @ x_train, 11) * np.kron(np.eye(11), np.ones((16, 16)))
            - weighted.T @ weighted
        )
        gradient = ((probs - np.eye(11)[labels])[train_mask].T @ x_train).ravel()
        weights -= (
            np.linalg.solve(
                hessian / len(x_train) + penalty,
                gradient / len(x_train) + penalty @ weights,
            )
            / 2
        )
    return probs[np.arange(len(labels)), labels]


def test_pooled_model_matches_reference_log_loss_on_holdout(
    spark, data_dir, output_dir
):
    actual = to_sorted_tuples(
        other_models.train_pooled_model(spark, data_dir, output_dir)
    )
    examples = sorted(
        view("examples", data_dir),
        key=lambda example: (example["target_id"], example["label_minute"]),
    )
    test_mask = np.array(
        [example["label_minute"].minute % 5 == 0 for example in examples]
    )
    design = _build_design_matrix([e["features"] for e in examples])
    labels = np.array([e["label"] for e in examples])
    test_set = compress(examples, test_mask)
    assert [row[:3] for row in actual] == [
        (e["target_id"], e["label_minute"], e["label"]) for e in test_set
    ]

    model = LogisticRegressionModel.load(f"{output_dir}/pooled_model")
    weights = np.column_stack(
        [model.interceptVector.toArray(), model.coefficientMatrix.toArray()]
    )
    assert [row[3] for row in actual] == (design[test_mask] @ weights.T).argmax(
        axis=1
    ).tolist()
    reference_loss = _log_loss(
        _newton_reference_probabilities(design, labels, ~test_mask)[test_mask]
    )
    assert _log_loss([row[4] for row in actual]) == pytest.approx(
        reference_loss, rel=0.01
    )


def test_pooled_model_beats_class_prior_baseline_on_sample_data(spark, sample_dir):
    actual = records(other_models.train_pooled_model(spark, sample_dir))
    counts = label_counts(
        [
            example
            for example in view("examples", sample_dir)
            if example["label_minute"].minute % 5
        ]
    )
    baseline_loss = _log_loss([counts[row["label"]] / counts.total() for row in actual])
    assert (
        _log_loss([row["label_probability"] for row in actual]) <= 0.9 * baseline_loss
    )


def test_congestion_probabilities_match_maximum_likelihood_fit(spark, data_dir):
    speeds = {
        (cell["monitor_id"], cell["cell_minute"]): cell["speed"]
        for cell in view("cells", data_dir)
    }
    neighbours = {
        target["target_id"]: target["neighbours"]
        for target in view("usable_targets", data_dir)
    }
    examples = sorted(
        (target, minute, speed < 40)
        for (target, minute), speed in speeds.items()
        if target in neighbours
    )
    design = _build_design_matrix(
        [
            [
                speeds.get((m, minute - lag * MINUTE), 60)
                for lag in (7, 6, 5)
                for m in neighbours[t]
            ]
            for t, minute, _ in examples
        ]
    )
    congested = np.array([e[2] for e in examples])
    test_mask = np.array([e[1] >= TRAIN_CUTOFF for e in examples])
    weights = np.zeros(16)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * probs * (1 - probs) * ~test_mask) @ design
        weights += np.linalg.solve(
            hessian, design.T @ ((congested - probs) * ~test_mask)
        )

    actual = to_sorted_tuples(other_models.congestion_probability(spark, data_dir))
    assert [row[:3] for row in actual] == [e for e in examples if e[1] >= TRAIN_CUTOFF]
    assert [row[3] for row in actual] == pytest.approx(
        probs[test_mask].tolist(), abs=1e-4
    )


def test_constant_speed_yields_constant_forecast(spark, folder_with):
    data_dir = _write_steady_road_dataset(folder_with, "15 20:40", {"a": 75})
    assert [
        row[3]
        for row in to_sorted_tuples(
            other_models.congestion_probability(spark, data_dir)
        )
    ] == pytest.approx([0] * 10, abs=1e-6)
    assert {
        row[3]
        for row in to_sorted_tuples(other_models.train_pooled_model(spark, data_dir))
    } == {7}


def test_congestion_probability_is_null_without_training_data(spark, folder_with):
    actual = other_models.congestion_probability(
        spark, _write_steady_road_dataset(folder_with, "15 21:09", {"a": 5})
    )
    assert to_sorted_tuples(actual) == [("a", at("15 21:09"), True, None)]


def test_speed_forecasts_match_ridge_regression(spark, data_dir, output_dir):
    expected, model_count = {}, 0
    for target, examples in examples_by_target(data_dir).items():
        train_mask = np.array(
            [example["label_minute"] < TRAIN_CUTOFF for example in examples]
        )
        if train_mask.any():
            design = _build_design_matrix([example["features"] for example in examples])
            speeds = np.clip([example["label_speed"] for example in examples], 0, 150)
            augmented = np.vstack([design[train_mask], 10 * np.eye(16)[1:]]), np.append(
                speeds[train_mask], np.zeros(15)
            )
            forecasts = design @ np.linalg.lstsq(*augmented, rcond=None)[0]
            model_count += 1
            for n in np.flatnonzero(~train_mask):
                expected[target, examples[n]["label_minute"]] = speeds[n], forecasts[n]

    actual = to_sorted_tuples(
        other_models.speed_regression(spark, data_dir, output_dir)
    )
    assert [row[:2] for row in actual] == sorted(expected)
    assert np.allclose(
        [row[2:] for row in actual],
        [expected[row[:2]] for row in actual],
        rtol=0,
        atol=1e-7,
    )
    assert spark.read.parquet(f"{output_dir}/speed_coefficients").count() == model_count


def test_monitors_are_assigned_to_nearest_centroid(spark, data_dir, output_dir):
    actual = records(other_models.cluster_monitors(spark, data_dir, output_dir))
    profiles = {}
    for monitor, cells in group_rows(view("cells", data_dir), "monitor_id").items():
        if len(cells) >= 30:
            profiles[monitor] = np.bincount(
                [cell["speed_class"] for cell in cells], minlength=11
            ) / len(cells)
    clusters = group_rows(actual, "cluster_no")
    centroids = np.array(
        [
            np.mean([profiles[row["monitor_id"]] for row in clusters[n]], axis=0)
            for n in range(4)
        ]
    )
    assert sorted(row["monitor_id"] for row in actual) == sorted(profiles)
    assert np.allclose(
        [
            mean
            for _, mean in to_sorted_tuples(
                spark.read.parquet(f"{output_dir}/cluster_means")
            )
        ],
        centroids,
    )
    for row in actual:
        distances = np.linalg.norm(centroids - profiles[row["monitor_id"]], axis=1)
        assert (
            row["distance"]
            == pytest.approx(distances[row["cluster_no"]])
            == distances.min()
        )


@pytest.mark.parametrize(
    "speeds, sizes", [({"a": 50, "b": 55}, [2]), ({"a": 50, "b": 55, "c": 5}, [1, 2])]
)
def test_cluster_count_does_not_exceed_distinct_profiles(
    spark, folder_with, speeds, sizes
):
    actual = records(
        other_models.cluster_monitors(
            spark, _write_steady_road_dataset(folder_with, "15 20:40", speeds)
        )
    )
    assert sorted(Counter(row["cluster_no"] for row in actual).values()) == sizes
