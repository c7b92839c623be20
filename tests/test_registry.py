"""Test that publishing a model always creates the latest registry entry and is idempotent."""

import pytest

from flowcast.inputs import Inputs
from flowcast.plans import model_audit, training
from flowcast.sources.tables import MODEL_REGISTRY
from tests.comparison import list_data_files, to_sorted_tuples
from tests.made_up import MINUTE, add_file, at, make_cell_write

pytestmark = pytest.mark.side_by_side

NOW = at("16 00:30")
PATH = "models/a_20240516003000"
TRAINING_JOBS = [training.train_target_models, training.retrain_weak_models]


def _create_rolled_back_target(folder_with):
    """Create a dataset where the target's model for run time NOW was published and rolled back in the same second."""
    return folder_with(
        monitor_relations=[("a", list("vwaxy"))],
        cell_writes=[
            make_cell_write(n, "a", NOW - n * MINUTE, f"{n * 37 % 90}_1")
            for n in range(60)
        ],
        saved_models=[(PATH, 15, 11, [0.0] * 150, NOW)],
        model_registry=[(1, "a", PATH, NOW), (2, "a", None, NOW)],
    )


@pytest.mark.parametrize("job", [*TRAINING_JOBS, model_audit.promote_best_model])
def test_publish_supersedes_prior_rollbacks(spark, folder_with, output_dir, job):
    data_dir = _create_rolled_back_target(folder_with)
    for rollback_id in (2**50, 2**51):
        job(spark, data_dir, output_dir, NOW)
        assert to_sorted_tuples(
            Inputs(spark, data_dir, models_dir=output_dir).models().select("model_path")
        ) == [(PATH,)]
        files_before = list_data_files(output_dir)
        job(spark, data_dir, output_dir, NOW)
        assert list_data_files(output_dir) == files_before
        add_file(output_dir, MODEL_REGISTRY, [(rollback_id, "a", None, NOW)])


@pytest.mark.parametrize("job", TRAINING_JOBS)
def test_rerun_with_different_lookback_raises(spark, folder_with, output_dir, job):
    data_dir = _create_rolled_back_target(folder_with)
    job(spark, data_dir, output_dir, NOW)
    with pytest.raises(Exception, match="another (lookback|model)"):
        job(spark, data_dir, output_dir, NOW, lookback_minutes=30)
