"""Online learning of speed-class models from the stream, one minute at a time.

Messages are first upserted into the keyed cells table, so late data is never dropped. Models are persisted as
snapshots, and each micro-batch resumes training from the latest snapshot before the earliest minute it changed.
The current, incomplete minute is therefore trained on immediately and replayed as more data arrives, and the
result does not depend on batch boundaries or arrival order.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds
from pyspark.sql.pandas.types import from_arrow_schema

from flowcast.functions import clock
from flowcast.functions.clock import TimeRange
from flowcast.inputs import Inputs
from flowcast.operators.shipping import register_pickle_by_value
from flowcast.operators.softmax import compute_margins
from flowcast.settings import (
    NUM_CLASSES,
    NUM_FEATURES,
    MAX_PLAUSIBLE_SPEED,
    NUM_WEIGHTS,
)
from flowcast.sources import folders
from flowcast.sources.keyed_table import TableSpec
from flowcast.sources.model_store import ModelStore
from flowcast.streaming.feed import REPLAY, MicroBatch, StreamSource
from flowcast.streaming.ingest import ingested

register_pickle_by_value(__name__)

ONLINE_FORECASTS = TableSpec(
    "online_forecasts",
    keys="target_id string, forecast_minute timestamp",
    values="forecast_class int, actual_class int, actual_probability double, baseline_class int, "
    "examples_learned bigint",
    time="forecast_minute",
)

# The feature scatter matrix is initialised to this multiple of the identity, equivalent to about two examples.
_INITIAL_SCATTER = 1e5
_SNAPSHOT_MINUTES = 15

# Minutes in this module are counted from the epoch. This sentinel is earlier than any cell.
_MIN_MINUTE = -(1 << 40)

# Each row holds either a forecast result, or a model's state for the next snapshot along with its final weights.
_LEARNING_OUTPUT_SCHEMA = pa.schema(
    {
        "target_id": pa.string(),
        "minute": pa.int64(),
        "forecast_class": pa.int32(),
        "actual_class": pa.int32(),
        "actual_probability": pa.float64(),
        "baseline_class": pa.int32(),
        "examples_learned": pa.int64(),
        "state": pa.list_(pa.float64()),
        "weights": pa.list_(pa.float64()),
    }
)


def stream_online_learning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = REPLAY,
    top_speed: float = MAX_PLAUSIBLE_SPEED,
) -> DataFrame:
    """Forecast each minute for each target with its current model, then train on that minute.

    Every forecast is therefore out-of-sample (prequential evaluation). It is upserted into ``online_forecasts``
    with the actual class, the predicted probability of that class, and the no-change ``baseline_class``. When
    the stream ends, the final models are written to ``saved_models`` with the current time as their run time.

    Forecasts use unclipped speeds, as all consumers of a saved model do. Only the training step clips them to
    between zero and ``top_speed``, so that one faulty sensor can't destabilise a model.
    """
    output_path = folders.resolve_output_dir(spark, output_dir)
    inputs = Inputs(spark, data_dir, cells_dir=output_path)
    forecast_table = ONLINE_FORECASTS.open(spark, output_path)
    snapshots_dir = f"{output_path}/snapshots"

    def process_batch(messages: DataFrame, batch: MicroBatch) -> None:
        with ingested(messages, batch, output_path) as changes:
            if changes is None:
                return
        first_minute, last_minute = changes.span.minute_numbers()
        snapshot_path, since, is_latest = _find_latest_valid_snapshot(
            spark, snapshots_dir, before=first_minute, batch_number=batch.number
        )
        through = max(since, (last_minute - 2) // _SNAPSHOT_MINUTES * _SNAPSHOT_MINUTES)
        with folders.cached(
            _train_from_snapshot(inputs, snapshot_path, since, through, top_speed)
        ) as results:
            forecast_minute = timestamp_seconds(col("minute") * clock.MINUTE)
            forecast_table.upsert(
                results.where(col("minute").isNotNull()).withColumn(
                    "forecast_minute", forecast_minute
                )
            )
            if through > since or not is_latest:
                states = results.select("target_id", "state").dropna()
                states.write.parquet(
                    f"{snapshots_dir}/{batch.number:012d}_{since}_{through}", "append"
                )

    source.for_each_batch(source.messages(spark, data_dir), output_path, process_batch)
    snapshot_path, since, _ = _find_latest_valid_snapshot(spark, snapshots_dir)
    models = _train_from_snapshot(inputs, snapshot_path, since, since, top_speed).where(
        col("weights").isNotNull()
    )
    ModelStore(spark, output_path).save(
        models.withColumn(
            "run_time", clock.timestamp_literal(clock.get_current_local_time(spark))
        )
    )
    return forecast_table.read()


@dataclass
class OnlineModel:
    """One target's model: its weights, in the saved-model layout, and its running training statistics."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(NUM_WEIGHTS))
    inverse_scatter: np.ndarray = field(
        default_factory=lambda: np.eye(NUM_FEATURES) / _INITIAL_SCATTER
    )
    learned: int = 0

    @classmethod
    def restore(cls, state: np.ndarray) -> "OnlineModel":
        """Deserialise a model from an array returned by :meth:`state`."""
        return cls(
            state[:NUM_WEIGHTS],
            state[NUM_WEIGHTS:-1].reshape(NUM_FEATURES, NUM_FEATURES),
            int(state[-1]),
        )

    def state(self) -> np.ndarray:
        """Serialise the model to a flat array."""
        return np.r_[self.weights, self.inverse_scatter.ravel(), self.learned]

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Return the softmax probability of each class."""
        scores = compute_margins(self.weights, features[None])[0]
        exp_scores = np.exp(scores - scores.max())
        return exp_scores / exp_scores.sum()

    def learn(self, features: np.ndarray, label: int) -> None:
        """Take a gradient step, preconditioned by the running inverse scatter matrix as in recursive least squares.

        This handles the highly correlated features and shrinks the step size as examples accumulate.
        """
        direction = self.inverse_scatter @ features
        gain = direction / (1 + features @ direction)
        error = self.chances(features) - (np.arange(NUM_CLASSES) == label)
        self.inverse_scatter = self.inverse_scatter - np.outer(gain, direction)
        self.weights = (
            self.weights - NUM_CLASSES * np.outer(error[1:] - error[0], gain).ravel()
        )
        self.learned += 1


def _find_latest_valid_snapshot(
    spark: SparkSession,
    snapshots_dir: str,
    before: float = float("inf"),
    batch_number: float = float("inf"),
) -> tuple[str | None, int, bool]:
    """Return the path and minute of the latest valid snapshot before a minute, and whether it is the latest overall.

    Snapshots are named by batch number, the minute training resumed from, and the minute they cover up to.
    Resuming from a minute invalidates all snapshots after that minute that earlier batches wrote.
    """
    is_latest = True
    for name in folders.iter_completed_tables(spark, snapshots_dir):
        snapshot_batch, since, through = map(int, name.split("_"))
        if snapshot_batch < batch_number:
            if through < before:
                return f"{snapshots_dir}/{name}", through, is_latest
            before, is_latest = min(before, since + 1), False
    return None, _MIN_MINUTE, is_latest


def _train_from_snapshot(
    inputs: Inputs,
    snapshot_path: str | None,
    since: int,
    through: int,
    top_speed: float,
) -> DataFrame:
    """Resume from a snapshot, train on all later examples, and capture the next snapshot as of minute ``through``."""
    time_range = (
        None
        if snapshot_path is None
        else TimeRange.since(clock.EPOCH + timedelta(minutes=since + 1))
    )
    minute = clock.minutes_between(
        clock.timestamp_literal(clock.EPOCH), "label_minute"
    ).alias("minute")
    examples = inputs.examples(time_range).select(
        "target_id", minute, "features", "label", "guess"
    )
    schema = "target_id string, state array<double>"
    states = (
        inputs.spark.read.schema(schema).parquet(snapshot_path)
        if snapshot_path
        else folders.empty_dataframe(inputs.spark, schema)
    )
    return (
        examples.unionByName(states, allowMissingColumns=True)
        .repartition("target_id")
        .sortWithinPartitions("target_id", "minute")
        .mapInArrow(
            partial(_train_partition, through, top_speed),
            from_arrow_schema(_LEARNING_OUTPUT_SCHEMA),
        )
    )


def _train_partition(
    through: int, top_speed: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train each target in a sorted partition lazily, so that its backlog is never fully held in memory."""
    rows = (row for batch in batches for row in batch.to_pylist())
    rows_by_target = groupby(rows, key=lambda row: row["target_id"])
    results = (
        row | {"target_id": key}
        for key, group in rows_by_target
        for row in _train_target(group, through, top_speed)
    )
    while chunk := list(islice(results, 4096)):
        yield pa.RecordBatch.from_pylist(chunk, _LEARNING_OUTPUT_SCHEMA)


def _train_target(
    rows: Iterator[dict], through: int, top_speed: float
) -> Iterator[dict]:
    model, snapshot = OnlineModel(), None
    for row in rows:
        if row["state"] is not None:
            model = OnlineModel.restore(np.array(row["state"]))
            continue
        if snapshot is None and row["minute"] > through:
            snapshot = model.state()
        features = np.array(row["features"])
        label = row["label"]
        probabilities = model.chances(features)
        yield {
            "minute": row["minute"],
            "forecast_class": probabilities.argmax(),
            "actual_class": label,
            "actual_probability": probabilities[label],
            "baseline_class": row["guess"],
            "examples_learned": model.learned,
        }
        model.learn(features.clip(0, top_speed), label)
    yield {
        "state": model.state() if snapshot is None else snapshot,
        "weights": model.weights,
    }
