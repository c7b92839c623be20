"""Train one speed classifier per group of examples, for all groups in parallel.

``spark.ml`` runs a series of jobs for each model, which does not scale to one model per monitor. This module
distributes the groups across the cluster instead. Small groups are fitted in batches within a task.
Large groups are split into shards, and each solver iteration is a Spark job that sums the shards' derivatives.
Both paths use the same solver.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, lit, struct
from pyspark.sql.types import StructType

from flowcast.functions import clock
from flowcast.operators.shipping import register_pickle_by_value
from flowcast.operators.softmax import (
    MAX_ITERATIONS,
    Derivatives,
    NewtonSolver,
    evaluate,
    fit_many,
    compute_margins,
)
from flowcast.settings import NUM_FEATURES
from flowcast.sources.folders import (
    Materializer,
    materialize,
    scratch_tables,
    repartition_evenly,
)

register_pickle_by_value(__name__)

EXAMPLES_PER_TASK = 50_000

# About 45 MB of examples, enough for a batch to contain many groups of the same shape.
_EXAMPLES_PER_BATCH = 300_000
_EXAMPLE_COLUMNS = ["label_minute", "features", "label", "guess", "held_out"]
_COUNT_COLUMNS = [
    "train_examples",
    "test_examples",
    "train_correct",
    "correct",
    "baseline_correct",
]
_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
_MODEL_SCHEMA = "weights array<double>, converged boolean"
_MODEL_TYPES = {"weights": pa.list_(pa.float64()), "converged": pa.bool_()}
_UTC_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


def fit_and_test(
    examples: DataFrame,
    keys: Sequence[str],
    group_bound: int | None = None,
    examples_per_task: int = EXAMPLES_PER_TASK,
    tested_only: bool = False,
) -> DataFrame:
    """Fit a model on each group's training examples and evaluate it on the group's ``held_out`` examples.

    Returns the keys, ``weights`` and ``converged`` (both null for groups without training examples),
    ``train_examples``, ``test_examples``, the number of correct predictions on each split (``train_correct``,
    ``correct``), and the number of test examples where the baseline ``guess`` is correct (``baseline_correct``).

    Each group must have at most one example per ``label_minute``. Group sizes are counted unless ``group_bound``,
    a known upper bound such as the lookback length, is at most ``examples_per_task``. If ``tested_only`` is set,
    groups without test examples are excluded.
    """
    keys = list(keys)
    examples = examples.select(*keys, *_EXAMPLE_COLUMNS)
    if group_bound is not None and group_bound <= examples_per_task:
        return _fit_within_partitions(examples, keys, tested_only)
    with scratch_tables(examples.sparkSession) as checkpoint:
        examples = checkpoint(examples)
        large_groups = (
            examples.groupBy(*keys).count().filter(col("count") > examples_per_task)
        )
        if large_groups.isEmpty():
            return materialize(_fit_within_partitions(examples, keys, tested_only))
        small_fits = _fit_within_partitions(
            examples.join(large_groups, keys, "left_anti"), keys, tested_only
        )
        large_fits = _fit_in_shards(
            examples.join(large_groups, keys, "left_semi"),
            keys,
            examples_per_task,
            checkpoint,
        )
        if tested_only:
            large_fits = large_fits.filter(col("test_examples") > 0)
        return materialize(small_fits.unionByName(large_fits))


def _fit_within_partitions(
    examples: DataFrame, keys: list[str], tested_only: bool
) -> DataFrame:
    schema = _build_keyed_schema(examples, keys, f"{_MODEL_SCHEMA}, {_COUNTS_SCHEMA}")

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _rebatch_by_group(batches, keys, _EXAMPLES_PER_BATCH):
            yield from _fit_groups(groups, keys, tested_only).to_batches()

    return (
        repartition_evenly(examples, *keys)
        .sortWithinPartitions(*keys, "label_minute")
        .mapInArrow(fit_partition, schema)
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: list[str], target_rows: int
) -> Iterator[pa.Table]:
    """Combine key-sorted batches into tables of about ``target_rows`` rows without splitting any group."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            table = pa.Table.from_batches(buffer)
            if last_group_start := _group_bounds(table, keys)[-2]:
                yield table[:last_group_start]
                buffer = table[last_group_start:].to_batches()
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _group_bounds(table: pa.Table, keys: list[str]) -> list[int]:
    """Return the start offset of each run of equal keys, followed by the row count. Nulls compare as equal."""
    codes = [
        table[key].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        for key in keys
    ]
    return [
        *np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0)).tolist(),
        len(table),
    ]


def _fit_groups(examples: pa.Table, keys: list[str], tested_only: bool) -> pa.Table:
    features, labels, baseline, held_out = _to_numpy_arrays(examples)
    groups = [slice(*bounds) for bounds in pairwise(_group_bounds(examples, keys))]
    groups = [group for group in groups if not tested_only or held_out[group].any()]
    group_keys = _select_key_columns(examples, keys).take(
        np.array([group.start for group in groups], int)
    )
    train_indices = [group.start + np.flatnonzero(~held_out[group]) for group in groups]
    trainable_groups = [i for i, indices in enumerate(train_indices) if len(indices)]
    models, converged = fit_many(
        [
            (features[train_indices[i]], labels[train_indices[i]])
            for i in trainable_groups
        ]
    )
    fits = [dict.fromkeys(_MODEL_TYPES) for _ in groups]
    for i, weights, has_converged in zip(trainable_groups, models, converged.tolist()):
        fits[i] = _build_model_record(weights, has_converged, group_keys, i)
    for fit, group in zip(fits, groups):
        fit |= _compute_accuracy_counts(
            fit["weights"],
            features[group],
            labels[group],
            baseline[group],
            held_out[group],
        )
    values = pa.Table.from_pylist(
        fits, pa.schema(_MODEL_TYPES | dict.fromkeys(_COUNT_COLUMNS, pa.int64()))
    )
    return pa.table(
        [*group_keys.columns, *values.columns], [*keys, *values.column_names]
    )


def _fit_in_shards(
    examples: DataFrame,
    keys: list[str],
    examples_per_task: int,
    checkpoint: Materializer,
) -> DataFrame:
    def step_solver(shard_results: pa.Table, state: pa.Table) -> pa.Table:
        pickled_solver = state["search"][0].as_py()
        solver = (
            cloudpickle.loads(pickled_solver)
            if pickled_solver
            else NewtonSolver(state["classes"][0].as_py())
        )
        if len(shard_results):
            partials = [
                cloudpickle.loads(blob)
                for blob in shard_results.sort_by("shard")["outcome"].to_pylist()
            ]
            solver.advance(Derivatives(*map(sum, zip(*partials))))
        elif solver.done:
            return _build_keyed_row(state, state.column_names)
        model = {"weights": solver.trial, "converged": None}
        if solver.done:
            model = _build_model_record(
                solver.model(), solver.converged, state.select(keys)
            )
        return _build_keyed_row(
            state, [*keys, "classes"], search=cloudpickle.dumps(solver), **model
        )

    shard = (
        clock.period_start("label_minute", examples_per_task * clock.MINUTE)
        .cast("bigint")
        .alias("shard")
    )
    shards = checkpoint(
        examples.groupBy(*keys, shard).agg(
            collect_list(struct(*_EXAMPLE_COLUMNS)).alias("examples")
        )
    )
    state_schema = _build_keyed_schema(
        examples, keys, f"classes array<int>, search binary, {_MODEL_SCHEMA}"
    )
    result_schema = _build_keyed_schema(examples, keys, "shard bigint, outcome binary")
    initial_state_aggs = collect_set("label").alias("classes"), lit(b"").alias("search")
    states = checkpoint(
        examples.filter(~col("held_out")).groupBy(*keys).agg(*initial_state_aggs)
    )
    results = examples.sparkSession.createDataFrame([], result_schema)
    while True:
        states = checkpoint(
            results.groupBy(*keys)
            .cogroup(states.groupBy(*keys))
            .applyInArrow(step_solver, state_schema)
        )
        trials = states.filter(col("converged").isNull()).select(
            *keys, "classes", "weights"
        )
        if trials.isEmpty():
            break
        evaluate_shards = partial(
            _map_shards, keys, _evaluate_shard, ["classes", "weights"]
        )
        results = shards.join(trials, keys).mapInArrow(evaluate_shards, result_schema)

    models = states.select(*keys, *_MODEL_TYPES)
    counts_schema = _build_keyed_schema(
        examples, keys, f"shard bigint, {_COUNTS_SCHEMA}"
    )
    score_shards = partial(_map_shards, keys, _compute_shard_counts, ["weights"])
    counts = shards.join(models, keys, "left").mapInArrow(score_shards, counts_schema)
    return (
        counts.groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
        .join(models, keys, "left")
    )


def _build_model_record(
    weights: np.ndarray, converged: bool, group_keys: pa.Table, row_index: int = 0
) -> dict:
    if not converged:
        group_name = ", ".join(str(key[row_index]) for key in group_keys.columns)
        logging.getLogger(__name__).warning(
            "the fit for %s did not converge in %d steps", group_name, MAX_ITERATIONS
        )
    return {"weights": weights, "converged": converged}


def _map_shards(
    keys: list[str],
    measure: Callable[..., dict],
    arguments: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            shard = pa.Table.from_batches([batch.slice(row_index, 1)])
            examples = pa.Table.from_struct_array(shard["examples"][0].values)
            arrays = (shard[name][0].values for name in arguments)
            result = measure(
                examples,
                *(None if array is None else array.to_numpy() for array in arrays),
            )
            yield from _build_keyed_row(shard, [*keys, "shard"], **result).to_batches()


def _evaluate_shard(
    examples: pa.Table, classes: np.ndarray, trial: np.ndarray
) -> dict[str, bytes]:
    return {
        "outcome": cloudpickle.dumps(
            tuple(evaluate(classes, trial, *_get_training_arrays(examples)))
        )
    }


def _compute_shard_counts(
    examples: pa.Table, weights: np.ndarray | None
) -> dict[str, int]:
    return _compute_accuracy_counts(weights, *_to_numpy_arrays(examples))


def _compute_accuracy_counts(
    weights: np.ndarray | None,
    features: np.ndarray,
    labels: np.ndarray,
    baseline: np.ndarray,
    held_out: np.ndarray,
) -> dict[str, int]:
    is_correct = labels == (
        -1 if weights is None else compute_margins(weights, features).argmax(axis=1)
    )
    masks = (
        ~held_out,
        held_out,
        is_correct & ~held_out,
        is_correct & held_out,
        (labels == baseline) & held_out,
    )
    return {
        name: int(np.count_nonzero(mask)) for name, mask in zip(_COUNT_COLUMNS, masks)
    }


def _get_training_arrays(examples: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    train_mask = ~examples["held_out"].to_numpy()
    return (
        _get_feature_matrix(examples)[train_mask],
        examples["label"].to_numpy()[train_mask],
    )


def _to_numpy_arrays(examples: pa.Table) -> tuple[np.ndarray, ...]:
    return _get_feature_matrix(examples), *(
        examples[name].to_numpy() for name in ("label", "guess", "held_out")
    )


def _get_feature_matrix(examples: pa.Table) -> np.ndarray:
    return (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )


def _select_key_columns(table: pa.Table, keys: list[str]) -> pa.Table:
    # Spark passes timestamps in the session time zone, but requires returned timestamps to be in UTC.
    types = {
        key: (
            _UTC_TIMESTAMP_TYPE
            if pa.types.is_timestamp(table[key].type)
            else table[key].type
        )
        for key in keys
    }
    return pa.table(
        {key: table[key].cast(data_type) for key, data_type in types.items()}
    )


def _build_keyed_row(group: pa.Table, keys: list[str], **values) -> pa.Table:
    value_columns = [
        pa.array([value], _MODEL_TYPES.get(name)) for name, value in values.items()
    ]
    return pa.table(
        [*_select_key_columns(group[:1], keys).columns, *value_columns],
        [*keys, *values],
    )


def _build_keyed_schema(
    examples: DataFrame, keys: list[str], value_ddl: str
) -> StructType:
    return StructType(
        [*examples.select(*keys).schema.toNullable(), *StructType.fromDDL(value_ddl)]
    )
