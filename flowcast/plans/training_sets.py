"""Jobs that build, split, export and profile labelled examples."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    sequence,
    stddev_samp,
    struct,
    when,
)

from flowcast.functions import clock
from flowcast.functions.clock import TimeRange
from flowcast.inputs import Inputs
from flowcast.operators.cells import downsample_cells, get_latest_cells
from flowcast.operators.features import (
    EXAMPLE_KEYS,
    NEXT_MINUTE,
    Timing,
    find_affected_blocks,
    compute_coverage,
    build_examples,
    feature_columns,
    is_held_out,
    get_lookback_label_range,
    build_target_blocks,
)
from flowcast.settings import DEFAULT_SPEED, LOOKBACK_MINUTES, SPLIT_SEED, TEST_SHARE
from flowcast.sources.folders import materialize, resolve_output_dir, write_table
from flowcast.sources.keyed_table import TableSpec
from flowcast.sources.labelled_points import (
    format_labelled_point,
    write_labelled_points,
)

EXAMPLE_STORE = TableSpec(
    "current_examples",
    keys="target_id string, label_minute timestamp",
    values="label int, features array<double>",
    time="label_minute",
)


def training_set_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one example per cell of every valid target and write them to the ``examples`` table."""
    return write_table(
        _flatten_features(Inputs(spark, data_dir).examples()),
        f"{resolve_output_dir(spark, output_dir)}/examples",
    )


def training_set_day_scoped(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2024, 5, 16, 0, 30),
    lookback_minutes: int = LOOKBACK_MINUTES,
) -> DataFrame:
    """Build training examples by looking up cells by time of day within the run date only.

    A lookback that crosses midnight wraps around: the previous evening is read from the run date's own evening.
    """
    if lookback_minutes >= clock.DAY // clock.MINUTE:
        raise ValueError("a lookback within one date must be shorter than a day")
    inputs = Inputs(spark, data_dir)
    label_range = get_lookback_label_range(run_time, lookback_minutes)
    minute = col("cell_minute")
    wrapped_minute = when(
        minute > clock.timestamp_literal(label_range.last),
        clock.add_seconds(minute, -clock.DAY),
    ).otherwise(minute)
    cells = inputs.cells(TimeRange(run_time, run_time).whole_days()).withColumn(
        "cell_minute", wrapped_minute
    )
    lookback_cells = cells.filter(
        label_range.widened(before=NEXT_MINUTE.reach).covers("cell_minute")
    )
    return _flatten_features(
        build_examples(build_target_blocks(lookback_cells, inputs.targets())).filter(
            label_range.covers("label_minute")
        )
    )


def coarse_horizon_examples(
    spark: SparkSession,
    data_dir: str,
    bucket_minutes: int = 5,
    horizon_minutes: int = 15,
    default_speed: float = DEFAULT_SPEED,
) -> DataFrame:
    """Build examples from cells downsampled to multi-minute buckets, with a longer forecast horizon."""
    inputs = Inputs(spark, data_dir)
    timing = Timing(bucket_minutes, horizon_minutes)
    blocks = build_target_blocks(
        downsample_cells(inputs.cells(), bucket_minutes), inputs.targets(), timing
    )
    return _flatten_features(build_examples(blocks, timing, default_speed))


def lookback_coverage(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2024, 5, 16, 0, 30),
    lookback_minutes: int = LOOKBACK_MINUTES,
) -> DataFrame:
    """Report label availability and the number of observed features per valid target and lookback minute."""
    inputs = Inputs(spark, data_dir)
    label_range = get_lookback_label_range(run_time, lookback_minutes)
    minute_offsets = sequence(lit(0), lit(lookback_minutes - NEXT_MINUTE.reach), lit(1))
    return (
        inputs.targets()
        .select("target_id", explode(minute_offsets).alias("back"))
        .withColumn(
            "label_minute",
            clock.add_minutes(clock.timestamp_literal(label_range.last), -col("back")),
        )
        .join(compute_coverage(inputs.blocks(label_range)), EXAMPLE_KEYS, "left")
        .select(
            *EXAMPLE_KEYS,
            concat(
                clock.format_date("label_minute"),
                clock.format_time_of_day("label_minute"),
            ).alias("minute_key"),
            "has_label",
            "real_features",
        )
        .fillna({"has_label": False, "real_features": 0})
    )


def split_examples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Create a reproducible random train/test split of all examples.

    Both sets are written in one pass, to ``split/side=train`` and ``split/side=test``.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/split"
    split_name = when(is_held_out(test_share, seed), "test").otherwise("train")
    examples = _flatten_features(Inputs(spark, data_dir).examples()).withColumn(
        "side", split_name
    )
    examples.write.partitionBy("side").parquet(path)
    return (
        spark.read.schema(examples.schema)
        .parquet(path)
        .select(*EXAMPLE_KEYS, "label", "side")
    )


def refresh_changed_examples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = datetime(2024, 5, 15, 23, 0),
) -> DataFrame:
    """Incrementally refresh ``current_examples`` from the cell writes made at or after ``since``.

    The first run backfills the table from earlier writes. Only the hourly target blocks that a new write
    can affect are rebuilt. Returns the examples that were inserted or updated.
    """
    inputs = Inputs(spark, data_dir)
    store = EXAMPLE_STORE.open(spark, resolve_output_dir(spark, output_dir))
    is_new = col("written_at") >= clock.timestamp_literal(since)
    if store.versions().isEmpty():
        backfill_cells = get_latest_cells(inputs.writes().filter(~is_new))
        store.upsert(
            build_examples(build_target_blocks(backfill_cells, inputs.targets()))
        )

    stale_keys = materialize(
        find_affected_blocks(inputs.writes().filter(is_new), inputs.targets())
    )
    blocks = inputs.asked_blocks(stale_keys.withColumnRenamed("block_start", "minute"))
    rebuilt_examples = build_examples(
        blocks.join(stale_keys, stale_keys.columns, "left_semi")
    )
    value_struct = struct("label", "features")
    stored_examples = store.in_hours_of(
        stale_keys.withColumnRenamed("block_start", "label_minute")
    )
    changes = materialize(
        rebuilt_examples.join(
            stored_examples.select(*EXAMPLE_KEYS, value_struct.alias("old")),
            EXAMPLE_KEYS,
            "left",
        )
        .filter(~col("old").eqNullSafe(value_struct))
        .withColumn(
            "action", when(col("old").isNull(), "inserted").otherwise("updated")
        )
        .select(*EXAMPLE_KEYS, "action", "label", "features")
    )
    store.upsert(changes)
    return changes.select(*EXAMPLE_KEYS, "action", "label", *feature_columns())


def export_training_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = datetime(2024, 5, 15, 19, 30),
    lookback_minutes: int = LOOKBACK_MINUTES,
) -> DataFrame:
    """Write a training run's examples to ``training_log`` as labelled-point text files, one directory per target."""
    examples = Inputs(spark, data_dir).examples(
        get_lookback_label_range(run_time, lookback_minutes)
    )
    lines = materialize(
        examples.select(*EXAMPLE_KEYS, "label", format_labelled_point().alias("line"))
    )
    write_labelled_points(
        lines, f"{resolve_output_dir(spark, output_dir)}/training_log"
    )
    return lines


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each target's fifteen features: range, mean, standard deviation and default-speed imputation count."""
    return (
        Inputs(spark, data_dir)
        .examples()
        .select("target_id", posexplode("observed").alias("slot", "real"))
        .withColumn("value", coalesce("real", lit(DEFAULT_SPEED)))
        .groupBy("target_id", "slot")
        .agg(
            count("*").alias("examples"),
            count_if(col("real").isNull()).alias("defaulted"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def _flatten_features(examples: DataFrame) -> DataFrame:
    return examples.select(*EXAMPLE_KEYS, "label", *feature_columns())
