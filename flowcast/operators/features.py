"""Feature vectors and labelled examples.

A target's feature vector at minute t holds the speeds of its five neighbour monitors at t-2, t-1 and t.
Joining cells to vectors directly would shuffle each cell three times per neighbour entry, and then again to
group them. Instead, a monitor's cells are packed into *strips*: arrays of sixty steps, prefixed with an
overlap of the few preceding steps. Only strips are joined to the targets, giving one *block* of five strips
per target and hour, and vectors are read from blocks by index without another shuffle. No group is larger
than one strip, regardless of the length of a monitor's history.

Join any other per-target data, such as the model, at the block level: the functions
that explode blocks pass extra columns through.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    first,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from flowcast.functions import clock
from flowcast.functions.binding import let
from flowcast.functions.clock import TimeRange
from flowcast.functions.speed import cell_speed, speed_class
from flowcast.operators.relations import explode_neighbours, join_to_targets
from flowcast.settings import (
    DEFAULT_SPEED,
    NUM_FEATURES,
    HISTORY_LENGTH,
    NUM_NEIGHBOURS,
    SPLIT_SEED,
    TEST_SHARE,
)

BLOCK_STEPS = 60
BLOCK_KEYS = ["target_id", "block_start"]
EXAMPLE_KEYS = ["target_id", "label_minute"]

_SPLIT_RESOLUTION = 1_000_000


@dataclass(frozen=True)
class Timing:
    """Cell duration and forecast horizon (the time from the latest feature to the label).

    With ``day_ends``, intended for one-minute cells, the first strips of each date also have that date's
    last minutes appended after their sixty steps. This is required by ``same_day`` layouts.
    """

    step_minutes: int = 1
    horizon_minutes: int = 1
    day_ends: bool = False

    def __post_init__(self) -> None:
        if (
            not 0 < self.step_minutes <= self.horizon_minutes
            or self.horizon_minutes % self.step_minutes
        ):
            raise ValueError(
                "the horizon must be a positive multiple of the cell length"
            )

    @property
    def horizon_steps(self) -> int:
        """Number of steps from the latest feature to the label."""
        return self.horizon_minutes // self.step_minutes

    @property
    def reach(self) -> int:
        """Number of steps from the oldest feature to the label."""
        return self.horizon_steps + HISTORY_LENGTH - 1

    @property
    def step_seconds(self) -> int:
        """Cell duration in seconds."""
        return self.step_minutes * clock.MINUTE


NEXT_MINUTE = Timing()
ANY_LAYOUT = Timing(day_ends=True)


@dataclass(frozen=True)
class FeatureLayout:
    """Ordering and lookup rules for the minutes of a feature vector.

    With ``same_day``, lookups wrap around within the request date, as in a store that is read
    one day at a time: 00:00 then follows 23:59 of the same date.
    """

    newest_first: bool = False
    same_day: bool = False

    def indexes(self, latest_index: str = "step") -> list[str]:
        """Return SQL expressions for the strip index of each minute in a vector, in feature order."""
        lags = (
            range(HISTORY_LENGTH)
            if self.newest_first
            else reversed(range(HISTORY_LENGTH))
        )
        indexes = [f"{latest_index} - {lag}" for lag in lags]
        if not self.same_day:
            return indexes
        overlap = ANY_LAYOUT.reach
        is_day_start = f"unix_seconds(block_start) % {clock.DAY} = 0"
        return [
            f"{index} + IF({index} < {overlap} AND {is_day_start}, {overlap + BLOCK_STEPS}, 0)"
            for index in indexes
        ]

    def needs(self, query_range: TimeRange | None) -> TimeRange | None:
        """Return the time range to build blocks for, extended to the end of the day if lookups wrap at midnight."""
        if (
            query_range is None
            or not self.same_day
            or query_range.widened(before=HISTORY_LENGTH - 1).first.date()
            == query_range.last.date()
        ):
            return query_range
        return TimeRange(query_range.first, query_range.whole_days().last)


TRAINING_LAYOUT = FeatureLayout()
LEGACY_SERVING_LAYOUT = FeatureLayout(newest_first=True, same_day=True)


def get_lookback_label_range(run_time: datetime, lookback_minutes: int) -> TimeRange:
    """Return the label minute range of the examples fully within the lookback window before ``run_time``."""
    if lookback_minutes < NEXT_MINUTE.reach:
        raise ValueError(
            f"a lookback must be at least {NEXT_MINUTE.reach} minutes long to hold an example"
        )
    last_minute = run_time.replace(second=0, microsecond=0)
    return TimeRange(
        last_minute - timedelta(minutes=lookback_minutes - NEXT_MINUTE.reach),
        last_minute,
    )


def build_monitor_strips(
    cells: DataFrame, timing: Timing = NEXT_MINUTE, value: Column | None = None
) -> DataFrame:
    """Return one row per monitor and ``block_start``, with a ``strip`` array of step values (null if missing).

    Index ``timing.reach`` is the block's first step. ``value`` defaults to the cell's speed.
    """
    keys = ["monitor_id", "block_start"]
    value = cell_speed().cast("float") if value is None else value
    indexed_cells = _assign_cells_to_strips(
        cells.withColumn("value", value), timing
    ).select(*keys, "index", "value")
    strip_length = timing.reach + BLOCK_STEPS + (timing.reach if timing.day_ends else 0)
    if isinstance(indexed_cells.schema["value"].dataType, NumericType):
        # One aggregate per step uses codegen and is four times as fast as collect_list, but needs a numeric type.
        strip = _array_expr(
            f"max(value) FILTER (WHERE index = {index})"
            for index in range(strip_length)
        )
    else:
        value_by_index = expr("map_from_entries(collect_list(struct(index, value)))")
        indexes = sequence(lit(0), lit(strip_length - 1))
        strip = let(
            value_by_index,
            lambda values: transform(indexes, lambda index: values[index]),
        )
    # Cells are unique, so partial aggregation before this shuffle would not help.
    return indexed_cells.repartition(*keys).groupBy(*keys).agg(strip.alias("strip"))


def build_target_blocks(
    cells: DataFrame,
    targets: DataFrame,
    timing: Timing = NEXT_MINUTE,
    value: Column | None = None,
) -> DataFrame:
    """Return one row per target and ``block_start``, with its monitors' ``strips`` in neighbour order."""
    strips = _array_expr(
        f"first(strip) FILTER (WHERE pos = {pos})" for pos in range(NUM_NEIGHBOURS)
    )
    target_strips = join_to_targets(
        build_monitor_strips(cells, timing, value),
        targets.select("target_id", "self_pos", "neighbours"),
    )
    return target_strips.groupBy(*BLOCK_KEYS).agg(
        first("self_pos").alias("self_pos"), strips.alias("strips")
    )


def build_examples(
    blocks: DataFrame,
    timing: Timing = NEXT_MINUTE,
    default: str | float = DEFAULT_SPEED,
) -> DataFrame:
    """Build one labelled example per target cell. ``default``, a speed or a column name, fills missing cells.

    Adds ``label_minute``, ``label_speed`` and its class ``label``; ``features``; ``observed``, the same
    vector with nulls for missing cells; and ``guess``, the persistence baseline, which is the class of
    the target's own latest feature.
    """
    latest_index = f"step - {timing.horizon_steps}"
    slots = _slots(*TRAINING_LAYOUT.indexes(latest_index))
    label_speed = expr("double(strips[self_pos][step])")
    columns = {
        "label_speed": label_speed,
        "label": speed_class(label_speed),
        "guess": speed_class(
            expr(_fill_null_sql(f"strips[self_pos][{latest_index}]", default))
        ),
        "observed": _array_expr(f"double({slot})" for slot in slots),
        "features": _array_expr(_fill_null_sql(slot, default) for slot in slots),
    }
    labelled = _explode_steps(blocks, timing, "label_minute").filter(
        label_speed.isNotNull()
    )
    return labelled.withColumns(columns).drop("strips", "step")


def build_feature_vectors(blocks: DataFrame) -> DataFrame:
    """Build ``features`` for every ``minute`` in which at least one of a target's monitors has a cell."""
    return (
        _explode_active_steps(blocks, "minute")
        .withColumn("features", _build_feature_vector(TRAINING_LAYOUT))
        .drop("strips", "step")
    )


def lookup_feature_vectors(
    queries: DataFrame, blocks: DataFrame, layouts: Mapping[str, FeatureLayout]
) -> DataFrame:
    """Add a vector column per named layout to distinct pairs of ``target_id`` and ``minute``.

    At most sixty queries join to each block. A ``same_day`` layout requires blocks built with ``ANY_LAYOUT``.
    """
    vectors = [
        _build_feature_vector(layout).alias(name) for name, layout in layouts.items()
    ]
    return _join_blocks(queries, blocks).select(*queries.columns, *vectors)


def with_observed_feature_count(queries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``real_features``, the non-null feature count, to distinct pairs of ``target_id`` and ``minute``."""
    return _join_blocks(queries, blocks).select(
        *queries.columns, _count_observed_features("step")
    )


def compute_coverage(blocks: DataFrame) -> DataFrame:
    """Compute the ``has_label`` flag and the ``real_features`` count for every ``label_minute`` of a block."""
    has_label = expr("strips[self_pos][step] IS NOT NULL AS has_label")
    return _explode_steps(blocks, NEXT_MINUTE, "label_minute").select(
        *EXAMPLE_KEYS, has_label, _count_observed_features("step - 1")
    )


def get_road_segment_values(blocks: DataFrame) -> DataFrame:
    """Return the ``values`` of a target's five monitors for every ``cell_minute`` in which any has a cell."""
    return (
        _explode_active_steps(blocks, "cell_minute")
        .withColumn("values", _array_expr(_slots("step")))
        .drop("strips", "step")
    )


def pair_consecutive_values(cells: DataFrame, value: Column) -> DataFrame:
    """Return ``monitor_id`` and the ``earlier`` and ``later`` values for each pair of cells one minute apart."""
    steps = _explode_steps(
        build_monitor_strips(cells, NEXT_MINUTE, value), NEXT_MINUTE, "cell_minute"
    )
    return steps.selectExpr(
        "monitor_id", "strip[step - 1] AS earlier", "strip[step] AS later"
    ).dropna()


def find_affected_blocks(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the ``target_id`` and ``block_start`` of each block that contains any of the cells."""
    strip_keys = (
        _assign_cells_to_strips(cells, NEXT_MINUTE)
        .select("monitor_id", "block_start")
        .distinct()
    )
    return join_to_targets(strip_keys, targets).select(*BLOCK_KEYS).distinct()


def find_required_hours(
    queries: DataFrame, targets: DataFrame, timing: Timing = NEXT_MINUTE
) -> DataFrame:
    """Return each ``monitor_id`` and ``hour`` needed for the vectors and examples at a ``target_id`` and ``minute``."""
    oldest_minute = clock.add_minutes("minute", -timing.reach)
    minutes = [col("minute"), oldest_minute]
    if timing.day_ends:
        minutes.append(
            when(
                clock.minute_of_day("minute") < timing.reach,
                clock.add_seconds(oldest_minute, clock.DAY),
            )
        )
    hour = explode(
        array(*[clock.period_start(minute, clock.HOUR) for minute in minutes])
    ).alias("hour")
    target_hours = queries.select("target_id", hour).dropna().distinct()
    return target_hours.join(explode_neighbours(targets), "target_id").select(
        "monitor_id", "hour"
    )


def feature_columns(vector_col: str = "features") -> list[Column]:
    """Expand a feature vector into the columns ``x0`` to ``x14``."""
    return [expr(f"{vector_col}[{slot}] AS x{slot}") for slot in range(NUM_FEATURES)]


def is_held_out(test_fraction: float = TEST_SHARE, seed: int = SPLIT_SEED) -> Column:
    """Flag test examples by hashing their key, so the split is deterministic across row orders and retries."""
    bucket = pmod(xxhash64(lit(seed), *EXAMPLE_KEYS), lit(_SPLIT_RESOLUTION))
    return bucket < test_fraction * _SPLIT_RESOLUTION


def _assign_cells_to_strips(cells: DataFrame, timing: Timing) -> DataFrame:
    """Return one row per cell and containing strip, with the strip's ``block_start`` and the cell's ``index``."""
    block_seconds = BLOCK_STEPS * timing.step_seconds
    offset_seconds = _seconds_into_block("cell_minute", timing)
    base_index = f"int({offset_seconds} DIV {timing.step_seconds}) + {timing.reach}"
    num_blocks = (BLOCK_STEPS - 1 + timing.reach) // BLOCK_STEPS + 1
    index_by_shift = {
        n * block_seconds: f"{base_index} - {n * BLOCK_STEPS}"
        for n in range(num_blocks)
    }
    if timing.day_ends:
        is_day_end = f"pmod(unix_seconds(cell_minute), {clock.DAY}) >= {clock.DAY - timing.reach * timing.step_seconds}"
        index_by_shift[block_seconds - clock.DAY] = (
            f"IF({is_day_end}, {base_index} + {timing.reach}, -1)"
        )
    stack_args = ", ".join(
        f"timestamp_seconds(unix_seconds(cell_minute) - {offset_seconds} + {shift}), {index}"
        for shift, index in index_by_shift.items()
    )
    return cells.selectExpr(
        "*", f"stack({len(index_by_shift)}, {stack_args}) AS (block_start, index)"
    ).filter("index >= 0")


def _join_blocks(queries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Left join each query to its block's ``strips`` and add ``step``, its index into them."""
    position_cols = {
        "block_start": clock.period_start("minute", BLOCK_STEPS * clock.MINUTE),
        "step": expr(
            f"int({_seconds_into_block('minute', NEXT_MINUTE)} DIV {clock.MINUTE}) + {NEXT_MINUTE.reach}"
        ),
    }
    return queries.withColumns(position_cols).join(
        blocks.select(*BLOCK_KEYS, "strips"), BLOCK_KEYS, "left"
    )


def _count_observed_features(latest_index: str) -> Column:
    non_null_flags = (
        f"int({slot} IS NOT NULL)"
        for slot in _slots(*TRAINING_LAYOUT.indexes(latest_index))
    )
    return expr(" + ".join(non_null_flags)).alias("real_features")


def _seconds_into_block(time_col: str, timing: Timing) -> str:
    return f"pmod(unix_seconds({time_col}), {BLOCK_STEPS * timing.step_seconds})"


def _explode_steps(blocks: DataFrame, timing: Timing, time_col: str) -> DataFrame:
    """Explode blocks into one row per step, with the index in ``step`` and the timestamp in ``time_col``."""
    step = expr(f"explode(sequence({timing.reach}, {timing.reach + BLOCK_STEPS - 1}))")
    step_time = expr(
        f"timestamp_seconds(unix_seconds(block_start) + (step - {timing.reach}) * {timing.step_seconds}L)"
    )
    return (
        blocks.withColumn("step", step)
        .withColumn(time_col, step_time)
        .drop("block_start")
    )


def _explode_active_steps(blocks: DataFrame, time_col: str) -> DataFrame:
    return _explode_steps(blocks, NEXT_MINUTE, time_col).filter(
        f"coalesce({', '.join(_slots('step'))}) IS NOT NULL"
    )


def _slots(*indexes: str) -> list[str]:
    return [
        f"strips[{pos}][{index}]" for index in indexes for pos in range(NUM_NEIGHBOURS)
    ]


def _fill_null_sql(slot: str, default: str | float) -> str:
    return f"coalesce(double({slot}), double({default}))"


def _build_feature_vector(layout: FeatureLayout) -> Column:
    return _array_expr(
        _fill_null_sql(slot, DEFAULT_SPEED) for slot in _slots(*layout.indexes())
    )


def _array_expr(elements: Iterable[str]) -> Column:
    return expr(f"array({', '.join(elements)})")
