"""Jobs that maintain, export and audit the store of minute cells."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lead,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    substring_index,
    to_json,
    when,
    zeroifnull,
)

from flowcast.functions import clock
from flowcast.functions.clock import TimeRange
from flowcast.functions.speed import is_congested, road_status, speed_class
from flowcast.inputs import Inputs
from flowcast.operators.cells import (
    CELL_KEYS,
    arrival_cells,
    is_valid_cell,
    latest_write_aggs,
    packed_key,
    sums,
    cell_total_aggs,
    unpack_writes,
)
from flowcast.operators.relations import join_to_targets
from flowcast.settings import DEFAULT_SPEED
from flowcast.sources.folders import (
    append_missing,
    cached,
    exists,
    repartition_for_write,
    materialize,
    resolve_output_dir,
    scratch_tables,
    write_table,
)
from flowcast.sources.stores import CELL_STORE, long_term_cells
from flowcast.sources.tables import CELL_VERSIONS, CELL_WRITES

_GRAINS = {"quarter_hour": clock.QUARTER_HOUR, "hour": clock.HOUR, "day": clock.DAY}


def compact_cell_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the log of packed writes into the ``typed_cells`` table, partitioned by date.

    Each cell comes from its latest well-formed write, and ``versions`` counts such writes. Malformed
    writes are quarantined in ``malformed_writes`` with a reason.
    """
    output_root = resolve_output_dir(spark, output_dir)
    writes = CELL_WRITES.read(spark, data_dir)
    malformed = when(
        col("reason").isNotNull(), struct(*writes.columns, "reason")
    ).alias("malformed")
    count_aggs = count_distinct("write_id").alias("versions"), count("*").alias(
        "copies"
    )
    with cached(
        unpack_writes(writes)
        .groupBy(*CELL_KEYS, malformed)
        .agg(*latest_write_aggs(), *count_aggs)
    ) as aggregated:
        copies = explode(sequence(lit(1), "copies"))
        quarantined = (
            aggregated.filter(col("malformed").isNotNull())
            .withColumn("copy", copies)
            .select("malformed.*")
        )
        write_table(quarantined, f"{output_root}/malformed_writes")
        cells = (
            aggregated.filter(col("malformed").isNull())
            .withColumn("cell_date", clock.format_date("cell_minute"))
            .select(
                *CELL_KEYS,
                "cell_date",
                "speed_sum",
                "car_count",
                "write_id",
                "versions",
            )
        )
        return write_table(cells, f"{output_root}/typed_cells", ["cell_date"])


def backfill_cell_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zone: str | None = None,
) -> DataFrame:
    """Replay the retained topic and upsert the rebuilt cells into the ``cells`` table.

    A replayed cell fully overwrites the stored one, so pass ``zone`` if the store is keyed by local time.
    Only days with replayed cells are written to, and an interrupted run can be safely restarted. Returns
    all cells with the ``action`` applied to each.
    """
    inputs = Inputs(spark, data_dir, zone=zone)
    output_root = resolve_output_dir(spark, output_dir)
    replayed = replay_into_store(inputs, output_root)
    existing = inputs.cells(TimeRange.of(replayed, "cell_minute")).select(
        *CELL_KEYS, lit("replaced").alias("action")
    )
    actions = (
        replayed.select(*CELL_KEYS)
        .join(existing, CELL_KEYS, "left")
        .fillna({"action": "inserted"})
    )
    return (
        CELL_STORE.open(spark, output_root)
        .read()
        .join(actions, CELL_KEYS, "left")
        .fillna({"action": "kept"})
    )


def replay_into_store(inputs: Inputs, store_dir: str) -> DataFrame:
    """Seed ``cells`` in ``store_dir`` with the stored cells, then upsert and return those rebuilt from the topic."""
    store = CELL_STORE.open(inputs.spark, store_dir)
    store.insert(inputs.cells())
    replayed = materialize(arrival_cells(inputs.readings()))
    store.upsert(replayed)
    return replayed


def consolidate_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cells_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Compact the incremental cell versions written by ingestion into ``long_term_cells``, and return that table.

    Versions come from ``cell_versions`` or, starting at ``since``, from the ingest job's ``cells_dir``, which
    is not modified. The latest valid version fully overwrites each cell; invalid ones go to ``unsound_versions``.
    The first run seeds the table from ``cell_writes`` in ``data_dir``, if present. Later runs rewrite only the
    days with changed cells. The output directory can be passed to other jobs as their ``cells_dir``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    table = long_term_cells(spark, output_root)
    if cells_dir is None:
        versions = CELL_VERSIONS.read(spark, data_dir)
    else:
        versions = CELL_STORE.open(spark, cells_dir).history(
            since and TimeRange.since(since)
        )
    invalid_versions = versions.filter(~is_valid_cell()).distinct()
    append_missing(
        invalid_versions, f"{output_root}/unsound_versions", [*CELL_KEYS, "version_id"]
    )
    latest_versions = (
        versions.filter(is_valid_cell())
        .withColumnRenamed("version_id", "write_id")
        .groupBy(*CELL_KEYS)
        .agg(*latest_write_aggs(), count_distinct("write_id").alias("versions"))
        .drop("write_id")
    )
    with scratch_tables(spark) as checkpoint:
        changed = checkpoint(latest_versions)
        if table.exists():
            changed = checkpoint(
                changed.join(table.in_days_of(changed), changed.columns, "left_anti")
            )
            if changed.isEmpty():
                return table.read()
            existing = table.in_days_of(changed)
        elif exists(spark, CELL_WRITES.path(data_dir)):
            existing = (
                Inputs(spark, data_dir)
                .cells()
                .drop("speed")
                .withColumn("versions", lit(0))
            )
        else:
            existing = table.read()
        table.replace_days(
            changed.unionByName(existing.join(changed, CELL_KEYS, "left_anti"))
        )
    return table.read()


def cell_speed_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's mean speed, speed class and congestion status."""
    cells = (
        Inputs(spark, data_dir)
        .cells()
        .withColumn("speed_class", speed_class(col("speed")))
    )
    return cells.select(
        *CELL_KEYS,
        "speed",
        "speed_class",
        road_status(col("speed_class")).alias("status"),
    )


def cell_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each monitor's cells into totals per quarter hour, hour and day.

    The cells are scanned once: hourly and daily totals are aggregated from the quarter-hour totals.
    """
    quarter_hour_totals = (
        Inputs(spark, data_dir)
        .cells()
        .groupBy(
            "monitor_id",
            clock.period_start("cell_minute", clock.QUARTER_HOUR).alias("quarter"),
        )
        .agg(
            count("*").alias("cells"),
            *cell_total_aggs(),
            count_if(is_congested(col("speed"))).alias("congested_cells"),
        )
    )
    mean_speed = (F.sum("speed_sum") / F.sum("car_count")).alias("mean_speed")
    return (
        quarter_hour_totals.select(
            "*", inline(clock.enclosing_periods("quarter", _GRAINS))
        )
        .groupBy("monitor_id", "grain", "period_start")
        .agg(*sums("cells"), *cell_total_aggs(), mean_speed, *sums("congested_cells"))
    )


def neighbour_day_slice(
    spark: SparkSession, data_dir: str, day: date = date(2024, 5, 14)
) -> DataFrame:
    """Return one day's cells for each position in each usable target's neighbour list. Only that day is read."""
    inputs = Inputs(spark, data_dir)
    targets = inputs.targets()
    midnight = datetime.combine(day, time.min)
    cells = inputs.cells(TimeRange(midnight, midnight).whole_days(), needed_by=targets)
    return join_to_targets(cells, targets).select(
        "target_id",
        "pos",
        clock.format_time_of_day("cell_minute").alias("cell_field"),
        "monitor_id",
        "speed_sum",
        "car_count",
    )


def export_day_hashes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one JSON document per monitor and day, like ``{"1731":"212_4"}``, for a key/value store.

    The documents are written as JSON lines to ``day_hashes``, partitioned by date.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/day_hashes"
    entry = struct(
        clock.format_time_of_day("cell_minute"),
        concat_ws("_", "speed_sum", "car_count"),
    )
    document = to_json(map_from_entries(sort_array(collect_list(entry))))
    hashes = (
        Inputs(spark, data_dir)
        .cells()
        .groupBy(packed_key().alias("cell_key"))
        .agg(count("*").alias("fields"), document.alias("document"))
        .withColumn("cell_date", substring_index("cell_key", "_", 1))
    )
    repartition_for_write(hashes, ["cell_date"]).write.partitionBy("cell_date").json(
        path
    )
    return spark.read.schema(hashes.schema).json(path).drop("cell_date")


def reconcile_store_with_topic(
    spark: SparkSession,
    data_dir: str,
    first_minute: datetime = datetime(2024, 5, 15, 23, 31),
    last_minute: datetime = datetime(2024, 5, 16, 0, 30),
    zone: str | None = None,
) -> DataFrame:
    """Reconcile each monitor's stored cells with cells recomputed from the topic, over a time range both cover.

    If ``zone`` is given, the store's keys and the range bounds are interpreted as local time in that zone.
    """
    inputs = Inputs(spark, data_dir, zone=zone)
    time_range = TimeRange(first_minute, last_minute)
    measures = struct("speed_sum", "car_count")
    recomputed = arrival_cells(
        inputs.readings().filter(time_range.widened(before=1).covers("logged_at"))
    )
    topic_cells = recomputed.filter(time_range.covers("cell_minute")).select(
        *CELL_KEYS, measures.alias("topic")
    )
    store_cells = inputs.cells(time_range).select(*CELL_KEYS, measures.alias("store"))
    store, topic = col("store"), col("topic")
    return (
        store_cells.join(topic_cells, CELL_KEYS, "full")
        .groupBy("monitor_id")
        .agg(
            count_if(store == topic).alias("matching"),
            count_if(store != topic).alias("differing"),
            count_if(topic.isNull()).alias("store_only"),
            count_if(store.isNull()).alias("topic_only"),
            F.sum(
                zeroifnull(topic["car_count"]) - zeroifnull(store["car_count"])
            ).alias("car_gap"),
        )
    )


def fill_missing_minutes(
    spark: SparkSession, data_dir: str, default_speed: float = DEFAULT_SPEED
) -> DataFrame:
    """Fill gaps in each monitor's daily series, returning both default-filled and forward-filled speeds."""
    day_window = Window.partitionBy(
        "monitor_id", clock.period_start("cell_minute", clock.DAY)
    ).orderBy("cell_minute")
    next_cell_minute = coalesce(
        lead("cell_minute").over(day_window), clock.add_minutes("cell_minute", 1)
    )
    return (
        Inputs(spark, data_dir)
        .cells()
        .withColumn(
            "holes",
            clock.minutes_between("cell_minute", next_cell_minute).cast("int") - 1,
        )
        .withColumn("age_minutes", explode(sequence(lit(0), "holes")))
        .select(
            "monitor_id",
            clock.add_minutes("cell_minute", col("age_minutes")).alias("cell_minute"),
            when(col("age_minutes") == 0, col("speed"))
            .otherwise(default_speed)
            .alias("default_speed"),
            col("speed").alias("carried_speed"),
            "age_minutes",
        )
    )
