"""Cleaned views over a data directory, used as job inputs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from flowcast.functions import clock
from flowcast.functions.clock import TimeRange
from flowcast.functions.speed import cell_speed
from flowcast.operators.cells import CELL_KEYS, get_latest_cells, well_formed_writes
from flowcast.operators.features import (
    NEXT_MINUTE,
    Timing,
    build_examples,
    find_required_hours,
    build_target_blocks,
)
from flowcast.operators.forecasts import with_request_minute
from flowcast.operators.messages import convert_to_timezone, get_valid_readings
from flowcast.operators.relations import (
    prefilter_by_hours,
    prefilter_by_monitors,
    usable_targets,
)
from flowcast.operators.scoring import get_registered_models
from flowcast.sources import folders, tables
from flowcast.sources.day_table import DatePartitionedTable
from flowcast.sources.folders import Materializer, materialize
from flowcast.sources.keyed_table import KeyedTable
from flowcast.sources.model_store import ModelStore
from flowcast.sources.stores import CELL_STORE, long_term_cells


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables in ``data_dir``.

    ``cells_dir`` and ``models_dir`` are used to chain jobs. They point to the output directories of an ingest job
    and a training job, whose cells and registry then override those in ``data_dir``. If ``data_dir`` has no
    ``cell_writes``, it may itself be the ingest output directory. If ``zone`` is set, message timestamps are
    converted to local time in that zone, as required by stores keyed by local time.
    """

    spark: SparkSession
    data_dir: str
    cells_dir: str | None = None
    models_dir: str | None = None
    zone: str | None = None

    def table(self, table: tables.Table) -> DataFrame:
        """Read a raw input table."""
        return table.read(self.spark, self.data_dir)

    def readings(self) -> DataFrame:
        """Return the valid readings decoded from the topic's messages."""
        return get_valid_readings(
            convert_to_timezone(self.table(tables.SENSOR_MESSAGES), self.zone)
        )

    def writes(self, time_range: TimeRange | None = None) -> DataFrame:
        """Return the well-formed cell writes, including updates and duplicates."""
        return well_formed_writes(self.table(tables.CELL_WRITES), time_range)

    def cells(
        self, time_range: TimeRange | None = None, needed_by: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest cells with ``speed``. Monitors not listed by the ``needed_by`` targets may be pruned."""
        store = self._cell_store()
        df = self.writes(time_range) if store is None else store.read(time_range)
        df = df if needed_by is None else prefilter_by_monitors(df, needed_by)
        return (get_latest_cells(df) if store is None else df).withColumn(
            "speed", cell_speed()
        )

    def reported_minutes(self) -> DataFrame:
        """Return the cell keys, possibly with duplicates. Unlike :meth:`cells`, this requires no shuffle."""
        store = self._cell_store()
        return (self.writes() if store is None else store.history()).select(*CELL_KEYS)

    def targets(self) -> DataFrame:
        """Return the usable targets."""
        return usable_targets(self.table(tables.MONITOR_RELATIONS))

    def blocks(
        self,
        time_range: TimeRange | None = None,
        timing: Timing = NEXT_MINUTE,
        value: Column | None = None,
    ) -> DataFrame:
        """Build target blocks of speeds or ``value``, with enough lookback for examples and vectors in ``time_range``."""
        targets = self.targets()
        cells = self.cells(
            time_range and time_range.widened(before=timing.reach), needed_by=targets
        )
        return build_target_blocks(cells, targets, timing, value)

    def asked_writes(
        self,
        request_keys: DataFrame,
        timing: Timing = NEXT_MINUTE,
        keep: Materializer = materialize,
    ) -> DataFrame:
        """Filter writes to the monitor-hours required by each ``target_id`` and ``minute``, without shuffling them."""
        required_hours = keep(find_required_hours(request_keys, self.targets(), timing))
        store = self._cell_store()
        time_range = (
            TimeRange.of(required_hours, "hour") or TimeRange(clock.EPOCH, clock.EPOCH)
        ).widened(after=59)
        writes = (
            self.writes(time_range)
            if store is None
            else store.history(time_range).withColumnRenamed("version_id", "write_id")
        )
        return prefilter_by_hours(writes, required_hours)

    def asked_blocks(
        self,
        request_keys: DataFrame,
        timing: Timing = NEXT_MINUTE,
        keep: Materializer = materialize,
    ) -> DataFrame:
        """Build blocks that are complete for each ``target_id`` and ``minute``, using only :meth:`asked_writes`."""
        return build_target_blocks(
            get_latest_cells(self.asked_writes(request_keys, timing, keep)),
            self.targets(),
            timing,
        )

    def examples(
        self, label_range: TimeRange | None = None, per_target: DataFrame | None = None
    ) -> DataFrame:
        """Build examples, optionally filtered to label minutes in ``label_range`` and joined to ``per_target``."""
        blocks = self.blocks(label_range)
        examples = build_examples(
            blocks if per_target is None else blocks.join(per_target, "target_id")
        )
        return (
            examples
            if label_range is None
            else examples.filter(label_range.covers("label_minute"))
        )

    def registry(self) -> DataFrame:
        """Read the model registry, a log of model publications."""
        if self.models_dir is None:
            return self.table(tables.MODEL_REGISTRY)
        return tables.MODEL_REGISTRY.read(self.spark, self.models_dir)

    def saved_models(self) -> DataFrame:
        """Read all saved models, including unusable ones."""
        if self.models_dir is None:
            return self.table(tables.SAVED_MODELS)
        return ModelStore(self.spark, self.models_dir, base=self.data_dir).models()

    def models(self, *extra_columns: str) -> DataFrame:
        """Return the current model for each target that has one, with ``extra_columns`` from the saved models."""
        return get_registered_models(
            self.registry(), self.saved_models(), *extra_columns
        )

    def served_targets(self) -> DataFrame:
        """Left join the usable targets to their current model. Model columns are null for targets without one."""
        return self.targets().join(self.models(), "target_id", "left")

    def requests(self) -> DataFrame:
        """Return the distinct forecast requests with their parsed time."""
        return with_request_minute(self.table(tables.FORECAST_REQUESTS)).distinct()

    def questions(self) -> DataFrame:
        """Return each request's ``target_id`` and ``minute``, keeping duplicates to avoid the shuffle in :meth:`requests`."""
        return with_request_minute(self.table(tables.FORECAST_REQUESTS)).select(
            "target_id", "minute"
        )

    def _cell_store(self) -> KeyedTable | DatePartitionedTable | None:
        """Return the ingested or consolidated cell store, or None if cells should be read from the write log."""
        if self.cells_dir is None and folders.exists(
            self.spark, tables.CELL_WRITES.path(self.data_dir)
        ):
            return None
        store_dir = self.data_dir if self.cells_dir is None else self.cells_dir
        live_store = CELL_STORE.open(self.spark, store_dir)
        long_term_store = long_term_cells(self.spark, store_dir)
        for store in (live_store, long_term_store):
            if store.exists():
                return store
        if self.cells_dir is None or not folders.exists(self.spark, store_dir):
            raise FileNotFoundError(f"{store_dir} holds no cells")
        return live_store
