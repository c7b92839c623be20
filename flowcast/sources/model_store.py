"""Saved models and the registry that maps each target to its model.

Each model is one row of the ``saved_models`` table, keyed by the path ``models/<target>_<yyyyMMddHHmmss>``.
This lets millions of models be written and loaded with ordinary scans and joins rather than one by one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

from flowcast.functions import clock
from flowcast.settings import NUM_CLASSES, NUM_FEATURES
from flowcast.sources import folders
from flowcast.sources.tables import MODEL_REGISTRY, SAVED_MODELS, Table


def model_path(time_col: str) -> Column:
    """Build a model's path from ``target_id`` and the training time in ``time_col``."""
    return concat(
        lit("models/"), "target_id", lit("_"), clock.format_compact_timestamp(time_col)
    )


@dataclass(frozen=True)
class ModelStore:
    """The models and registry in ``folder``, layered over an optional ``base`` store.

    ``base`` is read-only: its models are read in place, and its registry, which must receive no further
    entries, is copied along with the first new ones. Repeating the last publish is a no-op.
    """

    spark: SparkSession
    folder: str
    base: str | None = None

    def models(self) -> DataFrame:
        """Return all saved models."""
        return self._own(SAVED_MODELS).unionByName(
            self._only_in_base(SAVED_MODELS, "model_path")
        )

    def registry(self) -> DataFrame:
        """Return all registry entries."""
        return self._own(MODEL_REGISTRY).unionByName(self._entries_to_copy())

    def save(self, fitted_df: DataFrame) -> None:
        """Save rows of ``target_id``, ``run_time`` and ``weights`` under their timestamped paths.

        Saved models are immutable: different weights for a path already in ``folder`` raise an error.
        """
        models = fitted_df.select(
            model_path("run_time").alias("model_path"),
            lit(NUM_FEATURES).alias("num_features"),
            lit(NUM_CLASSES).alias("num_classes"),
            "weights",
            col("run_time").alias("saved_at"),
        )
        if folders.exists(self.spark, SAVED_MODELS.path(self.folder)):
            existing_df = self._own(SAVED_MODELS).select(
                "model_path", struct("weights").alias("saved")
            )
            conflict_error = raise_error(
                concat(lit("another model is already saved as "), "model_path")
            )
            is_new = when(col("saved").isNull(), True).when(
                expr("saved.weights = weights"), False
            )
            models = (
                models.join(existing_df, "model_path", "left")
                .filter(is_new.otherwise(conflict_error))
                .drop("saved")
            )
        self._append(SAVED_MODELS, models)

    def register(self, entries: DataFrame) -> None:
        """Register rows of ``target_id``, ``model_path`` and ``published_at``; each target's newest becomes current.

        An existing entry is appended again only if that is needed to make it current, such as after a rollback.
        """
        registry = self.registry()
        columns = ["target_id", "model_path", "published_at"]
        last_id = registry.agg(F.max("publish_id")).first()[0] or 0
        existing_df = registry.withColumn("wanted", lit(False))
        incoming_df = entries.select(*columns, lit(True).alias("wanted"))
        window = Window.partitionBy("target_id")
        sort_key = struct("wanted", "published_at", "model_path")
        is_new = col("publish_id").isNull()
        is_superseded = (
            col("publish_id") < F.max("publish_id").over(window)
        ) | bool_or(is_new).over(window)
        # IDs only need to be unique and increase within a target, so no global sort is required.
        new_entries = (
            existing_df.unionByName(incoming_df, allowMissingColumns=True)
            .repartition("target_id")
            .groupBy(*columns)
            .agg(
                F.max("publish_id").alias("publish_id"),
                bool_or("wanted").alias("wanted"),
            )
            .withColumn(
                "needed",
                col("wanted")
                & (is_new | (sort_key == F.max(sort_key).over(window)) & is_superseded),
            )
            .filter("needed")
            .sortWithinPartitions("target_id", "published_at", "model_path")
            .select(
                (monotonically_increasing_id() + last_id + 1).alias("publish_id"),
                *columns
            )
        )
        self._append(MODEL_REGISTRY, self._entries_to_copy().unionByName(new_entries))

    def publish(self, fitted_df: DataFrame) -> None:
        """Save models and then register them, so that the registry never references a missing model."""
        self.save(fitted_df)
        self.register(
            fitted_df.withColumns(
                {"model_path": model_path("run_time"), "published_at": col("run_time")}
            )
        )

    def _read(self, table: Table, directory: str | None) -> DataFrame:
        if directory is not None and folders.exists(self.spark, table.path(directory)):
            return table.read(self.spark, directory)
        return folders.empty_dataframe(self.spark, table.schema)

    def _own(self, table: Table) -> DataFrame:
        return self._read(table, self.folder)

    def _only_in_base(self, table: Table, join_key: str) -> DataFrame:
        return self._read(table, self.base).join(
            self._own(table), join_key, "left_anti"
        )

    def _entries_to_copy(self) -> DataFrame:
        if folders.is_complete(self.spark, MODEL_REGISTRY.path(self.folder)):
            return folders.empty_dataframe(self.spark, MODEL_REGISTRY.schema)
        return self._only_in_base(MODEL_REGISTRY, "publish_id")

    def _append(self, table: Table, df: DataFrame) -> None:
        df.write.parquet(table.path(self.folder), "append")
