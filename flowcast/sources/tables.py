"""The input tables and their declared schemas.

Each table is stored as the Parquet file or directory ``<data_dir>/<name>.parquet``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """Name and schema of an input table."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


SENSOR_MESSAGES = Table(
    "sensor_messages",
    "offset_no bigint, partition_no int, topic string, msg_key string, payload string, "
    "sent_at timestamp, logged_at timestamp",
)
SPEED_READINGS = Table(
    "speed_readings",
    "reading_id bigint, monitor_no bigint, speed int, read_at timestamp",
)
CELL_WRITES = Table(
    "cell_writes",
    "write_id bigint, cell_key string, cell_field string, cell_value string, written_at timestamp",
)
MONITOR_RELATIONS = Table(
    "monitor_relations", "target_id string, neighbours array<string>"
)
SAVED_MODELS = Table(
    "saved_models",
    "model_path string, num_features int, num_classes int, weights array<double>, saved_at timestamp",
)
MODEL_REGISTRY = Table(
    "model_registry",
    "publish_id bigint, target_id string, model_path string, published_at timestamp",
)
FORECAST_REQUESTS = Table(
    "forecast_requests", "request_id bigint, request_time string, target_id string"
)
FORECAST_WRITES = Table(
    "forecast_writes",
    "write_id bigint, request_time string, target_id string, class_text string, written_at timestamp",
)
GATEWAY_UPLOADS = Table(
    "gateway_uploads",
    "upload_id bigint, shape string, body string, received_at timestamp",
)
MODEL_FILES = Table(
    "model_files",
    "record_id bigint, folder string, file_name string, line string, "
    "weights struct<type:int,size:int,indices:array<int>,values:array<double>>, intercept double, threshold double",
)
DAY_HASHES = Table(
    "day_hashes",
    "dump_id bigint, hash_key string, document string, dumped_at timestamp",
)
CELL_VERSIONS = Table(
    "cell_versions",
    "version_id bigint, batch_no int, monitor_id string, cell_minute timestamp, speed_sum bigint, car_count bigint",
)

ALL_TABLES = (
    SENSOR_MESSAGES,
    SPEED_READINGS,
    CELL_WRITES,
    MONITOR_RELATIONS,
    SAVED_MODELS,
    MODEL_REGISTRY,
    FORECAST_REQUESTS,
    FORECAST_WRITES,
    GATEWAY_UPLOADS,
    MODEL_FILES,
    DAY_HASHES,
    CELL_VERSIONS,
)
