"""Logistic regression models in MLlib's format: a directory with a ``metadata`` line and a ``data`` Parquet row.

All model directories are read in one scan or written directly by tasks, since MLlib runs several jobs per model.
"""

import json
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.mllib.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    substr,
    url_decode,
)
from pyspark.sql.types import StructType

from flowcast.operators.shipping import register_pickle_by_value
from flowcast.settings import NUM_CLASSES, NUM_FEATURES
from flowcast.sources import folders
from flowcast.sources.task_files import resolve_filesystem, whole_file

register_pickle_by_value(__name__)

MODEL_CLASS = "org.apache.spark.mllib.classification.LogisticRegressionModel"
FORMAT_VERSION = "1.0"
METADATA_FILES = "metadata/part-"
DATA_FILES = "data/part-"
SPARSE, DENSE = 0, 1

_VECTOR_SCHEMA = (
    "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
)
_READ_BACK_SCHEMA = (
    "num_features int, num_classes int, weights array<double>, intercept double"
)


def read_model_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read the records of all models under ``directory`` into the ``model_files`` schema.

    ``folder`` is relative to the parent of ``directory``. Unreadable files are skipped.
    """
    root = folders.qualify_path(spark, directory)
    # Escape plus signs before decoding: they are literal in a file URI, unlike in a query string.
    decoded_uri = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    relative_path = substr(decoded_uri, lit(root.rindex("/") + 2))
    model_dir, file_name = (
        regexp_extract(relative_path, r"(?s)\A(.*)/([^/]+/[^/]+)\z", group)
        for group in (1, 2)
    )

    def read_records(prefix: str, file_format: str, schema: str) -> DataFrame:
        reader = spark.read.schema(schema).options(
            recursiveFileLookup=True, ignoreCorruptFiles=True
        )
        df = reader.load(root, file_format).filter(file_name.startswith(prefix))
        return df.select(model_dir.alias("folder"), file_name.alias("file_name"), "*")

    metadata_df = read_records(
        METADATA_FILES, "text", "value string"
    ).withColumnRenamed("value", "line")
    data_df = read_records(
        DATA_FILES,
        "parquet",
        f"weights {_VECTOR_SCHEMA}, intercept double, threshold double",
    )
    return metadata_df.unionByName(data_df, allowMissingColumns=True).withColumn(
        "record_id", monotonically_increasing_id()
    )


def write_model_folders(models: DataFrame, directory: str) -> DataFrame:
    """Save each row's ``weights`` under its ``folder_name`` and return the rows with the values read back.

    Files that already contain the same model are not rewritten.
    """
    passthrough_schema = models.drop("weights").schema
    write_partition = partial(
        _write_folders, folders.qualify_path(models.sparkSession, directory)
    )
    schema = StructType(
        [*passthrough_schema.toNullable(), *StructType.fromDDL(_READ_BACK_SCHEMA)]
    )
    return folders.materialize(
        folders.repartition_evenly(models, "folder_name").mapInArrow(
            write_partition, schema
        )
    )


def _write_folders(
    directory: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_filesystem(directory)
    field_types = {
        "num_features": pa.int32(),
        "num_classes": pa.int32(),
        "weights": pa.list_(pa.float64()),
    }
    for batch in batches:
        models = zip(batch["folder_name"].to_pylist(), batch["weights"])
        saved_models = [
            _write_folder(file_system, f"{root}/{name}", weights.as_py())
            for name, weights in models
        ]
        read_back = pa.RecordBatch.from_pylist(
            saved_models, pa.schema(field_types | {"intercept": pa.float64()})
        )
        passthrough = batch.drop_columns("weights")
        yield pa.record_batch(
            [*passthrough.columns, *read_back.columns],
            [*passthrough.column_names, *read_back.column_names],
        )


def _write_folder(
    file_system: FileSystem, model_dir: str, weights: list[float]
) -> dict:
    metadata = {
        "class": MODEL_CLASS,
        "version": FORMAT_VERSION,
        "numFeatures": NUM_FEATURES,
        "numClasses": NUM_CLASSES,
    }
    metadata_line = json.dumps(metadata, separators=(",", ":")).encode() + b"\n"
    saved_data = _write_if_changed(
        file_system,
        f"{model_dir}/{DATA_FILES}00000.parquet",
        _serialize_weights(weights),
    )
    saved_metadata = json.loads(
        _write_if_changed(
            file_system, f"{model_dir}/{METADATA_FILES}00000", metadata_line
        )
    )
    (record,) = (
        pq.ParquetFile(pa.BufferReader(saved_data)).read(use_threads=False).to_pylist()
    )
    return {
        "num_features": saved_metadata["numFeatures"],
        "num_classes": saved_metadata["numClasses"],
        "weights": record["weights"]["values"],
        "intercept": record["intercept"],
    }


def _write_if_changed(file_system: FileSystem, path: str, content: bytes) -> bytes:
    """Write a file unless it already has this content, then read it back."""

    def read_bytes() -> bytes:
        with file_system.open_input_file(path) as file:
            return file.read()

    if not file_system.get_file_info(path).is_file or read_bytes() != content:
        with whole_file(file_system, path) as file:
            file.write(content)
    return read_bytes()


def _serialize_weights(weights: list[float]) -> bytes:
    def list_of(element_type: pa.DataType) -> pa.DataType:
        return pa.list_(pa.field("element", element_type, nullable=False))

    vector_fields = {
        "size": pa.int32(),
        "indices": list_of(pa.int32()),
        "values": list_of(pa.float64()),
    }
    vector_type = pa.struct(
        [pa.field("type", pa.int8(), nullable=False), *vector_fields.items()]
    )
    # Spark reads a struct as a vector only if the schema in the Parquet footer declares it as one.
    spark_schema = (
        StructType()
        .add("weights", VectorUDT())
        .add("intercept", "double")
        .add("threshold", "double")
    )
    table = pa.table(
        {
            "weights": pa.array([{"type": DENSE, "values": weights}], vector_type),
            "intercept": [0.0],
            "threshold": [0.5],
        },
        metadata={"org.apache.spark.sql.parquet.row.metadata": spark_schema.json()},
    )
    pq.write_table(table, sink := pa.BufferOutputStream())
    return sink.getvalue().to_pybytes()
