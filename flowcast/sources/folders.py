"""Helpers for directories and plain Parquet tables on the cluster's file system.

Nothing here overwrites data: writing a table to an existing path is an error. Only temporary directories and
markers are ever deleted, and only by the call that created them.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"

_SPLITS_PER_PARTITION = 64

Materializer = Callable[[DataFrame], DataFrame]


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the session's configured shared directory for intermediate tables.

    It may only be left unset in local mode, which falls back to a temporary directory.
    """
    configured_dir = (
        spark.conf.get(SCRATCH_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SCRATCH_DIR_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flowcast-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the scratch directory."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{get_scratch_dir(spark)}/flowcast-{uuid.uuid4().hex}"
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    repartition_for_write(rows, partition_by).write.partitionBy(*partition_by).parquet(
        path
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_split_tables(
    rows: DataFrame, output_dir: str, table_names: Mapping[str, str]
) -> None:
    """Split rows into new tables in one pass, using ``table_names`` to map each ``side`` value to a table.

    Every table gets all columns except ``side``, so callers should null out those that a table does not need.
    """
    spark = rows.sparkSession
    for name in table_names.values():
        if exists(spark, f"{output_dir}/{name}"):
            raise FileExistsError(f"{output_dir}/{name}")
    with _temporary_dir(spark, f"{output_dir}/sides-{uuid.uuid4().hex}") as staging_dir:
        rows.write.partitionBy("side").parquet(staging_dir, "append")
        for side, name in table_names.items():
            file_system, staged_path = _resolve_hadoop_path(
                spark, f"{staging_dir}/side={side}"
            )
            _, table_path = _resolve_hadoop_path(spark, f"{output_dir}/{name}")
            if not file_system.exists(staged_path):
                rows.drop("side").limit(0).write.parquet(f"{output_dir}/{name}")
            elif not (
                file_system.mkdirs(table_path.getParent())
                and file_system.rename(staged_path, table_path)
            ):
                raise OSError(f"could not move a table to {output_dir}/{name}")


def append_missing(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append rows whose keys are not in the table, using null-safe equality. Creates the table if needed."""
    if exists(rows.sparkSession, path):
        existing = rows.sparkSession.read.schema(rows.schema).parquet(path)
        rows = rows.join(
            existing, [rows[key].eqNullSafe(existing[key]) for key in keys], "left_anti"
        )
    rows.write.parquet(path, "append")


def repartition_for_write(
    rows: DataFrame, partition_by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Rebalance rows by the partition columns to avoid small files, splitting large partitions.

    Spark splits a partition based only on its compressed size, by which point the sort for the write may need a
    gigabyte. With ``keys``, partitions are salted by the key hash, and Spark coalesces the splits that are small.
    """
    if not keys:
        return rows.hint("rebalance", *partition_by) if partition_by else rows
    salt = pmod(xxhash64(*keys), lit(_SPLITS_PER_PARTITION))
    return (
        rows.withColumn("_share", salt)
        .hint("rebalance", *partition_by, "_share")
        .drop("_share")
    )


def repartition_evenly(rows: DataFrame, *keys: str) -> DataFrame:
    """Spread small, compute-heavy groups over all shuffle partitions, which AQE would otherwise coalesce by size."""
    return rows.repartition(_get_shuffle_partitions(rows), *keys)


def repartition_by_keys(rows: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``. Spark chooses the count unless ``num_partitions`` exceeds the shuffle parallelism."""
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > get_shuffle_parallelism(rows)
        else rows.repartition(*keys)
    )


def repartition_at_least(rows: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Like :func:`repartition_by_keys`, but never set a count below ``spark.sql.shuffle.partitions``.

    The lower bound matters because a downstream join inherits the partition count.
    """
    return repartition_by_keys(
        rows,
        (
            max(num_partitions, _get_shuffle_partitions(rows))
            if num_partitions > get_shuffle_parallelism(rows)
            else num_partitions
        ),
        *keys,
    )


def get_shuffle_parallelism(rows: DataFrame) -> int:
    """Return the number of shuffle tasks that can run concurrently."""
    return min(
        _get_shuffle_partitions(rows), rows.sparkSession.sparkContext.defaultParallelism
    )


def get_input_bytes(rows: DataFrame) -> int:
    """Return the size of the input files from plan statistics, without triggering a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to the scratch directory and read them back to truncate lineage. Survives executor loss."""
    return write_table(rows, resolve_output_dir(rows.sparkSession))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    with _temporary_dir(spark, resolve_output_dir(spark)) as temp_dir:
        yield lambda rows: write_table(rows, f"{temp_dir}/{uuid.uuid4().hex}")


@contextmanager
def marked(spark: SparkSession, path: str) -> Iterator[None]:
    """Create an empty marker directory at ``path`` that is removed on success and left in place on failure."""
    create_dir(spark, path)
    yield
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, False)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognises as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def create_dir(spark: SparkSession, path: str) -> None:
    """Create a directory, raising ``FileExistsError`` if the path already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has a ``_SUCCESS`` marker from any committed write."""
    return exists(spark, f"{path}/_SUCCESS")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def matching(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the names of the entries in ``directory`` that match a glob pattern."""
    return [path.rpartition("/")[2] for path in glob_paths(spark, directory, pattern)]


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the full paths under ``directory`` that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{directory}/{pattern}")
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def iter_completed_tables(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the names of the tables in ``directory`` that have a ``_SUCCESS`` marker, in descending order."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    for status in reversed(file_system.globStatus(hadoop_path.suffix("/*")) or []):
        if file_system.exists(status.getPath().suffix("/_SUCCESS")):
            yield status.getPath().getName()


@contextmanager
def _temporary_dir(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a directory and delete it recursively when the context exits."""
    create_dir(spark, path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
