"""Jobs that migrate cells and models to and from a deployment built on a key/value store and MLlib."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    expr,
    first,
    flatten,
    forall,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    sha2,
    shiftright,
    size,
    spark_partition_id,
    struct,
    substring_index,
    when,
    xxhash64,
    zip_with,
)

from flowcast.functions import clock, json_text
from flowcast.functions.binding import with_column_no_pushdown
from flowcast.inputs import Inputs
from flowcast.operators.cells import unpack_writes
from flowcast.sources import folders, mllib_folders
from flowcast.sources.keyed_table import TableSpec
from flowcast.sources.model_store import ModelStore
from flowcast.sources.tables import CELL_WRITES, DAY_HASHES, MODEL_FILES, SAVED_MODELS

EXPORTED_MODELS = TableSpec(
    "exported_models", keys="target_id string", values="folder_path string"
)

# Dump ids up to this magnitude leave room to encode the minute of day in a 64-bit write id.
_DUMP_ID_LIMIT = 1 << 52

# Saved model folder name: <target>_<yyyyMMddHHmmss>.
_FOLDER_NAME_PATTERN = r"(?s)\A(.+)_([0-9]{12})([0-5][0-9])\z"


def import_day_hashes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert a key/value store dump into a ``cell_writes`` log, with one write per valid field.

    Reads the ``day_hashes`` table, falling back to the folder written by ``export_day_hashes``. Write ids are
    derived from the dump and minute, so the latest dump of a key takes precedence and the job is idempotent.
    Non-day hashes, unparseable documents and malformed fields go to ``rejected_hashes`` with a rejection reason.
    """
    output_root = folders.resolve_output_dir(spark, output_dir)
    is_day_hash = coalesce(col("hash_key").rlike(r"\A[0-9]{8}_"), lit(False))
    fields = when(is_day_hash, json_text.members(json_text.document(col("document"))))
    reject_reason = (
        when(~is_day_hash, "other_hash")
        .when(col("fields").isNull(), "unreadable")
        .alias("refusal")
    )
    entries = (
        with_column_no_pushdown(
            _assign_dump_numbers(_read_dumps(spark, data_dir)), "fields", fields
        )
        .select(
            "*", reject_reason, explode_outer("fields").alias("cell_field", "value")
        )
        .filter("refusal IS NOT NULL OR cell_field IS NOT NULL")
        .withColumnsRenamed({"hash_key": "cell_key", "dumped_at": "written_at"})
    )
    validated = folders.materialize(
        unpack_writes(
            entries.withColumn("cell_value", json_text.as_text(col("value")))
        ).select(
            "dump_id",
            (
                col("number") * (clock.DAY // clock.MINUTE)
                + clock.minute_of_day("cell_minute")
            ).alias("write_id"),
            "cell_key",
            "cell_field",
            "cell_value",
            "written_at",
            coalesce("refusal", "reason").alias("reason"),
        )
    )
    writes = validated.filter(col("reason").isNull()).drop("reason")
    rejected = validated.filter(col("reason").isNotNull()).drop("write_id")
    folders.append_missing(
        rejected, f"{output_root}/rejected_hashes", ["dump_id", "cell_field"]
    )
    folders.append_missing(
        writes.drop("dump_id"), CELL_WRITES.path(output_root), ["write_id"]
    )
    return writes


def import_model_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_dir: str | None = None,
) -> DataFrame:
    """Import and register MLlib logistic regression models saved as ``<target>_<yyyyMMddHHmmss>`` folders.

    Reads the folders from ``source_dir`` if given, otherwise from the ``model_files`` table. Each target's newest
    model becomes its ``latest`` entry. Folders whose ``status`` is ``bad_name``, ``incomplete``,
    ``unsupported`` or ``bad_weights`` go to ``rejected_models`` without failing the job. The job is idempotent.
    """
    output_root = folders.resolve_output_dir(spark, output_dir)
    if source_dir is None:
        files = MODEL_FILES.read(spark, data_dir)
    else:
        files = mllib_folders.read_model_files(spark, source_dir)
    validated = folders.materialize(_validate_model_folders(files))
    imported = validated.filter(col("status") == "imported")
    rejected = validated.filter(col("status") != "imported").select(
        "model_path", "status"
    )
    models = imported.select(
        "model_path", "num_features", "num_classes", "weights", "saved_at"
    )
    folders.append_missing(rejected, f"{output_root}/rejected_models", rejected.columns)
    folders.append_missing(models, SAVED_MODELS.path(output_root), ["model_path"])
    ModelStore(spark, output_root).register(
        imported.withColumn("published_at", col("saved_at"))
    )

    latest_path = F.max(struct("saved_at", "model_path"))["model_path"].alias(
        "model_path"
    )
    latest_models = (
        imported.groupBy("target_id")
        .agg(latest_path)
        .select("model_path", lit(True).alias("latest"))
    )
    return validated.join(latest_models, "model_path", "left").fillna({"latest": False})


def export_model_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Export each target's current model to an MLlib-compatible folder under ``models``, and read it back.

    Folders are named ``<target>_<yyyyMMddHHmmss>``; target ids that are not 1 to 100 digits are hashed.
    The ``exported_models`` table maps each target to its ``folder_path``. The job is idempotent.
    """
    output_root = folders.resolve_output_dir(spark, output_dir)
    inputs = Inputs(spark, data_dir, models_dir=models_dir)
    export_dir = folders.qualify_path(spark, f"{output_root}/models")
    target = col("target_id")
    safe_id = when(target.rlike(r"\A[0-9]{1,100}\z"), target).otherwise(
        concat(lit("x"), sha2(target, 256))
    )
    folder_name = concat_ws(
        "_", safe_id, clock.format_compact_timestamp("saved_at")
    ).alias("folder_name")
    models = inputs.models("saved_at").select(
        "target_id", "model_path", folder_name, "weights"
    )
    exported = mllib_folders.write_model_folders(models, export_dir)
    table = EXPORTED_MODELS.open(spark, output_root)
    table.replace(
        table.read(),
        exported.withColumn(
            "folder_path", concat(lit(f"{export_dir}/"), "folder_name")
        ),
    )
    return exported


def _read_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    if folders.exists(spark, DAY_HASHES.path(data_dir)):
        return DAY_HASHES.read(spark, data_dir)
    # Keys are unique within an export, so dump ids only need to be distinct; their order doesn't matter.
    exported = spark.read.schema("cell_key string, document string").json(
        f"{data_dir}/day_hashes", mode="FAILFAST"
    )
    return exported.select(
        shiftright(xxhash64("cell_key"), 11).alias("dump_id"),
        col("cell_key").alias("hash_key"),
        "document",
        col("_metadata.file_modification_time").alias("dumped_at"),
    )


def _assign_dump_numbers(dumps: DataFrame) -> DataFrame:
    """Deduplicate dumps and add an order-preserving ``number``: the id, or an offset rank if it is out of range."""
    out_of_range_ids = dumps.filter(
        ~col("dump_id").between(-_DUMP_ID_LIMIT, _DUMP_ID_LIMIT)
    ).select("dump_id")
    deduplicated = folders.repartition_evenly(dumps.distinct(), "dump_id")
    if out_of_range_ids.isEmpty():
        return deduplicated.withColumn("number", col("dump_id"))
    sorted_ids = (
        out_of_range_ids.distinct()
        .repartitionByRange("dump_id")
        .sortWithinPartitions("dump_id")
    )
    index_columns = {
        "part": spark_partition_id(),
        "place": monotonically_increasing_id() % (1 << 33),
    }
    indexed_ids = folders.materialize(sorted_ids.withColumns(index_columns))
    partition_sizes = dict(indexed_ids.groupBy("part").count().collect())
    *offsets, end_offset = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes) + 1)), initial=1
    )
    rank = lit(offsets)[col("part")] + col("place")
    dump_number = rank + when(col("dump_id") > 0, _DUMP_ID_LIMIT).otherwise(
        -_DUMP_ID_LIMIT - end_offset
    )
    numbered = deduplicated.join(
        indexed_ids.select("dump_id", dump_number.alias("number")), "dump_id", "left"
    )
    return numbered.withColumn("number", coalesce("number", "dump_id"))


def _validate_model_folders(files: DataFrame) -> DataFrame:
    """Return one row per folder with its ``status``; model columns are null unless the status is ``imported``."""

    def get_single_record(
        file_prefix: str, content_column: str, value: Column
    ) -> Column:
        is_match = (
            col("file_name").startswith(file_prefix) & col(content_column).isNotNull()
        )
        record_id = when(is_match, col("record_id"))
        return when(
            F.min(record_id) == F.max(record_id),
            first(when(is_match, value), ignorenulls=True),
        )

    contents = files.groupBy(col("folder").alias("model_path")).agg(
        get_single_record(mllib_folders.METADATA_FILES, "line", col("line")).alias(
            "line"
        ),
        get_single_record(
            mllib_folders.DATA_FILES, "weights", struct("weights.*", "intercept")
        ).alias("data"),
    )
    folder_name = substring_index("model_path", "/", -1)
    metadata = col("metadata")
    target_id, minute, second = (
        regexp_extract(folder_name, _FOLDER_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    parsed = (
        with_column_no_pushdown(
            contents, "metadata", json_text.members(json_text.document(col("line")))
        )
        .withColumn("minute", minute.try_cast("bigint"))
        .withColumn(
            "saved_at",
            clock.add_seconds(
                clock.parse_numeric_minute("minute"), second.try_cast("int")
            ),
        )
        .withColumn("num_features", json_text.as_integer(metadata["numFeatures"]))
        .withColumn("num_classes", json_text.as_integer(metadata["numClasses"]))
    )
    is_supported = (
        (json_text.as_text(metadata["class"]) == mllib_folders.MODEL_CLASS)
        & (json_text.as_text(metadata["version"]) == mllib_folders.FORMAT_VERSION)
        & expr("num_features >= 1 AND num_classes >= 2 AND data.intercept = 0")
    )
    has_finite_weights = forall("weights", lambda weight: F.abs(weight) < float("inf"))
    status = (
        when(col("saved_at").isNull(), "bad_name")
        .when(col("line").isNull() | col("data").isNull(), "incomplete")
        .when(~is_supported.eqNullSafe(True), "unsupported")
        .when(~has_finite_weights.eqNullSafe(True), "bad_weights")
        .otherwise("imported")
    )
    weights = _to_dense_vector(col("data"), expr("num_features * (num_classes - 1L)"))
    model_columns = ("num_features", "num_classes", "weights")
    return with_column_no_pushdown(
        with_column_no_pushdown(parsed, "weights", weights), "status", status
    ).select(
        "model_path",
        when(col("saved_at").isNotNull(), target_id).alias("target_id"),
        "saved_at",
        "status",
        *[
            when(col("status") == "imported", col(column)).alias(column)
            for column in model_columns
        ],
    )


def _to_dense_vector(vector: Column, length: Column) -> Column:
    """Convert a dense or sparse vector to a dense array; return null if it is malformed or has the wrong length."""
    values = vector["values"]
    bounds = concat(array(lit(-1)), vector["indices"], array(vector["size"]))
    gaps = zip_with(
        F.slice(bounds, 1, size(bounds) - 1),
        F.slice(bounds, 2, size(bounds)),
        lambda a, b: b.cast("long") - a - 1,
    )
    is_valid = (
        (vector["size"] == length)
        & (size(vector["indices"]) == size(values))
        & forall(gaps, lambda n: n >= 0)
    )
    segments = zip_with(
        gaps,
        values,
        lambda n, x: array_append(array_repeat(lit(0.0), n.cast("int")), x),
    )
    return when(
        (vector["type"] == mllib_folders.DENSE) & (size(values) == length), values
    ).when(
        (vector["type"] == mllib_folders.SPARSE) & is_valid,
        F.slice(flatten(segments), 1, vector["size"]),
    )
