"""Shared helpers for cleaning, identifying and sampling documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    create_map,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    when,
    xxhash64,
)

MAX_LABELS = 2000


def clean_text(column: str) -> Column:
    """Convert a column to valid UTF-8, replacing null with an empty string and invalid bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that distinguishes documents with null or duplicate ids. Rows with equal id and text share it."""
    # Make the hash nullable so its type survives a Parquet round trip. Otherwise a join with stored keys
    # would cast the key and reshuffle rows that are already partitioned by it.
    text_hash = when(col(text_column).isNotNull(), xxhash64(text_column))
    return struct(col(id_column).alias("id"), text_hash.alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def in_fold(id_column: str, fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``folds``, equals ``fold``. False for a null id."""
    checksum = crc32(col(id_column).cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold)


def sample_per_label(df: DataFrame, limit: int) -> DataFrame:
    """Deterministically sample at most ``limit`` rows per ``label`` using a hash of ``id``.

    Counting the labels first lets the scan downsample each one to roughly the limit, so only the sample
    is shuffled. Raises ``ValueError`` if there are more than ``MAX_LABELS`` labels.
    """
    label_counts = df.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} different labels")
    if not label_counts:
        return df
    fractions = create_map(
        *(
            lit(value)
            for label, count in label_counts
            for value in (label, limit / count)
        )
    )
    uniform_hash = pmod(xxhash64("id"), lit(1 << 52)) / (1 << 52)
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(xxhash64(*df.columns))
    )
    sampled_df = df.filter(uniform_hash < fractions[col("label")])
    return (
        sampled_df.withColumn("place", row_number)
        .filter(col("place") <= limit)
        .drop("place")
    )
