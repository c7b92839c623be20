"""Finding benchmark passages in a corpus by a prefix-filtered set join, with built-in functions only.

A window is a run of an item's words, and as a set it is the shingles in it. A document that contains the
window contains all of them, so with the shingles ordered by rarity in the corpus, the necessary prefix is
the single rarest one. Only that is joined. Its place in the window fixes where the window would have to
start, and the document's length rules out starts where it does not fit. The words there are compared with the
window by a hash in the scan, and the few that pass are then compared exactly.

The corpus is scanned twice, to count and to match, and never shuffled: only counts and matches are.
"""

import math
import string
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from flowcast.functions.binding import with_column_no_pushdown
from flowcast.llm.documents import clean_text, document_key, unique_column_name
from flowcast.operators.joins import lookup_join
from flowcast.sources.folders import Materializer, materialize, scratch_tables

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# A window takes about 64 bytes in a broadcast, however long its words are.
WINDOWS_PER_BROADCAST = 4_000_000

# A word is a run of ASCII digits, lower-case ASCII letters and characters beyond ASCII. The class names them,
# the commonest first: Java takes several times as long over a negated class of the separators.
WORD_PATTERN = r"[a-z\x80-\x{10FFFF}0-9]+"


def tokenize_words(text_column: str) -> Column:
    """The words of a text after A-Z is lower-cased; a null text has none."""
    lowered = translate(
        clean_text(text_column), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    windows_per_broadcast: int = WINDOWS_PER_BROADCAST,
) -> DataFrame:
    """Per document its id, ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. Every ``window_words`` successive words of an item are a
    window, a shorter item is one window, and an item without words has none. A word is hit if it lies in
    an occurrence of a window. ``hit_spans`` are the maximal runs of hit words, from ``start`` up to but
    not including ``end``, counted from 0. ``item_ids`` are the items found, sorted and each once; one
    without an id causes hits but is not listed. Rows equal in id and text are one document.

    More than ``windows_per_broadcast`` windows are dealt into parts, and each part takes its own scans.
    """
    with scratch_tables(documents.sparkSession) as keep:
        windows = keep(_build_benchmark_windows(benchmark, window_words))
        lengths, matches = _find_window_matches(
            _tokenize_documents(documents, id_column, text_column),
            windows,
            windows_per_broadcast,
            keep,
        )
        spans = _merge_spans(matches)
        items = lookup_join(
            matches.select("key", "window").distinct(), windows, ["window"], "key"
        ).drop("window")
        facts = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            [lengths, spans, items],
        )
        report = facts.groupBy("key").agg(
            F.max("n_words").cast("long").alias("n_words"),
            coalesce(F.sum(col("span.end") - col("span.start")), lit(0)).alias("n_hit"),
            sort_array(collect_list("span")).alias("hit_spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        return materialize(
            report.select(col("key.id").alias(id_column), *report.columns[1:])
        )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    windows_per_broadcast: int = WINDOWS_PER_BROADCAST,
) -> DataFrame:
    """The rows, repeated ones too, in which :func:`contamination` hits no word."""
    key = unique_column_name(documents, "key")
    with scratch_tables(documents.sparkSession) as keep:
        windows = keep(_build_benchmark_windows(benchmark, window_words))
        _, matches = _find_window_matches(
            _tokenize_documents(documents, id_column, text_column),
            windows,
            windows_per_broadcast,
            keep,
        )
        tainted = materialize(matches.select(col("key").alias(key)).distinct())
    return (
        documents.withColumn(key, document_key(id_column, text_column))
        .join(tainted, key, "left_anti")
        .drop(key)
    )


def _tokenize_documents(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    keyed = documents.select(
        document_key(id_column, text_column).alias("key"),
        col(text_column).alias("text"),
    )
    return with_column_no_pushdown(keyed, "words", tokenize_words("text")).drop("text")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each ``item_id`` with each of its distinct windows, as words joined by spaces."""
    items = with_column_no_pushdown(
        benchmark.select("item_id", "text"), "words", tokenize_words("text")
    ).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    window = array_join(F.slice("words", "start", window_words), " ")
    return (
        items.withColumn("start", explode(starts))
        .select("item_id", window.alias("window"))
        .distinct()
    )


def _find_window_matches(
    documents: DataFrame, item_windows: DataFrame, per_part: int, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Each document's ``key`` and ``n_words``, and each occurrence's ``key``, ``window``, ``start`` and ``end``."""
    words = split("window", " ")
    width = least(size(words), lit(SHINGLE_WORDS))
    windows = keep(item_windows.select("window").distinct())
    total, widths = windows.agg(count("*"), collect_set(width)).first()
    parts, widths = max(1, math.ceil(total / per_part)), sorted(widths) or [
        SHINGLE_WORDS
    ]

    def search_part(part: int) -> DataFrame:
        own = windows.filter(pmod(xxhash64("window"), lit(parts)) == part)
        prefixes = _select_prefix_shingles(
            documents,
            own.select(words.alias("words"), width.alias("width")),
            widths,
            keep,
        )
        return keep(_find_candidate_matches(documents, keep(prefixes), widths))

    found = reduce(DataFrame.union, map(search_part, range(parts)))
    return found.select("key", "n_words"), lookup_join(
        found.dropna(subset="window"), windows, ["window"], "key"
    )


def _hash_shingle(width: int) -> Column:
    """A hash of the ``width`` words from ``position`` on. A collision costs a comparison, but no wrong match."""
    return xxhash64(
        lit(width), *(get("words", col("position") + step) for step in range(width))
    )


def _explode_shingles(documents: DataFrame, widths: list[int]) -> DataFrame:
    """A row per word position and width. Generated code hands the array of words along without copying it."""
    positions = explode(sequence(lit(0), greatest(size("words") - 1, lit(0))))
    shingles = [_hash_shingle(width) for width in widths]
    shingle = explode(array(*shingles)) if len(shingles) > 1 else shingles[0]
    return documents.withColumn("position", positions).withColumn("shingle", shingle)


def _select_prefix_shingles(
    documents: DataFrame, windows: DataFrame, widths: list[int], keep: Materializer
) -> DataFrame:
    """Each window's ``hash`` and ``length``, with its rarest shingle as ``prefix`` and that shingle's ``offset``."""
    window = [xxhash64("words").alias("hash"), size("words").alias("length")]
    positions = explode(sequence(lit(0), size("words") - col("width")))
    shingle = coalesce(
        *(when(col("width") == width, _hash_shingle(width)) for width in widths)
    )
    sets = windows.withColumn("position", positions).withColumn("shingle", shingle)
    wanted = broadcast(sets.select("shingle").distinct())
    counts = keep(
        _explode_shingles(documents, widths)
        .join(wanted, "shingle")
        .groupBy("shingle")
        .count()
    )
    rarity = struct(
        zeroifnull("count"),
        col("position").alias("offset"),
        col("shingle").alias("prefix"),
    )
    rarest = (
        sets.join(broadcast(counts), "shingle", "left")
        .groupBy("words")
        .agg(F.min(rarity).alias("rarest"))
    )
    return rarest.select(*window, "rarest.prefix", "rarest.offset")


def _find_candidate_matches(
    documents: DataFrame, prefixes: DataFrame, widths: list[int]
) -> DataFrame:
    """The runs of words that have a window's prefix and hash, each as ``window`` with its ``start`` and ``end``.

    Every document has at least one row, with a null window if need be, which saves a scan to count its words.
    """
    start = col("position") - col("offset")
    length = col("length")
    run = when(
        (start >= 0) & (start + length <= size("words")),
        F.slice("words", start + 1, length),
    )
    return (
        _explode_shingles(documents, widths)
        .join(
            broadcast(prefixes),
            (col("shingle") == col("prefix")) & (xxhash64(run) == col("hash")),
            "left",
        )
        .filter(col("prefix").isNotNull() | (col("position") == 0))
        .select(
            "key",
            size("words").alias("n_words"),
            array_join(run, " ").alias("window"),
            start.alias("start"),
            (start + length).alias("end"),
        )
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Join each document's overlapping and touching occurrences into one ``span``."""
    in_order = Window.partitionBy("key").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matches.select("key", "start", "end")
        .distinct()
        .withColumn("after_gap", col("start") > reached)
        .withColumn("run", count_if("after_gap").over(in_order))
        .groupBy("key", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .drop("run")
    )
