"""Licence detection by matching digests of canonicalised text.

Case, punctuation, layout, copyright lines and equivalent spellings don't affect a licence's meaning, so they
are normalised away, broadly following the SPDX matching guidelines. The result is hashed and joined to the
digests of known texts. Changing a word changes the digest, so a modified licence never matches the original.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_remove,
    bool_and,
    col,
    collect_set,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from flowcast.functions.binding import with_column_no_pushdown
from flowcast.llm.documents import clean_text, document_key
from flowcast.operators.joins import lookup_join
from flowcast.sources.folders import materialize

# Maps each spelling variant to its canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organis": "organiz",
    "per cent": "percent",
    "programme": "program",
    "recognis": "recogniz",
    "sub licens": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches lines starting with a copyright symbol, or with "copyright" followed by a symbol, year or placeholder.
# Licence body lines that happen to start with "copyright notice" or "copyright holders" do not match.
_COPYRIGHT_LINE_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n©(]*+(?:(?:copyright[ \t:]*+(?:©|\(c\)|\d|[<\[{])|©|\(c\)[ \t]*+\d{4})[^\n]*+"
    r"|all rights reserved[^\p{L}\p{N}\n]*+$)"
)
_LIST_MARKER_PATTERN = r"(?md)^[^\p{L}\p{N}\n]*+(?:\d{1,2}[.)]|[a-z]\)) "
_NOTICE_PREFIX_PATTERN = r"^(?:this \w+ is )?(?:licen[sc]ed|released|distributed|published) under (?:the terms of )?(?:the |an? )?"
_SEPARATOR_PATTERN = r"[^\p{L}\p{N}\n]{2,}+|[^\p{L}\p{N}\n ]"


def canonical_lines(text_column: str) -> Column:
    """Split text into lines of lower-case, single-spaced words, dropping copyright lines and lines without words."""
    text = replace(
        replace(lower(clean_text(text_column)), lit("\r"), lit("\n")),
        lit("&"),
        lit(" and "),
    )
    for pattern in (_COPYRIGHT_LINE_PATTERN, _LIST_MARKER_PATTERN, _SEPARATOR_PATTERN):
        text = regexp_replace(text, pattern, " ")
    return array_remove(transform(split(text, "\n"), lambda line: trim(line)), "")


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 of text from :func:`canonical_lines` after normalising notice prefixes and spellings."""
    text = regexp_replace(text, _NOTICE_PREFIX_PATTERN, "licensed under ")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return sha2(text, 256)


def scan_licenses(
    documents: DataFrame,
    reference_licenses: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``text_license``, ``licenses`` and ``permissive`` for each document.

    ``reference_licenses`` has columns ``license_id``, ``permissive`` and ``text``, with one row per variant of a
    licence text or notice. ``text_license`` is the licence matching the document's full text. Each full line is
    also looked up to detect embedded one-line notices, and ``licenses`` is the sorted list of all matches.
    ``permissive`` indicates whether every matched licence is permissive, and is null if there are no matches.

    Null and empty texts never match, in either input. If several licences share the same text, all are listed
    and ``text_license`` is the first by name. Documents are deduplicated by id and text.
    """
    license_texts = reference_licenses.select(
        "license_id",
        "permissive",
        array_join(canonical_lines("text"), " ").alias("words"),
    )
    license_digests = materialize(
        license_texts.filter(col("license_id").isNotNull() & (col("words") != ""))
        .select(
            "license_id", "permissive", canonical_digest(col("words")).alias("digest")
        )
        .distinct()
    )
    keyed = documents.select(
        document_key(id_column, text_column).alias("key"),
        col(text_column).alias("text"),
    )
    segments = posexplode(array_prepend("lines", array_join("lines", " "))).alias(
        "line_no", "words"
    )
    segment_digests = (
        with_column_no_pushdown(keyed, "lines", canonical_lines("text"))
        .select("key", segments)
        .select("key", "line_no", canonical_digest(col("words")).alias("digest"))
    )
    scan_results = (
        lookup_join(segment_digests, license_digests, ["digest"], "key", "left")
        .groupBy("key")
        .agg(
            F.min(when(col("line_no") == 0, col("license_id"))).alias("text_license"),
            sort_array(collect_set("license_id")).alias("licenses"),
            bool_and("permissive").alias("permissive"),
        )
    )
    return scan_results.select(
        col("key.id").alias(id_column), *scan_results.columns[1:]
    )
