"""Jobs that apply the LLM operators to the tables in a data directory.

Each table is stored at ``<data_dir>/<name>.parquet``: ``documents`` (doc_id, text, lang), ``labels``
(doc_id, quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html), ``embeddings``
(vec_id, embedding) and ``conversations`` (conv_id, turn, role, text). Additional columns are allowed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    length,
    sha2,
    size,
    sort_array,
    substring_index,
    when,
)

from flowcast.llm import (
    bpe,
    chat,
    decontamination,
    embedding_dedup,
    language_id,
    quality,
    simhash,
    url_filter,
    warc,
)
from flowcast.llm.documents import in_fold
from flowcast.llm.known_licenses import known_licenses
from flowcast.llm.license_scan import scan_licenses
from flowcast.sources.folders import resolve_output_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a data directory, keeping all columns."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each record's metadata.

    Size and digest are computed from the payload for responses and read from the headers for revisits.
    """
    archive_dir = f"{resolve_output_dir(spark, output_dir)}/archives"
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    headers = col("warc_headers")
    is_response = col("record_type") == "response"
    declared_size = col("http_headers")["content-length"].cast("long")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return warc.read_archives(spark, archive_dir).select(
        headers["page-id"].cast("long").alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(declared_size)
        .alias("payload_bytes"),
        when(is_response, sha2("payload", 256))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text with its loss spans."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def embedding_classes(
    spark: SparkSession, data_dir: str, threshold: float = embedding_dedup.THRESHOLD
) -> DataFrame:
    """Cluster embeddings by cosine similarity and flag one representative to keep per cluster."""
    return embedding_dedup.find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=threshold
    )


def token_digests(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    documents = read_table(spark, data_dir, "documents")
    return bpe.encode(
        documents, bpe.load_vocabulary(ranks_file), with_decoded=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of them; the rest are flagged ``held_out``."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold("doc_id", 2, folds=4)
    )
    model = language_id.fit_language_model(documents.filter(~col("held_out")))
    return language_id.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window_words: int = decontamination.WINDOW_WORDS
) -> DataFrame:
    """Count, per document, the words that overlap benchmark passages and the benchmark items matched."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.detect_contamination(
        documents, benchmark, window_words=window_words
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    allow: tuple[str, ...] = ("com/", "www.example.com/en/"),
    block: tuple[str, ...] = ("example.com/en/", "net/es/", "net/fr/"),
) -> DataFrame:
    """Classify each page's URL by the longest matching rule. URLs that match no rule are allowed."""
    rules = [url_filter.Rule(url_filter.ALLOW, pattern) for pattern in allow]
    rules += [url_filter.Rule(url_filter.BLOCK, pattern) for pattern in block]
    classified = url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def simhash_classes(
    spark: SparkSession, data_dir: str, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return simhash.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), max_distance=max_distance
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences that match each document's full text or any of its lines."""
    scan_results = scan_licenses(
        read_table(spark, data_dir, "documents"), known_licenses(spark)
    )
    return scan_results.withColumn("licenses", array_join("licenses", ","))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the labels; the rest are flagged ``held_out``."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold("doc_id", 0, folds=5)
    scored = quality.score_quality(
        documents, quality.fit_quality_model(documents, labels.filter(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
