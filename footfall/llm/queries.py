"""Predefined queries that take `(spark, data_dir)` and run each operator on its full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    regexp_replace,
    sha1,
    sha2,
    size,
    transform,
    when,
)

from footfall.llm import tables
from footfall.llm.captures import assemble_captures
from footfall.llm.fingerprints import fingerprint
from footfall.llm.language_model import BackoffModel
from footfall.llm.mixing import Mixture, mixing_rates
from footfall.llm.near_duplicates import duplicate_classes
from footfall.llm.packing import WINDOW, pack_pieces
from footfall.llm.personal_data import PII_KINDS, find_personal_data
from footfall.llm.quality import score_quality
from footfall.llm.secret_scan import scan_secrets
from footfall.llm.segmentation import unigram_counts
from footfall.llm.tokens import tokenize_documents
from footfall.llm.url_filter import ALLOW, BLOCK, classify_urls
from footfall.llm.warc import header_value, read_warc, sha1_hex, write_warc
from footfall.storage.scratch import work_folder

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

# DuckDB SQL equivalent of `archived_pages`.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), compared AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS original FROM payloads
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < original, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM compared
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_corpus_table(spark, data_dir, "documents")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartile digest of each document's text."""
    return _read_documents(spark, data_dir).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's validated PII by kind and list all spans, including inferred ones."""
    annotated = find_personal_data(_read_documents(spark, data_dir))
    seeds = F.filter("spans", lambda span: span.is_seed)

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span.kind == kind)

    def format_spans(spans: Column) -> Column:
        by_kind = concat(*(filter_by_kind(spans, kind) for kind in PII_KINDS))
        formatted = transform(
            by_kind, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return annotated.select(
        "doc_id",
        *(
            size(filter_by_kind(seeds, kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        sha2(format_spans(seeds), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify page URLs as allow or block, segmenting host names with the pages' unigram counts."""
    pages = tables.read_corpus_table(spark, data_dir, "pages")
    unigrams = unigram_counts(pages, regexp_replace("html", "<[^<>]*+>", " "))
    return classify_urls(pages.select("page_id", "url"), unigrams, URL_RULES).drop(
        "url"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and summarise each page's capture."""
    with work_folder(spark) as scratch_dir:
        write_warc(
            tables.read_corpus_table(spark, data_dir, "pages"),
            f"{scratch_dir}/archives",
        )
        record_type = col("record_type")
        payload = col("payload")
        digest = when(record_type == "response", sha1(payload))
        records = read_warc(spark, f"{scratch_dir}/archives").select(
            "record_id",
            "record_type",
            "concurrent_to",
            when(record_type == "response", length(payload))
            .cast("bigint")
            .alias("size"),
            digest.when(
                record_type == "revisit", sha1_hex(col("payload_digest"))
            ).alias("digest"),
            when(record_type == "metadata", payload.cast("string")).alias("notes"),
        )
        captures = assemble_captures(records)

    def get_metadata_field(name: str) -> Column:
        return header_value(get("metadata.notes", 0), name).cast("bigint")

    return captures.select(
        get_metadata_field("page-id").alias("page_id"),
        coalesce("response.size", get_metadata_field("payload-length")).alias(
            "payload_bytes"
        ),
        col("response.digest").alias("payload_digest"),
        "response.record_type",
        get_metadata_field("refers-to-page-id").alias("refers_to"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest ID in its cluster of exact and near duplicates."""
    return duplicate_classes(_read_documents(spark, data_dir))


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return BackoffModel().score(_read_documents(spark, data_dir))


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's domain posteriors and its sampling rate in a corpus-sized mixture."""
    classifier = tables.fit_domain_classifier_from_labels(spark, data_dir)
    mixture = Mixture(tables.DOMAIN_WEIGHTS)
    rates = mixing_rates(
        _read_documents(spark, data_dir), classifier, mixture, ["doc_id", "source"]
    )
    posteriors = {
        f"p_{domain}": coalesce(col("posteriors")[domain], lit(0.0))
        for domain in [*mixture.weights, tables.OTHER]
    }
    return rates.withColumns(posteriors).drop("posteriors")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece a position in a 2,048-token sequence."""
    docs = _read_documents(spark, data_dir)
    pieces = tokenize_documents(
        docs, tables.resolve_tokenizer_path(), WINDOW, tables.END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, its probability of being good, and whether it is kept."""
    scored = score_quality(_read_documents(spark, data_dir), keep=["doc_id"])
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "p_good")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate secrets with the forest's prediction, replacing each value with its hash."""
    findings = scan_secrets(
        _read_documents(spark, data_dir),
        tables.fit_default_secret_forest(spark),
        "source",
    )
    return findings.withColumn("value_sha256", sha2("value", 256)).drop(
        "value", "before", "after"
    )
