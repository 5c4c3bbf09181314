"""Corpus table access and shared defaults for the built-in queries."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, when, xxhash64

from footfall.llm.domains import OTHER, DomainClassifier, fit_domain_classifier
from footfall.llm.forest import Forest
from footfall.llm.secret_examples import generate_synthetic_findings
from footfall.llm.secret_scan import fit_secret_forest
from footfall.sources.tables import table_path

DOMAIN_WEIGHTS = {"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15}
MAX_LABELLED_DOCUMENTS = 10_000
END_OF_DOCUMENT_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `labels` or `pages` table."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(
    tokenizer_dir: str | None = None, name: str = "word_bpe_49k.json"
) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def fit_domain_classifier_from_labels(
    spark: SparkSession, data_dir: str, max_rows: int = MAX_LABELLED_DOCUMENTS
) -> DomainClassifier:
    """Fit a domain classifier on at most `max_rows` documents from `labels`, sampled by hash.

    High-quality documents use their language as the domain. The rest are labelled `other`.
    """
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .dropna()
    )
    sampled_labels = labels.orderBy(xxhash64("doc_id"), "quality").limit(max_rows)
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    domain = when(col("quality") == 1, col("lang")).otherwise(OTHER)
    labelled = docs.join(broadcast(sampled_labels), "doc_id").withColumn(
        "domain", domain
    )
    return fit_domain_classifier(labelled, list(DOMAIN_WEIGHTS))


def fit_default_secret_forest(spark: SparkSession) -> Forest:
    """Fit the secret detection forest on the built-in synthetic findings."""
    return fit_secret_forest(generate_synthetic_findings(spark))
