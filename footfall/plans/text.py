"""Tokenization and word frequency queries over free text."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import sketches, words
from footfall.sources.tables import read_table, repartition_small_scan


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split text lines into words, keeping the source file name."""
    return words.tokenize(read_table(spark, data_dir, "text_lines"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word frequencies from the text table."""
    return words.word_count(read_table(spark, data_dir, "text_lines"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words make up at least 0.1% of the corpus, using bounded memory."""
    documents = repartition_small_scan(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    return sketches.approx_frequent_words(documents, "text")
