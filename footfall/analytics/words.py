"""Word frequencies, without case, punctuation or Unicode normalization."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count_if,
    explode,
    posexplode,
    size,
)

from footfall.analytics import measures
from footfall.functions import text
from footfall.functions.columns import evaluate_once


def tokenize(df: DataFrame, column: str = "line") -> DataFrame:
    """Explode a text column into one row per `word`, keeping the other columns."""
    return df.select(
        *df.drop(column).columns, explode(text.words(column)).alias("word")
    )


def word_count(df: DataFrame, column: str = "line") -> DataFrame:
    """Count the `occurrences` of each word."""
    return tokenize(df, column).groupBy("word").agg(measures.count("occurrences"))


def word_and_line_count(df: DataFrame, column: str = "line") -> DataFrame:
    """Count each word's `occurrences` and the rows that contain it (`line_count`)."""
    # Concatenate each row's words with its distinct words to compute both counts in one pass.
    word_arrays = df.select(evaluate_once(text.words(column)).alias("words")).select(
        size("words").alias("length"),
        concat("words", array_distinct("words")).alias("twice"),
    )
    is_occurrence = col("place") < col("length")
    return (
        word_arrays.select("length", posexplode("twice").alias("place", "word"))
        .groupBy("word")
        .agg(
            count_if(is_occurrence).alias("occurrences"),
            count_if(~is_occurrence).alias("line_count"),
        )
    )
