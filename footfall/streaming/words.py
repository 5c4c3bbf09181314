"""Streaming word count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from footfall.analytics.words import word_and_line_count
from footfall.storage.versioned import KeyedTable
from footfall.streaming.job import LARGE_STATE_SETTINGS, StreamJob, upsert_writer


class WordCountStream(StreamJob):
    """Count occurrences and lines per word. Each batch upserts only the words it contains."""

    INPUTS = ("text_lines",)
    SETTINGS = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = "word string, occurrences bigint, line_count bigint"
        self.table = KeyedTable(spark, f"{output}/words", schema, ["word"])

    def writers(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        return {"words": upsert_writer(word_and_line_count(lines), self.table)}

    def read(self) -> DataFrame:
        return self.table.read()
