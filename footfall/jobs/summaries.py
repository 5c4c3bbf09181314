"""Persisted sketches for estimating unique visitors without rescanning the log."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics.sketches import daily_referer_sketches
from footfall.storage.versioned import VersionedTable


def referer_sketch_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of visitor sketches per referrer domain and day."""
    return VersionedTable(
        spark, path, "referer_domain string, day date, visitors binary", "day"
    )


def store_referer_sketches(hits: DataFrame, output: str, batch: str) -> DataFrame:
    """Idempotently append the sketches for a batch of hits and return all stored sketches.

    Sketches merge without double counting, so a late-arriving batch may append to an existing day.
    """
    table = referer_sketch_table(hits.sparkSession, output)
    table.append(batch, daily_referer_sketches(hits))
    return table.read()
