"""Dwell time readers. Each line is a *stay*: a subscriber's seconds at a station in a time slot."""

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.text import Paths, parse_delimited, read_delimited

# Dwell file schema and delimiter. `time` is a time-of-day slot label.
STAY_SCHEMA = "imsi string, loc string, time string, timelength double"
SEPARATOR = "|"


def parse_stays(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into a stay record."""
    return parse_delimited(lines, STAY_SCHEMA, SEPARATOR)


def read_stays(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read stay records from dwell files."""
    return read_delimited(spark, paths, STAY_SCHEMA, SEPARATOR)
