"""Ingest raw lines into typed tables partitioned by day, so downstream jobs can skip parsing."""

import logging
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.functions import clock
from footfall.functions.columns import total
from footfall.jobs.reports import run_all_log_reports
from footfall.sources import tables
from footfall.sources.access_log import parse_columns
from footfall.sources.feeds import LAYOUTS, parse_feed
from footfall.sources.ip_ranges import LookupFile
from footfall.sources.text import measure_splits, number_lines, read_lines
from footfall.storage.daily import DailyTable

logger = logging.getLogger(__name__)

HIT_SCHEMA = (
    "line_id bigint, web_server string, remote_addr string, ts timestamp_ntz, day date, "
    "url string, status int, body_bytes bigint, referer_domain string, http_user_agent string"
)
_IDS_PER_LOAD = 1 << 42


def hit_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the typed hit table at `path`. The log analyses can use its records directly."""
    return DailyTable(spark, path, HIT_SCHEMA)


def feed_table(spark: SparkSession, feed: str, path: str) -> DailyTable:
    """Return the typed table of a feed's records at `path`."""
    return DailyTable(spark, path, f"{LAYOUTS[feed]}, day date")


def ingest_access_log(
    spark: SparkSession, source: str, output: str, file_format: str = tables.PARQUET
) -> DailyTable:
    """Load new raw log files, quarantining invalid lines.

    Text files have no line IDs, so IDs are assigned by load number, file name and position. They
    are deterministic for the same files and load sequence. Empty lines in text files are skipped.
    """
    table = hit_table(spark, output)
    is_text = file_format == tables.TEXT
    get_split_stats = cache(measure_splits)

    def read(paths: Sequence[str]) -> DataFrame:
        if is_text:
            return spark.read.text(list(paths), recursiveFileLookup=True).filter(
                "value != ''"
            )
        return spark.read.schema(tables.SCHEMAS["access_log"]).parquet(*paths)

    def parse(lines: DataFrame) -> DataFrame:
        if is_text:
            lines = number_lines(
                lines, table.next_load() * _IDS_PER_LOAD, get_split_stats(lines)
            )
            lines = lines.withColumn(
                "web_server", tables.extract_partition_value("web_server", "file_path")
            )
        else:
            lines = tables.repartition_small_scan(lines, "line_id")
        return parse_columns(lines).withColumn("day", clock.day_of("ts"))

    def count_lines(lines: DataFrame) -> int:
        return get_split_stats(lines).agg(total("lines")).first()[0]

    counts = table.load(source, read, parse, count_lines if is_text else None)
    logger.info("loaded %s from %s", counts, source)
    return table


def run_logs_to_reports(
    spark: SparkSession,
    log_dir: str,
    lookup: LookupFile | str,
    table_path: str,
    report_dir: str,
) -> DailyTable:
    """Load a directory of text logs into the typed table and write the seven reports from it.

    Each table version gets its own reports in `loads=<load count>` under `report_dir`. New files
    therefore produce new reports, and a run with no new files is a no-op.
    """
    hits = ingest_access_log(spark, log_dir, table_path, tables.TEXT)
    run_all_log_reports(spark, hits, lookup, f"{report_dir}/loads={hits.next_load()}")
    return hits


def ingest_feed(spark: SparkSession, feed: str, source: str, output: str) -> DailyTable:
    """Load a feed's new text files, skipping empty lines and quarantining invalid ones."""

    def read(paths: Sequence[str]) -> DataFrame:
        return read_lines(spark, paths).filter(col("line") != "")

    def parse(lines: DataFrame) -> DataFrame:
        return parse_feed(lines, feed).withColumn("is_valid", col("fault").isNull())

    table = feed_table(spark, feed, output)
    counts = table.load(source, read, parse)
    logger.info("loaded %s from %s", counts, source)
    return table
