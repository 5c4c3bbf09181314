"""Parsing, ingestion and data quality queries for the raw input lines."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import quality
from footfall.functions import clock
from footfall.jobs import ingest
from footfall.sources import access_log, feeds
from footfall.sources.dwell import parse_stays
from footfall.sources.tables import (
    as_text_files,
    read_feeds,
    read_hits,
    read_log,
    read_records,
    read_table,
    table_path,
)
from footfall.storage.scratch import result_path


def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line into its nine fields and an `is_valid` flag."""
    parsed = access_log.parse_access_log(read_log(spark, data_dir))
    return parsed.select("line_id", "is_valid", *access_log.LOGGED_FIELDS)


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit's request and the URL parsed from it."""
    return read_hits(spark, data_dir, "url").select("line_id", "request", "url")


def referred_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits with their referring domain, excluding direct traffic."""
    referred_hits = access_log.referred_requests(
        read_hits(spark, data_dir, "http_referer")
    )
    return referred_hits.select("line_id", "http_referer", "referer_domain")


def timed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp and hour of each hit with a parseable timestamp."""
    timed_hits = access_log.timed_requests(read_hits(spark, data_dir, "time_local"))
    return timed_hits.select("line_id", "ts", clock.hour_label("ts").alias("hour"))


def sized_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed response size of each hit with a parseable size."""
    sized_hits = access_log.sized_requests(
        read_hits(spark, data_dir, "body_bytes_sent")
    )
    return sized_hits.select("line_id", "body_bytes_sent", "body_bytes")


def dwell_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived dwell lines into typed stays, with nulls for malformed or missing fields."""
    return parse_stays(read_table(spark, data_dir, "dwell_lines"))


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest hits into a typed table partitioned by day and read it back."""
    source = table_path(data_dir, "access_log")
    return ingest.ingest_access_log(spark, source, result_path(spark)).records()


def log_files_to_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest log files as numbered hits partitioned by day, run all reports and return the hits."""
    lookup_path = table_path(data_dir, "ip_ranges")
    hits_path = result_path(spark)
    with as_text_files(spark, data_dir, "access_log") as log_path:
        hits_table = ingest.run_logs_to_reports(
            spark, log_path, lookup_path, hits_path, result_path(spark)
        )
    return hits_table.records().drop("web_server")


def position_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest position reports into a typed table partitioned by day and read it back."""
    with as_text_files(spark, data_dir, "position_feed") as source:
        return ingest.ingest_feed(
            spark, feeds.POSITION, source, result_path(spark)
        ).records()


def network_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest network accesses into a typed table partitioned by day and read it back."""
    with as_text_files(spark, data_dir, "network_feed") as source:
        return ingest.ingest_feed(
            spark, feeds.NETWORK, source, result_path(spark)
        ).records()


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, partly malformed, late and duplicate log lines per delivery and server."""
    return quality.log_quality_metrics(read_log(spark, data_dir))


def feed_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all feed lines per delivery, broken down by error type or timeliness."""
    return quality.feed_quality_metrics(*read_feeds(spark, data_dir))


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in days from event date to delivery date for the log and both feeds."""
    hits = access_log.timed_requests(read_hits(spark, data_dir, "ts"))
    records = read_records(spark, data_dir).select("feed", "file_date", "day")
    return quality.delivery_lag(
        records.union(hits.selectExpr("'log'", "file_date", "day"))
    )
