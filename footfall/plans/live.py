"""Incremental and streaming jobs run over archived data. Each returns its final table."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics.ranges import region_lookup
from footfall.jobs import deliveries
from footfall.sources.tables import read_feeds, read_log, read_table
from footfall.storage.scratch import result_path
from footfall.streaming import mobility, weblog, words
from footfall.streaming.backfill import backfill
from footfall.streaming.job import StreamJob


def _run_backfill(job: StreamJob, data_dir: str) -> DataFrame:
    input_dfs = [read_table(job.spark, data_dir, name) for name in job.INPUTS]
    return backfill(job, input_dfs)


def daily_page_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily page statistics, one delivery at a time."""
    return deliveries.upsert_daily_page_stats(
        read_log(spark, data_dir), result_path(spark)
    )


def visitor_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one profile per client IP, one delivery at a time."""
    return deliveries.upsert_visitor_profiles(
        read_log(spark, data_dir), result_path(spark)
    )


def daily_dwell_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily dwell times, one delivery at a time."""
    return deliveries.upsert_daily_dwell(
        *read_feeds(spark, data_dir), result_path(spark)
    )


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream on-time hits into a typed table, deduplicating redelivered lines."""
    return _run_backfill(weblog.LogIngestStream(spark, result_path(spark)), data_dir)


def stream_hits_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hits, errors and bytes per event-time hour from the log stream."""
    return _run_backfill(weblog.HourlyHitsStream(spark, result_path(spark)), data_dir)


def stream_page_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, exact distinct visitors and bytes per page from the log stream."""
    return _run_backfill(weblog.PageTotalsStream(spark, result_path(spark)), data_dir)


def stream_hits_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per day and region from the log stream."""
    lookup = region_lookup(read_table(spark, data_dir, "ip_ranges"))
    return _run_backfill(
        weblog.RegionHitsStream(spark, result_path(spark), lookup), data_dir
    )


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts for servers with too many server errors in a one-hour sliding window."""
    return _run_backfill(weblog.ErrorAlertStream(spark, result_path(spark)), data_dir)


def stream_visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the log stream, extending and merging sessions as late events arrive."""
    return _run_backfill(weblog.VisitSessionStream(spark, result_path(spark)), data_dir)


def stream_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily dwell times from the feed streams."""
    return _run_backfill(mobility.DwellStream(spark, result_path(spark)), data_dir)


def stream_subscriber_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each subscriber's latest station and device from the feed streams."""
    return _run_backfill(
        mobility.SubscriberLocationStream(spark, result_path(spark)), data_dir
    )


def stream_feed_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether position reports confirm each streamed network access."""
    return _run_backfill(mobility.FeedMatchStream(spark, result_path(spark)), data_dir)


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and lines per word from the text stream."""
    return _run_backfill(words.WordCountStream(spark, result_path(spark)), data_dir)
