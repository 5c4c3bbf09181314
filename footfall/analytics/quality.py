"""Data quality metrics that account for the lines other analyses silently drop."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    min_by,
    sha2,
    unhex,
    when,
)

from footfall.analytics import measures
from footfall.functions import clock, ipv4
from footfall.functions.columns import total
from footfall.functions.text import empty_if_null
from footfall.sources.access_log import parse_columns
from footfall.sources.feeds import parse_feeds


def log_quality_metrics(lines: DataFrame) -> DataFrame:
    """Count total, invalid, malformed, late and duplicate lines per delivery date and server.

    A hit is a duplicate if its server sent the same line with a lower `line_id`. Lines are
    compared by SHA-256 digest to avoid shuffling the raw text.
    """
    is_valid = col("is_valid")
    metric_conditions = {
        "total_lines": lit(True),
        "invalid_lines": ~is_valid,
        "bad_time": is_valid & col("ts").isNull(),
        "bad_size": is_valid & col("body_bytes").isNull(),
        "bad_address": ~ipv4.is_well_formed("remote_addr"),
        "late_hits": clock.day_of("ts") < col("file_date"),
    }
    # A single shuffle computes the per-delivery counts and the delivery of each first occurrence.
    grouped_counts = (
        parse_columns(lines, "remote_addr", "ts", "body_bytes")
        .withColumns(
            {"digest": when(is_valid, unhex(sha2("line", 256))), **metric_conditions}
        )
        .groupingSets(
            [["web_server", "file_date"], ["web_server", "digest"]],
            *("web_server", "file_date", "digest"),
        )
        .agg(
            min_by("file_date", "line_id").alias("delivery"),
            *(count_if(name).alias(name) for name in metric_conditions),
        )
    )
    is_delivery_row = col("file_date").isNotNull()
    metrics = grouped_counts.groupBy("delivery", "web_server").agg(
        *(
            total(when(is_delivery_row, col(name))).alias(name)
            for name in metric_conditions
        ),
        count("digest").alias("originals"),
    )
    duplicates_expr = "total_lines - invalid_lines - originals AS repeated_hits"
    return metrics.selectExpr(
        "delivery AS file_date", "web_server", *metric_conditions, duplicates_expr
    )


def delivery_lag(records: DataFrame) -> DataFrame:
    """Count rows per `feed` by the lag in days between their event `day` and delivery.

    `arrived_share` is the cumulative fraction of a feed's rows delivered within that lag, which
    helps set a streaming job's watermark. Future-dated rows have a negative lag.
    """
    by_lag = records.groupBy("feed", datediff("file_date", "day").alias("days_late"))
    feed_window = Window.partitionBy("feed")
    cumulative_share = F.sum("lines").over(feed_window.orderBy("days_late")) / F.sum(
        "lines"
    ).over(feed_window)
    return by_lag.agg(measures.count("lines")).withColumn(
        "arrived_share", cumulative_share
    )


def feed_quality_metrics(
    position_lines: DataFrame, network_lines: DataFrame
) -> DataFrame:
    """Count lines per feed, delivery date and verdict: a rejection reason, late, future or ok."""
    timeliness = (
        when(col("day") < col("file_date"), "late")
        .when(col("day") > col("file_date"), "future")
        .otherwise("ok")
    )
    return (
        parse_feeds(position_lines, network_lines)
        .groupBy("feed", "file_date", coalesce("fault", timeliness).alias("verdict"))
        .agg(
            measures.count("total_lines"),
            count_distinct(empty_if_null("line")).alias("distinct_lines"),
        )
    )
