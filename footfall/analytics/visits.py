"""Sessionization and clickstream analytics. Each IP's hits are ordered by time, then `line_id`."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    first,
    lag,
    lead,
    lit,
    shiftright,
    struct,
)

from footfall.analytics import measures
from footfall.functions import clock
from footfall.operators.joins import lookup_join
from footfall.operators.ranking import with_share
from footfall.operators.sequences import with_overlapping_chunks, with_session
from footfall.sources.access_log import timed_requests, with_request_url
from footfall.storage.scratch import materialize, work_folder

SESSION_GAP = 30 * clock.MINUTE
EMBEDDED_FILES = "/static/"
_LINE_BLOCK_BITS = 14


def line_id_block() -> Column:
    """Bucket consecutive line ids into ordered blocks, so even a one-second burst can be split."""
    return shiftright("line_id", _LINE_BLOCK_BITS).alias("line_block")


def is_static_asset() -> Column:
    """Check whether a hit's `url` is a static asset, such as an image, script or stylesheet."""
    return col("url").startswith(EMBEDDED_FILES)


def _extract_clicks(hits: DataFrame) -> DataFrame:
    return with_request_url(timed_requests(hits)).select(
        "remote_addr", "second", "line_id", "url"
    )


def _hit_sort_key(*extra_columns: str) -> Column:
    """Build a struct that orders an IP's hits by time, then `line_id`."""
    return struct("second", "line_id", *extra_columns)


def activity_spans(timed_hits: DataFrame, gap: int, *aggregates: Column) -> DataFrame:
    """Aggregate hits into one span per IP and `gap`-second time bucket (`cell`).

    An IP's hits in one bucket always belong to the same session.
    """
    return timed_hits.groupBy(
        "remote_addr", clock.period_index("second", gap).alias("cell")
    ).agg(F.min("second").alias("start"), F.max("second").alias("end"), *aggregates)


def visit_sessions(hits: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per session. A session ends after more than `gap` seconds of inactivity.

    Only each IP's `gap`-second time buckets are sorted. Their session numbers are joined back
    to the hits to count distinct pages per session.
    """
    with work_folder(hits.sparkSession) as scratch_dir:
        clicks = materialize(_extract_clicks(hits), scratch_dir).withColumn(
            "cell", clock.period_index("second", gap)
        )
        spans = materialize(
            activity_spans(clicks, gap, measures.count("count")), scratch_dir
        )
        return materialize(_aggregate_sessions(clicks, spans, gap))


def _aggregate_sessions(clicks: DataFrame, spans: DataFrame, gap: int) -> DataFrame:
    join_keys = ["remote_addr", "cell"]
    session_ids = with_session(spans, "remote_addr", gap).select(*join_keys, "session")
    first_hit = F.min(_hit_sort_key("url"))
    last_hit = F.max(_hit_sort_key("url"))
    return (
        lookup_join(clicks, session_ids, join_keys, counts=spans)
        .groupBy("remote_addr", "session")
        .agg(
            clock.from_epoch_seconds(first_hit["second"]).alias("session_start"),
            clock.from_epoch_seconds(last_hit["second"]).alias("session_end"),
            measures.count("hits"),
            count_distinct("url").alias("urls"),
            first_hit["url"].alias("entry_url"),
            last_hit["url"].alias("exit_url"),
        )
        .drop("session")
    )


def landing_page_bounces(hits: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Compute sessions, single-page bounces, bounce rate and mean duration per landing page."""
    page_views = _extract_clicks(hits).filter(~is_static_asset())
    spans = activity_spans(
        page_views,
        gap,
        measures.count("hits"),
        F.min(_hit_sort_key("url")).alias("first"),
    )
    sessions = (
        with_session(spans, "remote_addr", gap)
        .groupBy("remote_addr", "session")
        .agg(
            F.min("first")["url"].alias("url"),
            (F.sum("hits") == 1).alias("bounced"),
            (F.max("end") - F.min("start")).alias("seconds"),
        )
    )
    return sessions.groupBy("url").agg(
        measures.count("sessions"),
        count_if("bounced").alias("bounces"),
        (count_if("bounced") / count("*")).alias("bounce_rate"),
        avg("seconds").alias("avg_seconds"),
    )


def _consecutive_click_pairs(clicks: DataFrame, gap: int) -> DataFrame:
    """Pair consecutive clicks, first within each second and line block, then across them."""
    block_window = Window.partitionBy("remote_addr", "second", "line_block").orderBy(
        "line_id"
    )
    linked_clicks = clicks.select("*", line_id_block()).withColumns(
        {
            "from_url": lag("url").over(block_window),
            "opening_url": first("url").over(block_window),
            "closes": lead("line_id").over(block_window).isNull(),
        }
    )
    in_block_pairs = linked_clicks.filter("from_url IS NOT NULL").selectExpr(
        "from_url", "url AS to_url", "0L AS seconds"
    )
    chunk_window = Window.partitionBy("remote_addr", "chunk").orderBy(
        "second", "line_block"
    )
    cross_block_pairs = with_overlapping_chunks(
        linked_clicks.filter("closes"), before=gap
    ).select(
        lag("url").over(chunk_window).alias("from_url"),
        col("opening_url").alias("to_url"),
        (col("second") - lag("second").over(chunk_window)).alias("seconds"),
        "own",
    )
    return in_block_pairs.union(
        cross_block_pairs.filter(col("own") & (col("seconds") <= gap)).drop("own")
    )


def page_transitions(hits: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Compute the count, probability and mean duration of each page-to-page transition."""
    transitions = (
        _consecutive_click_pairs(_extract_clicks(hits).filter(~is_static_asset()), gap)
        .groupBy("from_url", "to_url")
        .agg(measures.count("transitions"), avg("seconds").alias("avg_seconds"))
    )
    return with_share(transitions, "probability", "transitions", key="from_url").select(
        "from_url", "to_url", "transitions", "probability", "avg_seconds"
    )


def daily_funnel(hits: DataFrame, stages: Mapping[str, str]) -> DataFrame:
    """Count the visitors per day who reach each funnel stage after all earlier stages.

    `stages` maps output column names to URLs, in funnel order. Each stage keeps a visitor's
    earliest click after the previous stage, which avoids sorting or collecting their clicks.
    """
    visitor_keys = ["remote_addr", "day"]
    clicks = materialize(
        with_request_url(timed_requests(hits))
        .filter(col("url").isin(*stages.values()))
        .select(*visitor_keys, "url", _hit_sort_key().alias("at"))
    )
    reached, stage_dfs = None, []
    for name, url in stages.items():
        candidates = clicks.filter(col("url") == url)
        if reached is not None:
            counts = candidates.groupBy(visitor_keys).count()
            candidates = lookup_join(candidates, reached, visitor_keys, counts).filter(
                "at > reached_at"
            )
        reached = candidates.groupBy(visitor_keys).agg(F.min("at").alias("reached_at"))
        stage_dfs.append(reached.select("day", lit(name).alias("stage")))
    stage_counts = [count_if(col("stage") == name).alias(name) for name in stages]
    return reduce(DataFrame.union, stage_dfs).groupBy("day").agg(*stage_counts)
