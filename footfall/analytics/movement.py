"""Subscriber movement between stations. Observations are ordered by time, then station."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    lag,
    lead,
    least,
    struct,
    when,
)

from footfall.analytics import measures
from footfall.analytics.dwell import deduplicate_observations
from footfall.functions import clock
from footfall.functions.clock import DAY, HOUR, MINUTE
from footfall.functions.columns import total
from footfall.functions.slots import DEFAULT_SLOTS
from footfall.operators.communities import symmetrize_edges, modularity_communities
from footfall.operators.encounters import frequent_encounters
from footfall.operators.joins import lookup_join
from footfall.operators.scans import with_running_aggregate
from footfall.operators.sequences import collapse_runs, with_overlapping_chunks
from footfall.sources.feeds import POSITION
from footfall.storage.scratch import materialize

MAX_OBSERVATION_GAP = HOUR
PING_PONG_WINDOW = MINUTE
MATCH_WINDOW = 5 * MINUTE


def station_visits(records: DataFrame, max_gap: int = MAX_OBSERVATION_GAP) -> DataFrame:
    """Sessionize each subscriber's observations into sequentially numbered station visits."""
    return collapse_runs(
        deduplicate_observations(records), ["imsi"], "second", "loc", DAY, max_gap
    ).select(
        "imsi",
        col("run").alias("visit_no"),
        "loc",
        clock.from_epoch_seconds("first").alias("arrived"),
        clock.from_epoch_seconds("last").alias("last_seen"),
        col("events").alias("sightings"),
    )


def trips(
    records: DataFrame, min_stop: int = 30 * MINUTE, max_travel: int = 6 * HOUR
) -> DataFrame:
    """Compute trip counts and mean duration per origin, destination and departure slot.

    A *stop* is a run of observations at one station lasting at least `min_stop` seconds. This
    excludes pass-through stations and bounds the stops per subscriber by the data's time range.
    A trip connects consecutive stops at different stations, at most `max_travel` seconds apart.
    """
    runs = collapse_runs(
        deduplicate_observations(records), ["imsi"], "second", "loc", DAY
    )
    subscriber_window = Window.partitionBy("imsi").orderBy("run")
    candidate_trips = runs.filter(col("last") - col("first") >= min_stop).select(
        "imsi",
        col("loc").alias("from_loc"),
        lead("loc").over(subscriber_window).alias("to_loc"),
        DEFAULT_SLOTS.label("last").alias("time"),
        (lead("first").over(subscriber_window) - col("last")).alias("seconds"),
    )
    return (
        candidate_trips.filter(
            (col("from_loc") != col("to_loc")) & (col("seconds") <= max_travel)
        )
        .groupBy("from_loc", "to_loc", "time")
        .agg(
            measures.count("trips"),
            count_distinct("imsi").alias("subscribers"),
            avg("seconds").alias("avg_seconds"),
        )
    )


def handovers(records: DataFrame, max_gap: int = MAX_OBSERVATION_GAP) -> DataFrame:
    """Return station changes within `max_gap` seconds, with arrival `second` and elapsed `gap`.

    `undone` marks a ping-pong: the subscriber's next handover reverses this one within a minute.
    """
    chunk_window = Window.partitionBy("imsi", "chunk").orderBy("second", "loc")
    gap = col("second") - lag("second").over(chunk_window)
    handover_events = (
        with_overlapping_chunks(
            deduplicate_observations(records), before=max_gap, after=PING_PONG_WINDOW
        )
        .withColumns({"from_loc": lag("loc").over(chunk_window), "gap": gap})
        .filter((col("from_loc") != col("loc")) & (col("gap") <= max_gap))
    )
    is_ping_pong = (
        (lead("from_loc").over(chunk_window) == col("loc"))
        & (lead("loc").over(chunk_window) == col("from_loc"))
        & (lead("second").over(chunk_window) - col("second") <= PING_PONG_WINDOW)
    )
    return (
        handover_events.withColumn("undone", is_ping_pong.eqNullSafe(True))
        .filter("own")
        .select(
            "imsi", "from_loc", col("loc").alias("to_loc"), "second", "gap", "undone"
        )
    )


def station_handovers(records: DataFrame) -> DataFrame:
    """Count handovers, distinct subscribers and ping-pongs per ordered station pair."""
    return (
        handovers(records)
        .groupBy("from_loc", "to_loc")
        .agg(
            measures.count("handovers"),
            count_distinct("imsi").alias("subscribers"),
            count_if("undone").alias("quick_returns"),
        )
    )


def station_zones(records: DataFrame) -> DataFrame:
    """Cluster stations into connected zones by handover modularity, labelled by minimum `loc`."""
    edges = materialize(
        handovers(records)
        .groupBy(col("from_loc").alias("a"), col("to_loc").alias("b"))
        .agg(measures.count("weight"))
    )
    zones = modularity_communities(edges)
    is_intra_zone = col("zone_loc") == col("other_zone")
    return (
        symmetrize_edges(edges)
        .join(zones.toDF("a", "zone_loc"), "a")
        .join(zones.toDF("b", "other_zone"), "b")
        .groupBy(col("a").alias("loc"), "zone_loc")
        .agg(
            F.sum("weight").alias("handovers"),
            total(when(is_intra_zone, col("weight"))).alias("inner_handovers"),
        )
        .select("loc", "handovers", "zone_loc", "inner_handovers")
    )


def co_moving_subscribers(
    records: DataFrame, within: int = 5 * MINUTE, min_routes: int = 3
) -> DataFrame:
    """Find subscriber pairs whose handovers coincide on at least `min_routes` distinct routes."""
    handover_events = handovers(records).select(
        col("imsi").alias("owner"),
        concat_ws("\t", "from_loc", "to_loc").alias("place"),
        "second",
    )
    return frequent_encounters(handover_events, within, min_routes).toDF(
        "imsi_a", "imsi_b", "shared_routes"
    )


def join_latest_position(accesses: DataFrame, positions: DataFrame) -> DataFrame:
    """Join each network access to the subscriber's latest position report at or before it.

    The as-of match is computed on one row per subscriber and second, then joined back.
    """
    join_keys = ["imsi", "second"]
    reports = positions.select(
        *join_keys, struct("second", "loc", "status").alias("report")
    )
    timeline = materialize(
        reports.unionByName(accesses.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(
            F.max("report").alias("report"),
            count_if(col("report").isNull()).alias("count"),
        )
        .withColumn("chunk", clock.period_index("second", DAY))
    )
    matches = (
        with_running_aggregate(
            timeline, "earlier", F.max, "report", ["imsi"], [["chunk"], ["second"]]
        )
        .filter("count > 0")
        .select(*join_keys, coalesce("report", "earlier").alias("match"))
    )
    return lookup_join(accesses, matches, join_keys, counts=timeline).select(
        "imsi",
        "ts",
        "loc",
        "url",
        col("match.loc").alias("position_loc"),
        col("match.status").alias("position_status"),
        (col("second") - col("match.second")).alias("age_seconds"),
    )


def build_match_events(records: DataFrame, within: int = MATCH_WINDOW) -> DataFrame:
    """Replicate both feeds' distinct observations to each `day` whose accesses they could match."""
    is_report = (col("feed") == POSITION).alias("is_report")
    events = records.select("imsi", "second", "loc", is_report).distinct()
    replicated = with_overlapping_chunks(events, before=within, after=within)
    return replicated.select(*events.columns, date_from_unix_date("chunk").alias("day"))


def access_verdicts(events: DataFrame, within: int = MATCH_WINDOW) -> DataFrame:
    """Classify each network access from `build_match_events` using position reports close in time.

    The `verdict` is `confirmed` if a report has the same station, `conflict` if only other
    stations report, and `unmatched` otherwise. Only the nearest report on each side matters, so
    no join between accesses and reports is needed.
    """
    merged = events.groupBy("imsi", "day", "second", "loc").agg(
        F.max(when(col("is_report"), col("second"))).alias("reported"),
        bool_or(~col("is_report")).alias("accessed"),
    )

    def has_nearby_report(*keys: str) -> Column:
        window = Window.partitionBy("imsi", "day", *keys)
        gap_before = col("second") - F.max("reported").over(window.orderBy("second"))
        gap_after = F.min("reported").over(window.orderBy(desc("second"))) - col(
            "second"
        )
        return least(gap_before, gap_after) <= within

    verdict = when(has_nearby_report("loc"), "confirmed").when(
        col("has_any"), "conflict"
    )
    return (
        merged.withColumn("has_any", has_nearby_report())
        .withColumn("verdict", verdict.otherwise("unmatched"))
        .filter(col("accessed") & (col("day") == clock.to_day("second")))
        .select(
            "imsi",
            clock.from_epoch_seconds("second").alias("ts"),
            "loc",
            "verdict",
            "day",
        )
    )
