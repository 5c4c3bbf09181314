"""Base station analytics: load, occupancy, footfall and top sites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    struct,
    when,
)

from footfall.analytics import measures
from footfall.analytics.dwell import home_work_stations, build_timed_observations
from footfall.functions import clock, urls
from footfall.functions.columns import evaluate_once, total
from footfall.functions.slots import DEFAULT_SLOTS, DaySlots
from footfall.functions.text import ascii_lower
from footfall.operators.ranking import top_k
from footfall.sources.feeds import NETWORK, POSITION
from footfall.storage.scratch import materialize


def hourly_load(records: DataFrame) -> DataFrame:
    """Count each feed's records, distinct subscribers and distinct devices per station and hour."""
    return (
        records.groupBy(
            "loc", clock.period_start("second", clock.HOUR).alias("hour_start")
        )
        .agg(
            count_if(col("feed") == POSITION).alias("position_records"),
            count_if(col("feed") == NETWORK).alias("network_records"),
            count_distinct("imsi").alias("subscribers"),
            count_distinct("imei").alias("devices"),
        )
        .withColumn("hour_start", clock.from_epoch_seconds("hour_start"))
    )


def peak_occupancy(records: DataFrame, slots: DaySlots = DEFAULT_SLOTS) -> DataFrame:
    """Find the peak concurrent subscriber count per station and day, and when it first occurs.

    Arrivals and departures are netted per second. This limits each window partition to 86,401
    rows, even for the busiest station, and a simultaneous departure and arrival do not overlap.
    """
    arrival = expr("struct(second AS at, 1 AS change)")
    departure = expr("struct(second + seconds AS at, -1 AS change)")
    deltas = (
        build_timed_observations(records, slots)
        .filter("seconds > 0")
        .select("loc", "day", "seconds", inline(array(arrival, departure)))
        .groupBy("loc", "day", "at")
        .agg(
            *measures.sum_columns("change"),
            F.sum(when(col("change") > 0, col("seconds"))).alias("seconds"),
        )
    )
    occupancy = F.sum("change").over(Window.partitionBy("loc", "day").orderBy("at"))
    peak = F.max(struct("present", (-col("at")).alias("earliness")))
    return (
        deltas.withColumn("present", occupancy)
        .groupBy("loc", "day")
        .agg(
            peak["present"].alias("peak_subscribers"),
            clock.from_epoch_seconds(-peak["earliness"]).alias("peak_at"),
            F.sum("seconds").alias("subscriber_seconds"),
        )
    )


def daily_footfall(records: DataFrame) -> DataFrame:
    """Count residents, workers and visitors per station and day.

    A subscriber whose home and work stations are the same counts as a resident.
    """
    stays = materialize(
        build_timed_observations(records)
        .groupBy("imsi", "loc", "day", "time")
        .agg(*measures.sum_columns("seconds"))
    )
    is_resident = col("loc").eqNullSafe(col("home_loc"))
    is_worker = col("loc").eqNullSafe(col("work_loc")) & ~is_resident
    is_visitor = ~(is_resident | is_worker)
    return (
        stays.groupBy("imsi", "loc", "day")
        .agg(*measures.sum_columns("seconds"))
        .join(home_work_stations(stays), "imsi")
        .groupBy("loc", "day")
        .agg(
            count_if(is_resident).alias("residents"),
            count_if(is_worker).alias("workers"),
            count_if(is_visitor).alias("visitors"),
            total(when(is_visitor, col("seconds"))).alias("visitor_seconds"),
        )
    )


def top_sites(
    network_records: DataFrame, k: int = 3, slots: DaySlots = DEFAULT_SLOTS
) -> DataFrame:
    """Return the top `k` hosts per station and slot, ranked by subscribers and then accesses."""
    sites = (
        network_records.withColumn("host", evaluate_once(ascii_lower(urls.host("url"))))
        .filter(col("host").isNotNull())
        .groupBy("loc", slots.label("second").alias("time"), "host")
        .agg(count_distinct("imsi").alias("subscribers"), measures.count("accesses"))
    )
    order_by = [desc("subscribers"), desc("accesses"), "host"]
    return top_k(sites, k, ["loc", "time"], order_by).select(
        "loc", "time", "position", "host", "subscribers", "accesses"
    )
