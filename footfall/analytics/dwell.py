"""Subscriber dwell time at base stations.

Records are ordered by time, then station, within each subscriber, day and slot. A record's duration
runs to the next record, or to the slot end. Time before a slot's first record is not counted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lead,
    struct,
    try_divide,
    when,
)

from footfall.analytics import measures
from footfall.functions import clock
from footfall.functions.slots import DEFAULT_SLOTS, WORK_SLOT, DaySlots
from footfall.operators.ranking import top_k, with_share

DWELL_COLUMNS = ("imsi", "loc", "time", "timelength")


def deduplicate_observations(records: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by subscriber, `second`, station and any extra `keys` before windowing."""
    return records.select(*keys, "imsi", "second", "loc").distinct()


def add_observation_durations(
    observations: DataFrame, slots: DaySlots = DEFAULT_SLOTS
) -> DataFrame:
    """Add the `day`, slot label (`time`) and duration (`seconds`) to each observation."""
    slot_window = Window.partitionBy("imsi", "slot_end").orderBy("second", "loc")
    end_second = coalesce(lead("second").over(slot_window), "slot_end")
    return (
        observations.select(
            "imsi", "loc", "second", slots.end("second").alias("slot_end")
        )
        .withColumn("seconds", end_second - col("second"))
        .withColumns({"day": clock.to_day("second"), "time": slots.label("second")})
    )


def build_timed_observations(
    records: DataFrame, slots: DaySlots = DEFAULT_SLOTS
) -> DataFrame:
    """Deduplicate records into observations and add their durations."""
    return add_observation_durations(deduplicate_observations(records), slots)


def _total_dwell_seconds() -> Column:
    return F.sum("seconds").cast("double").alias("timelength")


def dwell_time(records: DataFrame, slots: DaySlots = DEFAULT_SLOTS) -> DataFrame:
    """Sum dwell seconds per subscriber, station and slot across all days."""
    return (
        build_timed_observations(records, slots)
        .groupBy("imsi", "loc", "time")
        .agg(_total_dwell_seconds())
    )


def aggregate_daily_dwell(timed_observations: DataFrame) -> DataFrame:
    """Sum observation durations, in seconds, per day, subscriber, station and slot."""
    # Including `slot_end` in the grouping key reuses the window's partitioning, avoiding a shuffle.
    grouped = timed_observations.groupBy("day", "imsi", "loc", "time", "slot_end")
    return grouped.agg(_total_dwell_seconds()).drop("slot_end")


def daily_dwell_time(records: DataFrame, slots: DaySlots = DEFAULT_SLOTS) -> DataFrame:
    """Compute dwell seconds per day, subscriber, station and slot."""
    return aggregate_daily_dwell(build_timed_observations(records, slots))


def max_dwell(stays: DataFrame) -> DataFrame:
    """Return the maximum dwell time per subscriber and slot, or null if all durations are null."""
    return stays.groupBy("imsi", "time").agg(F.max("timelength").alias("maxtime"))


def top_dwell(
    stays: DataFrame, n: int = 2, keys: Sequence[str] = ("imsi", "loc")
) -> DataFrame:
    """Return the `n` longest stays per group. Ties sort by other columns ascending, nulls last."""
    tiebreakers = [
        asc_nulls_last(name) for name in ("imsi", "loc", "time") if name not in keys
    ]
    return top_k(stays, n, keys, [desc_nulls_last("timelength"), *tiebreakers]).select(
        *DWELL_COLUMNS
    )


def main_stations(stays: DataFrame, n: int = 2) -> DataFrame:
    """Return the top `n` stations by dwell time per subscriber and slot, with their dwell share.

    `stays` must have one row per subscriber, station and slot, as returned by `dwell_time`.
    """
    slot_total = F.sum("timelength").over(Window.partitionBy("imsi", "time"))
    shares = stays.withColumn("share", try_divide("timelength", slot_total))
    return top_k(shares, n, ["imsi", "time"], [desc("timelength"), "loc"]).select(
        "imsi", "time", "position", "loc", "timelength", "share"
    )


def home_work_stations(timed_observations: DataFrame) -> DataFrame:
    """Return each subscriber's top station by dwell time outside and during working hours.

    `timed_observations` is the output of `build_timed_observations`, optionally pre-aggregated.
    It must have `seconds` by subscriber, station and slot.
    """
    at_work = col("at_work")
    totals = (
        timed_observations.withColumn("at_work", col("time") == WORK_SLOT)
        .groupBy("imsi", "loc", "at_work")
        .agg(*measures.sum_columns("seconds"))
    )
    sort_key = struct((-col("seconds")).alias("rank"), "loc")
    home = F.min(when(~at_work, sort_key))
    work = F.min(when(at_work, sort_key))
    return totals.groupBy("imsi").agg(
        home["loc"].alias("home_loc"),
        (-home["rank"]).alias("home_seconds"),
        work["loc"].alias("work_loc"),
        (-work["rank"]).alias("work_seconds"),
    )


def commute_matrix(home_work: DataFrame) -> DataFrame:
    """Count subscribers per home-work station pair, with their share of the home station total."""
    commutes = (
        home_work.dropna(subset=["home_loc", "work_loc"])
        .groupBy("home_loc", "work_loc")
        .agg(measures.count("subscribers"))
    )
    return with_share(commutes, "share", "subscribers", key="home_loc")
