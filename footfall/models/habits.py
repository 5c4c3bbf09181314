"""Detect days on which a subscriber's behaviour is anomalous, as with a stolen or cloned SIM."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from footfall.functions.columns import total


def _dwell_seconds_by(*keys: str) -> Column:
    return F.sum("timelength").over(Window.partitionBy("imsi", *keys))


def score_daily_anomalies(
    daily_dwell: DataFrame, min_other_days: int = 3, margin: float = 0.4
) -> DataFrame:
    """Score each subscriber-day from 0 to 1, using the subscriber's other days as the baseline.

    `new_station_share` is the fraction of the day's dwell time at stations seen on no other day.
    `dwell_shift` is the total variation distance between the day's and the baseline's dwell time
    distributions over slots and stations. `score` is the mean of the two, and `usual_score` is the
    mean score of the other days. `is_unusual` requires `score` to exceed `usual_score` by at least
    `margin`, so highly mobile subscribers are not flagged every day. A subscriber with only one
    day has no baseline and scores 0.
    """
    seconds = col("timelength")
    # Each subscriber has only one row per day, slot and station, and all windows share one shuffle.
    with_baseline = (
        daily_dwell.filter("timelength > 0")
        .withColumn("overall", _dwell_seconds_by())
        .withColumn("at_station", _dwell_seconds_by("loc"))
        .withColumn("is_new", _dwell_seconds_by("loc", "day") == col("at_station"))
        .withColumn("habit", _dwell_seconds_by("loc", "time") - seconds)
        .withColumn("today", _dwell_seconds_by("day"))
        .withColumn("other_days_total", col("overall") - col("today"))
    )
    has_baseline = col("other_days_total") > 0
    share_diff = seconds / col("today") - try_divide("habit", "other_days_total")
    daily_metrics = with_baseline.groupBy("imsi", "day").agg(
        F.sum(seconds).cast("long").alias("seconds"),
        (total(when(has_baseline & col("is_new"), seconds)) / F.sum(seconds)).alias(
            "new_station_share"
        ),
        F.round(total(when(share_diff > 0, share_diff)), 9).alias("dwell_shift"),
    )
    subscriber_window = Window.partitionBy("imsi")
    score = col("score")
    is_unusual = (col("other_days") >= min_other_days) & (
        score - col("usual_score") >= margin
    )
    baseline_score = try_divide(
        F.sum(score).over(subscriber_window) - score, "other_days"
    )
    return (
        daily_metrics.withColumn(
            "score", (col("new_station_share") + col("dwell_shift")) / 2
        )
        .withColumn("other_days", count("*").over(subscriber_window) - 1)
        .withColumn("usual_score", F.round(coalesce(baseline_score, lit(0.0)), 9))
        .withColumn("is_unusual", is_unusual)
    )
