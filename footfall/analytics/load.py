"""Traffic over time: hourly counts, spikes, bandwidth peaks and bursts."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from footfall.analytics import measures
from footfall.functions import clock
from footfall.functions.clock import DAY, HOUR, MINUTE
from footfall.functions.columns import total
from footfall.operators.sequences import find_gaps, with_overlapping_chunks
from footfall.sources.access_log import sized_requests, timed_requests
from footfall.storage.scratch import materialize

BASELINE_DAYS = 7
BILLING_INTERVAL = 5 * MINUTE
BILLING_PERCENTILE = 95


def hourly_hits(hits: DataFrame, *keys: str) -> DataFrame:
    """Count hits per key and hour. `hour` is the start of the hour in wall-clock seconds."""
    hour = clock.period_start("second", HOUR).alias("hour")
    return timed_requests(hits).groupBy(*keys, hour).agg(measures.count("hits"))


def hits_by_hour(hits: DataFrame) -> DataFrame:
    """Count hits per logged hour, formatted as `yyyyMMddHH`. Hours with no hits are omitted."""
    return hourly_hits(hits).withColumn(
        "hour", clock.hour_label(clock.from_epoch_seconds("hour"))
    )


def delivery_date_range(lines: DataFrame) -> DataFrame:
    """Return one row with the earliest (`first_day`) and latest (`last_day`) delivery dates."""
    return lines.agg(
        F.min("file_date").alias("first_day"), F.max("file_date").alias("last_day")
    )


def hourly_spikes(hits: DataFrame, date_range: DataFrame, factor: int = 3) -> DataFrame:
    """Compare each hour's hits in `date_range` with that hour's median over the previous week.

    An hour is a `spike` above `baseline * factor` and a `drop` below `baseline / factor`.
    """
    last_hour = clock.to_epoch_seconds("last_day") + DAY - HOUR
    hours = sequence(clock.to_epoch_seconds("first_day"), last_hour, lit(HOUR))
    series = date_range.select(explode(hours).alias("hour")).join(
        hourly_hits(hits), "hour", "left"
    )
    baseline_window = (
        Window.partitionBy(pmod("hour", lit(DAY)))
        .orderBy("hour")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    with_history = series.fillna(0, "hits").withColumn(
        "week", sort_array(collect_list("hits").over(baseline_window))
    )
    baseline = when(size("week") == BASELINE_DAYS, get("week", BASELINE_DAYS // 2))
    flag = (
        when(col("hits") > factor * baseline, "spike")
        .when(factor * col("hits") < baseline, "drop")
        .when(baseline.isNotNull(), "normal")
    )
    return with_history.select(
        clock.from_epoch_seconds("hour").alias("hour_start"),
        "hits",
        baseline.alias("baseline"),
        flag.alias("flag"),
    )


def bandwidth_peaks(hits: DataFrame) -> DataFrame:
    """Compute each day's total bytes, and its peak and p95 bytes per five-minute interval."""
    intervals_per_day = DAY // BILLING_INTERVAL
    percentile_rank = -(-intervals_per_day * BILLING_PERCENTILE // 100)
    interval_bytes = (
        sized_requests(timed_requests(hits))
        .groupBy(clock.period_index("second", BILLING_INTERVAL).alias("interval"))
        .agg(F.sum("body_bytes").alias("load"))
    )
    daily_bytes = interval_bytes.groupBy(
        clock.period_start("interval", intervals_per_day).alias("first")
    ).agg(
        F.sum("load").alias("total_bytes"),
        map_from_entries(collect_list(struct("interval", "load"))).alias("busy"),
    )
    zero_filled_bytes = transform(
        sequence("first", col("first") + intervals_per_day - 1),
        lambda interval: coalesce(try_element_at("busy", interval), lit(0)),
    )
    peak_interval = col("first") + array_position("loads", array_max("loads")) - 1
    return daily_bytes.withColumn("loads", zero_filled_bytes).select(
        clock.to_day(col("first") * BILLING_INTERVAL).alias("day"),
        "total_bytes",
        array_max("loads").alias("peak_bytes"),
        clock.from_epoch_seconds(peak_interval * BILLING_INTERVAL).alias("peak_start"),
        element_at(sort_array("loads"), percentile_rank).alias("p95_bytes"),
    )


def _seconds_in_hour(hour: Column, start: Column, end: Column) -> Column:
    """Count the seconds from `start` to `end` that fall in an hour of the day, across all days."""

    def cumulative_seconds(second: Column) -> Column:
        offset = pmod(second, lit(DAY)) - hour * HOUR
        return clock.period_index(second, DAY) * HOUR + least(
            greatest(offset, lit(0)), lit(HOUR)
        )

    return cumulative_seconds(end) - cumulative_seconds(start)


def server_silences(hits: DataFrame, gap_threshold: int = 2 * HOUR) -> DataFrame:
    """Find gaps longer than `gap_threshold` seconds in each web server's log.

    `last_hit` is null for a gap at the start of the log, and `next_hit` is null if the server never
    resumed logging. `expected_hits` is the server's average traffic for those hours of the day,
    which distinguishes an outage from a low-traffic period.

    Any hit closes a gap, however late it arrived. To keep bad timestamps from extending the log by
    decades, its bounds use only hits dated between one year before the first delivery and their
    own delivery date.
    """
    bucket = clock.period_index("second", math.gcd(gap_threshold, HOUR))
    buckets = timed_requests(hits).groupBy(
        "web_server", "file_date", "day", bucket.alias("cell")
    )
    bucket_bounds = F.min("second").alias("first"), F.max("second").alias("last")
    buckets = materialize(buckets.agg(measures.count("hits"), *bucket_bounds))
    min_valid_date = lit(buckets.agg(F.min("file_date")).first()[0]).cast("date") - 365
    valid_buckets = buckets.filter(col("day").between(min_valid_date, col("file_date")))
    log_bounds = [
        lit(bound).cast("long")
        for bound in valid_buckets.agg(F.min("first"), F.max("last")).first()
    ]

    hour = clock.period_index(pmod("first", lit(DAY)), HOUR).alias("hour")
    hourly_totals = valid_buckets.groupBy(col("web_server").alias("server"), hour).agg(
        *measures.sum_columns("hits")
    )
    timestamps = buckets.select(
        "web_server", explode(array("first", "last")).alias("second")
    )
    gaps = find_gaps(
        timestamps, "web_server", gap_threshold, open_ended=True
    ).withColumns(
        {
            "start": when(col("start") >= log_bounds[0], col("start")),
            "end": when(col("end") <= log_bounds[1], col("end")),
        }
    )
    start = coalesce("start", log_bounds[0])
    end = coalesce("end", log_bounds[1])
    gap_fraction = try_divide(
        *(
            _seconds_in_hour(col("hour"), *bounds)
            for bounds in ((start, end), log_bounds)
        )
    )
    return (
        gaps.filter(end - start > gap_threshold)
        .join(hourly_totals, col("web_server").eqNullSafe(col("server")), "left")
        .groupBy(
            "web_server",
            clock.from_epoch_seconds("start").alias("last_hit"),
            clock.from_epoch_seconds("end").alias("next_hit"),
            (end - start).alias("silent_seconds"),
        )
        .agg(total(col("hits") * gap_fraction).alias("expected_hits"))
    )


def request_bursts(
    hits: DataFrame, min_rate: int = 20, window_seconds: int = MINUTE
) -> DataFrame:
    """Find addresses with at least `min_rate` requests in a sliding window of `window_seconds`."""
    hits_per_second = (
        timed_requests(hits)
        .groupBy("remote_addr", "second")
        .agg(measures.count("hits"))
    )
    sliding_window = (
        Window.partitionBy("remote_addr", "chunk")
        .orderBy("second")
        .rangeBetween(1 - window_seconds, 0)
    )
    request_rates = (
        with_overlapping_chunks(hits_per_second, before=window_seconds - 1)
        .withColumn("rate", F.sum("hits").over(sliding_window))
        .filter("own")
    )
    peak = F.max(struct("rate", (-col("second")).alias("earliness")))
    return (
        request_rates.groupBy("remote_addr")
        .agg(
            peak["rate"].alias("peak_rate"),
            clock.from_epoch_seconds(-peak["earliness"]).alias("peak_at"),
            F.sum(when(col("rate") >= min_rate, col("hits"))).alias("burst_hits"),
            F.sum("hits").alias("hits"),
        )
        .filter(col("peak_rate") >= min_rate)
    )
