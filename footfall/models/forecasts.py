"""Seasonal forecasts, each returned with actuals and a naive baseline."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
)

from footfall.analytics import measures
from footfall.analytics.load import hourly_hits
from footfall.functions import clock
from footfall.functions.clock import DAY, HOUR
from footfall.functions.columns import total
from footfall.functions.slots import DEFAULT_SLOTS, DaySlots
from footfall.storage.scratch import materialize

_MIN_DAYS_FOR_TRIMMING = 5
_SAME_DAY_TYPE_WEIGHT = 4
_RECENT_DAYS = 14
_RECENT_WEIGHT = 2


def _midnight_epoch_seconds(day: date) -> int:
    return (day - date(1970, 1, 1)).days * DAY


def _seasonal_index(
    training: DataFrame, start: int, cutoff: int, end: int
) -> DataFrame:
    """Estimate site-wide traffic relative to its mean for each hour from `cutoff` to `end`.

    The index is the normalized hour-of-day mean times a weekday or weekend factor. Given enough
    days, the mean excludes the highest and lowest so that one spike or outage does not skew it.
    """
    site_hits = training.groupBy("hour").agg(*measures.sum_columns("hits"))
    mean = lit(
        site_hits.agg(total("hits")).first()[0] * HOUR / max(cutoff - start, HOUR)
    )
    hours = (
        training.sparkSession.range(start, end, HOUR)
        .toDF("hour")
        .join(site_hits, "hour", "left")
    )
    train_hits = when(col("hour") < cutoff, coalesce("hits", lit(0)))

    hour_window = Window.partitionBy(pmod("hour", lit(DAY)))
    days = count(train_hits).over(hour_window)
    hits = F.sum(train_hits).over(hour_window)
    extremes = F.min(train_hits).over(hour_window) + F.max(train_hits).over(hour_window)
    trimmed_mean = when(
        days >= _MIN_DAYS_FOR_TRIMMING, (hits - extremes) / (days - 2)
    ).otherwise(try_divide(hits, days))
    day_type_window = Window.partitionBy(clock.is_weekend(clock.to_day("hour")))
    day_type_factor = coalesce(
        try_divide(avg(train_hits).over(day_type_window), mean), lit(1.0)
    )
    indexed = hours.select(
        "hour", (try_divide(trimmed_mean, mean) * day_type_factor).alias("index")
    )
    return indexed.filter(col("hour") >= cutoff)


def hourly_traffic_forecast(
    hits: DataFrame, first_day: date, last_day: date, test_days: int = 3
) -> DataFrame:
    """Return predicted and actual hourly hits per server for the last `test_days` of a date range.

    The prediction is the server's hourly mean over the training days, scaled by a seasonal index.
    The index is pooled across all servers because per-server hourly counts are too noisy.
    """
    start = _midnight_epoch_seconds(first_day)
    end = _midnight_epoch_seconds(last_day) + DAY
    cutoff = end - test_days * DAY
    counts = materialize(
        hourly_hits(hits.filter(col("web_server").isNotNull()), "web_server").filter(
            col("hour").between(start, end - HOUR)
        )
    )
    training = counts.filter(col("hour") < cutoff)
    return (
        training.groupBy("web_server")
        .agg((F.sum("hits") / ((cutoff - start) // HOUR)).alias("flat_hits"))
        .withColumn("hour", explode(sequence(lit(cutoff), lit(end - HOUR), lit(HOUR))))
        .join(_seasonal_index(training, start, cutoff, end), "hour")
        .join(counts, ["web_server", "hour"], "left")
        .select(
            "web_server",
            clock.from_epoch_seconds("hour").alias("hour_start"),
            coalesce("hits", lit(0)).alias("actual_hits"),
            "flat_hits",
            (col("flat_hits") * col("index")).alias("predicted_hits"),
        )
    )


def _best_station(score_col: str) -> Column:
    """Aggregate to a struct whose `loc` is the station with the highest positive score."""
    sort_key = struct(
        (-col(score_col)).alias("rank"), (-col("seen")).alias("tie"), "loc"
    )
    return F.min(when(col(score_col) > 0, sort_key))


def station_forecast(
    records: DataFrame, test_day: date, slots: DaySlots = DEFAULT_SLOTS
) -> DataFrame:
    """Predict each subscriber's station for every slot of `test_day` and count correct predictions.

    The prediction is the most frequent station in that slot on earlier days, with extra weight for
    recent days and days of the same type (weekday or weekend). Slots without history fall back to
    `usual_loc`, the subscriber's most frequent station overall, which is also the baseline.
    """
    test_date = lit(test_day)
    is_training = col("day") < test_date
    is_same_day_type = clock.is_weekend("day") == clock.is_weekend(test_date)
    weight = when(is_same_day_type, _SAME_DAY_TYPE_WEIGHT).otherwise(1) * when(
        datediff(test_date, "day") <= _RECENT_DAYS, _RECENT_WEIGHT
    ).otherwise(1)
    station_stats = records.groupBy(
        "imsi", slots.label("second").alias("time"), "loc"
    ).agg(
        count_if(is_training).alias("trained"),
        total(when(is_training, weight)).alias("habit"),
        count_if(col("day") == test_date).alias("tested"),
    )
    # Each subscriber now has one row per slot and station, and all windows share one shuffle.
    predictions = (
        station_stats.repartition("imsi")
        .withColumn("seen", F.sum("trained").over(Window.partitionBy("imsi", "loc")))
        .withColumn(
            "usual_loc", _best_station("seen").over(Window.partitionBy("imsi"))["loc"]
        )
        .withColumn(
            "pick",
            _best_station("habit").over(Window.partitionBy("imsi", "time"))["loc"],
        )
        .filter(col("usual_loc").isNotNull())
    )

    def aggregate_slot(label: str) -> Column:
        in_slot = col("time") == label

        def count_correct(station: Column) -> Column:
            return total(when(in_slot & (col("loc") == station), col("tested")))

        return struct(
            lit(label).alias("time"),
            col("usual_loc"),
            coalesce(F.max(when(in_slot, col("pick"))), "usual_loc").alias(
                "predicted_loc"
            ),
            total(when(in_slot, col("tested"))).alias("test_records"),
            count_correct(col("usual_loc")).alias("usual_right"),
            count_correct(coalesce("pick", "usual_loc")).alias("predicted_right"),
        )

    slot_results = array(*map(aggregate_slot, slots.labels)).alias("slots")
    return (
        predictions.groupBy("imsi", "usual_loc")
        .agg(slot_results)
        .select("imsi", inline("slots"))
    )
