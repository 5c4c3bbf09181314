"""Daily visitor activity and retention. Visitors are identified by their raw client address."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from footfall.analytics import measures
from footfall.sources.access_log import timed_requests

_SAMPLE_BUCKETS = 1_000_000


def _distinct_visitor_days(hits: DataFrame) -> DataFrame:
    """Deduplicate by visitor and day, limiting per-visitor windows to one row per day."""
    return timed_requests(hits).select("remote_addr", "day").distinct()


def daily_active_visitors(hits: DataFrame, days: int = 7) -> DataFrame:
    """Return exact daily, new and rolling distinct visitor counts for each day with hits."""
    visitor_window = Window.partitionBy("remote_addr").orderBy("day")
    # A visit counts towards the rolling total until it expires or the next visit supersedes it.
    visits = _distinct_visitor_days(hits).select(
        "day",
        lag("day").over(visitor_window).isNull().alias("is_first"),
        least(datediff(lead("day").over(visitor_window), "day"), lit(days)).alias(
            "lasts"
        ),
    )
    is_visit_day = col("age") == 0
    return (
        visits.withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))
        .groupBy(date_add("day", col("age")).alias("day"))
        .agg(
            count_if(is_visit_day).alias("visitors"),
            count_if(is_visit_day & col("is_first")).alias("new_visitors"),
            measures.count(f"visitors_{days}d"),
        )
        .filter("visitors > 0")
    )


def visitor_retention(hits: DataFrame) -> DataFrame:
    """Compute cohort retention by first-visit date and days since that visit."""
    cohort_day = F.min("day").over(Window.partitionBy("remote_addr"))
    cohort_counts = (
        _distinct_visitor_days(hits)
        .withColumn("cohort_day", cohort_day)
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("days_since"))
        .agg(measures.count("visitors"))
    )
    cohort_size = F.max("visitors").over(Window.partitionBy("cohort_day"))
    return cohort_counts.withColumn("retention", col("visitors") / cohort_size)


def sample_visitors(hits: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all hits for a deterministic sample of visitors, hashed by address and seed."""
    bucket = pmod(xxhash64(lit(seed), "remote_addr"), lit(_SAMPLE_BUCKETS))
    return hits.filter(bucket < fraction * _SAMPLE_BUCKETS)
