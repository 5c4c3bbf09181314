"""Approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
)

from footfall.analytics import measures
from footfall.analytics.words import tokenize
from footfall.functions import clock
from footfall.sources.access_log import (
    referred_requests,
    timed_requests,
    with_request_url,
)

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
REGISTER_BITS = 13
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_MERGE_GROUPS = 64


def _visitor_sketch() -> Column:
    return hll_sketch_agg("remote_addr", REGISTER_BITS)


def approx_unique_ips_by_url(hits: DataFrame) -> DataFrame:
    """Compute exact views and approximate distinct visitors per page."""
    return (
        with_request_url(hits)
        .groupBy("url")
        .agg(
            measures.count("views"),
            hll_sketch_estimate(_visitor_sketch()).alias("approx_ips"),
        )
    )


def daily_referer_sketches(hits: DataFrame) -> DataFrame:
    """Build a `visitors` HLL sketch per referring domain and day, at most about 4 kB each."""
    referred_hits = referred_requests(timed_requests(hits))
    return referred_hits.groupBy("referer_domain", "day").agg(
        _visitor_sketch().alias("visitors")
    )


def weekly_referer_reach(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to weekly active days and estimated distinct visitors per domain."""
    return sketches.groupBy(
        "referer_domain", clock.week_start("day").alias("week_start")
    ).agg(
        bit_count(bit_or(expr("shiftleft(1, weekday(day))")))
        .cast("long")
        .alias("active_days"),
        hll_sketch_estimate(hll_union_agg("visitors")).alias("approx_ips"),
    )


def approx_dwell_quantiles(stays: DataFrame) -> DataFrame:
    """Compute stay counts and dwell-time quantiles (0.1% rank error) per station and slot."""
    quantiles = percentile_approx(
        "timelength", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        stays.filter(col("timelength").isNotNull())
        .groupBy("loc", "time")
        .agg(
            measures.count("stays"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_frequent_words(
    df: DataFrame, column: str, support: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Find all words with relative frequency at least `support`, and none below `support - error`.

    Each task builds one frequent-items sketch, and the sketches are merged in two stages. With
    `n` counters, the error is at most 2.625 / `n` of the total word count. Sketches are sized for
    `error / 2`, and the threshold is midway between `support - error` and `support`.
    """
    num_counters = math.ceil(2.625 / (error / 2))
    threshold = support - error / 2
    max_items = math.ceil(1 / (support - error))
    partial_sketches = (
        tokenize(df.select(column), column)
        .groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("group"))
        .agg(
            expr(f"approx_top_k_accumulate(word, {num_counters})").alias("sketch"),
            measures.count("words"),
        )
    )
    # Spark cannot merge zero sketches. Grouping by a key lets empty tasks skip the merge.
    merged = partial_sketches.groupBy(floor(col("group") / _MERGE_GROUPS)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        *measures.sum_columns("words"),
    )
    return (
        merged.select(
            "words", expr(f"inline(approx_top_k_estimate(sketch, {max_items}))")
        )
        .filter(col("count") >= threshold * col("words"))
        .select(col("item").alias("word"), col("count").alias("approx_occurrences"))
    )
