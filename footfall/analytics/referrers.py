"""Referrer analytics: traffic sources, hotlinking, search terms and attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from footfall.analytics import measures
from footfall.analytics.visits import is_static_asset, line_id_block
from footfall.functions import urls
from footfall.functions.clock import DAY
from footfall.functions.columns import evaluate_once
from footfall.functions.text import ascii_lower
from footfall.operators.scans import with_running_aggregate, running_distinct
from footfall.sources.access_log import referred_requests, timed_requests, with_derived
from footfall.storage.scratch import materialize

_CUSTOMER_BUCKETS = 1 << 21


def unique_ips_by_referer(hits: DataFrame) -> DataFrame:
    """Count distinct client IPs per referring domain, excluding direct traffic."""
    return referred_requests(hits).groupBy("referer_domain").agg(measures.unique_ips())


def running_unique_ips(hits: DataFrame) -> DataFrame:
    """Compute the cumulative distinct count of client IPs, ordered by referring domain."""
    return running_distinct(referred_requests(hits), "referer_domain", "remote_addr")


def hotlinking_domains(hits: DataFrame, site_host: str) -> DataFrame:
    """Count hits, distinct files and bytes per external host that hotlinks static assets."""
    referred_hits = with_derived(referred_requests(hits), "url", "body_bytes")
    return (
        referred_hits.withColumn("host", ascii_lower("referer_domain"))
        .filter(is_static_asset() & (col("host") != site_host))
        .groupBy("host")
        .agg(
            measures.count("hits"),
            count_distinct("url").alias("files"),
            measures.total_bytes(),
        )
    )


def search_terms(hits: DataFrame) -> DataFrame:
    """Count hits and visitors per search phrase, decoded from the referrer's `q` parameter."""
    return (
        hits.withColumn("encoded", evaluate_once(urls.search_parameter("http_referer")))
        .filter(col("encoded").isNotNull())
        .withColumn("phrase", evaluate_once(urls.search_phrase("encoded")))
        .filter(col("phrase").isNotNull())
        .groupBy("phrase")
        .agg(measures.count("hits"), measures.unique_ips())
    )


def last_touch_attribution(
    hits: DataFrame, site_host: str, goal_url: str, lookback: int = 7 * DAY
) -> DataFrame:
    """Attribute each successful hit on `goal_url` to the visitor's last external referrer domain.

    A conversion with no external referrer within `lookback` seconds is attributed to `-`.
    """
    enriched_hits = with_derived(timed_requests(hits), "url", "referer_domain")
    is_external = col("referer_domain") != site_host
    is_conversion = (col("url") == goal_url) & (col("status") == 200)
    events = materialize(
        enriched_hits.filter(is_external | is_conversion).select(
            "remote_addr",
            "day",
            "second",
            line_id_block(),
            "line_id",
            is_conversion.alias("converts"),
            when(is_external, struct("second", "line_id", "referer_domain")).alias(
                "touch"
            ),
        )
    )
    # Most visitors never convert, so prefilter on a bounded set of hash buckets before shuffling.
    bucket = pmod(xxhash64("remote_addr"), lit(_CUSTOMER_BUCKETS))
    customer_buckets = events.filter("converts").select(bucket.alias("lot")).distinct()
    journeys = materialize(
        events.join(broadcast(customer_buckets), bucket == col("lot"), "left_semi")
    )
    order_levels = [["day"], ["second", "line_block"], ["line_id"]]
    with_prior_touch = with_running_aggregate(
        journeys, "earlier", F.max, "touch", ["remote_addr"], order_levels
    )
    last_touch = coalesce("touch", "earlier")
    within_lookback = col("second") - last_touch["second"] <= lookback
    attributed_domain = when(within_lookback, last_touch["referer_domain"]).otherwise(
        urls.DIRECT
    )
    return (
        with_prior_touch.filter("converts")
        .groupBy(attributed_domain.alias("referer_domain"))
        .agg(measures.count("conversions"), measures.unique_ips())
    )
