"""Traffic breakdowns by browser, operating system and device."""

from pyspark.sql import DataFrame

from footfall.analytics import measures
from footfall.functions import agents
from footfall.operators.ranking import with_share
from footfall.sources.access_log import timed_requests


def hits_by_user_agent(hits: DataFrame) -> DataFrame:
    """Count hits per raw user-agent string."""
    return hits.groupBy("http_user_agent").agg(measures.count("hits"))


def browser_share_by_day(hits: DataFrame) -> DataFrame:
    """Compute daily hits, visitors and hit share by the user agent's first product token."""
    product_counts = (
        timed_requests(hits)
        .groupBy("day", agents.product("http_user_agent").alias("product"))
        .agg(measures.count("hits"), measures.unique_ips())
    )
    return with_share(product_counts, "share", "hits", key="day")


def user_agent_families(hits: DataFrame) -> DataFrame:
    """Count hits and distinct user agents per browser, operating system and device family.

    Hits are pre-aggregated by user agent, so each distinct string is classified only once.
    """
    return (
        hits_by_user_agent(hits)
        .groupBy(
            agents.browser_family("http_user_agent").alias("browser"),
            agents.system_family("http_user_agent").alias("system"),
            agents.device_family("http_user_agent").alias("device"),
        )
        .agg(*measures.sum_columns("hits"), measures.count("agents"))
    )
