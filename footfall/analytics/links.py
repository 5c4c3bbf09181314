"""Graph analytics on the internal links that visitors followed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, when

from footfall.analytics import measures
from footfall.analytics.visits import is_static_asset
from footfall.functions import urls
from footfall.functions.columns import evaluate_once
from footfall.operators.link_graph import LinkGraph
from footfall.sources.access_log import with_request_url
from footfall.storage.scratch import work_folder

HOME_PAGE = "/"
MISSING_STATUSES = (404, 410)


def extract_internal_links(hits: DataFrame, origin: str) -> DataFrame:
    """Return a (`source`, `target`) edge for each page view with a referrer on `origin`."""
    source = evaluate_once(urls.same_origin_path("http_referer", origin))
    page_hits = with_request_url(hits).filter(~is_static_asset())
    links = page_hits.select(source.alias("source"), col("url").alias("target"))
    return links.filter(col("source").isNotNull())


def page_rank(hits: DataFrame, origin: str) -> DataFrame:
    """Compute link counts and PageRank for each page in the link graph."""
    with work_folder(hits.sparkSession) as scratch_dir:
        scores = LinkGraph(
            extract_internal_links(hits, origin), scratch_dir
        ).page_rank()
    return scores.withColumnRenamed("node", "url")


def click_depth(hits: DataFrame, origin: str) -> DataFrame:
    """Return each linked page's depth and predecessor on a shortest path from the home page."""
    with work_folder(hits.sparkSession) as scratch_dir:
        depths = LinkGraph(extract_internal_links(hits, origin), scratch_dir).hops_from(
            HOME_PAGE
        )
    return depths.withColumnsRenamed({"node": "url", "via": "via_url"})


def broken_links(hits: DataFrame, origin: str) -> DataFrame:
    """Find internal links to pages or embedded assets that have returned 404 or 410.

    `failure_rate` distinguishes dead links from temporarily missing targets.
    """
    source = evaluate_once(urls.same_origin_path("http_referer", origin))
    is_missing = col("status").isin(*MISSING_STATUSES)
    return (
        with_request_url(hits)
        .withColumn("from_url", source)
        .filter(col("from_url").isNotNull())
        .groupBy("from_url", col("url").alias("to_url"))
        .agg(
            measures.count("hits"),
            count_if(is_missing).alias("failures"),
            count_distinct(when(is_missing, col("remote_addr"))).alias("failed_ips"),
        )
        .filter("failures > 0")
        .withColumn("failure_rate", col("failures") / col("hits"))
    )
