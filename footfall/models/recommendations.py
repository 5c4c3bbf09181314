"""Recommend unread articles to each visitor based on the reading history of all visitors.

The model is a mixture over the site's sections. An article's score is its share of its section's
reads times the number of articles the visitor has read in that section, plus `smoothing` times its
share of all reads. Within a section, score order matches popularity order, so candidates come from
the top of a few rankings and no cross join of visitors and pages is needed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    least,
    lit,
    regexp_extract,
    sequence,
    when,
)

from footfall.analytics import measures
from footfall.operators.joins import lookup_join
from footfall.operators.ranking import top_k
from footfall.operators.scans import cumulative_sum
from footfall.sources.access_log import timed_requests, with_request_url
from footfall.storage.scratch import materialize, work_folder

ARTICLE_SUFFIX = ".html"
_SITE_WIDE_SCOPE = "whole site"
_RANKS_PER_ROW = 4096


def article_reads(hits: DataFrame, last_day: date) -> DataFrame:
    """Return the distinct (address, article URL) pairs up to and including `last_day`."""
    requests = with_request_url(timed_requests(hits))
    articles = requests.filter(
        col("url").endswith(ARTICLE_SUFFIX) & (col("day") <= last_day)
    )
    return articles.select("remote_addr", "url").distinct()


def _ranking_scopes() -> Column:
    """Explode an article into its two ranking scopes: its top-level folder and the whole site."""
    section = regexp_extract("url", r"^/[^/]*/", 0)
    return explode(array(section, lit(_SITE_WIDE_SCOPE)))


def _explode_ranks(rank_ranges: DataFrame) -> DataFrame:
    """Emit one row per `rank` from `top` to `bottom`, in chunks to bound array size."""
    starts = sequence("top", "bottom", lit(_RANKS_PER_ROW))
    ranks = sequence("start", least("bottom", col("start") + _RANKS_PER_ROW - 1))
    return rank_ranges.withColumn("start", explode(starts)).withColumn(
        "rank", explode(ranks)
    )


def _score_unread_articles(
    reads: DataFrame, k: int, smoothing: float, scratch_dir: str
) -> DataFrame:
    """Compute the `score` of every unread article that could be in a visitor's top `k`."""
    reads = materialize(reads, scratch_dir)
    articles = (
        reads.groupBy("url")
        .agg(measures.count("readers"))
        .withColumn("chart", _ranking_scopes())
    )
    rank_order = ["chart", desc("readers"), "url"]
    ranked = materialize(
        cumulative_sum(articles, "rank", lit(1), rank_order, scratch_dir), scratch_dir
    )
    scope_stats = ranked.groupBy("chart").agg(
        F.min("rank").alias("top"),
        F.max("rank").alias("last"),
        F.sum("readers").alias("reach"),
    )
    scope_reads = reads.withColumn("chart", _ranking_scopes()).groupBy(
        "remote_addr", "chart"
    )
    scope_reads = lookup_join(
        materialize(scope_reads.agg(measures.count("read")), scratch_dir),
        scope_stats,
        ["chart"],
    )
    # The top (read + k) articles of a scope always include the visitor's k best unread ones.
    max_rank = least("last", col("top") + col("read") + k - 1)
    rank_ranges = materialize(scope_reads.withColumn("bottom", max_rank), scratch_dir)
    affinity = when(
        col("chart") != _SITE_WIDE_SCOPE, col("read") / col("reach")
    ).otherwise(0)
    prior = smoothing / max(reads.count(), 1)
    candidates = _explode_ranks(rank_ranges).select(
        "remote_addr", "rank", (affinity + prior).alias("interest")
    )
    return (
        lookup_join(candidates, ranked, ["rank"])
        .groupBy("remote_addr", "url")
        .agg(F.max(col("interest") * col("readers")).alias("score"))
        .join(reads, ["remote_addr", "url"], "left_anti")
    )


def recommend_articles(
    reads: DataFrame, k: int = 10, smoothing: float = 1.0
) -> DataFrame:
    """Return the exact top `k` unread articles for each visitor, ranked by descending score."""
    with work_folder(reads.sparkSession) as scratch_dir:
        scores = _score_unread_articles(reads, k, smoothing, scratch_dir)
        top_articles = top_k(scores, k, ["remote_addr"], [desc("score"), "url"])
        return materialize(top_articles.select("remote_addr", "position", "url"))
