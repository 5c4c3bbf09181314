"""Site traffic metrics by page and directory."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    nullif,
    regexp_count,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    unix_date,
    when,
)

from footfall.analytics import measures
from footfall.analytics.regions import with_region
from footfall.functions import clock, urls
from footfall.operators.intervals import RangeLookup
from footfall.operators.ranking import exact_percentiles, top_k
from footfall.operators.scans import running_distinct
from footfall.operators.sequences import with_session
from footfall.sources.access_log import (
    sized_requests,
    timed_requests,
    with_derived,
    with_request_url,
)


def preaggregate_page_hits(hits: DataFrame) -> DataFrame:
    """Pre-aggregate hits by page. `page_views` and `bytes_by_url` accept the result as `hits`."""
    by_page = with_derived(hits, "url", "body_bytes").groupBy("url")
    return by_page.agg(measures.count("_tally"), *measures.sum_columns("body_bytes"))


def page_views(hits: DataFrame) -> DataFrame:
    """Count hits per page."""
    if "_tally" in hits.columns:
        return hits.selectExpr("url", "_tally AS views")
    return with_request_url(hits).groupBy("url").agg(measures.count("views"))


def unique_ips_by_url(hits: DataFrame) -> DataFrame:
    """Count distinct client addresses per page."""
    return with_request_url(hits).groupBy("url").agg(measures.unique_ips())


def running_unique_ips(hits: DataFrame) -> DataFrame:
    """Compute the cumulative distinct count of client addresses over pages sorted by URL."""
    return running_distinct(with_request_url(hits), "url", "remote_addr")


def bytes_by_url(hits: DataFrame) -> DataFrame:
    """Sum bytes served per page as a 64-bit integer. Pages with no parseable size are omitted."""
    if "_tally" in hits.columns:
        return sized_requests(hits).selectExpr("url", "body_bytes AS total_bytes")
    return (
        with_request_url(sized_requests(hits))
        .groupBy("url")
        .agg(measures.total_bytes())
    )


def response_size_percentiles(hits: DataFrame) -> DataFrame:
    """Compute the exact p50, p95, p99 and maximum response size per page."""
    percentiles = {"p50_bytes": 50, "p95_bytes": 95, "p99_bytes": 99, "max_bytes": 100}
    size_stats = exact_percentiles(
        with_request_url(sized_requests(hits)), "url", "body_bytes", percentiles
    )
    return size_stats.withColumnRenamed("count", "sized_hits")


def cache_savings(hits: DataFrame, ttl: int = clock.HOUR) -> DataFrame:
    """Simulate a cache with a TTL of `ttl` seconds and return the hits and bytes saved per page.

    Only successful GET requests with a known size count. The cache key is the request, including
    its query string, and an entry is refetched once its age reaches the TTL. Within a second, the
    largest response is treated as the fetch. Each fetch depends on the previous one, so a key's
    timestamps are scanned in order, in sessions split at gaps of at least the TTL. Each distinct
    second takes 8 bytes, so memory is bounded by the data's time range.
    """
    parsed_hits = with_request_url(sized_requests(timed_requests(hits)))
    hits_per_second = (
        parsed_hits.filter("method = 'GET' AND status = 200 AND body_bytes >= 0")
        .groupBy(
            "url", "request", col("second").alias("start"), col("second").alias("end")
        )
        .agg(
            measures.count("hits"),
            measures.total_bytes(),
            F.max("body_bytes").alias("size"),
        )
    )
    sessionized = with_session(hits_per_second, "request", ttl - 1)
    session_start = F.min("start").over(Window.partitionBy("request", "session"))
    packed_event = shiftleft(col("start") - session_start, 31) + col("size")

    def make_state(
        expires_at: Column, fetches: Column, fetched_bytes: Column
    ) -> Column:
        return struct(
            expires_at.alias("expires"),
            fetches.alias("fetches"),
            fetched_bytes.alias("size"),
        )

    def update_state(state: Column, event: Column) -> Column:
        second = shiftright(event, 31)
        size = event % 2**31
        miss_state = make_state(
            second + ttl, state["fetches"] + 1, state["size"] + size
        )
        return when(second >= state["expires"], miss_state).otherwise(state)

    initial_state = make_state(*[lit(0).cast("long")] * 3)
    final_state = aggregate(
        sort_array(collect_list("moment")), initial_state, update_state
    ).alias("cache")
    by_session = sessionized.withColumn("moment", packed_event).groupBy(
        "url", "request", "session"
    )
    return (
        by_session.agg(*measures.sum_columns("hits", "total_bytes"), final_state)
        .groupBy("url")
        .agg(
            *measures.sum_columns("hits"),
            F.sum(col("hits") - col("cache.fetches")).alias("cached_hits"),
            *measures.sum_columns("total_bytes"),
            F.sum(col("total_bytes") - col("cache.size")).alias("saved_bytes"),
        )
    )


def _top_value(column: str) -> Column:
    sort_key = struct((-col("views")).alias("rank"), column)
    return F.min(when(col(column).isNotNull(), sort_key))[column]


def page_scorecard(hits: DataFrame, lookup: RangeLookup, site_host: str) -> DataFrame:
    """Return views, visitors, bytes, error rate, top external referrer and top region per page."""
    dimensions = ["remote_addr", "outside_referer", "region"]
    parsed_hits = with_derived(hits, "url", "body_bytes", "referer_domain")
    enriched_hits = with_region(parsed_hits, lookup).withColumn(
        "outside_referer", nullif("referer_domain", lit(site_host))
    )
    by_dimension = enriched_hits.groupingSets(
        [["url", dim] for dim in dimensions], "url", *dimensions
    ).agg(measures.count("views"), measures.total_bytes(), measures.error_count())

    def sum_over_visitors(name: str) -> Column:
        return F.sum(when(col("remote_addr").isNotNull(), col(name)))

    return by_dimension.groupBy("url").agg(
        sum_over_visitors("views").alias("views"),
        count("remote_addr").alias("unique_ips"),
        sum_over_visitors("total_bytes").alias("total_bytes"),
        (sum_over_visitors("errors") / sum_over_visitors("views")).alias("error_rate"),
        _top_value("outside_referer").alias("top_referer"),
        _top_value("region").alias("top_region"),
    )


def directory_traffic(hits: DataFrame) -> DataFrame:
    """Roll up hits, pages, visitors and bytes per directory, including its subdirectories."""
    hits_with_folder = (
        with_derived(hits, "url", "body_bytes")
        .filter(col("url").startswith("/"))
        .withColumn("folder", urls.folder("url"))
    )
    # Pre-aggregate so only one row per page and per (folder, visitor) is exploded to ancestors.
    leaf_totals = hits_with_folder.groupingSets(
        [["folder", "url"], ["folder", "remote_addr"]], "folder", "url", "remote_addr"
    ).agg(measures.count("hits"), measures.total_bytes())
    is_page = col("url").isNotNull()
    directory_totals = (
        leaf_totals.withColumn("directory", explode(urls.ancestor_folders("folder")))
        .groupBy("directory")
        .agg(
            F.sum(when(is_page, col("hits"))).alias("hits"),
            count("url").alias("urls"),
            measures.unique_ips(),
            F.sum(when(is_page, col("total_bytes"))).alias("total_bytes"),
        )
    )
    depth = regexp_count("directory", lit("/")) - 1
    return directory_totals.select(
        "directory", depth.alias("depth"), *directory_totals.columns[1:]
    )


def trending_pages(hits: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top `k` pages by day-over-day gain in distinct visitors."""
    by_day_and_page = with_request_url(timed_requests(hits)).groupBy("day", "url")
    previous_day_window = (
        Window.partitionBy("url").orderBy(unix_date("day")).rangeBetween(-1, -1)
    )
    gains = (
        by_day_and_page.agg(measures.unique_ips())
        .withColumn(
            "previous_ips",
            coalesce(F.max("unique_ips").over(previous_day_window), lit(0)),
        )
        .withColumn("gain", col("unique_ips") - col("previous_ips"))
        .filter("gain > 0")
    )
    return top_k(gains, k, ["day"], [desc("gain"), "url"]).select(
        "day", "position", "url", "unique_ips", "previous_ips", "gain"
    )
