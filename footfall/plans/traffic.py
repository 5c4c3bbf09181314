"""Web traffic queries covering pages, bandwidth, clients, referrers and load over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import clients, links, load, pages, referrers, sketches
from footfall.analytics.ranges import region_lookup
from footfall.jobs.summaries import store_referer_sketches
from footfall.models import forecasts
from footfall.plans import site
from footfall.sources.tables import delivery_dates, read_hits, read_table
from footfall.storage.scratch import result_path


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per page from the log table."""
    return pages.page_views(read_hits(spark, data_dir, "url"))


def unique_ips_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct client IPs per page from the log table."""
    return pages.unique_ips_by_url(read_hits(spark, data_dir, "remote_addr", "url"))


def hits_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per event-time hour from the log table."""
    return load.hits_by_hour(read_hits(spark, data_dir, "ts"))


def hits_by_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per user-agent string from the log table."""
    return clients.hits_by_user_agent(read_hits(spark, data_dir, "http_user_agent"))


def bytes_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes served per page from the log table."""
    return pages.bytes_by_url(read_hits(spark, data_dir, "url", "body_bytes"))


def unique_ips_by_referer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct client IPs per referring domain from the log table."""
    hits = read_hits(spark, data_dir, "remote_addr", "referer_domain")
    return referrers.unique_ips_by_referer(hits)


def running_unique_ips_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative count of distinct client IPs, ordered by URL."""
    return pages.running_unique_ips(read_hits(spark, data_dir, "remote_addr", "url"))


def running_unique_ips_by_referer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative count of distinct client IPs, ordered by referring domain."""
    return referrers.running_unique_ips(
        read_hits(spark, data_dir, "remote_addr", "referer_domain")
    )


def page_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize views, visitors, bytes, errors, top external referrer and top region per page."""
    columns = "remote_addr", "url", "status", "body_bytes", "referer_domain"
    lookup = region_lookup(read_table(spark, data_dir, "ip_ranges"))
    return pages.page_scorecard(read_hits(spark, data_dir, *columns), lookup, site.HOST)


def directory_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic per URL directory, including its subdirectories."""
    return pages.directory_traffic(
        read_hits(spark, data_dir, "remote_addr", "url", "body_bytes")
    )


def response_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of response size per page."""
    return pages.response_size_percentiles(
        read_hits(spark, data_dir, "url", "body_bytes")
    )


def cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hits and bytes per page that a cache with a one-hour TTL would serve."""
    columns = "ts", "method", "url", "status", "body_bytes"
    return pages.cache_savings(read_hits(spark, data_dir, *columns))


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten pages by day-over-day visitor growth."""
    return pages.trending_pages(read_hits(spark, data_dir, "remote_addr", "ts", "url"))


def browser_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user-agent product's daily share of hits."""
    hits = read_hits(spark, data_dir, "remote_addr", "ts", "http_user_agent")
    return clients.browser_share_by_day(hits)


def user_agent_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per browser, OS and device family."""
    return clients.user_agent_families(read_hits(spark, data_dir, "http_user_agent"))


def referer_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract visitors' search terms from referrer URLs."""
    return referrers.search_terms(
        read_hits(spark, data_dir, "remote_addr", "http_referer")
    )


def hotlinking_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find external domains that hotlink the site's assets, with their bandwidth usage."""
    hits = read_hits(spark, data_dir, "url", "body_bytes", "referer_domain")
    return referrers.hotlinking_domains(hits, site.HOST)


def server_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over two hours in each web server's log, with the expected hit count."""
    return load.server_silences(read_hits(spark, data_dir, "ts"))


def hourly_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly series, flagging spikes and outages against the previous week."""
    date_range = load.delivery_date_range(read_table(spark, data_dir, "access_log"))
    return load.hourly_spikes(read_hits(spark, data_dir, "ts"), date_range)


def daily_bandwidth_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak and 95th percentile of bytes per five-minute interval."""
    return load.bandwidth_peaks(read_hits(spark, data_dir, "ts", "body_bytes"))


def request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client IPs that send at least 20 requests within a one-minute window."""
    return load.request_bursts(read_hits(spark, data_dir, "remote_addr", "ts"))


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each server's hourly hits for the last three days from the preceding days."""
    dates = delivery_dates(read_table(spark, data_dir, "access_log")) or [date.today()]
    return forecasts.hourly_traffic_forecast(
        read_hits(spark, data_dir, "ts"), dates[0], dates[-1]
    )


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the graph of internal links that visitors followed."""
    return links.page_rank(
        read_hits(spark, data_dir, "url", "http_referer"), site.ORIGIN
    )


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of clicks from the home page to each linked page."""
    return links.click_depth(
        read_hits(spark, data_dir, "url", "http_referer"), site.ORIGIN
    )


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find internal links that led visitors to a missing resource."""
    hits = read_hits(spark, data_dir, "remote_addr", "url", "status", "http_referer")
    return links.broken_links(hits, site.ORIGIN)


def approx_unique_ips_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per page, using bounded memory per page."""
    return sketches.approx_unique_ips_by_url(
        read_hits(spark, data_dir, "remote_addr", "url")
    )


def approx_weekly_referer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly distinct visitors per referring domain from stored daily sketches."""
    hits = read_hits(spark, data_dir, "remote_addr", "ts", "referer_domain")
    daily_sketches = store_referer_sketches(hits, result_path(spark), batch=data_dir)
    return sketches.weekly_referer_reach(daily_sketches)
