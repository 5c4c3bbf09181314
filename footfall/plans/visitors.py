"""Query plans for visitor behavior and audience analytics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import audience, referrers, visits
from footfall.models import recommendations, robots
from footfall.plans import site
from footfall.sources.tables import delivery_dates, read_hits, read_table
from footfall.storage.scratch import materialize, result_path, work_folder

_CLICK_COLUMNS = ("remote_addr", "ts", "url")
RECOMMENDATION_TEST_SPAN = timedelta(days=7)


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize hits by IP address with a 30-minute inactivity timeout."""
    return visits.visit_sessions(read_hits(spark, data_dir, *_CLICK_COLUMNS))


def landing_page_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit count, bounce count and mean visit length per landing page."""
    return visits.landing_page_bounces(read_hits(spark, data_dir, *_CLICK_COLUMNS))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability and elapsed time of each page-to-page transition."""
    return visits.page_transitions(read_hits(spark, data_dir, *_CLICK_COLUMNS))


def signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visitors at each ordered funnel stage: home page, signup form, confirmation."""
    return visits.daily_funnel(
        read_hits(spark, data_dir, *_CLICK_COLUMNS), site.SIGNUP_STAGES
    )


def referer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute signups to the last external referrer within a seven-day lookback window."""
    hits = read_hits(spark, data_dir, *_CLICK_COLUMNS, "status", "referer_domain")
    return referrers.last_touch_attribution(hits, site.HOST, site.SIGNUP_CONFIRM_PATH)


def daily_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, new and rolling seven-day visitor counts."""
    return audience.daily_active_visitors(
        read_hits(spark, data_dir, "remote_addr", "ts")
    )


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new visitors."""
    return audience.visitor_retention(read_hits(spark, data_dir, "remote_addr", "ts"))


def visitor_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log lines for a deterministic 10% sample of visitors."""
    sampled = audience.sample_visitors(read_hits(spark, data_dir, "remote_addr"))
    return sampled.select("line_id", "remote_addr", "line")


def robot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a robot classifier on labeled IP addresses and score every address."""
    hits = read_hits(spark, data_dir, *robots.HIT_COLUMNS)
    labels = read_table(spark, data_dir, "robot_labels")
    return robots.classify_robots(hits, labels, model_path=result_path(spark))


def human_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and visitors per page, excluding IP addresses classified as robots."""
    parsed = read_hits(spark, data_dir, *robots.HIT_COLUMNS).select(*robots.HIT_COLUMNS)
    labels = read_table(spark, data_dir, "robot_labels")
    with work_folder(spark) as temp_dir:
        hits = materialize(parsed, temp_dir)
        scores = robots.classify_robots(hits, labels, model_path=f"{temp_dir}/model")
        return robots.human_page_views(hits, scores)


def page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unread articles per visitor, holding out the last week for evaluation."""
    latest_date = max(
        delivery_dates(read_table(spark, data_dir, "access_log")), default=date.today()
    )
    hits = read_hits(spark, data_dir, *_CLICK_COLUMNS)
    train_df = recommendations.article_reads(
        hits, last_day=latest_date - RECOMMENDATION_TEST_SPAN
    )
    return recommendations.recommend_articles(train_df)
