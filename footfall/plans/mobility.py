"""Subscriber and station queries over the station feeds and the dwell archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import (
    dwell,
    geography,
    movement,
    sketches,
    stations,
    subscribers,
)
from footfall.models import forecasts, habits, segments
from footfall.sources.dwell import parse_stays
from footfall.sources.feeds import parse_network_feed, parse_position_feed
from footfall.sources.tables import delivery_dates, read_feeds, read_records, read_table


def _load_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_stays(read_table(spark, data_dir, "dwell_lines"))


def _load_located_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.latest_station_locations(read_table(spark, data_dir, "stations"))


def dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell seconds per subscriber, station and time slot from the feed tables."""
    return dwell.dwell_time(read_records(spark, data_dir))


def top_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two longest stays per subscriber and station from the dwell table."""
    return dwell.top_dwell(_load_stays(spark, data_dir))


def max_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest stay per subscriber and time slot from the dwell table."""
    return dwell.max_dwell(_load_stays(spark, data_dir))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stay duration quantiles per station and time slot."""
    return sketches.approx_dwell_quantiles(_load_stays(spark, data_dir))


def feeds_to_main_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two stations by dwell time per subscriber and time slot."""
    return dwell.main_stations(dwell_time(spark, data_dir))


def home_work_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each subscriber's home and work stations."""
    return dwell.home_work_stations(
        dwell.build_timed_observations(read_records(spark, data_dir))
    )


def commute_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers per pair of home and work stations."""
    return dwell.commute_matrix(home_work_stations(spark, data_dir))


def station_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each subscriber's trajectory of uninterrupted station visits."""
    return movement.station_visits(read_records(spark, data_dir))


def station_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips between stations where subscribers stop, by departure time slot."""
    return movement.trips(read_records(spark, data_dir))


def station_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and ping-pong handovers per station pair."""
    return movement.station_handovers(read_records(spark, data_dir))


def station_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into zones so that most handovers stay within a zone."""
    return movement.station_zones(read_records(spark, data_dir))


def subscribers_moving_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriber pairs that change stations together on at least three routes."""
    return movement.co_moving_subscribers(read_records(spark, data_dir))


def network_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each network access to the subscriber's latest position report."""
    positions, accesses = read_feeds(spark, data_dir)
    return movement.join_latest_position(
        parse_network_feed(accesses), parse_position_feed(positions)
    )


def station_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, subscribers and devices per station and hour."""
    return stations.hourly_load(read_records(spark, data_dir))


def station_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent subscribers per station and day."""
    return stations.peak_occupancy(read_records(spark, data_dir))


def station_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count residents, workers and visitors per station and day."""
    return stations.daily_footfall(read_records(spark, data_dir))


def top_sites_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sites by subscriber count per station and time slot."""
    return stations.top_sites(
        parse_network_feed(read_table(spark, data_dir, "network_feed"))
    )


def device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each subscriber's device history as validity periods (SCD Type 2)."""
    return subscribers.device_history(read_records(spark, data_dir))


def alternating_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a SIM alternates between two devices within an hour, including roaming."""
    roaming_records = parse_position_feed(read_table(spark, data_dir, "roaming_feed"))
    records = read_records(spark, data_dir).unionByName(
        roaming_records, allowMissingColumns=True
    )
    return subscribers.alternating_devices(records)


def subscriber_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of subscribers linked by shared devices."""
    return subscribers.device_groups(read_records(spark, data_dir))


def similar_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriber pairs that use similar sets of stations."""
    return subscribers.similar_subscribers(read_records(spark, data_dir))


def subscriber_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscribers into four segments by their activity per time slot."""
    return segments.subscriber_segments(read_records(spark, data_dir))


def subscriber_station_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each subscriber's station per time slot on the last day from the preceding days."""
    latest_date = max(
        delivery_dates(*read_feeds(spark, data_dir)), default=date.today()
    )
    return forecasts.station_forecast(
        read_records(spark, data_dir), test_day=latest_date
    )


def unusual_subscriber_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily anomaly scores against each subscriber's own baseline."""
    return habits.score_daily_anomalies(
        dwell.daily_dwell_time(read_records(spark, data_dir))
    )


def impossible_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find impossibly fast handovers, a sign of cloned SIMs, clock skew or mislocated stations."""
    return geography.impossible_handovers(
        read_records(spark, data_dir), _load_located_stations(spark, data_dir)
    )


def station_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's five nearest neighbours and the handover count to each."""
    return geography.station_neighbours(
        read_records(spark, data_dir), _load_located_stations(spark, data_dir)
    )


def subscriber_daily_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscriber's daily travel distance and radius around their main station."""
    return geography.daily_travel(
        read_records(spark, data_dir), _load_located_stations(spark, data_dir)
    )
