"""Model tests: performance against baselines on held-out data, data leakage and edge cases."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, expr

from footfall.analytics.dwell import daily_dwell_time
from footfall.models import forecasts, habits, robots, segments
from footfall.plans import mobility, traffic, visitors
from footfall.sources.feeds import parse_position_feed
from footfall.sources.tables import read_hits, read_records, read_table
from tests.odd_tables import DAYS
from tests.support import (
    to_multiset,
    connect_database,
    make_df,
    make_lines_df,
    make_position_line,
    collect_sorted_rows,
    select,
)

ARTICLE_READS_SQL = """
    SELECT DISTINCT remote_addr, url, day <= (SELECT max(file_date) - 7 FROM access_log)
    FROM timed_hits WHERE ends_with(url, '.html')
"""


def records(spark, positions):
    return parse_position_feed(
        make_lines_df(spark, [make_position_line(*fields) for fields in positions])
    )


def test_robot_classifier_meets_auc_threshold_on_held_out_data(spark, large_dir):
    scored_rows = (
        visitors.robot_classifier(spark, large_dir).filter("held_out").collect()
    )
    robot_scores, human_scores = (
        np.array([row.robot_score for row in scored_rows if row.label is label])
        for label in (True, False)
    )
    assert min(len(robot_scores), len(human_scores)) >= 100
    assert (robot_scores[:, None] > human_scores).mean() >= 0.9


def test_robot_scores_ignore_held_out_labels_and_match_saved_model(
    spark, odd_dir, odd_db, tmp_path
):
    hits_df = read_hits(spark, odd_dir, *robots.HIT_COLUMNS)
    labels_df = read_table(spark, odd_dir, "robot_labels")
    flipped_df = labels_df.withColumn(
        "is_robot", expr("is_robot != (remote_addr RLIKE '[012]$')")
    )
    actual = collect_sorted_rows(
        robots.classify_robots(hits_df, labels_df, f"{tmp_path}/model")
    )
    labels_sql = """
        SELECT DISTINCT remote_addr, (
            SELECT is_robot FROM robot_labels r
            WHERE r.remote_addr = hits.remote_addr AND is_robot IS NOT NULL
            ORDER BY reviewed_on DESC, is_robot DESC LIMIT 1
        ), remote_addr[-1] IN ('0', '1', '2')
        FROM hits
    """
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        select(odd_db, "hits", labels_sql)
    )
    scores = [(row[0], row[3]) for row in actual]
    assert all(0 <= score <= 1 for _, score in scores)
    rescored_df = robots.classify_robots(hits_df, flipped_df, f"{tmp_path}/other")
    assert (
        collect_sorted_rows(rescored_df.select("remote_addr", "robot_score")) == scores
    )
    assert (
        collect_sorted_rows(robots.score_hits(hits_df, f"{tmp_path}/model")) == scores
    )


@pytest.mark.parametrize("data", ["odd_dir", "large_dir"])
def test_segments_are_compact_and_non_empty(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = collect_sorted_rows(mobility.subscriber_segments(spark, data_dir))
    shares_sql = """
        SELECT imsi, avg(("time" = '00-09')::INT), avg(("time" = '09-17')::INT),
            avg(("time" = '17-24')::INT)
        FROM records GROUP BY imsi
    """
    assert to_multiset(row[:4] for row in actual) == to_multiset(
        select(connect_database(data_dir), "records", shares_sql)
    )
    points = np.array([row[1:4] for row in actual])
    labels = np.array([row[4] for row in actual])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize(
    "hours", [[[1]], [[1], [10]], [[1], [10], [20], [20] * 60 + [1]]]
)
def test_few_distinct_feature_vectors_get_separate_segments(spark, hours):
    positions = [
        (f"{group_id}{suffix}", "A", datetime(2024, 3, 8, hour))
        for group_id, active_hours in enumerate(hours)
        for suffix in "ab"
        for hour in active_hours
    ]
    actual = segments.subscriber_segments(records(spark, positions)).collect()
    assert {row.segment for row in actual} == set(range(len(hours)))
    assert len({(row.imsi[0], row.segment) for row in actual}) == len(hours)


def test_traffic_forecast_outperforms_mean_baseline(spark, large_dir):
    rows = traffic.hourly_traffic_forecast(spark, large_dir).collect()
    actual, baseline, predicted = np.array([row[2:] for row in rows]).T
    assert actual.sum() >= 20_000
    assert ((predicted - actual) ** 2).sum() <= 0.9 * ((baseline - actual) ** 2).sum()


def test_traffic_forecast_has_exact_counts_and_no_data_leakage(spark, odd_dir, odd_db):
    actual = collect_sorted_rows(traffic.hourly_traffic_forecast(spark, odd_dir))
    counts_sql = """
        SELECT web_server, hour_start, count(*) FILTER (date_trunc('hour', ts) = hour_start),
            count(*) FILTER (day BETWEEN '2024-03-02' AND '2024-03-08') / (7 * 24)
        FROM timed_hits, range(DATE '2024-03-09', DATE '2024-03-12', INTERVAL 1 HOUR) t(hour_start)
        WHERE web_server IS NOT NULL GROUP BY ALL
    """
    assert to_multiset(row[:4] for row in actual) == to_multiset(
        select(odd_db, "timed_hits", counts_sql)
    )
    assert all(0 <= row[4] < np.inf for row in actual)
    train_df = read_hits(spark, odd_dir, "ts").filter(
        "ts < TIMESTAMP_NTZ '2024-03-09 00:00:00'"
    )
    train_only_forecast = collect_sorted_rows(
        forecasts.hourly_traffic_forecast(train_df, DAYS[0], DAYS[-1])
    )
    assert [row[4] for row in train_only_forecast] == [row[4] for row in actual]


def test_station_forecast_outperforms_most_frequent_station_baseline(spark, small_dir):
    rows = mobility.subscriber_station_forecast(spark, small_dir).collect()
    test_count, baseline_correct, model_correct = np.array(
        [row[4:] for row in rows]
    ).sum(axis=0)
    assert test_count >= 1000 and model_correct - baseline_correct >= 0.05 * test_count


def test_station_forecast_has_exact_counts_and_no_data_leakage(spark, odd_dir, odd_db):
    rows = select(odd_db, "records", 'SELECT imsi, "time", loc, day FROM records')
    actual = collect_sorted_rows(mobility.subscriber_station_forecast(spark, odd_dir))
    train_imsis = sorted({row[0] for row in rows if row[3] < DAYS[-1]})
    slots = ["00-09", "09-17", "17-24"]
    assert [row[:2] for row in actual] == [
        (imsi, slot) for imsi in train_imsis for slot in slots
    ]
    for imsi, slot, baseline, predicted, *counts in actual:
        train_counts = Counter(
            row[2] for row in rows if row[0] == imsi and row[3] < DAYS[-1]
        )
        test_counts = Counter(
            row[2] for row in rows if row[:2] == (imsi, slot) and row[3] == DAYS[-1]
        )
        assert (
            baseline == min(train_counts, key=lambda loc: (-train_counts[loc], loc))
            and predicted in train_counts
        )
        assert counts == [
            test_counts.total(),
            test_counts[baseline],
            test_counts[predicted],
        ]
    train_df = read_records(spark, odd_dir).filter(col("day") < DAYS[-1])
    train_only_forecast = collect_sorted_rows(
        forecasts.station_forecast(train_df, DAYS[-1])
    )
    assert [row[:4] for row in train_only_forecast] == [row[:4] for row in actual]


def split_train_test_reads(connection):
    train_reads, test_reads = defaultdict(set), set()
    for address, url, is_training in select(
        connection, "timed_hits", ARTICLE_READS_SQL
    ):
        train_reads[address].add(url) if is_training else test_reads.add((address, url))
    return (
        train_reads,
        test_reads,
        Counter(url for urls in train_reads.values() for url in urls),
    )


def test_recommendations_outperform_popularity_baseline(spark, small_dir, small_db):
    train_reads, test_reads, reader_counts = split_train_test_reads(small_db)
    popular_urls = sorted(reader_counts, key=lambda url: (-reader_counts[url], url))
    baseline = {
        (address, url)
        for address, read_urls in train_reads.items()
        for url in [url for url in popular_urls if url not in read_urls][:10]
    }
    actual = {
        (row[0], row[2])
        for row in collect_sorted_rows(visitors.page_recommendations(spark, small_dir))
    }
    assert len(actual) == len(baseline)
    assert len(actual & test_reads) >= 2 * len(baseline & test_reads)


def test_recommendations_match_brute_force_scoring(spark, odd_dir, odd_db):
    train_reads, _, reader_counts = split_train_test_reads(odd_db)

    def score(read_urls, url):
        section_urls = [other for other in reader_counts if other[:3] == url[:3]]
        affinity = len(read_urls.intersection(section_urls)) / sum(
            reader_counts[other] for other in section_urls
        )
        return (affinity + 1 / reader_counts.total()) * reader_counts[url]

    expected = [
        (address, rank, url)
        for address, read_urls in sorted(train_reads.items())
        for rank, (_, url) in enumerate(
            sorted(
                (-score(read_urls, url), url) for url in set(reader_counts) - read_urls
            )[:10],
            1,
        )
    ]
    assert (
        collect_sorted_rows(visitors.page_recommendations(spark, odd_dir)) == expected
    )


@pytest.mark.parametrize(
    "data, least_modularity", [("odd_dir", 0.0), ("small_dir", 0.45)]
)
def test_zones_are_connected_and_meet_modularity_threshold(
    spark, request, data, least_modularity
):
    data_dir = request.getfixturevalue(data)
    handovers = select(
        connect_database(data_dir),
        "handovers",
        "SELECT from_loc, to_loc FROM handovers",
    )
    edges = handovers + [(b, a) for a, b in handovers]
    actual = collect_sorted_rows(mobility.station_zones(spark, data_dir))
    zone_by_loc = {row[0]: row[2] for row in actual}
    internal_edges = [(a, b) for a, b in edges if zone_by_loc[a] == zone_by_loc[b]]
    degree = Counter(a for a, _ in edges)
    internal_degree = Counter(a for a, _ in internal_edges)
    component_ids = {loc: loc for loc in degree}
    for _ in degree:
        for a, b in set(internal_edges):
            component_ids[a] = min(component_ids[a], component_ids[b])
    assert actual == [
        (loc, degree[loc], component_ids[loc], internal_degree[loc])
        for loc in sorted(degree)
    ]
    zone_volumes = Counter(zone_by_loc[a] for a, _ in edges)
    expected_internal_share = sum(
        (volume / len(edges)) ** 2 for volume in zone_volumes.values()
    )
    assert (
        len(internal_edges) / len(edges) - expected_internal_share >= least_modularity
    )


def test_day_at_new_station_is_anomalous_only_for_stationary_subscriber(spark):
    timestamps = [datetime(2024, 3, 4, 10) + timedelta(n) for n in range(5)]
    positions = [("steady", "A", ts) for ts in timestamps[:4]] + [
        ("steady", "Z", timestamps[4])
    ]
    positions += [("roamer", f"R{ts.day}", ts) for ts in timestamps]
    positions += [("newcomer", "A", timestamps[0]), ("newcomer", "B", timestamps[0])]
    actual = habits.score_daily_anomalies(
        daily_dwell_time(records(spark, positions))
    ).collect()
    anomalies = [(row.imsi, row.day) for row in actual if row.is_unusual]
    assert anomalies == [("steady", date(2024, 3, 8))]
    assert Counter(
        (row.imsi, row.new_station_share, row.dwell_shift) for row in actual
    ) == {
        ("steady", 0.0, 0.25): 4,
        ("steady", 1.0, 1.0): 1,
        ("roamer", 1.0, 1.0): 5,
        ("newcomer", 0.0, 0.0): 1,
    }


def test_daily_anomaly_scores_match_leave_one_out_reference(spark, odd_dir, odd_db):
    dwell_rows = select(
        odd_db,
        "presence",
        'SELECT imsi, day, loc, "time", seconds FROM presence WHERE seconds > 0',
    )
    actual = mobility.unusual_subscriber_days(spark, odd_dir).collect()
    assert sorted((row.imsi, row.day) for row in actual) == sorted(
        {dwell_row[:2] for dwell_row in dwell_rows}
    )
    for row in actual:
        current_day, other_days = Counter(), Counter()
        for imsi, day, loc, slot, seconds in dwell_rows:
            if imsi == row.imsi:
                (current_day if day == row.day else other_days)[loc, slot] += seconds
        baseline = other_days or current_day
        known_locs = {loc for loc, _ in baseline}
        new_loc_seconds = sum(
            seconds
            for (loc, _), seconds in current_day.items()
            if loc not in known_locs
        )
        overlap = sum(
            min(
                current_day[key] / current_day.total(), baseline[key] / baseline.total()
            )
            for key in current_day
        )
        assert row.score == pytest.approx(
            (new_loc_seconds / current_day.total() + 1 - overlap) / 2, abs=1e-8
        )


def test_user_agent_families_cover_all_hits(spark, small_dir, small_db):
    actual = traffic.user_agent_families(spark, small_dir).collect()
    counts = select(
        small_db, "hits", "SELECT count(*), count(DISTINCT http_user_agent) FROM hits"
    )
    assert [
        (sum(row.hits for row in actual), sum(row.agents for row in actual))
    ] == counts
    assert (
        sum(row.hits for row in actual if row.device == "unknown") < 0.02 * counts[0][0]
    )


def test_human_page_views_exclude_ips_classified_as_robots(spark, odd_dir, odd_db):
    scored_rows = visitors.robot_classifier(spark, odd_dir).collect()
    human_ips = {row.remote_addr for row in scored_rows if row.robot_score < 0.5}
    assert 0 < len(human_ips) < len(scored_rows)
    pages = select(
        odd_db, "hits", "SELECT url, list(remote_addr) FROM hits GROUP BY url"
    )
    assert collect_sorted_rows(visitors.human_page_views(spark, odd_dir)) == sorted(
        (url, len(ips), sum(ip in human_ips for ip in ips), len(human_ips & set(ips)))
        for url, ips in pages
    )


def test_models_run_in_session_with_observed_metrics(spark, odd_dir):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    assert visitors.robot_classifier(session, odd_dir).collect()
    assert mobility.subscriber_segments(session, odd_dir).collect()


def test_robot_classifier_handles_empty_labels(spark, odd_dir, tmp_path):
    hits_df = read_hits(spark, odd_dir, *robots.HIT_COLUMNS)
    result_df = robots.classify_robots(
        hits_df, make_df(spark, [], "robot_labels"), f"{tmp_path}/model"
    )
    assert {row.robot_score for row in result_df.collect()} == {0.5}
