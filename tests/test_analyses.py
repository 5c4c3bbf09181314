"""Test analytics queries on synthetic input against hand-computed results."""

import re
from collections import Counter
from datetime import datetime, timedelta
from math import pi, sqrt

import numpy as np
import pytest

from footfall.models.robots import build_address_features, human_page_views
from footfall.plans.site import ORIGIN
from footfall.sources.access_log import parse_hits
from footfall.sources.tables import SCHEMAS
from tests.statements import QUERIES
from tests.support import (
    to_multiset,
    make_df,
    make_lines_df,
    log_line,
    make_position_line,
    collect_sorted_rows,
    select,
    write_parquet,
)

MIDNIGHT = datetime(2024, 3, 8)
DAY = MIDNIGHT.date()
KM_PER_DEGREE = 6371 * pi / 180
EQUATOR_STATIONS = [(1, "A", 0.0, 179.0), (2, "B", 0.0, -180.0), (3, "C", 0.0, -178.0)]


def make_timestamp(hours=0, **timedelta_kwargs):
    return MIDNIGHT + timedelta(hours=hours, **timedelta_kwargs)


def make_access_log_rows(*lines):
    return [(n, "w1", DAY, line) for n, line in enumerate(lines)]


def make_position_feed_rows(*events):
    return [(DAY, make_position_line(*event)) for event in events]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a catalog query on the given tables, with all others empty."""

    def run_query(query_name, **tables):
        for table in SCHEMAS:
            write_parquet(tmp_path / f"{table}.parquet", tables.get(table, []), table)
        return collect_sorted_rows(QUERIES[query_name](spark, str(tmp_path)))

    return run_query


def test_log_gaps_include_leading_and_trailing_gaps_but_not_late_delivery(answer):
    hours_by_server = {"steady": range(13), "dies": range(3), "starts": range(9, 13)}
    hours_by_server["naps"] = 0, 2, 5, 7, 9, 11
    log_rows = [
        (
            0,
            server,
            DAY + timedelta(31 * (3 <= hour <= 8)),
            log_line(time=make_timestamp(hour)),
        )
        for server, active_hours in hours_by_server.items()
        for hour in active_hours
    ]
    log_rows += [
        (0, "dies", DAY, log_line(time=datetime(year, 1, 1))) for year in (1970, 2037)
    ]
    assert answer("server_silences", access_log=log_rows) == [
        ("dies", make_timestamp(2), None, 10 * 3600, 1.0),
        ("naps", make_timestamp(2), make_timestamp(5), 3 * 3600, 1.0),
        ("starts", None, make_timestamp(9), 9 * 3600, 0.0),
    ]


def test_daytime_outage_has_more_expected_hits_than_overnight_gap(answer):
    hours = [
        hour for hour in range(72) if 8 <= hour % 24 <= 20 and not 34 <= hour <= 42
    ]
    log_rows = [
        (0, None, make_timestamp(hour).date(), log_line(time=make_timestamp(hour)))
        for hour in hours
    ]
    actual = [
        (gap_start, hits)
        for _, gap_start, _, _, hits in answer("server_silences", access_log=log_rows)
    ]
    assert to_multiset(actual) == to_multiset(
        [
            (make_timestamp(20), 1.5),
            (make_timestamp(33), 1 + 9 * 2 / 3),
            (make_timestamp(44), 1.5),
        ]
    )


def test_cached_response_expires_one_hour_after_fetch(answer):
    sizes_by_offset = {-1: 10, 1: 20, 3598: 30, 3599: 40, 3600: 50, 7199: 60}
    lines = [
        log_line(time=make_timestamp(13, seconds=n), request="/a", size=size)
        for n, size in sizes_by_offset.items()
    ]
    lines += [
        log_line(time=make_timestamp(13), request="/a?b", size=1),
        log_line(request="/a", status=404),
    ]
    assert answer("cache_savings", access_log=make_access_log_rows(*lines)) == [
        ("/a", 7, 3, 211, 20 + 30 + 50)
    ]


def test_delivery_lag(answer):
    log_rows = make_access_log_rows(
        *(log_line(time=make_timestamp(days=-lag_days)) for lag_days in (-1, 0, 0, 3))
    )
    assert answer(
        "delivery_lag",
        access_log=log_rows,
        position_feed=make_position_feed_rows(("u", "A", make_timestamp())),
    ) == [
        ("log", -1, 1, 0.25),
        ("log", 0, 2, 0.75),
        ("log", 3, 1, 1.0),
        ("position", 0, 1, 1.0),
    ]


def test_broken_links_excludes_external_referers(answer):
    lines = [
        log_line(request="/x?1", status=status, referer=f"{ORIGIN}/p")
        for status in (404, 404, 200)
    ]
    lines += [log_line(request="/y", status=404, referer="https://other.example/p")]
    assert answer("broken_links", access_log=make_access_log_rows(*lines)) == [
        ("/p", "/x", 3, 2, 1, 2 / 3)
    ]


def test_hotlinking_counts_only_static_files_with_external_referers(answer):
    referers = "http://Thief.example/a", "http://thief.example/b", ORIGIN, "-"
    lines = [
        log_line(request=url, referer=referer)
        for referer in referers
        for url in ("/static/a", "/b")
    ]
    assert answer("hotlinking_domains", access_log=make_access_log_rows(*lines)) == [
        ("thief.example", 2, 1, 200)
    ]


def test_alternating_devices_requires_switch_back_within_one_hour(answer):
    home_events = [
        (imsi, "A", make_timestamp(10), "old") for imsi in ("clone", "slow", "moved")
    ]
    home_events += [
        ("clone", "A", make_timestamp(11), "old"),
        ("slow", "A", make_timestamp(11, seconds=1), "old"),
    ]
    roaming_events = [
        (imsi, "X", make_timestamp(10.5), "new") for imsi in ("clone", "slow", "moved")
    ]
    feeds = {
        "position_feed": make_position_feed_rows(*home_events),
        "roaming_feed": make_position_feed_rows(*roaming_events),
    }
    assert answer("alternating_devices", **feeds) == [
        ("clone", DAY, 1, make_timestamp(11))
    ]


def test_station_trips_connect_consecutive_stops(answer):
    route = [
        ("A", 7),
        ("A", 8),
        ("B", 8.25),
        ("C", 8.5),
        ("C", 9),
        ("A", 20),
        ("A", 21),
    ]
    feed = make_position_feed_rows(
        *(("u", loc, make_timestamp(hour)) for loc, hour in route)
    )
    assert answer("station_trips", position_feed=feed) == [
        ("A", "C", "00-09", 1, 1, 1800.0)
    ]


def test_footfall_classifies_residents_workers_and_visitors(answer):
    feed = make_position_feed_rows(
        ("u", "A", make_timestamp(1)),
        ("u", "B", make_timestamp(9)),
        ("u", "C", make_timestamp(23)),
        ("v", "B", make_timestamp(2)),
    )
    assert answer("station_footfall", position_feed=feed) == [
        ("A", DAY, 1, 0, 0, 0),
        ("B", DAY, 1, 1, 0, 0),
        ("C", DAY, 0, 0, 1, 3600),
    ]


def test_human_page_views_excludes_robots(spark):
    hits_df = parse_hits(
        make_lines_df(spark, [log_line(address) for address in "aabr"])
    )
    scores = [("a", 0.1), ("b", 0.49), ("r", 0.5)]
    scores = make_df(spark, scores, "remote_addr string, robot_score double")
    assert collect_sorted_rows(human_page_views(hits_df, scores)) == [("/", 4, 3, 2)]


def test_distinct_page_feature_separates_crawlers_from_heavy_users(spark):
    lines = [
        log_line(page_count, request=f"/{n}")
        for page_count in (300, 3000)
        for n in range(page_count)
    ]
    actual = collect_sorted_rows(
        build_address_features(parse_hits(make_lines_df(spark, lines)))
    )
    assert [np.expm1(features[-3]) for _, features in actual] == pytest.approx(
        [300, 3000], rel=0.25
    )


def test_impossible_handovers_flags_one_degree_in_twenty_minutes(answer):
    travel_minutes = {"fast": 20, "train": 22, "at once": 0}
    feed = make_position_feed_rows(
        *((imsi, "B", make_timestamp(minutes=n)) for imsi, n in travel_minutes.items())
    )
    feed += make_position_feed_rows(
        *((imsi, "A", make_timestamp()) for imsi in travel_minutes)
    )
    assert to_multiset(
        answer("impossible_handovers", position_feed=feed, stations=EQUATOR_STATIONS)
    ) == to_multiset(
        [
            (
                "at once",
                "A",
                make_timestamp(),
                "B",
                make_timestamp(),
                KM_PER_DEGREE,
                None,
            ),
            (
                "fast",
                "A",
                make_timestamp(),
                "B",
                make_timestamp(minutes=20),
                KM_PER_DEGREE,
                3 * KM_PER_DEGREE,
            ),
        ]
    )


def test_travel_and_neighbours_across_antimeridian(answer):
    feed = make_position_feed_rows(
        *(
            ("u", loc, make_timestamp(hour))
            for hour, loc in enumerate(["A", "B", "?", "C", "B"])
        )
    )
    tables = {"position_feed": feed * 2, "stations": EQUATOR_STATIONS}
    assert to_multiset(answer("subscriber_daily_travel", **tables)) == to_multiset(
        [("u", DAY, 3, 5 * KM_PER_DEGREE, "B", sqrt(5 / 4) * KM_PER_DEGREE)]
    )
    assert answer("station_neighbours", **tables)[:2] == [
        ("A", 1, "B", 111195, 1),
        ("A", 2, "C", 333585, 0),
    ]


def test_scores_satisfy_page_rank_equation(spark, odd_dir, odd_db):
    links = set(select(odd_db, "links", "FROM links"))
    pages_by_url = {
        row.url: row for row in QUERIES["page_rank"](spark, odd_dir).collect()
    }
    assert links and set(pages_by_url) == {url for link in links for url in link}
    dangling_mass = sum(
        page.score for page in pages_by_url.values() if not page.out_links
    )
    for url, page in pages_by_url.items():
        sources = [pages_by_url[source] for source, target in links if target == url]
        inbound_score = sum(source.score / source.out_links for source in sources)
        assert page.in_links == len(sources)
        assert page.out_links == sum(source == url for source, _ in links)
        assert page.score == pytest.approx(
            0.85 * inbound_score + (0.15 + 0.85 * dangling_mass) / len(pages_by_url)
        )


def test_text_log_ingest_matches_raw_table_ingest(spark, odd_dir):
    text_ingest_df, table_ingest_df = (
        QUERIES[name](spark, odd_dir)
        for name in ("log_files_to_table_job", "access_log_ingest")
    )
    assert (
        text_ingest_df.select("line_id").dropna().distinct().count()
        == table_ingest_df.count()
    )
    assert collect_sorted_rows(text_ingest_df.drop("line_id")) == collect_sorted_rows(
        table_ingest_df.drop("line_id", "web_server")
    )


def get_valid_dump_ranges(connection):
    valid_ranges = set()
    for _, begin, end, charset, *names in connection.sql(
        "FROM ip_range_dump"
    ).fetchall():
        if len(begin or b"") == len(end or b"") == 4 and begin <= end:
            codec = (
                charset if (charset or "").upper() in ("GBK", "ISO-8859-1") else "UTF-8"
            )
            decoded_names = ((name or b"").decode(codec, "replace") for name in names)
            bounds = (int.from_bytes(bound, "big") for bound in (begin, end))
            valid_ranges.add(
                (
                    *bounds,
                    *(re.sub("\ufffd+", "\ufffd", name) for name in decoded_names),
                )
            )
    begins, ends = np.array([ip_range[:2] for ip_range in valid_ranges]).T
    return sorted(
        ip_range
        for ip_range in valid_ranges
        if ((begins <= ip_range[1]) & (ends >= ip_range[0])).sum() == 1
    )


def test_two_supplier_region_lookup_matches_linear_search(spark, small_dir, small_db):
    dump_ranges = get_valid_dump_ranges(small_db)
    assert (
        collect_sorted_rows(QUERIES["range_dump_to_lookup_job"](spark, small_dir))
        == dump_ranges
    )
    expected = Counter()
    statement = "SELECT ip_num, covered, region, count(*) FROM placed_hits GROUP BY ALL"
    for ip_num, covered, region, hits in select(small_db, "placed_hits", statement):
        matching_regions = (
            " ".join(ip_range[2:]).strip(" ")
            for ip_range in dump_ranges
            if ip_range[0] <= ip_num <= ip_range[1]
        )
        fallback_keys = (("dump", name) for name in matching_regions)
        expected[
            ("ranges", region) if covered else next(fallback_keys, ("none", "unknown"))
        ] += hits
    actual = collect_sorted_rows(QUERIES["two_supplier_region_job"](spark, small_dir))
    assert actual == sorted((*key, hits) for key, hits in expected.items())
