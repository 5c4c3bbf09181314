"""Tests for parsing raw lines and values. The malformed lines are synthetic."""

import gzip
from datetime import datetime

import pytest
from footfall.analytics.words import word_count
from footfall.functions import agents, clock, urls
from footfall.functions.slots import DaySlots
from footfall.plans.places import ip_range_dump_decode
from footfall.sources import access_log, feeds
from footfall.sources.dwell import read_stays
from footfall.sources.ip_ranges import read_ip_ranges
from footfall.sources.text import read_delimited, read_lines
from tests.support import (
    make_df,
    make_lines_df,
    log_line,
    collect_sorted_rows,
    write_lines,
)


def evaluate_expression(spark, cases, expression):
    values_df = make_df(spark, [(value,) for value in cases], "value string")
    return dict(values_df.select("value", expression("value")).collect())


def test_parse_access_log_preserves_raw_fields(spark):
    line = '10.0.0.1 - ann [18/Sep/2013:06:49:18 +0000] "GET /a?b HTTP/1.1" 404 - "" "U (X)" 0.1'
    parsed_df = access_log.parse_access_log(
        make_lines_df(spark, [line, "garbage", None])
    )
    fields = (
        "10.0.0.1",
        "ann",
        "18/Sep/2013:06:49:18 +0000",
        "GET",
        "/a?b",
        404,
        "-",
        "",
        "U (X)",
    )
    assert collect_sorted_rows(parsed_df.drop("line")) == [
        (0, True, *fields),
        (1, False, *[None] * 9),
        (2, False, *[None] * 9),
    ]


@pytest.mark.parametrize("field", access_log.LOGGED_FIELDS)
def test_single_field_parse_matches_full_parse(spark, field):
    lines_df = make_lines_df(
        spark, [log_line(time="", referer="", agent=""), log_line()[:-1], None]
    )
    field_df = access_log.parse_access_log(lines_df, [field])
    assert collect_sorted_rows(field_df) == collect_sorted_rows(
        access_log.parse_access_log(lines_df).select(field_df.columns)
    )


def test_page_strips_query_string_unless_url_starts_with_it(spark):
    cases = {
        "/t-1.html?page=3": "/t-1.html",
        "?a=1?b": "?a=1?b",
        "/A%20b": "/A%20b",
        "/?": "/",
    }
    assert evaluate_expression(spark, cases, urls.page) == cases


def test_referer_domain(spark):
    cases = {
        "https://x.example:8443/q?z=1": "x.example",
        "HTTP://My_Host.example/a b": "My_Host.example",
        "x.example#top": "x.example",
        "http://-/": None,
        "-": None,
        "": None,
    }
    assert evaluate_expression(spark, cases, urls.referer_domain) == cases


def test_search_phrase(spark):
    cases = {
        "+Big++%43at+": "big cat",
        "%2541": "%41",
        "%C3%89": "É",
        "%EF%BF%BD": "\N{REPLACEMENT CHARACTER}",
        "%C3": None,
        "50%": None,
        "+": None,
    }
    assert evaluate_expression(spark, cases, urls.search_phrase) == cases


def test_hour_label_ignores_offsets_and_daylight_saving(spark):
    cases = {
        "10/Mar/2024:02:30:00 +0800": "2024031002",
        "03/Nov/2024:01:30:00": "2024110301",
        "31/Dec/1969:23:59:59 -": "1969123123",
        "01/Jan/0001:00:00:00": "0001010100",
        "31/Dec/9999:23:59:59": "9999123123",
        "29/Feb/2023:00:00:00": None,
        "01/Jan/0000:00:00:00": None,
    }

    def format_hour_via_epoch(column):
        return clock.hour_label(
            clock.from_epoch_seconds(clock.to_epoch_seconds(clock.log_time(column)))
        )

    assert evaluate_expression(spark, cases, format_hour_via_epoch) == cases


def test_user_agent_families(spark):
    webkit = "AppleWebKit/537.36 (KHTML, like Gecko)"
    cases = {
        f"Mozilla/5.0 (Windows NT 10.0; x64) {webkit} Chrome/120.0 Safari/537.36 Edg/120.0": (
            "Edge",
            "Windows",
            "desktop",
        ),
        f"Mozilla/5.0 (Linux; Android 14) {webkit} Chrome/120.0 Mobile Safari/537.36": (
            "Chrome",
            "Android",
            "phone",
        ),
        "Mozilla/5.0 (iPad; CPU OS 17_1 like Mac OS X) Safari/604.1": (
            "Safari",
            "iOS",
            "tablet",
        ),
        "Mozilla/5.0 (compatible; ExampleBot/2.1)": ("Examplebot", "unknown", "robot"),
        " newcomer/3.1 (desk; freshos 4_2; x64) Kit/5": (
            "Newcomer",
            "Freshos",
            "desktop",
        ),
        "-": ("unknown", "unknown", "unknown"),
        "": ("unknown", "unknown", "unknown"),
    }
    for index, classifier in enumerate(
        [agents.browser_family, agents.system_family, agents.device_family]
    ):
        assert evaluate_expression(spark, cases, classifier) == {
            agent: families[index] for agent, families in cases.items()
        }


def test_parse_records_drops_malformed_feed_lines(spark):
    position_lines = ["01\t\t+3\t07\t2013-09-12 08:00:00", "01\t02\t1\t07\tnot a time"]
    network_lines = ["01\t02\t09\t2013-09-12 08:30:00\t", "01\t02"]
    records_df = feeds.parse_records(
        make_lines_df(spark, position_lines), make_lines_df(spark, network_lines)
    )
    assert collect_sorted_rows(
        records_df.select("feed", "imsi", "imei", "status", "loc", "ts", "url")
    ) == [
        ("network", "01", "02", None, "09", datetime(2013, 9, 12, 8, 30), None),
        ("position", "01", None, 3, "07", datetime(2013, 9, 12, 8), None),
    ]


def test_read_stays_parses_invalid_fields_as_null(spark, tmp_path):
    path = write_lines(
        tmp_path / "stays", ["u1|L1|a|30.0|x", "u2||a|oops", "", 'u3|"L3|b', "  "]
    )
    assert collect_sorted_rows(read_stays(spark, path)) == [
        ("u1", "L1", "a", 30.0),
        ("u2", None, "a", None),
        ("u3", '"L3', "b", None),
    ]


def test_read_delimited_supports_custom_schema_and_separator(spark, tmp_path):
    path = write_lines(tmp_path / "rows", ["1.$true", "1.5.$maybe"])
    result_df = read_delimited(spark, path, "n bigint, flag boolean", ".$")
    assert collect_sorted_rows(result_df) == [(None, None), (1, True)]


def test_word_count_from_plain_and_compressed_files(spark, tmp_path):
    plain_path = write_lines(tmp_path / "one.txt", ["a b  a", "", "\tA a,\fb"])
    (tmp_path / "two.gz").write_bytes(gzip.compress(b"x\vy\r\n"))
    counts_df = word_count(read_lines(spark, [plain_path, str(tmp_path / "two.gz")]))
    assert dict(counts_df.collect()) == {"a": 2, "b": 2, "A": 1, "a,": 1, "x\vy": 1}


def test_read_ip_ranges_supports_legacy_charset(spark, tmp_path):
    path = write_lines(
        tmp_path / "ranges.csv", ['1.0.0.0,1.0.0.9,汐岚,"a, ""b"""'], "gbk"
    )
    assert collect_sorted_rows(read_ip_ranges(spark, path, "GBK")) == [
        ("1.0.0.0", "1.0.0.9", "汐岚", 'a, "b"')
    ]
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


def test_ip_range_dump_decode_handles_edge_cases(spark, odd_dir):
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    assert collect_sorted_rows(ip_range_dump_decode(spark, odd_dir)) == [
        (1, "10.0.0.1", "200.0.0.255", "汐岚", f"汐{replacement_char}", True),
        (2, "200.0.0.255", "10.0.0.1", " a ", "", False),
        (3, "10.0.0.1", "10.0.0.1", "ëa", "", True),
        (4, None, "200.0.0.255", "汐岚", f"汐{replacement_char}", False),
        (5, None, None, "汐岚", replacement_char, False),
        (6, None, None, "", "汐岚", False),
    ]


def test_ip_range_dump_decode_matches_python_reference(spark, small_dir, small_db):
    expected = []
    for record_id, start_ip, end_ip, charset, *raw_names in small_db.sql(
        "FROM ip_range_dump"
    ).fetchall():
        codec = charset if (charset or "").upper() in ("GBK", "ISO-8859-1") else "utf-8"
        bounds = [
            ".".join(map(str, raw)) if len(raw or "") == 4 else None
            for raw in (start_ip, end_ip)
        ]
        decoded_names = [(raw or b"").decode(codec, "replace") for raw in raw_names]
        expected.append(
            (record_id, *bounds, *decoded_names, all(bounds) and start_ip <= end_ip)
        )
    assert collect_sorted_rows(ip_range_dump_decode(spark, small_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("boundaries", [(17, 9), (0, 9), (9, 24), (9, 9)])
def test_day_slots_rejects_non_increasing_or_out_of_range_boundaries(boundaries):
    with pytest.raises(ValueError):
        DaySlots(boundaries)
