"""End-to-end tests for the batch jobs. The malformed input lines are synthetic."""

from datetime import date, datetime
from math import inf

import pytest

from footfall.analytics.pages import page_views
from footfall.cli import main
from footfall.jobs import deliveries, dwell, ingest, reports
from footfall.plans.catalog import all_queries
from footfall.session import temporary_settings
from footfall.sources.feeds import POSITION, parse_feed
from footfall.sources.tables import TEXT
from footfall.sources.text import read_lines
from footfall.storage import files
from tests.support import (
    make_df,
    log_line,
    make_network_line,
    make_position_line,
    collect_sorted_rows,
    sum_row_metrics,
    write_lines,
    write_parquet,
    read_output_lines,
)

LOG_LINES = [
    log_line(
        "10.0.0.1",
        "18/Sep/2013:06:49:18 +0000",
        "/a",
        200,
        100,
        "http://x.example/p",
        "U1",
    ),
    log_line(
        "10.0.0.255",
        "18/Sep/2013:06:59:59",
        "/a?p=3",
        200,
        50,
        "https://x.example:84",
        "U2",
    ),
    log_line("10.0.0.1", "18/Sep/2013:07:00:00 +0800", "/a", 304, "-", "-", "U1"),
    log_line(
        "10.0.1.0",
        "18/Sep/2013:07:10:00",
        "/b",
        200,
        2 * 10**9,
        "http://y.example/",
        "U2",
    ),
    log_line("10.1.0.5", "not a time", "/b", 200, 2 * 10**9, "-", "U2"),
    log_line("200.1.1.1", "18/Sep/2013:08:00:00", "/c", 404, "-", "-", "-"),
    log_line("::1", "18/Sep/2013:08:00:01", "/c", 404, "-", "-", "-"),
    "garbage",
]
IP_RANGE_LINES = ["10.0.0.0,10.0.0.255,C1,North", "10.0.1.0,10.1.255.255,C2,"]
EXPECTED_REPORTS = {
    "page_views": ["/a\t3", "/b\t2", "/c\t2"],
    "unique_ips_by_url": ["/a\t2", "/b\t2", "/c\t2"],
    "hits_by_hour": ["2013091806\t2", "2013091807\t2", "2013091808\t2"],
    "hits_by_user_agent": ["-\t2", "U1\t2", "U2\t3"],
    "bytes_by_url": ["/a\t150", "/b\t4000000000"],
    "unique_ips_by_referer": ["x.example\t2", "y.example\t1"],
    "hits_by_region": ["C1 North\t3", "C2\t2", "unknown\t1"],
}
FRIDAY = date(2024, 3, 8)
SATURDAY = date(2024, 3, 9)


def run(*args):
    return main([str(arg) for arg in args])


@pytest.fixture
def logs(spark, tmp_path):
    write_lines(tmp_path / "logs" / "one.log", LOG_LINES[:3])
    write_lines(tmp_path / "logs" / "two.log", LOG_LINES[3:])
    return tmp_path / "logs"


@pytest.fixture
def range_file(tmp_path):
    return write_lines(tmp_path / "ranges.csv", IP_RANGE_LINES)


def test_log_report_does_not_overwrite_existing_output(logs, tmp_path, capsys):
    output = tmp_path / "views"
    assert run("log-report", "page_views", logs, output) == 0
    assert run("log-report", "bytes_by_url", logs, output) == 1
    assert "already exists" in capsys.readouterr().err
    assert read_output_lines(output) == EXPECTED_REPORTS["page_views"]


def test_region_report_requires_lookup_and_writes_failed_lookups(
    logs, range_file, tmp_path
):
    output = tmp_path / "regions"
    assert run("region-report", logs, tmp_path / "missing.csv", output) == 1
    assert not output.exists()
    assert run("region-report", logs, range_file, output) == 0
    assert read_output_lines(output) == EXPECTED_REPORTS["hits_by_region"]
    assert read_output_lines(output / reports.FAILED_LOOKUPS_PATH) == ["::1\t1"]


def test_all_reports_resume_after_interruption(logs, range_file, tmp_path, stop_before):
    output = tmp_path / "all"
    with stop_before("bytes_by_url"):
        run("all-log-reports", logs, range_file, output)
    completed_files = set(output.glob("*/part-*"))
    assert completed_files and not (output / "bytes_by_url").exists()
    assert run("all-log-reports", logs, range_file, output) == 0
    assert completed_files < set(output.glob("*/part-*"))
    assert {
        folder.name: read_output_lines(folder) for folder in output.iterdir()
    } == EXPECTED_REPORTS


def test_all_reports_support_typed_table_input(spark, range_file, tmp_path):
    raw_rows = [(n, "w1", FRIDAY, line) for n, line in enumerate(LOG_LINES)]
    run(
        "ingest-log",
        write_parquet(tmp_path / "raw", raw_rows, "access_log"),
        tmp_path / "hits",
    )
    assert (
        run(
            "all-log-reports",
            tmp_path / "hits",
            range_file,
            tmp_path / "all",
            "--typed",
        )
        == 0
    )
    assert {
        folder.name: read_output_lines(folder) for folder in tmp_path.glob("all/*")
    } == EXPECTED_REPORTS


def test_log_report_writes_running_unique_ips(logs, tmp_path):
    assert (
        run("log-report", "running_unique_ips_by_url", logs, tmp_path / "running") == 0
    )
    assert read_output_lines(tmp_path / "running") == ["/a\t2", "/b\t4", "/c\t6"]


def test_upserts_text_deliveries_and_exports_table(spark, tmp_path):
    source, stats_dir, export_dir = (
        tmp_path / name for name in ("logs", "stats", "copy")
    )
    for file_date in (FRIDAY, SATURDAY):
        write_lines(source / f"file_date={file_date}" / "access.log", [log_line()])
        assert run("upsert-page-stats", source, stats_dir, "--format", "text") == 0
    assert run("table", stats_dir, export_dir) == 1
    assert run("table", stats_dir / "pages", export_dir) == 0
    assert collect_sorted_rows(spark.read.parquet(str(export_dir))) == [
        (FRIDAY, "/", 2, 1, 200, SATURDAY)
    ]


def test_word_count(spark, tmp_path):
    source = write_lines(tmp_path / "text", ["b a\tb", "", "B"])
    assert run("word-count", source, tmp_path / "words") == 0
    assert read_output_lines(tmp_path / "words") == ["B\t1", "a\t1", "b\t2"]


def test_dwell_reports_from_feeds_end_to_end(spark, tmp_path):
    day = "2013-09-12"
    position_lines = [
        make_position_line("01", "07", f"{day} {time}")
        for time in ("08:00:00", "08:50:00")
    ]
    network_lines = [
        make_network_line("01", "09", f"{day} {time}")
        for time in ("08:30:00", "16:00:00")
    ]
    position_lines.append("cut")
    feeds = write_lines(tmp_path / "pos", position_lines), write_lines(
        tmp_path / "net", network_lines
    )
    expected = ["01|07|00-09|2400.0", "01|09|00-09|1200.0", "01|09|09-17|3600.0"]
    run("dwell-time", *feeds, tmp_path / "stays")
    run("dwell-time", *feeds, tmp_path / "halves", "--boundaries", 12)
    run("top-dwell", tmp_path / "stays", tmp_path / "top", "-n", 1)
    run("max-dwell", tmp_path / "stays", tmp_path / "max")
    assert sorted(read_output_lines(tmp_path / "stays")) == expected
    assert sorted(read_output_lines(tmp_path / "top")) == [expected[0], expected[2]]
    assert sorted(read_output_lines(tmp_path / "max")) == [
        "01|00-09|2400.0",
        "01|09-17|3600.0",
    ]
    assert sorted(read_output_lines(tmp_path / "halves")) == [
        "01|07|00-12|13200.0",
        "01|09|00-12|1200.0",
        "01|09|12-24|28800.0",
    ]


def test_overflowing_durations_round_trip_through_report(spark, tmp_path):
    source = write_lines(
        tmp_path / "stays", ["u|A|a|1e999", "u|A|b|-1e999", "u|A|c|1e-7"]
    )
    result_df = dwell.run_max_dwell(spark, source, str(tmp_path / "max"))
    assert collect_sorted_rows(result_df) == [
        ("u", "a", inf),
        ("u", "b", -inf),
        ("u", "c", 1e-7),
    ]


def test_log_ingest_loads_each_file_once(spark, tmp_path):
    source = tmp_path / "raw log"
    output = str(tmp_path / "hits")
    raw_rows = [(n, "w1", FRIDAY, line) for n, line in enumerate([*LOG_LINES, None])]
    write_parquet(source / "first.parquet", raw_rows[:4], "access_log")
    ingest.ingest_access_log(spark, str(source), output)
    write_parquet(source / "100% late.parquet", raw_rows[4:], "access_log")
    for _ in range(2):
        table = ingest.ingest_access_log(spark, str(source), output)
    assert collect_sorted_rows(page_views(table.records())) == [
        ("/a", 3),
        ("/b", 2),
        ("/c", 2),
    ]
    assert collect_sorted_rows(table.quarantined("line_id")) == [
        (7, "garbage"),
        (8, None),
    ]
    assert collect_sorted_rows(
        table.records().filter("day IS NULL").select("line_id")
    ) == [(4,)]
    assert any("/day=2013-09-18/" in path for path in table.records().inputFiles())


def test_feed_ingest_quarantines_non_empty_malformed_lines(spark, tmp_path):
    valid_line = make_position_line("01", "07", "2024-03-10 02:30:00")
    source = write_lines(tmp_path / "feed", [valid_line, valid_line, "", "cut\toff"])
    for _ in range(2):
        table = ingest.ingest_feed(spark, POSITION, source, str(tmp_path / "records"))
    expected_row = (
        "01",
        "d1",
        0,
        "07",
        datetime(2024, 3, 10, 2, 30),
        date(2024, 3, 10),
    )
    assert collect_sorted_rows(table.records()) == [expected_row, expected_row]
    assert collect_sorted_rows(table.quarantined()) == [("cut\toff",)]


def test_load_is_not_published_on_row_count_mismatch(spark, tmp_path):
    source = write_lines(tmp_path / "feed", ["one", "two"])
    table = ingest.feed_table(spark, POSITION, str(tmp_path / "records"))

    def parse_and_drop_rows(lines_df):
        return parse_feed(lines_df.limit(1), POSITION).selectExpr(
            "*", "false AS is_valid"
        )

    with pytest.raises(RuntimeError, match="read 2 lines"):
        table.load(source, lambda paths: read_lines(spark, paths), parse_and_drop_rows)
    assert files.partition_values(spark, table.path, "load") == []


def test_page_stats_upsert_resumes_partially_applied_delivery(
    spark, tmp_path, stop_before
):
    friday_line = log_line()
    thursday_line = log_line(time=datetime(2024, 3, 7))
    rows = [
        (FRIDAY, thursday_line),
        (FRIDAY, friday_line),
        (SATURDAY, friday_line),
        (SATURDAY, log_line("b")),
    ]
    log_df = make_df(
        spark, [(n, "w1", *row) for n, row in enumerate(rows)], "access_log"
    )
    with stop_before("pages/version=1"):
        deliveries.upsert_daily_page_stats(log_df, str(tmp_path))
    for _ in range(2):
        assert collect_sorted_rows(
            deliveries.upsert_daily_page_stats(log_df, str(tmp_path))
        ) == [
            (date(2024, 3, 7), "/", 1, 1, 100, FRIDAY),
            (FRIDAY, "/", 3, 2, 300, SATURDAY),
        ]
    assert [
        partition.name for partition in tmp_path.glob("pages/version=[12]/day=*")
    ] == [f"day={FRIDAY}"]


def test_out_of_order_delivery_does_not_double_count_visitors(spark, tmp_path):
    saturday_rows = [(1, "w1", SATURDAY, log_line("a"))]
    friday_rows = [(2, "w1", FRIDAY, log_line("a")), (3, "w1", FRIDAY, log_line("b"))]
    for rows in (saturday_rows, saturday_rows + friday_rows):
        stats_df = deliveries.upsert_daily_page_stats(
            make_df(spark, rows, "access_log"), str(tmp_path)
        )
    assert collect_sorted_rows(stats_df) == [(FRIDAY, "/", 3, 2, 300, SATURDAY)]


def test_late_arriving_hit_updates_first_seen_but_not_last_seen(
    spark, tmp_path, stop_before
):
    first_seen = datetime(2024, 3, 7, 9)
    last_seen = datetime(2024, 3, 8, 12)
    rows = [
        (
            1,
            "w1",
            FRIDAY,
            log_line(time=last_seen, request="/b", referer="http://x", agent="new"),
        ),
        (2, "w1", SATURDAY, log_line(time=first_seen, request="/a", agent="old")),
    ]
    log_df = make_df(spark, rows, "access_log")
    with stop_before("profiles/version=1"):
        deliveries.upsert_visitor_profiles(log_df, str(tmp_path))
    for _ in range(2):
        assert collect_sorted_rows(
            deliveries.upsert_visitor_profiles(log_df, str(tmp_path))
        ) == [("10.0.0.1", first_seen, "/a", None, last_seen, "new", 2, 2)]


def test_late_arriving_record_reduces_stored_dwell_time(spark, tmp_path, stop_before):
    position_rows = [
        (FRIDAY, make_position_line(imsi, "A", "2024-03-08 16:00:00")) for imsi in "uv"
    ]
    late_rows = [(SATURDAY, make_network_line("u", "B", "2024-03-08 16:45:00"))]
    position_df = make_df(spark, position_rows, "position_feed")

    def upsert(network_rows):
        network_df = make_df(spark, network_rows, "network_feed")
        dwell_df = deliveries.upsert_daily_dwell(position_df, network_df, str(tmp_path))
        return collect_sorted_rows(dwell_df.select("imsi", "loc", "timelength"))

    assert upsert([]) == [("u", "A", 3600.0), ("v", "A", 3600.0)]
    with stop_before("dwell/version=1"):
        upsert(late_rows)
    for _ in range(2):
        assert upsert(late_rows) == [
            ("u", "A", 2700.0),
            ("u", "B", 900.0),
            ("v", "A", 3600.0),
        ]


def test_cli_lists_queries_and_writes_query_result(spark, odd_dir, tmp_path, capsys):
    assert run("queries") == 0
    assert "page_scorecard" in capsys.readouterr().out
    assert run("query", "max_dwell", odd_dir, tmp_path / "result") == 0
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "imsi",
        "time",
        "maxtime",
    ]


def test_rejects_new_lines_for_already_merged_delivery(spark, tmp_path, capsys):
    source = tmp_path / "logs"
    output = tmp_path / "profiles"
    for server, exit_code in (("w1", 0), ("w1", 0), ("w2", 1)):
        write_lines(
            source / f"file_date={FRIDAY}" / f"{server}.log", [log_line(server)]
        )
        assert run("upsert-profiles", source, output, "--format", "text") == exit_code
    assert f"the delivery of {FRIDAY} had 1 lines" in capsys.readouterr().err


def test_small_delivery_avoids_full_scan_of_profiles(spark, tmp_path, events):
    def upsert_delivery(day, num_rows):
        rows = [(n, "w1", day, log_line(n)) for n in range(num_rows)]
        log_df = spark.read.parquet(
            write_parquet(tmp_path / f"{day}.parquet", rows, "access_log")
        )
        return deliveries.upsert_visitor_profiles(log_df, str(tmp_path / "profiles"))

    upsert_delivery(FRIDAY, 50_000)
    event_offset = len(events("SparkListenerTaskEnd"))
    profiles_df = upsert_delivery(SATURDAY, 1)
    rows_read, rows_shuffled, rows_written = sum_row_metrics(
        events("SparkListenerTaskEnd")[event_offset:]
    )
    assert rows_read < 10_000 and rows_shuffled < 100 and rows_written < 10
    assert collect_sorted_rows(profiles_df.groupBy("hits").count()) == [
        (1, 49_999),
        (2, 1),
    ]


def test_logs_to_reports_ingests_text_logs_and_writes_reports(
    spark, logs, range_file, tmp_path
):
    def collect_hits(name):
        return collect_sorted_rows(
            ingest.hit_table(spark, str(tmp_path / name)).records()
        )

    write_lines(logs / "empty.log", [""])
    for _ in range(2):
        assert (
            run(
                "logs-to-reports", logs, range_file, tmp_path / "hits", tmp_path / "all"
            )
            == 0
        )
    (reports_dir,) = tmp_path.glob("all/*")
    assert {
        folder.name: read_output_lines(folder) for folder in reports_dir.iterdir()
    } == EXPECTED_REPORTS
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        table = ingest.ingest_access_log(
            spark, str(logs), str(tmp_path / "again"), TEXT
        )
    assert collect_hits("again") == collect_hits("hits")
    assert collect_sorted_rows(table.quarantined("line_id")) == [(7, "garbage")]

    write_lines(logs / "web_server=w2" / "100% copy.log", LOG_LINES[:1] * 2)
    assert run("ingest-log", logs, tmp_path / "hits", "--format", "text") == 0
    assert (
        run("logs-to-reports", logs, range_file, tmp_path / "hits", tmp_path / "all")
        == 0
    )
    assert read_output_lines(tmp_path / "all" / "loads=2" / "page_views")[0] == "/a\t5"
    assert len({line_id for line_id, *_ in collect_hits("hits")}) == 9
    assert [server for _, server, *_ in collect_hits("hits")] == [None] * 7 + ["w2"] * 2


def test_text_ingest_counts_rows_without_extra_scans(spark, tmp_path, events):
    source = write_lines(tmp_path / "access.log", [*LOG_LINES, ""] * 500)
    table = ingest.ingest_access_log(spark, source, str(tmp_path / "hits"), TEXT)
    rows_read, _, _ = sum_row_metrics(events("SparkListenerTaskEnd"))
    assert rows_read < 2.1 * 9 * 500
    assert (table.records().count(), table.quarantined().count()) == (7 * 500, 500)


def test_page_views_and_bytes_reports_share_one_scan(
    spark, range_file, tmp_path, events
):
    raw_rows = [(0, None, FRIDAY, line) for line in [*LOG_LINES, "", None] * 500]
    source = write_parquet(tmp_path / "raw", raw_rows, "access_log")
    table = ingest.ingest_access_log(spark, source, str(tmp_path / "hits"))
    event_offset = len(events("SparkListenerTaskEnd"))
    reports.run_all_log_reports(spark, table, range_file, str(tmp_path / "all"))
    rows_read, _, _ = sum_row_metrics(events("SparkListenerTaskEnd")[event_offset:])
    assert rows_read < 6.1 * 7 * 500
    assert read_output_lines(tmp_path / "all" / "page_views") == [
        "/a\t1500",
        "/b\t1000",
        "/c\t1000",
    ]
    assert read_output_lines(tmp_path / "all" / "bytes_by_url") == [
        "/a\t75000",
        "/b\t2000000000000",
    ]


@pytest.mark.parametrize("lines", [[""], ["garbage", "", "garbage"]])
def test_text_ingest_handles_input_without_valid_hits(spark, tmp_path, lines):
    source = write_lines(tmp_path / "access.log", lines)
    table = ingest.ingest_access_log(spark, source, str(tmp_path / "hits"), TEXT)
    assert (table.next_load(), collect_sorted_rows(table.records())) == (1, [])
    assert collect_sorted_rows(table.quarantined()) == [
        (line,) for line in lines if line
    ]


def make_dump_record(record_id, begin_ip, end_ip, name):
    bounds = (bytes(map(int, bound.split("."))) for bound in (begin_ip, end_ip))
    return record_id, *bounds, "gbk", name, None


DUMP_RECORDS = [
    make_dump_record(1, "10.0.0.0", "10.0.255.255", "汐".encode("gbk")),
    make_dump_record(2, "10.0.0.0", "10.0.255.255", "汐".encode("gbk")),
    make_dump_record(3, "200.0.0.0", "200.255.0.0", b"a\xff\xff\xff"),
    make_dump_record(4, "10.1.0.0", "10.1.0.5", b"x"),
    make_dump_record(5, "10.1.0.5", "10.1.0.9", b"y"),
    make_dump_record(6, "9.0.0.2", "9.0.0.1", b"z"),
    make_dump_record(7, "9.0.0", "9.0.0.1", b"z"),
]


def test_fallback_supplier_is_used_only_for_unmatched_ips(spark, logs, tmp_path):
    ranges = [
        ("10.0.0.0", "10.0.0.9", " 𝔘, ", '"岚"'),
        ("10.0.1.0", "10.0.1.0", None, ""),
    ]
    write_parquet(tmp_path / "ip_ranges.parquet", ranges, "ip_ranges")
    dump_path = write_parquet(
        tmp_path / "ip_range_dump.parquet", DUMP_RECORDS, "ip_range_dump"
    )
    raw_rows = [(n, "w1", FRIDAY, line) for n, line in enumerate(LOG_LINES)]
    write_parquet(tmp_path / "access_log.parquet", raw_rows, "access_log")
    assert collect_sorted_rows(
        all_queries()["two_supplier_region_job"](spark, str(tmp_path))
    ) == [
        ("dump", "a\ufffd", 1),
        ("dump", "汐", 1),
        ("none", "unknown", 1),
        ("ranges", "", 1),
        ("ranges", '𝔘,  "岚"', 2),
    ]

    text_path = write_lines(tmp_path / "ranges", ["10.1.0.0,10.1.0.9,汐,"], "gb18030")
    options = "--encoding", "GB18030", "--fallback-format", "dump"
    for exit_code in (0, 1):
        assert (
            run(
                "two-supplier-report",
                logs,
                text_path,
                dump_path,
                tmp_path / "out",
                *options,
            )
            == exit_code
        )
    assert read_output_lines(tmp_path / "out") == ["a\ufffd\t1", "汐\t5"]


def test_unparseable_lookup_fails_without_writing_output(spark, logs, tmp_path):
    parquet_path = write_parquet(
        tmp_path / "table", [("10.0.0.0", "10.0.0.9", "C", "")], "ip_ranges"
    )
    gbk_path = write_lines(tmp_path / "legacy.csv", ["10.0.0.0,10.0.0.9,汐岚,"], "gbk")
    invalid_dump_path = write_parquet(
        tmp_path / "dump", DUMP_RECORDS[-2:], "ip_range_dump"
    )
    assert run("region-report", logs, parquet_path, tmp_path / "a") == 1
    assert run("region-report", logs, gbk_path, tmp_path / "b") == 1
    assert (
        run("region-report", logs, gbk_path, tmp_path / "b", "--encoding", "unheard-of")
        == 1
    )
    assert (
        run("load-ranges", invalid_dump_path, tmp_path / "c", "--lookup-format", "dump")
        == 1
    )
    assert not list(tmp_path.glob("[abc]"))
    assert (
        run(
            "region-report",
            logs,
            parquet_path,
            tmp_path / "a",
            "--lookup-format",
            "parquet",
        )
        == 0
    )
    assert (
        run("region-report", logs, gbk_path, tmp_path / "b", "--encoding", "GBK") == 0
    )
    assert read_output_lines(tmp_path / "a") == ["C\t2", "unknown\t4"]
    assert read_output_lines(tmp_path / "b") == ["unknown\t4", "汐岚\t2"]


def test_id_containing_delimiter_is_written_to_rejected_output(spark, tmp_path):
    position_lines = [
        make_position_line(imsi, "A", "2024-03-08 16:00:00") for imsi in ("u", "u|1")
    ]
    feeds = write_lines(tmp_path / "pos", position_lines), write_lines(
        tmp_path / "net", []
    )
    dwell_df = dwell.run_dwell_time(spark, *feeds, str(tmp_path / "stays"))
    assert collect_sorted_rows(dwell_df) == [
        (imsi, "A", "09-17", 3600.0) for imsi in ("u", "u|1")
    ]
    assert read_output_lines(tmp_path / "stays") == ["u|A|09-17|3600.0"]
    assert read_output_lines(tmp_path / "stays" / dwell.REJECTED_DWELL_PATH) == [
        "u|1\tA\t09-17\t3600.0"
    ]


@pytest.mark.parametrize("lines", [["\ufeffa", "a"], ["a", "\ufeffa"], ["\ufeffa"]])
def test_word_count_preserves_leading_byte_order_mark(spark, tmp_path, lines):
    write_parquet(
        tmp_path / "text_lines.parquet", [("f", line) for line in lines], "text_lines"
    )
    counts_df = all_queries()["word_count_report"](spark, str(tmp_path))
    assert collect_sorted_rows(counts_df) == [(word, 1) for word in sorted(lines)]
