"""Tests for streaming job failures, restarts and late data. The malformed lines are synthetic."""

import os
import random
from datetime import date, datetime, timedelta
from itertools import count

import pytest
from footfall.cli import main
from footfall.incremental.weblog import PageTotals
from footfall.storage import versioned
from footfall.storage.versioned import VersionedTable
from footfall.streaming import mobility, weblog, words
from footfall.streaming.backfill import backfill
from tests.support import (
    sum_byte_metrics,
    make_df,
    log_line,
    make_network_line,
    make_position_line,
    collect_sorted_rows,
    sum_row_metrics,
    write_lines,
    write_parquet,
)

NOON = datetime(2024, 3, 8, 12)
TODAY = NOON.date()
STORED_ROWS = 50_000


class LandingDirectory:
    """A landing directory for the input files of one raw table."""

    def __init__(self, parent, table):
        self.table = table
        self.path = str(parent / table)
        self._numbers = count()
        (parent / table).mkdir()

    def deliver(self, label, *lines):
        data = [(label, line) for line in lines]
        if self.table == "access_log":
            data = [(next(self._numbers), None, *row) for row in data]
        write_parquet(f"{self.path}/{next(self._numbers)}.parquet", data, self.table)


@pytest.fixture
def log(tmp_path):
    return LandingDirectory(tmp_path, "access_log")


@pytest.fixture
def feeds(tmp_path):
    return LandingDirectory(tmp_path, "position_feed"), LandingDirectory(
        tmp_path, "network_feed"
    )


@pytest.fixture
def catch_up(spark, tmp_path, monkeypatch):
    """Run a new job on the same output. With `stop`, fail after the first commit and restart."""
    original_replace = VersionedTable.replace

    def replace_and_fail(*args, **kwargs):
        original_replace(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    def run_job(job_class, *landing_dirs, stop=False, **options):
        input_paths = [landing_dir.path for landing_dir in landing_dirs]
        output_path = str(tmp_path / "output")
        if stop:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="on purpose"
            ):
                patch.setattr(VersionedTable, "replace", replace_and_fail)
                job_class(spark, output_path, **options).catch_up(*input_paths)
        job = job_class(spark, output_path, **options)
        job.catch_up(*input_paths)
        return job

    return run_job


def test_hourly_hits_accepts_late_lines_despite_far_future_timestamp(catch_up, log):
    midnight = datetime(2024, 3, 8)
    later_date = date(2024, 3, 10)
    future_line = log_line(time=datetime(2037, 1, 1))
    too_late_line = log_line(time=midnight - timedelta(seconds=1))
    log.deliver(TODAY, log_line(time=midnight), future_line, "garbage")
    log.deliver(later_date, log_line(time=datetime(2024, 3, 10, 23, 59, 59)))
    catch_up(weblog.HourlyHitsStream, log)
    log.deliver(
        later_date, log_line(time=midnight, status=404, size="-"), too_late_line
    )
    catch_up(weblog.HourlyHitsStream, log, stop=True)
    log.deliver(later_date, log_line(time=midnight))
    job = catch_up(weblog.HourlyHitsStream, log)
    assert collect_sorted_rows(job.read()) == [
        ("2024030800", 3, 1, 200),
        ("2024031023", 1, 0, 100),
    ]
    assert collect_sorted_rows(job.set_aside().select("reason", "line")) == [
        ("dated_ahead", future_line),
        ("invalid", "garbage"),
        ("too_late", too_late_line),
    ]


def test_alerts_are_written_exactly_once_from_final_counts(catch_up, log):
    evening = NOON + timedelta(hours=6)
    next_week = NOON + timedelta(days=7)

    def make_error_lines(time):
        return [log_line(time=time, status=503)] * 3

    def make_expected_alerts(time):
        return [
            (None, time - timedelta(minutes=offset), 3, 3) for offset in (45, 30, 15, 0)
        ]

    log.deliver(TODAY, *make_error_lines(NOON), *make_error_lines(evening))
    job = catch_up(weblog.ErrorAlertStream, log)
    assert (
        collect_sorted_rows(job.read()),
        collect_sorted_rows(job.provisional()),
    ) == ([], make_expected_alerts(NOON) + make_expected_alerts(evening))
    log.deliver(TODAY + timedelta(2), *[log_line(time=evening)] * 13)
    log.deliver(next_week.date(), *make_error_lines(next_week))
    job = catch_up(weblog.ErrorAlertStream, log, stop=True)
    assert collect_sorted_rows(job.read()) == make_expected_alerts(NOON)
    for _ in range(2):
        assert collect_sorted_rows(job.finish()) == make_expected_alerts(
            NOON
        ) + make_expected_alerts(next_week)


def test_alert_stream_resumes_after_finish_and_retracts_stale_alerts(
    spark, log, tmp_path
):
    def ingest_and_finish(*lines):
        log.deliver(TODAY, *lines)
        assert (
            main(
                ["stream", "error-alerts", log.path, str(tmp_path / "out"), "--finish"]
            )
            == 0
        )
        job = weblog.ErrorAlertStream(spark, str(tmp_path / "out"))
        rows_written = job.table.read(batches=job.table.batches()[-1:]).count()
        return rows_written, sorted(
            row.window_start.hour for row in job.read().collect()
        )

    assert ingest_and_finish(*[log_line(status=503)] * 3) == (4, [11, 11, 11, 12])
    evening_errors = [log_line(time=NOON + timedelta(hours=6), status=503)] * 3
    assert ingest_and_finish(*evening_errors) == (4, [11, 11, 11, 12, 17, 17, 17, 18])
    assert ingest_and_finish(*[log_line()] * 13) == (0, [17, 17, 17, 18])


def test_backlog_file_with_old_modification_time_is_processed(catch_up, log):
    next_month = NOON + timedelta(30)
    for _ in range(2):
        log.deliver(next_month.date(), log_line(time=next_month))
        catch_up(weblog.HourlyHitsStream, log)
    backlog_path = write_parquet(
        f"{log.path}/old.parquet", [(9, None, TODAY, log_line())], "access_log"
    )
    os.utime(
        backlog_path, (0, datetime.now().timestamp() - timedelta(8).total_seconds())
    )
    job = catch_up(weblog.HourlyHitsStream, log)
    assert collect_sorted_rows(job.read().select("hour", "hits")) == [
        ("2024030812", 1),
        ("2024040712", 2),
    ]


@pytest.mark.parametrize(
    "job",
    [
        weblog.LogIngestStream,
        weblog.VisitSessionStream,
        weblog.PageTotalsStream,
        mobility.DwellStream,
        mobility.FeedMatchStream,
    ],
)
def test_single_line_batch_avoids_full_table_scan_and_rewrite(
    catch_up, log, feeds, events, job
):
    landing_dirs = [log] if job.INPUTS == (log.table,) else feeds

    def make_line(n):
        return (
            log_line(n, request=f"/{n}")
            if log in landing_dirs
            else make_network_line(n, "A", NOON)
        )

    landing_dirs[-1].deliver(TODAY, *map(make_line, range(STORED_ROWS)))
    catch_up(job, *landing_dirs)
    prior_task_count = len(events("SparkListenerTaskEnd"))
    landing_dirs[-1].deliver(TODAY, make_line(7))
    resumed_job = catch_up(job, *landing_dirs)
    rows_read, rows_shuffled, rows_written = sum_row_metrics(
        events("SparkListenerTaskEnd")[prior_task_count:]
    )
    assert rows_read < STORED_ROWS / 5 and rows_shuffled < 100 and rows_written < 10
    assert resumed_job.read().count() == STORED_ROWS


def test_late_hit_merges_two_sessions_across_midnight(catch_up, log):
    times = [datetime(2024, 3, 8, 23, 30) + timedelta(minutes=30 * n) for n in range(3)]
    tomorrow = TODAY + timedelta(1)
    log.deliver(tomorrow, log_line(time=times[0]), log_line(time=times[2]))
    assert catch_up(weblog.VisitSessionStream, log).read().count() == 2
    log.deliver(tomorrow, log_line(time=times[1]))
    job = catch_up(weblog.VisitSessionStream, log, stop=True)
    assert collect_sorted_rows(job.read()) == [("10.0.0.1", times[0], times[2], 3, 300)]


def test_ingest_deduplicates_redelivered_lines(catch_up, log):
    log.deliver(TODAY, log_line(), log_line())
    catch_up(weblog.LogIngestStream, log)
    log.deliver(TODAY + timedelta(2), log_line(), log_line("other"))
    job = catch_up(weblog.LogIngestStream, log, stop=True)
    assert collect_sorted_rows(job.read().select("remote_addr")) == [
        ("10.0.0.1",),
        ("other",),
    ]


def test_ingest_scans_input_once(catch_up, log, events):
    log.deliver(TODAY, *map(log_line, range(2000)), "garbage")
    job = catch_up(weblog.LogIngestStream, log)
    rows_read, _, _ = sum_row_metrics(events("SparkListenerTaskEnd"))
    assert rows_read < 1.1 * 2000
    assert (job.read().count(), job.set_aside().count()) == (2000, 1)


@pytest.mark.parametrize("unpublished", ["set_aside/batch=0", "hits/version=0"])
def test_edge_case_lines_are_stored_or_quarantined_exactly_once(
    catch_up, log, stop_before, unpublished
):
    hits = [(0, server, TODAY, log_line()) for server in (None, None, "", "w1")]
    rejected = [
        (1, None, TODAY, None, "invalid"),
        (2, "w1", TODAY, "", "invalid"),
        (2, "w1", TODAY, "", "invalid"),
        (3, "w1", TODAY, log_line(time="no time"), "bad_time"),
        (4, "w1", TODAY + timedelta(3), log_line(), "too_late"),
        (5, "w1", TODAY - timedelta(1), log_line(), "dated_ahead"),
    ]
    write_parquet(f"{log.path}/odd.parquet", hits + rejected, "access_log")
    with stop_before(unpublished):
        catch_up(weblog.LogIngestStream, log)
    job = catch_up(weblog.LogIngestStream, log)
    assert collect_sorted_rows(job.read().select("web_server")) == [
        (None,),
        ("",),
        ("w1",),
    ]
    assert collect_sorted_rows(job.set_aside()) == rejected


def test_ingest_resumes_after_run_with_separate_quarantine_query(catch_up, log):
    class TwoQueryIngestStream(weblog.LogIngestStream):
        def _has_set_aside_query(self):
            return True

    for job_class, name in ((TwoQueryIngestStream, "a"), (weblog.LogIngestStream, "b")):
        log.deliver(TODAY, log_line(name), name)
        job = catch_up(job_class, log)
    assert collect_sorted_rows(job.read().select("remote_addr")) == [("a",), ("b",)]
    assert collect_sorted_rows(job.set_aside().select("line")) == [("a",), ("b",)]


def test_ingest_shuffles_new_lines_once(catch_up, log, events):
    # Use random hex user agents so shuffle compression cannot shrink them.
    rng = random.Random(0)
    lines = [log_line(n, agent=rng.randbytes(1000).hex()) for n in range(2000)]
    for batch_lines in (lines[:1000] + lines[:10], lines[990:]):
        log.deliver(TODAY, *batch_lines)
        job = catch_up(weblog.LogIngestStream, log)
    bytes_shuffled, _ = sum_byte_metrics(events("SparkListenerTaskEnd"))
    assert bytes_shuffled < 1.3 * sum(map(len, lines))
    assert collect_sorted_rows(job.read().select("line")) == [
        (line,) for line in sorted(lines)
    ]


def test_ingest_clusters_lines_by_client_for_compression(catch_up, log, events):
    # Use random hex user agents so only lines from the same client compress well together.
    rng = random.Random(0)
    agents = [rng.randbytes(1000).hex() for _ in range(500)]
    times = [NOON + timedelta(minutes=n) for n in range(10)]
    lines = [
        log_line(n, time, agent=agent)
        for n, agent in enumerate(agents)
        for time in times
    ]
    log.deliver(TODAY, *lines)
    job = catch_up(weblog.LogIngestStream, log)
    assert (
        max(sum_byte_metrics(events("SparkListenerTaskEnd"))) < sum(map(len, lines)) / 3
    )
    assert job.read().count() == len(lines)


def test_page_totals_deduplicates_visitors_across_batches(catch_up, log):
    log.deliver(TODAY, log_line("a"), log_line("b", time="no time"))
    catch_up(weblog.PageTotalsStream, log)
    log.deliver(TODAY, log_line("a"))
    assert collect_sorted_rows(
        catch_up(weblog.PageTotalsStream, log, stop=True).read()
    ) == [("/", 3, 2, 300)]


def test_page_totals_does_not_reaggregate_or_rescan_new_visitors(catch_up, log, events):
    log.deliver(TODAY, *map(log_line, range(2000)))
    job = catch_up(weblog.PageTotalsStream, log)
    rows_read, rows_shuffled, _ = sum_row_metrics(events("SparkListenerTaskEnd"))
    assert rows_read < 1.1 * 2000 and rows_shuffled < 2.1 * 2000
    assert collect_sorted_rows(job.read()) == [("/", 2000, 2000, 200_000)]


@pytest.mark.parametrize("broadcast_keys", [0, versioned.MAX_BROADCAST_KEYS])
def test_page_totals_handles_null_key_hash_collisions(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(versioned, "MAX_BROADCAST_KEYS", broadcast_keys)
    totals = PageTotals(spark, str(tmp_path))
    # Hashing skips nulls, so ("x", None) and (None, "x") collide.
    initial_hits = [("x", None, 1), ("x", None, 1), (None, None, None), ("", "", None)]
    new_hits = [(None, "x", 5), (None, None, None), ("", "", None), ("x", "y", 1)]
    schema = "url string, remote_addr string, body_bytes bigint"
    for batch_id, hits in (
        ("0", initial_hits),
        ("1", []),
        ("2", new_hits),
        ("2", new_hits),
    ):
        totals.apply(batch_id, make_df(spark, hits, schema))
    assert collect_sorted_rows(totals.read()) == [
        (None, 3, 2, 5),
        ("", 2, 1, 0),
        ("x", 3, 2, 3),
    ]


def test_position_record_after_midnight_updates_previous_day_matches(catch_up, feeds):
    position_feed, network_feed = feeds
    network_feed.deliver(
        TODAY, *(make_network_line(imsi, "A", "2024-03-08 23:58:00") for imsi in "uvw")
    )
    job = catch_up(mobility.FeedMatchStream, *feeds)
    assert {row.verdict for row in job.read().collect()} == {"unmatched"}
    position_feed.deliver(
        TODAY + timedelta(1),
        make_position_line("u", "A", "2024-03-09 00:03:00"),
        make_position_line("v", "B", "2024-03-09 00:03:00"),
        make_position_line("w", "A", "2024-03-09 00:03:01"),
    )
    job = catch_up(mobility.FeedMatchStream, *feeds, stop=True)
    verdicts = dict(job.read().select("imsi", "verdict").collect())
    assert verdicts == {"u": "confirmed", "v": "conflict", "w": "unmatched"}


def test_dwell_quarantines_late_future_and_malformed_records(catch_up, feeds):
    day_offsets = (0, -3, 1)
    feeds[0].deliver(
        TODAY,
        *(make_position_line("u", "A", NOON + timedelta(n)) for n in day_offsets),
        "cut",
    )
    job = catch_up(mobility.DwellStream, *feeds, stop=True)
    assert collect_sorted_rows(job.read()) == [(TODAY, "u", "A", "09-17", 18000.0)]
    reasons = sorted(row.reason for row in job.set_aside().collect())
    assert reasons == ["dated_ahead", "field_count", "too_late"]


def test_late_record_does_not_overwrite_latest_subscriber_location(catch_up, feeds):
    old_ts = NOON - timedelta(30)
    feeds[0].deliver(TODAY, make_position_line("u", "A", NOON, imei=""))
    catch_up(mobility.SubscriberLocationStream, *feeds)
    feeds[1].deliver(
        TODAY,
        *(make_network_line("u", "B", ts) for ts in (old_ts, NOON + timedelta(1))),
    )
    job = catch_up(mobility.SubscriberLocationStream, *feeds, stop=True)
    assert collect_sorted_rows(job.read()) == [("u", "A", None, old_ts, NOON)]


def test_running_stream_processes_one_file_per_micro_batch(spark, tmp_path):
    landing_dir = LandingDirectory(tmp_path, "text_lines")
    for line in ("a a b", None, "a"):
        landing_dir.deliver("notes", line)
    job = words.WordCountStream(spark, str(tmp_path / "output"))
    (query,) = job.start(
        landing_dir.path,
        files_per_batch=1,
        state_partitions=3,
        processingTime="0 seconds",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(job.table.batches()) == 3
    assert len(list(tmp_path.glob("output/checkpoints/words/state/0/[0-9]*"))) == 3
    assert collect_sorted_rows(job.read()) == [("a", 3, 2), ("b", 1, 1)]


def test_word_count_resumes_after_batch_replay(catch_up, tmp_path):
    landing_dir = LandingDirectory(tmp_path, "text_lines")
    landing_dir.deliver("notes", "a a b")
    catch_up(words.WordCountStream, landing_dir, stop=True)
    landing_dir.deliver("notes", "a")
    job = catch_up(words.WordCountStream, landing_dir)
    assert collect_sorted_rows(job.read()) == [("a", 3, 2), ("b", 1, 1)]
    assert collect_sorted_rows(job.table.read(batches=["1"])) == [("a", 3, 2)]


def test_text_source_reads_delivery_metadata_from_partition_paths(spark, tmp_path):
    input_path = tmp_path / "inbox"
    output_path = str(tmp_path / "output")
    write_lines(
        input_path / f"file_date={TODAY}" / "web_server=w1" / "access.log",
        [log_line("a")],
    )
    write_lines(input_path / "undated.log", [log_line("b")])
    assert (
        main(["stream", "log-ingest", str(input_path), output_path, "--format", "text"])
        == 0
    )
    job = weblog.LogIngestStream(spark, output_path)
    assert collect_sorted_rows(job.read().select("web_server", "remote_addr")) == [
        ("w1", "a")
    ]
    assert collect_sorted_rows(job.set_aside().select("reason", "line")) == [
        ("too_late", log_line("b"))
    ]


def test_backfill_replays_unsorted_archive_in_delivery_order(spark, tmp_path):
    times = [NOON + timedelta(weeks=week) for week in (5, 0, 3, 1, 4, 2)]
    rows = [
        (n, "w1", time.date(), log_line(time=time)) for n, time in enumerate(times * 2)
    ]
    job = weblog.HourlyHitsStream(spark, str(tmp_path))
    result_df = backfill(
        job, [make_df(spark, rows, "access_log").repartition(4)], batches=4
    )
    assert collect_sorted_rows(result_df) == [
        (f"{time:%Y%m%d%H}", 2, 0, 200) for time in sorted(times)
    ]
    assert len(job.table.batches()) > 2
