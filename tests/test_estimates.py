"""Test that sketches and samples stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest

from footfall.analytics import sketches
from footfall.analytics.audience import sample_visitors
from footfall.jobs.summaries import store_referer_sketches
from footfall.plans import mobility, text, traffic, visitors
from footfall.session import temporary_settings
from footfall.sources.access_log import parse_hits
from tests.support import (
    connect_database,
    make_df,
    make_lines_df,
    log_line,
    collect_sorted_rows,
    select,
)


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(actual, expected):
    """Assert that rows match, with a tolerance on the last column (approximate distinct count)."""
    expected = sorted(expected)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    errors = [
        (abs(row[-1] - expected_row[-1]), expected_row[-1])
        for row, expected_row in zip(actual, expected)
    ]
    assert all(row[-1] >= 1 for row in actual)
    assert all(error <= max(5, 0.15 * exact_count) for error, exact_count in errors)
    assert sum(
        error <= max(1, 0.05 * exact_count) for error, exact_count in errors
    ) >= 0.95 * len(errors)


def test_visitors_per_page(spark, data_dir):
    statement = (
        "SELECT url, count(*), count(DISTINCT remote_addr) FROM hits GROUP BY ALL"
    )
    actual = collect_sorted_rows(traffic.approx_unique_ips_by_url(spark, data_dir))
    assert_close_counts(actual, select(connect_database(data_dir), "hits", statement))


def test_weekly_reach(spark, data_dir):
    statement = """
        SELECT referer_domain, date_trunc('week', day)::DATE,
            count(DISTINCT day), count(DISTINCT remote_addr)
        FROM timed_hits WHERE referer_domain IS NOT NULL GROUP BY ALL
    """
    actual = collect_sorted_rows(traffic.approx_weekly_referer_reach(spark, data_dir))
    assert_close_counts(
        actual, select(connect_database(data_dir), "timed_hits", statement)
    )


def test_late_sketches_do_not_double_count_days_or_visitors(spark, tmp_path):
    for batch, addresses in (("first", "ab"), ("late", "bc")):
        lines = [log_line(address, referer="http://x") for address in addresses]
        hits_df = parse_hits(make_lines_df(spark, lines))
        sketches_df = store_referer_sketches(hits_df, str(tmp_path), batch)
    assert [
        row[2:]
        for row in collect_sorted_rows(sketches.weekly_referer_reach(sketches_df))
    ] == [(1, 3)]


def test_dwell_quantiles(spark, data_dir):
    statement = """
        SELECT loc, "time", list(timelength ORDER BY timelength)
        FROM stays WHERE timelength IS NOT NULL GROUP BY ALL
    """
    durations_by_group = {
        row[:2]: row[2]
        for row in select(connect_database(data_dir), "stays", statement)
    }
    actual = collect_sorted_rows(mobility.approx_dwell_quantiles(spark, data_dir))
    assert len(actual) == len(durations_by_group)
    for loc, time, stay_count, *estimates in actual:
        durations = durations_by_group[loc, time]
        assert stay_count == len(durations) and estimates == sorted(estimates)
        for quantile, estimate in zip(sketches.QUANTILES.values(), estimates):
            lower_rank = bisect_left(durations, estimate)
            upper_rank = bisect_right(durations, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.01) * stay_count
                and upper_rank >= (quantile - 0.01) * stay_count
            )


def test_frequent_words(spark, data_dir):
    statement = r"""
        SELECT word, count(*)
        FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
        GROUP BY word
    """
    exact_counts = dict(connect_database(data_dir).sql(statement).fetchall())
    total_words = sum(exact_counts.values())
    approx_counts = dict(text.approx_frequent_words(spark, data_dir).collect())
    assert {
        word for word, count in exact_counts.items() if count >= 0.001 * total_words
    } <= set(approx_counts)
    assert all(exact_counts[word] >= 0.0008 * total_words for word in approx_counts)
    assert all(
        abs(count - exact_counts[word]) <= 0.0002 * total_words
        for word, count in approx_counts.items()
    )


@pytest.mark.parametrize(
    "texts, expected", [([None, " "], {}), (["a b a"], {"a": 2, "b": 1})]
)
def test_frequent_words_handles_empty_partitions(spark, texts, expected):
    documents_df = make_df(spark, enumerate(texts), "documents").repartition(4)
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            dict(sketches.approx_frequent_words(documents_df, "text").collect())
            == expected
        )


def test_sample_keeps_all_hits_for_ten_percent_of_visitors(spark, data_dir):
    hits = select(
        connect_database(data_dir),
        "hits",
        "SELECT line_id, remote_addr, line FROM hits",
    )
    actual = collect_sorted_rows(visitors.visitor_sample(spark, data_dir))
    addresses, sampled_addresses = ({row[1] for row in rows} for rows in (hits, actual))
    assert actual == sorted(hit for hit in hits if hit[1] in sampled_addresses)
    assert abs(len(sampled_addresses) - len(addresses) / 10) <= 1.5 * sqrt(
        len(addresses)
    )
    address_sample_df = sample_visitors(
        make_df(spark, [(address,) for address in addresses], "remote_addr string")
    )
    assert {row.remote_addr for row in address_sample_df.collect()} == sampled_addresses
