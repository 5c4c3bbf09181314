"""The pages and the corrupt archive in these tests are synthetic."""

import zlib

import duckdb
import pytest

from footfall.llm import warc
from footfall.llm.captures import assemble_captures
from footfall.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from footfall.llm.warc import read_warc, write_warc
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import to_multiset, make_df, collect_sorted_rows, write_parquet

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def make_warc_record(record_type, record_id, *concurrent_ids):
    headers = [
        f"warc-type: {record_type}",
        *(f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids),
    ]
    headers += [f"WARC-Record-ID: <{record_id}>"] if record_id else []
    return "\r\n".join(["WARC/1.0", *headers, "Content-Length: 2", "", "hi", "", ""])


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_round_trip_matches_reference_sql(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(warc, "MAX_BROADCAST_PAYLOADS", broadcast_limit)
    bodies = [*EDGE_CASE_TEXTS, RECORD_LIKE_PAYLOAD, "a" * 999, "é" * 500] * 3
    urls = [None, "", "http://a.test/ü b\r\nWARC-Type: x", "http://a.test/", "no url"]
    data = [(n - 5, urls[n % 5], body) for n, body in enumerate(bodies)]
    path = write_parquet(tmp_path / "pages.parquet", data, PAGES_SCHEMA)
    connection = duckdb.connect().execute(f"CREATE VIEW pages AS FROM '{path}'")
    expected = connection.sql(ARCHIVED_PAGES_SQL)
    actual_df = archived_pages(spark, str(tmp_path))
    assert actual_df.columns == expected.columns
    assert to_multiset(actual_df.collect()) == to_multiset(expected.fetchall())


def test_writes_one_gzip_member_per_record_and_round_trips_pages(spark, tmp_path):
    unique_pages = [
        (None, "http://a.test/", "ü"),
        (1, "http://b.test/x?y#z", RECORD_LIKE_PAYLOAD),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, unique_pages * 2, PAGES_SCHEMA), "payload", "digest", "key"
    )
    write_warc(pages_df.coalesce(1), str(tmp_path / "out"), pages_per_file=3)
    members = []
    for archive in sorted((tmp_path / "out").glob("*.warc.gz")):
        remaining = archive.read_bytes()
        while remaining:
            members.append(
                (decompressor := zlib.decompressobj(31)).decompress(remaining)
            )
            assert decompressor.eof
            remaining = decompressor.unused_data
    record_types = [b"request", b"response", b"metadata"]
    assert [member.split()[:3] for member in members] == [
        [b"WARC/1.1", b"WARC-Type:", record_type] for record_type in record_types * 4
    ]

    captures_df = assemble_captures(read_warc(spark, str(tmp_path / "out")))
    actual_df = captures_df.selectExpr(
        "response.target_uri",
        "string(response.payload)",
        "requests.http_header",
        "size(metadata)",
    )
    assert collect_sorted_rows(actual_df) == [
        (*unique_pages[0][1:], ["GET / HTTP/1.1\r\nHost: a.test"], 1),
        (*unique_pages[1][1:], ["GET /x?y HTTP/1.1\r\nHost: b.test"], 1),
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path / "out"))


def test_resolves_concurrent_to_links_bidirectionally_across_files(spark, tmp_path):
    records = [
        make_warc_record("warcinfo", "info"),
        *(
            make_warc_record("response", "r1", "q1"),
            make_warc_record("request", "q1"),
            make_warc_record("metadata", "m1", "q1"),
        ),
        *(
            make_warc_record("revisit", "r2"),
            make_warc_record("request", "q2", "r2"),
            make_warc_record("metadata", "m2", "q2"),
        ),
        make_warc_record("metadata", "m3", "m2"),
        make_warc_record("metadata", "both", "r2", "r1"),
        make_warc_record("request", "lost", "gone"),
        make_warc_record("resource", None),
    ]
    for part in range(3):
        (tmp_path / f"{part}.warc").write_bytes("".join(records[part::3]).encode())
    captures_df = assemble_captures(read_warc(spark, str(tmp_path)))
    actual_df = captures_df.select(
        "response.record_id", "requests.record_id", "metadata.record_id"
    )
    assert collect_sorted_rows(actual_df) == [
        (None, [], []),
        (None, ["<lost>"], []),
        ("<r1>", ["<q1>"], ["<both>", "<m1>"]),
        ("<r2>", ["<q2>"], ["<m2>", "<m3>"]),
    ]


def test_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("response", "r1")[:-5].encode()
    )
    with pytest.raises(Exception, match="cut.warc is not a sound WARC file"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_captures(spark, tmp_path):
    write_parquet(tmp_path / "pages.parquet", [], PAGES_SCHEMA)
    assert archived_pages(spark, str(tmp_path)).collect() == []
