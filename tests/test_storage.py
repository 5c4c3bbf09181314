"""Tests for atomic output writes and idempotent batch commits to stored tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from footfall.analytics.links import click_depth, page_rank
from footfall.models.recommendations import recommend_articles
from footfall.session import temporary_settings
from footfall.sources.access_log import parse_hits
from footfall.storage import scratch, versioned
from footfall.storage.reports import read_report, write_report
from footfall.storage.versioned import KeyedTable, VersionedTable, open_table
from tests.support import (
    make_df,
    make_lines_df,
    log_line,
    collect_sorted_rows,
    read_output_lines,
)

SCHEMA = "part int, key string, n bigint"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), SCHEMA, "part")


@pytest.fixture(params=["part", None])
def keyed(spark, tmp_path, request):
    return KeyedTable(
        spark, str(tmp_path / "keyed"), SCHEMA, ["part", "key"], request.param
    )


def make_failing_df(spark):
    return spark.range(1).selectExpr(
        "1 AS part", "string(raise_error('lost')) AS key", "id AS n"
    )


def test_report_is_globally_sorted_and_round_trips(spark, tmp_path):
    data = sorted(
        [
            ("", 0),
            ("a\tb", -1),
            ("📱", 2),
            ("Ａ", 3),
            *((f"k{n}", n) for n in range(99)),
        ]
    )
    output_path = str(tmp_path / "report")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_report(
            make_df(spark, data[::-1], "key string, n bigint"), output_path, ["key"]
        )
    assert len(list(Path(output_path).glob("part-*"))) > 1
    assert read_output_lines(output_path) == [f"{key}\t{n}" for key, n in data]
    assert collect_sorted_rows(read_report(spark, output_path, "key", "n")) == data


def test_write_report_escapes_newlines_and_preserves_null_fields(spark, tmp_path):
    write_report(
        make_df(spark, [(None, "a\r\nb", None)], SCHEMA), str(tmp_path / "out"), sep="|"
    )
    assert read_output_lines(tmp_path / "out") == [r"|a\r\nb|"]


def test_write_report_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "keep").write_text("mine")
    with pytest.raises(FileExistsError):
        write_report(spark.range(1), str(tmp_path))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["mine"]


def test_failed_report_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(Exception, match="lost"):
        write_report(make_failing_df(spark), str(tmp_path / "report"))
    assert not list(tmp_path.iterdir())


def test_replace_is_idempotent_and_overwrites_only_target_partitions(spark, table):
    assert collect_sorted_rows(table.read()) == []
    table.append("one", make_df(spark, [(1, "a", 1), (2, "b", 1)], SCHEMA))
    unaffected_files = table.read(["2"]).inputFiles()
    for n in (6, 7):
        table.replace("two", make_df(spark, [(1, "a", n), (1, "c", 1)], SCHEMA), ["1"])
    assert collect_sorted_rows(table.read()) == [(1, "a", 6), (1, "c", 1), (2, "b", 1)]
    assert table.read(["2"]).inputFiles() == unaffected_files
    assert table.batches() == ["one", "two"]
    assert table.superseded() == [f"{table.path}/version=0/part=1"]


def test_merge_is_idempotent_and_writes_only_changed_keys(spark, keyed):
    def merge(batch_id, *changes):
        keyed.merge(batch_id, make_df(spark, changes, SCHEMA), F.sum("n").alias("n"))

    merge("one", (1, None, 1), (1, "a", 1), (2, "b", 1))
    merge("two", (1, None, 10))
    for _ in range(2):
        merge("three", (1, None, 100), (1, "c", 1))
    assert collect_sorted_rows(keyed.read()) == [
        (1, None, 111),
        (1, "a", 1),
        (1, "c", 1),
        (2, "b", 1),
    ]
    assert collect_sorted_rows(keyed.read(batches=["three"])) == [
        (1, None, 111),
        (1, "c", 1),
    ]
    assert keyed.batches() == ["one", "two", "three"]


def test_read_returns_latest_row_per_key_before_and_after_compaction(spark, keyed):
    for n in (5, 9, 2):
        keyed.upsert(
            f"set {n}", make_df(spark, [(1, None, n), (1, f"k{n}", n)], SCHEMA)
        )
    expected = [(1, None, 2), (1, "k2", 2), (1, "k5", 5), (1, "k9", 9)]
    assert collect_sorted_rows(keyed.read()) == expected
    keyed.compact(max_pieces=2)
    assert collect_sorted_rows(keyed.read()) == expected
    assert len(keyed.superseded()) == 3
    keyed.upsert("later", make_df(spark, [(1, None, 0)], SCHEMA))
    for reader in (keyed, open_table(spark, keyed.path)):
        assert collect_sorted_rows(reader.read()) == [(1, None, 0), *expected[1:]]


def test_append_missing_skips_existing_keys_with_null_safe_matching(spark, table):
    table.append_missing(
        make_df(spark, [(1, None, 4), (1, None, 3)], SCHEMA), ["key"], ["1"]
    )
    for _ in range(2):
        table.append_missing(
            make_df(spark, [(1, None, 2), (1, "a", 2)], SCHEMA), ["key"], ["1"]
        )
    assert collect_sorted_rows(table.read()) == [(1, None, 3), (1, "a", 2)]


@pytest.mark.parametrize("broadcast_keys", [0, versioned.MAX_BROADCAST_KEYS])
def test_append_missing_handles_hash_collisions(
    spark, table, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(versioned, "MAX_BROADCAST_KEYS", broadcast_keys)
    schema = "a string, b string, n int"
    keys = ["a", "b"]
    indexed_table = VersionedTable(spark, table.path, schema, index=keys)
    # Hashing skips nulls, so ("x", None) and (None, "x") collide.
    indexed_table.append_missing(
        make_df(spark, [("x", None, 5), ("y", "y", 5)], schema), keys, None
    )
    incoming_rows = [("x", None, 1), (None, "x", 3), (None, "x", 2), ("z", "z", 1)]
    indexed_table.append_missing(make_df(spark, incoming_rows, schema), keys, None)
    assert collect_sorted_rows(indexed_table.read()) == [
        (None, "x", 2),
        ("x", None, 5),
        ("y", "y", 5),
        ("z", "z", 1),
    ]


def test_append_missing_finds_existing_rows_after_index_change(spark, table):
    data = [(1, f"k{n}", n) for n in range(3)]
    for index, count in (("key", 1), ("n + 1", 2), ("n + 1", 3)):
        reopened = VersionedTable(spark, table.path, SCHEMA, "part", [index])
        reopened.append_missing(make_df(spark, data[:count], SCHEMA), ["key"], ["1"])
        assert collect_sorted_rows(reopened.read()) == data[:count]


def test_failed_batch_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.append("one", make_df(spark, [(1, "a", 1)], SCHEMA))
    with pytest.raises(Exception, match="lost"):
        table.replace("two", make_failing_df(spark), ["1"])
    assert collect_sorted_rows(table.read()) == [(1, "a", 1)]
    table.replace("two", make_df(spark, [], SCHEMA), ["1"])
    assert collect_sorted_rows(table.read()) == []


def test_snapshot_is_isolated_and_new_reads_see_latest_version(spark, table):
    reader = VersionedTable(spark, table.path, SCHEMA, "part")
    table.append("one", make_df(spark, [(1, "a", 1)], SCHEMA))
    snapshot_df = reader.read()
    table.replace("two", make_df(spark, [(1, "a", 2)], SCHEMA), ["1"])
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(reader.read())) == (
        [(1, "a", 1)],
        [(1, "a", 2)],
    )


def test_compaction_preserves_rows_and_reduces_file_count(spark, table):
    for n in range(3):
        table.append(str(n), make_df(spark, [(1, "a", n)], SCHEMA))
    table.compact(max_pieces=2)
    assert collect_sorted_rows(table.read()) == [(1, "a", n) for n in range(3)]
    assert len(table.read().inputFiles()) == 1


def test_compaction_skips_large_files_and_preserves_tombstones(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["part", "key"], index=["key"])
    table.upsert("bulk", make_df(spark, [(1, f"k{n}", n) for n in range(5000)], SCHEMA))
    for change in ((1, "k1", -1), (1, "k2", None)):
        table.upsert(change[1], make_df(spark, [change], SCHEMA))
    table.compact(max_pieces=2)
    assert [Path(path).parent.name for path in table.superseded()] == [
        "version=1",
        "version=2",
    ]
    lookup_keys_df = make_df(spark, [("k1",), ("k2",), ("k3",), (None,)], "key string")
    assert collect_sorted_rows(
        open_table(spark, table.path).matching(lookup_keys_df)
    ) == [(1, "k1", -1), (1, "k3", 3)]


def test_scratch_tables_use_shared_root_and_work_dir_is_cleaned_up(spark):
    root = scratch.shared_root(spark).removeprefix("file://")
    with scratch.work_folder(spark) as work_dir:
        materialized_df = scratch.materialize(spark.range(1), work_dir)
        assert all(root in path for path in materialized_df.inputFiles())
    assert not Path(work_dir.removeprefix("file://")).exists()


def test_split_by_returns_partitions_in_date_order(spark):
    days = [date(2024, 3, 10), date(999, 1, 1), date(2024, 3, 9)]
    df = make_df(spark, enumerate(days * 2), "n int, day date")
    with scratch.split_by(df, "day") as partitions:
        assert [
            (name, collect_sorted_rows(partition_df))
            for name, partition_df in partitions.items()
        ] == [
            (days[n].isoformat(), [(n, days[n]), (n + 3, days[n])]) for n in (1, 2, 0)
        ]


@pytest.mark.parametrize(
    "analysis",
    [
        lambda hits_df: page_rank(hits_df, "https://site.test"),
        lambda hits_df: click_depth(hits_df, "https://site.test"),
        lambda hits_df: recommend_articles(hits_df.select("remote_addr", "url")),
    ],
    ids=["page rank", "click depth", "recommendations"],
)
def test_analysis_cleans_up_intermediate_scratch_tables(spark, analysis):
    lines = [
        log_line(),
        log_line("10.0.0.2", request="/a", referer="https://site.test/"),
    ]
    hits_df = parse_hits(
        make_lines_df(spark, lines), "remote_addr", "request", "url", "http_referer"
    )
    root = Path(scratch.shared_root(spark).removeprefix("file://"))
    existing_paths = set(root.iterdir())
    assert len(collect_sorted_rows(analysis(hits_df))) == 2
    assert len(set(root.iterdir()) - existing_paths) == 1


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///s"}, sparkContext=spark_context
    )
    assert scratch.shared_root(configured_spark) == "hdfs:///s"
