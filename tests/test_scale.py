"""Test that ordered and distinct operations stay exact and balanced on hot keys and duplicates."""

import random

import pytest

from footfall.analytics.subscribers import device_groups
from footfall.models.recommendations import recommend_articles
from footfall.operators import encounters, nearest, similarity
from footfall.operators.joins import balanced_join
from footfall.operators.link_graph import LinkGraph
from footfall.operators.ranking import with_share
from footfall.session import temporary_settings
from footfall.sources.tables import SCHEMAS
from tests.support import (
    make_df,
    log_line,
    make_network_line,
    make_position_line,
    collect_sorted_rows,
)

HOT_KEY_ROWS = 10_000
TIME = "2024-03-08 12:00:00"

# Per table: a line to duplicate, and a hot key to use as the first field of otherwise distinct lines.
SKEWED_INPUTS = {
    "access_log": (
        log_line(request="/register/confirm", referer="http://x.example"),
        "10.0.0.2",
    ),
    "position_feed": (make_position_line("copied", "00000000", TIME), "busy"),
    "network_feed": (make_network_line("copied", "00000000", TIME), "busy"),
    "dwell_lines": ("copied|00000000|09-17|5", "busy"),
}

# Disable broadcast joins and partition coalescing, which would hide skew in small test tables.
LARGE_CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


def get_max_task_shuffle_records(events):
    shuffle_metrics = [
        event["Task Metrics"]["Shuffle Read Metrics"]
        for event in events("SparkListenerTaskEnd")
    ]
    return max(metrics["Total Records Read"] for metrics in shuffle_metrics)


@pytest.fixture(scope="module")
def skewed_dir(small_db, tmp_path_factory):
    """Write sample tables with `HOT_KEY_ROWS` duplicates of one line and as many hot-key rows."""
    data_dir = tmp_path_factory.mktemp("skewed")
    for name in SCHEMAS:
        (data_dir / f"{name}.parquet").mkdir()
        numbered_sql = f"SELECT *, row_number() OVER () AS n FROM {name}"
        if name in SKEWED_INPUTS:
            duplicate_line, hot_key = SKEWED_INPUTS[name]
            line_id_sql = ", n * 16 + kind AS line_id" if name == "access_log" else ""
            numbered_sql = rf"""
                SELECT * EXCLUDE (kind) REPLACE (
                    [line, '{duplicate_line}', regexp_replace(line, '^[^ \t|]*', '{hot_key}')][kind] AS line,
                    if(kind = 2, DATE '{TIME}', file_date) AS file_date {line_id_sql}
                )
                FROM ({numbered_sql}), range(1, 4) kinds(kind) WHERE n <= {HOT_KEY_ROWS}
            """
        for part in range(8):
            part_sql = (
                f"SELECT * EXCLUDE (n) FROM ({numbered_sql}) WHERE n % 8 = {part}"
            )
            small_db.sql(
                f"COPY ({part_sql}) TO '{data_dir}/{name}.parquet/{part}.parquet'"
            )
    return str(data_dir)


def make_star_graph(spark):
    """Build a star graph with links in both directions between the home page and all others."""
    edges_df = spark.range(HOT_KEY_ROWS).selectExpr(
        "'/' AS source", "string(id) AS target"
    )
    return LinkGraph(
        edges_df.union(edges_df.select("target", "source")), links_per_shard=200
    )


HOT_KEY_JOBS = {
    "click depth": lambda spark: make_star_graph(spark)
    .hops_from("7")
    .filter("depth = 2"),
    "page rank": lambda spark: make_star_graph(spark)
    .page_rank(tolerance=10)
    .filter("node > '0'"),
    "shares": lambda spark: with_share(
        spark.range(1, HOT_KEY_ROWS).selectExpr("id", "string(NULL) AS key"),
        "share",
        "id",
        "key",
    ),
    "device groups": lambda spark: device_groups(
        spark.range(1, HOT_KEY_ROWS).selectExpr(
            "string(id) AS imsi", "'shared' AS imei"
        )
    ),
    "recommendations": lambda spark: recommend_articles(
        spark.range(1, HOT_KEY_ROWS).selectExpr(
            "string(id) AS remote_addr", "'/' || id % 2 AS url"
        ),
        k=1,
    ),
}


@pytest.mark.parametrize("name", HOT_KEY_JOBS)
def test_hot_key_is_distributed_across_tasks(spark, events, name):
    with temporary_settings(spark, LARGE_CLUSTER_CONF):
        assert HOT_KEY_JOBS[name](spark).count() == HOT_KEY_ROWS - 1
    assert get_max_task_shuffle_records(events) < HOT_KEY_ROWS / 2


@pytest.fixture
def joined_rows(monkeypatch):
    """Record the output row count of each many-to-many join in a test, before filtering."""
    row_counts = []

    def join_and_record_count(*args):
        row_counts.append((joined_df := balanced_join(*args)).count())
        return joined_df

    for module in (encounters, nearest, similarity):
        monkeypatch.setattr(module, "balanced_join", join_and_record_count)
    return row_counts


def test_similar_sets_avoid_join_explosion_on_frequent_items(spark, joined_rows):
    items_expr = "explode(array('hub a', 'hub b', string(greatest(id, 1)))) AS item"
    pairs_df = similarity.similar_sets(
        spark.range(2000).selectExpr("id AS owner", items_expr), 0.6, 3
    )
    assert collect_sorted_rows(pairs_df) == [(0, 1, 3, 1.0)]
    assert sum(joined_rows) < 5 * 2000


def test_encounters_avoid_join_explosion_on_dense_locations(spark, joined_rows):
    rng = random.Random(0)
    schedules = [tuple(rng.randrange(20) for _ in range(3)) for _ in range(4000)]
    visits = [
        (n, place, slots[place] * 1000)
        for n, slots in enumerate(schedules)
        for place in range(3)
    ]
    visits = make_df(spark, visits, "owner int, place int, second bigint")
    pairs_df = encounters.frequent_encounters(visits, within=300, min_places=3)
    assert (
        pairs_df.count() == sum(schedules.count(slots) - 1 for slots in schedules) / 2
    )
    assert sum(joined_rows) < 100 * 4000


def test_nearest_neighbours_avoid_join_explosion_on_colocated_or_dense_points(
    spark, joined_rows
):
    grid_expr = (
        "named_struct('latitude', id % 50 / 1e3, 'longitude', (id div 50) / 1e3)"
    )
    place_expr = f"if(id < 2500, {grid_expr}, named_struct('latitude', 0D, 'longitude', 0D)) AS place"
    result_df = nearest.nearest_neighbours(
        spark.range(5000).selectExpr("id AS point", place_expr), 5
    )
    assert result_df.count() == 5 * 5000
    assert sum(joined_rows) < 300 * 5000
