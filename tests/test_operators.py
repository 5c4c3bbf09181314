"""Test generic operators against brute force, with thresholds low enough to hit every code path."""

from collections import Counter, defaultdict
from itertools import combinations, groupby
from math import ceil
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from footfall.operators.communities import connected_components, modularity_communities
from footfall.operators.encounters import frequent_encounters
from footfall.operators.joins import balanced_join, lookup_join
from footfall.operators.link_graph import LinkGraph
from footfall.operators.ranking import exact_percentiles, with_share
from footfall.operators.scans import with_running_aggregate, running_distinct
from footfall.operators.sequences import validity_periods
from footfall.operators.similarity import similar_sets
from footfall.session import temporary_settings
from tests.support import to_multiset, make_df, collect_sorted_rows

MAX_IPV4 = 2**32 - 1
RANGES_SCHEMA = "begin_num bigint, end_num bigint, name int"


@pytest.fixture
def random():
    return Random(11)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


def test_running_sum_carries_across_two_chunk_levels(spark, random, many_partitions):
    data = [
        (
            random.choice(["a", "b", None]),
            n // 50,
            n // 7,
            n,
            random.choice([1, 5, None]),
        )
        for n in range(300)
    ]
    df = make_df(spark, data, "key string, coarse int, fine int, n int, value int")
    result_df = with_running_aggregate(
        df, "before", F.sum, "value", ["key"], [["coarse"], ["fine"], ["n"]]
    )
    expected = [
        (
            *row,
            sum(other[4] or 0 for other in data[: row[3]] if other[0] == row[0])
            or None,
        )
        for row in data
    ]
    assert to_multiset(result_df.collect()) == to_multiset(expected)


def test_running_distinct_orders_keys_by_code_point(spark, random, many_partitions):
    keys = [a + b for a in "aZé📱Ａ" for b in "0123456789"]
    data = [
        (random.choice(keys), random.choice([None, *range(200)])) for _ in range(400)
    ]
    expected = {
        key: len({value for other_key, value in data if other_key <= key} - {None})
        for key, _ in data
    }
    result_df = running_distinct(
        make_df(spark, data, "key string, value int"), "key", "value"
    )
    assert dict(result_df.collect()) == expected


def test_exact_percentiles_across_value_buckets(spark, random):
    data = [
        (random.choice("ab"), random.randint(-9, 9) * 20_000) for _ in range(333)
    ] + [("c", 1)]
    percentiles = {"low": 1, "median": 50, "tail": 99}
    expected = []
    for key in "abc":
        values = sorted(value for other_key, value in data if other_key == key)
        quantiles = [
            values[ceil(len(values) * percent / 100) - 1]
            for percent in percentiles.values()
        ]
        expected.append((key, len(values), *quantiles))
    df = make_df(spark, [*data, ("a", None)], "key string, value bigint")
    assert (
        collect_sorted_rows(exact_percentiles(df, "key", "value", percentiles))
        == expected
    )


def test_with_share_preserves_null_group_key(spark):
    df = make_df(spark, [(None, 1), (None, 3), ("a", 0)], "key string, n bigint")
    assert collect_sorted_rows(with_share(df, "share", "n", "key")) == [
        (None, 1, 0.25),
        (None, 3, 0.75),
        ("a", 0, None),
    ]


@pytest.mark.parametrize("chunk_length", [1, 7, 1000])
def test_validity_periods_are_independent_of_chunk_length(spark, random, chunk_length):
    data = [
        ("k", n, random.choice(["a"] * 8 + ["b", None])) for n in range(-60, 200, 2)
    ]
    start_rows = [next(run) for _, run in groupby(data, key=lambda row: row[2])]
    end_times = [row[1] for row in start_rows[1:]] + [None]
    expected = [
        ("k", version, label, valid_from, valid_to)
        for version, ((_, valid_from, label), valid_to) in enumerate(
            zip(start_rows, end_times), 1
        )
    ]
    df = make_df(spark, data, "key string, at bigint, label string")
    assert (
        collect_sorted_rows(validity_periods(df, ["key"], "at", "label", chunk_length))
        == expected
    )


def test_balanced_join_matches_inner_join_and_distributes_hot_key(spark):
    left = [(0 if n % 3 else n, n) for n in range(300)]
    right = [(n % 7, -n) for n in range(70)]
    joined_df = balanced_join(
        make_df(spark, left, "key int, a int"),
        make_df(spark, right, "key int, b int"),
        ["key"],
        10,
    )
    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (left_key, a, b)
        for left_key, a in left
        for right_key, b in right
        if left_key == right_key
    )
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 2


def test_lookup_join_matches_inner_join_and_distributes_duplicate_rows(
    spark, many_partitions
):
    keys_df = spark.range(0, 600, numPartitions=12).selectExpr(
        "if(id % 3 > 0, 0, id) AS key"
    )
    names = {key: f"name {key}" for key in range(0, 600, 2)}
    lookup_df = make_df(spark, names.items(), "key bigint, name string")
    joined_df = lookup_join(
        keys_df, lookup_df, ["key"], keys_df.groupBy("key").count(), 10
    )
    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    expected = [(key, names[key]) for (key,) in keys_df.collect() if key in names]
    assert to_multiset(row[:2] for row in actual) == to_multiset(expected)
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 2


@pytest.fixture(scope="module")
def links():
    """Return edges with a hub, a long chain, dangling nodes, a cycle and nodes with no in-links."""
    rng = Random(3)
    edges = [("/", f"p{n}") for n in range(25)]
    edges += [(f"p{rng.randrange(20)}", f"p{rng.randrange(40)}") for _ in range(60)]
    edges += [("p1", "c0"), *((f"c{n}", f"c{n + 1}") for n in range(14)), ("c14", "/")]
    return [
        *edges,
        ("x", "y"),
        ("y", "x"),
        ("island", "p2"),
        ("/", "p1"),
        ("self", "self"),
    ]


@pytest.fixture(scope="module")
def graph(spark, links):
    return LinkGraph(
        make_df(spark, links, "source string, target string"), links_per_shard=4
    )


def test_page_rank_matches_linear_system_solution(graph, links):
    edges = {(source, target) for source, target in links if source != target}
    nodes = sorted({node for edge in edges for node in edge})
    adjacency = np.array(
        [[(source, target) in edges for source in nodes] for target in nodes], float
    )
    transitions = np.where(adjacency.any(axis=0), adjacency, 1.0)
    coefficients = np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    actual = collect_sorted_rows(graph.page_rank())
    assert [row[:3] for row in actual] == list(
        zip(nodes, adjacency.sum(axis=1), adjacency.sum(axis=0))
    )
    assert [row[3] for row in actual] == pytest.approx(scores, rel=1e-6)


def test_hops_match_breadth_first_search(graph, links):
    edges = sorted((source, target) for source, target in links if source != target)
    expected, depth = {"/": (0, None)}, 0
    while frontier := {node for node, (level, _) in expected.items() if level == depth}:
        depth += 1
        for source, target in edges:
            if source in frontier:
                expected.setdefault(target, (depth, source))
    nodes = sorted({node for edge in edges for node in edge})
    assert collect_sorted_rows(graph.hops_from("/")) == [
        (n, *expected.get(n, (None, None))) for n in nodes
    ]
    assert collect_sorted_rows(graph.hops_from("missing")) == [
        (node, None, None) for node in nodes
    ]


def test_connected_components_on_long_chain_and_star(spark, random):
    chain = random.sample(range(100, 300), 200)
    star = [(50, leaf) for leaf in range(10, 40)]
    edges = [*zip(chain, chain[1:]), *star, (5, 5), (2, 1), (1, 2)]
    expected = {node: 100 for node in range(101, 300)} | dict.fromkeys(
        [*range(11, 40), 50], 10
    )
    result_df = connected_components(make_df(spark, edges, "a int, b int"))
    assert collect_sorted_rows(result_df) == sorted({**expected, 2: 1}.items())


def test_community_detection_recovers_ring_of_cliques(spark):
    cliques = [range(start, start + 5) for start in range(0, 30, 5)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(clique[-1], (clique[-1] + 1) % 30, 1) for clique in cliques]
    result_df = modularity_communities(
        make_df(spark, edges, "a int, b int, weight bigint")
    )
    assert collect_sorted_rows(result_df) == [
        (node, clique[0]) for clique in cliques for node in clique
    ]


@pytest.mark.parametrize("threshold, small_set", [(0.6, 32), (0.6, 5), (0.75, 0)])
def test_similar_sets_match_brute_force_jaccard(spark, random, threshold, small_set):
    sets = {
        n: {0, *random.sample(range(12), random.randint(1, 10))} for n in range(120)
    }
    members = [(owner, item) for owner, items in sets.items() for item in items]
    expected = [
        (a, b, len(sets[a] & sets[b]), similarity)
        for a, b in combinations([owner for owner in sets if len(sets[owner]) >= 3], 2)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    df = make_df(spark, [*members, *members[:9], (1, None)], "owner int, item int")
    assert to_multiset(
        similar_sets(df, threshold, 3, small_set).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize("crowd", [0, 6, 1000])
def test_encounters_match_brute_force_for_any_density_threshold(spark, random, crowd):
    events = [
        (
            random.randrange(25),
            random.choice("aaaabbbccdef"),
            random.randrange(-100, 100),
        )
        for _ in range(500)
    ]
    places_by_pair = defaultdict(set)
    for (a, place_a, time_a), (b, place_b, time_b) in combinations(sorted(events), 2):
        if a != b and place_a == place_b and abs(time_a - time_b) <= 10:
            places_by_pair[a, b].add(place_a)
    expected = sorted(
        (*pair, len(places))
        for pair, places in places_by_pair.items()
        if len(places) >= 3
    )
    df = make_df(spark, events, "owner int, place string, second bigint")
    assert collect_sorted_rows(frequent_encounters(df, 10, 3, crowd)) == expected
