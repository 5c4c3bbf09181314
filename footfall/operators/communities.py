"""Connected components and community detection on undirected graphs with edges (`a`, `b`)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    least,
    struct,
    xxhash64,
)

from footfall.functions.columns import total
from footfall.operators.joins import lookup_join
from footfall.operators.ranking import top_k
from footfall.storage.scratch import materialize, work_folder


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit every edge once in each direction, preserving its other columns."""
    directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return edges.select(inline(directions), *edges.drop("a", "b").columns)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has no other neighbour."""
    nodes = (
        symmetrize_edges(edges)
        .groupBy("a")
        .agg((bool_or(col("b") < col("a")) & (count("*") > 1)).alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()


def _with_min_neighbour(df: DataFrame, edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Add `smallest`, the minimum of node `a` and its neighbours in `edges`."""
    min_node = least(F.min("b"), col("a")).alias("smallest")
    nodes = materialize(
        edges.groupBy("a").agg(min_node, count("*").alias("count")), scratch_dir
    )
    return lookup_join(df, nodes, ["a"], nodes)


def _contract_stars(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Attach each node's larger, then smaller, neighbours to its minimum (large/small-star)."""
    large_star = _with_min_neighbour(
        edges.selectExpr("b AS a", "a AS b"), symmetrize_edges(edges), scratch_dir
    )
    edges = materialize(large_star.selectExpr("b AS a", "smallest AS b"), scratch_dir)
    small_star = _with_min_neighbour(edges, edges, scratch_dir)
    return small_star.selectExpr(
        "if(b = smallest, a, b) AS a", "smallest AS b"
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Roots have no row.

    Uses star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond"),
    which shortens chains by a constant factor per pass and never adds edges.
    """
    canonical_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    with work_folder(edges.sparkSession) as scratch_dir:
        current_edges = materialize(canonical_edges.distinct(), scratch_dir)
        while not _is_star_forest(current_edges):
            current_edges = materialize(
                _contract_stars(current_edges, scratch_dir), scratch_dir
            )
        return materialize(current_edges.toDF("node", "root"))


def _best_merge_candidates(graph: DataFrame, total_weight: float) -> DataFrame:
    """For each community, find the neighbour with the highest modularity gain from merging."""
    sizes = graph.groupBy("a").agg((F.sum("weight") / total_weight).alias("size"))
    gain = 2 * (col("weight") / total_weight - col("size") * col("partner_size"))
    candidates = (
        graph.filter("a != b")
        .join(sizes, "a")
        .join(sizes.toDF("b", "partner_size"), "b")
        .select("a", "b", "size", "partner_size", gain.alias("gain"))
        .filter("gain > 0")
    )
    # Both endpoints must rank an edge the same way; hashing stops tied gains from forming chains.
    tiebreaker = xxhash64(least("a", "b"), greatest("a", "b"))
    return top_k(candidates, 1, ["a"], [desc("gain"), tiebreaker, "b"]).drop("position")


def _select_merges(candidates: DataFrame) -> DataFrame:
    """Select mutual best matches, plus much smaller communities whose best match is one of them."""
    best_matches = candidates.select("a", "b")
    mutual_pairs = best_matches.join(best_matches.toDF("b", "a"), ["a", "b"]).toDF(
        "b", "mate"
    )
    merges = candidates.join(mutual_pairs, "b").filter(
        "a = mate OR 2 * size < partner_size"
    )
    return merges.select(col("a").alias("old"), least("b", "mate").alias("new"))


def _relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")


def modularity_communities(edges: DataFrame, min_gain: float = 1e-4) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its community, using edge `weight`.

    Neighbouring communities are merged greedily, many per iteration, until the remaining
    modularity gain is at most `min_gain`. Only neighbours merge, so each community is connected.
    The algorithm is deterministic, so a rerun gives the same communities.
    """
    weight = F.sum("weight").alias("weight")
    with work_folder(edges.sparkSession) as scratch_dir:
        graph = materialize(
            symmetrize_edges(edges).groupBy("a", "b").agg(weight), scratch_dir
        )
        members = graph.selectExpr("a AS node", "a AS community").distinct()
        total_weight = float(graph.agg(total("weight")).first()[0])
        while total_weight:
            candidates = materialize(
                _best_merge_candidates(graph, total_weight), scratch_dir
            )
            if candidates.agg(total("gain")).first()[0] <= min_gain:
                break
            merges = materialize(_select_merges(candidates), scratch_dir)
            members = _relabel(members, "community", merges)
            merged = _relabel(_relabel(graph, "a", merges), "b", merges)
            graph = materialize(merged.groupBy("a", "b").agg(weight), scratch_dir)
        members = materialize(members)
    roots = members.groupBy("community").agg(F.min("node").alias("root"))
    return members.join(roots, "community").select("node", "root")
