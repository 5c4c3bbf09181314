"""PageRank and shortest hop counts on a directed graph."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from footfall.functions.columns import total
from footfall.operators.joins import lookup_join
from footfall.session import temporary_settings
from footfall.storage.scratch import cached, materialize, work_folder

LINKS_PER_SHARD = 100_000
STEPS_PER_JOB = 8

# Each BFS level shuffles few rows, so replanning it would cost more than executing it.
_STATIC_PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class LinkGraph:
    """A graph of distinct `source` to `target` edges, without self-loops, prepared for iteration.

    Nodes are assigned integer ids. A hub's outgoing edges are sharded to spread their traversal
    across tasks. Internally, each node gets a zero-weight self-loop that carries its state to the
    next iteration, so an iteration takes one join and one aggregation.

    The graph is materialized under `scratch_dir` if given. Results do not depend on that
    directory, so it can be deleted as soon as they have been returned.
    """

    def __init__(
        self,
        edges: DataFrame,
        scratch_dir: str | None = None,
        links_per_shard: int = LINKS_PER_SHARD,
    ) -> None:
        self._links_per_shard = links_per_shard
        self.edges = materialize(
            edges.select("source", "target").filter("source != target").distinct(),
            scratch_dir,
        )
        endpoints = self.edges.select(
            posexplode(array("source", "target")).alias("end", "node")
        )
        self.nodes = materialize(
            endpoints.groupBy("node")
            .agg(
                count_if(col("end") == 1).alias("in_links"),
                count_if(col("end") == 0).alias("out_links"),
            )
            .withColumn("id", monotonically_increasing_id()),
            scratch_dir,
        )
        self.size, max_out_degree = self.nodes.agg(
            count("*"), F.max("out_links")
        ).first()
        self._has_hubs = (max_out_degree or 0) > links_per_shard

        sources = self.nodes.selectExpr("node AS source", "id", "out_links")
        targets = self.nodes.selectExpr(
            "node AS target", "id AS to_id", "out_links AS to_links"
        )
        indexed_edges = self._with_ends(sources, targets)
        weighted_edges = indexed_edges.select(
            "id", "out_links", "to_id", "to_links", 1 / col("out_links")
        )
        self_loops = self.nodes.selectExpr(
            "id", "out_links", "id AS to_id", "out_links AS to_links", "0D AS weight"
        )
        self._links = materialize(
            self_loops.union(weighted_edges)
            .withColumn("shard", pmod(xxhash64("to_id"), self._shards()))
            .drop("out_links"),
            scratch_dir,
        )

    def page_rank(self, damping: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
        """Return every `node` with its `in_links`, `out_links` and PageRank `score`.

        Solves `rank = 1 + damping * inflow` and normalizes the result to sum to 1. This is
        equivalent to redistributing the rank of dangling nodes evenly, but needs no global sum per
        iteration. Stops when the relative L1 change over a batch of iterations is within
        `tolerance`.
        """
        ranks = self.nodes.select("id", "out_links", lit(1.0).alias("rank"))
        scale, total_rank, residual = 1.0, 1.0, math.inf
        with work_folder(self.nodes.sparkSession) as scratch_dir:
            while self.size and residual > tolerance:
                ranks = materialize(
                    self._spread_rank(ranks, scale, damping), scratch_dir
                )
                total_rank, non_dangling_rank, delta = ranks.agg(
                    F.sum("rank"),
                    total(when(col("out_links") > 0, col("rank"))),
                    F.sum(F.abs(col("rank") - col("start"))),
                ).first()
                # Rescaling to the solution's mass balance removes the slowest-decaying error term.
                is_converging = delta / total_rank < residual
                scale = (
                    self.size / (total_rank - damping * non_dangling_rank)
                    if is_converging
                    else 1.0
                )
                residual = min(residual, delta / total_rank)
            scores = ranks.select("id", (col("rank") / total_rank).alias("score"))
            return materialize(self.nodes.join(scores, "id").drop("id"))

    def hops_from(self, root: str) -> DataFrame:
        """Return each node's `depth` from `root` and smallest parent `via`, null if unreachable."""
        with work_folder(self.nodes.sparkSession) as scratch_dir:
            depths = self._depths(root, scratch_dir)
            source_depths = depths.selectExpr("node AS source", "depth AS above")
            target_depths = depths.selectExpr("node AS target", "depth AS below")
            parents = (
                self._with_ends(source_depths, target_depths)
                .filter("above + 1 = below")
                .groupBy(col("target").alias("node"))
                .agg(F.min("source").alias("via"))
            )
            return materialize(depths.join(parents, "node", "left"))

    def _with_ends(self, sources: DataFrame, targets: DataFrame) -> DataFrame:
        """Join each edge to the attributes of its `source` and `target`, given one row per node."""
        out_degrees = self.nodes.selectExpr("node AS source", "out_links AS count")
        in_degrees = self.nodes.selectExpr("node AS target", "in_links AS count")
        with_source = lookup_join(self.edges, sources, ["source"], out_degrees)
        return lookup_join(with_source, targets, ["target"], in_degrees)

    def _shards(self) -> Column:
        return greatest(ceil(col("out_links") / self._links_per_shard), lit(1))

    def _follow(self, state: DataFrame, links: DataFrame) -> DataFrame:
        if not self._has_hubs:
            return state.join(links, "id")
        shard_ids = explode(sequence(lit(0), self._shards() - 1))
        return state.withColumn("shard", shard_ids).join(links, ["id", "shard"])

    @staticmethod
    def _gather(messages: DataFrame, *aggregates: Column) -> DataFrame:
        target_keys = col("to_id").alias("id"), col("to_links").alias("out_links")
        return messages.groupBy(*target_keys).agg(*aggregates)

    def _spread_rank(self, ranks: DataFrame, scale: float, damping: float) -> DataFrame:
        rank = (1 + damping * F.sum(col("rank") * col("weight"))).alias("rank")
        initial_rank = F.max(when(col("weight") == 0, col("start"))).alias("start")
        ranks = ranks.withColumns(
            {"rank": col("rank") * scale, "start": col("rank") * scale}
        )
        for _ in range(STEPS_PER_JOB):
            ranks = self._gather(self._follow(ranks, self._links), rank, initial_rank)
        return ranks

    def _descend(self, frontier: DataFrame, links: DataFrame) -> DataFrame:
        """Return nodes within `STEPS_PER_JOB` levels of the frontier. The last level is `fresh`."""
        is_outgoing = col("weight") > 0
        depth = F.min(col("depth") + is_outgoing.cast("int")).alias("depth")
        reached = frontier
        for _ in range(STEPS_PER_JOB):
            messages = self._follow(reached.hint("shuffle_hash"), links)
            active_messages = messages.filter(~is_outgoing | col("fresh"))
            reached = self._gather(
                active_messages, depth, bool_and(is_outgoing).alias("fresh")
            )
        return reached

    def _depths(self, root: str, scratch_dir: str) -> DataFrame:
        """Run a breadth-first search that shuffles only the frontier against pre-partitioned links.

        Links into visited nodes are pruned whenever the number of unvisited nodes halves, so they
        are rewritten a logarithmic number of times regardless of search depth.
        """
        spark = self.nodes.sparkSession
        root_node = self.nodes.filter(col("node") == root)
        frontier = root_node.selectExpr(
            "id", "out_links", "0 AS depth", "true AS fresh"
        )
        keys = ["id", "shard"] if self._has_hubs else ["id"]
        links = self._links
        depth_batches = []
        num_unvisited = self.size
        frontier_size = 1
        with temporary_settings(spark, _STATIC_PLAN_SETTINGS):
            while frontier_size:
                prune_threshold, visited = num_unvisited // 2, frontier.select(
                    "id"
                ).limit(0)
                with cached(links.repartition(*keys)) as partitioned_links:
                    while frontier_size and num_unvisited >= prune_threshold:
                        reached = self._descend(frontier, partitioned_links).join(
                            visited, "id", "left_anti"
                        )
                        reached = materialize(reached, scratch_dir)
                        frontier_size, num_reached = reached.agg(
                            count_if("fresh"), count("*")
                        ).first()
                        num_unvisited -= num_reached - frontier_size
                        frontier = reached.filter("fresh")
                        depth_batches.append(
                            reached.filter("NOT fresh").select("id", "depth")
                        )
                        visited = visited.union(depth_batches[-1].select("id"))
                if frontier_size:
                    visited = visited.selectExpr("id AS to_id", "true AS closed")
                    flagged_links = lookup_join(links, visited, ["to_id"], how="left")
                    links = materialize(
                        flagged_links.filter("closed IS NULL").drop("closed"),
                        scratch_dir,
                    )
            depths = self.nodes.join(
                reduce(DataFrame.union, depth_batches), "id", "left"
            )
            return materialize(depths.select("node", "depth"), scratch_dir)
