"""Exact spatiotemporal self-join to find pairs of owners that co-occur at several places."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    rank,
    xxhash64,
)

from footfall.functions.clock import period_index
from footfall.operators.joins import balanced_join, lookup_join
from footfall.storage.scratch import materialize, work_folder

CROWD_THRESHOLD = 64
_BUCKET_KEYS = ["place", "cell"]


def _alias_join_side(visits: DataFrame, side: str) -> DataFrame:
    aliased_cols = (
        col(name).alias(f"{name}_{side}") for name in ("owner", "first", "last")
    )
    return visits.select(*_BUCKET_KEYS, *aliased_cols)


def _is_within_time(within: int) -> Column:
    return greatest("first_a", "first_b") - least("last_a", "last_b") <= within


def _find_encounters(visits: DataFrame, within: int) -> DataFrame:
    """Find owner pairs that meet at a place by self-joining visits. Meant for small buckets."""
    joined = (
        _alias_join_side(visits, "a")
        .join(_alias_join_side(visits, "b"), _BUCKET_KEYS)
        .filter("owner_a < owner_b")
    )
    return joined.filter(_is_within_time(within)).select("owner_a", "owner_b", "place")


def _hot_bucket_candidates(
    hot_visits: DataFrame, min_places: int, scratch_dir: str
) -> DataFrame:
    """Generate candidate pairs that may share hot buckets at `min_places` places.

    A hot bucket's owners are split into groups by each bucket they visit at a place that sorts
    later. Splitting repeats until a group shares `min_places` buckets or is cheaper to self-join
    than to split.
    """
    num_later = rank().over(Window.partitionBy("owner").orderBy(desc("place"))) - 1
    buckets = hot_visits.select(
        "owner", "place", xxhash64(*_BUCKET_KEYS).alias("key"), num_later.alias("later")
    )
    groups = buckets = materialize(buckets, scratch_dir)
    small_groups = []
    for _ in range(min_places - 1):
        groups = groups.filter("later > 0")
        sizes = groups.groupBy("key").agg(
            count("*").alias("count"), avg("later").alias("ways")
        )
        sizes = materialize(sizes.filter("count > 1"), scratch_dir)
        groups = materialize(lookup_join(groups, sizes, ["key"], sizes), scratch_dir)
        small_groups.append(groups.filter("count <= ways").select("key", "owner"))
        large_groups = groups.filter("count > ways").selectExpr(
            "owner", "place AS last", "key AS so_far"
        )
        subgroups = balanced_join(large_groups, buckets, ["owner"]).filter(
            "place > last"
        )
        subgroups = subgroups.select(
            "owner", "place", xxhash64("so_far", "key").alias("key"), "later"
        )
        groups = materialize(subgroups, scratch_dir)
    members = reduce(DataFrame.union, small_groups, groups.select("key", "owner"))
    pairs = balanced_join(
        members.toDF("key", "owner_a"), members.toDF("key", "owner_b"), ["key"]
    )
    return pairs.filter("owner_a < owner_b").drop("key")


def _hot_bucket_encounters(
    pairs: DataFrame, hot_visits: DataFrame, within: int, scratch_dir: str
) -> DataFrame:
    """Find where candidate pairs meet in hot buckets, probing from the owner with fewer of them."""
    visit_counts = hot_visits.groupBy("owner").count()
    for side in "ab":
        side_counts = visit_counts.toDF(f"owner_{side}", f"load_{side}")
        pairs = lookup_join(
            materialize(pairs, scratch_dir), side_counts, [f"owner_{side}"]
        )
    ordered_pairs = pairs.selectExpr(
        "if(load_a <= load_b, owner_a, owner_b) AS owner_a",
        "if(load_a <= load_b, owner_b, owner_a) AS owner_b",
    )
    probes = balanced_join(
        materialize(ordered_pairs, scratch_dir),
        _alias_join_side(hot_visits, "a"),
        ["owner_a"],
    )
    matches = probes.join(
        _alias_join_side(hot_visits, "b"), ["owner_b", *_BUCKET_KEYS]
    ).filter(_is_within_time(within))
    return matches.select(
        least("owner_a", "owner_b"), greatest("owner_a", "owner_b"), "place"
    )


def frequent_encounters(
    events: DataFrame,
    within: int,
    min_places: int,
    hot_threshold: int = CROWD_THRESHOLD,
) -> DataFrame:
    """Return pairs `owner_a` < `owner_b` that met at `min_places` or more distinct `places`.

    `events` has `owner`, `place` and `second` columns. Two owners meet when their events at a place
    are at most `within` seconds apart. Each event is assigned to its own time cell and the next, so
    owners that meet share a (place, cell) *bucket*. Only buckets with at most `hot_threshold`
    owners are self-joined. Hot buckets are pruned using their owners' other buckets, and then
    checked only for candidate pairs.
    """
    cells = events.groupBy(
        "owner", "place", period_index("second", within).alias("cell")
    ).agg(F.min("second").alias("first"), F.max("second").alias("last"))
    with work_folder(events.sparkSession) as scratch_dir:
        both_cells = explode(array("cell", col("cell") + 1))
        visits = materialize(cells, scratch_dir).withColumn("cell", both_cells)
        hot_buckets = materialize(
            visits.groupBy(_BUCKET_KEYS).count().filter(col("count") > hot_threshold),
            scratch_dir,
        )
        if hot_buckets.isEmpty():
            encounters = _find_encounters(visits, within)
        else:
            visits = materialize(
                lookup_join(visits, hot_buckets, _BUCKET_KEYS, hot_buckets, how="left"),
                scratch_dir,
            )
            hot_visits = visits.filter("count IS NOT NULL")
            cold_encounters = materialize(
                _find_encounters(visits.filter("count IS NULL"), within).distinct(),
                scratch_dir,
            )
            pairs = cold_encounters.drop("place").union(
                _hot_bucket_candidates(hot_visits, min_places, scratch_dir)
            )
            encounters = cold_encounters.union(
                _hot_bucket_encounters(
                    pairs.distinct(), hot_visits, within, scratch_dir
                )
            )
        num_places = count_distinct("place").alias("places")
        place_counts = encounters.groupBy("owner_a", "owner_b").agg(num_places)
        return materialize(place_counts.filter(col("places") >= min_places))
