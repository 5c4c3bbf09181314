"""Exact k-nearest-neighbour search on the globe, without a cross join.

Points are indexed in a hierarchical 3D grid with cell sizes from 4 m up to the whole globe. Each
place is assigned the finest level at which its own cell holds enough points. Its neighbours are
then no further away than that cell's diagonal, and so lie in the 27 cells around it at the next
coarser level. Dense areas are searched at fine levels and sparse areas at coarse ones.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    zip_with,
)

from footfall.functions.columns import nested_literal
from footfall.functions.sphere import distance_km, to_cartesian
from footfall.operators.joins import balanced_join, lookup_join
from footfall.operators.ranking import top_k
from footfall.storage.scratch import materialize, work_folder

_MIN_CELL_KM = 0.004
_MAX_GRID_LEVEL = 22
_GRID_KEYS = ["level", "cube"]


def _with_grid_cell(df: DataFrame, level: Column) -> DataFrame:
    cell_size_km = _MIN_CELL_KM * F.pow(2.0, "level")
    cell = array(*(floor(coord / cell_size_km) for coord in to_cartesian("place")))
    return df.withColumn("level", level).withColumn("cube", cell)


def _nearest_points_by_place(
    points: DataFrame, size: int, scratch_dir: str
) -> DataFrame:
    """Return a sorted `closest` array of the `size` nearest points per `place`, including its own."""
    indexed = _with_grid_cell(
        points, explode(sequence(lit(0), lit(_MAX_GRID_LEVEL + 1)))
    )
    counts = indexed.groupBy(_GRID_KEYS).count()
    is_eligible = (col("count") >= size) | (col("level") == _MAX_GRID_LEVEL)
    eligible_cells = materialize(counts.filter(is_eligible), scratch_dir)
    levels = lookup_join(indexed, eligible_cells, _GRID_KEYS, eligible_cells).groupBy(
        "place"
    )
    centres = _with_grid_cell(levels.agg(F.min("level").alias("own")), col("own") + 1)

    offsets = nested_literal(
        list(product([-1, 0, 1], repeat=3)), "array<array<bigint>>"
    )
    adjacent_cell = zip_with("cube", "step", lambda centre, offset: centre + offset)
    search_cells = centres.withColumn("step", explode(offsets)).withColumn(
        "cube", adjacent_cell
    )
    neighbours = indexed.withColumnsRenamed({"place": "there", "point": "neighbour"})
    candidates = balanced_join(
        neighbours, search_cells.select("place", *_GRID_KEYS), _GRID_KEYS
    )
    metres = F.round(1000 * distance_km("place", "there")).cast("long")
    nearest = top_k(
        candidates.withColumn("metres", metres),
        size,
        ["place"],
        ["metres", "neighbour"],
    )
    closest = sort_array(collect_list(struct("metres", "neighbour")))
    return nearest.groupBy("place").agg(closest.alias("closest"))


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Find the `k` nearest neighbours of each distinct `point`, located at its `place`.

    Returns `point`, `position`, `neighbour` and `metres`. Distances are rounded to metres, and ties
    go to the smaller neighbour. When points share a place, only the `k + 1` smallest can be
    neighbours, and the place is searched once. `points` is read more than once.
    """
    with work_folder(points.sparkSession) as scratch_dir:
        candidates = top_k(points, k + 1, ["place"], ["point"]).select("point", "place")
        closest = materialize(
            _nearest_points_by_place(
                materialize(candidates, scratch_dir), k + 1, scratch_dir
            )
        )
    neighbours = F.slice(
        F.filter("closest", lambda x: x["neighbour"] != col("point")), 1, k
    )
    exploded = lookup_join(points, closest, ["place"]).select(
        "point", posexplode(neighbours)
    )
    return exploded.selectExpr(
        "point", "pos + 1 AS position", "col.neighbour", "col.metres"
    )
