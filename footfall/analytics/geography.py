"""Geospatial movement metrics based on the coordinates in the station register."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    first,
    lag,
    max_by,
    sqrt,
    struct,
    try_divide,
)

from footfall.analytics import measures
from footfall.analytics.dwell import deduplicate_observations
from footfall.analytics.movement import handovers
from footfall.functions import clock
from footfall.functions.columns import total
from footfall.functions.sphere import distance_km
from footfall.operators.joins import dimension_join
from footfall.operators.nearest import nearest_neighbours
from footfall.storage.scratch import materialize


def latest_station_locations(station_register: DataFrame) -> DataFrame:
    """Return the latest valid coordinates (`place`) for each station (`loc`)."""
    valid_entries = station_register.filter(
        "loc != '' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )
    latest_coords = max_by(struct("latitude", "longitude"), "entry_id").alias("place")
    return materialize(valid_entries.groupBy("loc").agg(latest_coords))


def impossible_handovers(
    records: DataFrame,
    locations: DataFrame,
    overlap_km: float = 5.0,
    max_kmh: float = 300.0,
) -> DataFrame:
    """Find handovers whose distance exceeds the cell overlap plus travel at `max_kmh`.

    `speed_kmh` is null when both observations fall in the same second.
    """
    handover_events = handovers(records)
    for side in ("from", "to"):
        handover_events = dimension_join(
            handover_events,
            locations.toDF(f"{side}_loc", f"{side}_place"),
            [f"{side}_loc"],
        )
    distance = distance_km("from_place", "to_place")
    hours = col("gap") / clock.HOUR
    return handover_events.filter(distance > overlap_km + max_kmh * hours).select(
        "imsi",
        "from_loc",
        clock.from_epoch_seconds(col("second") - col("gap")).alias("from_ts"),
        "to_loc",
        clock.from_epoch_seconds("second").alias("to_ts"),
        distance.alias("distance_km"),
        try_divide(distance, hours).alias("speed_kmh"),
    )


def station_neighbours(
    records: DataFrame, locations: DataFrame, k: int = 5
) -> DataFrame:
    """Find each located station's `k` nearest neighbours, at any distance, with handovers to each."""
    join_keys = ["loc", "neighbour_loc"]
    neighbours = nearest_neighbours(locations.toDF("point", "place"), k)
    neighbours = neighbours.toDF("loc", "position", "neighbour_loc", "distance_m")
    handover_counts = (
        handovers(records)
        .groupBy("from_loc", "to_loc")
        .count()
        .toDF(*join_keys, "handovers")
    )
    joined = neighbours.join(handover_counts, join_keys, "left").fillna(0, "handovers")
    return joined.select(*neighbours.columns, "handovers")


def daily_travel(records: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute path length and travel radius per subscriber and day, using located stations only.

    `main_loc` is the most observed station. `radius_km` is the observations' RMS distance from it.
    """
    observations = dimension_join(deduplicate_observations(records), locations, ["loc"])
    day_window = Window.partitionBy("imsi", "day")
    station_stats = (
        observations.withColumn("day", clock.to_day("second"))
        .withColumn("before", lag("place").over(day_window.orderBy("second", "loc")))
        .groupBy("imsi", "day", "loc", "place")
        .agg(
            measures.count("sightings"),
            total(distance_km("before", "place")).alias("path_km"),
        )
    )
    main_station = first(struct("loc", "place")).over(
        day_window.orderBy(desc("sightings"), "loc")
    )
    sum_of_squares = F.sum(col("sightings") * distance_km("main.place", "place") ** 2)
    return (
        station_stats.withColumn("main", main_station)
        .groupBy("imsi", "day")
        .agg(
            measures.count("station_count"),
            *measures.sum_columns("path_km"),
            first("main.loc").alias("main_loc"),
            sqrt(sum_of_squares / F.sum("sightings")).alias("radius_km"),
        )
    )
