"""Subscriber analytics: device history, shared devices and similarity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag

from footfall.analytics import measures
from footfall.functions import clock
from footfall.operators.communities import connected_components
from footfall.operators.joins import lookup_join
from footfall.operators.sequences import validity_periods, with_overlapping_chunks
from footfall.operators.similarity import similar_sets
from footfall.storage.scratch import materialize


def _device_per_second(records: DataFrame) -> DataFrame:
    """Deduplicate to one row per subscriber and second, keeping the highest non-null `imei`."""
    with_imei = records.filter(col("imei").isNotNull())
    return with_imei.groupBy("imsi", "second").agg(F.max("imei").alias("imei"))


def device_history(records: DataFrame) -> DataFrame:
    """Build each subscriber's SCD Type 2 device history. The current row has a null `valid_to`."""
    devices = _device_per_second(records)
    return validity_periods(devices, ["imsi"], "second", "imei", clock.DAY).select(
        "imsi",
        col("run").alias("version"),
        "imei",
        clock.from_epoch_seconds("first").alias("valid_from"),
        clock.from_epoch_seconds("until").alias("valid_to"),
    )


def alternating_devices(records: DataFrame, max_seconds: int = clock.HOUR) -> DataFrame:
    """Find days on which a SIM switches to another device and back, a sign of SIM cloning.

    `returns` counts A -> B -> A device switches whose records are all at most `max_seconds`
    apart. Simply moving a SIM to a new phone does not count.
    """
    window = Window.partitionBy("imsi", "chunk").orderBy("second")
    lag_columns = {
        "old_imei": lag("imei").over(window),
        "left": lag("second").over(window),
    }
    changes = (
        with_overlapping_chunks(_device_per_second(records), before=max_seconds)
        .withColumns(lag_columns)
        .filter("old_imei != imei")
    )
    is_switch_back = (lag("old_imei").over(window) == col("imei")) & (
        col("second") - lag("left").over(window) <= max_seconds
    )
    return (
        changes.withColumn("returns", is_switch_back)
        .filter("own AND returns")
        .groupBy("imsi", clock.to_day("second").alias("day"))
        .agg(
            measures.count("returns"),
            clock.from_epoch_seconds(F.min("second")).alias("first_return"),
        )
    )


def device_groups(records: DataFrame) -> DataFrame:
    """Assign each subscriber to its connected component in the shared-device graph."""
    device_usage = materialize(records.select("imsi", "imei").distinct())
    with_imei = device_usage.filter(col("imei").isNotNull())
    # Link each subscriber to the device's lowest IMSI to avoid generating all subscriber pairs.
    representatives = materialize(
        with_imei.groupBy("imei").agg(F.min("imsi").alias("keeper"))
    )
    edges = lookup_join(with_imei, representatives, ["imei"]).selectExpr(
        "imsi AS a", "keeper AS b"
    )
    components = connected_components(edges)
    device_counts = device_usage.selectExpr("imsi", "0L AS devices").union(
        representatives.selectExpr("keeper", "1L")
    )
    members = materialize(
        device_counts.groupBy("imsi")
        .agg(*measures.sum_columns("devices"))
        .join(components.withColumnRenamed("node", "imsi"), "imsi", "left")
        .select("imsi", coalesce("root", "imsi").alias("group_imsi"), "devices")
    )
    groups = members.groupBy("group_imsi").agg(
        measures.count("group_subscribers"), F.sum("devices").alias("group_devices")
    )
    return lookup_join(members, groups, ["group_imsi"]).select(
        "imsi", "group_imsi", "group_subscribers", "group_devices"
    )


def similar_subscribers(
    records: DataFrame, threshold: float = 0.6, min_stations: int = 3
) -> DataFrame:
    """Find subscriber pairs whose station sets have a Jaccard similarity of `threshold` or more."""
    members = records.selectExpr("imsi AS owner", "loc AS item")
    pairs = similar_sets(members, threshold, min_stations)
    return pairs.toDF("imsi_a", "imsi_b", "shared_stations", "similarity")
