"""Parsers for the tab-separated position and network feeds from base stations.

A valid *record* has five fields, including a subscriber ID (`imsi`), a station ID (`loc`) and a
valid timestamp. IDs are kept as strings to preserve leading zeros.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from footfall.functions import clock
from footfall.sources.text import split_fields

POSITION = "position"
NETWORK = "network"

# The schema of each feed, with fields in file order.
LAYOUTS = {
    POSITION: "imsi string, imei string, status int, loc string, ts timestamp_ntz",
    NETWORK: "imsi string, imei string, loc string, ts timestamp_ntz, url string",
}
FIELD_COUNT = 5


def parse_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Parse each line's fields and add `feed`, `day`, the wall-clock epoch `second` and `fault`.

    `fault` holds the rejection reason, or null for a valid record.
    """
    rejection_reason = (
        when(col("line").isNull() | (col("line") == ""), "empty")
        .when(col("field_count") != FIELD_COUNT, "field_count")
        .when(col("imsi").isNull() | col("loc").isNull(), "missing_id")
        .when(col("ts").isNull(), "bad_time")
    )
    derived_columns = {
        "feed": lit(feed),
        "day": clock.day_of("ts"),
        "second": clock.to_epoch_seconds("ts"),
        "fault": rejection_reason,
    }
    return (
        split_fields(lines, LAYOUTS[feed], "\t")
        .withColumns(derived_columns)
        .drop("field_count")
    )


def parse_feeds(position_lines: DataFrame, network_lines: DataFrame) -> DataFrame:
    """Parse both feeds and union them by name, filling missing columns with null."""
    return parse_feed(position_lines, POSITION).unionByName(
        parse_feed(network_lines, NETWORK), allowMissingColumns=True
    )


def valid_records(parsed: DataFrame) -> DataFrame:
    """Filter a parsed feed to its valid records."""
    return parsed.filter(col("fault").isNull()).drop("fault", "line")


def parse_position_feed(lines: DataFrame) -> DataFrame:
    """Parse the position feed and return its valid records."""
    return valid_records(parse_feed(lines, POSITION))


def parse_network_feed(lines: DataFrame) -> DataFrame:
    """Parse the network feed and return its valid records."""
    return valid_records(parse_feed(lines, NETWORK))


def parse_records(position_lines: DataFrame, network_lines: DataFrame) -> DataFrame:
    """Parse both feeds and return the union of their valid records."""
    return valid_records(parse_feeds(position_lines, network_lines))
