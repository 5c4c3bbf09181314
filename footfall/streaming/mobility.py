"""Streaming jobs over both station feeds. Results are independent of file arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from pyspark.sql.streaming import DataStreamWriter

from footfall.incremental.mobility import AccessVerdicts, DailyDwell
from footfall.sources.feeds import parse_feeds, parse_records
from footfall.sources.tables import FEED_TABLES
from footfall.storage.versioned import KeyedTable
from footfall.streaming.job import (
    LARGE_STATE_SETTINGS,
    StreamJob,
    foreach_batch_writer,
    classify_lateness,
    upsert_writer,
)


class TimelyFeedStream(StreamJob):
    """Base job that accepts records dated on their delivery day or up to two days earlier.

    All other lines are quarantined with their parse error, or as `too_late` or `dated_ahead`.
    """

    INPUTS = FEED_TABLES

    def __init__(
        self, spark: SparkSession, output: str, target: DailyDwell | AccessVerdicts
    ) -> None:
        super().__init__(spark, output)
        self._target = target

    def writers(
        self, positions: DataFrame, accesses: DataFrame
    ) -> dict[str, DataStreamWriter]:
        reason = coalesce("fault", classify_lateness())
        classified_df = parse_feeds(positions, accesses).withColumn("reason", reason)
        valid_df = classified_df.filter("reason IS NULL").select(
            "feed", "imsi", "second", "loc"
        )
        rejected_df = classified_df.filter("reason IS NOT NULL").select(
            "feed", "file_date", "line", "reason"
        )
        return {
            "admitted": foreach_batch_writer(valid_df, self._target.apply),
            "set_aside": self._set_aside_writer(rejected_df),
        }

    def read(self) -> DataFrame:
        return self._target.read()


class DwellStream(TimelyFeedStream):
    """Compute daily dwell times, updating them as out-of-order records arrive."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output, DailyDwell(spark, output))


class FeedMatchStream(TimelyFeedStream):
    """Match network accesses to position reports, updating the results as reports arrive."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output, AccessVerdicts(spark, output))


class SubscriberLocationStream(StreamJob):
    """Track each subscriber's latest station and device, ignoring future-dated records.

    The state holds one row per subscriber. A late record never overwrites a newer location.
    """

    INPUTS = FEED_TABLES
    SETTINGS = LARGE_STATE_SETTINGS
    _SCHEMA = """
        imsi string, loc string, imei string, first_seen timestamp_ntz, last_seen timestamp_ntz
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.table = KeyedTable(spark, f"{output}/locations", self._SCHEMA, ["imsi"])

    def writers(
        self, positions: DataFrame, accesses: DataFrame
    ) -> dict[str, DataStreamWriter]:
        latest = F.max(struct(col("ts").alias("last_seen"), "loc", "imei"))
        locations = (
            parse_records(positions, accesses)
            .filter("day <= file_date")
            .groupBy("imsi")
            .agg(F.min("ts").alias("first_seen"), latest.alias("latest"))
            .select("imsi", "first_seen", "latest.*")
        )
        return {"locations": upsert_writer(locations, self.table)}

    def read(self) -> DataFrame:
        return self.table.read()
