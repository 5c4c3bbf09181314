"""Streaming jobs over the access log.

Spark's stateful operators drop rows older than the watermark, and implement sessionization and
deduplication by shuffling all rows for a key to one task. Most jobs therefore pre-aggregate each
micro-batch and merge it into their table, making results independent of file arrival order.
"""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    sha2,
    struct,
    unhex,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from footfall.analytics import measures
from footfall.analytics.regions import enrich_region
from footfall.functions import clock
from footfall.incremental.weblog import PageTotals, VisitSessions
from footfall.operators.intervals import RangeLookup
from footfall.sources.access_log import parse_columns, parse_hits, timed_requests
from footfall.sources.tables import SCHEMAS
from footfall.storage import files
from footfall.storage.scratch import cached
from footfall.storage.versioned import KeyedTable, VersionedTable
from footfall.streaming.job import (
    LARGE_STATE_SETTINGS,
    LATE_DAYS,
    StreamJob,
    foreach_batch_writer,
    classify_lateness,
    upsert_writer,
)


def _collect_days(df: DataFrame) -> list[str]:
    return df.agg(collect_set(col("day").cast("string"))).first()[0]


def _with_lateness(df: DataFrame) -> DataFrame:
    return (
        df
        if "lateness" in df.columns
        else df.withColumn("lateness", classify_lateness())
    )


def _rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid, late or future-dated raw lines, each with its rejection `reason`."""
    reason = (
        when(~col("is_valid"), "invalid")
        .when(col("ts").isNull(), "bad_time")
        .otherwise(col("lateness"))
    )
    raw_columns = StructType.fromDDL(SCHEMAS["access_log"]).names
    classified_df = _with_lateness(parse_columns(lines, "ts")).select(
        *raw_columns, reason.alias("reason")
    )
    return classified_df.filter("reason IS NOT NULL")


class LogStream(StreamJob):
    """Base job that reads the access log."""

    INPUTS = ("access_log",)


class TimelyLogStream(LogStream):
    """Base job that accepts hits dated on their delivery day or up to two days earlier.

    All other lines are quarantined as `invalid`, `bad_time`, `too_late` or `dated_ahead`.
    """

    HIT_COLUMNS: tuple[str, ...]

    @abstractmethod
    def _apply(self, batch: str, hits: DataFrame) -> None:
        """Update the job's table with a batch of accepted hits."""

    def writers(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "admitted": foreach_batch_writer(lines.drop("line_id"), self._admit),
            "set_aside": self._set_aside_writer(_rejected_lines(lines)),
        }

    def _admit(self, batch: str, lines: DataFrame) -> None:
        hits = timed_requests(parse_hits(lines, *self.HIT_COLUMNS))
        self._apply(batch, _with_lateness(hits).filter("lateness IS NULL"))


class HourlyHitsStream(TimelyLogStream):
    """Aggregate hits, errors and bytes per event-time hour."""

    HIT_COLUMNS = ("ts", "status", "body_bytes")

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = "hour string, hits bigint, errors bigint, total_bytes bigint"
        self.table = KeyedTable(spark, f"{output}/hours", schema, ["hour"])

    def _apply(self, batch: str, hits: DataFrame) -> None:
        hourly_totals = hits.groupBy(clock.hour_label("ts").alias("hour")).agg(
            measures.count("hits"), measures.error_count(), measures.total_bytes()
        )
        self.table.merge(
            batch, hourly_totals, *measures.sum_columns("hits", "errors", "total_bytes")
        )

    def read(self) -> DataFrame:
        return self.table.read()


class ErrorAlertStream(TimelyLogStream):
    """Alert on servers that return too many server errors in a one-hour sliding window.

    A window is evaluated once later deliveries can no longer change it. If it still changes,
    because a delivery arrives out of order or after `finish`, its alert is updated or retracted.
    """

    HIT_COLUMNS = ("ts", "status")
    MIN_ERRORS = 3
    MAX_HITS_PER_ERROR = 5
    _SCHEMA = "web_server string, window_start timestamp_ntz, hits bigint, errors bigint, day date"
    _KEYS = ("web_server", "window_start", "day")

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.windows = KeyedTable(
            spark, f"{output}/windows", self._SCHEMA, self._KEYS, "day"
        )
        self.table = KeyedTable(
            spark, f"{output}/alerts", self._SCHEMA, self._KEYS, "day"
        )

    def _apply(self, batch: str, hits: DataFrame) -> None:
        window_counts = (
            hits.groupBy("web_server", window("ts", "1 hour", "15 minutes"))
            .agg(measures.count("hits"), measures.error_count(measures.SERVER_ERROR))
            .withColumn("window_start", col("window.start"))
            .withColumn("day", clock.day_of("window_start"))
        )
        with cached(window_counts):
            days = _collect_days(window_counts)
            self.windows.merge(
                batch,
                window_counts,
                *measures.sum_columns("hits", "errors"),
                partitions=days,
            )
        self._judge(-LATE_DAYS, changed_days=days)

    def _judge(self, days_from_newest: int, changed_days: Sequence[str] = ()) -> None:
        """Reconcile the alerts with the windows that end at or before the cutoff.

        The cutoff is the start of the latest day, offset by `days_from_newest` days. It is
        recorded in the batch name.
        """
        days = self.windows.partitions()
        if not days:
            return
        cutoff = date.fromisoformat(days[-1]) + timedelta(days_from_newest)
        past_cutoffs = [
            name.split()[0] for name in self.table.batches() if " after " in name
        ]
        start_day = (
            (date.fromisoformat(past_cutoffs[-1]) - timedelta(1)).isoformat()
            if past_cutoffs
            else days[0]
        )
        days_to_evaluate = [
            day for day in days if day >= start_day or day in changed_days
        ]
        is_closed = col("window_start") + timedelta(hours=1) <= lit(cutoff).cast(
            "timestamp_ntz"
        )

        metrics = struct("hits", "errors")
        expected_alerts = self._alarming(
            self.windows.read(days_to_evaluate)
        ).withColumn("wanted", metrics)
        existing_alerts = self.table.read(days_to_evaluate).withColumn(
            "stored", metrics
        )
        updates_df = (
            expected_alerts.unionByName(existing_alerts, allowMissingColumns=True)
            .filter(is_closed)
            .groupBy(*self._KEYS)
            .agg(F.max("wanted").alias("wanted"), F.max("stored").alias("stored"))
            .filter("wanted IS DISTINCT FROM stored")
            .select(*self._KEYS, "wanted.*")
        )
        self.table.upsert(f"{cutoff} after {len(self.windows.batches())}", updates_df)

    def _alarming(self, window_counts: DataFrame) -> DataFrame:
        errors = col("errors")
        return window_counts.filter(
            (errors >= self.MIN_ERRORS)
            & (errors * self.MAX_HITS_PER_ERROR >= col("hits"))
        )

    def provisional(self) -> DataFrame:
        """Return the windows that currently meet the alert thresholds, including open ones."""
        return self._alarming(self.windows.read()).drop("day")

    def read(self) -> DataFrame:
        return self.table.read().drop("day")

    def finish(self) -> DataFrame:
        """Evaluate the remaining open windows and return all alerts. Input may resume later."""
        self._judge(days_from_newest=2)
        return self.read()


class LogIngestStream(TimelyLogStream):
    """Ingest hits into a typed table partitioned by day, deduplicating lines resent by a server.

    Duplicates share a day and bucket, so each batch reads only the stored digests for its own days
    and buckets. Lines from the same client and hour also share a bucket. They are very similar, so
    colocating them improves shuffle and file compression.
    """

    HIT_COLUMNS = ("remote_addr", "ts", "url", "status")
    _SCHEMA = (
        "web_server string, line string, remote_addr string, ts timestamp_ntz, url string, "
        "status int, digest binary, day date"
    )
    _INDEX = ("remote_addr", "hour(ts)")

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.table = VersionedTable(
            spark, f"{output}/hits", self._SCHEMA, "day", self._INDEX
        )

    def writers(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        writers = {"admitted": foreach_batch_writer(lines, self._ingest)}
        if self._has_set_aside_query():
            writers["set_aside"] = self._set_aside_writer(_rejected_lines(lines))
        return writers

    def _has_set_aside_query(self) -> bool:
        """Return whether the output was created with a separate quarantine query.

        If so, that query must keep running because only its checkpoint tracks its progress.
        """
        return files.exists(self.spark, f"{self.output}/set_aside/_spark_metadata")

    def _ingest(self, batch: str, lines: DataFrame) -> None:
        """Read and parse a batch once, then write its hits and quarantine its rejected lines."""
        server_key = coalesce(F.hex("web_server"), lit("none"))
        digest = unhex(sha2(concat_ws(" ", server_key, "line"), 256))
        parsed_df = _with_lateness(parse_columns(lines, *self.HIT_COLUMNS))
        derived_columns = (
            "is_valid",
            "lateness",
            *self.HIT_COLUMNS,
            digest.alias("digest"),
        )
        with cached(parsed_df.select(*lines.columns, *derived_columns)) as batch_df:
            self._admit(batch, batch_df)
            if not self._has_set_aside_query():
                self._set_batch_aside(batch, _rejected_lines(batch_df))
        self.table.compact()

    def _apply(self, batch: str, hits: DataFrame) -> None:
        self.table.append_missing(hits, ["digest"], _collect_days(hits))

    def read(self) -> DataFrame:
        return self.table.read().drop("digest", "day")


class VisitSessionStream(TimelyLogStream):
    """Sessionize hits into visits, extending and merging sessions as late data arrives."""

    HIT_COLUMNS = VisitSessions.HIT_COLUMNS

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._sessions = VisitSessions(spark, output)

    def _apply(self, batch: str, hits: DataFrame) -> None:
        self._sessions.apply(batch, hits)

    def read(self) -> DataFrame:
        return self._sessions.read()


class PageTotalsStream(LogStream):
    """Track total views, exact distinct visitors and bytes per page, with no lateness limit."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._totals = PageTotals(spark, output)

    def writers(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        columns = PageTotals.HIT_COLUMNS
        hits = parse_hits(lines, *columns).select(*columns)
        return {"pages": foreach_batch_writer(hits, self._totals.apply)}

    def read(self) -> DataFrame:
        return self._totals.read()


class RegionHitsStream(LogStream):
    """Count timestamped hits per day and region using a static lookup, with no lateness limit."""

    SETTINGS = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, output: str, lookup: RangeLookup) -> None:
        super().__init__(spark, output)
        schema = "day date, region string, hits bigint"
        self.table = KeyedTable(spark, f"{output}/regions", schema, ["day", "region"])
        self._lookup = lookup

    def writers(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        enriched_df = enrich_region(
            timed_requests(parse_hits(lines, "remote_addr", "ts")), self._lookup
        )
        counts = enriched_df.groupBy("day", "region").agg(measures.count("hits"))
        return {"regions": upsert_writer(counts, self.table)}

    def read(self) -> DataFrame:
        return self.table.read()
