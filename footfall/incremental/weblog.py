"""Tables updated incrementally from batches of hits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    bool_or,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    lit,
    struct,
    when,
)

from footfall.analytics import measures
from footfall.analytics.visits import SESSION_GAP, activity_spans
from footfall.functions import clock
from footfall.functions.columns import total
from footfall.operators.sequences import with_session
from footfall.sources.access_log import timed_requests, with_derived
from footfall.sources.tables import exclude_deliveries
from footfall.storage.scratch import cached, materialize, split_by, work_folder
from footfall.storage.versioned import KeyedTable, VersionedTable

_METRICS = ("views", "unique_ips", "total_bytes")
_METRIC_SCHEMA = ", ".join(f"{name} bigint" for name in _METRICS)


class DailyPageStats:
    """Views, exact unique visitors and bytes per day and page. A late hit updates only its day.

    Distinct counts are not additive, so a state table records the delivery in which each
    (day, page, visitor) first appeared. The visitor is counted only in that delivery.
    """

    HIT_COLUMNS = ("remote_addr", "ts", "url", "body_bytes")
    _VISITOR = ("day", "url", "remote_addr")

    def __init__(self, spark: SparkSession, path: str) -> None:
        page_schema = f"day date, url string, {_METRIC_SCHEMA}, last_file_date date"
        visitor_schema = "day date, url string, remote_addr string, file_date date"
        self.table = VersionedTable(spark, f"{path}/pages", page_schema, "day")
        self._visitors = VersionedTable(
            spark, f"{path}/visitors", visitor_schema, "day"
        )

    def apply_deliveries(self, hits: DataFrame) -> None:
        """Merge hits sequentially, one batch per `file_date`."""
        per_visitor = (
            with_derived(timed_requests(hits), "url", "body_bytes")
            .groupBy("file_date", *self._VISITOR)
            .agg(measures.count("views"), measures.total_bytes())
        )
        with work_folder(hits.sparkSession) as temp_dir:
            visitor_stats = materialize(per_visitor, temp_dir)
            dates = visitor_stats.selectExpr(
                "string(file_date) AS delivery", "string(day) AS day"
            )
            days_by_delivery = dict(
                dates.groupBy("delivery").agg(collect_set("day")).collect()
            )
            deltas = self._additions(
                visitor_stats, set().union(*days_by_delivery.values())
            )
            with split_by(deltas, "file_date") as deliveries:
                for file_date, delivery_deltas in deliveries.items():
                    self._add(file_date, delivery_deltas, days_by_delivery[file_date])
        self._visitors.compact()

    def read(self) -> DataFrame:
        """Return the current metrics."""
        return self.table.read()

    def _additions(self, visitor_stats: DataFrame, days: set[str]) -> DataFrame:
        """Record new visitors and return the metric deltas per delivery, day and page."""
        self._visitors.append_missing(visitor_stats, self._VISITOR, days)
        new_visitors = exclude_deliveries(
            self._visitors.read(days), self.table.batches()
        )
        return (
            visitor_stats.unionByName(
                new_visitors.withColumn("unique_ips", lit(1)), allowMissingColumns=True
            )
            .groupBy("file_date", "day", "url")
            .agg(*(total(name).alias(name) for name in _METRICS))
            .filter("views > 0")
        )

    def _add(self, file_date: str, deltas: DataFrame, days: list[str]) -> None:
        merged = (
            self.table.read(days)
            .unionByName(deltas.withColumnRenamed("file_date", "last_file_date"))
            .groupBy("day", "url")
            .agg(
                *measures.sum_columns(*_METRICS),
                F.max("last_file_date").alias("last_file_date"),
            )
        )
        self.table.replace(file_date, merged, days)


class PageTotals:
    """All-time views, exact unique visitors and bytes per page.

    Distinct counts are not additive, so a state table stores the distinct (page, visitor) pairs.
    Each batch counts only the pairs it inserted.
    """

    HIT_COLUMNS = ("remote_addr", "url", "body_bytes")
    _VISITOR = ("url", "remote_addr")

    def __init__(self, spark: SparkSession, path: str) -> None:
        page_schema = f"url string, {_METRIC_SCHEMA}"
        visitor_schema = "url string, remote_addr string"
        self.table = KeyedTable(
            spark, f"{path}/pages", page_schema, ["url"], index=["url"]
        )
        self._visitors = VersionedTable(
            spark, f"{path}/visitors", visitor_schema, index=self._VISITOR
        )

    def apply(self, batch: str, hits: DataFrame) -> None:
        """Merge a batch of hits."""
        per_visitor = with_derived(hits, "url", "body_bytes").groupBy(*self._VISITOR)
        with cached(
            per_visitor.agg(measures.count("views"), measures.total_bytes())
        ) as visitor_stats:
            merge_totals = partial(self._add, batch, visitor_stats)
            if batch in self._visitors.batches():
                # After a restart, only the state table records which visitors this batch inserted.
                merge_totals(self._visitors.read(batches=[batch]))
            else:
                self._visitors.append_missing(
                    visitor_stats,
                    self._VISITOR,
                    None,
                    batch,
                    unique=True,
                    on_added=merge_totals,
                )
        self._visitors.compact()

    def _add(
        self, batch: str, visitor_stats: DataFrame, new_visitors: DataFrame
    ) -> None:
        deltas = (
            visitor_stats.unionByName(
                new_visitors.withColumn("unique_ips", lit(1)), True
            )
            .groupBy("url")
            .agg(*(total(name).alias(name) for name in _METRICS))
        )
        with cached(deltas):
            self.table.merge(batch, deltas, *measures.sum_columns(*_METRICS))

    def read(self) -> DataFrame:
        """Return the current metrics."""
        return self.table.read()


class VisitorProfiles:
    """First hit, last hit, hit count and active days per IP address.

    The first and last hits are stored with their sort key (`ts`, `line_id`), so a late-arriving
    hit replaces one only if it sorts earlier or later. `days` holds at most one entry per date.
    """

    HIT_COLUMNS = ("remote_addr", "ts", "url", "referer_domain", "http_user_agent")
    _SCHEMA = """
        remote_addr string,
        first struct<ts: timestamp_ntz, line_id: bigint, url: string, referer_domain: string>,
        last struct<ts: timestamp_ntz, line_id: bigint, http_user_agent: string>,
        hits bigint, days array<date>
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        keys = ["remote_addr"]
        self.table = KeyedTable(
            spark, f"{path}/profiles", self._SCHEMA, keys, index=keys
        )

    def apply_deliveries(self, hits: DataFrame) -> None:
        """Merge hits sequentially, one batch per `file_date`."""
        profiles = (
            with_derived(timed_requests(hits), "url", "referer_domain")
            .groupBy("remote_addr", "file_date")
            .agg(
                F.min(struct("ts", "line_id", "url", "referer_domain")).alias("first"),
                F.max(struct("ts", "line_id", "http_user_agent")).alias("last"),
                measures.count("hits"),
                collect_set("day").alias("days"),
            )
        )
        merge_exprs = (
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *measures.sum_columns("hits"),
            array_distinct(flatten(collect_list("days"))).alias("days"),
        )
        with split_by(profiles, "file_date") as deliveries:
            for file_date, updates in deliveries.items():
                self.table.merge(file_date, updates, *merge_exprs)

    def read(self) -> DataFrame:
        """Return the current profiles."""
        return self.table.read().selectExpr(
            "remote_addr",
            "first.ts AS first_seen",
            "first.url AS first_url",
            "first.referer_domain AS first_referer",
            "last.ts AS last_seen",
            "last.http_user_agent AS last_agent",
            "hits",
            "bigint(size(days)) AS active_days",
        )


class VisitSessions:
    """Visitor sessions, partitioned by end date.

    A batch reads only sessions for its own IP addresses, from the day of its earliest hit minus
    the gap onward. New hits can extend or merge sessions, and only changed sessions are written.
    """

    HIT_COLUMNS = ("remote_addr", "ts", "body_bytes")
    _SCHEMA = "remote_addr string, start bigint, end bigint, hits bigint, total_bytes bigint, day date"

    def __init__(self, spark: SparkSession, path: str, gap: int = SESSION_GAP) -> None:
        keys = ["remote_addr", "start", "day"]
        self.table = KeyedTable(
            spark, f"{path}/sessions", self._SCHEMA, keys, "day", keys[:1]
        )
        self._gap = gap

    def apply(self, batch: str, hits: DataFrame) -> None:
        """Merge a batch of hits."""
        timed_hits = with_derived(timed_requests(hits), "body_bytes")
        metrics = measures.count("hits"), measures.total_bytes()
        with cached(
            activity_spans(timed_hits, self._gap, *metrics).drop("cell")
        ) as spans:
            min_day = spans.agg(
                clock.to_day(F.min("start") - self._gap).cast("string")
            ).first()[0]
            candidate_days = [
                day for day in self.table.partitions() if min_day and day >= min_day
            ]
            stored_sessions = self.table.matching(spans, candidate_days)
            self.table.upsert(
                batch, self._changes(stored_sessions.unionByName(spans, True))
            )

    def _changes(self, spans: DataFrame) -> DataFrame:
        """Return sessions with a new span, plus tombstones for the stored sessions they replace.

        Only stored spans have a non-null `day`.
        """
        stored_key = when(col("day").isNotNull(), struct("start", "day"))
        sessions = (
            with_session(spans, "remote_addr", self._gap)
            .groupBy("remote_addr", "session")
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                *measures.sum_columns("hits", "total_bytes"),
                collect_list(stored_key).alias("taken"),
                bool_or(col("day").isNull()).alias("changed"),
            )
        )
        session_key = struct("start", clock.to_day("end").alias("day"))
        keys = explode(array_union(array(session_key), "taken"))
        values = when(col("key") == session_key, struct("end", "hits", "total_bytes"))
        changes = (
            sessions.filter("changed")
            .withColumn("key", keys)
            .withColumn("values", values)
        )
        return changes.select("remote_addr", "key.*", "values.*")

    def read(self) -> DataFrame:
        """Return the current sessions, including those that may still be extended."""
        return self.table.read().select(
            "remote_addr",
            clock.from_epoch_seconds("start").alias("session_start"),
            clock.from_epoch_seconds("end").alias("session_end"),
            "hits",
            "total_bytes",
        )
