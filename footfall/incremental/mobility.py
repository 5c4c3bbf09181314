"""Tables updated incrementally from batches of station records."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics.dwell import (
    aggregate_daily_dwell,
    deduplicate_observations,
    add_observation_durations,
)
from footfall.analytics.movement import access_verdicts, build_match_events
from footfall.functions import clock
from footfall.functions.slots import DEFAULT_SLOTS, DaySlots
from footfall.sources.dwell import STAY_SCHEMA
from footfall.storage.scratch import split_by
from footfall.storage.versioned import KeyedTable, VersionedTable

_OBSERVATION_SCHEMA = "day date, imsi string, second bigint, loc string"
_SUBSCRIBER_DAY_KEYS = ("day", "imsi")


class _SubscriberDayTable:
    """Base class for results that depend on a subscriber's full, ordered events for a day.

    A late-arriving event can change stored results, so events are retained in a journal. Each
    batch recomputes only the (day, subscriber) keys it affects.
    """

    def __init__(self, journal: VersionedTable, table: KeyedTable) -> None:
        self._journal = journal
        self.table = table

    def _revise(
        self, batch: str, events: DataFrame, compute: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._journal.append(batch, events)
        batch_events = self._journal.read(batches=[batch])
        affected_events = self._journal.matching(
            batch_events, self._journal.partitions([batch])
        )
        self.table.upsert(batch, compute(affected_events))
        self._journal.compact()


class DailyDwell(_SubscriberDayTable):
    """Dwell times per day. A late-arriving record shortens the preceding record's duration."""

    def __init__(
        self, spark: SparkSession, path: str, slots: DaySlots = DEFAULT_SLOTS
    ) -> None:
        keys = ["day", "imsi", "loc", "time"]
        super().__init__(
            VersionedTable(
                spark,
                f"{path}/sightings",
                _OBSERVATION_SCHEMA,
                "day",
                _SUBSCRIBER_DAY_KEYS,
            ),
            KeyedTable(spark, f"{path}/dwell", f"day date, {STAY_SCHEMA}", keys, "day"),
        )
        self._slots = slots

    def apply(self, batch: str, records: DataFrame) -> None:
        """Merge a batch of records."""
        self._apply_sightings(batch, deduplicate_observations(records))

    def apply_deliveries(self, records: DataFrame) -> None:
        """Merge records sequentially, one batch per `file_date`."""
        with split_by(
            deduplicate_observations(records, "file_date"), "file_date"
        ) as deliveries:
            for file_date, observations in deliveries.items():
                self._apply_sightings(file_date, observations)

    def read(self) -> DataFrame:
        """Return the current dwell times. An open slot's last record extends to the slot's end."""
        return self.table.read()

    def _apply_sightings(self, batch: str, observations: DataFrame) -> None:
        self._revise(
            batch,
            observations.withColumn("day", clock.to_day("second")),
            self._dwell_times,
        )

    def _dwell_times(self, observations: DataFrame) -> DataFrame:
        return aggregate_daily_dwell(
            add_observation_durations(observations, self._slots)
        )


class AccessVerdicts(_SubscriberDayTable):
    """Tracks whether position reports confirm each network access, regardless of arrival order."""

    _SCHEMA = "imsi string, ts timestamp_ntz, loc string, verdict string, day date"

    def __init__(self, spark: SparkSession, path: str) -> None:
        event_schema = f"{_OBSERVATION_SCHEMA}, is_report boolean"
        super().__init__(
            VersionedTable(
                spark, f"{path}/events", event_schema, "day", _SUBSCRIBER_DAY_KEYS
            ),
            KeyedTable(
                spark, f"{path}/verdicts", self._SCHEMA, ["imsi", "ts", "loc"], "day"
            ),
        )

    def apply(self, batch: str, records: DataFrame) -> None:
        """Merge a batch of records."""
        self._revise(batch, build_match_events(records), access_verdicts)

    def read(self) -> DataFrame:
        """Return the current verdicts, including those that a later report may still change."""
        return self.table.read().drop("day")
