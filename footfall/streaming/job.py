"""Base class, sinks and late-data handling shared by all streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import datediff, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.functions import clock
from footfall.session import temporary_settings
from footfall.sources.tables import PARQUET, load_raw
from footfall.storage import files
from footfall.storage.versioned import KeyedTable

LATE_DAYS = 2

# By default, Spark ignores files that are over a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "100000d"
# Keep unbounded state off-heap in RocksDB and checkpoint only its changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A set of streaming queries that write their tables and checkpoints under `output`.

    A job reads one directory of Parquet or text files for each raw table in `INPUTS`. Spark's
    checkpoint records the files in each micro-batch and table writes are idempotent, which gives
    exactly-once results across restarts.
    """

    INPUTS: ClassVar[tuple[str, ...]]
    SETTINGS: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    @abstractmethod
    def writers(self, *lines: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream writers by query name, given one stream of lines per input."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results committed so far."""

    def finish(self) -> DataFrame:
        """Return the final result after all input has been processed."""
        return self.read()

    def start(
        self,
        *input_dirs: str,
        file_format: str = PARQUET,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
        **trigger: str | bool,
    ) -> list[StreamingQuery]:
        """Start the queries, passing `trigger` to `DataStreamWriter.trigger`.

        `state_partitions` defaults to the session's shuffle partition count and cannot be changed
        after the first run.
        """
        rate_limit_options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        reader = self.spark.readStream.options(
            recursiveFileLookup=True,
            maxFileAge=_UNLIMITED_FILE_AGE,
            **rate_limit_options,
        )
        streams = [
            load_raw(reader, table, input_dir, file_format)
            for table, input_dir in zip(self.INPUTS, input_dirs, strict=True)
        ]
        # Results are written on every micro-batch, so a no-data batch has nothing to emit.
        settings = {
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            **self.SETTINGS,
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with temporary_settings(self.spark, settings):
            return [
                writer.option("checkpointLocation", f"{self.output}/checkpoints/{name}")
                .trigger(**(trigger or {"processingTime": "1 minute"}))
                .start()
                for name, writer in self.writers(*streams).items()
            ]

    def catch_up(self, *input_dirs: str, **options: str | int | None) -> None:
        """Process the files that have arrived since the last run, then stop. See `start`."""
        queries = self.start(*input_dirs, **options, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def set_aside(self) -> DataFrame:
        """Return the quarantined raw lines, each with its rejection `reason`."""
        return self.spark.read.parquet(f"{self.output}/set_aside").drop("batch")

    def _set_aside_writer(
        self, rejected_df: DataFrame, path: str | None = None
    ) -> DataStreamWriter | DataFrameWriter:
        writer = (
            rejected_df.writeStream if rejected_df.isStreaming else rejected_df.write
        )
        return writer.format("parquet").option(
            "path", path or f"{self.output}/set_aside"
        )

    def _set_batch_aside(self, batch: str, rejected_df: DataFrame) -> None:
        """Quarantine a batch's rejected lines, unless a previous attempt already wrote them."""
        batch_dir = f"{self.output}/set_aside/batch={batch}"
        if not files.exists(self.spark, batch_dir):
            with files.publishing(self.spark, batch_dir) as staging_dir:
                self._set_aside_writer(rejected_df, staging_dir).save()


def foreach_batch_writer(
    df: DataFrame, process_batch: Callable[[str, DataFrame], None]
) -> DataStreamWriter:
    """Return an update-mode writer that calls `process_batch` with each batch's ID and rows."""
    writer = df.writeStream.outputMode("update")
    return writer.foreachBatch(
        lambda batch, batch_id: process_batch(str(batch_id), batch)
    )


def upsert_totals(table: KeyedTable, batch: str, changed: DataFrame) -> None:
    """Upsert the changed rows of a streaming aggregation."""
    if batch in table.batches():
        # Spark commits state only when the rows are computed, so a replayed batch must still run.
        changed.write.format("noop").mode("append").save()
    table.upsert(batch, changed)


def upsert_writer(aggregated_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return a writer that upserts a streaming aggregation into `table`."""
    return foreach_batch_writer(aggregated_df, partial(upsert_totals, table))


def classify_lateness(late_days: int = LATE_DAYS) -> Column:
    """Return `too_late` or `dated_ahead` if `ts` is out of range for its `file_date`, else null.

    Comparing each row with its own delivery date instead of a watermark keeps results independent
    of batch boundaries and prevents an outlier timestamp from closing other windows early.
    """
    delay_days = datediff("file_date", clock.day_of("ts"))
    return when(delay_days > late_days, "too_late").when(delay_days < 0, "dated_ahead")
