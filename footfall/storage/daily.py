"""An append-only table of parsed records, partitioned by day, with a quarantine for invalid rows."""

import json
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from footfall.session import temporary_settings
from footfall.storage import files
from footfall.storage.partitioned import write_partitioned

RECORDS = "records"
QUARANTINE = "quarantine"

# Only the DataSource V2 Parquet reader can push counts down to the file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class DailyTable:
    """A Parquet table partitioned as `load=<n>/kind=<records or quarantine>/day=<date>/`.

    Each load writes a manifest of its input files, so reloading a directory ingests only new
    files. Records, quarantined rows and the manifest are committed atomically in one rename.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        """Initialize the table. `schema` is the DDL schema of a record, including `day`."""
        self.spark = spark
        self.path = path
        self._columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, line string, kind string"

    def records(self) -> DataFrame:
        """Return the valid records. Filtering on `day` enables partition pruning."""
        return (
            self._read(self.path).filter(col("kind") == RECORDS).select(self._columns)
        )

    def quarantined(self, *columns: str) -> DataFrame:
        """Return the given identifying columns and the raw `line` of each rejected row."""
        return (
            self._read(self.path)
            .filter(col("kind") == QUARANTINE)
            .select(*columns, "line")
        )

    def next_load(self) -> int:
        """Return the ID of the next load."""
        return (
            max(
                map(int, files.partition_values(self.spark, self.path, "load")),
                default=-1,
            )
            + 1
        )

    def load(
        self,
        source: str,
        read_fn: Callable[[Sequence[str]], DataFrame],
        parse_fn: Callable[[DataFrame], DataFrame],
        count_fn: Callable[[DataFrame], int] | None = None,
    ) -> dict[str, int]:
        """Ingest new files from `source` and return the row count for each `kind`.

        `read_fn` reads paths into lines. `parse_fn` must keep every line and add the record columns
        and `is_valid`. The load is published only if the output and input row counts match. The
        input is scanned again to count it, unless `count_fn` supplies the count.
        """
        load_ids = files.partition_values(self.spark, self.path, "load")
        ingested_files = {
            name for load_id in load_ids for name in self._files_of(load_id)
        }
        lines = read_fn([source])
        new_files = sorted(set(lines.inputFiles()) - ingested_files)
        if not new_files:
            files.make_folder(self.spark, self.path)
            return {RECORDS: 0, QUARANTINE: 0}
        if ingested_files:
            lines = read_fn([unquote(name) for name in new_files])
        with files.publishing(
            self.spark, f"{self.path}/load={self.next_load()}"
        ) as staging_path:
            self._write(parse_fn(lines), staging_path)
            counts = self._count_kinds(staging_path)
            expected_count = count_fn(lines) if count_fn else lines.count()
            if sum(counts.values()) != expected_count:
                raise RuntimeError(
                    f"read {expected_count} lines from {source} but wrote {counts}"
                )
            files.write_text(
                self.spark, f"{staging_path}/_files.json", json.dumps(new_files)
            )
        return counts

    def _write(self, parsed: DataFrame, path: str) -> None:
        is_valid = col("is_valid")
        output_df = parsed.select(
            *self._columns,
            when(~is_valid, col("line")).alias("line"),
            when(is_valid, RECORDS).otherwise(QUARANTINE).alias("kind"),
        ).withColumn("day", when(col("kind") == RECORDS, col("day")))
        write_partitioned(output_df, path, "kind", "day")

    def _count_kinds(self, path: str) -> dict[str, int]:
        with temporary_settings(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS):
            # Aggregate pushdown applies only when grouping by all partition columns.
            counts = self._read(path).groupBy("kind", "day").count()
            return {RECORDS: 0, QUARANTINE: 0} | dict(
                counts.groupBy("kind").sum("count").collect()
            )

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(self._stored_schema).parquet(path)

    def _files_of(self, load_id: str) -> list[str]:
        return json.loads(
            files.read_text(self.spark, f"{self.path}/load={load_id}/_files.json")
        )
