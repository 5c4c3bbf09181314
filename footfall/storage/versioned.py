"""Versioned Parquet tables that commit each named batch exactly once."""

import json
import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from copy import deepcopy

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from footfall.storage import files
from footfall.storage.partitioned import write_clustered, write_partitioned
from footfall.storage.scratch import cached

logger = logging.getLogger(__name__)

PartitionNames = Collection[str] | None

MAX_PIECES = 24
INDEX_BUCKETS = 4096
MAX_BROADCAST_KEYS = 4_000_000
_UNPARTITIONED = ""


def _read_latest_manifest(spark: SparkSession, path: str) -> dict:
    versions = files.partition_values(spark, path, "version")
    if not versions:
        raise FileNotFoundError(f"no stored table at {path}")
    latest_version = max(versions, key=int)
    return json.loads(
        files.read_text(spark, f"{path}/version={latest_version}/_manifest.json")
    )


@contextmanager
def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], suspects: DataFrame | None = None
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Deduplicate by key, taking the minimum of each non-key column.

    Yields two DataFrames: the rows known to be unique and the aggregated remainder.

    A key whose hash occurs once is unique, so only rows with duplicate hashes are shuffled and
    aggregated. If there are too many duplicate hashes to broadcast, all rows are aggregated.
    Duplicates are found by counting hashes, unless `suspects` lists every key that may repeat.
    """
    min_exprs = [F.min(name).alias(name) for name in rows.columns if name not in keys]
    key_hash = xxhash64(*keys)
    if suspects is None:
        hash_counts = rows.groupBy(key_hash.alias("_hash")).count()
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        hashes_context = cached(
            hash_counts.filter("count > 1").select("_hash").coalesce(parallelism)
        )
    else:
        hashes_context = nullcontext(suspects.select(key_hash.alias("_hash")))
    with hashes_context as duplicate_hashes:
        if duplicate_hashes.count() > MAX_BROADCAST_KEYS:
            yield rows.limit(0), rows.groupBy(*keys).agg(*min_exprs)
        else:
            unique_df = rows.join(
                broadcast(duplicate_hashes), key_hash == col("_hash"), "left_anti"
            )
            duplicates_df = rows.join(
                broadcast(duplicate_hashes), key_hash == col("_hash"), "left_semi"
            )
            yield unique_df, duplicates_df.groupBy(*keys).agg(*min_exprs)


class VersionedTable:
    """A single-writer Parquet table stored under `version=<n>/`, optionally partitioned.

    Each batch writes only its changes to a new version, adding one segment to each partition it
    writes to. The version's manifest lists the committed batches and the versions that make up
    each partition. Data and manifest are committed in one atomic rename, so a crash can neither
    lose a batch nor apply it twice, and files are never overwritten while being read. Partition
    values are never null and are passed as strings.

    If `index` columns or SQL expressions are given, rows are clustered by their hash bucket, so a
    key lookup reads only the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str | None = None,
        index: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = StructType.fromDDL(schema).names
        self.partition = partition
        self.index = list(index)
        self._stored_schema = f"{schema}, _bucket int, version int"
        self._layout = {"schema": schema, "partition": partition, "index": self.index}
        self._latest = {"batches": [], "partitions": {}}

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return list(self._manifest()["batches"])

    def partitions(self, batches: PartitionNames = None) -> list[str]:
        """Return the partitions that contain data, optionally only from the given batches."""
        return sorted({value for _, value in self._pieces(None, batches)})

    def read(
        self, partitions: PartitionNames = None, batches: PartitionNames = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered by partition or batch."""
        return self._current(self._scan(partitions, batches))

    def matching(self, rows: DataFrame, partitions: PartitionNames = None) -> DataFrame:
        """Return the current rows whose index hash matches that of any row in `rows`.

        `rows` is evaluated twice, so it should be cached or cheap to recompute.
        """
        return self._current(self._scan_for(rows, partitions))

    def replace(
        self,
        batch: str,
        rows: DataFrame,
        partitions: Collection[str],
        batches: PartitionNames = None,
    ) -> None:
        """Remove the existing data from the given partitions and append `rows`.

        If `batches` is given, only data written by those batches is removed. Does nothing if
        `batch` is already committed.
        """
        manifest = deepcopy(self._manifest()) | {"layout": self._layout}
        if batch in manifest["batches"]:
            return
        version = len(manifest["batches"])
        manifest["indexed_from"] = self._indexed_from()
        manifest["batches"].append(batch)
        for old_version, value in self._pieces(partitions, batches):
            manifest["partitions"][value].remove(old_version)
        with files.publishing(self.spark, self._folder(version)) as staging_dir:
            for value in self._write(rows.select(self.columns), staging_dir):
                manifest["partitions"].setdefault(value, []).append(version)
            files.write_text(
                self.spark, f"{staging_dir}/_manifest.json", json.dumps(manifest)
            )
        self._latest = manifest
        logger.info("stored batch %s as version %d of %s", batch, version, self.path)

    def append(self, batch: str, rows: DataFrame) -> None:
        """Append rows as a new batch."""
        self.replace(batch, rows, partitions=())

    def append_missing(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        partitions: PartitionNames,
        batch: str | None = None,
        unique: bool = False,
        on_added: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Insert one row for each key that is not already in the given partitions.

        Rows are deduplicated by taking the minimum of each non-key column. The operation is
        idempotent, so the batch name is optional. Rows with equal `keys` must have equal index
        values. `rows` is evaluated more than once, so it should be cached or cheap to recompute.

        Set `unique` only if `rows` has no duplicate keys. `on_added` is called with the inserted
        rows after the commit, without reading them back from the table.
        """
        matched_df = self._current(self._scan_for(rows, partitions, keys))
        with cached(
            matched_df.select(*keys, lit(True).alias("_stored"))
        ) as existing_keys:
            combined_df = rows.select(self.columns).unionByName(
                existing_keys, allowMissingColumns=True
            )
            with _deduplicate_by_key(
                combined_df, keys, existing_keys if unique else None
            ) as parts:
                unique_df, aggregated_df = (
                    part.filter(col("_stored").isNull()) for part in parts
                )
                with cached(aggregated_df) if on_added else nullcontext():
                    inserts_df = unique_df.unionByName(aggregated_df).select(
                        self.columns
                    )
                    self.append(batch or f"addition {len(self.batches())}", inserts_df)
                    if on_added:
                        on_added(inserts_df)

    def compact(self, max_pieces: int = MAX_PIECES) -> None:
        """Compact the newer segments of each partition with more than `max_pieces` segments.

        A segment is skipped while it is more than twice the size of all newer segments combined,
        so the bulk of a table is rewritten only after it has grown by 50%.
        """
        for value in self.partitions():
            versions = self._manifest()["partitions"][value]
            if len(versions) <= max_pieces:
                continue
            data_dirs = (
                self._data_folder(self._folder(version), value) for version in versions
            )
            sizes = [files.size(self.spark, data_dir) for data_dir in data_dirs]
            start = len(sizes) - 2
            while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
                start -= 1
            batch_names = self.batches()
            batches_to_compact = [batch_names[version] for version in versions[start:]]
            compacted_df = self._condensed(self._scan([value], batches_to_compact))
            self.replace(
                f"compaction {len(batch_names)}",
                compacted_df,
                [value],
                batches_to_compact,
            )

    def superseded(self) -> list[str]:
        """Return the data directories that are no longer referenced, for retention cleanup."""
        active_segments = set(self._pieces(None, None))
        return [
            self._data_folder(self._folder(version), value)
            for version in range(len(self._latest["batches"]))
            for value in self._values_in(self._folder(version))
            if (version, value) not in active_segments
        ]

    def _scan(
        self, partitions: PartitionNames = None, batches: PartitionNames = None
    ) -> DataFrame:
        """Return the stored rows, each with the `version` that wrote it."""
        data_dirs = [
            self._data_folder(self._folder(version), value)
            for version, value in self._pieces(partitions, batches)
        ]
        reader = self.spark.read.schema(self._stored_schema)
        if not data_dirs:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.path).parquet(*data_dirs)

    def _scan_for(
        self, rows: DataFrame, partitions: PartitionNames, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Scan the table, filtering by the key hashes of `rows` if it is indexed.

        The hashes are broadcast to filter before any shuffle, unless there are too many.
        `keys` defaults to the index.
        """
        stored_df = self._scan(partitions)
        versions = [version for version, _ in self._pieces(partitions, None)]
        if not self.index or not versions:
            return stored_df
        row_count, buckets = rows.agg(F.count("*"), collect_set(self._bucket())).first()
        if len(buckets) < INDEX_BUCKETS / 2 and min(versions) >= self._indexed_from():
            buckets_sql = ", ".join(map(str, buckets or ["NULL"]))
            stored_df = stored_df.filter(
                f"_bucket IS NULL OR _bucket IN ({buckets_sql})"
            )
        key_hash = xxhash64(*keys) if keys else self._index_hash()
        lookup_hashes = rows.select(key_hash.alias("_hash")).distinct()
        lookup_hashes = (
            broadcast(lookup_hashes)
            if row_count <= MAX_BROADCAST_KEYS
            else lookup_hashes
        )
        return stored_df.join(lookup_hashes, key_hash == col("_hash"), "left_semi")

    def _index_hash(self) -> Column:
        return xxhash64(*map(expr, self.index))

    def _bucket(self) -> Column:
        return pmod(self._index_hash(), lit(INDEX_BUCKETS)).cast("int")

    def _indexed_from(self) -> int:
        """Return the first version bucketed by the current index. Older versions used another."""
        manifest = self._manifest()
        if manifest.get("layout", {}).get("index") != self.index:
            return len(manifest["batches"])
        return manifest.get("indexed_from", 0)

    def _condensed(self, stored_df: DataFrame) -> DataFrame:
        """Collapse rows from multiple versions into an equivalent single version."""
        return stored_df

    def _current(self, stored_df: DataFrame) -> DataFrame:
        return self._condensed(stored_df).select(self.columns)

    def _write(self, rows: DataFrame, version_dir: str) -> list[str]:
        """Write a version's rows and return the partition values written."""
        bucketed_df = rows.withColumn("_bucket", self._bucket()) if self.index else None
        if self.index and self.partition:
            write_clustered(bucketed_df, version_dir, "_bucket", self.partition)
        elif self.index:
            write_clustered(
                bucketed_df, self._data_folder(version_dir, _UNPARTITIONED), "_bucket"
            )
        elif self.partition:
            write_partitioned(rows, version_dir, self.partition)
        else:
            rows.write.parquet(self._data_folder(version_dir, _UNPARTITIONED))
        return self._values_in(version_dir)

    def _values_in(self, version_dir: str) -> list[str]:
        if self.partition:
            return files.partition_values(self.spark, version_dir, self.partition)
        return [_UNPARTITIONED]

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _data_folder(self, version_dir: str, value: str) -> str:
        return (
            f"{version_dir}/{self.partition}={value}"
            if self.partition
            else f"{version_dir}/rows"
        )

    def _manifest(self) -> dict:
        """Return the cached manifest, reloading it only if a newer version exists."""
        if files.exists(self.spark, self._folder(len(self._latest["batches"]))):
            self._latest = _read_latest_manifest(self.spark, self.path)
        return self._latest

    def _pieces(
        self, partitions: PartitionNames, batches: PartitionNames
    ) -> list[tuple[int, str]]:
        manifest = self._manifest()
        return [
            (version, value)
            for value, versions in manifest["partitions"].items()
            if partitions is None or value in partitions
            for version in versions
            if batches is None or manifest["batches"][version] in batches
        ]


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key. Batches write only inserted or updated rows.

    The latest version of a key supersedes older ones, which remain until compaction removes them.
    Null is a valid key value. A row whose non-key columns are all null is a tombstone that deletes
    its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition: str | None = None,
        index: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, partition, index)
        self.keys = list(keys)
        self._layout["keys"] = self.keys

    def upsert(self, batch: str, rows: DataFrame) -> None:
        """Write one row per key, replacing any existing row with that key."""
        self.append(batch, rows)
        self.compact()

    def merge(
        self,
        batch: str,
        updates_df: DataFrame,
        *aggregates: Column,
        partitions: PartitionNames = None,
    ) -> None:
        """Combine each update with its key's existing row using `aggregates`, then upsert.

        `updates_df` must have one row per key. It is evaluated more than once, so it should be
        cached or cheap to recompute.
        """
        version = len(self.batches())
        versions_df = self._scan_for(updates_df, partitions).unionByName(
            updates_df.select(*self.columns, lit(version).alias("version")),
            allowMissingColumns=True,
        )
        is_changed = (F.max("version") == version).alias("_changed")
        merged_df = (
            self._newest(versions_df, 2).groupBy(self.keys).agg(is_changed, *aggregates)
        )
        self.upsert(batch, merged_df.filter("_changed"))

    def _condensed(self, stored_df: DataFrame) -> DataFrame:
        return self._newest(stored_df, 1)

    def _current(self, stored_df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.columns if name not in self.keys]
        return super()._current(stored_df).dropna("all", subset=value_columns)

    def _newest(self, versions_df: DataFrame, count: int) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(self.keys).orderBy(desc("version"))
        )
        return versions_df.withColumn("_age", version_rank).filter(col("_age") <= count)


def open_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table at `path` using the layout recorded in its manifest."""
    layout = _read_latest_manifest(spark, path)["layout"]
    return (KeyedTable if "keys" in layout else VersionedTable)(spark, path, **layout)
