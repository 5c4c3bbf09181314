"""Jobs that merge deliveries into stored tables, one `file_date` at a time.

Each table tracks its committed deliveries. A rerun skips those and resumes from the first new or
unfinished one. Raw lines are parsed once, regardless of how many deliveries are pending.

A delivery must be complete when it is first ingested. Its line count and checksum are saved in a
manifest, and a run that finds different lines for that date fails before merging anything.
Deliveries that have been merged may be moved out of the source.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, xxhash64

from footfall.incremental.mobility import DailyDwell
from footfall.incremental.weblog import DailyPageStats, VisitorProfiles
from footfall.sources.access_log import parse_hits
from footfall.sources.feeds import parse_records
from footfall.sources.tables import exclude_deliveries
from footfall.storage import files


def _validate_delivery_manifests(output: str, *tables: DataFrame) -> None:
    """Raise if a delivery differs from its manifest, then write manifests for new deliveries."""
    spark = tables[0].sparkSession
    manifest_dir = f"{output}/receipts"
    lines = reduce(
        DataFrame.union, (table.select("file_date", "line") for table in tables)
    )
    checksum = F.sum(xxhash64("line").cast("decimal(38, 0)"))
    manifest = concat_ws(" lines with the checksum ", count("*"), checksum)
    actual = dict(
        lines.groupBy(col("file_date").cast("string")).agg(manifest).collect()
    )
    known_dates = actual.keys() & files.partition_values(
        spark, manifest_dir, "file_date"
    )
    for file_date in sorted(known_dates):
        if (
            expected := files.read_text(spark, f"{manifest_dir}/file_date={file_date}")
        ) != actual[file_date]:
            raise ValueError(
                f"the delivery of {file_date} had {expected} when it was taken, and now has "
                f"{actual[file_date]}; deliver further lines under a new date"
            )
    for file_date in actual.keys() - known_dates:
        with files.publishing(
            spark, f"{manifest_dir}/file_date={file_date}"
        ) as staging_path:
            files.write_text(spark, staging_path, actual[file_date])


def _upsert_hits(
    raw_log: DataFrame, output: str, table_cls: type[DailyPageStats | VisitorProfiles]
) -> DataFrame:
    _validate_delivery_manifests(output, raw_log)
    target = table_cls(raw_log.sparkSession, output)
    pending = exclude_deliveries(raw_log, target.table.batches())
    target.apply_deliveries(parse_hits(pending, *target.HIT_COLUMNS))
    return target.read()


def upsert_daily_page_stats(raw_log: DataFrame, output: str) -> DataFrame:
    """Merge pending log deliveries into the daily page stats and return the updated table."""
    return _upsert_hits(raw_log, output, DailyPageStats)


def upsert_visitor_profiles(raw_log: DataFrame, output: str) -> DataFrame:
    """Merge pending log deliveries into the visitor profiles and return the updated table."""
    return _upsert_hits(raw_log, output, VisitorProfiles)


def upsert_daily_dwell(
    positions: DataFrame, accesses: DataFrame, output: str
) -> DataFrame:
    """Merge both feeds' pending deliveries into daily dwell times and return the updated table."""
    _validate_delivery_manifests(output, positions, accesses)
    dwell = DailyDwell(positions.sparkSession, output)
    pending = [
        exclude_deliveries(feed, dwell.table.batches())
        for feed in (positions, accesses)
    ]
    dwell.apply_deliveries(parse_records(*pending))
    return dwell.read()
