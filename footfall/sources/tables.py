"""Schemas and readers for raw tables, stored in a data directory as `<name>.parquet`."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, unix_seconds
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from footfall.functions import clock
from footfall.functions.text import null_if_empty
from footfall.sources.access_log import parse_hits
from footfall.sources.feeds import parse_records
from footfall.sources.ip_ranges import DUMP_SCHEMA, RANGE_SCHEMA
from footfall.storage import files
from footfall.storage.reports import write_lines
from footfall.storage.scratch import work_folder

SCHEMAS = {
    "access_log": "line_id bigint, web_server string, file_date date, line string",
    "ip_ranges": RANGE_SCHEMA,
    "ip_range_updates": f"update_id bigint, change_kind string, {RANGE_SCHEMA}",
    "ip_range_dump": DUMP_SCHEMA,
    "robot_labels": "remote_addr string, is_robot boolean, reviewed_on date",
    "position_feed": "file_date date, line string",
    "network_feed": "file_date date, line string",
    "roaming_feed": "file_date date, line string",
    "stations": "entry_id bigint, loc string, latitude double, longitude double",
    "dwell_lines": "file_date date, line string",
    "text_lines": "file_name string, line string",
    "documents": "doc_id bigint, text string",
}
FEED_TABLES = ("position_feed", "network_feed")
PARQUET = "parquet"
TEXT = "text"
SMALL_FILE_BYTES = 128 * 1024 * 1024


def extract_partition_value(
    column: str, path_col: str = "_metadata.file_path"
) -> Column:
    """Extract a Hive-style `column=value` partition value from `path_col`, or null if absent."""
    return null_if_empty(regexp_extract(path_col, f"/{column}=([^/]*)/", 1))


def load_raw(
    reader: DataFrameReader | DataStreamReader,
    name: str,
    path: str,
    file_format: str = PARQUET,
) -> DataFrame:
    """Load a raw table with its declared schema, using a batch or streaming reader.

    For text files, `line_id` is null, and `file_date` and `web_server` come from the partition
    directories `file_date=<date>` and `web_server=<name>`. Without a date partition, `file_date`
    falls back to the file's modification date in UTC.
    """
    if file_format != TEXT:
        return reader.schema(SCHEMAS[name]).format(file_format).load(path)
    mtime_date = clock.to_day(unix_seconds("_metadata.file_modification_time"))
    columns = {
        "line": col("value"),
        "line_id": lit(None).cast("long"),
        "file_name": col("_metadata.file_name"),
        "file_date": coalesce(
            extract_partition_value("file_date").try_cast("date"), mtime_date
        ),
        "web_server": extract_partition_value("web_server"),
    }
    schema_columns = StructType.fromDDL(SCHEMAS[name]).names
    return reader.text(path).select(
        *(columns[column].alias(column) for column in schema_columns)
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from `data_dir`."""
    return load_raw(spark.read, name, table_path(data_dir, name))


def repartition_small_scan(scan: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a scan of one small file across all cores to avoid processing it in one task."""
    spark = scan.sparkSession
    paths = scan.inputFiles()
    if len(paths) == 1 and files.size(spark, unquote(paths[0])) <= SMALL_FILE_BYTES:
        return scan.repartition(spark.sparkContext.defaultParallelism, partition_key)
    return scan


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw access log, repartitioning if needed for parallel parsing."""
    return repartition_small_scan(read_table(spark, data_dir, "access_log"), "line_id")


def read_hits(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read hits from the access log with the requested logged or derived columns."""
    return parse_hits(read_log(spark, data_dir), *columns)


def read_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw position and network feeds, in that order."""
    return [read_table(spark, data_dir, name) for name in FEED_TABLES]


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from both station feeds."""
    return parse_records(*read_feeds(spark, data_dir))


def delivery_dates(df: DataFrame, *other_dfs: DataFrame) -> list[date]:
    """Return the sorted, distinct `file_date` values across the given raw tables."""
    dates = df.select("file_date")
    for other_df in other_dfs:
        dates = dates.union(other_df.select("file_date"))
    return sorted(row.file_date for row in dates.distinct().collect())


def exclude_deliveries(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Filter out rows whose `file_date` is in `names`, ignoring names not in YYYY-MM-DD format."""
    dates = [
        date.fromisoformat(name)
        for name in names
        if re.fullmatch(r"\d{4}-\d\d-\d\d", name)
    ]
    return df.filter(~col("file_date").isin(dates))


@contextmanager
def as_text_files(spark: SparkSession, data_dir: str, name: str) -> Iterator[str]:
    """Export a raw table's lines to temporary text files and yield their directory."""
    with work_folder(spark) as temp_dir:
        lines = read_table(spark, data_dir, name).select("line").dropna()
        write_lines(lines, col("line"), f"{temp_dir}/{name}")
        yield f"{temp_dir}/{name}"
