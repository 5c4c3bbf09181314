"""Readers and writers for IP range geolocation lookups, including binary dump decoding."""

from typing import NamedTuple

from pyspark.errors import IllegalArgumentException, SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    length,
    lit,
    regexp_replace,
    when,
)

from footfall.functions import ipv4
from footfall.functions.columns import evaluate_once
from footfall.functions.text import empty_if_null
from footfall.session import temporary_settings
from footfall.storage import files
from footfall.storage.scratch import materialize

RANGE_SCHEMA = "begin_ip string, end_ip string, country string, area string"
DUMP_SCHEMA = (
    "record_id bigint, begin_bytes binary, end_bytes binary, charset_name string, "
    "country_bytes binary, area_bytes binary"
)
LOOKUP_FORMATS = ("csv", "parquet", "dump")

# Charsets recognized in a dump. Any other charset name falls back to UTF-8.
LEGACY_CHARSETS = ("GBK", "ISO-8859-1")
_LEGACY_CHARSET_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}
_STRICT_DECODING_SETTINGS = _LEGACY_CHARSET_SETTINGS | {
    "spark.sql.legacy.codingErrorAction": "false"
}
_CSV_DIALECT = {
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class LookupFile(NamedTuple):
    """The path, encoding and format of an IP range lookup. See `read_ip_ranges`."""

    path: str
    encoding: str = "UTF-8"
    file_format: str | None = None


def _read_csv(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    # Validate the encoding first, because the CSV reader silently replaces undecodable bytes.
    try:
        with temporary_settings(spark, _STRICT_DECODING_SETTINGS):
            decoded_length = length(decode("content", encoding))
            spark.read.format("binaryFile").load(path).agg(
                F.sum(decoded_length)
            ).first()
    except (IllegalArgumentException, SparkRuntimeException) as error:
        raise ValueError(
            f"the address lookup at {path} is not {encoding} text"
        ) from error
    # The reader also checks the charset at execution time, so materialize while the settings apply.
    with temporary_settings(spark, _LEGACY_CHARSET_SETTINGS):
        reader = spark.read.schema(RANGE_SCHEMA).options(
            encoding=encoding, **_CSV_DIALECT
        )
        return materialize(reader.csv(path))


def _read_dump(spark: SparkSession, path: str) -> DataFrame:
    decoded = decode_range_dump(spark.read.schema(DUMP_SCHEMA).parquet(path)).drop(
        "is_sound"
    )
    # Collapse runs of U+FFFD, because decoders differ in how many they emit for malformed bytes.
    normalized = {
        name: regexp_replace(name, "\ufffd+", "\ufffd") for name in ("country", "area")
    }
    return materialize(decoded.withColumns(normalized))


def read_ip_ranges(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-8",
    file_format: str | None = None,
) -> DataFrame:
    """Read IP ranges from headerless `csv`, `parquet` or a vendor's binary `dump`.

    The format defaults to Parquet for paths ending in `.parquet` and to CSV otherwise. Raises an
    error if the lookup is missing, does not match `encoding`, or has rows but no valid range.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no address lookup at {path}")
    file_format = file_format or (
        "parquet" if path.rstrip("/").endswith(".parquet") else "csv"
    )
    if file_format == "parquet":
        ranges = spark.read.schema(RANGE_SCHEMA).parquet(path)
    elif file_format == "csv":
        ranges = _read_csv(spark, path, encoding)
    elif file_format == "dump":
        ranges = _read_dump(spark, path)
    else:
        raise ValueError(
            f"a lookup's format is one of {LOOKUP_FORMATS}, not {file_format}"
        )
    if (
        with_numeric_bounds(ranges).filter(is_valid_range()).isEmpty()
        and not ranges.isEmpty()
    ):
        raise ValueError(
            f"the address lookup at {path}, read as {file_format}, has no sound range"
        )
    return ranges


def read_lookup(spark: SparkSession, lookup: LookupFile | str) -> DataFrame:
    """Read IP ranges from a `LookupFile` or a path. See `read_ip_ranges`."""
    return read_ip_ranges(
        spark, *(LookupFile(lookup) if isinstance(lookup, str) else lookup)
    )


def write_ip_ranges(ranges: DataFrame, path: str, encoding: str = "UTF-8") -> None:
    """Write IP ranges in the CSV format expected by `read_ip_ranges`."""
    with temporary_settings(ranges.sparkSession, _LEGACY_CHARSET_SETTINGS):
        ranges.write.options(encoding=encoding, **_CSV_DIALECT).csv(path)


def with_numeric_bounds(ranges: DataFrame) -> DataFrame:
    """Add `begin_num` and `end_num` (null if malformed). Null locations become empty strings."""
    filled = ranges.withColumns(
        {"country": empty_if_null("country"), "area": empty_if_null("area")}
    )
    return filled.select(
        "*",
        evaluate_once(ipv4.to_number("begin_ip")).alias("begin_num"),
        evaluate_once(ipv4.to_number("end_ip")).alias("end_num"),
    )


def is_valid_range() -> Column:
    """Return a predicate that is true when both bounds are non-null and `begin_num <= end_num`."""
    return (col("begin_num") <= col("end_num")).eqNullSafe(True)


def _decode_bytes(column: str) -> Column:
    charset_cases = [
        when(col("charset_name").rlike(rf"(?i)^{charset}\z"), decode(column, charset))
        for charset in LEGACY_CHARSETS
    ]
    return coalesce(*charset_cases, decode(column, "UTF-8"), lit(""))


def decode_range_dump(dump: DataFrame) -> DataFrame:
    """Decode binary IP range records to text. Undecodable bytes become U+FFFD."""
    with_bounds = dump.withColumns(
        {
            "begin_num": ipv4.from_bytes("begin_bytes"),
            "end_num": ipv4.from_bytes("end_bytes"),
        }
    )
    # `decode` captures these settings at analysis time.
    with temporary_settings(dump.sparkSession, _LEGACY_CHARSET_SETTINGS):
        return with_bounds.select(
            "record_id",
            ipv4.to_text("begin_num").alias("begin_ip"),
            ipv4.to_text("end_num").alias("end_ip"),
            _decode_bytes("country_bytes").alias("country"),
            _decode_bytes("area_bytes").alias("area"),
            is_valid_range().alias("is_sound"),
        )
