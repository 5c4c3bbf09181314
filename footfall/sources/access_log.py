"""Parsers for web server access logs in the combined log format.

A *hit* is a line that matches the format, regardless of HTTP status. A malformed timestamp, size
or IP address does not invalidate the line; it only excludes the hit from analyses of that field.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

from footfall.functions import clock, numbers, urls
from footfall.functions.columns import evaluate_once

# The log line regex and its nine capture group names. Text after the user agent is ignored.
LOG_LINE_PATTERN = r'^(\S+) \S+ (\S+) \[([^\]]*)\] "(\S+) (\S+)[^"]*" (\d{3}) (\S+) "([^"]*)" "([^"]*)"'
LOGGED_FIELDS = (
    "remote_addr",
    "remote_user",
    "time_local",
    "method",
    "request",
    "status",
    "body_bytes_sent",
    "http_referer",
    "http_user_agent",
)

# Maps each derived column to its source field and parser.
DERIVED_FIELDS = {
    "url": ("request", urls.page),
    "ts": ("time_local", clock.log_time),
    "body_bytes": (
        "body_bytes_sent",
        lambda column: numbers.parse_integer(column).cast("long"),
    ),
    "referer_domain": ("http_referer", urls.referer_domain),
}


def _extract_groups(fields: Sequence[str]) -> Column:
    """Extract `fields` into an array with one regex match. Its size differs if the match fails."""
    group_indices = [LOGGED_FIELDS.index(name) + 1 for name in fields]
    if len(group_indices) == 1:
        return regexp_extract_all("line", lit(LOG_LINE_PATTERN), group_indices[0])
    replacement = "\n".join(f"${index}" for index in group_indices)
    return split(regexp_replace("line", f"(?s){LOG_LINE_PATTERN}.*", replacement), "\n")


def parse_access_log(
    lines: DataFrame, fields: Sequence[str] = LOGGED_FIELDS
) -> DataFrame:
    """Parse each `line` into `fields` and an `is_valid` flag. Fields are null for invalid lines."""
    is_valid = array_size("_groups").eqNullSafe(len(fields))
    columns = {
        name: when(is_valid, get("_groups", index)) for index, name in enumerate(fields)
    }
    if "status" in columns:
        columns["status"] = columns["status"].try_cast("int")
    with_groups = lines.withColumn("_groups", evaluate_once(_extract_groups(fields)))
    return with_groups.withColumns({"is_valid": is_valid, **columns}).drop("_groups")


def valid_requests(log_df: DataFrame) -> DataFrame:
    """Filter a parsed log to its valid rows."""
    return log_df.filter("is_valid").drop("is_valid")


def with_derived(log_df: DataFrame, *columns: str) -> DataFrame:
    """Add the requested derived columns if missing. Unparseable source fields produce null."""
    for name in columns:
        if name not in log_df.columns:
            source_field, parser = DERIVED_FIELDS[name]
            log_df = log_df.withColumn(name, evaluate_once(parser(source_field)))
    return log_df


def parse_columns(lines: DataFrame, *columns: str) -> DataFrame:
    """Add `is_valid` and the requested logged or derived columns (all by default).

    Parsing dominates the cost of log jobs, so requesting fewer columns is cheaper. Parsing is
    skipped if the input already has all of these columns.
    """
    columns = columns or (*LOGGED_FIELDS, *DERIVED_FIELDS)
    if {"is_valid", *columns} <= set(lines.columns):
        return lines
    derived = [name for name in columns if name in DERIVED_FIELDS]
    source_fields = [
        DERIVED_FIELDS[name][0] if name in derived else name for name in columns
    ]
    return with_derived(
        parse_access_log(lines, list(dict.fromkeys(source_fields))), *derived
    )


def parse_hits(lines: DataFrame, *columns: str) -> DataFrame:
    """Parse valid lines into hits with the requested logged or derived columns (all by default)."""
    return valid_requests(parse_columns(lines, *columns))


def with_request_url(hits: DataFrame) -> DataFrame:
    """Add `url`, the request without its query string."""
    return with_derived(hits, "url")


def referred_requests(hits: DataFrame) -> DataFrame:
    """Add `referer_domain` and filter out direct traffic."""
    return with_derived(hits, "referer_domain").filter(
        col("referer_domain").isNotNull()
    )


def sized_requests(hits: DataFrame) -> DataFrame:
    """Keep hits whose response size is a 32-bit integer and add it as the 64-bit `body_bytes`."""
    return with_derived(hits, "body_bytes").filter(col("body_bytes").isNotNull())


def timed_requests(hits: DataFrame) -> DataFrame:
    """Keep hits with a valid timestamp and add `ts`, `day` and the wall-clock epoch `second`."""
    valid_df = with_derived(hits, "ts").filter(col("ts").isNotNull())
    return valid_df.withColumns(
        {"day": clock.day_of("ts"), "second": clock.to_epoch_seconds("ts")}
    )
