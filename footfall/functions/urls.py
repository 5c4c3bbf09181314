"""Lenient parsing of requests and referrers. Logged URLs are too dirty for a strict URL parser."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substr,
    substring_index,
    transform,
    trim,
    try_url_decode,
    when,
)

from footfall.functions.columns import ColumnOrName, as_column
from footfall.functions.text import ascii_lower, null_if_empty

HOST = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?([^/:?#]*)"
SEARCH_PARAMETER = r"^[^?#]*\?(?:[^#]*?&)??q=([^&#]*)"
INVALID_PERCENT_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"
DIRECT = "-"


def page(request: ColumnOrName) -> Column:
    """Strip the query string from a request. A request starting with `?` is returned unchanged."""
    request = as_column(request)
    return when(request.startswith("?"), request).otherwise(
        substring_index(request, "?", 1)
    )


def host(url: ColumnOrName) -> Column:
    """Extract the host from a URL with an optional scheme, preserving case; null if missing."""
    return null_if_empty(regexp_extract(url, HOST, 1))


def referer_domain(referer: ColumnOrName) -> Column:
    """Extract the referrer host; null for direct traffic."""
    return nullif(host(referer), lit(DIRECT))


def same_origin_path(url: ColumnOrName, origin: str) -> Column:
    """Extract the path of a URL on `origin`, without query or fragment; null for other URLs."""
    url = as_column(url)
    relative_url = substr(url, lit(len(origin) + 1))
    path = substring_index(substring_index(relative_url, "?", 1), "#", 1)
    return when(url.startswith(f"{origin}/"), path)


def folder(path: ColumnOrName) -> Column:
    """Return the path up to and including its last slash."""
    return left(path, length(path) - length(substring_index(path, "/", -1)))


def ancestor_folders(path: ColumnOrName) -> Column:
    """Return every path prefix that ends with a slash, shortest first."""
    parts = split(path, "/")
    return transform(
        F.slice(parts, 1, size(parts) - 1),
        lambda _, i: concat(array_join(F.slice(parts, 1, i + 1), "/"), lit("/")),
    )


def search_parameter(referer: ColumnOrName) -> Column:
    """Extract a referrer's first `q` parameter, still URL-encoded; null if missing or empty."""
    referer = as_column(referer)
    return when(
        referer.contains("q="),
        null_if_empty(regexp_extract(referer, SEARCH_PARAMETER, 1)),
    )


def search_phrase(encoded: ColumnOrName) -> Column:
    """URL-decode and lowercase a form value and normalize its spaces; null if empty or invalid."""
    encoded = as_column(encoded)
    # The decoder turns invalid UTF-8 into U+FFFD, so mask existing ones to avoid false positives.
    masked = regexp_replace(encoded, f"(?i)%EF%BF%BD|{REPLACEMENT_CHARACTER}", "x")
    is_invalid = encoded.rlike(INVALID_PERCENT_ESCAPE) | try_url_decode(
        masked
    ).contains(REPLACEMENT_CHARACTER)
    normalized = trim(regexp_replace(ascii_lower(try_url_decode(encoded)), " +", " "))
    return when(~is_invalid, null_if_empty(normalized))
