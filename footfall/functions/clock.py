"""Parsing and arithmetic for timezone-naive timestamps.

Logged times have no time zone, so they are `timestamp_ntz`. Spark's `date_trunc`, `date_format`
and `timestampdiff` convert such values through the session time zone, which shifts times in the
daylight saving gap. All arithmetic therefore uses *epoch seconds*: the count of wall-clock
seconds since 1970-01-01 00:00:00.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    date_sub,
    expr,
    find_in_set,
    floor,
    hour,
    lit,
    lpad,
    weekday,
    when,
    year,
)

from footfall.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 3600
DAY = 86400

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
LOG_TIME = rf"^\d\d/[A-Z][a-z][a-z]/{_YEAR}:{_TIME_OF_DAY}(?: |\z)"
FEED_TIME = rf"^{_YEAR}-\d\d-\d\d {_TIME_OF_DAY}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def log_time(text: ColumnOrName) -> Column:
    """Parse `dd/MMM/yyyy:HH:mm:ss`, ignoring anything after a space; return null if invalid."""
    text = as_column(text)
    month = find_in_set(text.substr(4, 3), lit(",".join(MONTHS))).cast("string")
    date = concat_ws("-", text.substr(8, 4), month, text.substr(1, 2))
    iso = concat_ws(" ", date, text.substr(13, 8))
    return when(text.rlike(LOG_TIME), iso.try_cast("timestamp_ntz"))


def parse_feed_time(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` strictly; return null if invalid."""
    text = as_column(text)
    return when(text.rlike(FEED_TIME), text.try_cast("timestamp_ntz"))


def to_epoch_seconds(ts: ColumnOrName) -> Column:
    """Convert a timestamp, or a date at midnight, to epoch seconds."""
    return (as_column(ts).cast("timestamp_ntz") - expr(_EPOCH)).cast("long")


def from_epoch_seconds(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a `timestamp_ntz`."""
    return expr(_EPOCH) + as_column(epoch_seconds).cast("interval second")


def period_index(epoch_seconds: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period that contains `epoch_seconds`."""
    return floor(as_column(epoch_seconds) / period_seconds)


def period_start(epoch_seconds: ColumnOrName, period_seconds: int) -> Column:
    """Truncate epoch seconds to the start of their fixed-length period."""
    return period_index(epoch_seconds, period_seconds) * period_seconds


def to_day(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a date."""
    return date_from_unix_date(period_index(epoch_seconds, DAY))


def day_of(ts: ColumnOrName) -> Column:
    """Return the date of a timestamp."""
    return as_column(ts).cast("date")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return weekday(day) >= 5


def hour_label(ts: ColumnOrName) -> Column:
    """Format a timestamp as `yyyyMMddHH`."""
    day = day_of(ts)
    digits = ((year(day).cast("long") * 100 + F.month(day)) * 100 + F.day(day)) * 100
    return lpad((digits + hour(ts)).cast("string"), 10, "0")
