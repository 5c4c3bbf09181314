"""IPv4 address conversions for dotted-decimal strings, bytes and unsigned 32-bit integers."""

from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat_ws,
    conv,
    get,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    split,
    substring_index,
    when,
)

from footfall.functions import numbers
from footfall.functions.columns import ColumnOrName, as_column

_OCTET = r"(?:[01]?\d?\d|2[0-4]\d|25[0-5])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
_OCTET_SHIFTS = (24, 16, 8, 0)


def is_well_formed(text: ColumnOrName) -> Column:
    """Check for four dot-separated octets of one to three digits, each at most 255."""
    return as_column(text).rlike(IPV4_PATTERN)


def to_number(text: ColumnOrName) -> Column:
    """Convert a dotted-decimal address to an integer; return null if it is malformed."""
    octets = [
        substring_index(substring_index(text, ".", n), ".", -1) for n in (1, 2, 3, 4)
    ]
    a, b, c, d = (
        shiftleft(o.try_cast("long"), shift) for o, shift in zip(octets, _OCTET_SHIFTS)
    )
    return when(is_well_formed(text), a + b + c + d)


def to_number_leniently(text: ColumnOrName) -> Column:
    """Convert any string to an integer address, matching the lenient parsing of legacy tools.

    Empty parts are skipped, each part is masked to its low eight bits, and all octets from the
    first missing or unparseable part onward are zero: `300..1.x.4` parses as 44.1.0.0.
    """
    parts = array_remove(split(text, r"\."), "")
    octets = [
        shiftleft(
            numbers.parse_integer(get(parts, index)).bitwiseAND(255).cast("long"), shift
        )
        for index, shift in enumerate(_OCTET_SHIFTS)
    ]
    reversed_prefix_sums = list(accumulate(octets))[::-1]
    return coalesce(*reversed_prefix_sums, lit(0))


def from_bytes(raw_bytes: ColumnOrName) -> Column:
    """Convert four big-endian bytes to an integer; return null for any other length."""
    return when(
        octet_length(raw_bytes) == 4, conv(F.hex(raw_bytes), 16, 10).cast("long")
    )


def to_text(number: ColumnOrName) -> Column:
    """Format an integer address in dotted-decimal notation, without leading zeros."""
    octets = [
        shiftright(number, shift).bitwiseAND(255).cast("string")
        for shift in _OCTET_SHIFTS
    ]
    return when(as_column(number).isNotNull(), concat_ws(".", *octets))
