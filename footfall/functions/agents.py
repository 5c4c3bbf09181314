"""User-agent parsing.

Well-known products are matched by name. Any other user agent is parsed by its structure,
`Product/version (device; system version; ...)`, so new clients get their own families.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

from footfall.functions.columns import ColumnOrName, as_column
from footfall.functions.text import null_if_empty

UNKNOWN = "unknown"

# Regex pattern for each family. The first match wins, because user agents also include
# tokens of the browsers they are derived from.
BROWSERS = {
    "Edge": r"\bEdg(?:e|A|iOS)?/",
    "Opera": r"\b(?:OPR|Opera)\b",
    "Firefox": r"\b(?:Firefox|FxiOS)/",
    "Chrome": r"\b(?:Chrome|CriOS)/",
    "Safari": r"\bSafari/",
    "Internet Explorer": r"\b(?:MSIE |Trident/)",
}
OPERATING_SYSTEMS = {
    "Windows": r"\bWindows\b",
    "Android": r"\bAndroid\b",
    "iOS": r"\b(?:iPhone|iPad|iPod)\b",
    "macOS": r"\b(?:Macintosh|Mac OS X)\b",
    "ChromeOS": r"\bCrOS\b",
    "Linux": r"\bLinux\b",
}
ROBOT_WORDS = ("bot", "spider", "crawler", "slurp", "curl", "wget")
ROBOT = rf"(?<![\w-])([\w-]*(?:{'|'.join(ROBOT_WORDS)}))\b"
DEVICES = {
    "robot": ROBOT,
    "tablet": r"\b(?:tablet|iPad)\b|\bAndroid\b(?!.*\bMobile\b)",
    "phone": r"phone\b|\b(?:mobile|iPod)\b",
    "desktop": r"\b(?:desk|desktop|Windows|Macintosh|X11)\b",
}
VERSIONED_PLATFORM = r"[(;] *(\p{L}[\p{L} ]*?) \d"


def _first_match(agent: ColumnOrName, patterns: Mapping[str, str]) -> list[Column]:
    agent = as_column(agent)
    return [
        when(agent.rlike(f"(?i){pattern}"), name) for name, pattern in patterns.items()
    ]


def _first_token(agent: ColumnOrName) -> Column:
    return null_if_empty(substring_index(substring_index(ltrim(agent), " ", 1), "/", 1))


def product(agent: ColumnOrName) -> Column:
    """Extract the leading product name, preserving case, or return `-` if there is none."""
    return coalesce(_first_token(agent), lit("-"))


def has_robot_keyword(agent: ColumnOrName) -> Column:
    """Check whether a user agent contains a robot keyword. Cheap enough to run on every hit."""
    agent_lower = lower(agent)
    return reduce(or_, (agent_lower.contains(word) for word in ROBOT_WORDS))


def browser_family(agent: ColumnOrName) -> Column:
    """Extract the browser or robot name, without its version."""
    robot_name = initcap(null_if_empty(regexp_extract(agent, f"(?i){ROBOT}", 1)))
    product_name = initcap(nullif(_first_token(agent), lit("-")))
    return coalesce(
        robot_name, *_first_match(agent, BROWSERS), product_name, lit(UNKNOWN)
    )


def system_family(agent: ColumnOrName) -> Column:
    """Extract the operating system name, without its version."""
    platform_name = initcap(null_if_empty(regexp_extract(agent, VERSIONED_PLATFORM, 1)))
    return coalesce(
        *_first_match(agent, OPERATING_SYSTEMS), platform_name, lit(UNKNOWN)
    )


def device_family(agent: ColumnOrName) -> Column:
    """Classify the device as `robot`, `tablet`, `phone`, `desktop` or `unknown`."""
    return coalesce(*_first_match(agent, DEVICES), lit(UNKNOWN))
