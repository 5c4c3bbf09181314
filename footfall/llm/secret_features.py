"""Features that distinguish leaked credentials from checksums, placeholders and identifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    try_divide,
)

# Words commonly found in identifiers and placeholders.
DICTIONARY = """
    access account action add admin api app application array auth base body buffer build cache
    call change check class client code config connect content context control count create current
    data date default delete demo detail dummy element enter env error event example factory fake
    field file find first form from function get group handler header here home host image index
    info input insert item key last length level line list load local log main manager map message
    method mock model module name new next none null number object option output page param parse
    password path placeholder private process provider public query read redacted remove replace
    request response result sample save search secret server service session set settings size
    some source start state status store string system table test text the this time todo token
    type undefined update user util value version view window with write your
""".split()

# Prefixes of well-known service credentials, JWTs and private keys.
PREFIXES = (
    "AKIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk_live_",
    "sk-",
    "xoxb-",
    "xoxp-",
    "eyJ",
)
PEM_HEADER_PREFIX = "-----BEGIN"

# Matches the key-value separator in code, config files, URLs and XML.
ASSIGNMENT = r"""(?:["']?\]?[ \t]{0,8}(?:=>|:=|[=:])[ \t]{0,8}["']?|>)"""

_CREDENTIAL_WORDS = "password|passwd|pwd|secret|token|key|credential|auth|bearer"
_HARMLESS_WORDS = (
    r"sha[0-9]|md5|hash|checksum|digest|commit|revision|etag|integrity|id\b|public"
)
_SAMPLE_WORDS = r"\b(example|sample|dummy|fake|placeholder)\b"
_SAMPLE_PATHS = (
    r"(^|[^a-z])(tests?|examples?|samples?|docs?|fixtures?|readme)([^a-z]|$)"
)
_GENERATED_PATHS = r"[.-]lock\b|\.sum$|\.min\.js$|\.svg$"
_SETTINGS_PATHS = (
    r"\.(env|ini|cfg|conf|properties|toml|ya?ml)$|settings|config|credentials"
)
_CALL_OR_INDEX = r"^\W?[A-Za-z_][\w.]*+[(\[]"
_MAX_KEYWORD_DISTANCE = 100


def _match_ratio(value: Column, pattern: str) -> Column:
    """Return the fraction of characters in `value` matched by `pattern`."""
    return 1 - try_divide(length(regexp_replace(value, pattern, "")), length(value))


def _keyword_distance(before: Column, keywords: str) -> Column:
    """Count the alphanumeric characters between the last keyword match and the candidate."""
    suffix = get(regexp_extract_all(before, lit(f"(?is)^.*(?:{keywords})(.*)"), 1), 0)
    return coalesce(
        regexp_count(suffix, lit(r"[\p{L}0-9]")), lit(_MAX_KEYWORD_DISTANCE)
    )


def secret_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build the feature array for a candidate and its context. Null features default to 0."""
    class_runs = regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))
    features = [
        length(value),
        try_divide(class_runs - 1, length(value) - 1),
        _match_ratio(value, r"(.)(?=\1)"),
        _match_ratio(value, "[0-9]"),
        _match_ratio(value, "[A-Z]"),
        _match_ratio(value, "[^A-Za-z0-9]"),
        _match_ratio(value, "[A-Z]?[a-z]{3,}"),
        _match_ratio(lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True))),
        value.rlike(f"^({'|'.join([*PREFIXES, PEM_HEADER_PREFIX])})"),
        value.rlike(_CALL_OR_INDEX),
        lower(path).rlike(_SAMPLE_PATHS),
        lower(path).rlike(_GENERATED_PATHS),
        lower(path).rlike(_SETTINGS_PATHS),
        _keyword_distance(before, _CREDENTIAL_WORDS),
        _keyword_distance(before, _HARMLESS_WORDS),
        before.rlike(rf"(?i)({ASSIGNMENT}|bearer )\z"),
        before.rlike(r"://[^\s/]+:\z") & after.startswith("@"),
        lower(concat_ws(" ", before, after)).rlike(_SAMPLE_WORDS),
    ]
    return array(*(coalesce(feature.cast("double"), lit(0.0)) for feature in features))
