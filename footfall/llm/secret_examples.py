"""Synthetic labelled findings for training the secret classifier until reviewed ones exist.

All values are generated from hashes of the row ID and mimic the formats of credentials and common
false positives. None of them is a real credential.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    base64,
    col,
    concat,
    concat_ws,
    initcap,
    inline,
    left,
    lit,
    lower,
    pmod,
    printf,
    regexp_replace,
    repeat,
    right,
    sha2,
    struct,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from footfall.functions.columns import nested_literal
from footfall.llm.secret_features import DICTIONARY, PEM_HEADER_PREFIX, PREFIXES
from footfall.llm.secret_scan import CONTEXT_CHARS, MASK

_CREDENTIAL_NAMES = """
    password passwd pwd secret token key api_key apiKey API_KEY access_token auth_token
    client_secret SECRET_KEY DB_PASSWORD
""".split()
_HARMLESS_NAMES = """
    commit revision sha1 sha256 md5 checksum digest etag integrity id request_id uuid public_key
    name file image version data
""".split()
_ASSIGNMENTS = [
    *["=", " = ", "   = ", '="', ' = "', " = '", '"] = "'],
    *[": ", ":   ", '": "', ': "'],
    *[' := "', "' => '", ">"],
]
_PLACEHOLDERS = [
    MASK,
    "changeme",
    "********",
    "<your-token>",
    "${API_KEY}",
    "{{password}}",
]
# Code fragments cut off where a candidate match ends, using full, truncated or upper-cased words.
_EXPRESSIONS = [
    *["%s(%s)", "%s.%s(", "%.2s(%.3s)", "%.1S.%.3s(", "%.3s(%.1s[0]"],
    *["%s[%s][0]", "%s_%s[:-1]", "%.1S%.3s[%.3s", "%s|%s:10", "{%s!r}"],
]
_PATHS = [
    "",
    "web",
    "forum",
    "src/client.py",
    "app/main.js",
    ".env",
    "config/settings.yaml",
]
_SAMPLE_PATHS = [
    "tests/test_login.py",
    "docs/guide.md",
    "examples/demo.js",
    "README.md",
]
_GENERATED_PATHS = ["package-lock.json", "yarn.lock", "go.sum", "static/app.min.js"]


def _random_int(salt: str, low: int, high: int) -> Column:
    return (pmod(xxhash64("id", lit(salt)), lit(high - low + 1)) + low).cast("int")


def _random_literal(salt: str, choices: Sequence[str]) -> Column:
    return nested_literal(list(choices), "array<string>")[
        _random_int(salt, 0, len(choices) - 1)
    ]


def _random_column(salt: str, *columns: Column | str) -> Column:
    return array(*columns)[_random_int(salt, 0, len(columns) - 1)]


def _random_word(salt: str) -> Column:
    """Pick a dictionary word, possibly reversed to simulate an out-of-vocabulary word."""
    return _random_literal(salt, [*DICTIONARY, *(word[::-1] for word in DICTIONARY)])


def _example_components() -> dict[str, Column]:
    """Build the value, context and path columns, derived deterministically from the row ID."""
    hex_digest = sha2(col("id").cast("string"), 512)
    encoded = regexp_replace(base64(unhex(hex_digest)), r"[\s=]", "")
    alphanumeric = regexp_replace(encoded, "[+/]", "")
    words = [_random_word(f"word {n}") for n in range(4)]
    title_words = [initcap(word) for word in words]
    acronym = upper(left(alphanumeric, _random_int("acronym", 0, 4)))
    assignment = _random_literal("assignment", _ASSIGNMENTS)
    prefix = _random_literal("prefix", PREFIXES)
    body = left(alphanumeric, _random_int("body", 20, 48))
    return {
        "random": _random_column(
            "random",
            left(hex_digest, _random_int("digits", 4, 8) * 8),
            upper(left(hex_digest, _random_int("digits", 4, 8) * 8)),
            regexp_replace(
                hex_digest, "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
            ),
            left(encoded, _random_int("encoded", 24, 80)),
            body,
        ),
        "branded": concat(
            prefix, when(prefix == "AKIA", upper(left(body, lit(16)))).otherwise(body)
        ),
        "key_block": concat(
            lit(f"{PEM_HEADER_PREFIX} PRIVATE KEY-----\n"),
            repeat(encoded, _random_int("lines", 1, 20)),
            lit("\n-----END PRIVATE KEY-----"),
        ),
        "password": left(
            _random_column(
                "symbols", encoded, translate(alphanumeric, "IJOQijoq", "!#$%*?^~")
            ),
            _random_int("password", 8, 18),
        ),
        "placeholder": _random_column(
            "placeholder",
            _random_literal("fixed", _PLACEHOLDERS),
            concat(
                prefix,
                repeat(_random_literal("filler", "xX0"), _random_int("filler", 16, 40)),
            ),
            repeat(_random_literal("filler", "xX0*"), _random_int("filler", 6, 40)),
            upper(concat_ws("_", lit("your"), *words[:2], lit("here"))),
        ),
        "name": _random_column(
            "name",
            concat(words[0], *title_words[1:]),
            concat_ws("_", *words, _random_int("suffix", 1, 2030)),
            concat_ws("/", *words, _random_int("suffix", 1, 2030)),
            concat_ws(".", *words[:2]),
            left(
                regexp_replace(lower(alphanumeric), "[0-9]", ""),
                _random_int("word", 6, 12),
            ),
        ),
        "type_name": concat(
            title_words[0],
            _random_literal("joint", ["", "", "_", "/"]),
            title_words[1],
            acronym,
            title_words[2],
        ),
        "expression": printf(_random_literal("expression", _EXPRESSIONS), *words[:3]),
        "credential": _random_column(
            "credential",
            *[concat(_random_literal("label", _CREDENTIAL_NAMES), assignment)] * 7,
            lit("Authorization: Bearer "),
        ),
        "harmless": _random_column(
            "harmless",
            concat(_random_literal("label", _HARMLESS_NAMES), assignment),
            concat(_random_literal("label", _HARMLESS_NAMES), lit(" ")),
            lit(""),
        ),
        "in_url": concat(
            _random_literal("scheme", ["https://", "postgres://"]), words[0], lit(":")
        ),
        "any_path": _random_literal("path", [*_PATHS, *_PATHS, *_SAMPLE_PATHS]),
        "real_path": _random_literal("path", _PATHS),
        "sample_path": _random_literal("path", _SAMPLE_PATHS),
        "generated_path": _random_literal("path", _GENERATED_PATHS),
    }


# Each case is (value column, preceding context column, path column, is_secret label).
_CASES = [
    ("random", "credential", "any_path", True),
    ("random", "credential", "real_path", True),
    ("branded", "credential", "any_path", True),
    ("branded", "harmless", "any_path", True),
    ("key_block", "harmless", "any_path", True),
    ("password", "credential", "real_path", True),
    ("password", "in_url", "real_path", True),
    ("password", "credential", "sample_path", False),
    ("random", "harmless", "any_path", False),
    ("random", "harmless", "real_path", False),
    ("random", "credential", "generated_path", False),
    ("placeholder", "credential", "any_path", False),
    ("placeholder", "harmless", "any_path", False),
    ("placeholder", "in_url", "any_path", False),
    ("name", "credential", "any_path", False),
    ("name", "harmless", "any_path", False),
    ("type_name", "harmless", "any_path", False),
    ("expression", "credential", "any_path", False),
]


def generate_synthetic_findings(
    spark: SparkSession, n_rows: int = 8000, start_id: int = 0
) -> DataFrame:
    """Generate `n_rows` findings with `value`, `before`, `after`, `path` and `is_secret`.

    Rows are seeded by consecutive IDs beginning at `start_id`.
    """
    components = spark.range(start_id, start_id + n_rows, numPartitions=1).withColumns(
        _example_components()
    )
    prose = concat_ws(
        " ", *(_random_literal(f"prose {n}", DICTIONARY) for n in range(5))
    )

    def build_finding(
        value_col: str, context_col: str, path_col: str, is_secret: bool
    ) -> Column:
        after = concat(lit("@" if context_col == "in_url" else " "), col("prose"))
        return struct(
            col(value_col).alias("value"),
            right(concat_ws(" ", "prose", context_col), lit(CONTEXT_CHARS)).alias(
                "before"
            ),
            left(after, lit(CONTEXT_CHARS)).alias("after"),
            col(path_col).alias("path"),
            lit(is_secret).alias("is_secret"),
        )

    finding = _random_column("case", *(build_finding(*case) for case in _CASES))
    return components.withColumn("prose", prose).select(inline(array(finding)))
