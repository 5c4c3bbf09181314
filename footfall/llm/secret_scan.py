"""Detect and mask leaked credentials using only Spark SQL expressions.

A high-recall regex extracts candidates, and a random forest filters out false positives. The
forest is trained on labelled findings with the same columns as the `scan_secrets` output, so
reviewed results can be reused as training data.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    left,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from footfall.functions.columns import ColumnOrName, as_column, let
from footfall.llm.forest import Forest, fit_forest
from footfall.llm.secret_features import ASSIGNMENT, secret_features

MAX_TRAINING_FINDINGS = 200_000
CONTEXT_CHARS = 40
MASK = "<SECRET>"

# Matches a private key, a value assigned to a credential name, a password in a URL, or a long token
# that is not a plain word. An assigned value ends before the next URL parameter or a closing tag.
# Possessive quantifiers keep matching linear in the text length.
_CANDIDATE_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:[^-]++|-(?!----))*+-----END [A-Z ]++-----",
        r"""(?<=[=:>"' \t])(?=\S{6})(?<=[=:>][ \t]{0,8}["']?)"""
        rf"(?<=(?i:password|passwd|pwd|secret|token|key){ASSIGNMENT})"
        r"""[^\s"',;=>](?:[^\s"',;&<]|&(?!\w{1,32}=)|<(?!/)){5,}+""",
        r"(?<=:)(?<=://[^\s/:@]{0,40}:)[^\s/@]{3,}+(?=@)",
        r"(?<![\w+/-])(?=[\w+/-]{20})(?=AKIA|[\w+/-]*?(?:[0-9]|[a-z][A-Z]))"
        r"(?:eyJ[\w-]++(?:\.[\w-]++)*+|[\w+/-]++={0,2})",
    ]
)


def fit_secret_forest(
    findings: DataFrame,
    trees: int = 40,
    depth: int = 9,
    max_rows: int = MAX_TRAINING_FINDINGS,
) -> Forest:
    """Fit a forest on findings with `value`, `before`, `after`, `path` and an `is_secret` label.

    Unlabelled rows are ignored. At most `max_rows` labelled rows are sampled by hash.
    """
    input_cols = [col(name) for name in ("value", "before", "after", "path")]
    labelled = findings.select(*input_cols, "is_secret").filter("is_secret IS NOT NULL")
    sampled = labelled.orderBy(xxhash64(*labelled.columns)).limit(max_rows)
    examples = sampled.select(
        secret_features(*input_cols).alias("features"), "is_secret"
    )
    return fit_forest(examples.toDF("features", "label"), trees, depth)


def _transform_candidates(
    text: Column,
    path: Column,
    forest: Forest,
    transform_fn: Callable[[Column, Column], Column],
) -> Column:
    """Score candidates and return `transform_fn(findings, gaps)`, or null if there are none.

    `gaps` holds the text segments before, between and after the findings.
    """

    def score_finding(finding: Column) -> Column:
        features = secret_features(
            finding["value"], finding["before"], finding["after"], path
        )
        return finding.withField("p_secret", let(features, forest.probability))

    def process_matches(values: Column, gaps: Column) -> Column:
        def build_finding(value: Column, index: Column) -> Column:
            return struct(
                value.alias("value"),
                right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
                (length(gaps[index]) + length(value)).alias("stride"),
            )

        return transform_fn(
            transform(transform(values, build_finding), score_finding), gaps
        )

    def process_if_nonempty(values: Column) -> Column:
        result = let(
            split(text, _CANDIDATE_PATTERN), lambda gaps: process_matches(values, gaps)
        )
        return when(size(values) > 0, result)

    return let(
        regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 0), process_if_nonempty
    )


def _path_column(path: ColumnOrName | None) -> Column:
    return (lit(None) if path is None else as_column(path)).cast("string")


def scan_secrets(
    docs: DataFrame,
    forest: Forest,
    path: ColumnOrName | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate: `doc_id`, `path`, `start`, `end`, `value`, `before`, `after`,
    `p_secret` and `is_secret`, which is true when `p_secret >= threshold`.

    `path` is the document's source path and may be null. Offsets are in code points, end exclusive.
    Null or empty text has no candidates. IDs may be null, and duplicate rows are reported once.
    """
    findings = _transform_candidates(
        col("text"), _path_column(path), forest, lambda scored, _: scored
    )
    row_key = struct(
        "doc_id", _path_column(path).alias("path"), xxhash64("text").alias("text")
    )
    # An outer explode stops Catalyst from inferring a filter that would scan each text again.
    exploded = docs.select(
        row_key.alias("row"), posexplode_outer(findings).alias("place", "found")
    )
    exploded = (
        exploded.filter("place IS NOT NULL")
        .distinct()
        .select("row", "place", "found.*")
    )
    end = F.sum("stride").over(Window.partitionBy("row").orderBy("place"))
    return exploded.select(
        "row.doc_id",
        "row.path",
        (end - length("value")).alias("start"),
        end.alias("end"),
        "value",
        "before",
        "after",
        "p_secret",
        (col("p_secret") >= threshold).alias("is_secret"),
    )


def mask_secrets(
    docs: DataFrame,
    forest: Forest,
    path: ColumnOrName | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each secret that `scan_secrets` would report in `text` with `<SECRET>`.

    All rows and other columns are preserved, and null text stays null. No shuffle is required.
    """

    def mask_value(finding: Column) -> Column:
        return when(finding["p_secret"] >= threshold, MASK).otherwise(finding["value"])

    def rebuild_text(findings: Column, gaps: Column) -> Column:
        parts = zip_with(
            gaps, findings, lambda gap, finding: concat_ws("", gap, mask_value(finding))
        )
        return array_join(parts, "")

    masked = _transform_candidates(
        col("text"), _path_column(path), forest, rebuild_text
    )
    return docs.withColumn("text", coalesce(masked, "text"))
