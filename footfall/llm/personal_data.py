"""Detect personal data (PII) by format validation, then by bootstrapping context patterns.

Emails, IP addresses, card numbers and phone numbers that pass strict validation are the seeds. Any
other identifier-like string is a candidate. A mention's patterns combine its surrounding words
with its shape. Patterns and instances (distinct strings) form a bipartite graph over which
confidence is propagated as in Snowball (Agichtein and Gravano, 2000): patterns are scored by the
instances they match, and instances by the patterns that match them. For example, a pattern learned
from "call me on +44 ..." also detects the local number in "call me on 020 ...".

A string that has the full format of a card number or an IP address but fails validation is a
look-alike, such as an order number or a version. Look-alikes act as negative seeds: they are never
reported, and they lower the confidence of contexts they share with PII.

Only hashes of the instances and patterns are shuffled or stored.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    exp,
    explode,
    inline_outer,
    lit,
    log1p,
    sort_array,
    struct,
    transform,
    udf,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from footfall.functions.columns import ColumnOrName
from footfall.llm.rows import (
    PASSTHROUGH_COLUMN,
    pack_passthrough,
    unpack_passthrough,
    text_or_empty,
)
from footfall.llm.words import as_bytes, batch_slices
from footfall.operators.joins import lookup_join
from footfall.storage.scratch import materialize, work_folder

# Seed regexes. A match can only start at the beginning of a run of its first character class, or
# where the last match ended. This keeps the search linear on long runs without changing the result.
_PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PII_KINDS = tuple(_PII_PATTERNS)

# Formats where only the Luhn checksum or the octet range separates PII from a look-alike.
_VALIDATED_PATTERNS = {
    "card": r"[0-9](?:[ -]?[0-9]){15,18}",
    "ip": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
}
_LOOK_ALIKE = "look-alike"

_CANDIDATE_PATTERN = r"""(?ix)
    (?<address> (?<![\w.%+-]) [\w.%+-]++ (?: @ | \ ?[(\[]at[)\]]\ ? )
                [\w-]++ (?: (?: \. | \ ?[(\[]dot[)\]]\ ? ) [\w-]++ )* )
  | (?<number>  (?<![\w:]) [0-9a-f]{1,4} (?: ::?[0-9a-f]{1,4} ){2,7} \b
              | (?<!\w) [+(]? [0-9] (?: (?: \)\ ? | \ ?\( | [\ ./-] )? [0-9] ){5,}+ )
"""
_MENTION_PREFILTER = r"[0-9@]|[(\[][Aa][Tt][)\]]"
_CONTEXT_CHARS = 48
_MENTION_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "instance": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)
_MENTION_LIST_TYPE = from_arrow_type(pa.list_(_MENTION_TYPE))


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and weights for bootstrapping context patterns.

    A pattern's support for a kind is the summed confidence of its instances of that kind. Its
    confidence is support / (support + penalty), where the penalty is the smoothing term `doubt`,
    plus `rival_weight` per instance of another kind and `unknown_weight` per unlabelled instance.
    Patterns that reach `min_support` and `min_pattern` count as independent evidence, and an
    instance is accepted when its confidence reaches `min_instance`.
    """

    passes: int = 3
    min_support: float = 4.0
    min_pattern: float = 0.5
    min_instance: float = 0.7
    doubt: float = 2.0
    rival_weight: float = 2.0
    unknown_weight: float = 0.1


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in value.split("."))
        return all(
            len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets
        )
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    if kind == "card":
        luhn = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def _fails_validation(value: str) -> bool:
    patterns = _VALIDATED_PATTERNS.items()
    return any(
        regex.fullmatch(pattern, value) and not _is_valid(kind, value)
        for kind, pattern in patterns
    )


def _build_mention(
    text: str, start: int, end: int, family: str, kind: str | None
) -> dict:
    """Build a mention record with two patterns per context: one by family and one by shape."""
    sides = (
        text[max(0, start - _CONTEXT_CHARS) : start],
        text[end : end + _CONTEXT_CHARS],
    )
    before, after = (regex.findall(r"\p{L}+", side.lower()) for side in sides)
    contexts = {" ".join([*before[-n:], "{}"]) for n in (1, 2) if before}
    contexts |= {" ".join(["{}", *after[:n]]) for n in (1, 2) if after}
    instance = text[start:end].lower()
    shape = regex.sub("[0-9]", "9", regex.sub(r"\p{L}+", "a", instance))
    slots = f"<{family}>", f"<{shape}>"
    patterns = [context.format(slot) for context in sorted(contexts) for slot in slots]
    return {
        "kind": kind,
        "start": start,
        "end": end,
        "instance": instance,
        "patterns": patterns,
    }


def _find_mentions(text: str) -> Iterator[dict]:
    """Yield the seeds in a text, then the look-alikes and candidates that overlap no seed."""
    seeds = sorted(
        (*match.span(), kind)
        for kind, pattern in _PII_PATTERNS.items()
        for match in regex.finditer(pattern, text)
        if _is_valid(kind, match[0])
    )
    for start, end, kind in seeds:
        yield _build_mention(
            text, start, end, "address" if kind == "email" else "number", kind
        )
    running_max_end = [0, *accumulate((end for _, end, _ in seeds), max)]
    for match in regex.finditer(_CANDIDATE_PATTERN, text):
        if running_max_end[bisect_left(seeds, (match.end(),))] <= match.start():
            kind = _LOOK_ALIKE if _fails_validation(match[0]) else None
            yield _build_mention(text, *match.span(), match.lastgroup, kind)


def _mention_lists(texts: pa.Array) -> pa.Array:
    def process_batch(batch: slice) -> pa.Array:
        decoded = (text.decode(errors="replace") for text in as_bytes(texts[batch]))
        return pa.array(
            [list(_find_mentions(text)) for text in decoded], pa.list_(_MENTION_TYPE)
        )

    return pa.concat_arrays([process_batch(batch) for batch in batch_slices(texts)])


def _row_key() -> Column:
    return struct("doc_id", xxhash64(text_or_empty()).alias("text")).alias("key")


def _extract_mentions(docs: DataFrame) -> DataFrame:
    texts = docs.where(text_or_empty().rlike(_MENTION_PREFILTER))
    mentions = texts.select(
        _row_key(), arrow_udf(_mention_lists, _MENTION_LIST_TYPE)("text").alias("found")
    )
    return mentions.select("key", inline_outer("found")).withColumns(
        {
            "instance": xxhash64("instance"),
            "patterns": transform("patterns", lambda pattern: xxhash64(pattern)),
        }
    )


def _trusted_patterns(
    edges: DataFrame, degrees: DataFrame, labelled: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Score (`pattern`, `kind`) pairs from labelled instances and keep those meeting the thresholds."""
    evidence = lookup_join(edges, labelled, ["instance"]).groupBy("pattern", "kind")
    evidence = evidence.agg(F.sum("confidence").alias("support")).join(
        degrees, "pattern"
    )
    support = col("support")
    total_support = F.sum("support").over(Window.partitionBy("pattern"))
    penalty = (
        config.doubt
        + config.rival_weight * (total_support - support)
        + config.unknown_weight * (col("count") - total_support)
    )
    scored = evidence.withColumn("confidence", support / (support + penalty))
    is_trusted = (support >= config.min_support) & (
        col("confidence") >= config.min_pattern
    )
    return scored.where(is_trusted).select("pattern", "kind", "confidence")


def _classify_instances(
    edges: DataFrame, degrees: DataFrame, patterns: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the most likely `kind` for each `instance` that meets the confidence threshold."""
    noisy_or = 1 - exp(F.sum(log1p(-col("confidence"))))
    per_kind = lookup_join(edges, patterns, ["pattern"], degrees).groupBy(
        "instance", "kind"
    )
    per_kind = per_kind.agg(F.round(noisy_or, 9).alias("confidence"))
    accepted = per_kind.where(col("confidence") >= config.min_instance)
    best = accepted.groupBy("instance").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best.select("instance", "best.kind", "best.confidence")


def _bootstrap_instances(
    mentions: DataFrame, config: BootstrapConfig, scratch_dir: str
) -> DataFrame:
    """Run the bootstrapping passes and return all labelled instances, including the seeds."""
    edges = mentions.select("instance", explode("patterns").alias("pattern")).distinct()
    edges = materialize(edges, scratch_dir)
    degrees = materialize(edges.groupBy("pattern").count(), scratch_dir)
    seeds = mentions.where("kind IS NOT NULL").groupBy("instance")
    seeds = seeds.agg(F.min("kind").alias("kind"), lit(1.0).alias("confidence"))
    seeds = materialize(seeds, scratch_dir)

    inferred, count = seeds.limit(0), 0
    for _ in range(config.passes):
        patterns = _trusted_patterns(edges, degrees, seeds.union(inferred), config)
        classified = _classify_instances(edges, degrees, patterns, config)
        inferred = materialize(classified.join(seeds, "instance", "anti"), scratch_dir)
        previous_count, count = count, inferred.count()
        if count == previous_count:
            break
    return seeds.union(inferred)


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add PII `spans` to each row: an array of `start`, `end`, `kind`, `is_seed` and `confidence`.

    Spans are sorted and use end-exclusive code point offsets. Null or empty texts have no spans.
    IDs may be null or duplicated. Only distinct strings count as evidence, so duplicate texts do
    not affect the result. A string that is a seed anywhere is also detected where adjacent digits
    prevent a format match. Mistyped card numbers are not detected.
    """
    with work_folder(docs.sparkSession) as scratch_dir:
        mentions = materialize(_extract_mentions(docs), scratch_dir).where(
            "start IS NOT NULL"
        )
        seeds = mentions.where("kind IS NOT NULL").withColumn("confidence", lit(1.0))
        candidates = mentions.where("kind IS NULL").drop("kind", "patterns")
        inferred = lookup_join(
            candidates,
            _bootstrap_instances(mentions, config, scratch_dir),
            ["instance"],
        )

        def to_spans(df: DataFrame, is_seed: bool) -> DataFrame:
            span = struct(
                "start", "end", "kind", lit(is_seed).alias("is_seed"), "confidence"
            )
            return df.select("key", span.alias("span"))

        spans = to_spans(seeds, True).union(to_spans(inferred, False))
        spans = spans.where(col("span.kind") != _LOOK_ALIKE).groupBy("key")
        spans = materialize(spans.agg(sort_array(collect_set("span")).alias("spans")))
    joined = docs.select(pack_passthrough(), _row_key()).join(spans, "key", "left")
    return unpack_passthrough(
        joined.select(PASSTHROUGH_COLUMN, coalesce("spans", array()).alias("spans"))
    )


def _mask_text(text: str | None, spans: list | None) -> str | None:
    if not text or not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def mask_spans(text: ColumnOrName = "text", spans: ColumnOrName = "spans") -> Column:
    """Replace each span, or each group of overlapping spans, with a tag such as `<EMAIL>`."""
    return udf(_mask_text, "string", useArrow=True)(text, spans)
