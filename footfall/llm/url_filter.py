"""Allow or block URLs using explicit rules, falling back to a classifier on host and path words.

Hostnames are segmented into words, which are scored with the path words by multinomial naive
Bayes. Word counts and weights are joined as DataFrames, so neither has a size limit.
"""

import math
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    flatten,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from footfall.functions.columns import total
from footfall.llm.rows import PASSTHROUGH_COLUMN, pack_passthrough, unpack_passthrough
from footfall.llm.segmentation import segment_names
from footfall.operators.joins import lookup_join
from footfall.storage.scratch import materialize, work_folder

ALLOW = "allow"
BLOCK = "block"

# Words that mark a host as adult, gambling, pharmacy, piracy, spam or advertising.
SEED_WORDS = tuple("""
    adult escort hentai nude porn porno xxx
    bets betting casino gambling jackpot poker roulette
    cialis pills viagra
    keygen torrent warez
    payday phishing spam
    ads adserver popunder
    """.split())

_URL_KEYS = ["host", "path"]
# A DNS label has at most 63 characters. Longer runs are split into chunks of that size.
_HOST_NAME_PATTERN = "[a-z]{1,63}"


def url_parts(url: Column) -> list[Column]:
    """Extract the ASCII-lowercased `host` and the `path`. Both are empty if there is no `://`."""
    pattern = "://([^/?#]*)([^?#]*)"
    host, path = (coalesce(regexp_extract(url, pattern, n), lit("")) for n in (1, 2))
    return [
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest `rule` that matches the host and path, with its `verdict`."""
    if unknown := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {sorted(unknown)}")
    matches = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        domain, slash, prefix = rule.partition("/")
        in_domain = concat(lit("."), "host").endswith(f".{domain}")
        rule_struct = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        matches.append(
            when(in_domain & col("path").startswith(slash + prefix), rule_struct)
        )
    return coalesce(*matches, lit(None).cast("struct<rule string, verdict string>"))


def _with_url_tokens(
    urls: DataFrame, unigrams: DataFrame, seed_words: Sequence[str]
) -> DataFrame:
    """Add the ordered `host_words`, and `tokens`: the host words followed by the path words."""
    names = posexplode_outer(regexp_extract_all("host", lit(_HOST_NAME_PATTERN), 0))
    names = (
        urls.select("host").distinct().select("host", names.alias("position", "name"))
    )
    names = names.fillna("", "name")
    segmented = lookup_join(
        names, segment_names(names, unigrams, seed_words), ["name"], how="left"
    )
    ordered_words = sort_array(collect_list(struct("position", "words"))).words
    hosts = segmented.groupBy("host").agg(
        flatten(array_compact(ordered_words)).alias("host_words")
    )
    path_words = regexp_extract_all(lower("path"), lit(r"\p{L}+"), 0)
    joined = lookup_join(urls, hosts, ["host"])
    return joined.withColumn("tokens", concat("host_words", path_words))


def _fit_naive_bayes(
    examples: DataFrame, smoothing: float, scratch_dir: str
) -> tuple[float, DataFrame]:
    """Fit on `tokens` and `blocked`; return the prior log odds of blocking and token weights.

    Smoothing pseudocounts are split between the classes in proportion to their size. Otherwise
    every rare word would favour the minority class, even one seen only in the majority class.
    """
    count_exprs = [
        count_if("blocked").alias("n_blocked"),
        count_if(~col("blocked")).alias("n_allowed"),
    ]
    blocked_urls, allowed_urls = examples.agg(*count_exprs).first()
    tokens = examples.select("blocked", explode("tokens").alias("token"))
    counts = materialize(tokens.groupBy("token").agg(*count_exprs), scratch_dir)
    blocked_tokens, allowed_tokens = counts.agg(
        total("n_blocked"), total("n_allowed")
    ).first()
    smoothing_term = 2 * smoothing / max(blocked_tokens + allowed_tokens, 1)
    weight = log(col("n_blocked") / max(blocked_tokens, 1) + smoothing_term)
    weight -= log(col("n_allowed") / max(allowed_tokens, 1) + smoothing_term)
    prior = math.log((blocked_urls + 1) / (allowed_urls + 1))
    return prior, counts.select("token", weight.alias("weight"))


def _with_block_probability(
    tokenized: DataFrame, prior: float, weights: DataFrame
) -> DataFrame:
    tokens = tokenized.select(*_URL_KEYS, explode("tokens").alias("token"))
    tokens = tokens.select(
        xxhash64("host").alias("h"), xxhash64("path").alias("p"), "token"
    )
    scored = (
        lookup_join(tokens, weights, ["token"]).groupBy("h", "p").agg(total("weight"))
    )
    keyed = tokenized.withColumns({"h": xxhash64("host"), "p": xxhash64("path")})
    keyed = keyed.join(scored.toDF("h", "p", "evidence"), ["h", "p"], "left")
    log_odds = prior + coalesce("evidence", lit(0.0))
    probability = F.round(1 / (1 + exp(-log_odds)), 9)
    return keyed.select(*_URL_KEYS, "count", "host_words", probability.alias("p_block"))


def classify_urls(
    pages: DataFrame,
    unigrams: DataFrame,
    rules: Mapping[str, str] | None = None,
    labelled: DataFrame | None = None,
    seed_words: Sequence[str] = SEED_WORDS,
    threshold: float = 0.5,
    smoothing: float = 1.0,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `host_words` and `p_block` to every row of `pages`.

    `unigrams` has the `count` of each `word`. `rules` maps `host/path` to allow or block. A rule
    matches its host and all subdomains by path prefix. The longest match wins, and block wins ties.
    An unmatched `url` is blocked if `p_block` exceeds `threshold`. A URL that is null or has no
    `://` has no tokens, so it gets the prior probability.

    The classifier is trained on the rows of `labelled` with a `url` and a non-null `blocked`. If
    `labelled` is omitted, it is trained on the distinct URLs in `pages`, labelled as blocked when
    the host contains a seed word.
    """
    urls = pages.select(*url_parts(col("url")))
    if labelled is not None:
        labelled = labelled.select(*url_parts(col("url")), "blocked")
        urls = urls.union(labelled.drop("blocked"))
    with work_folder(pages.sparkSession) as scratch_dir:
        urls = materialize(urls.groupBy(*_URL_KEYS).count(), scratch_dir)
        tokenized = materialize(
            _with_url_tokens(urls, materialize(unigrams, scratch_dir), seed_words),
            scratch_dir,
        )
        if labelled is None:
            seeds = lit(list(seed_words)).cast("array<string>")
            examples = tokenized.withColumn(
                "blocked", arrays_overlap("host_words", seeds)
            )
        else:
            examples = tokenized.join(labelled.distinct(), _URL_KEYS)
        scores = materialize(
            _with_block_probability(
                tokenized, *_fit_naive_bayes(examples, smoothing, scratch_dir)
            )
        )

    scored = lookup_join(
        pages.select(pack_passthrough(), *url_parts(col("url"))),
        scores,
        _URL_KEYS,
        scores,
    )
    scored = scored.withColumn("ruling", _longest_matching_rule(rules or {}))
    model_verdict = when(col("p_block") > threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce("ruling.verdict", model_verdict).alias("verdict")
    return unpack_passthrough(
        scored.select(
            PASSTHROUGH_COLUMN,
            *_URL_KEYS,
            "ruling.rule",
            verdict,
            "host_words",
            "p_block",
        )
    )
