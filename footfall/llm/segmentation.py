"""Unigram word segmentation for concatenated names such as `cheapflightdeals`."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    flatten,
    least,
    lit,
    lower,
    map_from_entries,
    octet_length,
    regexp_extract_all,
    sequence,
    struct,
    substr,
    transform,
    udf,
    when,
)

from footfall.functions.columns import total
from footfall.operators.joins import lookup_join

MAX_WORD_LETTERS = 24
_LETTER_COST = math.log(26)
_SEED_WORD_PROBABILITY = 1e-4


def unigram_counts(df: DataFrame, text: Column) -> DataFrame:
    """Return the `count` of each lowercased `word` in `text` that could appear in a hostname."""
    words = df.select(
        explode(regexp_extract_all(text, lit(r"\p{L}+"), 0)).alias("word")
    )
    is_ascii = octet_length("word") == F.length("word")
    valid_words = words.filter(is_ascii & (octet_length("word") <= MAX_WORD_LETTERS))
    return valid_words.groupBy(lower("word").alias("word")).count()


def viterbi_split(
    name: str, word_probs: Mapping[str, float], oov_prob: float
) -> list[str]:
    """Return the most probable segmentation of `name`. Ties go to the longer last word.

    An out-of-vocabulary segment scores `oov_prob` times the probability of drawing its letters
    uniformly at random.
    """
    oov_cost = -math.log(oov_prob)
    best: list[tuple[float, int]] = [(0.0, 0)]

    def cost(start: int, end: int) -> float:
        prob = word_probs.get(name[start:end])
        return -math.log(prob) if prob else oov_cost + _LETTER_COST * (end - start)

    for end in range(1, len(name) + 1):
        best.append(
            min((best[start][0] + cost(start, end), start) for start in range(end))
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def segment_names(
    names: DataFrame, unigrams: DataFrame, seed_words: Sequence[str] = ()
) -> DataFrame:
    """Segment each distinct, non-empty `name` into `words`. Both inputs are read more than once.

    Substrings of the names are joined to `unigrams`, so a task receives only the words that occur
    in its names and the vocabulary can be of any size. `seed_words` get a minimum probability even
    if they are missing from the vocabulary.
    """
    total_count = unigrams.agg(total("count")).first()[0] + 1
    seed_probs = dict.fromkeys(seed_words, _SEED_WORD_PROBABILITY)
    oov_prob = min(1 / total_count, _SEED_WORD_PROBABILITY)

    def extract_substrings(start: Column) -> Column:
        lengths = sequence(lit(1), least(F.length("name"), lit(MAX_WORD_LETTERS)))
        return transform(lengths, lambda length: substr("name", start, length))

    def segment_name(name: str, counts: dict) -> list[str]:
        probs = {
            word: max(count / total_count, seed_probs.get(word, 0))
            for word, count in counts.items()
        }
        return viterbi_split(name, seed_probs | probs, oov_prob)

    substrings = flatten(
        transform(sequence(lit(1), F.length("name")), extract_substrings)
    )
    names = names.select("name").filter("name != ''").distinct()
    substrings = names.withColumn("word", explode(array_distinct(substrings)))
    joined = lookup_join(
        substrings, unigrams.select("word", "count"), ["word"], how="left"
    )
    entry = when(col("count") > 0, struct("word", "count"))
    joined = joined.groupBy("name").agg(
        map_from_entries(collect_list(entry)).alias("counts")
    )
    words = udf(segment_name, "array<string>", useArrow=True)("name", "counts")
    return joined.select("name", words.alias("words"))
