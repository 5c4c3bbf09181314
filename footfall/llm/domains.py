"""Naive Bayes domain classifier for text, trained and applied using only Spark SQL."""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_remove,
    col,
    count_if,
    exp,
    lit,
    pmod,
    posexplode,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from footfall.functions.columns import nested_literal, let
from footfall.llm.rows import text_or_empty

OTHER = "other"
WORD_BUCKETS = 4096


def _word_buckets(text: Column, num_buckets: int) -> Column:
    words = array_remove(split(text, r"[\x20\x09-\x0D]"), "")
    return transform(words, lambda word: pmod(F.hash(word), lit(num_buckets)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _softmax(scores: Column) -> Column:
    exp_scores = transform(scores, lambda score: exp(score - array_max(scores)))
    return let(
        exp_scores, lambda values: transform(values, lambda x: x / _array_sum(values))
    )


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model with a log prior and hashed-word log probabilities for each domain."""

    domains: list[str]
    log_priors: list[float]
    log_shares: list[list[float]]

    def predict(self, text: Column) -> Column:
        """Return a struct of `tokens` (the word count) and per-domain `posteriors`.

        Words are highly correlated, so the log likelihood is divided by sqrt(word count + 1).
        This keeps confidence low for short and mixed texts. A text with no words gets the priors.
        """
        log_priors = nested_literal(self.log_priors, "array<double>")
        domain_log_probs = nested_literal(self.log_shares, "array<array<double>>")

        def classify(words: Column) -> Column:
            def score_domain(log_prior: Column, log_probs: Column) -> Column:
                log_likelihood = aggregate(
                    words, lit(0.0), lambda acc, x: acc + log_probs[x]
                )
                return log_prior + log_likelihood / sqrt(size(words) + 1)

            posteriors = let(
                zip_with(log_priors, domain_log_probs, score_domain), _softmax
            )
            token_count = size(words).cast("bigint")
            return struct(token_count.alias("tokens"), posteriors.alias("posteriors"))

        return let(
            _word_buckets(text, max(map(len, self.log_shares), default=1)), classify
        )


def fit_domain_classifier(
    training_df: DataFrame, domains: Sequence[str], num_buckets: int = WORD_BUCKETS
) -> DomainClassifier:
    """Fit a classifier on the `text` and `domain` columns, without sampling.

    Labels not in `domains` are mapped to `other`. Rows with no label or no words are ignored, as
    are domains with no remaining rows. Only counts per domain and bucket are collected.
    """
    labelled_df = training_df.filter("domain IS NOT NULL")
    domain = when(col("domain").isin(*domains), col("domain")).otherwise(OTHER)
    words = posexplode(_word_buckets(text_or_empty(), num_buckets)).alias(
        "position", "bucket"
    )
    grouped = labelled_df.select(domain.alias("domain"), words).groupBy(
        "domain", "bucket"
    )
    doc_counts = Counter()
    bucket_counts = defaultdict(lambda: [1] * num_buckets)
    for label, bucket, word_count, doc_count in grouped.agg(
        F.count("*"), count_if(col("position") == 0)
    ).collect():
        doc_counts[label] += doc_count
        bucket_counts[label][bucket] += word_count

    def to_log_probs(counts: list[int]) -> list[float]:
        total = sum(counts)
        return [round(math.log(count / total), 3) for count in counts]

    labels = sorted(doc_counts)
    return DomainClassifier(
        labels,
        to_log_probs([doc_counts[label] for label in labels]),
        [to_log_probs(bucket_counts[label]) for label in labels],
    )
