"""Score document quality with weak supervision, combining weighted votes from noisy rules.

Each rule labels a document good or bad, or abstains. Expectation-maximisation estimates each
rule's accuracy on good and on bad documents from the votes alone (Dawid and Skene, 1979).
Documents are filtered on the posterior probability of being good, so no single rule has a veto.

The texts are scanned once. Fitting needs only the document count per vote pattern, and there are
at most 3 ** n_rules patterns regardless of corpus size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, exp, expr, lit, when

from footfall.llm.batches import limit_arrow_batch_size
from footfall.llm.rows import (
    PASSTHROUGH_COLUMN,
    pack_passthrough,
    select_passthrough,
    unpack_passthrough,
    text_or_empty,
)
from footfall.llm.words import (
    Words,
    as_bytes,
    ngram_hashes,
    group_indices,
    offsets_in_group,
    batch_slices,
    split_words,
)
from footfall.storage.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_RULES = 12

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_ended_lines",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_lettered_words",
    "n_top_word",
)

# UTF-8 byte classes. A non-ASCII character counts as one letter, identified by its leading byte.
_SYMBOLS = list(b"#*$%&|<>")
_DIGITS = list(b"0123456789")
_CAPITALS = list(range(ord("A"), ord("Z") + 1))
_LETTERS = [*_CAPITALS, *range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
_WORD_CHARS = [
    *range(0x09),
    *range(0x0E, 0x20),
    *range(0x21, 0x80),
    *range(0xC0, 0x100),
]
_IS_LETTER = np.isin(np.arange(0x100), _LETTERS)
_SENTENCE_ENDS = tuple(mark.encode() for mark in '.!?"”»。')

# Priors for rule accuracy on good and on bad documents, and for the fraction of good documents.
# Each rule detects only one type of defect, so it passes most bad documents.
_PRIOR_ACCURACY = np.array([[0.98], [0.4]])
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_WEIGHT = 0.02


@dataclass(frozen=True)
class QualityRule:
    """A labelling function based on `measure`, a SQL expression over the signals.

    Votes good within the `good` range and bad outside the `fair` range. Abstains in between, or
    when the measure is null.
    """

    name: str
    measure: str
    good: tuple[float, float]
    fair: tuple[float, float]

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad and 0 to abstain."""
        measure = expr(self.measure)
        is_bad = ~measure.between(*self.fair)
        return when(measure.between(*self.good), 1).when(is_bad, -1).otherwise(0)


RULES = (
    QualityRule(
        "symbols", "try_divide(n_symbols, n_words)", good=(0, 0.02), fair=(0, 0.1)
    ),
    QualityRule(
        "letters", "try_divide(n_letters, word_chars)", good=(0.9, 1), fair=(0.75, 1)
    ),
    QualityRule(
        "real words",
        "try_divide(n_lettered_words, n_words)",
        good=(0.95, 1),
        fair=(0.8, 1),
    ),
    QualityRule(
        "word length", "try_divide(word_chars, n_words)", good=(4, 7), fair=(3, 10)
    ),
    QualityRule(
        "sentences", "try_divide(n_ended_lines, n_lines)", good=(0.9, 1), fair=(0.3, 1)
    ),
    QualityRule(
        "capitals", "try_divide(n_capitals, n_letters)", good=(0, 0.1), fair=(0, 0.5)
    ),
    QualityRule(
        "digits", "try_divide(n_digits, word_chars)", good=(0, 0.05), fair=(0, 0.3)
    ),
    QualityRule(
        "repeated lines",
        "try_divide(n_dup_lines, n_lines)",
        good=(0, 0.1),
        fair=(0, 0.3),
    ),
    QualityRule(
        "repeated phrases",
        "try_divide(n_repeat_words, n_words)",
        good=(0, 0.2),
        fair=(0, 0.5),
    ),
    QualityRule(
        "variety", "try_divide(n_words, n_top_word)", good=(8, inf), fair=(4, inf)
    ),
)


@dataclass(frozen=True)
class VoteModel:
    """Label model: the fraction of good documents and each rule's per-class accuracy."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def weights(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds of good and each rule's (bad, abstain, good) log-odds weights."""
        bad_weights = np.log((1 - self.on_good) / self.on_bad)
        good_weights = np.log(self.on_good / (1 - self.on_bad))
        prior_log_odds = float(np.log(self.good_share / (1 - self.good_share)))
        return prior_log_odds, np.column_stack(
            [bad_weights, np.zeros_like(bad_weights), good_weights]
        )

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        log_odds, weights = self.weights()
        for rule_index, rule_weights in enumerate(weights.tolist()):
            log_odds = lit(rule_weights)[votes[rule_index] + 1] + log_odds
        return 1 / (1 + exp(-log_odds))


def _repeated_word_counts(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    *_, trigram_hashes = ngram_hashes(words, 3)
    text_indices = group_indices(words.lengths)
    ends = np.flatnonzero(offsets_in_group(words.lengths) >= 2)
    ends = ends[
        pd.Index((trigram_hashes + text_indices.view(np.uint64))[ends]).duplicated(
            keep=False
        )
    ]
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[np.concatenate([ends - 2, ends - 1, ends])] = True
    return np.bincount(text_indices[is_repeated], minlength=len(words.lengths))


def _top_word_counts(words: Words) -> np.ndarray:
    text_indices = group_indices(words.lengths)
    codes, _ = pd.factorize(words.hashes + text_indices.view(np.uint64))
    max_counts = np.zeros(len(words.lengths), np.int64)
    np.maximum.at(max_counts, text_indices, np.bincount(codes)[codes])
    return max_counts


def _compute_signals(texts: list[bytes]) -> pa.StructArray:
    words = split_words(texts)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    byte_counts = np.stack(
        [np.bincount(np.frombuffer(text, "u1"), minlength=256) for text in texts]
    )
    has_letter = np.logical_or.reduceat(_IS_LETTER.take(words.data), words.starts)
    signals = {
        "n_words": words.lengths,
        "word_chars": byte_counts[:, _WORD_CHARS].sum(axis=1),
        "n_symbols": byte_counts[:, _SYMBOLS].sum(axis=1),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _repeated_word_counts(words),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_ended_lines": [
            sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines)
            for lines in lines_per_text
        ],
        "n_letters": byte_counts[:, _LETTERS].sum(axis=1),
        "n_capitals": byte_counts[:, _CAPITALS].sum(axis=1),
        "n_digits": byte_counts[:, _DIGITS].sum(axis=1),
        "n_lettered_words": np.bincount(
            group_indices(words.lengths)[has_letter], minlength=len(texts)
        ),
        "n_top_word": _top_word_counts(words),
    }
    columns = [pa.array(signals[name], pa.int64()) for name in SIGNALS]
    return pa.StructArray.from_arrays(columns, SIGNALS)


def _compute_signals_batched(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_compute_signals(as_bytes(texts[batch])) for batch in batch_slices(texts)]
    )


def text_signals(text: Column) -> Column:
    """Compute the counts named in `SIGNALS` as a struct. All are 0 for a text without words."""
    return arrow_udf(
        _compute_signals_batched, ", ".join(f"{name} bigint" for name in SIGNALS)
    )(text)


def fit_vote_model(votes_df: DataFrame, n_rules: int, max_iter: int = 200) -> VoteModel:
    """Estimate rule accuracies from the `votes` arrays of all rows, without ground-truth labels.

    The prior is weighted as a fixed fraction of the rows. This stops the bad class from collapsing
    to the most common defect, or from absorbing good documents when the corpus is clean.
    """
    if not 0 < n_rules <= MAX_RULES:
        raise ValueError(f"there must be from 1 to {MAX_RULES} rules")
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([row["votes"] for row in patterns], int).reshape(-1, n_rules)
    doc_counts = np.array([row["count"] for row in patterns], float)
    pseudocount = 10 + _PRIOR_WEIGHT * doc_counts.sum()

    model = VoteModel(_PRIOR_GOOD_SHARE, *_PRIOR_ACCURACY.repeat(n_rules, axis=1))
    for _ in range(max_iter):
        log_odds, weights = model.weights()
        good_counts = doc_counts / (
            1 + np.exp(-log_odds - weights[np.arange(n_rules), votes + 1].sum(axis=1))
        )
        bad_counts = doc_counts - good_counts
        correct_votes = np.stack([good_counts @ (votes > 0), bad_counts @ (votes < 0)])
        total_votes = np.stack([good_counts, bad_counts]) @ (votes != 0)
        accuracy = (correct_votes + pseudocount * _PRIOR_ACCURACY) / (
            total_votes + pseudocount
        )
        converged = np.allclose(
            accuracy, [model.on_good, model.on_bad], rtol=0, atol=1e-7
        )
        good_share = (good_counts.sum() + pseudocount * _PRIOR_GOOD_SHARE) / (
            doc_counts.sum() + pseudocount
        )
        model = VoteModel(good_share, *accuracy)
        if converged:
            break
    return model


def _judge(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    threshold: float,
    keep: Sequence[str] | None,
) -> DataFrame:
    signals_df = docs.select(
        pack_passthrough(keep), text_signals(text_or_empty()).alias("signals")
    )
    with limit_arrow_batch_size(docs.sparkSession):
        signals_df = materialize(signals_df).select(PASSTHROUGH_COLUMN, "signals.*")
    votes_df = signals_df.withColumn("votes", array(*(rule.vote() for rule in rules)))
    probability = fit_vote_model(votes_df, len(rules)).posterior(col("votes"))
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return votes_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= threshold),
            "p_good": probability,
        }
    )


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    threshold: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the quality signals, `votes`, `p_good`, `base_failed` and `kept` to each row.

    `keep` selects the input columns to pass through (all by default). `base_failed` flags texts
    that are too short or mostly repetition, including null and empty ones. Other rows are `kept`
    if `p_good` is at least `threshold`. Duplicate rows each count when fitting the model.
    """
    return unpack_passthrough(_judge(docs, rules, threshold, keep))


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, with only their input columns."""
    return select_passthrough(_judge(docs, rules, threshold, None).where("kept"))
