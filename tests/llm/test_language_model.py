import math
from collections import Counter

import pytest

from footfall.llm.language_model import BackoffModel
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    WORDS,
    make_documents,
    make_prose,
    split,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

TEXTS = [
    *(make_prose(seed, 20 + 9 * seed, WORDS[:12]) for seed in range(25)),
    make_prose(3),
    *EDGE_CASE_TEXTS,
]
RELAYED = BackoffModel(block_bytes=5000, relay_bits=2)


def count_ngrams(texts, order):
    return Counter(
        tuple(tokens[end - n : end])
        for tokens in map(split, texts)
        for end in range(1, len(tokens) + 1)
        for n in range(min(order, end) + 1)
    )


def reference_score(text, counts, order):
    def backoff(ngram):
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * backoff(ngram[1:])
        )

    tokens = split(text)
    ngrams = [
        tuple(tokens[max(0, end - order) : end]) for end in range(1, len(tokens) + 1)
    ]
    score = sum(math.log10(backoff(ngram)) for ngram in ngrams)
    return (
        len(tokens),
        sum(not counts[ngram[-1:]] for ngram in ngrams),
        sum(not counts[ngram] for ngram in ngrams),
        pytest.approx(score),
        pytest.approx(10 ** (-score / len(tokens))) if tokens else None,
    )


@pytest.mark.parametrize(
    "model", [BackoffModel(), BackoffModel(4, block_bytes=5000), RELAYED]
)
def test_leave_one_out_scores_match_reference(spark, model):
    expected = [
        (
            n,
            *reference_score(
                text, count_ngrams(TEXTS[:n] + TEXTS[n + 1 :], model.order), model.order
            ),
        )
        for n, text in enumerate(TEXTS)
    ]
    docs = with_conflicting_columns(
        make_documents(spark, TEXTS).repartition(5), "block", "shard"
    )
    assert collect_sorted_rows(model.score(docs)) == expected


@pytest.mark.parametrize("model", [BackoffModel(), RELAYED])
def test_scores_documents_with_saved_ngram_counts(spark, tmp_path, model):
    count_model = BackoffModel(block_bytes=500, relay_bits=2)
    count_model.count(make_documents(spark, TEXTS[:20])).write.parquet(
        str(tmp_path / "counts")
    )
    scores_df = model.score(
        make_documents(spark, TEXTS[15:]), spark.read.parquet(str(tmp_path / "counts"))
    )
    counts = count_ngrams(TEXTS[:20], 3)
    assert collect_sorted_rows(scores_df) == [
        (n, *reference_score(text, counts, 3)) for n, text in enumerate(TEXTS[15:])
    ]


def test_scores_duplicate_rows_with_null_ids(spark):
    scores_df = BackoffModel().score(make_df(spark, [(None, "a b")] * 3, DOCS_SCHEMA))
    assert (
        collect_sorted_rows(scores_df)
        == [(None, *reference_score("a b", count_ngrams(["a b"] * 2, 3), 3))] * 3
    )


@pytest.mark.parametrize("texts", [[], [None], ["all alone"]])
def test_handles_empty_or_single_document_corpus(spark, texts):
    actual = collect_sorted_rows(BackoffModel().score(make_documents(spark, texts)))
    assert actual == [(0, *reference_score(text, Counter(), 3)) for text in texts]
