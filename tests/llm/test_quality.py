"""The junk texts in these tests are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.__main__ import main
from footfall.llm.quality import drop_low_quality, fit_vote_model, score_quality
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    split,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, collect_sorted_rows

CLEAN_TEXTS = [make_prose(seed) for seed in range(60)]
JUNK_TEXTS = [
    separator.join(words(seed, 100))
    for seed in range(4)
    for separator in (" | ", "### ", " 12345 ")
]


def reference_quality_metrics(text):
    tokens = split(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split(line)]
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    )


def test_quality_metrics_match_reference(spark):
    unique_words = [f"word{n}" for n in range(75)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words + unique_words[:25],
        unique_words + unique_words[:26],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        make_prose(1, 150_000),
        make_prose(2, 300, "abcdef"),
        *JUNK_TEXTS,
    ]
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    metrics_df = score_quality(make_documents(spark, texts).coalesce(1)).select(
        "doc_id", *metric_columns
    )
    assert collect_sorted_rows(metrics_df) == [
        (n, *reference_quality_metrics(text)) for n, text in enumerate(texts)
    ]


def test_vote_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good, accuracy_on_bad = np.array(
        [[0.99, 0.95, 0.9, 0.97, 0.6], [0.8, 0.6, 0.7, 0.9, 0.4]]
    )
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((20_000, 5)) < np.where(
        true_labels > 0, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((20_000, 5)) < 0.8
    )
    model = fit_vote_model(
        spark.createDataFrame(pa.table({"votes": votes.tolist()})), 5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.on_bad == pytest.approx(accuracy_on_bad, abs=0.08)


def test_drops_junk_but_keeps_document_failing_one_rule(spark):
    unpunctuated = make_prose(99).replace(".", "")
    retained_rows = [
        *enumerate([*CLEAN_TEXTS, unpunctuated]),
        (None, CLEAN_TEXTS[0]),
        (0, CLEAN_TEXTS[0]),
    ]
    docs = make_df(
        spark,
        [*retained_rows, *enumerate(JUNK_TEXTS + EDGE_CASE_TEXTS, 100)],
        DOCS_SCHEMA,
    )
    conflicting_columns = "kept", "votes", "n_words", "signals"
    expected_df = with_conflicting_columns(
        make_df(spark, retained_rows, DOCS_SCHEMA), *conflicting_columns
    )
    actual_df = drop_low_quality(with_conflicting_columns(docs, *conflicting_columns))
    assert (actual_df.columns, collect_sorted_rows(actual_df)) == (
        expected_df.columns,
        collect_sorted_rows(expected_df),
    )
    unpunctuated_row = (
        score_quality(with_conflicting_columns(docs, *conflicting_columns))
        .filter("doc_id = 60")
        .first()
    )
    assert (
        -1 in unpunctuated_row.votes
        and unpunctuated_row.kept is True
        and unpunctuated_row["a.b"] == "mine"
    )


@pytest.mark.parametrize("texts", [CLEAN_TEXTS, CLEAN_TEXTS[:1], []])
def test_keeps_all_documents_in_clean_corpus(spark, texts):
    assert drop_low_quality(make_documents(spark, texts)).count() == len(texts)


def test_verdicts_match_held_out_labels(spark, small_dir, tmp_path):
    main(["quality_verdicts", small_dir, str(tmp_path / "verdicts")])
    verdicts_df = spark.read.parquet(str(tmp_path / "verdicts"))
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    joined_df = verdicts_df.filter("NOT base_failed").join(labels_df, "doc_id")
    assert joined_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.98
