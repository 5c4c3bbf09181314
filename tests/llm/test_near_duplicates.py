import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from footfall.llm import near_duplicates
from footfall.llm.dart_minhash import compute_signatures
from footfall.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
)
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


def weighted_shingles(text):
    tokens = split((text or "").lower())
    counts = Counter(tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1)))
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def brute_force_clusters(texts):
    shingles = list(map(weighted_shingles, texts))
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (shingles[a] & shingles[b]).total() / (
            shingles[a] | shingles[b]
        ).total() > 0.8 - 1e-9:
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(enumerate(cluster_ids))


def apply_random_edits(tokens, seed, num_edits):
    edited = list(tokens)
    for position in random.Random(seed).sample(range(len(tokens)), num_edits):
        edited[position] = f"edit{seed}x{position}"
    return " ".join(edited)


@pytest.mark.parametrize(
    "size, scale", [(1, 1), (3, 0.01), (50, 1), (50, 300), (5000, 2)]
)
def test_signature_match_rate_approximates_weighted_jaccard(size, scale):
    rng = np.random.default_rng(size)
    elements = np.tile(rng.integers(0, 2**64, size, np.uint64), 2)
    weights = rng.uniform(0.1, 2, (2, size)) * scale
    left, right = compute_signatures(
        elements, weights.ravel(), np.array([size, size]), 4000
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.isfinite(left).all()
    assert (left == right).mean() == pytest.approx(similarity, abs=0.03)
    assert (
        compute_signatures(elements[:size], weights[0], np.array([0, size]), 4000)[1]
        == left
    ).all()


def test_lsh_band_size_meets_target_false_negative_rate():
    assert [
        SimilarityConfig(threshold).band_size() for threshold in (0.5, 0.8, 0.9)
    ] == [2, 5, 7]


def test_clusters_match_brute_force(spark):
    base = words(0, 200)
    passage = words(1, 80)
    chain = words(2, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(base, seed, seed % 7) for seed in range(40)),
        *(" ".join(passage + words(100 + n, 6 + n)) for n in range(30)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 9)),
        *(" ".join(words(3, 104)[:size]) for size in (104, 84)),
        *(" ".join(words(4, 104)[:size]) for size in (104, 83)),
        *(
            make_prose(5, 60) + "\nagain and again and again." * repeats
            for repeats in (1, 3, 200)
        ),
        make_prose(6).upper(),
        make_prose(6).replace(" ", "  "),
        *(make_prose(7, 30_000)[:-trim_chars] for trim_chars in (1, 5000)),
    ]
    random.Random(0).shuffle(texts)
    assert collect_sorted_rows(
        duplicate_classes(make_documents(spark, texts))
    ) == brute_force_clusters(texts)


def test_finds_duplicates_in_bucket_with_dissimilar_pivot(spark, monkeypatch):
    original_bucket_members = near_duplicates._bucket_members

    def assign_single_bucket(distinct_df, directory):
        return original_bucket_members(
            distinct_df.selectExpr("node", "array(0L) AS buckets"), directory
        )

    monkeypatch.setattr(near_duplicates, "_bucket_members", assign_single_bucket)
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_IDS", 0)
    texts = [
        apply_random_edits(words(n % 9, 60) + words(50, 60), n, n % 4)
        for n in range(45)
    ]
    assert collect_sorted_rows(
        duplicate_classes(make_documents(spark, texts))
    ) == brute_force_clusters(texts)


def test_large_buckets_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_and_confirm_pairs(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm_pairs)
    near_duplicate_texts = [
        apply_random_edits(words(0, 200), seed, 1) for seed in range(1000)
    ]
    shared_prefix_texts = [
        " ".join(words(1, 80) + words(100 + n, 15 + n % 20)) for n in range(1000)
    ]
    actual = collect_sorted_rows(
        duplicate_classes(
            make_documents(
                spark,
                near_duplicate_texts + shared_prefix_texts + [make_prose(2)] * 1000,
            )
        )
    )
    assert [class_id for _, class_id in actual] == [0] * 1000 + [*range(1000, 2000)] + [
        2000
    ] * 1000
    assert sum(pair_counts) < 10 * 2000


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    retained_rows = [
        (None, make_prose(0)),
        (None, make_prose(0)),
        (-5, None),
        (1, make_prose(0)),
        (2**62, make_prose(1)),
    ]
    dropped_rows = [
        (0, ""),
        (1, make_prose(0)),
        (2, make_prose(0) + " more"),
        (2**62, "shorter"),
    ]
    conflicting_columns = "node", "length", "position", "root"
    actual_df = drop_near_duplicates(
        with_conflicting_columns(
            make_df(spark, dropped_rows + retained_rows, DOCS_SCHEMA),
            *conflicting_columns,
        )
    )
    expected_df = with_conflicting_columns(
        make_df(spark, retained_rows, DOCS_SCHEMA), *conflicting_columns
    )
    assert (actual_df.columns, collect_sorted_rows(actual_df)) == (
        expected_df.columns,
        collect_sorted_rows(expected_df),
    )


def test_empty_input_returns_no_clusters(spark):
    assert duplicate_classes(make_documents(spark, [])).collect() == []
