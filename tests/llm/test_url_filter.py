"""All hosts in these tests are synthetic."""

import math
import random
from itertools import combinations, pairwise, permutations

import pytest

from footfall.llm.queries import URL_RULES, url_verdicts
from footfall.llm.segmentation import viterbi_split
from footfall.llm.url_filter import classify_urls
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows, write_parquet

PAGES_SCHEMA = "page_id bigint, url string"
SPAM_WORDS = ["lucky", "bonus", "spins", "winner", "vegas"]
BENIGN_WORDS = ["garden", "recipes", "library", "school", "weather"]


@pytest.fixture
def unigrams(spark):
    return make_df(
        spark,
        [(word, 100) for word in SPAM_WORDS + BENIGN_WORDS],
        "word string, count bigint",
    )


def test_viterbi_finds_most_likely_segmentation():
    def score(words, word_probs):
        return sum(
            math.log(word_probs.get(word, 1e-3 / 26 ** len(word))) for word in words
        )

    for seed in range(50):
        rng = random.Random(seed)
        word_probs = {
            "".join(rng.choices("abc", k=n % 3 + 1)): rng.random() / 9 for n in range(9)
        }
        name = "".join(rng.choices("abc", k=8))
        candidate_splits = (
            boundaries
            for size in range(8)
            for boundaries in combinations(range(1, 8), size)
        )
        best_score = max(
            score([name[a:b] for a, b in pairwise([0, *boundaries, 8])], word_probs)
            for boundaries in candidate_splits
        )
        segments = viterbi_split(name, word_probs, 1e-3)
        assert "".join(segments) == name and score(
            segments, word_probs
        ) == pytest.approx(best_score)


def test_applies_longest_matching_rule_and_handles_malformed_urls(spark, unigrams):
    cases = [
        (
            "https://A.Example.ORG/es/1?q=/",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12#top",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://casino.com/fr/", "casino.com", "/fr/", "com/fr/", "allow"),
        ("x://com/de/http://a.org/", "com", "/de/http://a.org/", "com/de/", "block"),
        ("http://a.org?x=/", "a.org", "", None, "allow"),
        ("http://É.com:80/de/\n", "É.com:80", "/de/\n", None, "allow"),
        ("http://" + "z" * 5000, "z" * 5000, "", None, "allow"),
        *(
            (url, "", "", None, "allow")
            for url in (None, None, "", "example.org/es/", "://")
        ),
    ]
    pages_df = make_df(
        spark, [(n, url) for n, (url, *_) in enumerate(cases)], PAGES_SCHEMA
    )
    classified_df = classify_urls(
        with_conflicting_columns(pages_df, "host", "count", "verdict"),
        unigrams,
        URL_RULES,
    )
    classified_df = classified_df.select(
        "page_id", "url", "host", "path", "rule", "verdict"
    )
    assert collect_sorted_rows(classified_df) == [
        (n, *case) for n, case in enumerate(cases)
    ]


def test_classifies_held_out_hosts_by_their_words(spark, unigrams):
    labelled_pairs = [
        (pair, vocabulary is SPAM_WORDS)
        for vocabulary in (SPAM_WORDS, BENIGN_WORDS)
        for pair in permutations(vocabulary, 2)
    ]
    urls = [
        (f"https://{''.join(words)}.test/news", blocked)
        for words, blocked in labelled_pairs
    ]
    labelled_df = make_df(
        spark, [*urls[::2], (None, None)], "url string, blocked boolean"
    )
    pages_df = make_df(
        spark, [(n, url) for n, (url, _) in enumerate(urls[1::2])], PAGES_SCHEMA
    )
    classified_df = classify_urls(pages_df, unigrams, labelled=labelled_df)
    assert collect_sorted_rows(
        classified_df.select("page_id", "host_words", "verdict")
    ) == [
        (n, [*words, "test"], "block" if blocked else "allow")
        for n, (words, blocked) in enumerate(labelled_pairs[1::2])
    ]


def test_learns_spam_words_that_co_occur_with_seed_words(spark, tmp_path):
    seeded_hosts = [f"{a}casino{b}" for a, b in permutations(SPAM_WORDS, 2)]
    hosts = [
        "luckybonusspins",
        *seeded_hosts,
        *map("".join, permutations(BENIGN_WORDS, 2)),
    ]
    html = f"<p class='x'>{' '.join(SPAM_WORDS + BENIGN_WORDS).title()}</p>"
    data = [(n, f"http://{host}.test/", html) for n, host in enumerate(hosts)]
    write_parquet(
        tmp_path / "pages.parquet",
        [*data, (None, None, None)],
        f"{PAGES_SCHEMA}, html string",
    )
    blocked_df = (
        url_verdicts(spark, str(tmp_path)).filter("verdict = 'block'").select("page_id")
    )
    assert collect_sorted_rows(blocked_df) == [
        (n,) for n in range(len(seeded_hosts) + 1)
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_parquet(tmp_path / "pages.parquet", [], f"{PAGES_SCHEMA}, html string")
    assert url_verdicts(spark, str(tmp_path)).collect() == []
