import numpy as np

from footfall.llm import fingerprints
from footfall.llm.fingerprints import (
    MAX_DIFFERENCE,
    difference,
    fingerprint,
    digest_similarity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, make_prose
from tests.support import make_df, collect_sorted_rows


def digest_bucket_codes(digest):
    return [
        byte >> shift & 3
        for byte in bytes.fromhex(digest)[4:]
        for shift in (6, 4, 2, 0)
    ]


def test_bucket_codes_match_triplet_count_quartiles(spark):
    text = make_prose(0, 2400)
    data, counts = text.encode(), [0] * 256
    hash_params = list(zip(fingerprints._TRIPLETS.flat, fingerprints._MULTIPLIERS.flat))
    for start in range(len(data)):
        window = int.from_bytes(data[start : start + 5], "little")
        for mask, multiplier in hash_params:
            counts[(window & int(mask)) * int(multiplier) % 2**64 >> 56] += 1
    quartiles = [sorted(counts)[index] for index in (63, 127, 191)]
    (digest,) = make_documents(spark, [text]).select(fingerprint("text")).first()
    assert digest_bucket_codes(digest) == [
        sum(count > quartile for quartile in quartiles) for count in counts
    ]


def test_fingerprint_is_deterministic_and_handles_edge_cases(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1]).repartition(3)
    digests = [
        digest
        for _, digest in collect_sorted_rows(docs.select("doc_id", fingerprint("text")))
    ]
    assert digests == digests[::-1]
    assert digests[0] == digests[1] == "0" * 136
    assert len(set(digests)) == len(EDGE_CASE_TEXTS) - 1
    assert make_documents(spark, []).select(fingerprint("text")).collect() == []


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = make_prose(1, 60_000)
    replacement = make_prose(2, 70_000, ["wholly", "other", "words"])[: len(text)]
    prefix_lengths = np.multiply([1, 0.99, 0.8, 0], len(text)).astype(int).tolist()
    rows = [(-n, text, text[:n] + replacement[n:]) for n in prefix_lengths]
    pairs = make_df(spark, rows, "n int, a string, b string")
    scores = [
        score
        for _, score in collect_sorted_rows(
            pairs.select("n", digest_similarity(*map(fingerprint, "ab")))
        )
    ]
    assert 1 == scores[0] > scores[1] > scores[2] > scores[3] >= 0


def test_difference_is_bounded_and_null_for_invalid_digests(spark):
    zero_digest = "0" * 136
    cases = [
        (zero_digest, 0),
        ("ff" + zero_digest[2:], 1),
        ("0001" + zero_digest[4:], 1),
        ("0003" + zero_digest[4:], 24),
        (zero_digest[:-2] + "1b", 1 + 2 + 6),
        ("f" * 136, MAX_DIFFERENCE),
        ("no digest", None),
        (None, None),
    ]
    pairs = make_df(
        spark,
        [(zero_digest, *case) for case in cases],
        "a string, b string, expected int",
    )
    for expected, diff_ab, diff_ba in pairs.select(
        "expected", *map(difference, "ab", "ba")
    ).collect():
        assert expected == diff_ab == diff_ba
