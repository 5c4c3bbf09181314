"""All addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re

from footfall.llm.personal_data import BootstrapConfig, find_personal_data, mask_spans
from footfall.llm.queries import personal_data_spans
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows, write_parquet

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD_NUMBER = "4111 1111-1111 1111"


def is_valid(kind, value):
    digits = [int(char) for char in value if char.isdigit()][::-1]
    luhn_sum = sum(
        sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits)
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_summary(text):
    spans = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text)
            if is_valid(kind, m[0])
        ]
        for kind, pattern in PII_PATTERNS.items()
    ]
    return (
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def test_seeds_are_leftmost_valid_matches(spark, tmp_path):
    parts = [
        *"a@._-+ ()𝔘٣\n",
        "1",
        "255",
        "256",
        "007",
        "1.2",
        "x@y.z",
        "+1 555 0100",
        CARD_NUMBER,
    ]
    texts = ["".join(random.Random(seed).choices(parts, k=40)) for seed in range(300)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        f"{CARD_NUMBER} 1234",
        "0" * 40 + "1.2.3.4",
    ]
    write_parquet(
        tmp_path / "documents.parquet", enumerate([*texts, None]), DOCS_SCHEMA
    )
    actual = collect_sorted_rows(
        personal_data_spans(spark, str(tmp_path)).drop("spans")
    )
    assert actual == [
        (n, *reference_summary(text)) for n, text in enumerate([*texts, ""])
    ]


def test_bootstrapping_learns_new_formats_and_contexts_from_seeds(spark):
    local_numbers = [f"020 7946 01{n:02}" for n in range(12)]
    texts = [
        *(f"Please call me on +44 20 7946 00{n:02} today" for n in range(12)),
        *(f"Please call me on {number} today" for number in local_numbers),
        *(
            f"Our hotline is {number} weekdays"
            for number in [*local_numbers, "020 7946 0999"]
        ),
        *(f"Write to user{n}@mail.example for help" for n in range(12)),
        "Write to kim [at] mail [dot] example for help",
        *(f"Your order 020 7946 05{n:02} has shipped" for n in range(12)),
        make_prose(0),
    ]

    def collect_masked_texts(config):
        pii_df = find_personal_data(make_documents(spark, texts), config)
        return {text for (text,) in pii_df.select(mask_spans()).collect()}

    expected = {
        "Please call me on <PHONE> today",
        "Our hotline is <PHONE> weekdays",
        "Write to <EMAIL> for help",
        *texts[-13:],
    }
    assert collect_masked_texts(BootstrapConfig()) == expected
    assert collect_masked_texts(BootstrapConfig(passes=1)) == expected | {
        "Our hotline is 020 7946 0999 weekdays"
    }


def generate_card_numbers(valid):
    numbers = (str(4000_0000_0000_0000 + n) for n in range(200))
    return [number for number in numbers if is_valid("card", number) == valid]


def collect_discovered_values(spark, texts):
    spans_df = find_personal_data(make_documents(spark, texts)).selectExpr(
        "text", "inline(spans)"
    )
    return collect_sorted_rows(
        spans_df.filter("NOT is_seed").selectExpr(
            "substr(text, start + 1, end - start)"
        )
    )


def test_invalid_numbers_are_excluded_and_lower_context_confidence(spark):
    valid_cards = generate_card_numbers(True)
    invalid_cards = generate_card_numbers(False)
    texts = [
        *(
            f"Paid with card {number} online"
            for number in [*valid_cards, invalid_cards[0], "3700 000000 00002"]
        ),
        *(
            f"Filed under {number} yesterday"
            for number in [*valid_cards, *invalid_cards[:20], "2024-001122"]
        ),
        *(f"Seen from 10.0.100.{octet} twice" for octet in range(240, 257)),
    ]
    assert collect_discovered_values(spark, texts) == [("3700 000000 00002",)]


def test_detects_seed_value_adjacent_to_other_digits(spark):
    assert collect_discovered_values(
        spark, [CARD_NUMBER, f"seat B12 {CARD_NUMBER}"]
    ) == [(CARD_NUMBER,)]


def test_returns_spans_per_row_for_edge_cases(spark):
    long_runs = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "1." * 2 + "9" * 9000 + ".1",
    ]
    data = [(None, "é a@b.cd"), (7, "é a@b.cd"), (7, "é a@b.cd"), (7, "10.0.0.1")]
    docs = make_df(
        spark, [*data, *enumerate(EDGE_CASE_TEXTS + long_runs, 10)], DOCS_SCHEMA
    )
    pii_df = find_personal_data(with_conflicting_columns(docs, "spans", "key"))
    assert collect_sorted_rows(
        pii_df.select("doc_id", "spans.start", "spans.kind")
    ) == [
        (None, [2], ["email"]),
        (7, [0], ["ip"]),
        *[(7, [2], ["email"])] * 2,
        *((n, [], []) for n, _ in enumerate(EDGE_CASE_TEXTS + long_runs, 10)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents(spark, [])).collect() == []
