"""Synthetic text generators and edge-case inputs that every operator must handle."""

import random
from itertools import product

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "two\u00a0words\u3000joined here",
    "a b c a b c a b\nx\n\nx\n \n \nx ",
    "é 𝔘nicode e\u0301 İ ß \x00 \x1f ~ <|endoftext|> #*$%&|<>",
    "w" * 30 + "a " + "w" * 30 + "b " + "w" * 30 + "a",
    "x" * 200_000,
]


def make_vocabulary(consonants="bdgklmnprst", vowels="aeiou"):
    syllables = ["".join(pair) for pair in product(consonants, vowels)]
    return ["".join(parts) + "n" for parts in product(syllables, repeat=2)]


WORDS = make_vocabulary()


def words(seed, num_words, vocabulary=WORDS):
    return random.Random(seed).choices(vocabulary, k=num_words)


def make_prose(seed, num_words=120, vocabulary=WORDS):
    """Generate lines of twelve random words, each line ending in a full stop."""
    tokens = words(seed, num_words, vocabulary)
    return "\n".join(
        " ".join(tokens[start : start + 12]) + "." for start in range(0, num_words, 12)
    )


def split(text):
    return [word.decode() for word in (text or "").encode().split()]


def make_documents(spark, texts):
    return make_df(spark, enumerate(texts), DOCS_SCHEMA)


def with_conflicting_columns(docs, *names):
    """Add columns with the given names, plus `carried` and one whose name needs quoting."""
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*names, "carried", "a.b"))
    )
