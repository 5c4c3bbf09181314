"""Check the built-in queries against reference implementations on the sample tables."""

import re

import pyarrow.parquet as pq
import pytest

from footfall.llm import queries
from footfall.llm.tables import DOMAIN_WEIGHTS
from tests.llm.test_language_model import count_ngrams, reference_score
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.001")


def read_documents(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()


@pytest.fixture(scope="module")
def docs(data_dir):
    return read_documents(data_dir)


def test_fingerprints_match_only_for_identical_texts(spark, data_dir, docs):
    digests = [
        digest
        for _, digest in collect_sorted_rows(
            queries.document_fingerprints(spark, data_dir)
        )
    ]
    assert (
        len(set(zip(digests, docs["text"])))
        == len(set(digests))
        == len(set(docs["text"]))
    )


def test_near_duplicate_clusters_match_brute_force(spark, data_dir, docs):
    doc_ids = docs["doc_id"]
    expected = [
        (doc_ids[doc_index], doc_ids[root_index])
        for doc_index, root_index in brute_force_clusters(docs["text"])
    ]
    assert (
        collect_sorted_rows(queries.near_duplicate_classes(spark, data_dir)) == expected
    )


def test_backoff_scores_match_reference(spark, data_dir, docs):
    counts = count_ngrams(docs["text"], 3)
    expected = []
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        counts.subtract(doc_counts := count_ngrams([text], 3))
        expected.append((doc_id, *reference_score(text, counts, 3)))
        counts.update(doc_counts)
    assert collect_sorted_rows(queries.backoff_scores(spark, data_dir)) == expected


def test_expected_token_shares_match_domain_weights(spark, data_dir):
    share_exprs = (
        f"sum(rate * tokens * p_{domain}) / sum(tokens)" for domain in DOMAIN_WEIGHTS
    )
    actual = queries.domain_mixture(spark, data_dir).selectExpr(*share_exprs).first()
    assert list(actual) == pytest.approx(list(DOMAIN_WEIGHTS.values()), abs=0.005)


def test_detected_secrets_match_token_assignments(spark, small_dir):
    docs = read_documents(small_dir)
    expected = [
        (doc_id, *match.span(1))
        for doc_id, text in zip(docs["doc_id"], docs["text"])
        for match in re.finditer(r'(?i)token = "(\w+)"', text)
    ]
    secrets_df = queries.secret_findings(spark, small_dir).filter("is_secret")
    assert (
        expected
        and collect_sorted_rows(secrets_df.select("doc_id", "start", "end")) == expected
    )
