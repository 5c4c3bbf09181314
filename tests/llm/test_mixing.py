import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.domains import fit_domain_classifier
from footfall.llm.mixing import Mixture, fit_rates, mix, mixing_rates
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    split,
    make_vocabulary,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

VOCABULARIES = {
    "north": make_vocabulary("bd", "ae"),
    "south": make_vocabulary("kl", "io"),
}
LABELLED_SCHEMA = "text string, domain string"
UNIFORM_MIXTURE = {"north": 1, "south": 1}


@pytest.fixture(scope="module")
def classifier(spark):
    training_rows = [
        (make_prose(n, 60, vocabulary), domain)
        for domain, vocabulary in VOCABULARIES.items()
        for n in range(10)
    ]
    labelled_df = make_df(
        spark, [*training_rows, (None, "north"), ("unlabelled", None)], LABELLED_SCHEMA
    )
    return fit_domain_classifier(labelled_df, [*VOCABULARIES, "absent"])


def fit_sampling_rates(spark, token_counts, posteriors, mixture):
    table = pa.table(
        {
            "n": range(len(token_counts)),
            "tokens": token_counts,
            "posteriors": posteriors.tolist(),
        }
    )
    memberships_df = spark.createDataFrame(table)
    rates_df = memberships_df.select(
        "n", fit_rates(memberships_df, list(mixture.weights), mixture)
    )
    return np.array([rate for _, rate in collect_sorted_rows(rates_df)])


def test_rates_meet_domain_targets_with_soft_memberships(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 900, 500)
    posteriors = rng.dirichlet([0.6, 0.2, 0.2], 500)
    rates = fit_sampling_rates(
        spark, token_counts, posteriors, Mixture({"a": 2, "b": 5, "c": 3}, budget=0.8)
    )
    assert rates.min() == 0 and rates.max() <= 4
    assert rates * token_counts @ posteriors / token_counts.sum() == pytest.approx(
        [0.16, 0.4, 0.24], abs=2e-3
    )


def test_infeasible_target_does_not_affect_other_domains(spark):
    posteriors = np.array([[1 - 1e-9, 0, 1e-9], [0, 1, 0]])
    rates = fit_sampling_rates(
        spark, [8900, 100], posteriors, Mixture({"a": 1, "b": 1, "c": 1}, max_rate=2)
    )
    assert rates == pytest.approx([3000 / 8900, 2], abs=1e-3)


def test_held_out_texts_are_classified_and_sampled_to_target_weights(
    spark, classifier, events
):
    domains = ["north"] * 900 + ["south"] * 300
    texts = [
        make_prose(100 + n, 60, VOCABULARIES[domain])
        for n, domain in enumerate(domains)
    ]
    docs = make_documents(spark, [*texts, f"{texts[0]} {texts[-1]}"])
    *single_domain_rows, mixed_row = sorted(
        mixing_rates(docs, classifier, Mixture(UNIFORM_MIXTURE)).collect()
    )
    assert all(
        row.posteriors[domain] > 0.99
        for row, domain in zip(single_domain_rows, domains)
    )
    assert (
        0.2 < mixed_row.posteriors["north"] < 0.8
        and single_domain_rows[0].rate < mixed_row.rate < single_domain_rows[-1].rate
    )
    assert [single_domain_rows[0].rate, single_domain_rows[-1].rate] == pytest.approx(
        [2 / 3, 2], abs=0.01
    )
    assert sum(row.copies for row in single_domain_rows[:900]) == pytest.approx(
        600, abs=45
    )

    sampled_ids = collect_sorted_rows(
        mix(docs.repartition(3), classifier, Mixture(UNIFORM_MIXTURE)).select("doc_id")
    )
    assert sampled_ids == [
        (row.doc_id,)
        for row in [*single_domain_rows, mixed_row]
        for _ in range(row.copies)
    ]
    plans = "".join(
        event["physicalPlanDescription"] for event in events("SQLExecutionStart")
    )
    assert "EvalPython" not in plans and "Join" not in plans


def test_edge_case_rows_get_rates_and_preserve_columns(spark, classifier):
    data = [(None, "twice"), (None, "twice"), *enumerate(EDGE_CASE_TEXTS)]
    docs = with_conflicting_columns(
        make_df(spark, data, DOCS_SCHEMA), "rate", "tokens", "lot", "col"
    )
    rates_df = mixing_rates(docs, classifier, Mixture(UNIFORM_MIXTURE)).filter(
        "rate BETWEEN 0 AND 4"
    )
    assert collect_sorted_rows(rates_df.select("doc_id", "tokens")) == [
        (n, len(split(text))) for n, text in data
    ]

    untrained_classifier = fit_domain_classifier(
        make_df(spark, [], LABELLED_SCHEMA), list(VOCABULARIES)
    )
    mixed_df = mix(docs, untrained_classifier, Mixture(UNIFORM_MIXTURE))
    assert (mixed_df.columns, collect_sorted_rows(mixed_df)) == (
        docs.columns,
        collect_sorted_rows(docs),
    )
    assert (
        mix(make_documents(spark, []), classifier, Mixture(UNIFORM_MIXTURE)).collect()
        == []
    )
