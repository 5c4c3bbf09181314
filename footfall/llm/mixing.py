"""Resample a corpus to target domain weights using soft domain assignments.

A document with n tokens, posteriors p and sampling rate r contributes r * n * p expected tokens to
the domains. Rates are fitted by projected gradient descent on the squared error from the targets.
Each step needs one aggregation for the current domain totals, and updates each rate by the dot
product of the row's posteriors and a small step vector. A rate therefore depends only on its row
and the step history, so no rows are shuffled or persisted between steps. All row-level logic uses
Spark SQL expressions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
    zip_with,
)

from footfall.functions.columns import nested_literal, total
from footfall.llm.domains import DomainClassifier
from footfall.llm.rows import (
    PASSTHROUGH_COLUMN,
    pack_passthrough,
    select_passthrough,
    unpack_passthrough,
    text_or_empty,
)
from footfall.storage.scratch import materialize


@dataclass(frozen=True)
class Mixture:
    """Target domain `weights` for a mixture sized at `budget` times the corpus token count.

    No document is sampled more than `max_rate` times. Fitting stops when no domain total changes
    by more than `tolerance` times the token budget. Weights are normalized to sum to 1 over the
    classifier's domains.
    """

    weights: Mapping[str, float]
    budget: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.weights.values(), default=0) < 0
            or min(self.budget, self.max_rate) <= 0
        ):
            raise ValueError(
                "weights must not be negative, and budget and max_rate above 0"
            )


def _apply_rate_steps(
    base_rate: float, steps: list[list[float]], max_rate: float
) -> Column:
    """Apply gradient steps to a row's sampling rate, clipping to [0, `max_rate`] after each."""

    def update(rate: Column, step: Column) -> Column:
        deltas = zip_with(
            "posteriors", step, lambda posterior, step_size: posterior * step_size
        )
        updated_rate = aggregate(deltas, rate, lambda acc, delta: acc + delta)
        return least(greatest(updated_rate, lit(0.0)), lit(float(max_rate)))

    return aggregate(
        nested_literal(steps, "array<array<double>>"), lit(float(base_rate)), update
    )


def _expected_tokens(
    predictions: DataFrame, rate: Column, num_domains: int
) -> Sequence[float]:
    weighted_df = predictions.select(
        (rate * col("tokens")).alias("drawn"), "posteriors"
    )
    posteriors = (col("posteriors")[domain] for domain in range(num_domains))
    return weighted_df.agg(
        *(total(col("drawn") * posterior) for posterior in posteriors)
    ).first()


def fit_rates(
    predictions: DataFrame, domains: Sequence[str], mixture: Mixture
) -> Column:
    """Fit the sampling rate and return it as an expression over rows of `tokens` and `posteriors`.

    `predictions` is scanned once per step. Each residual is scaled by its domain's available
    tokens, so a step size of 1 is stable and converges in one step for hard domain assignments.
    Infeasible targets are approximated as closely as possible. Rates are uniform if there are no
    tokens or no domain has a positive weight.
    """
    base_rate = min(mixture.budget, mixture.max_rate)
    weights = [mixture.weights.get(domain, 0) for domain in domains]
    domain_tokens = (
        _expected_tokens(predictions, lit(1.0), len(domains)) if any(weights) else []
    )
    if not (budget := mixture.budget * sum(domain_tokens)):
        return lit(float(base_rate))
    targets = [budget * weight / sum(weights) for weight in weights]
    # Bound the scales from below so a domain with very few tokens cannot dominate the update.
    scales = [
        max(1, n, target / mixture.max_rate)
        for n, target in zip(domain_tokens, targets)
    ]

    steps, totals = [], [base_rate * n for n in domain_tokens]
    for _ in range(mixture.max_steps):
        stats = zip(targets, totals, scales)
        steps.append(
            [round((target - current) / scale, 9) for target, current, scale in stats]
        )
        rate = _apply_rate_steps(base_rate, steps, mixture.max_rate)
        previous, totals = totals, _expected_tokens(predictions, rate, len(domains))
        if (
            max(abs(new - old) for new, old in zip(totals, previous))
            <= mixture.tolerance * budget
        ):
            break
    return _apply_rate_steps(base_rate, steps, mixture.max_rate)


def _build_sampling_plan(
    docs: DataFrame,
    classifier: DomainClassifier,
    mixture: Mixture,
    keep_cols: Sequence[str] | None,
) -> DataFrame:
    rand = (
        pmod(xxhash64(lit(mixture.seed), "doc_id", text_or_empty()), lit(2**32)) / 2**32
    )
    prediction = classifier.predict(text_or_empty()).alias("predicted")
    scored_df = materialize(
        docs.select(pack_passthrough(keep_cols), rand.alias("lot"), prediction)
    )
    scored_df = scored_df.select(PASSTHROUGH_COLUMN, "lot", "predicted.*")
    rates_df = scored_df.withColumn(
        "rate", fit_rates(scored_df, classifier.domains, mixture)
    )
    domains = nested_literal(classifier.domains, "array<string>")
    return rates_df.select(
        PASSTHROUGH_COLUMN,
        "tokens",
        map_from_arrays(domains, "posteriors").alias("posteriors"),
        "rate",
        floor(col("rate") + col("lot")).cast("int").alias("copies"),
    )


def mixing_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    mixture: Mixture,
    keep_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Add `tokens`, `posteriors`, `rate` and `copies` columns to every row.

    If `keep_cols` is given, only those input columns are retained. `tokens` is the word count.
    `copies` is the rate stochastically rounded using a hash of the ID and text, so it is unbiased
    and reproducible. Null or empty text has zero tokens and a rate based on the priors. IDs may be
    null, and duplicate rows are counted separately.
    """
    return unpack_passthrough(
        _build_sampling_plan(docs, classifier, mixture, keep_cols)
    )


def mix(docs: DataFrame, classifier: DomainClassifier, mixture: Mixture) -> DataFrame:
    """Emit each row `copies` times, as computed by `mixing_rates`, preserving the input columns."""
    plan_df = _build_sampling_plan(docs, classifier, mixture, None)
    return select_passthrough(
        plan_df.select(PASSTHROUGH_COLUMN, explode(array_repeat(lit(0), "copies")))
    )
