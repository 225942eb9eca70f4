"""Resample a corpus to target domain weights using soft domain assignments.

Sampling document ``i`` at rate ``r[i]`` gives domain ``k`` an expected ``sum(r[i] * tokens[i] *
posterior[i][k])`` tokens. Projected gradient descent finds the bounded, nonnegative rates that
minimize the squared error between these totals and their targets. Each step is one aggregation over
all documents and collects only one value per domain to the driver. It all runs in Spark SQL.
"""

import warnings
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    xxhash64,
    zip_with,
)

from fleetfit.llm.corpus import replicate_rows
from fleetfit.llm.domains import DomainModel, compute_domain_posteriors
from fleetfit.runtime import materialize

STEPS_PER_CHECKPOINT = 10


class Mixture(NamedTuple):
    """Per-document sampling ``rates``, with the target and expected token counts per domain."""

    rates: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]
    converged: bool

    @property
    def residuals(self) -> dict[str, float]:
        return {
            domain: self.expected[domain] - target
            for domain, target in self.targets.items()
        }


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-4,
    max_steps: int = 100,
    seed: int = 0,
) -> Mixture:
    """Fit a sampling rate of at most ``max_rate`` for each document and sample its copy count.

    ``weights`` split ``total_tokens`` across the model's domains; missing weights default to zero.
    The default total uses the highest-weighted domain exactly once. Fitting stops when no expected
    count changes by more than ``tolerance * total_tokens``; infeasible targets are approximated as
    closely as the bounds allow. Hitting ``max_steps`` first emits a warning and sets ``converged``
    to false. If no domain has a positive weight (e.g. for empty input), all documents are kept.

    The rates have the columns from ``compute_domain_posteriors`` plus ``rate`` and ``copies``, the
    rate stochastically rounded using a hash of the row and ``seed``. Duplicate rows round the same
    way, texts are never truncated, and other columns are ignored regardless of name.
    """
    if max_rate <= 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("max_rate must be positive, and no weight negative")
    rates = materialize(
        compute_domain_posteriors(docs, model).withColumn(
            "rate", lit(min(1.0, max_rate))
        )
    )
    domain_weights = [weights.get(domain, 0.0) for domain in model.domains]
    targets, expected, converged = [], [], True
    if any(domain_weights):
        domain_weights = [weight / sum(domain_weights) for weight in domain_weights]
        available_tokens = _sum_tokens_by_domain(rates, lit(1.0), len(domain_weights))
        if total_tokens is None:
            top_counts = (
                n
                for n, weight in zip(available_tokens, domain_weights)
                if weight == max(domain_weights)
            )
            total_tokens = min(top_counts) / max(domain_weights)
        targets = [weight * total_tokens for weight in domain_weights]
        abs_tolerance = tolerance * total_tokens
        fit_result = _run_gradient_descent(
            rates, available_tokens, targets, max_rate, abs_tolerance, max_steps
        )
        rates, expected, converged = fit_result
    uniform_noise = shiftrightunsigned(xxhash64("row_key", lit(seed)), 32) / 2.0**32
    rates = rates.withColumn("copies", floor(col("rate") + uniform_noise).cast("int"))
    tokens_by_domain = (
        dict(zip(model.domains, tokens)) for tokens in (targets, expected)
    )
    mixture = Mixture(rates, *tokens_by_domain, converged)
    if not converged:
        warnings.warn(
            f"unfinished after {max_steps} steps: {mixture.residuals}", stacklevel=2
        )
    return mixture


def apply_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each row by its sampled copy count. ``mixture`` must be fitted on ``docs``."""
    return replicate_rows(docs, mixture.rates)


def _run_gradient_descent(
    rates: DataFrame,
    available_tokens: list[float],
    targets: list[float],
    max_rate: float,
    abs_tolerance: float,
    max_steps: int,
) -> tuple[DataFrame, list[float], bool]:
    """Return the fitted rates, the expected tokens per domain and whether the fit converged.

    Squared errors are divided by each domain's available tokens, and gradients by each document's
    token count. Since posteriors sum to 1, the curvature is at most 1, so a unit step is safe.
    """
    steps, expected = [], _sum_tokens_by_domain(rates, col("rate"), len(targets))
    converged = False
    for _ in range(max_steps):
        if len(steps) == STEPS_PER_CHECKPOINT:
            rates = materialize(
                rates.withColumn("rate", _apply_gradient_steps(steps, max_rate))
            )
            steps = []
        errors = (total - target for total, target in zip(expected, targets))
        steps.append(
            [
                error / n_tokens if n_tokens else 0.0
                for error, n_tokens in zip(errors, available_tokens)
            ]
        )
        prev_expected = expected
        expected = _sum_tokens_by_domain(
            rates, _apply_gradient_steps(steps, max_rate), len(targets)
        )
        if converged := all(
            abs(curr - prev) <= abs_tolerance
            for curr, prev in zip(expected, prev_expected)
        ):
            break
    return (
        rates.withColumn("rate", _apply_gradient_steps(steps, max_rate)),
        expected,
        converged,
    )


def _apply_gradient_steps(steps: list[list[float]], max_rate: float) -> Column:
    """Apply projected gradient steps, each a list of per-domain errors, to the ``rate`` column."""

    def apply_step(rate: Column, errors: Column) -> Column:
        terms = zip_with("posterior", errors, lambda prob, error: prob * error)
        gradient = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        return least(greatest(rate - gradient, lit(0.0)), lit(float(max_rate)))

    return aggregate(lit(steps).cast("array<array<double>>"), "rate", apply_step)


def _sum_tokens_by_domain(
    rates: DataFrame, rate: Column, n_domains: int
) -> list[float]:
    expected_tokens = rates.select(
        (rate * col("n_rows") * col("n_tokens")).alias("drawn"), "posterior"
    )
    totals = expected_tokens.selectExpr(
        *(f"sum(drawn * posterior[{k}])" for k in range(n_domains))
    ).first()
    return [total or 0.0 for total in totals]
