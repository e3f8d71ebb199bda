"""Univariate Gaussian mixture model, fitted by expectation-maximisation (EM).

Spark ML's ``GaussianMixture`` supports neither an initial model nor a minimum standard deviation, and without
the latter a component collapses onto any frequently repeated amount.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    floor,
    greatest,
    log,
    var_pop,
)

_MIN_STDDEV = 0.01
_MIN_WEIGHT = 1e-12
# Doubles span 632 orders of magnitude, so there are at most 632,000 bins.
_BIN_WIDTH = _MIN_STDDEV / 10
_MAX_BINNED_STEPS = 500
_BINNED_TOLERANCE = 1e-7
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Mixture:
    """The weight, mean and standard deviation of each component."""

    weights: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    def log_scales(self) -> np.ndarray:
        """Return each component's weighted log density at its mean."""
        return np.log(self.weights / (self.deviations * math.sqrt(2 * math.pi)))

    def updated(
        self,
        soft_counts: np.ndarray,
        residual_sums: np.ndarray,
        squared_sums: np.ndarray,
    ) -> "Mixture":
        """Run the M-step from each component's soft count and weighted sums of residuals and squared residuals."""
        soft_counts = np.maximum(soft_counts, _MIN_WEIGHT)
        mean_shift = residual_sums / soft_counts
        deviations = np.sqrt(
            np.maximum(squared_sums / soft_counts - mean_shift**2, _MIN_STDDEV**2)
        )
        return Mixture(
            soft_counts / soft_counts.sum(), self.means + mean_shift, deviations
        )


@dataclass(frozen=True)
class MixtureFit:
    """A fitted mixture with its sample size and mean log-likelihood."""

    mixture: Mixture
    size: int
    log_likelihood: float


def fit_mixture(values: DataFrame, num_components: int) -> MixtureFit | None:
    """Fit a mixture to the base-10 logarithms in ``value``. Return None if there are fewer values than components.

    Most EM iterations barely change the fit, so they run on a fine-grained histogram built in one pass. The
    final iterations scan the full dataset until the log-likelihood converges. Cache ``values`` first.
    """
    bins = (
        values.groupBy(floor(col("value") / _BIN_WIDTH))
        .agg(
            avg("value").alias("mean"),
            count("*").alias("size"),
            var_pop("value").alias("variance"),
        )
        .toArrow()
        .sort_by("mean")
    )
    means, counts, variances = (
        bins[name].to_numpy() for name in ("mean", "size", "variance")
    )
    if counts.sum() < num_components:
        return None

    mixture = _fit_histogram(means, counts, variances, num_components)
    log_likelihood, candidate = _em_step(values, mixture)
    while True:
        candidate_log_likelihood, next_candidate = _em_step(values, candidate)
        if candidate_log_likelihood - log_likelihood < _TOLERANCE:
            return MixtureFit(mixture, int(counts.sum()), log_likelihood)
        mixture = candidate
        log_likelihood = candidate_log_likelihood
        candidate = next_candidate


def _em_step(values: DataFrame, mixture: Mixture) -> tuple[float, Mixture]:
    """Run one EM iteration, returning the input mixture's mean log-likelihood and the updated mixture."""
    components = range(len(mixture.means))
    residuals = [col("value") - float(mean) for mean in mixture.means]
    log_probs = [
        float(log_scale) - F.pow(residual / float(deviation), 2) / 2
        for log_scale, residual, deviation in zip(
            mixture.log_scales(), residuals, mixture.deviations
        )
    ]
    # Use the log-sum-exp trick, since all densities would underflow for a value far from every mean.
    scaled_densities = (
        values.select(
            "value",
            *(log_prob.alias(f"log_{k}") for k, log_prob in zip(components, log_probs)),
        )
        .withColumn("top", greatest(*(f"log_{k}" for k in components)))
        .selectExpr(
            "value", "top", *(f"exp(log_{k} - top) AS density_{k}" for k in components)
        )
        .withColumn("density", expr(" + ".join(f"density_{k}" for k in components)))
    )
    posteriors = [col(f"density_{k}") / col("density") for k in components]
    log_likelihood, *moments = scaled_densities.agg(
        avg(col("top") + log("density")),
        *(
            array(*map(F.sum, terms))
            for terms in zip(
                *((p, p * r, p * r * r) for p, r in zip(posteriors, residuals))
            )
        ),
    ).first()
    return log_likelihood, mixture.updated(*map(np.array, moments))


def _fit_histogram(
    means: np.ndarray, counts: np.ndarray, variances: np.ndarray, num_components: int
) -> Mixture:
    """Run EM on the histogram bins until convergence or the step limit, initialised from an equal-frequency split."""
    total = int(counts.sum())
    split_ends = np.cumsum(
        [
            total // num_components + (k < total % num_components)
            for k in range(num_components)
        ]
    )
    cumulative_counts = np.clip(
        split_ends[:, None] - (np.cumsum(counts) - counts), 0, counts
    )
    soft_counts = np.diff(cumulative_counts, axis=0, prepend=0)

    mixture = Mixture(*np.ones((3, num_components)))
    log_likelihood = -math.inf
    for _ in range(_MAX_BINNED_STEPS):
        residuals = means - mixture.means[:, None]
        mixture = mixture.updated(
            *(
                np.sum(soft_counts * term, axis=1)
                for term in (1, residuals, residuals**2 + variances)
            )
        )
        squared_residuals = (means - mixture.means[:, None]) ** 2 + variances
        log_probs = mixture.log_scales()[:, None] - squared_residuals / (
            2 * mixture.deviations[:, None] ** 2
        )
        log_densities = np.logaddexp.reduce(log_probs, axis=0)
        soft_counts = counts * np.exp(log_probs - log_densities)
        log_likelihood, previous_log_likelihood = (
            float(counts @ log_densities) / total,
            log_likelihood,
        )
        if log_likelihood - previous_log_likelihood < _BINNED_TOLERANCE:
            break
    return mixture
