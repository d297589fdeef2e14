"""Logistic regression by Newton's method. Each iteration aggregates the gradient and information matrix in one pass.

With few predictors this converges to full precision in five or six passes, several times fewer than
MLlib's quasi-Newton solver needs, and any number of models can share those passes.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.values import linear_combination
from skyledger.operators.blocks import RowBlocks, row_blocks
from skyledger.operators.design import DesignSpec, InformationMatrix
from skyledger.operators.small_tables import create_inline_table
from skyledger.settings import require_positive

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 500

# A fit has converged when the next step's squared length, in standard errors, is below this threshold.
_TOLERANCE = 1e-14
_LIKELIHOOD_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Likelihood:
    """The unpenalised log-likelihood with its gradient and information matrix at ``coefficients``."""

    coefficients: np.ndarray
    log_likelihood: float
    gradient: np.ndarray
    information: InformationMatrix


@dataclass(frozen=True)
class Objective:
    """An L2-penalised log-likelihood to maximise over the ``free`` coefficients, with the others fixed at 0.

    The penalty is ``ridge`` / 2 times the sum of squared slopes.
    """

    free: Sequence[int]
    ridge: float = 0.0

    def value(self, likelihood: Likelihood) -> float:
        slopes = likelihood.coefficients[1:]
        return likelihood.log_likelihood - self.ridge / 2 * slopes @ slopes

    def newton_step(self, likelihood: Likelihood) -> tuple[np.ndarray, float]:
        """Return the Newton step and its squared length in standard errors, which is also the score statistic."""
        penalties = np.append(0, np.full(len(likelihood.coefficients) - 1, self.ridge))
        gradient = (likelihood.gradient - penalties * likelihood.coefficients)[
            self.free
        ]
        step = np.zeros_like(likelihood.coefficients)
        step[self.free] = likelihood.information.restricted(
            self.free, penalties[self.free]
        ).solve(gradient)
        return step, float(gradient @ step[self.free])


@dataclass(frozen=True)
class LogisticData:
    """Training data as row blocks whose columns are the trial count, the event count and then the predictors."""

    blocks: RowBlocks
    design: DesignSpec

    def evaluate(self, candidates: Sequence[np.ndarray]) -> list[Likelihood]:
        """Evaluate the likelihood at each candidate coefficient vector in a single pass."""
        totals = self.blocks.total(
            partial(_likelihood_terms, self.design, np.array(candidates))
        )
        return [
            Likelihood(
                candidate,
                float(terms[0, 0]),
                terms[1],
                InformationMatrix.of(self.design, terms[2:]),
            )
            for candidate, terms in zip(candidates, totals)
        ]

    def maximise(
        self, objectives: Sequence[Objective], initial: Likelihood
    ) -> list[Likelihood]:
        """Maximise each objective by Newton's method, halving any step that does not improve it."""
        best = [initial] * len(objectives)
        damping = [1.0] * len(objectives)
        for _ in range(MAX_ITERATIONS):
            candidates = {}
            for i, objective in enumerate(objectives):
                step, squared_length = objective.newton_step(best[i])
                if damping[i] ** 2 * squared_length > _TOLERANCE:
                    candidates[i] = best[i].coefficients + damping[i] * step
            if not candidates:
                return best
            for i, likelihood in zip(
                candidates, self.evaluate(list(candidates.values()))
            ):
                best_value = objectives[i].value(best[i])
                if objectives[i].value(
                    likelihood
                ) >= best_value - _LIKELIHOOD_TOLERANCE * abs(best_value):
                    best[i], damping[i] = likelihood, 1.0
                else:
                    damping[i] /= 2
        logger.warning(
            "The logistic fit has not converged after %d iterations.", MAX_ITERATIONS
        )
        return best


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model with numeric predictors."""

    predictors: tuple[str, ...]
    intercept: float
    slopes: tuple[float, ...]

    def probability(self) -> Column:
        """Return the predicted event probability, or null if any predictor is null."""
        return 1 / (
            1 + F.exp(-linear_combination(self.intercept, self.predictors, self.slopes))
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single-row DataFrame for storage."""
        return create_inline_table(
            spark,
            [astuple(self)],
            "predictors array<string>, intercept double, slopes array<double>",
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> LogisticModel:
        """Load a model from a DataFrame produced by :meth:`table`."""
        predictors, intercept, slopes = model_df.first()
        return cls(tuple(predictors), intercept, tuple(slopes))


def fit_ridge_logistic(
    df: DataFrame, label: str, predictors: Sequence[str], c_values: Sequence[float]
) -> list[LogisticModel]:
    """Fit one L2-regularised logistic regression on a 0/1 label for each value of C.

    Each fit minimises half the sum of squared slopes plus C times the total log loss.
    """
    for c_value in c_values:
        require_positive("C", c_value)
    term_indices = list(range(len(predictors) + 1))
    with row_blocks(
        df.withColumn("_trials", F.lit(1)),
        ["_trials", label, *predictors],
        complete_only=True,
    ) as blocks:
        data = LogisticData(blocks, DesignSpec(len(predictors)))
        [initial] = data.evaluate([np.zeros(len(term_indices))])
        fits = data.maximise(
            [Objective(term_indices, 1 / c_value) for c_value in c_values], initial
        )
    coefficients = [fit.coefficients.tolist() for fit in fits]
    return [
        LogisticModel(tuple(predictors), intercept, tuple(slopes))
        for intercept, *slopes in coefficients
    ]


def null_log_likelihood(trials: int, events: int) -> float:
    """Return the maximised log-likelihood of the intercept-only model."""
    return sum(
        count * math.log(count / trials) for count in (events, trials - events) if count
    )


def _likelihood_terms(
    design: DesignSpec, candidates: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """For each candidate, stack a log-likelihood row, a gradient row and the information matrix cross sums."""
    trials = block[:, 0]
    events = block[:, 1]
    predictors = block[:, 2:]
    terms = []
    for coefficients in candidates:
        log_odds = design.combine(predictors, coefficients)
        # Use the less likely outcome so that probabilities near 0 and near 1 are equally precise.
        rare_odds = np.exp(-np.abs(log_odds))
        rare_prob = rare_odds / (1 + rare_odds)
        rare_count = np.where(log_odds > 0, trials - events, events)
        gradient = design.sums(
            predictors,
            np.where(log_odds > 0, -1, 1) * (rare_count - trials * rare_prob),
        )
        log_likelihood = -rare_count @ np.abs(log_odds) - trials @ np.log1p(rare_odds)
        information = design.cross_sums(
            predictors, trials * rare_prob * (1 - rare_prob)
        )
        terms.append(
            np.vstack([np.full_like(gradient, log_likelihood), gradient, information])
        )
    return np.array(terms)
