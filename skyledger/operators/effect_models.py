"""Unpenalised logistic regression with numeric and categorical effects: inference and stepwise selection."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from skyledger.functions.distributions import (
    NORMAL_CRITICAL_VALUE,
    SIGNIFICANCE_LEVEL,
    chi_square_log_tail,
    chi_square_tail,
    to_reported_p_value,
)
from skyledger.operators.blocks import row_blocks
from skyledger.operators.effect_design import CovariatePatterns
from skyledger.operators.encoding import encoded_column_names
from skyledger.operators.evaluation import PairCounts, count_pairs
from skyledger.operators.logistic import (
    Likelihood,
    LogisticData,
    Objective,
    null_log_likelihood,
)
from skyledger.operators.small_tables import create_inline_table

_COEFFICIENT_SCHEMA = (
    "effect string, level_name string, estimate double, std_error double, wald_chi2 double, "
    "p_value double, odds_ratio double, or_low double, or_high double"
)
_FIT_SCHEMA = (
    "n_used bigint, n_events bigint, k int, deviance double, null_deviance double, aic double, sc double, "
    "r_squared double, max_rescaled double, c_statistic double, somers_d double"
)
_ASSOCIATION_SCHEMA = (
    "pairs double, concordant_pct double, discordant_pct double, tied_pct double, somers_d double, gamma double, "
    "tau_a double, c_statistic double"
)
_TEST_SCHEMA = "effect string, test string, df int, chi_square double, p_value double"
_SELECTION_STEP_SCHEMA = (
    "step_no int, move string, effect string, df int, chi_square double"
)


class ChiSquareTest(NamedTuple):
    """A named chi-square test."""

    name: str
    df: int
    chi_square: float

    @property
    def log_p(self) -> float:
        return chi_square_log_tail(self.chi_square, self.df)

    @property
    def p_value(self) -> float:
        return to_reported_p_value(chi_square_tail(self.chi_square, self.df))


@dataclass(frozen=True)
class EffectModel:
    """A maximum-likelihood fit of a set of effects. ``optimum`` covers all design columns, with excluded ones at 0."""

    patterns: CovariatePatterns
    effects: frozenset[str]
    optimum: Likelihood

    @property
    def positions(self) -> list[int]:
        """The indices of the model's design matrix columns, starting with the intercept."""
        return [0, *self.patterns.design.positions(self.effects)]

    @property
    def deviance(self) -> float:
        return -2 * self.optimum.log_likelihood

    @property
    def null_deviance(self) -> float:
        return -2.0 * null_log_likelihood(self.patterns.trials, self.patterns.events)

    def wald_test(self, name: str, effects: Sequence[str]) -> ChiSquareTest:
        """Test the null hypothesis that all coefficients of the given model effects are 0."""
        tested_indices = self.patterns.design.positions(effects)
        nuisance = np.setdiff1d(self.positions, tested_indices)
        information = self.optimum.information
        estimates = np.zeros_like(self.optimum.coefficients)
        estimates[tested_indices] = self.optimum.coefficients[tested_indices]
        # Use the Schur complement to adjust for nuisance parameters without forming a covariance matrix.
        product = information.times(estimates)
        statistic = estimates @ product - product[nuisance] @ information.restricted(
            nuisance
        ).solve(product[nuisance])
        return ChiSquareTest(name, len(tested_indices), max(float(statistic), 0.0))

    def score_test(self, name: str, effects: Sequence[str]) -> ChiSquareTest:
        """Test whether adding the given effects would improve the fit, without fitting the larger model."""
        tested_indices = self.patterns.design.positions(effects)
        _, statistic = Objective(self.positions + tested_indices).newton_step(
            self.optimum
        )
        return ChiSquareTest(name, len(tested_indices), statistic)

    def effect_tests(self) -> list[ChiSquareTest]:
        """Return the Wald test of each effect in the model, adjusted for the others and sorted by name."""
        return [self.wald_test(effect, [effect]) for effect in sorted(self.effects)]

    def entry_tests(self) -> list[ChiSquareTest]:
        """Return the score test of each effect not in the model, sorted by name."""
        candidates = sorted(set(self.patterns.design.effects) - self.effects)
        return [self.score_test(effect, [effect]) for effect in candidates]

    @np.errstate(all="ignore")
    def coefficient_table(self) -> DataFrame:
        """Return each coefficient with its Wald test, odds ratio and 95% CI, or no rows if there is no data."""
        std_errors = np.sqrt(
            self.optimum.information.restricted(self.positions).variances()
        )
        rows = []
        for position, std_error in (
            zip(self.positions, std_errors) if self.patterns.trials else ()
        ):
            estimate = self.optimum.coefficients[position]
            wald = (estimate / std_error) ** 2
            odds_ratios = np.exp(
                estimate + NORMAL_CRITICAL_VALUE * std_error * np.array([0, -1, 1])
            )
            p_value = to_reported_p_value(chi_square_tail(wald, 1))
            rows.append(
                (
                    *self.patterns.design.terms[position],
                    estimate,
                    std_error,
                    wald,
                    p_value,
                    *odds_ratios,
                )
            )
        return create_inline_table(
            self.patterns.used.sparkSession, rows, _COEFFICIENT_SCHEMA
        )

    def test_table(self, intercept_only: EffectModel) -> DataFrame:
        """Return the global likelihood-ratio, score and Wald tests (``effect`` is null) and a Wald test per effect."""
        rows = [
            (test.name, "wald", test.df, test.chi_square, test.p_value)
            for test in self.effect_tests()
        ]
        if self.effects:
            global_tests = [
                ChiSquareTest(
                    "likelihood_ratio",
                    len(self.positions) - 1,
                    self.null_deviance - self.deviance,
                ),
                intercept_only.score_test("score", sorted(self.effects)),
                self.wald_test("wald", sorted(self.effects)),
            ]
            rows = [(None, *test, test.p_value) for test in global_tests] + rows
        return create_inline_table(self.patterns.used.sparkSession, rows, _TEST_SCHEMA)

    def association_table(self) -> DataFrame:
        """Return the percentages of concordant, discordant and tied event/non-event pairs, and rank correlations."""
        pairs = self.pair_counts()
        pcts = [
            100 * count / (pairs.pairs or math.nan)
            for count in (pairs.concordant, pairs.discordant, pairs.tied)
        ]
        row = (
            float(pairs.pairs),
            *pcts,
            pairs.somers_d,
            pairs.gamma,
            pairs.tau_a,
            pairs.auc,
        )
        return create_inline_table(
            self.patterns.used.sparkSession, [row], _ASSOCIATION_SCHEMA
        )

    def pair_counts(self) -> PairCounts:
        """Count the concordant and tied event/non-event pairs using the predicted log-odds."""
        scored_df = self.patterns.used.withColumn(
            "_score", self.patterns.design.log_odds(self.optimum.coefficients)
        )
        return count_pairs(scored_df, ["_score"], "events", "trials")["_score"]

    def fit_table(self) -> DataFrame:
        """Return the deviances, information criteria, Cox-Snell and max-rescaled R-squared, and concordance."""
        n = self.patterns.trials or math.nan
        k = len(self.positions)
        pairs = self.pair_counts()
        r_squared = -math.expm1((self.deviance - self.null_deviance) / n)
        max_r_squared = -math.expm1(-self.null_deviance / n)
        counts = (self.patterns.trials, self.patterns.events, k)
        criteria = (
            self.deviance,
            self.null_deviance,
            self.deviance + 2 * k,
            self.deviance + k * math.log(n),
        )
        row = (
            *counts,
            *criteria,
            r_squared,
            r_squared / max_r_squared,
            pairs.auc,
            pairs.somers_d,
        )
        return create_inline_table(self.patterns.used.sparkSession, [row], _FIT_SCHEMA)


class StepwiseResult(NamedTuple):
    """The final model from stepwise selection, and the selection history with one row per step."""

    model: EffectModel
    moves: DataFrame


@dataclass(frozen=True)
class EffectFitter:
    """Fits models for any subset of effects on the same cached covariate patterns."""

    patterns: CovariatePatterns
    _data: LogisticData

    def intercept_only(self) -> EffectModel:
        """Fit the intercept-only model."""
        coefficients = np.zeros(len(self.patterns.design.terms))
        if self.patterns.trials:
            coefficients[0] = math.log(
                self.patterns.events / (self.patterns.trials - self.patterns.events)
            )
        return EffectModel(
            self.patterns, frozenset(), *self._data.evaluate([coefficients])
        )

    def refit(self, model: EffectModel, effects: frozenset[str]) -> EffectModel:
        """Fit the given effects, warm-starting from the coefficients of a related model."""
        design = self.patterns.design
        warm_start = model.optimum
        if dropped_indices := design.positions(model.effects - effects):
            coefficients = warm_start.coefficients.copy()
            coefficients[dropped_indices] = 0
            [warm_start] = self._data.evaluate([coefficients])
        [optimum] = self._data.maximise(
            [Objective([0, *design.positions(effects)])], warm_start
        )
        return EffectModel(self.patterns, effects, optimum)

    def full_model(self) -> EffectModel:
        """Fit the model with all effects."""
        return self.refit(
            self.intercept_only(), frozenset(self.patterns.design.effects)
        )

    def select_stepwise(
        self,
        entry_level: float = SIGNIFICANCE_LEVEL,
        stay_level: float = SIGNIFICANCE_LEVEL,
    ) -> StepwiseResult:
        """Repeatedly add the most significant effect by score test, then remove effects that fail their Wald test.

        Selection stops when no effect enters or a model repeats. Ties are broken by effect name.
        """
        model = self.intercept_only()
        seen, steps = set(), []
        while model.effects not in seen:
            seen.add(model.effects)
            removal_test = max(
                model.effect_tests(), key=lambda test: test.log_p, default=None
            )
            entry_test = min(
                model.entry_tests(), key=lambda test: test.log_p, default=None
            )
            if removal_test and removal_test.log_p > math.log(stay_level):
                steps.append((len(steps) + 1, "remove", *removal_test))
                model = self.refit(model, model.effects - {removal_test.name})
            elif entry_test and entry_test.log_p < math.log(entry_level):
                steps.append((len(steps) + 1, "enter", *entry_test))
                model = self.refit(model, model.effects | {entry_test.name})
        return StepwiseResult(
            model,
            create_inline_table(
                self.patterns.used.sparkSession, steps, _SELECTION_STEP_SCHEMA
            ),
        )


@contextmanager
def effect_fitter(
    df: DataFrame, label: str, numeric: Sequence[str], classes: Sequence[str]
) -> Iterator[EffectFitter]:
    """Cache the training data and yield a fitter for the 0/1 ``label``. Fitted models remain usable after exit."""
    patterns = CovariatePatterns.gather(df, label, numeric, classes)
    with row_blocks(
        patterns.used, ["trials", "events", *numeric, *encoded_column_names(classes)]
    ) as blocks:
        yield EffectFitter(patterns, LogisticData(blocks, patterns.design.layout))
