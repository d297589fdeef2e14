"""Compare the delay logistic regression, its hypothesis tests and stepwise selection with a reference model."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from skyledger.functions.distributions import chi_square_log_tail
from skyledger.operators.effect_models import effect_fitter
from skyledger.plans import delay_effects
from skyledger.plans.delay_effects import NUMERIC_EFFECTS
from skyledger.schema import CATEGORICAL_EFFECTS
from skyledger.storage.store import TableStore
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows


class ReferenceLogisticModel:
    """Reference logistic regression for ``is_delayed``, using a dense in-memory design matrix."""

    def __init__(self, df: pd.DataFrame, numeric_cols, categorical_cols):
        df, previous_count = df.dropna(subset=[*numeric_cols, *categorical_cols]), None
        while len(df) != previous_count:
            previous_count = len(df)
            for name in categorical_cols:
                df = df[df.groupby(name).is_delayed.transform("nunique") == 2]
        columns = {
            ("Intercept", None): np.ones(len(df)),
            **{(name, None): df[name] for name in numeric_cols},
        }
        columns |= {
            (name, level): df[name] == level
            for name in categorical_cols
            for level in sorted(set(df[name]))[1:]
        }
        self.terms = list(columns)
        self.design = np.column_stack(list(columns.values())).astype(float)
        self.labels = df.is_delayed.to_numpy()
        self.effects = sorted({effect for effect, _ in self.terms[1:]})

    def columns(self, effects) -> list[int]:
        return [
            index for index, (effect, _) in enumerate(self.terms) if effect in effects
        ]

    def fit(self, effects) -> np.ndarray:
        coefficients = np.zeros(len(self.terms))
        active_cols = [0, *self.columns(effects)]
        coefficients[active_cols] = brute.fit_logistic_regression(
            self.design[:, active_cols], self.labels
        )
        return coefficients

    def deviance(self, effects) -> float:
        probs = brute.predict_probabilities(self.design, self.fit(effects))
        return -2 * np.log(np.where(self.labels == 1, probs, 1 - probs)).sum()

    def score(self, effects, added) -> tuple[int, float]:
        coefficients = self.fit(effects)
        active_cols = [0, *self.columns([*effects, *added])]
        gradient = self.design[:, active_cols].T @ (
            self.labels - brute.predict_probabilities(self.design, coefficients)
        )
        information = brute.information(self.design, coefficients)[
            np.ix_(active_cols, active_cols)
        ]
        return len(self.columns(added)), gradient @ np.linalg.solve(
            information, gradient
        )

    def wald(self, effects, tested) -> tuple[int, float]:
        coefficients = self.fit(effects)
        active_cols = [0, *self.columns(effects)]
        covariance = np.linalg.inv(
            brute.information(self.design, coefficients)[
                np.ix_(active_cols, active_cols)
            ]
        )
        indices = [active_cols.index(i) for i in self.columns(tested)]
        estimates = coefficients[self.columns(tested)]
        return len(indices), estimates @ np.linalg.solve(
            covariance[np.ix_(indices, indices)], estimates
        )

    def stepwise(self) -> list[tuple]:
        def log_p_value(test):
            return chi_square_log_tail(test[2], test[1])

        selected = []
        steps = []
        log_alpha = math.log(0.05)
        while candidates := [
            (name, *self.score(selected, [name]))
            for name in self.effects
            if name not in selected
        ]:
            if log_p_value(best := min(candidates, key=log_p_value)) >= log_alpha:
                break
            selected.append(best[0])
            steps.append((len(steps) + 1, "enter", *best))
            while (
                log_p_value(
                    worst := max(
                        ((name, *self.wald(selected, [name])) for name in selected),
                        key=log_p_value,
                    )
                )
                > log_alpha
            ):
                selected.remove(worst[0])
                steps.append((len(steps) + 1, "remove", *worst))
        return steps


@pytest.fixture(scope="module")
def plain(data_dir):
    return ReferenceLogisticModel(
        brute.load_filtered_flights(data_dir), NUMERIC_EFFECTS, CATEGORICAL_EFFECTS
    )


def test_coefficients_and_odds_ratios_match_reference(spark, data_dir, plain):
    estimates = plain.fit(plain.effects)
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(brute.information(plain.design, estimates)))
    )
    expected = []
    for term, estimate, std_error in zip(plain.terms, estimates, std_errors):
        p_value = brute.zero_small_p_value(
            math.erfc(abs(estimate / std_error) / math.sqrt(2))
        )
        odds_ratios = np.exp(
            [
                estimate,
                estimate - 1.959963985 * std_error,
                estimate + 1.959963985 * std_error,
            ]
        )
        expected.append(
            (
                *term,
                estimate,
                std_error,
                (estimate / std_error) ** 2,
                p_value,
                *odds_ratios,
            )
        )

    assert_same_rows(
        delay_effects.delay_logit_inference(spark, data_dir).collect(),
        expected,
        tolerance=1e-6,
    )


def test_fit_statistics_match_reference(spark, data_dir, plain):
    (n, k), deviance, null_deviance = (
        plain.design.shape,
        plain.deviance(plain.effects),
        plain.deviance([]),
    )
    r_squared = 1 - np.exp((deviance - null_deviance) / n)
    auc = brute.auc(plain.design @ plain.fit(plain.effects), plain.labels)
    expected = (
        n,
        plain.labels.sum(),
        k,
        deviance,
        null_deviance,
        deviance + 2 * k,
        deviance + k * np.log(n),
    )
    expected += (
        r_squared,
        r_squared / (1 - np.exp(-null_deviance / n)),
        auc,
        2 * auc - 1,
    )

    assert tuple(
        delay_effects.delay_logit_fit_statistics(spark, data_dir).first()
    ) == approx(expected, rel=1e-8)


def test_global_and_per_effect_hypothesis_tests_match_reference(spark, data_dir, plain):
    expected = [
        (
            None,
            "likelihood_ratio",
            len(plain.terms) - 1,
            plain.deviance([]) - plain.deviance(plain.effects),
        ),
        (None, "score", *plain.score([], plain.effects)),
        (None, "wald", *plain.wald(plain.effects, plain.effects)),
        *(
            (effect, "wald", *plain.wald(plain.effects, [effect]))
            for effect in plain.effects
        ),
    ]

    effect_tests_df = delay_effects.delay_logit_effect_tests(spark, data_dir)

    assert_same_rows(
        effect_tests_df.drop("p_value").collect(), expected, tolerance=1e-6
    )


def test_association_statistics_match_reference(spark, data_dir, plain):
    concordant, tied = brute.compute_concordance_rates(
        plain.design @ plain.fit(plain.effects), plain.labels
    )
    n = len(plain.labels)
    events = plain.labels.sum()
    discordant = 1 - concordant - tied
    pairs = events * (n - events)
    somers_d = concordant - discordant
    expected = (
        pairs,
        100 * concordant,
        100 * discordant,
        100 * tied,
        somers_d,
        somers_d / (1 - tied),
    )
    expected += (somers_d * pairs / math.comb(n, 2), concordant + tied / 2)

    assert tuple(
        delay_effects.delay_logit_association(spark, data_dir).first()
    ) == approx(expected)


def test_stepwise_selection_and_output_tables_match_reference(
    spark, data_dir, plain, tmp_path
):
    steps_df = delay_effects.delay_logit_stepwise(spark, data_dir, output_dir=tmp_path)

    assert_same_rows(steps_df.collect(), plain.stepwise(), tolerance=1e-6)
    store = TableStore(spark, tmp_path)
    counts = store.read("delay_logit_rows").first()
    assert (counts.rows_read, counts.rows_used) == (
        len(brute.load_filtered_flights(data_dir)),
        len(plain.labels),
    )
    assert (
        counts.rows_read
        == counts.rows_incomplete + counts.rows_of_levels_left_out + counts.rows_used
    )
    selected = {
        row.effect for row in store.read("delay_logit_coefficients").collect()
    } - {"Intercept"}
    assert store.read("delay_logit_fit").first().deviance == approx(
        plain.deviance(selected)
    )


def test_stepwise_removes_redundant_effect(spark):
    rng = np.random.default_rng(3)
    a, b, noise = rng.normal(size=(3, 2000))
    pdf = pd.DataFrame(
        {"a": a, "b": b, "proxy": a + b + 0.7 * noise, "lone": "only level"}
    )
    pdf["is_delayed"] = (rng.random(2000) < 1 / (1 + np.exp(-a - b))).astype(int)

    with effect_fitter(
        spark.createDataFrame(pdf), "is_delayed", ["a", "b", "proxy"], ["lone"]
    ) as fitter:
        model, steps_df = fitter.select_stepwise()

    assert_same_rows(
        steps_df.collect(),
        ReferenceLogisticModel(pdf, ["a", "b", "proxy"], ["lone"]).stepwise(),
        tolerance=1e-6,
    )
    assert steps_df.collect()[-1][1:3] == ("remove", "proxy")
    assert model.effects == {"a", "b"}


def test_single_outcome_levels_are_dropped_iteratively(spark):
    mixed_outcome_rows = [
        (kind, sky, label) for kind in "ab" for sky in "xy" for label in (0, 1, 1)
    ]
    cascading_drop_rows = [("always late", "z", 1), ("c", "z", 0), ("c", "x", 1)]
    df = spark.createDataFrame(
        mixed_outcome_rows + cascading_drop_rows,
        "kind string, sky string, is_delayed int",
    )

    with effect_fitter(df, "is_delayed", [], ["kind", "sky"]) as fitter:
        patterns = fitter.patterns

    assert patterns.design.levels == {"kind": ["a", "b"], "sky": ["x", "y"]}
    assert tuple(patterns.row_counts().first()) == (15, 0, 3, 12)
    assert {row.level_name for row in patterns.levels_left_out().collect()} == {
        "always late",
        "z",
        "c",
    }


def test_fits_high_cardinality_categorical_effect(spark):
    # Each level has delay odds of 1:1 or 1:2 in clear weather; fog triples the odds.
    counts = [(level, "clear", 1, 1 + level % 2) for level in range(3000)]
    counts += [(level, "fog", 3, non_events) for level, _, _, non_events in counts]
    rows = [
        (f"{level:04}", sky, n < events)
        for level, sky, events, non_events in counts
        for n in range(events + non_events)
    ]
    df = spark.createDataFrame(
        pd.DataFrame(rows, columns=["kind", "sky", "is_delayed"]).astype(
            {"is_delayed": int}
        )
    )

    with effect_fitter(df, "is_delayed", [], ["kind", "sky"]) as fitter:
        model = fitter.full_model()

    estimates = [row.estimate for row in model.coefficient_table().collect()]
    assert estimates == approx(
        [*(-math.log(1 + level % 2) for level in range(3000)), math.log(3)], abs=1e-7
    )
    assert model.fit_table().first().k == 3001 and [
        test.df for test in model.effect_tests()
    ] == [2999, 1]
