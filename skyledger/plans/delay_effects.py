"""Delay inference for the batch report: unpenalised logistic regression on the filtered flights.

The effects are duration, passengers and three categorical variables, each dummy-encoded with its first level as the
reference. Flights missing any of these are excluded. Levels with only one outcome are also excluded, because they
have no finite coefficient.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.distributions import SIGNIFICANCE_LEVEL
from skyledger.operators.effect_models import EffectFitter, EffectModel, effect_fitter
from skyledger.plans.treatments import read_filtered
from skyledger.schema import CATEGORICAL_EFFECTS
from skyledger.settings import require_probability
from skyledger.storage.store import TableStore

NUMERIC_EFFECTS = ("flight_duration_minutes", "passengers")


def delay_logit_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coefficient of the full delay model with its Wald test, odds ratio and 95% confidence interval."""
    return _fit_full_model(spark, data_dir).coefficient_table()


def delay_logit_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full delay model's deviances, information criteria, generalised R-squared and concordance."""
    return _fit_statistics(_fit_full_model(spark, data_dir))


def delay_logit_effect_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the overall significance of the full delay model, and of each effect controlling for the others.

    The levels of a categorical effect are tested jointly, which per-coefficient tests cannot do.
    """
    with _delay_fitter(read_filtered(spark, data_dir)) as fitter:
        return fitter.full_model().test_table(fitter.intercept_only())


def delay_logit_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the full delay model's concordant, discordant and tied pairs of delayed and non-delayed flights."""
    return _fit_full_model(spark, data_dir).association_table()


def delay_logit_stepwise(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    entry_level: float = SIGNIFICANCE_LEVEL,
    stay_level: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run stepwise effect selection for the delay model and return each step with its test.

    An effect is added if its score test p-value is below ``entry_level``, and removed if its Wald test p-value is
    above ``stay_level``. Writes ``delay_logit_stepwise``; the selected model's ``delay_logit_coefficients``,
    ``delay_logit_tests`` and ``delay_logit_fit``; and ``delay_logit_rows`` and ``delay_logit_levels_left_out``.
    """
    return publish_stepwise(
        read_filtered(spark, data_dir),
        TableStore(spark, output_dir),
        entry_level,
        stay_level,
    )


def publish_stepwise(
    filtered: DataFrame,
    store: TableStore,
    entry_level: float = SIGNIFICANCE_LEVEL,
    stay_level: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Write the selection steps and the selected model's coefficients, tests, fit and exclusions; return the steps."""
    require_probability("entry_level", entry_level)
    require_probability("stay_level", stay_level)
    with _delay_fitter(filtered) as fitter:
        model, steps = fitter.select_stepwise(entry_level, stay_level)
        tests = model.test_table(fitter.intercept_only())
    tables = {
        "delay_logit_stepwise": steps,
        "delay_logit_coefficients": model.coefficient_table,
        "delay_logit_tests": tests,
        "delay_logit_fit": lambda: _fit_statistics(model),
        "delay_logit_rows": model.patterns.row_counts,
        "delay_logit_levels_left_out": model.patterns.levels_left_out,
    }
    return store.replace_all(tables)["delay_logit_stepwise"]


def _delay_fitter(filtered: DataFrame) -> AbstractContextManager[EffectFitter]:
    return effect_fitter(filtered, "is_delayed", NUMERIC_EFFECTS, CATEGORICAL_EFFECTS)


def _fit_full_model(spark: SparkSession, data_dir: str) -> EffectModel:
    with _delay_fitter(read_filtered(spark, data_dir)) as fitter:
        return fitter.full_model()


def _fit_statistics(model: EffectModel) -> DataFrame:
    return model.fit_table().withColumnRenamed("n_events", "n_delayed")
