"""Cleaning rules, label encodings and scalers that are fitted together, saved and applied to new data."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import astuple, dataclass, field, replace

from pyspark.sql import DataFrame

from skyledger.concurrency import run_concurrently
from skyledger.functions.literals import number, quoted
from skyledger.functions.values import finite_sql
from skyledger.operators.encoding import CODE_SUFFIX, CodeBook
from skyledger.operators.repairs import (
    CleaningRule,
    apply_cleaning_rules,
    fit_cleaning_rules,
)
from skyledger.operators.scaling import ScalerParams, fit_scalers, scaler_aggregates_sql
from skyledger.operators.small_tables import create_inline_table
from skyledger.operators.summaries import summarise_columns
from skyledger.storage.store import TableStore

PARAMETER_TABLE = "preparation_parameters"
CODE_TABLE = "category_codes"

_PARAMETER_SCHEMA = "measure string, fill_value double, lower_fence double, upper_fence double, mean_value double, std_value double"


@dataclass(frozen=True)
class PreprocessingModel:
    """Cleaning rules, label encodings and scaler parameters fitted on one table."""

    repairs: Mapping[str, CleaningRule]
    codes: CodeBook | None = None
    scales: Mapping[str, ScalerParams] = field(default_factory=dict)

    @classmethod
    def learn(
        cls, df: DataFrame, features: Sequence[str], clipped: Collection[str] = ()
    ) -> PreprocessingModel:
        """Fit cleaning rules for numeric features and label encodings for categorical ones, named ``<column>_enc``."""
        numeric_cols, categorical_cols = _split_features(features)
        if not categorical_cols:
            return cls(fit_cleaning_rules(df, numeric_cols, clipped))
        fit_jobs = (
            lambda: fit_cleaning_rules(df, numeric_cols, clipped),
            lambda: CodeBook.learn(df, categorical_cols),
        )
        return cls(*run_concurrently(df.sparkSession, *fit_jobs))

    def with_scales(
        self, df: DataFrame, features: Sequence[str], row_key: str
    ) -> PreprocessingModel:
        """Return a copy with scalers (mean and standard deviation) fitted on the cleaned features."""
        return replace(self, scales=fit_scalers(self.clean(df, row_key), features))

    def clean(self, df: DataFrame, row_key: str) -> DataFrame:
        """Impute and clip numeric columns and add label-encoded columns. Supports streaming DataFrames."""
        cleaned_df = apply_cleaning_rules(df, self.repairs)
        return (
            cleaned_df if self.codes is None else self.codes.encode(cleaned_df, row_key)
        )

    def tables(self, store: TableStore) -> dict[str, DataFrame]:
        """Return the tables to save so that :meth:`load` can restore this model."""
        rows = [
            (
                name,
                *astuple(self.repairs.get(name, CleaningRule())),
                *astuple(self.scales.get(name, ScalerParams(None, None))),
            )
            for name in {**self.repairs, **self.scales}
        ]
        parameter_tables = {
            PARAMETER_TABLE: create_inline_table(store.spark, rows, _PARAMETER_SCHEMA)
        }
        return (
            parameter_tables
            if self.codes is None
            else {**parameter_tables, CODE_TABLE: self.codes.table}
        )

    @classmethod
    def load(cls, store: TableStore, features: Sequence[str]) -> PreprocessingModel:
        """Load the saved preprocessing parameters for the given features."""
        numeric_cols, categorical_cols = _split_features(features)
        rows = {row.measure: row for row in store.read(PARAMETER_TABLE).collect()}
        if missing_cols := [name for name in numeric_cols if name not in rows]:
            raise ValueError(
                f"The preparation in {store.root} does not cover {', '.join(missing_cols)}."
            )
        return cls(
            {
                name: CleaningRule(
                    rows[name].fill_value,
                    rows[name].lower_fence,
                    rows[name].upper_fence,
                )
                for name in numeric_cols
            },
            (
                CodeBook.from_table(store.read(CODE_TABLE), categorical_cols)
                if categorical_cols
                else None
            ),
            {
                name: ScalerParams(rows[name].mean_value, rows[name].std_value)
                for name in features
                if name in rows
            },
        )


def build_parameter_report(
    df: DataFrame, rules: Mapping[str, CleaningRule]
) -> DataFrame:
    """Return the parameter table for the cleaning rules, with counts of imputed and clipped values."""

    def build_aggregates(name: str) -> dict[str, str]:
        rule = rules[name]
        imputed = rule.filled_sql(name)
        cleaned = rule.repaired_sql(name)
        return {
            "fill_value": number(rule.fill_value),
            "filled_count": f"count({imputed}) - count({finite_sql(quoted(name))})",
            "lower_fence": number(rule.lower_fence),
            "upper_fence": number(rule.upper_fence),
            "clipped_count": (
                "bigint(NULL)"
                if rule.lower_fence is None
                else f"count_if({imputed} <> {cleaned})"
            ),
            **scaler_aggregates_sql(cleaned),
        }

    return summarise_columns(df, list(rules), build_aggregates)


def _split_features(features: Sequence[str]) -> tuple[list[str], list[str]]:
    numeric_cols = [name for name in features if not name.endswith(CODE_SUFFIX)]
    return numeric_cols, [
        name.removesuffix(CODE_SUFFIX) for name in features if name not in numeric_cols
    ]
