"""Prepare data for logistic regression with numeric and class (categorical) effects.

Rows with identical predictor values are aggregated into covariate patterns with trial and event counts, so fitting
scans only the distinct patterns instead of every row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.literals import array_literal, quoted, text
from skyledger.functions.values import linear_combination
from skyledger.operators.columns import (
    complete_cases,
    is_complete_sql,
    stack_columns,
    with_finite_values,
)
from skyledger.operators.design import DesignSpec
from skyledger.operators.encoding import CODE_SUFFIX, CodeBook, encoded_column_names
from skyledger.operators.summaries import summarise
from skyledger.storage.workspace import checkpoint

_OUTCOME_SUMS = {"trials": "sum(trials)", "events": "sum(events)"}


@dataclass(frozen=True)
class EffectDesign:
    """A design with an intercept, numeric effects, and a dummy variable for each class level except the first."""

    numeric: tuple[str, ...]
    levels: Mapping[str, Sequence[str]]

    @cached_property
    def terms(self) -> list[tuple[str, str | None]]:
        """The effect and level of each design column."""
        dummies = [
            (name, level)
            for name, levels in self.levels.items()
            for level in levels[1:]
        ]
        return [("Intercept", None), *((name, None) for name in self.numeric), *dummies]

    @property
    def effects(self) -> list[str]:
        """The effects with at least one design column, which excludes single-level classes."""
        return list(dict.fromkeys(effect for effect, _ in self.terms[1:]))

    def positions(self, effects: Sequence[str]) -> list[int]:
        """Return the design column indices of the given effects."""
        return [
            index
            for index, (effect, _) in enumerate(self.terms)
            if index and effect in effects
        ]

    @property
    def layout(self) -> DesignSpec:
        """The design matrix layout, without effect or level names."""
        return DesignSpec(len(self.numeric), tuple(map(len, self.levels.values())))

    def log_odds(self, coefficients: np.ndarray) -> Column:
        """Build the linear predictor expression. Class columns must already be encoded as level indices."""
        logit = linear_combination(
            coefficients[0], self.numeric, coefficients[self.positions(self.numeric)]
        )
        for name in self.levels:
            level_coefficients = array_literal(
                [0.0, *coefficients[self.positions([name])]], "array<double>"
            )
            logit += level_coefficients[F.col(quoted(name + CODE_SUFFIX))]
        return logit


@dataclass(frozen=True)
class CovariatePatterns:
    """Distinct combinations of predictor values, with their trial and event counts.

    ``used`` holds the encoded patterns to fit. ``read`` holds all patterns, including incomplete and excluded ones.
    """

    design: EffectDesign
    codes: CodeBook
    used: DataFrame
    read: DataFrame
    trials: int
    events: int

    @classmethod
    def gather(
        cls, df: DataFrame, label: str, numeric: Sequence[str], classes: Sequence[str]
    ) -> CovariatePatterns:
        """Aggregate rows into patterns, excluding incomplete rows and rows in levels with only one outcome.

        Such a level causes separation and has no finite coefficient. Dropping its rows can leave another level with
        only one outcome, so the check repeats until none remain. Only levels with both outcomes are collected.
        """
        aggs = {"trials": "count(*)", "events": f"sum({quoted(label)})"}
        patterns_df = checkpoint(
            summarise(
                with_finite_values(df, numeric),
                [*numeric, *classes],
                keep_null_keys=True,
                **aggs,
            )
        )
        keyed_df = patterns_df.withColumn(
            "_pattern", F.xxhash64(*map(quoted, patterns_df.columns))
        )
        complete_df = used_df = complete_cases(keyed_df, [*numeric, *classes])
        while True:
            # Append a constant class column to compute the overall counts in the same job.
            outcomes_df = _sum_outcomes_by_level(
                used_df.withColumn("_all", F.lit("")), [*classes, "_all"]
            )
            valid_levels = outcomes_df.filter(
                "events > 0 AND events < trials"
            ).collect()
            rows_by_class = {
                name: [row for row in valid_levels if row.effect == name]
                for name in classes
            }
            trials, events = next(
                (
                    (row.trials, row.events)
                    for row in valid_levels
                    if row.effect == "_all"
                ),
                (0, 0),
            )
            levels = {
                name: sorted(row.level_name for row in rows)
                for name, rows in rows_by_class.items()
            }
            codes = CodeBook.from_counts(
                df.sparkSession, [row[:3] for row in valid_levels], classes
            )
            used_df = complete_cases(
                codes.encode(complete_df, "_pattern"), encoded_column_names(classes)
            )
            if all(
                sum(row.trials for row in rows) == trials
                for rows in rows_by_class.values()
            ):
                return cls(
                    EffectDesign(tuple(numeric), levels),
                    codes,
                    used_df,
                    patterns_df,
                    trials,
                    events,
                )

    def levels_left_out(self) -> DataFrame:
        """Return the levels that occur in complete rows but are excluded from the model, with row and event counts."""
        classes = list(self.design.levels)
        outcomes_df = _sum_outcomes_by_level(
            complete_cases(self.read, [*self.design.numeric, *classes]), classes
        )
        included_df = self.codes.table.selectExpr(
            "column_name AS effect", "category_value AS level_name"
        )
        excluded_df = outcomes_df.join(included_df, included_df.columns, "left_anti")
        return excluded_df.withColumnsRenamed(
            {"trials": "num_rows", "events": "num_events"}
        )

    def row_counts(self) -> DataFrame:
        """Count the rows read, dropped as incomplete, dropped for an excluded level, and used."""
        is_complete = is_complete_sql([*self.design.numeric, *self.design.levels])
        read_sql = "coalesce(sum(trials), 0)"
        complete_sql = f"coalesce(sum(IF({is_complete}, trials, 0)), 0)"
        return self.read.selectExpr(
            f"{read_sql} AS rows_read",
            f"{read_sql} - {complete_sql} AS rows_incomplete",
            f"{complete_sql} - {self.trials} AS rows_of_levels_left_out",
            f"{self.trials}L AS rows_used",
        )


def _sum_outcomes_by_level(patterns_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    levels_df = stack_columns(patterns_df, classes, keep=list(_OUTCOME_SUMS))
    outcomes_df = summarise(levels_df, ["position", "value"], **_OUTCOME_SUMS)
    effect_sql = f"array({', '.join(map(text, classes))})[position] AS effect"
    return outcomes_df.selectExpr(effect_sql, "value AS level_name", *_OUTCOME_SUMS)
