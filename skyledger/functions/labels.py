"""Reusable display labels for string values and numeric ranges."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.literals import number, quoted, text


@dataclass(frozen=True)
class ValueLabels:
    """Map string values to labels, defaulting to ``other`` for nulls and unmapped values."""

    labels: Mapping[str, str]
    other: str

    def __call__(self, column: str) -> Column:
        cases = " ".join(
            f"WHEN {text(value)} THEN {text(label)}"
            for value, label in self.labels.items()
        )
        return F.expr(f"CASE {quoted(column)} {cases} ELSE {text(self.other)} END")

    @property
    def outcomes(self) -> list[str]:
        """All possible output labels, sorted."""
        return sorted({*self.labels.values(), self.other})


@dataclass(frozen=True)
class RangeLabels:
    """Bucket numbers by the exclusive upper bounds in ``below``, labelling the rest ``top``. Nulls are preserved."""

    below: Mapping[float, str]
    top: str

    def __call__(self, column: str) -> Column:
        value = quoted(column)
        cases = " ".join(
            f"WHEN {value} < {number(upper_bound)} THEN {text(label)}"
            for upper_bound, label in sorted(self.below.items())
        )
        return F.expr(
            f"CASE {cases} WHEN {value} IS NOT NULL THEN {text(self.top)} END"
        )
