"""Validation of user-supplied settings, run before any data is read."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Collection, Sequence
from typing import Any


def get_default_settings(function: Callable[..., Any]) -> dict[str, Any]:
    """Return the function's user-configurable settings (its keyword-only parameters) and their defaults."""
    parameters = inspect.signature(function).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def require_choice(
    kind: str, selected: Sequence[str], allowed: Collection[str]
) -> None:
    """Raise ``ValueError`` if ``selected`` is a bare string, is empty, or has unknown or duplicate names."""
    if isinstance(selected, str):
        raise ValueError(
            f"Give a list of {kind} names, not the single text {selected!r}."
        )
    if not selected:
        raise ValueError(f"Choose at least one {kind} from: {', '.join(allowed)}.")
    unknown = [name for name in selected if name not in allowed]
    if unknown:
        raise ValueError(
            f"Unknown {kind} {', '.join(unknown)}; choose from: {', '.join(allowed)}."
        )
    if len(set(selected)) < len(selected):
        raise ValueError(f"Name each {kind} only once: {', '.join(selected)}.")


def require_between(setting: str, value: float, low: float, high: float) -> None:
    """Raise ``ValueError`` unless ``value`` is between ``low`` and ``high``, inclusive."""
    if not low <= value <= high:
        raise ValueError(f"{setting} must lie between {low} and {high}, not {value}.")


def require_positive(setting: str, value: float) -> None:
    """Raise ``ValueError`` if ``value`` is zero, negative or NaN."""
    if not value > 0:
        raise ValueError(f"{setting} must be positive, not {value}.")


def require_probability(setting: str, value: float) -> None:
    """Raise ``ValueError`` unless ``value`` is strictly between 0 and 1."""
    if not 0 < value < 1:
        raise ValueError(f"{setting} must lie strictly between 0 and 1, not {value}.")
