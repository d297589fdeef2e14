"""Deterministic weighted finite-state transducers and their composition.

A symbol is a set of tags. Each arc consumes one symbol, emits one, and references its weights by name, so the same
transducer can run with different weight values. Weights are additive along a path and under composition.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import cache
from typing import NamedTuple

Symbol = frozenset[str]


class Arc(NamedTuple):
    """A transition: the next state, the output symbol and the names of the weights to apply."""

    state: Hashable
    output: Symbol
    weights: tuple[str, ...] = ()


class Transducer(NamedTuple):
    """A start state and a transition function that maps a state and input symbol to an arc."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return the product transducer that feeds the output of ``first`` into ``second``."""

    def transition(states: tuple[Hashable, Hashable], symbol: Symbol) -> Arc:
        first_arc = first.arc(states[0], symbol)
        second_arc = second.arc(states[1], first_arc.output)
        return Arc(
            (first_arc.state, second_arc.state),
            second_arc.output,
            first_arc.weights + second_arc.weights,
        )

    return Transducer((first.start, second.start), transition)


def memoise(transducer: Transducer) -> Transducer:
    """Return an equivalent transducer that caches arcs lazily, since few product states are ever reached."""
    return transducer._replace(arc=cache(transducer.arc))
