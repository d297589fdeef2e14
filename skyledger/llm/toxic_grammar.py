"""Pattern grammar for toxic clauses: a cascade of small finite-state transducers and their seed lexicon.

Three transducers tag scopes: reported speech, negation and personal targeting. Each of the others detects one attack
type: an insult, a threat, or a slight (a word that also has benign uses). An attack is scored at the end of its clause
based on its scope tags. As a result, "you are an idiot" scores higher than "what an idiot", while "you are not an
idiot", "they said you are an idiot" and "kill the process" contribute very little.
"""

from __future__ import annotations

from functools import reduce

from skyledger.llm.transducers import Arc, Symbol, Transducer, compose, memoise

ATTACK_TYPES = ("insult", "threat", "slight")

# Common English, German, French and Spanish words for each tag.
SEED_WORDS = {
    "insult": """asshole bastard bitch clown cretin disgusting dumb fool idiot idiots imbecile jerk loser losers moron
        morons pathetic scum stupid trash worthless arschloch dummkopf trottel abruti connard crétin imbécile
        estúpido gilipollas idiota imbécil""",
    "threat": """destroy hurt kill murder punch shoot stab strangle erschießen töten umbringen buter frapper tuer
        apuñalar golpear matar""",
    "target": "you your yours yourself dein deine dich dir euch toi tu vous eres usted vosotros",
    "speaker": "i we ich wir je yo",
    "negator": "cannot never no nobody not kein keine nicht nie jamais pas nunca",
    "limiter": "just merely only nur seulement solo sólo",
    "contrast": "but however aber sondern mais pero sino",
    "reporter": """called claimed quoted reported said says told wrote nannte sagte schrieb dit écrit dijo escribió
        llamó""",
}
PUNCTUATION = {"end": ".!?;", "pause": ",", "quote": '"“”„«»'}
NEGATION_SUFFIXES = ("n't", "n’t")

# Default weights before training. The weights along a clause's path sum to its log evidence.
PRIOR_WEIGHTS = {
    "insult": 1.8,
    "threat": -1.2,
    "slight": 1.0,
    "aimed": 3.0,
    "repeated": 0.7,
    "negated": -6.0,
    "reported": -6.0,
}

_NEGATION_WINDOW = 3


def build_clause_grammar() -> Transducer:
    """Build the composed transducer. It reads one tag per token and emits weights only on clause-ending arcs."""
    return memoise(
        reduce(
            compose,
            [
                _build_reported_speech_transducer(),
                _build_negation_transducer(),
                _build_target_transducer(),
                *map(_build_attack_transducer, ATTACK_TYPES),
            ],
        )
    )


def _build_reported_speech_transducer() -> Transducer:
    """Build a transducer that tags quoted tokens, and tokens after a reporting verb up to a "but" or the clause end.

    First-person reports ("I said") count as the author's own speech. A line's ``last_quote`` can only close a
    quotation, so an unmatched quotation mark does not lower the score.
    """

    def transition(state: str, symbol: Symbol) -> Arc:
        if state == "quoted":
            return Arc(
                "own" if symbol & {"quote", "last_quote"} else state,
                symbol | {"reported"},
            )
        if "quote" in symbol:
            return Arc("quoted", symbol)
        if state == "indirect":
            return Arc(
                "own" if symbol & {"contrast", "end"} else state, symbol | {"reported"}
            )
        if "reporter" in symbol and state != "after_speaker":
            return Arc("indirect", symbol)
        return Arc("after_speaker" if "speaker" in symbol else "own", symbol)

    return Transducer("own", transition)


def _build_negation_transducer() -> Transducer:
    """Build a transducer that tags up to ``_NEGATION_WINDOW`` tokens after a negator.

    The scope ends early at a comma, a "but", the clause end or a limiter, so "not only" is not treated as negation.
    """

    def transition(words_left: int, symbol: Symbol) -> Arc:
        output = symbol | {"negated"} if words_left else symbol
        if "negator" in symbol:
            return Arc(_NEGATION_WINDOW, output)
        return Arc(
            (
                0
                if symbol & {"pause", "contrast", "limiter", "end"}
                else max(words_left - 1, 0)
            ),
            output,
        )

    return Transducer(0, transition)


def _build_target_transducer() -> Transducer:
    """Build a transducer that tags the end of a clause as ``aimed`` if the clause addresses a person."""

    def transition(has_target: bool, symbol: Symbol) -> Arc:
        if "end" in symbol:
            return Arc(False, symbol | {"aimed"} if has_target else symbol)
        return Arc(has_target or "target" in symbol, symbol)

    return Transducer(False, transition)


def _build_attack_transducer(kind: str) -> Transducer:
    """Build a transducer that scores the least mitigated attack of type ``kind`` in a clause and flags repeats."""

    def transition(
        state: tuple[tuple[str, ...], tuple[str, ...]] | None, symbol: Symbol
    ) -> Arc:
        if kind in symbol:
            mitigators = tuple(sorted(symbol & {"negated", "reported"}))
            return Arc(
                (
                    (mitigators, ())
                    if state is None
                    else (min(state[0], mitigators, key=len), ("repeated",))
                ),
                symbol,
            )
        if "end" not in symbol or state is None:
            return Arc(state, symbol)
        return Arc(None, symbol, (kind, *(symbol & {"aimed"}), *state[1], *state[0]))

    return Transducer(None, transition)
