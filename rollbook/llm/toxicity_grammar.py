"""A grammar for abusive language, composed from five weighted finite-state transducers.

Each transducer consumes the previous one's output symbols, and weights multiply along the cascade.
The composition is a single transition table that consumes a line word by word and emits a weighted
``ABUSE`` or ``ATTACK`` wherever a pattern ends. For example, "you are an idiot" is an attack, while
"you are not an idiot" and "she said you are an idiot" get only a fraction of its weight.
"""

from collections.abc import Callable, Hashable
from enum import IntEnum
from functools import cache, reduce
from typing import NamedTuple


class Symbol(IntEnum):
    """Grammar categories for words and punctuation. The last four are emitted by transducers."""

    WORD = 0
    LINK = 1
    BOOST = 2
    INSULT = 3
    INTENT = 4
    HARM = 5
    DOOM = 6
    PERSON = 7
    NEGATOR = 8
    SAYING = 9
    QUOTE = 10
    COMMA = 11
    STOP = 12
    LINE_END = 13
    ABUSE = 14
    MENACE = 15
    CURSE = 16
    ATTACK = 17


# The built-in English lexicon, which needs no labels, and the punctuation that delimits clauses.
_WORDS_BY_SYMBOL = {
    Symbol.INSULT: """
        asshole assholes bastard bastards bitch bitches clown clowns cretin cretins dimwit
        disgusting dumb dumbass fool fools idiot idiotic idiots imbecile imbeciles jerk jerks loser
        losers lowlife moron moronic morons pathetic scum scumbag scumbags stupid trash vermin
        worthless
    """,
    Symbol.HARM: "choke harm hurt kill lynch maim murder punch shoot stab strangle torture",
    Symbol.DOOM: "burn die rot",
    Symbol.INTENT: "deserve go going gonna hope i'd i'll shall should wanna want we'll will wish",
    Symbol.PERSON: "y'all you you'll you're yourself yourselves",
    Symbol.BOOST: "absolute bloody complete damn fucking total totally utter utterly very",
    Symbol.NEGATOR: "ain't aren't can't cannot don't isn't never nobody not wasn't won't wouldn't",
    Symbol.SAYING: "called claimed claims quoted replied said says shouted told wrote yelled",
    Symbol.LINK: "a all an are be being is just look really so sound such think to was were",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.COMMA: ", :",
    Symbol.STOP: ". ! ? ; 。",
}
WORD_TO_SYMBOL = {
    word: symbol for symbol, words in _WORDS_BY_SYMBOL.items() for word in words.split()
}
WORD_TO_SYMBOL["\n"] = Symbol.LINE_END

# A line must contain one of these symbols for any pattern to match.
TRIGGERS = (Symbol.INSULT, Symbol.HARM, Symbol.DOOM)
CLAUSE_ENDS = (Symbol.STOP, Symbol.LINE_END)
MATCH_SYMBOLS = (Symbol.ABUSE, Symbol.ATTACK)

BOOSTED = 1.5
THREATENED = 2.0
NEGATED = 0.05
REPORTED = 0.15

_PASS_THROUGH_SYMBOLS = (Symbol.LINK, Symbol.BOOST, Symbol.NEGATOR)
_CLAUSE_OPENERS = (*CLAUSE_ENDS, Symbol.COMMA, Symbol.QUOTE)

Arc = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    """A start state and a transition function: (state, symbol) -> (next state, output, weight)."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]


def _insult_transition(boosted: bool, symbol: Symbol) -> Arc:
    """Emit ``ABUSE`` for an insult, with a higher weight after an intensifier."""
    if symbol == Symbol.INSULT:
        return False, Symbol.ABUSE, BOOSTED if boosted else 1
    return symbol == Symbol.BOOST or (boosted and symbol == Symbol.LINK), symbol, 1


def _threat_transition(intended: bool, symbol: Symbol) -> Arc:
    """Emit a threat for a violent verb that follows an intent word or starts a clause."""
    if symbol in (Symbol.HARM, Symbol.DOOM):
        threat = Symbol.MENACE if symbol == Symbol.HARM else Symbol.CURSE
        return False, threat if intended else Symbol.WORD, 1
    if symbol == Symbol.INTENT:
        return True, Symbol.LINK, 1
    return (
        symbol in _CLAUSE_OPENERS
        or (intended and symbol in (*_PASS_THROUGH_SYMBOLS, Symbol.PERSON)),
        symbol,
        1,
    )


def _target_transition(state: str, symbol: Symbol) -> Arc:
    """Emit ``ATTACK`` for ``ABUSE`` or ``CURSE`` after a ``PERSON``, or ``MENACE`` before one."""
    if (state, symbol) == ("menace", Symbol.PERSON):
        return "addressed", Symbol.ATTACK, THREATENED
    if symbol == Symbol.PERSON:
        return "addressed", symbol, 1
    if symbol == Symbol.MENACE:
        return "menace", Symbol.LINK, 1
    if state in ("addressed", "nearby") and symbol in (Symbol.ABUSE, Symbol.CURSE):
        return "addressed", Symbol.ATTACK, THREATENED if symbol == Symbol.CURSE else 1
    if symbol in _PASS_THROUGH_SYMBOLS:
        return state, symbol, 1
    return (
        "nearby" if (state, symbol) == ("addressed", Symbol.WORD) else "nobody",
        symbol,
        1,
    )


def _negation_transition(negated: bool, symbol: Symbol) -> Arc:
    """Heavily down-weight matches that follow a negator, up to the next ordinary word."""
    if symbol in MATCH_SYMBOLS:
        return negated, symbol, NEGATED if negated else 1
    still_negated = negated and symbol in (*_PASS_THROUGH_SYMBOLS, Symbol.PERSON)
    return still_negated or symbol == Symbol.NEGATOR, symbol, 1


def _reported_speech_transition(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Down-weight matches inside quotation marks or after a reporting verb in the same clause."""
    reported, quoted = state
    weight = REPORTED if symbol in MATCH_SYMBOLS and (reported or quoted) else 1
    reported = symbol == Symbol.SAYING or (reported and symbol not in CLAUSE_ENDS)
    quoted = symbol != Symbol.LINE_END and quoted != (symbol == Symbol.QUOTE)
    return (reported, quoted), symbol, weight


CASCADE = (
    Transducer(False, _insult_transition),
    Transducer(True, _threat_transition),
    Transducer("nobody", _target_transition),
    Transducer(False, _negation_transition),
    Transducer((False, False), _reported_speech_transition),
)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` into ``second``."""

    def step(states: tuple, symbol: Symbol) -> Arc:
        first_state, intermediate_symbol, first_weight = first.step(states[0], symbol)
        second_state, output, second_weight = second.step(
            states[1], intermediate_symbol
        )
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), step)


@cache
def arcs() -> list[list[Arc]]:
    """Build the cascade's transition table, indexed by state and input symbol. Start state is 0."""
    start, step = reduce(compose, CASCADE)
    states, table = [start], []
    for state in states:
        row = [step(state, symbol) for symbol in Symbol if symbol <= Symbol.LINE_END]
        states.extend(dict.fromkeys(arc[0] for arc in row if arc[0] not in states))
        table.append(
            [(states.index(next_state), *emission) for next_state, *emission in row]
        )
    return table
