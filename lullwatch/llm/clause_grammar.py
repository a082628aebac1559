"""A weighted finite-state grammar for scoring abusive clauses.

Five small transducers each read a clause's tags from left to right, rewriting some and assigning
weights. They are composed into one transducer whose weights are the products of theirs. A clause's
score is the sum of its ATTACK arc weights times the weight of its STOP arc. So "you are an idiot"
scores higher than an isolated "idiot", while "you are no idiot" and "she said you are an idiot"
score low.
"""

from collections.abc import Callable, Hashable, Iterable
from enum import IntEnum
from functools import reduce
from typing import NamedTuple

import numpy as np

Tag = IntEnum(
    "Tag",
    "WORD INSULT BOOSTER HARM INTENT TARGET NEGATOR REPORT QUOTE PAUSE STOP ATTACK",
    start=0,
)

# Built-in lexicon in English, French, German and Spanish. Contractions are listed in tokenized
# form: "don't" is "don", "'" and "t". Additional insults are learned from labels.
GRAMMAR_WORDS = {
    Tag.INSULT: "idiot idiots moron morons imbecile stupid dumb jerk bastard asshole "
    "idiote imbécile crétin connard abruti dummkopf trottel arschloch idiota imbécil estúpido",
    Tag.BOOSTER: "fucking damn total complete absolute utter sale pauvre verdammter maldito",
    Tag.HARM: "kill murder hurt shoot stab strangle punch tuer frapper töten umbringen matar",
    Tag.INTENT: "will ll shall gonna going vais allons werde werden voy vamos",
    Tag.TARGET: "you your yourself yourselves him her them te toi vous dich dir euch usted",
    Tag.NEGATOR: "not no never nobody don doesn didn isn aren wasn weren won wouldn "
    "ne pas jamais nicht kein keine nie nunca",
    Tag.REPORT: "said says wrote writes called calls claimed shouted told quoted according "
    "dit écrit selon sagte schrieb nannte dijo escribió según",
    Tag.QUOTE: '" “ ” „ « »',
    Tag.PAUSE: ", but mais aber sondern pero",
    Tag.STOP: ". ! ? ; \n",
}

BOOST_WEIGHT = 1.5
INTENT_WEIGHT = 2.0
UNTARGETED_WEIGHT = 0.5
NEGATION_WEIGHT = 0.1
REPORTED_SPEECH_WEIGHT = 0.15
_OBJECT_WINDOW_WORDS = 3
_NEGATION_WINDOW_WORDS = 5

Arc = tuple[Hashable, Tag, float]


class Transducer(NamedTuple):
    """Transition tables indexed by state and input tag. State 0 is the initial state."""

    next_state: np.ndarray
    output: np.ndarray
    weight: np.ndarray

    @classmethod
    def from_rule(
        cls, initial_state: Hashable, rule: Callable[[Hashable, Tag], Arc]
    ) -> "Transducer":
        """Build the transition tables for a rule over all reachable states."""
        states, arcs = [initial_state], []
        for state in states:
            for tag in Tag:
                next_state, output, weight = rule(state, tag)
                if next_state not in states:
                    states.append(next_state)
                arcs.append((states.index(next_state), output, weight))
        return cls(*(np.reshape(table, (-1, len(Tag))) for table in zip(*arcs)))

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer over state pairs that feeds this transducer's output to `other`."""
        n_other_states = len(other.weight)
        arcs = np.arange(n_other_states)[None, :, None], self.output[:, None, :]
        tables = (
            self.next_state[:, None, :] * n_other_states + other.next_state[arcs],
            other.output[arcs],
            self.weight[:, None, :] * other.weight[arcs],
        )
        return Transducer(*(table.reshape(-1, len(Tag)) for table in tables))

    def weigh(self, clause: Iterable[tuple[int, float]], quoted: bool = False) -> float:
        """Score a clause from the (tag, strength) pair of each word before its STOP.

        Set `quoted` if the clause starts inside a quotation opened by an earlier clause.
        """
        state = self.next_state.item(0, Tag.QUOTE) if quoted else 0
        total = 0.0
        for tag, strength in clause:
            if self.output.item(state, tag) == Tag.ATTACK:
                total += strength * self.weight.item(state, tag)
            state = self.next_state.item(state, tag)
        return total * self.weight.item(state, Tag.STOP)


def insult(after_booster: bool, tag: Tag) -> Arc:
    """Tag an insult as an attack, with a higher weight directly after a booster."""
    if tag == Tag.INSULT:
        return False, Tag.ATTACK, BOOST_WEIGHT if after_booster else 1.0
    return tag == Tag.BOOSTER, tag, 1.0


def threat(state: tuple[bool, bool, int], tag: Tag) -> Arc:
    """Emit an attack when a violent verb targets a person, with a higher weight after INTENT.

    The object either follows the verb ("kill you") or appears between the intent marker and the
    verb ("je vais te tuer").
    """
    has_intent, after_target, object_window = state
    if tag == Tag.TARGET and object_window or tag == Tag.HARM and after_target:
        return (has_intent, False, 0), Tag.ATTACK, INTENT_WEIGHT if has_intent else 1.0
    if tag == Tag.PAUSE:
        return (False, False, 0), tag, 1.0
    object_window = (
        _OBJECT_WINDOW_WORDS if tag == Tag.HARM else max(0, object_window - 1)
    )
    return (
        (
            has_intent or tag == Tag.INTENT,
            has_intent and tag == Tag.TARGET,
            object_window,
        ),
        tag,
        1.0,
    )


def target(has_target: bool, tag: Tag) -> Arc:
    """Down-weight clauses that have no target."""
    return (
        has_target or tag == Tag.TARGET,
        tag,
        UNTARGETED_WEIGHT if tag == Tag.STOP and not has_target else 1.0,
    )


def negation(scope: int, tag: Tag) -> Arc:
    """Down-weight attacks in the window after a negator. A pause ends the window early."""
    weight = NEGATION_WEIGHT if tag == Tag.ATTACK and scope else 1.0
    if tag == Tag.NEGATOR:
        return _NEGATION_WINDOW_WORDS, tag, weight
    return 0 if tag == Tag.PAUSE else max(0, scope - 1), tag, weight


def reported_speech(state: tuple[bool, bool], tag: Tag) -> Arc:
    """Down-weight attacks attributed to someone else by quotation marks or a reporting verb."""
    is_reported, in_quote = state
    if tag == Tag.QUOTE:
        return (False, not in_quote), tag, 1.0
    weight = (
        REPORTED_SPEECH_WEIGHT
        if tag == Tag.ATTACK and (is_reported or in_quote)
        else 1.0
    )
    return (is_reported or tag == Tag.REPORT, in_quote), tag, weight


# (initial state, rule) pairs. `target` must run first because `threat` rewrites TARGET tags.
RULES = [
    (False, target),
    (False, insult),
    ((False, False, 0), threat),
    (0, negation),
    ((False, False), reported_speech),
]


def composed_grammar() -> Transducer:
    """Compose all rules into a single transducer."""
    return reduce(Transducer.compose, (Transducer.from_rule(*rule) for rule in RULES))
