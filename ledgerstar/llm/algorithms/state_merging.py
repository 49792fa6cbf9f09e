"""Probabilistic automata for credential formats, inferred with ALERGIA (Carrasco and Oncina, 1994)."""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

# Compare states by character class, since a few hundred random tokens never share a long prefix.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
    *"+/_.=-",
)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
ALPHABET = "".join(_CHAR_CLASSES)


@dataclass(eq=False)
class _State:
    """Automaton state with counts of visits, terminations and outgoing transitions per character class."""

    visits: int = 0
    ends: int = 0
    leaving: Counter = field(default_factory=Counter)
    next: dict[str, _State] = field(default_factory=dict)


@dataclass(frozen=True)
class FormatAutomaton:
    """Deterministic automaton starting at state 0. ``moves[state][char]`` is (next state, log-probability).

    State merging loses the lengths of the examples, so their range is stored separately in ``lengths``.
    """

    moves: list[dict[str, tuple[int, float]]]
    ends: list[float]
    lengths: range

    def log_likelihood(self, token: str) -> float:
        """Return the log-probability of generating ``token``, or ``-inf`` if the automaton rejects it."""
        if len(token) not in self.lengths:
            return -math.inf
        state, log_prob = 0, 0.0
        for char in token:
            if (transition := self.moves[state].get(char)) is None:
                return -math.inf
            state = transition[0]
            log_prob = log_prob + transition[1]
        return log_prob + self.ends[state]


def _build_prefix_tree(examples: Sequence[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for char_class in map(_CHAR_TO_CLASS.__getitem__, example):
            state.visits += 1
            state.leaving[char_class] += 1
            if char_class not in state.next:
                state.next[char_class] = _State()
            state = state.next[char_class]
        state.visits += 1
        state.ends += 1
    return root


def _gap(left: _State, right: _State) -> float:
    """Return the largest difference between two states' termination and transition frequencies."""
    counts = [
        (left.leaving[char_class], right.leaving[char_class])
        for char_class in left.leaving | right.leaving
    ]
    return max(
        abs(a / left.visits - b / right.visits)
        for a, b in [(left.ends, right.ends), *counts]
    )


def _are_compatible(target: _State, subtree: _State, significance: float) -> bool:
    """Check whether two states and their descendants have compatible distributions under Hoeffding's bound."""
    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    pairs = [(target, subtree)]
    while pairs:
        left, right = pairs.pop()
        if _gap(left, right) > bound_factor * (left.visits**-0.5 + right.visits**-0.5):
            return False
        pairs += [
            (left.next[char_class], child)
            for char_class, child in right.next.items()
            if char_class in left.next
        ]
    return True


def _merge_subtree(target: _State, subtree: _State) -> None:
    pairs = [(target, subtree)]
    while pairs:
        dest, source = pairs.pop()
        dest.visits += source.visits
        dest.ends += source.ends
        dest.leaving.update(source.leaving)
        for char_class, child in source.next.items():
            if dest.next.setdefault(char_class, child) is not child:
                pairs.append((dest.next[char_class], child))


def _merge_states(root: _State, significance: float) -> list[_State]:
    """Run red-blue state merging and return the red (retained) states.

    Each step merges the most visited blue (candidate) state into the closest compatible red state, or promotes
    it to red if there is none.
    """
    red = [root]
    while blue_edges := [
        (state, label)
        for state in red
        for label, child in state.next.items()
        if child not in red
    ]:
        parent, label = max(blue_edges, key=lambda edge: edge[0].next[edge[1]].visits)
        subtree = parent.next[label]
        if compatible_states := [
            state for state in red if _are_compatible(state, subtree, significance)
        ]:
            parent.next[label] = min(
                compatible_states, key=lambda state: _gap(state, subtree)
            )
            _merge_subtree(parent.next[label], subtree)
        else:
            red.append(subtree)
    return red


def infer_format(
    examples: Sequence[str], significance: float = 0.01
) -> FormatAutomaton:
    """Infer an automaton from one or more ``examples``, which may only contain characters in ``ALPHABET``.

    Each state weights the characters within a class by observed frequency, so fixed prefixes are learned too.
    """
    examples = sorted(examples)
    states = _merge_states(_build_prefix_tree(examples), significance)
    char_counts = {state: Counter() for state in states}
    for example in examples:
        state = states[0]
        for char in example:
            char_counts[state][char] += 1
            state = state.next[_CHAR_TO_CLASS[char]]

    def build_transition(state: _State, char: str) -> tuple[int, float]:
        char_class = _CHAR_TO_CLASS[char]
        prob_in_class = (char_counts[state][char] + 0.5) / (
            state.leaving[char_class] + 0.5 * len(char_class)
        )
        return states.index(state.next[char_class]), math.log(
            prob_in_class * state.leaving[char_class] / state.visits
        )

    return FormatAutomaton(
        [
            {char: build_transition(state, char) for char in "".join(state.next)}
            for state in states
        ],
        [
            math.log(state.ends / state.visits) if state.ends else -math.inf
            for state in states
        ],
        range(min(map(len, examples)), max(map(len, examples)) + 1),
    )
