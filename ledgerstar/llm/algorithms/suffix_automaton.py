"""Word-level suffix automaton (Blumer et al., 1985) for detecting repeated sequences in passages."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence


class RepeatAutomaton:
    """Automaton accepting word sequences that occur at least twice in the passages, given as (words, copy count).

    Each state represents the sequences that share a set of end positions. It has multiple end positions if and
    only if another state's suffix link points to it or its passage has duplicates.
    """

    def __init__(self, passages: Iterable[tuple[Sequence[Hashable], int]]):
        transitions: list[dict] = [{}]
        links = [-1]
        max_lengths = [0]
        duplicated = []
        last = 0
        for passage_id, (words, num_copies) in enumerate(passages):
            first_state = len(transitions)
            # The tuple sentinel never equals a word, so matches cannot cross passage boundaries.
            for word in (*words, (passage_id,)):
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                max_lengths.append(max_lengths[state] + 1)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if max_lengths[target] == max_lengths[state] + 1:
                    links[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                links.append(links[target])
                max_lengths.append(max_lengths[state] + 1)
                links[last] = links[target] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = links[state]
            if num_copies > 1:
                duplicated += range(first_state, len(transitions))
        self._moves = transitions
        self._links = links
        self._longest = max_lengths
        self._repeated = {*links, *duplicated}

    def matching_statistics(self, words: Iterable[Hashable]) -> Iterator[int]:
        """Yield the length of the longest accepted sequence ending at each word."""
        transitions = self._moves
        links = self._links
        max_lengths = self._longest
        repeated_states = self._repeated
        state = length = 0
        for word in words:
            while (target := transitions[state].get(word)) not in repeated_states:
                if not state:
                    break
                state = links[state]
                length = max_lengths[state]
            else:
                state, length = target, length + 1
            yield length

    def maximal_spans(
        self, words: Iterable[Hashable], min_length: int
    ) -> list[list[int]]:
        """Return the merged [start, end) spans covered by accepted sequences of at least ``min_length`` words."""
        spans = []
        for end, length in enumerate(self.matching_statistics(words), 1):
            if length >= min_length:
                if spans and end - length <= spans[-1][1]:
                    spans[-1][1] = end
                else:
                    spans.append([end - length, end])
        return spans
