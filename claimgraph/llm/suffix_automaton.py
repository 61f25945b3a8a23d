"""A word-level suffix automaton (Blumer et al. 1985) for finding repeated sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """An index of all contiguous word sequences in passages given as ``(words, copies)`` pairs."""

    def __init__(self, passages: Iterable[tuple[list[bytes], int]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        self._occurrences = [0]
        state = 0
        for index, (words, copies) in enumerate(passages):
            # Use the index as a unique terminator so that matches cannot cross passage boundaries.
            state = self._append(state, [*words, index], copies)
        for state in sorted(
            range(1, len(self._link)), key=self._length.__getitem__, reverse=True
        ):
            self._occurrences[self._link[state]] += self._occurrences[state]

    def _append(self, last: int, symbols: list[Hashable], copies: int) -> int:
        transitions = self._moves
        link = self._link
        length = self._length
        occurrences = self._occurrences
        for symbol in symbols:
            state, last = last, len(link)
            transitions.append({})
            link.append(0)
            length.append(length[state] + 1)
            occurrences.append(copies)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = link[state]
            if state < 0:
                continue
            target = transitions[state][symbol]
            if length[target] == length[state] + 1:
                link[last] = target
                continue
            clone = len(link)
            transitions.append(transitions[target].copy())
            link.append(link[target])
            length.append(length[state] + 1)
            occurrences.append(0)
            link[last] = link[target] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = link[state]
        return last

    def matching_statistics(self, words: Iterable[bytes]) -> Iterator[int]:
        """Yield the length of the longest match ending at each word that occurs at least twice."""
        transitions = self._moves
        link = self._link
        length = self._length
        occurrences = self._occurrences
        state = match_length = 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and occurrences[target] > 1:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            yield match_length

    def repeated_spans(
        self, words: Iterable[bytes], min_length: int
    ) -> list[tuple[int, int]]:
        """Return the maximal spans of ``words`` covered by repeats of at least ``min_length`` words."""
        spans: list[tuple[int, int]] = []
        for end, match_length in enumerate(self.matching_statistics(words), 1):
            if match_length >= min_length:
                start = end - match_length
                if spans and start <= spans[-1][1]:
                    start = spans.pop()[0]
                spans.append((start, end))
        return spans
