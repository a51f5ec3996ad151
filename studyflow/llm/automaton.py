"""Suffix automaton over sequences of hashable symbols."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    """Recognises every substring of the sequences it was built from."""

    def __init__(self, sequences: Iterable[Sequence]):
        self.edges: list[dict] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for number, sequence in enumerate(sequences):
            last = 0
            # A separator of its own keeps matches from running across sequences.
            for symbol in (*sequence, ("end", number)):
                last = self._extend(last, symbol)

    def _extend(self, last: int, symbol) -> int:
        edges, links, lengths = self.edges, self.links, self.lengths
        known = edges[last].get(symbol)
        if known is not None:  # a later sequence repeats an earlier beginning
            if lengths[known] == lengths[last] + 1:
                return known
            return self._split(last, symbol, known)
        new = len(edges)
        edges.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        state = last
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = new
            state = links[state]
        if state >= 0:
            target = edges[state][symbol]
            links[new] = target if lengths[target] == lengths[state] + 1 else self._split(state, symbol, target)
        return new

    def _split(self, state: int, symbol, target: int) -> int:
        """Give the shorter strings of ``target`` a state of their own."""
        edges, links, lengths = self.edges, self.links, self.lengths
        copy = len(edges)
        edges.append(dict(edges[target]))
        lengths.append(lengths[state] + 1)
        links.append(links[target])
        links[target] = copy
        while state >= 0 and edges[state].get(symbol) == target:
            edges[state][symbol] = copy
            state = links[state]
        return copy

    def matching_statistics(self, sequence: Iterable) -> list[int]:
        """For each place, the length of the longest known substring that ends there."""
        edges, links, lengths = self.edges, self.links, self.lengths
        state = length = 0
        out = []
        for symbol in sequence:
            following = edges[state].get(symbol)
            while following is None and state:
                state = links[state]
                length = lengths[state]
                following = edges[state].get(symbol)
            if following is not None:
                state, length = following, length + 1
            out.append(length)
        return out
