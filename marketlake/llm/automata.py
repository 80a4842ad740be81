"""Probabilistic automata inferred from example strings by merging prefix-tree states.

The examples form a prefix tree with a count on every edge. Going from the root outwards, a state is merged
with an earlier one if a Hoeffding test cannot tell their outgoing frequencies apart, here and in all states
below. What remains is a small automaton that gives a likelihood to strings it has never seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

UNSEEN = 2.0**-12  # probability of a symbol that no example had in a state


def symbols(text: str) -> list[str]:
    """The first four characters as they are, for fixed prefixes; then the classes of the others."""
    return [*text[:4], *("0" if c.isdigit() else "a" if c in "abcdef" else "g" if c.islower() else "A" if c.isupper() else c
                         for c in text[4:])]


class Automaton:
    """States are numbers; ``edges[state][symbol]`` is (count, next state), ``total[state]`` all visits."""

    def __init__(self, examples: Iterable[str], confidence: float = 0.05, depth: int = 48):
        self.edges: list[dict[str, tuple[int, int]]] = [{}]
        self.total = [0]
        for text in examples:
            state = 0
            self.total[0] += 1
            for symbol in symbols(text)[:depth]:
                count, after = self.edges[state].get(symbol, (0, len(self.edges)))
                if not count:
                    self.edges.append({})
                    self.total.append(0)
                self.edges[state][symbol] = (count + 1, after)
                self.total[after] += 1
                state = after
        self._bound = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge_states()
        self._drop_unreachable()

    def _alike(self, one: int, other: int) -> bool:
        pairs = [(one, other)]
        while pairs:
            p, q = pairs.pop()
            n, m = self.total[p], self.total[q]
            if not n or not m:
                continue
            bound = self._bound * (n**-0.5 + m**-0.5)
            stops = [self.total[s] - sum(c for c, _ in self.edges[s].values()) for s in (p, q)]
            if abs(stops[0] / n - stops[1] / m) > bound:
                return False
            for symbol in self.edges[p].keys() | self.edges[q].keys():
                a, b = self.edges[p].get(symbol, (0, -1)), self.edges[q].get(symbol, (0, -1))
                if abs(a[0] / n - b[0] / m) > bound:
                    return False
                if a[0] and b[0]:
                    pairs.append((a[1], b[1]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Adds the counts of a state and all below it, which still form a tree, to another state."""
        pairs = [(into, tree)]
        while pairs:
            p, q = pairs.pop()
            self.total[p] += self.total[q]
            for symbol, (count, after) in self.edges[q].items():
                if symbol in self.edges[p]:
                    had, to = self.edges[p][symbol]
                    self.edges[p][symbol] = (had + count, to)
                    pairs.append((to, after))
                else:
                    self.edges[p][symbol] = (count, after)

    def _merge_states(self) -> None:
        settled, known = [0], {0}
        while True:
            edge = next(((s, x, to) for s in settled for x, (_, to) in sorted(self.edges[s].items()) if to not in known), None)
            if edge is None:
                return
            state, symbol, new = edge
            same = next((s for s in settled if self._alike(s, new)), None)
            if same is None:
                settled.append(new)
                known.add(new)
            else:
                self.edges[state][symbol] = (self.edges[state][symbol][0], same)
                self._fold(same, new)

    def _drop_unreachable(self) -> None:
        order, at = [0], {0: 0}
        for state in order:
            for _, after in self.edges[state].values():
                if after not in at:
                    at[after] = len(order)
                    order.append(after)
        self.total = [self.total[s] for s in order]
        self.edges = [{x: (n, at[to]) for x, (n, to) in self.edges[s].items()} for s in order]

    def score(self, text: str) -> float:
        """Mean log2-likelihood of a symbol; 0 is certain. Symbols never seen in a state keep that state."""
        state, total, found = 0, 0.0, symbols(text)
        for symbol in found:
            count, after = self.edges[state].get(symbol, (0, state))
            total += math.log2(max(count / self.total[state], UNSEEN)) if self.total[state] else math.log2(UNSEEN)
            state = after
        return total / max(len(found), 1)
