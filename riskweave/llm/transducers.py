"""Weighted finite-state transducers that read one symbol and write one symbol a step."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass

Symbol = Hashable
#: Next state, written symbol and weight.
Arc = tuple[int, Symbol, float]


@dataclass(frozen=True)
class Transducer:
    """``arcs[state][symbol]``; every state has an arc for every symbol, and 0 is the start."""

    arcs: tuple[dict[Symbol, Arc], ...]

    def run(self, symbols: Iterable[Symbol]) -> tuple[list[Symbol], float]:
        """The written symbols and the sum of the weights along the way."""
        state, written, total = 0, [], 0.0
        for symbol in symbols:
            state, out, weight = self.arcs[state][symbol]
            written.append(out)
            total += weight
        return written, total


def transducer(states: int, alphabet: Iterable[Symbol], step: Callable[[int, Symbol], tuple]) -> Transducer:
    """Builds the arcs from ``step(state, symbol)``, which may leave out the weight."""
    letters = list(alphabet)
    arc = lambda state, symbol: (*step(state, symbol), 0.0)[:3]
    return Transducer(tuple({symbol: arc(state, symbol) for symbol in letters} for state in range(states)))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One machine that does what ``second`` does with the output of ``first``."""
    numbers = {(0, 0): 0}
    states = [(0, 0)]
    arcs = []
    for a, b in states:  # grows while new pairs of states are reached
        row = {}
        for symbol, (next_a, between, weight_a) in first.arcs[a].items():
            next_b, out, weight_b = second.arcs[b][between]
            pair = (next_a, next_b)
            if pair not in numbers:
                numbers[pair] = len(states)
                states.append(pair)
            row[symbol] = (numbers[pair], out, weight_a + weight_b)
        arcs.append(row)
    return Transducer(tuple(arcs))
