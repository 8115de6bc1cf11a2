"""Epsilon-free weighted finite-state transducers. Weights are multiplied along a path and summed across paths."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Hashable, Iterable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple


class Arc(NamedTuple):
    """A transition that emits `output`. Its `weight` is the product of the factors named in `cues`."""

    output: str
    state: Hashable
    weight: float = 1.0
    cues: tuple[str, ...] = ()


@dataclass(frozen=True)
class Transducer:
    """A transducer with start state 0. Each numbered state has arcs keyed by input symbol and a final weight."""

    arcs: list[dict[str, list[Arc]]]
    finals: list[float]

    @classmethod
    def build(
        cls,
        alphabet: Collection[str],
        start: Hashable,
        transition: Callable[[Any, str], Iterable[Arc]],
        final: Callable[[Any], float] = lambda state: 1.0,
    ) -> Transducer:
        """Build the transition table for all states reachable from `start` via `transition`."""
        states, state_ids, table = [start], {start: 0}, []
        for state in states:
            table.append({symbol: [] for symbol in alphabet})
            for symbol in alphabet:
                for arc in transition(state, symbol):
                    if arc.state not in state_ids:
                        state_ids[arc.state] = len(states)
                        states.append(arc.state)
                    table[-1][symbol].append(arc._replace(state=state_ids[arc.state]))
        return cls(table, [final(state) for state in states])

    def weighted(self, factors: Mapping[str, float]) -> Transducer:
        """Return a copy with each arc's weight set to the product of its cues' `factors`."""

        def reweight(arcs: list[Arc]) -> list[Arc]:
            return [
                arc._replace(weight=math.prod(factors[cue] for cue in arc.cues))
                for arc in arcs
            ]

        return Transducer(
            [
                {symbol: reweight(arcs) for symbol, arcs in row.items()}
                for row in self.arcs
            ],
            self.finals,
        )

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into `other`."""

        def step(state: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for first in self.arcs[state[0]][symbol]:
                for second in other.arcs[state[1]][first.output]:
                    weight_and_cues = (
                        first.weight * second.weight,
                        first.cues + second.cues,
                    )
                    yield Arc(
                        second.output, (first.state, second.state), *weight_and_cues
                    )

        return self.build(
            self.arcs[0],
            (0, 0),
            step,
            lambda state: self.finals[state[0]] * other.finals[state[1]],
        )

    def total_weight(self, tokens: Iterable[tuple[str, float]], marker: str) -> float:
        """Sum all path weights over `(symbol, strength)` tokens. Strength only scales arcs that emit `marker`."""
        state_weights = {0: 1.0}
        for symbol, strength in tokens:
            next_weights: dict[int, float] = defaultdict(float)
            for state, weight in state_weights.items():
                for arc in self.arcs[state][symbol]:
                    next_weights[arc.state] += (
                        weight
                        * arc.weight
                        * (strength if arc.output == marker else 1.0)
                    )
            state_weights = next_weights
        return sum(
            weight * self.finals[state] for state, weight in state_weights.items()
        )

    def readings(
        self, tokens: Iterable[tuple[str, str | None]], marker: str
    ) -> Counter[tuple[str, tuple[str, ...]]]:
        """Count accepting paths over `(symbol, name)` tokens, grouped by marked name and cue sequence."""
        path_counts = Counter({(0, None, ()): 1})
        for symbol, name in tokens:
            next_counts = Counter()
            for (state, marked_name, cues), count in path_counts.items():
                for arc in self.arcs[state][symbol]:
                    next_counts[
                        arc.state,
                        name if arc.output == marker else marked_name,
                        cues + arc.cues,
                    ] += count
            path_counts = next_counts
        accepted = Counter()
        for (state, marked_name, cues), count in path_counts.items():
            accepted[marked_name, cues] += count * bool(self.finals[state])
        return +accepted
