"""Deterministic weighted finite-state transducers that emit one weighted output symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self


class Arc(NamedTuple):
    """A transition's target state, output symbol and weight."""

    target: Hashable
    output: str
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transition table with one arc per state and input symbol."""

    alphabet: tuple[str, ...]
    start: Hashable
    arcs: Mapping[tuple[Hashable, str], Arc]

    @classmethod
    def tabulate(
        cls,
        alphabet: Iterable[str],
        start: Hashable,
        transition: Callable[[Hashable, str], Arc],
    ) -> Self:
        """Build a transducer by evaluating ``transition`` for every state reachable from ``start``."""
        alphabet, arcs, stack = tuple(alphabet), {}, [start]
        while stack:
            state = stack.pop()
            if (state, alphabet[0]) not in arcs:
                arcs.update(
                    {(state, symbol): transition(state, symbol) for symbol in alphabet}
                )
                stack.extend(arcs[state, symbol].target for symbol in alphabet)
        return cls(alphabet, start, arcs)

    def compose(self, other: Self) -> Self:
        """Return a transducer that feeds this one's output into ``other``, multiplying their weights."""

        def transition(states: tuple[Hashable, Hashable], symbol: str) -> Arc:
            first = self.arcs[states[0], symbol]
            second = other.arcs[states[1], first.output]
            return Arc(
                (first.target, second.target),
                second.output,
                first.weight * second.weight,
            )

        return self.tabulate(self.alphabet, (self.start, other.start), transition)

    def run(self, symbols: Iterable[str]) -> Iterator[Arc]:
        """Yield the arc taken for each input symbol."""
        state = self.start
        for symbol in symbols:
            arc = self.arcs[state, symbol]
            state = arc.target
            yield arc
