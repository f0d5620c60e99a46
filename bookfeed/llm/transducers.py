"""Deterministic weighted finite-state transducers that rewrite one symbol at a time."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition on an input symbol: the next state, the output symbol and the weight."""

    state: Hashable
    output: str
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transition table, ``arcs[state][symbol]``, covering every state reachable from state 0."""

    arcs: Sequence[dict[str, Arc]]

    @classmethod
    def from_rule(
        cls, symbols: Iterable[str], start: Hashable, rule: Callable[..., Arc]
    ) -> "Transducer":
        """Build a transducer by evaluating ``rule(state, symbol)`` for every state reachable from ``start``."""
        symbols, states, state_ids, arcs = list(symbols), [start], {start: 0}, []
        for state in states:
            outgoing = {symbol: rule(state, symbol) for symbol in symbols}
            for arc in outgoing.values():
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            arcs.append(
                {
                    symbol: arc._replace(state=state_ids[arc.state])
                    for symbol, arc in outgoing.items()
                }
            )
        return cls(arcs)

    def compose(self, second: "Transducer") -> "Transducer":
        """Return a transducer that applies ``second`` to this transducer's output. Weights are multiplied."""

        def compose_arcs(states: tuple[int, int], symbol: str) -> Arc:
            first_arc = self.arcs[states[0]][symbol]
            second_arc = second.arcs[states[1]][first_arc.output]
            return Arc(
                (first_arc.state, second_arc.state),
                second_arc.output,
                first_arc.weight * second_arc.weight,
            )

        return Transducer.from_rule(self.arcs[0], (0, 0), compose_arcs)

    def run(self, symbols: Iterable[str]) -> Iterator[Arc]:
        """Yield the arc taken for each input symbol, starting from state 0."""
        state = 0
        for symbol in symbols:
            arc = self.arcs[state][symbol]
            state = arc.state
            yield arc
