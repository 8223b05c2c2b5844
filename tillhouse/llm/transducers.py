"""Deterministic weighted finite-state transducers that emit one symbol per input symbol. Weights are multiplicative."""

from collections.abc import Hashable, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

ANY = "*"


class Arc(NamedTuple):
    """A transition to state ``to``. If ``output`` is not set, the input symbol is passed through."""

    to: Hashable
    output: str | None = None
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transducer with ``arcs`` keyed by (state, symbol), either of which may be the wildcard ``ANY``.

    It resets to ``start`` when no arc matches.
    """

    arcs: Mapping[tuple[Hashable, str], Arc]
    start: Hashable = "idle"

    def step(self, state: Hashable, symbol: str) -> Arc:
        lookup_keys = (state, symbol), (ANY, symbol), (state, ANY)
        arc = next(
            (self.arcs[key] for key in lookup_keys if key in self.arcs), Arc(self.start)
        )
        return Arc(arc.to, arc.output or symbol, arc.weight)


def compose(
    first: Transducer, second: Transducer, alphabet: Iterable[str]
) -> Transducer:
    """Compose two transducers into one that applies ``second`` to the output of ``first``.

    Its states are the reachable state pairs, numbered from 0, and it has an arc for every state and symbol.
    """
    pairs, arcs = [(first.start, second.start)], {}
    for state, (first_state, second_state) in enumerate(pairs):
        for symbol in alphabet:
            inner = first.step(first_state, symbol)
            outer = second.step(second_state, inner.output)
            if (inner.to, outer.to) not in pairs:
                pairs.append((inner.to, outer.to))
            arcs[state, symbol] = Arc(
                pairs.index((inner.to, outer.to)),
                outer.output,
                inner.weight * outer.weight,
            )
    return Transducer(arcs, 0)
