"""Find the minimum-cost edits that make a conversation's roles alternate, as a shortest path in a layered graph.

A path's weight is packed into one integer. The high bits hold its cost, and the low octal digits hold its edits from
left to right, padded with zeros. The minimum weight therefore identifies the lowest-cost path, with ties broken by the
lexicographic order of the edits. The edit sequence is decoded from the digits, so no backpointers are needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import NamedTuple

# The state is the role of the last turn. A valid conversation is empty, or an optional system turn and full exchanges.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
# The exit state of a conversation's last block.
CLOSED = -1
# An edit's digit is its index in this string, so digits and letters have the same sort order.
EDIT_CODES = "-DIKR"

_TRANSITIONS = {
    (NOTHING, "s"): SYSTEM,
    (NOTHING, "u"): USER,
    (SYSTEM, "u"): USER,
    (ASSISTANT, "u"): USER,
}
_TRANSITIONS[USER, "a"] = ASSISTANT
_DIGIT_BITS = 3
_TO_DIGITS = str.maketrans(EDIT_CODES, "01234")
_TO_LETTERS = str.maketrans("01234", EDIT_CODES)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit type. Keeping a turn is free; `truncated` is a penalty for each truncated turn retained."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(f"every edit must cost something, unlike in {self}")


class Edge(NamedTuple):
    """A state transition across one layer. The `digits` of edges with the same source state are prefix-free."""

    source: int
    target: int
    cost: int
    digits: str


def shortest_paths(
    layers: Sequence[Sequence[Edge]], exit_state: int
) -> dict[int, tuple[int, str]]:
    """Return the cost and digits of the shortest path from each state that can reach `exit_state`."""
    max_digits = sum(max(len(edge.digits) for edge in layer) for layer in layers)
    low_bits = _DIGIT_BITS * max_digits
    low_mask, weights = (1 << low_bits) - 1, {exit_state: 0}
    for layer in reversed(layers):
        next_weights, weights = weights, {}
        for source, target, cost, digits in layer:
            if target in next_weights:
                suffix_weight = next_weights[target]
                edge_bits = _DIGIT_BITS * len(digits)
                prefix = ((suffix_weight >> low_bits) + cost) << edge_bits | int(
                    digits, 8
                )
                weight = (
                    prefix << (low_bits - edge_bits)
                    | (suffix_weight & low_mask) >> edge_bits
                )
                weights[source] = min(weight, weights.get(source, weight))
    return {
        state: (weight >> low_bits, f"{weight & low_mask:0{max_digits}o}".rstrip("0"))
        for state, weight in weights.items()
    }


def collapse_layers(layers: Sequence[Sequence[Edge]]) -> list[Edge]:
    """Collapse the shortest path between each pair of states into one edge whose single digit preserves path order."""
    paths = sorted(
        (source, digits, target, cost)
        for target in STATES
        for source, (cost, digits) in shortest_paths(layers, target).items()
    )
    sources = [path[0] for path in paths]
    return [
        Edge(source, target, cost, str(index - sources.index(source) + 1))
        for index, (source, _, target, cost) in enumerate(paths)
    ]


def trace_boundary_states(
    layers: Sequence[Sequence[Edge]], entry: int, exit_state: int, costs: EditCosts
) -> list[tuple[int, int]]:
    """Return each layer's entry and exit states on the shortest path. The layers must come from `collapse_layers`."""
    _, digits = shortest_paths(_closed(layers, exit_state, costs), exit_state)[entry]
    states = [entry]
    for layer, digit in zip(layers[:-1], digits):
        states.append(
            next(
                edge.target
                for edge in layer
                if (edge.source, edge.digits) == (states[-1], digit)
            )
        )
    return list(zip(states, [*states[1:], exit_state]))


def build_layers(shape: str, costs: EditCosts) -> list[tuple[Edge, ...]]:
    """Build one layer per turn. `shape` has two characters per turn: the initials of its role and its fault."""
    return [
        _build_turn_edges(initial, fault, costs)
        for initial, fault in zip(shape[::2], shape[1::2])
    ]


@lru_cache(maxsize=1024)
def find_min_cost_edits(
    shape: str, entry: int, exit_state: int, costs: EditCosts
) -> Mapping:
    """Return the `cost`, `audit` and resulting `turns` of a block's minimum-cost repair.

    Each turn is an (original index, new role) pair. The index is None for inserted turns, and the role for kept turns.
    """
    cost, digits = shortest_paths(
        _closed(build_layers(shape, costs), exit_state, costs), exit_state
    )[entry]
    audit = digits.translate(_TO_LETTERS)
    return {
        "cost": cost,
        "audit": audit,
        "turns": list(_apply_edits(shape[::2], audit, entry)),
    }


def _apply_edits(
    initials: str, audit: str, state: int
) -> Iterator[tuple[int | None, str | None]]:
    index = 0
    for edit in audit:
        if edit != "D":
            role = None if edit == "K" else _next_role(state)
            state = _TRANSITIONS[state, role[0] if role else initials[index]]
            yield None if edit == "I" else index, role
        index += edit != "I"


def _next_role(state: int) -> str:
    return "assistant" if state == USER else "user"


def _next_state(state: int) -> int:
    return _TRANSITIONS[state, _next_role(state)[0]]


@cache
def _build_turn_edges(initial: str, fault: str, costs: EditCosts) -> tuple[Edge, ...]:
    """Build the edges for one turn, with and without a preceding insertion. Consecutive insertions are redundant."""
    candidates = []
    penalty = costs.truncated * (fault == "t")
    for source in STATES:
        for state, cost, prefix in (
            (source, 0, ""),
            (_next_state(source), costs.insert, "I"),
        ):
            candidates.append((source, state, cost + costs.delete, prefix + "D"))
            if fault not in "bd":
                candidates.append(
                    (
                        source,
                        _next_state(state),
                        cost + costs.rerole + penalty,
                        prefix + "R",
                    )
                )
                if (state, initial) in _TRANSITIONS:
                    candidates.append(
                        (
                            source,
                            _TRANSITIONS[state, initial],
                            cost + penalty,
                            prefix + "K",
                        )
                    )
    return tuple(
        Edge(*fields, edits.translate(_TO_DIGITS)) for *fields, edits in candidates
    )


def _closed(
    layers: Sequence[Sequence[Edge]], exit_state: int, costs: EditCosts
) -> Sequence[Sequence[Edge]]:
    """If `exit_state` is `CLOSED`, append a layer of insertions that completes the conversation's final exchange."""
    if exit_state != CLOSED:
        return layers
    closing_edits = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
    final_layer = [
        Edge(
            state,
            CLOSED,
            len(edits) * costs.insert,
            (edits or "-").translate(_TO_DIGITS),
        )
        for state, edits in closing_edits.items()
    ]
    return [*layers, final_layer]
