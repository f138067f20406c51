"""Find the minimum-cost edits that make conversation roles alternate, as a shortest path through a layered graph.

A node is a position in the conversation plus a state (the last speaker). Paths are compared by cost, then by audit
string (the initials of their edits). Both are packed into one integer weight. The high bits hold the cost. The
fixed-width low bits hold the audit letters, left-aligned and zero-padded, so numeric order matches lexicographic order
and a prefix sorts before its extensions. Comparing two paths is then a single integer comparison.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT, DONE = range(5)
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"

_ROLES = {USER: "user", ASSISTANT: "assistant"}
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# Costs of delete, insert, keep and reassign role, in alphabetical order.
_COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
_TRUNCATION_COST = 1
_LETTERS = " " + "".join(_COSTS)
_DIGIT_BITS = 3


class Edge(NamedTuple):
    """A state transition that appends `digit` to the path weight (unless it is 0) and outputs `turns` turns."""

    source: int
    target: int
    cost: int = 0
    digit: int = 0
    turns: int = 0


def _edit_edge(op: str, source: int, target: int, penalty: int = 0) -> Edge:
    return Edge(source, target, _COSTS[op] + penalty, _LETTERS.index(op))


# Two consecutive insertions are redundant, so each gap needs at most one and the graph stays acyclic.
_GAP_EDGES = [
    *(Edge(state, state) for state in _NEXT),
    *(_edit_edge("I", *transition) for transition in _NEXT.items()),
]
_FINAL_LAYERS = [_GAP_EDGES, [Edge(START, DONE), Edge(ASSISTANT, DONE)]]


def find_shortest_paths(
    layers: Sequence[Sequence[Edge]], start_state: int
) -> dict[int, tuple[int, list[int]]]:
    """Return the cost and digits of the shortest path from `start_state` to each reachable state, one edge per layer.

    If two paths reach the same intermediate node and one's digits extend the other's, the longer one must cost more.
    This holds for insertions.
    """
    audit_bits = _DIGIT_BITS * len(layers)
    # Track each path's weight and the number of low bits that are still padding.
    frontier = {start_state: (0, audit_bits)}
    for edges in layers:
        previous, frontier = frontier, {}
        for source, target, cost, digit, _ in edges:
            if source in previous:
                weight, padding = previous[source]
                padding -= _DIGIT_BITS * (digit > 0)
                weight += (cost << audit_bits) + (digit << padding)
                if target not in frontier or weight < frontier[target][0]:
                    frontier[target] = weight, padding
    unpacked = {
        state: divmod(weight, 1 << audit_bits)
        for state, (weight, _) in frontier.items()
    }
    return {
        state: (cost, list(map(int, f"{low_bits:o}".rstrip("0"))))
        for state, (cost, low_bits) in unpacked.items()
    }


def plan_repair(
    initials: str, faults: str, start_state: int = START, end_state: int = DONE
) -> tuple[int, str, list[tuple]]:
    """Return the cost, audit string and output turns of the optimal repair for the given role `initials` and `faults`.

    Each output turn is a tuple of (edit operation, original turn index or None, new role or None).
    """
    cost, digits = find_shortest_paths(
        [
            *_build_layers(initials, faults),
            *(_FINAL_LAYERS if end_state == DONE else ()),
        ],
        start_state,
    )[end_state]
    audit = "".join(_LETTERS[digit] for digit in digits)
    repaired_turns = []
    state = start_state
    index = 0
    for op in audit:
        if op != "D":
            state = SYSTEM if op == "K" and initials[index] == "s" else _NEXT[state]
            repaired_turns.append(
                (op, None if op == "I" else index, None if op == "K" else _ROLES[state])
            )
        index += op != "I"
    return cost, audit, repaired_turns


def crossings(initials: str, faults: str) -> list[Edge]:
    """Collapse a segment of turns into one layer, with an edge for the optimal repair between each pair of states.

    Every audit string ends with the edit of the last turn, so none is a prefix of another. Each can therefore be
    encoded as a single digit: its rank among the audit strings with the same source state.
    """
    layers = list(_build_layers(initials, faults))
    edges = []
    for source in _NEXT:
        sorted_paths = sorted(
            (digits, target, cost)
            for target, (cost, digits) in find_shortest_paths(layers, source).items()
        )
        for rank, (digits, target, cost) in enumerate(sorted_paths, 1):
            edges.append(
                Edge(
                    source,
                    target,
                    cost,
                    rank,
                    len(digits) - digits.count(_LETTERS.index("D")),
                )
            )
    return edges


def route_segments(
    segments: Sequence[Sequence[Edge]],
) -> Iterator[tuple[int, int, int]]:
    """Yield (start state, end state, output turn offset) for each conversation segment, given their `crossings`."""
    _, digits = find_shortest_paths([*segments, *_FINAL_LAYERS], START)[DONE]
    state, turn_offset = START, 0
    for segment_number, (edges, digit) in enumerate(
        zip(segments, digits, strict=False), 1
    ):
        selected_edge = next(
            edge for edge in edges if (edge.source, edge.digit) == (state, digit)
        )
        yield state, (
            DONE if segment_number == len(segments) else selected_edge.target
        ), turn_offset
        state, turn_offset = selected_edge.target, turn_offset + selected_edge.turns


def _build_layers(initials: str, faults: str) -> Iterator[list[Edge]]:
    turn_types = list(zip(initials, faults, strict=True))
    edges_by_type = {
        turn_type: _turn_edges(*turn_type) for turn_type in set(turn_types)
    }
    for turn_type in turn_types:
        yield _GAP_EDGES
        yield edges_by_type[turn_type]


def _turn_edges(initial: str, fault: str) -> list[Edge]:
    edges = [_edit_edge("D", state, state) for state in _NEXT]
    if fault not in (BLANK, DUPLICATE):
        penalty = _TRUNCATION_COST * (fault == TRUNCATED)
        edges += [
            _edit_edge(
                "K" if initial == _ROLES[target][0] else "R", state, target, penalty
            )
            for state, target in _NEXT.items()
        ]
        edges += [_edit_edge("K", START, SYSTEM, penalty)] if initial == "s" else []
    return edges
