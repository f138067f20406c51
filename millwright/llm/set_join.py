"""Exact set similarity join of two chunks, using the two skipping techniques of Wang et al. (VLDB 2017).

Index-level skipping: each token's posting list is split into blocks by set size, and each block is sorted by the
token's position in its sets. A probe stops scanning a list at the first block whose sets are too large, and stops
scanning a block at the first position past the prefix bound.

Answer-level skipping: a set that is nearly identical to the last probed set, its *anchor*, does not probe the index.
The anchor probes with a slightly relaxed overlap bound, so its results include those of every member of its group. A
member's overlaps are then derived from the anchor's by adjusting for the few tokens in which the two differ.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import takewhile

import numpy as np
import pyarrow as pa

from millwright.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    row_indices,
    row_sums,
)

LINK_RESULT_SCHEMA = "node bigint, links bigint, root bigint"


@dataclass(frozen=True)
class Threshold:
    """A Jaccard threshold in integer form: sets of sizes a and b match if `scale * overlap >= share * (a + b)`."""

    share: int
    scale: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Create a threshold from a Jaccard similarity in (0, 1]."""
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must lie above 0 and be at most 1")
        fraction = Fraction(similarity).limit_denominator(1_000_000)
        return cls(fraction.numerator, fraction.numerator + fraction.denominator)


@dataclass(frozen=True)
class WeightedSet:
    """A set of `size` shingles representing `copies` documents, with the `weights` of its shared tokens, rarest first.

    Within a token's posting list, `owner` is that token, and only links to sets that share no earlier token count.
    """

    node: int
    size: int
    copies: int
    weights: dict[int, int]
    owner: int | None = None

    def positions(self) -> Iterator[tuple[int, int]]:
        """Yield each token with the number of shingles before it. Unshared shingles are ordered first."""
        position = self.size - sum(self.weights.values())
        for token, weight in self.weights.items():
            yield token, position
            position += weight


@dataclass
class AnchorGroup:
    """An anchor and, for each group member, the token weights added (positive) or removed relative to the anchor.

    A set of size b can match a member only if `scale * overlap >= demand + share * b` holds against the anchor.
    """

    anchor: WeightedSet
    demand: int
    changes: dict[int, dict[int, int]]


class BlockIndex:
    """An inverted index over set prefixes, for probes whose `demand` is at least `least_demand`."""

    def __init__(
        self, sets: list[WeightedSet], threshold: Threshold, least_demand: int
    ):
        self._threshold = threshold
        entries = []
        for set_idx, indexed_set in enumerate(sets):
            max_position = self._last_position(
                indexed_set.size, indexed_set.size, least_demand
            )
            for token, position in indexed_set.positions():
                if position > max_position:
                    break
                entries.append((indexed_set.size, position, token, set_idx))
        self._lists: dict[int, dict[int, tuple[list[int], list[int]]]] = defaultdict(
            dict
        )
        for size, position, token, set_idx in sorted(entries):
            positions, set_indices = self._lists[token].setdefault(size, ([], []))
            positions.append(position)
            set_indices.append(set_idx)
        self._smallest = min(indexed_set.size for indexed_set in sets)

    def candidates(self, probe: WeightedSet, demand: int) -> list[int]:
        """Return the indices of sets that share a prefix token with `probe`, with prefix lengths set by `demand`."""
        candidate_indices = set()
        for token, position in probe.positions():
            if position > self._last_position(probe.size, self._smallest, demand):
                break
            for size, (positions, set_indices) in self._lists.get(token, {}).items():
                if position > self._last_position(probe.size, size, demand):
                    break
                candidate_indices.update(
                    set_indices[
                        : bisect_right(
                            positions, self._last_position(size, size, demand)
                        )
                    ]
                )
        return sorted(candidate_indices)

    def _last_position(self, size: int, indexed_size: int, demand: int) -> int:
        """Return the maximum position of the first common token in a set of `size` that allows the required overlap."""
        return (
            size
            + -(demand + self._threshold.share * indexed_size) // self._threshold.scale
        )


class FlatTokenSets:
    """Token sets stored in flat arrays for vectorized overlap computation."""

    def __init__(self, sets: list[WeightedSet]):
        self._counts = np.array([len(member.weights) for member in sets])
        self._starts = counts_to_offsets(self._counts)
        self._codes: dict[int, int] = {}
        self._coded = np.array(
            [
                self._codes.setdefault(token, len(self._codes))
                for s in sets
                for token in s.weights
            ]
        )

    def overlaps(self, weights: dict[int, int], set_indices: np.ndarray) -> np.ndarray:
        """Return, for each selected set, the sum of `weights` over the tokens it contains."""
        return row_sums(
            self._lookup(weights, 0)[self._held(set_indices)], self._counts[set_indices]
        )

    def holdings(
        self, tokens: set[int], set_indices: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Map each token to a boolean mask of the selected sets that contain it."""
        table = np.zeros((len(tokens) + 1, len(set_indices)), bool)
        rows = self._lookup(
            {token: row for row, token in enumerate(tokens)}, len(tokens)
        )
        table[rows[self._held(set_indices)], row_indices(self._counts[set_indices])] = (
            True
        )
        return dict(zip(tokens, table, strict=False))

    def _held(self, set_indices: np.ndarray) -> np.ndarray:
        return self._coded[
            concat_ranges(self._starts[set_indices], self._counts[set_indices])
        ]

    def _lookup(self, values: dict[int, int], default: int) -> np.ndarray:
        table = np.full(len(self._codes), default)
        known_tokens = values.keys() & self._codes.keys()
        table[[self._codes[token] for token in known_tokens]] = [
            values[token] for token in known_tokens
        ]
        return table


def compute_link_matrix(
    probes: list[WeightedSet], indexed: list[WeightedSet], threshold: Threshold
) -> np.ndarray:
    """Return a boolean matrix marking which `probes` (rows) match which `indexed` sets (columns)."""
    groups = group_by_anchor(probes, threshold)
    index = BlockIndex(indexed, threshold, min(group.demand for group in groups))
    token_sets = FlatTokenSets(indexed)
    scaled_sizes = threshold.share * np.array([member.size for member in indexed])
    links = np.zeros((len(probes), len(indexed)), bool)
    for group in groups:
        candidates = np.array(index.candidates(group.anchor, group.demand), np.int64)
        if not len(candidates):
            continue
        overlaps = token_sets.overlaps(group.anchor.weights, candidates)
        meets_bound = (
            threshold.scale * overlaps >= group.demand + scaled_sizes[candidates]
        )
        anchor_matches = candidates[meets_bound]
        overlaps = overlaps[meets_bound]
        token_masks = token_sets.holdings(
            set().union(*group.changes.values()), anchor_matches
        )
        for probe_idx, delta in group.changes.items():
            correction = (
                np.dot(list(delta.values()), [token_masks[token] for token in delta])
                if delta
                else 0
            )
            min_scaled_overlap = (
                threshold.share * probes[probe_idx].size + scaled_sizes[anchor_matches]
            )
            links[probe_idx, anchor_matches] = (
                threshold.scale * (overlaps + correction) >= min_scaled_overlap
            )
    return links


def group_by_anchor(sets: list[WeightedSet], threshold: Threshold) -> list[AnchorGroup]:
    """Add each set to the latest anchor's group if it is similar enough, or else make it the anchor of a new group."""
    groups: list[AnchorGroup] = []
    for set_idx, member in enumerate(sets):
        demand = threshold.share * member.size
        if groups:
            group, member_weights, anchor_weights = (
                groups[-1],
                member.weights,
                groups[-1].anchor.weights,
            )
            added = {
                token: member_weights[token]
                for token in member_weights.keys() - anchor_weights.keys()
            }
            removed = {
                token: -anchor_weights[token]
                for token in anchor_weights.keys() - member_weights.keys()
            }
            if (
                2 * threshold.scale * (sum(added.values()) - sum(removed.values()))
                <= demand
            ):
                group.demand = min(
                    group.demand, demand - threshold.scale * sum(added.values())
                )
                group.changes[set_idx] = added | removed
                continue
        groups.append(AnchorGroup(member, demand, {set_idx: {}}))
    return groups


def join_chunks(
    threshold: Threshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Join each row's `indexed` chunk with its `probes` chunk, or self-join it if `probes` is null.

    Links are aggregated rather than emitted as pairs. Each linked set yields one row, where `links` is the number of
    documents it matches in that chunk pair and `root` is the smallest node reachable through those links.
    """
    for batch in batches:
        results = [np.empty((3, 0), np.int64)]
        for indexed, probes in zip(batch["indexed"], batch["probes"], strict=True):
            results += _compute_link_results(
                _decode_chunk(indexed),
                _decode_chunk(probes) if probes.is_valid else None,
                threshold,
            )
        yield pa.record_batch(
            list(np.concatenate(results, axis=1)), ["node", "links", "root"]
        )


def _decode_chunk(chunk: pa.ListScalar) -> list[WeightedSet]:
    *fields, owners = chunk.values.flatten()
    nodes, sizes, copies, tokens, weights = (
        field.to_numpy(zero_copy_only=False) for field in fields
    )
    token_weights = (
        dict(zip(tokens[n].tolist(), weights[n].tolist(), strict=True))
        for n in range(len(nodes))
    )
    return list(
        map(
            WeightedSet,
            nodes.tolist(),
            sizes.tolist(),
            copies.tolist(),
            token_weights,
            owners.to_pylist(),
        )
    )


def _drop_duplicate_links(links: np.ndarray, sides: list[list[WeightedSet]]) -> None:
    """Clear, in place, the links that are counted in an earlier token's posting list."""
    postings = defaultdict(lambda: ([], []))
    for side, members in enumerate(sides):
        for set_idx, member in enumerate(members):
            for token in takewhile(member.owner.__ne__, member.weights):
                postings[token][side].append(set_idx)
    for rows, columns in filter(all, postings.values()):
        links[np.ix_(rows, columns)] = False


def _compute_link_results(
    indexed: list[WeightedSet], probes: list[WeightedSet] | None, threshold: Threshold
) -> list[np.ndarray]:
    sides = [probes or indexed, indexed]
    adjacency = links = compute_link_matrix(*sides, threshold)
    if indexed[0].owner is not None:
        _drop_duplicate_links(links, sides)
    if probes is None:
        self_links = np.eye(len(indexed), dtype=bool)
        adjacency = links | self_links
        links = links & ~self_links
    nodes = [np.array([member.node for member in side]) for side in sides]
    copies = [np.array([member.copies for member in side]) for side in sides]
    roots = _propagate_min_labels(adjacency, *nodes)
    results = [np.stack([nodes[0], links @ copies[1], roots[0]])]
    if probes is not None:
        results.append(np.stack([nodes[1], copies[0] @ links, roots[1]]))
    return [side[:, side[1] > 0] for side in results]


def _propagate_min_labels(
    links: np.ndarray, row_labels: np.ndarray, col_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate the minimum label through each connected component of a bipartite graph."""
    sentinel = np.iinfo(np.int64).max
    while True:
        row_labels = np.minimum(
            row_labels, np.where(links, col_labels, sentinel).min(axis=1)
        )
        new_col_labels = np.minimum(
            col_labels, np.where(links, row_labels[:, None], sentinel).min(axis=0)
        )
        if np.array_equal(new_col_labels, col_labels):
            return row_labels, col_labels
        col_labels = new_col_labels
