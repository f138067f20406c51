"""Plan how to pack pieces into sequences, given a histogram of piece lengths.

A linear program (LP) over thousands of lengths would be slow, so widths are quantized to *steps* of a few tokens.
Rounding each length up to a step would waste capacity, so pieces are first grouped into *bundles* whose total length
is a multiple of the step, unless the LP does better without bundling. The few pieces left over by the integer patterns
fill the last sequences and are split where they would otherwise need an extra one. Rounding the LP solution therefore
costs nothing.
"""

import logging
import math
from bisect import bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from millwright.llm.cutting_stock import plan_patterns, solve_relaxation

logger = logging.getLogger(__name__)

# Use a step of one token when there are at most this many distinct lengths.
_EXACT_LENGTHS = 48

# Maps each width in steps to its bundle types, as (piece lengths, bundle count) pairs.
Stock = dict[int, list[tuple[tuple[int, ...], int]]]


class Placement(NamedTuple):
    """Sequence assignment for pieces of one `length`, ranked `first_rank` to `last_rank` (1-based, ordered by length).

    The pieces are assigned round-robin to `sequences` consecutive sequences, after `dealt` earlier assignments. Each
    contributes `part_length` tokens starting at `part_start`, which is the whole piece unless it is split.
    """

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    sequences: int
    dealt: int
    part_start: int
    part_length: int


def plan_placements(
    histogram: Mapping[int, int], capacity: int, max_widths: int
) -> list[Placement]:
    """Return placements for all pieces. `capacity` and `max_widths` bound both the placement count and the LP size."""
    if not histogram:
        return []
    step = (
        1
        if len(histogram) <= min(_EXACT_LENGTHS, max_widths)
        else math.ceil(capacity / max_widths)
    )
    singletons = {(length,): count for length, count in histogram.items()}
    capacity_steps = capacity // step
    bundlings = (
        [singletons]
        if step == 1
        else [singletons, bundle_pieces(histogram, step, capacity)]
    )
    stocks = [_build_stock(bundles, step, capacity_steps) for bundles in bundlings]
    solutions = [
        solve_relaxation(*_get_demands(stock), capacity_steps) for stock in stocks
    ]
    stock, (_, fractional_counts, lower_bound) = min(
        zip(stocks, solutions, strict=True), key=lambda candidate: candidate[1][1].sum()
    )

    lengths, (widths, demands), placements, sequence_id = (
        sorted(histogram),
        _get_demands(stock),
        [],
        0,
    )
    next_rank = dict(
        zip(lengths, accumulate(map(histogram.get, lengths), initial=1), strict=False)
    )

    def allocate_ranks(length: int, count: int) -> range:
        next_rank[length] += count
        return range(next_rank[length] - count, next_rank[length])

    for pattern, repeats in plan_patterns(widths, demands, capacity_steps):
        for index in np.flatnonzero(pattern):
            for bundle, count, offset in _take_bundles(
                stock[widths[index]], int(pattern[index]) * repeats
            ):
                rank_ranges = [
                    (length, allocate_ranks(length, count)) for length in bundle
                ]
                placements += [
                    Placement(
                        n, ranks[0], ranks[-1], sequence_id, repeats, offset, 0, n
                    )
                    for n, ranks in rank_ranges
                ]
        sequence_id += repeats
    remaining = [
        (length, count)
        for bundles in stock.values()
        for bundle, count in bundles
        for length in bundle
    ]
    placements += _place_remaining_pieces(
        [(n, rank) for n, count in remaining for rank in allocate_ranks(n, count)],
        sequence_id,
        capacity,
    )
    num_sequences = max(
        placement.first_sequence + placement.sequences for placement in placements
    )
    message = "%d sequences, %d of them by patterns; the program needs %.2f and was proven to need at least %.2f"
    logger.info(
        message, num_sequences, sequence_id, fractional_counts.sum(), lower_bound
    )
    return placements


def bundle_pieces(
    histogram: Mapping[int, int], step: int, capacity: int
) -> Counter[tuple[int, ...]]:
    """Group all pieces into bundles, making as many bundle lengths as possible a multiple of `step`.

    Pieces are paired longest first, each with the longest partner that keeps the pair within half a sequence, or
    failing that the shortest. Short unpaired pieces are bundled with others of the same length.
    """
    remaining = Counter(histogram)
    bundles = Counter()
    lengths_by_remainder = defaultdict(list)
    for length in sorted(histogram):
        lengths_by_remainder[length % step].append(length)
    for length in sorted(histogram, reverse=True):
        partners = lengths_by_remainder[-length % step] if length % step else []
        while remaining[length] and (
            end := bisect_right(
                partners, min(capacity - length, length - (remaining[length] < 2))
            )
        ):
            partner_idx = max(
                bisect_right(partners, capacity // 2 - length, hi=end) - 1, 0
            )
            partner = partners[partner_idx]
            num_pairs = (
                remaining[length] // 2
                if partner == length
                else min(remaining[length], remaining[partner])
            )
            bundles[length, partner] += num_pairs
            remaining[length] -= num_pairs
            remaining[partner] -= num_pairs
            if not remaining[partner]:
                del partners[partner_idx]
        pieces_per_bundle = (
            step // math.gcd(step, length)
            if 8 * math.lcm(step, length) <= capacity
            else 1
        )
        bundles[(length,) * pieces_per_bundle] += remaining[length] // pieces_per_bundle
        bundles[length,] += remaining.pop(length) % pieces_per_bundle
    return +bundles


def _build_stock(
    bundles: Mapping[tuple[int, ...], int], step: int, capacity_steps: int
) -> Stock:
    stock = defaultdict(list)
    for bundle, count in bundles.items():
        stock[min(math.ceil(sum(bundle) / step), capacity_steps)].append(
            (bundle, count)
        )
    return stock


def _get_demands(stock: Stock) -> np.ndarray:
    """Return a two-row array of the widths in ascending order and the bundle count for each."""
    return np.array(
        [(width, sum(count for _, count in stock[width])) for width in sorted(stock)]
    ).T


def _take_bundles(
    bundles: list[tuple], num_requested: int
) -> Iterator[tuple[tuple[int, ...], int, int]]:
    """Remove `num_requested` bundles, yielding each bundle type, its count and the number taken before it."""
    num_taken = 0
    while num_taken < num_requested:
        bundle, count = bundles.pop()
        if num_taken + count > num_requested:
            bundles.append((bundle, num_taken + count - num_requested))
        yield bundle, min(count, num_requested - num_taken), num_taken
        num_taken += count


def _place_remaining_pieces(
    pieces: list[tuple[int, int]], sequence_id: int, capacity: int
) -> Iterator[Placement]:
    """Pack (length, rank) pieces into the fewest sequences, splitting one only when padding would add a sequence."""
    pending = sorted((length, length, rank) for length, rank in pieces)
    padding_budget = -sum(length for length, _ in pieces) % capacity
    free_space = capacity
    while pending:
        num_fitting = bisect_right(pending, (free_space + 1,))
        if not num_fitting and free_space <= padding_budget:
            sequence_id = sequence_id + 1
            padding_budget = padding_budget - free_space
            free_space = capacity
            continue
        remaining, length, rank = pending.pop(num_fitting - 1)
        yield Placement(
            length,
            rank,
            rank,
            sequence_id,
            1,
            0,
            length - remaining,
            min(remaining, free_space),
        )
        if remaining > free_space:
            insort(pending, (remaining - free_space, length, rank))
        free_space -= min(remaining, free_space)
