"""Solve the cutting-stock problem for a length histogram using column generation (Gilmore and Gomory, 1961).

A *pattern* specifies how many items of each width are packed into one sequence. The linear program (LP) chooses how
often to use each pattern to pack all items into the fewest sequences. It starts with a few patterns and finds improving
ones by solving a knapsack problem over the dual prices. LP size depends on the number of widths, not the number of items.
"""

import numpy as np

_EPSILON = 1e-6
# Stop once the solution is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 2e-5
_SMOOTHING = 0.9


def plan_patterns(
    widths: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return patterns with integer counts that cover `demands`, leaving a residual of less than one sequence per width.

    The LP solution is rounded down. The LP is then re-solved on the residual demand until it stops yielding
    zero-waste patterns.
    """
    plan = []
    remaining = demands.copy()
    is_first = True
    while len(unmet_indices := np.flatnonzero(remaining)):
        residual_patterns, counts, _ = solve_relaxation(
            widths[unmet_indices], remaining[unmet_indices], capacity
        )
        patterns = np.zeros((len(counts), len(widths)), np.int64)
        prev_plan_size = len(plan)
        patterns[:, unmet_indices] = residual_patterns
        rounded = (
            np.floor(counts + _EPSILON)
            if is_first
            else np.ceil(counts - _EPSILON) * (patterns @ widths == capacity)
        )
        for index in np.argsort(-counts, kind="stable"):
            if count := min(
                int(rounded[index]), _max_pattern_uses(patterns[index], remaining)
            ):
                plan.append((patterns[index], count))
                remaining -= patterns[index] * count
        if len(plan) == prev_plan_size and not is_first:
            break
        is_first = False
    return plan


def solve_relaxation(
    widths: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return one pattern row per width, their fractional counts, and a lower bound within `OPTIMALITY_GAP` of the total.

    Dual prices oscillate between bases, so the knapsack subproblem uses prices smoothed towards the stability centre:
    the prices that gave the best bound so far (Wentges, 1997). Smoothing is reduced whenever no improving pattern is
    found. If the unsmoothed prices yield none either, the solution is optimal.
    """
    basis = _Basis(capacity // widths, demands)
    basis.improve(
        np.array(
            [pattern for pattern, _ in _pack_widest_first(widths, demands, capacity)]
        )
    )
    best_prices = widths / capacity
    smoothing = _SMOOTHING
    while (
        basis.uses.sum() > (best_prices * demands).sum() * (1 + OPTIMALITY_GAP)
        and smoothing > _EPSILON
    ):
        prices = smoothing * best_prices + (1 - smoothing) * basis.prices()
        candidates = find_best_patterns(widths, prices, capacity)
        # Scaling prices so that no pattern's value exceeds 1 makes them dual feasible, which gives a lower bound.
        feasible_prices = prices / (candidates * prices).sum(axis=1).max()
        best_prices = max(
            best_prices, feasible_prices, key=lambda duals: (duals * demands).sum()
        )
        smoothing = _SMOOTHING if basis.improve(candidates) else smoothing / 2
    return basis.patterns, basis.uses, (best_prices * demands).sum()


def find_best_patterns(
    widths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack and return one row per width with the highest-value pattern containing that width."""
    best_values = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for index, (width, price) in enumerate(
        zip(widths.tolist(), prices.tolist(), strict=True)
    ):
        # Binary splitting: groups of 1, 2, 4, ... items can form any count. Skip groups dominated by narrower items.
        while width <= capacity and price > best_values[width]:
            new_values = best_values[:-width] + price
            improved = new_values > best_values[width:]
            best_values[width:][improved], last_added[width:][improved] = (
                new_values[improved],
                index,
            )
            width, price = 2 * width, 2 * price

    patterns = np.eye(len(widths), dtype=np.int64)
    free_capacity = capacity - widths
    while len(unfilled := np.flatnonzero(last_added[free_capacity] >= 0)):
        item_indices = last_added[free_capacity[unfilled]]
        patterns[unfilled, item_indices] += 1
        free_capacity[unfilled] -= widths[item_indices]
    return patterns


class _Basis:
    """A basic solution for the revised simplex method, initialized with one homogeneous pattern per width."""

    def __init__(self, items_per_sequence: np.ndarray, demands: np.ndarray):
        self.patterns = np.diag(items_per_sequence)
        self.uses = demands / items_per_sequence
        self._inverse = np.diag(1 / items_per_sequence)

    def prices(self) -> np.ndarray:
        """Return the dual prices: the marginal cost, in sequences, of one more item of each width."""
        return self._inverse.sum(axis=1)

    def improve(self, candidates: np.ndarray) -> bool:
        """Pivot improving `candidates` into the basis using the steepest-edge rule, and return whether any entered."""
        # Express each candidate, followed by each unit vector, as a linear combination of the basis patterns.
        tableau = np.vstack(
            [
                np.einsum("ij,jk->ik", candidates.astype(float), self._inverse),
                self._inverse,
            ]
        )
        directions, self._inverse = (
            tableau[: len(candidates)],
            tableau[len(candidates) :],
        )
        for num_pivots in range(4 * len(candidates)):
            savings = directions.sum(axis=1) - 1
            entering = (
                savings / np.sqrt(1 + np.einsum("ij,ij->i", directions, directions))
            ).argmax()
            if savings[entering] <= _EPSILON:
                return num_pivots > 0
            direction = directions[entering].copy()
            decreasing = np.flatnonzero(direction > _EPSILON)
            # Epsilon breaks ratio-test ties in favour of the largest pivot, which keeps the basis well conditioned.
            leaving = decreasing[
                ((self.uses[decreasing] + _EPSILON) / direction[decreasing]).argmin()
            ]
            step = self.uses[leaving] / direction[leaving]
            self.uses = np.maximum(self.uses - step * direction, 0)
            self.uses[leaving], self.patterns[leaving] = step, candidates[entering]
            multipliers = tableau[:, leaving] / direction[leaving]
            tableau -= np.outer(multipliers, direction)
            tableau[:, leaving] = multipliers
        return True


def _max_pattern_uses(pattern: np.ndarray, remaining: np.ndarray) -> int:
    in_pattern = pattern > 0
    return int((remaining[in_pattern] // pattern[in_pattern]).min())


def _pack_widest_first(
    widths: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    plan, remaining = [], demands.copy()
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_capacity = capacity
        while len(
            eligible := np.flatnonzero(
                (remaining > pattern) & (widths <= free_capacity)
            )
        ):
            widest = eligible[-1]
            pattern[widest] = min(remaining[widest], free_capacity // widths[widest])
            free_capacity -= pattern[widest] * widths[widest]
        plan.append((pattern, _max_pattern_uses(pattern, remaining)))
        remaining -= pattern * plan[-1][1]
    return plan
