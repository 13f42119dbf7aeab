"""Cutting-stock solver for a histogram of item sizes, using column generation (Gilmore and Gomory, 1961).

A pattern specifies how many items of each size share a bin. The linear program (LP) chooses how often
to use each pattern to pack all items into the fewest bins. There are too many patterns to enumerate,
so the revised simplex method keeps a basis of one per size, and a knapsack over the dual prices
generates improving patterns. The cost depends only on the capacity, not on the number of items.
"""

import warnings
from collections import Counter
from collections.abc import Iterator

import numpy as np

_TOLERANCE = 1e-9


def plan_bins(
    demand: np.ndarray, gap: float = 2e-4, max_pricings: int = 5_000
) -> Counter[tuple[int, ...]]:
    """Return the number of bins per pattern (a tuple of sizes) such that every item is packed exactly once.

    `demand[size]` is the number of items of that size, and its last index is the capacity. The LP
    relaxation is solved to within the relative optimality `gap` or one bin. Its solution is rounded
    down, then up where items remain. Any leftover items are packed greedily, largest first.
    """
    plan: Counter[tuple[int, ...]] = Counter()
    remaining = demand.astype(np.int64)

    def allocate_bins(pattern: np.ndarray, max_bins: float) -> None:
        sizes = np.flatnonzero(pattern)[::-1]
        if (
            num_bins := int(min(max_bins, (remaining[sizes] // pattern[sizes]).min()))
        ) > 0:
            plan[tuple(np.repeat(sizes, pattern[sizes]).tolist())] += num_bins
            remaining[:] -= num_bins * pattern

    if remaining.any():
        one_bin_gap = (len(demand) - 1) / (
            remaining @ np.arange(len(demand), dtype=float)
        )
        patterns, bin_counts = solve_relaxation(
            demand, max(gap, one_bin_gap), max_pricings
        )
        for pattern, bin_count in zip(patterns, bin_counts, strict=True):
            allocate_bins(pattern, bin_count)
        for index in np.argsort(-(bin_counts % 1), kind="stable"):
            allocate_bins(patterns[index], round(bin_counts[index] % 1))
    while remaining.any():
        allocate_bins(_build_greedy_pattern(remaining), np.inf)
    return plan


def solve_relaxation(
    demand: np.ndarray, gap: float, max_pricings: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation to within the relative optimality `gap`.

    Return the patterns, as rows of counts by size, and their fractional bin counts. If the gap is
    not reached within `max_pricings` pricing iterations, warn and return the best solution so far.
    """
    capacity = len(demand) - 1
    sizes = np.flatnonzero(demand)
    # Perturb the demand so the simplex method does not stall on degenerate pivots.
    perturbed_demand = demand + (demand > 0) * np.random.default_rng(0).uniform(
        1e-5, 1e-4, len(demand)
    )
    patterns = _build_initial_basis(perturbed_demand)
    basis_inverse = np.linalg.inv(patterns[:, sizes].T)
    bin_counts = basis_inverse @ perturbed_demand[sizes]
    dual_prices = np.zeros(len(demand))
    lower_bound = perturbed_demand @ np.arange(len(demand)) / capacity

    for _ in range(max_pricings):
        dual_prices[sizes] = basis_inverse.sum(axis=0)
        best_value, candidates = price_patterns(dual_prices)
        lower_bound = max(lower_bound, bin_counts.sum() / best_value)
        if bin_counts.sum() <= lower_bound * (1 + gap + _TOLERANCE):
            break
        for items in candidates:
            gain = dual_prices[items].sum() - 1
            if gain > _TOLERANCE:
                leaving_row = _pivot(
                    basis_inverse,
                    bin_counts,
                    basis_inverse[:, np.searchsorted(sizes, items)].sum(axis=1),
                )
                patterns[leaving_row] = np.bincount(items, minlength=len(demand))
                dual_prices[sizes] -= gain * basis_inverse[leaving_row]
    else:
        warnings.warn(
            f"column generation stopped {bin_counts.sum() / lower_bound - 1:.3%} above its lower bound",
            stacklevel=2,
        )
    return patterns, np.maximum(bin_counts, 0)


def price_patterns(dual_prices: np.ndarray) -> tuple[float, Iterator[list[int]]]:
    """Solve the unbounded knapsack pricing problem.

    Return the optimal value and, for each size, the best pattern containing it if its value exceeds 1.
    """
    capacity = len(dual_prices) - 1
    best_values = np.zeros(capacity + 1)
    last_size = [0] * (capacity + 1)
    values = np.maximum(dual_prices, 0)
    for free_space in range(1, capacity + 1):
        candidate_values = (
            values[1 : free_space + 1] + best_values[free_space - 1 :: -1]
        )
        last_size[free_space] = int(candidate_values.argmax()) + 1
        best_values[free_space] = candidate_values[last_size[free_space] - 1]

    def reconstruct_pattern(size: int) -> list[int]:
        items, free_space = [size], capacity - size
        while best_values[free_space] > 0:
            if values[last_size[free_space]] > 0:
                items.append(last_size[free_space])
            free_space -= last_size[free_space]
        return items

    pattern_values = np.where(values > 0, values + best_values[::-1], 0)
    order = np.argsort(-pattern_values, kind="stable")
    return best_values[capacity], map(
        reconstruct_pattern, order[pattern_values[order] > 1 + _TOLERANCE].tolist()
    )


def _pivot(
    basis_inverse: np.ndarray, bin_counts: np.ndarray, direction: np.ndarray
) -> int:
    """Pivot a pattern into the basis in place and return the row index of the leaving pattern."""
    eligible_rows = np.flatnonzero(direction > 1e-7)
    leaving_row = eligible_rows[
        (bin_counts[eligible_rows] / direction[eligible_rows]).argmin()
    ]
    scaled_row = basis_inverse[leaving_row] / direction[leaving_row]
    step = bin_counts[leaving_row] / direction[leaving_row]
    nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
    basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], scaled_row)
    bin_counts -= step * direction
    basis_inverse[leaving_row], bin_counts[leaving_row] = scaled_row, step
    return leaving_row


def _build_initial_basis(demand: np.ndarray) -> np.ndarray:
    """Build a basis of greedy patterns. Each exhausts one more size, which makes them linearly independent."""
    remaining = demand.copy()
    is_active = demand > 0
    patterns = []
    while is_active.any():
        patterns.append(
            pattern := _build_greedy_pattern(
                is_active * np.maximum(np.ceil(remaining), 1)
            )
        )
        sizes = np.flatnonzero(pattern)
        limiting_size = sizes[(remaining[sizes] / pattern[sizes]).argmin()]
        remaining -= remaining[limiting_size] / pattern[limiting_size] * pattern
        is_active[limiting_size] = False
    return np.array(patterns)


def _build_greedy_pattern(demand: np.ndarray) -> np.ndarray:
    """Build a pattern by repeatedly adding the largest item in `demand` that still fits."""
    pattern = np.zeros(len(demand), np.int64)
    free_space = len(demand) - 1
    while len(
        feasible_sizes := np.flatnonzero(
            demand[: free_space + 1] > pattern[: free_space + 1]
        )
    ):
        size = feasible_sizes[-1]
        pattern[size] = min(demand[size], free_space // size)
        free_space -= size * pattern[size]
    return pattern
