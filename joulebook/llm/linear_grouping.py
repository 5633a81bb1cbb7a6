"""Bin packing from a length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

Sequences with the same layout are planned together, so time, memory and plan size depend only on the capacity,
not on the number of pieces.
"""

from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
_MAX_PIVOTS_PER_SIZE = 50

# Unassigned pieces, as (length, count) pairs.
PieceQueue = deque[tuple[int, int]]


class PackingLayout(NamedTuple):
    """A layout shared by `sequences` sequences, with `contents` as ordered (length, repeats) pairs."""

    sequences: int
    contents: tuple[tuple[int, int], ...]


def plan_layouts(
    counts: Mapping[int, int], capacity: int, num_groups: int, large_fraction: float
) -> list[PackingLayout]:
    """Plan layouts that hold exactly `counts[length]` pieces of each length.

    Lengths above `large_fraction` of the capacity are rounded up within `num_groups` groups of equal cardinality.
    The few resulting sizes are packed by a linear program, then replaced with the actual lengths. Small pieces,
    and large pieces left over from rounding down the LP solution, fill the remaining space by best fit.
    """
    large_counts = {
        length: n
        for length, n in counts.items()
        if large_fraction * capacity < length < capacity
    }
    queues = round_up_in_groups(large_counts, num_groups)
    layouts = []
    for n_sequences, sizes in solve_configuration_lp(
        {size: _count_pieces(queue) for size, queue in queues.items()}, capacity
    ):
        filled = [PackingLayout(n_sequences, ())]
        for size in sizes:
            filled = [
                extended
                for layout in filled
                for extended in _fill_next_slot(layout, queues[size])
            ]
        layouts += filled
    remaining_counts = Counter(
        {length: n for length, n in counts.items() if length not in large_counts}
    )
    for queue in queues.values():
        for length, n in queue:
            remaining_counts[length] += n
    return pack_best_fit_decreasing(layouts, remaining_counts, capacity)


def round_up_in_groups(
    counts: Mapping[int, int], num_groups: int
) -> dict[int, PieceQueue]:
    """Split the pieces, longest first, into equal-sized groups keyed by each group's maximum length."""
    pending: PieceQueue = deque(sorted(counts.items(), reverse=True))
    total = _count_pieces(pending)
    queues: dict[int, PieceQueue] = {}
    for group in range(num_groups):
        if members := list(
            _pop_pieces(
                pending, total * (group + 1) // num_groups - total * group // num_groups
            )
        ):
            queues.setdefault(members[0][0], deque()).extend(members)
    return queues


def solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[int, list[int]]]:
    """Solve the configuration LP and return (sequence count, piece sizes) pairs, with counts rounded down.

    Uses column generation (Gilmore and Gomory, 1961). Every basis is a feasible packing.
    """
    if not demand:
        return []
    sizes = np.array(list(demand))
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Equal-sized groups cause frequent ties in the ratio test. Perturb the demand slightly to prevent cycling.
    solution = inverse @ (
        np.array(list(demand.values()))
        + np.random.default_rng(0).uniform(0, 1e-4, len(sizes))
    )
    for _ in range(_MAX_PIVOTS_PER_SIZE * len(sizes)):
        prices = inverse.sum(axis=0)
        entering = _solve_pricing_knapsack(sizes, prices, capacity)
        if prices @ entering <= 1 + _TOLERANCE:
            break
        direction = inverse @ entering
        ratios = np.divide(
            solution,
            direction,
            out=np.full(len(sizes), np.inf),
            where=direction > _TOLERANCE,
        )
        leaving = ratios.argmin()
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        solution -= ratios[leaving] * direction
        basis[leaving], inverse[leaving], solution[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )
    rounded = np.floor(solution + 1e-2).astype(np.int64).tolist()
    return [
        (n_sequences, np.repeat(sizes, row).tolist())
        for n_sequences, row in zip(rounded, basis)
        if n_sequences > 0
    ]


def pack_best_fit_decreasing(
    layouts: list[PackingLayout], counts: Mapping[int, int], capacity: int
) -> list[PackingLayout]:
    """Add pieces, longest first, to the sequence with the least free space that fits, or to a new one if none does."""
    by_free_space: list[list[PackingLayout]] = [[] for _ in range(capacity + 1)]
    for layout in layouts:
        by_free_space[
            capacity - sum(length * repeats for length, repeats in layout.contents)
        ].append(layout)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            n_sequences, contents = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else (remaining, ())
            )
            repeats = min(free_space // length, remaining)
            n_used = min(n_sequences, remaining // repeats)
            by_free_space[free_space - repeats * length].append(
                PackingLayout(n_used, (*contents, (length, repeats)))
            )
            if n_used < n_sequences:
                by_free_space[free_space].append(
                    PackingLayout(n_sequences - n_used, contents)
                )
            remaining -= n_used * repeats
    return [layout for bucket in by_free_space[:capacity] for layout in bucket]


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack: return the piece count per size that maximises the total price of one sequence."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    min_size = int(sizes.min())
    # Capacities less than `min_size` apart are independent, so they are solved in batches. Those less than
    # `min_size` below the full capacity are never needed.
    subproblems = np.arange(min_size, capacity - min_size + 1)
    for capacities in [
        *np.split(subproblems, range(min_size, len(subproblems), min_size)),
        np.array([capacity]),
    ]:
        residual = capacities[:, None] - sizes
        candidate_values = np.where(residual >= 0, best_value[residual] + prices, 0)
        best_value[capacities] = candidate_values.max(axis=1, initial=0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    configuration = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while best_item[free_space] >= 0:
        configuration[best_item[free_space]] += 1
        free_space -= sizes[best_item[free_space]]
    return configuration


def _fill_next_slot(
    layout: PackingLayout, queue: PieceQueue
) -> Iterator[PackingLayout]:
    """Fill the next slot of each sequence with a piece from `queue`, leaving the rest unchanged once it is empty."""
    unfilled = layout.sequences
    for length, n in _pop_pieces(queue, layout.sequences):
        unfilled -= n
        yield PackingLayout(n, (*layout.contents, (length, 1)))
    if unfilled:
        yield PackingLayout(unfilled, layout.contents)


def _pop_pieces(queue: PieceQueue, limit: int) -> Iterator[tuple[int, int]]:
    while limit and queue:
        length, n = queue.popleft()
        if n > limit:
            queue.appendleft((length, n - limit))
        yield length, min(n, limit)
        limit -= min(n, limit)


def _count_pieces(queue: PieceQueue) -> int:
    return sum(n for _, n in queue)
