"""Plan sequence packing from a length histogram using non-negative least squares (NNLS).

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The sizes
of the input and the plan are bounded by the window, regardless of the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """A packing pattern shared by `repeats` sequences. `pieces` maps each length to its count."""

    pieces: Counter
    repeats: int


def iter_size_combinations(
    capacity: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield non-increasing sizes up to `max_size` that sum to `capacity`, zero-padded to `depth`."""
    if depth == 1:
        yield (capacity,)
        return
    for first in range(min(capacity, max_size), (capacity - 1) // depth, -1):
        for rest in iter_size_combinations(capacity - first, depth - 1, first):
            yield first, *rest


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat count per combination that best fits the histogram.

    Uses the Lawson-Hanson active-set method. It selects no more combinations than there are sizes,
    so the rounding error is small. Size 0 is padding for combinations with fewer pieces.
    """
    target = histogram / max(histogram.max(), 1)
    selected = np.zeros(0, int)
    basis = np.zeros((0, len(target)))
    repeats = np.zeros(0)
    slots = np.ascontiguousarray(combinations.T)
    for _ in range(4 * len(target)):
        residual = target - repeats @ basis
        gains = sum(residual.take(slot) for slot in slots)
        best = gains.argmax()
        if gains[best] < 1e-7:
            break
        counts = np.bincount(combinations[best], minlength=len(target))
        counts[0] = 0
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0)
        basis = np.vstack([basis, counts])
        while (unconstrained := np.linalg.solve(basis @ basis.T, basis @ target)).min(
            initial=1
        ) < 0:
            # Step towards the unconstrained solution until a combination reaches zero, then drop it.
            negative_indices = np.flatnonzero(unconstrained < 0)
            step_sizes = (
                repeats[negative_indices] / (repeats - unconstrained)[negative_indices]
            )
            repeats += step_sizes.min() * (unconstrained - repeats)
            keep_mask = (
                np.arange(len(selected)) != negative_indices[step_sizes.argmin()]
            )
            selected = selected[keep_mask]
            basis = basis[keep_mask]
            repeats = repeats[keep_mask]
        repeats = unconstrained
    return np.bincount(selected, repeats, len(combinations)) * histogram.max()


def _allocate_layout(
    remaining: np.ndarray, piece_counts: Counter, max_repeats: int
) -> Layout:
    """Allocate a layout up to `max_repeats` times, decrementing `remaining` in place."""
    repeats = int(
        min(
            max_repeats,
            *(remaining[length] // count for length, count in piece_counts.items()),
        )
    )
    for length, count in piece_counts.items():
        remaining[length] -= count * repeats
    return Layout(piece_counts, repeats)


def _expand_combination(
    remaining: np.ndarray, size_by_length: np.ndarray, sizes: np.ndarray, repeats: int
) -> Iterator[Layout]:
    """Expand size classes into actual lengths until `repeats` is met or a class is exhausted."""
    while repeats:
        piece_counts = Counter()
        for size in sizes[sizes > 0]:
            lengths = np.flatnonzero(size_by_length == size).tolist()
            if not (
                available := [
                    length
                    for length in lengths
                    if remaining[length] > piece_counts[length]
                ]
            ):
                return
            piece_counts[available[-1]] += 1
        yield (layout := _allocate_layout(remaining, piece_counts, repeats))
        repeats -= layout.repeats


def _pack_greedily(remaining: np.ndarray) -> Iterator[Layout]:
    """Pack all remaining pieces, always adding the longest ones that still fit."""
    while remaining.any():
        piece_counts = Counter()
        capacity = len(remaining) - 1
        max_length = capacity
        while len(available := np.flatnonzero(remaining[: max_length + 1])):
            length = int(available[-1])
            piece_counts[length] = min(int(remaining[length]), capacity // length)
            capacity -= length * piece_counts[length]
            max_length = min(capacity, length - 1)
        yield _allocate_layout(remaining, piece_counts, remaining.sum())


def plan_layouts(
    histogram: np.ndarray, depth: int, sizes: int
) -> tuple[list[Layout], list[Layout]]:
    """Return the NNLS layouts and the greedy residual layouts, covering each piece exactly once.

    `histogram` counts the pieces of each length from 0 to the window. For the solver, lengths are
    rounded up to at most `sizes` size classes, and a sequence has at most `depth` pieces.
    """
    remaining = histogram.copy()
    window = len(histogram) - 1
    sizes = min(sizes, window)
    size_by_length = -(-np.arange(window + 1) * sizes // window)
    combinations = np.array(list(iter_size_combinations(sizes, depth, sizes)))
    repeats = np.rint(
        solve_repeats(combinations, np.bincount(size_by_length, remaining))
    ).astype(int)
    solved = [
        layout
        for index in np.flatnonzero(repeats)
        for layout in _expand_combination(
            remaining, size_by_length, combinations[index], repeats[index]
        )
    ]
    return solved, list(_pack_greedily(remaining))
