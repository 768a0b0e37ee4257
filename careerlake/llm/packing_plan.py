"""Plan how to pack pieces into training sequences, given a histogram of piece lengths.

Uses the non-negative least squares histogram packing of Krell et al., "Efficient Sequence Packing
without Cross-contamination" (2021). Time and memory depend on the window size, not on the number
of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The piece lengths packed into one sequence, in descending order.
Combination = tuple[int, ...]

# Convergence tolerance for the solver. Smaller improvements are outweighed by rounding.
_MIN_IMPROVEMENT = 0.05
_MAX_ITERATIONS_PER_LENGTH = 4


class PlacementRun(NamedTuple):
    """The placement of the pieces of a given `length` with ranks in `[first, end)`.

    Positions are global token offsets across all sequences, including padding. Starting at
    `position`, pieces are placed in contiguous groups of size `together`, and each group starts
    `stride` tokens after the start of the previous one.
    """

    length: int
    first: int
    end: int
    position: int
    together: int
    stride: int


def plan_runs(
    histogram: np.ndarray, depth: int, max_padding: int
) -> list[PlacementRun]:
    """Plan a position for every piece, given `histogram[n]` pieces of length `n`, up to the window.

    Least squares determines how often to use each combination of up to `depth` lengths that fills
    the window exactly, and the remainder is packed with best-fit decreasing. Pieces in sequences
    that would still need more than `max_padding` padding tokens are concatenated instead, to be
    split at sequence boundaries.
    """
    window = len(histogram) - 1
    combination_counts, remaining = solve_combination_counts(histogram, depth)
    combination_counts += pack_best_fit_decreasing(remaining)

    runs, placed, position = [], Counter(), 0

    def add_run(
        length: int, num_pieces: int, start: int, group_size: int, stride: int
    ) -> None:
        runs.append(
            PlacementRun(
                length,
                placed[length],
                placed[length] + num_pieces,
                start,
                group_size,
                stride,
            )
        )
        placed[length] += num_pieces

    for combination, num_sequences in sorted(combination_counts.items(), reverse=True):
        if window - sum(combination) <= max_padding:
            offset = 0
            for length, group_size in Counter(combination).items():
                add_run(
                    length,
                    group_size * num_sequences,
                    position + offset,
                    group_size,
                    window,
                )
                offset += length * group_size
            position += num_sequences * window
    for length in range(window, 0, -1):
        if num_unplaced := int(histogram[length]) - placed[length]:
            add_run(length, num_unplaced, position, 1, length)
            position += num_unplaced * length
    return runs


def iter_exact_fit_combinations(
    capacity: int, depth: int, max_length: int
) -> Iterator[Combination]:
    """Yield all combinations of at most `depth` lengths <= `max_length` that sum to `capacity`."""
    if capacity == 0:
        yield ()
    elif depth > 0:
        for length in range(min(capacity, max_length), (capacity - 1) // depth, -1):
            for rest in iter_exact_fit_combinations(
                capacity - length, depth - 1, length
            ):
                yield (length, *rest)


def solve_combination_counts(
    histogram: np.ndarray, depth: int
) -> tuple[Counter, np.ndarray]:
    """Return the count of each exact-fit combination and the histogram of the remaining pieces.

    The solution is rounded down first, then up where the fractional part exceeds one half and
    enough pieces remain for another sequence.
    """
    window = len(histogram) - 1
    padded = [
        c + (0,) * (depth - len(c))
        for c in iter_exact_fit_combinations(window, depth, window)
    ]
    combinations = np.array(padded)
    combinations = combinations[
        ((combinations == 0) | (histogram[combinations] > 0)).all(axis=1)
    ]
    solution = nonnegative_least_squares(combinations, histogram)
    selected = np.flatnonzero(solution)
    selected = selected[np.argsort(-(solution[selected] % 1), kind="stable")]

    combination_counts = Counter()
    remaining = histogram.copy()
    for target_counts in (
        np.floor(solution[selected]),
        np.rint(solution[selected] % 1),
    ):
        for lengths, count in zip(combinations[selected].tolist(), target_counts):
            combination = tuple(filter(None, lengths))
            required = Counter(combination)
            count = int(
                min(count, *(remaining[length] // n for length, n in required.items()))
            )
            for length, n in required.items():
                remaining[length] -= n * count
            combination_counts[combination] += count
    return +combination_counts, remaining


def nonnegative_least_squares(
    combinations: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Solve for the combination counts `x >= 0` that best approximate the histogram.

    Each row of `combinations` is a zero-padded list of lengths. Uses the Lawson-Hanson active-set
    method, which selects no more combinations than there are lengths and so keeps the rounding
    error small. The inverse Gram matrix of the selected columns is updated incrementally as
    columns are added and removed.
    """
    num_bins = len(histogram)
    solution = np.zeros(len(combinations))
    if not len(combinations):
        return solution
    lengths_by_slot = np.ascontiguousarray(combinations.T)
    selected = np.zeros(0, int)
    coeffs = np.zeros(0)
    gram_inv = np.zeros((num_bins, num_bins))

    def count_pieces(indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        piece_counts = sum(
            np.bincount(lengths[indices], weights, num_bins)
            for lengths in lengths_by_slot
        )
        piece_counts[0] = 0
        return piece_counts

    for _ in range(_MAX_ITERATIONS_PER_LENGTH * num_bins):
        residual = histogram - count_pieces(selected, coeffs)
        gains = sum(residual[lengths] for lengths in lengths_by_slot)
        gains[selected] = 0
        entering = gains.argmax()
        if gains[entering] <= max(_MIN_IMPROVEMENT, 1e-9 * histogram.max()):
            break

        n = len(selected)
        column = count_pieces([entering], [1.0])
        dot_products = column[combinations[selected]].sum(axis=1)
        nonzero = np.flatnonzero(dot_products)
        projection = dot_products[nonzero] @ gram_inv[nonzero, :n]
        schur_complement = column @ column - dot_products @ projection
        if schur_complement < 1e-9:
            break
        gram_inv[n, : n + 1] = gram_inv[: n + 1, n] = 0
        update = np.append(projection, -1)
        gram_inv[: n + 1, : n + 1] += np.outer(update, update / schur_complement)
        selected = np.append(selected, entering)
        coeffs = np.append(coeffs, 0)

        while len(selected):
            n = len(selected)
            residual = histogram - count_pieces(selected, coeffs)
            step = gram_inv[:n, :n] @ residual[combinations[selected]].sum(axis=1)
            infeasible = np.flatnonzero(coeffs + step < 0)
            if not len(infeasible):
                coeffs += step
                break
            step_sizes = coeffs[infeasible] / -step[infeasible]
            leaving = infeasible[step_sizes.argmin()]
            coeffs = np.maximum(coeffs + step_sizes.min() * step, 0)
            gram_inv[:n, :n] -= np.outer(
                gram_inv[leaving, :n],
                gram_inv[leaving, :n] / gram_inv[leaving, leaving],
            )
            gram_inv[leaving, :n] = gram_inv[n - 1, :n]
            gram_inv[:n, leaving] = gram_inv[:n, n - 1]
            selected[leaving], coeffs[leaving] = selected[-1], coeffs[-1]
            selected, coeffs = selected[:-1], coeffs[:-1]
    solution[selected] = coeffs
    return solution


def pack_best_fit_decreasing(histogram: np.ndarray) -> Counter:
    """Put each piece, longest first, into the fullest sequence that has room for it.

    Sequences with identical contents are processed as a group, so this scales to any piece count.
    """
    window = len(histogram) - 1
    groups: list[tuple[int, Combination, int]] = [(window, (), int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        num_pieces = int(histogram[length])
        while num_pieces:
            capacity, combination, num_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(capacity // length, num_pieces)
            num_filled = min(num_sequences, num_pieces // per_sequence)
            insort(
                groups,
                (
                    capacity - per_sequence * length,
                    combination + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if num_filled < num_sequences:
                insort(groups, (capacity, combination, num_sequences - num_filled))
            num_pieces -= per_sequence * num_filled
    return Counter(
        {
            combination: num_sequences
            for _, combination, num_sequences in groups
            if combination
        }
    )
