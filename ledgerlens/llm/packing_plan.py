"""Compute a sequence packing plan from a histogram of piece lengths.

All patterns of up to three lengths that fill a sequence exactly are enumerated, and their repeat
counts are fitted to the histogram by non-negative least squares (Krell et al., "Efficient sequence
packing without cross-contamination", 2021). The counts are rounded, and the remaining pieces are
packed by best-fit decreasing. The cost depends on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# The piece lengths packed into one sequence, longest first.
Pattern = tuple[int, ...]

# The solver has converged when no pattern's gradient exceeds a hundredth of a piece.
_TOLERANCE = 0.01
_MAX_STEPS_PER_LENGTH = 20

# A leftover long piece needs its own sequence, while a short one can fill a gap.
_LONG_PIECE_WEIGHT = 4.0
# Rounding up at 0.5 would leave too few short pieces for the best-fit pass.
_ROUND_UP_THRESHOLD = 0.8


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all triples of observed lengths (0 for an unused slot) that sum to the capacity."""
    capacity = len(histogram) - 1
    usable = np.concatenate([[True], histogram[1:] > 0])
    second, third = (
        grid.ravel() for grid in np.indices((capacity // 2 + 1, capacity // 3 + 1))
    )
    patterns = np.column_stack([capacity - second - third, second, third])
    return patterns[(np.diff(patterns) <= 0).all(axis=1) & usable[patterns].all(axis=1)]


class _ActiveSet:
    """The active patterns and the incrementally updated inverse of their weighted Gram matrix."""

    def __init__(self, patterns: np.ndarray, weights: np.ndarray) -> None:
        self._patterns, self._weights = patterns, weights
        self.members = np.zeros(0, np.int64)
        self._inverse = np.zeros((0, 0))

    def add(self, index: int, gradient: float) -> np.ndarray:
        """Add a pattern and return the resulting change in the least-squares solution."""
        pattern = self._patterns[index]
        column = np.bincount(pattern, minlength=len(self._weights)) * self._weights
        overlaps = column[self._patterns[self.members]].sum(axis=1)
        nonzero = np.flatnonzero(overlaps)
        projection = overlaps[nonzero] @ self._inverse[nonzero]
        direction = np.append(-projection, 1.0)
        scaled = direction / (column[pattern].sum() - overlaps @ projection)
        inverse = np.outer(direction, scaled)
        inverse[:-1, :-1] += self._inverse
        self.members, self._inverse = np.append(self.members, index), inverse
        return gradient * scaled

    def remove(self, position: int, solution: np.ndarray) -> np.ndarray:
        """Remove the member at ``position`` and return the least-squares solution for the rest."""
        row = np.delete(self._inverse[position], position)
        scaled = row / self._inverse[position, position]
        self._inverse = np.delete(np.delete(self._inverse, position, 0), position, 1)
        self._inverse -= np.outer(row, scaled)
        self.members = np.delete(self.members, position)
        return np.delete(solution, position) - solution[position] * scaled


def solve_pattern_counts(
    patterns: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit pattern counts to the histogram by weighted non-negative least squares (NNLS).

    Uses the Lawson-Hanson active set method. The solution has no more patterns than there are
    lengths, so the rounding error is small.
    """
    active_set = _ActiveSet(patterns, weights)
    counts = np.zeros(0)
    columns = patterns.T.copy()
    for _ in range(_MAX_STEPS_PER_LENGTH * len(histogram) if len(patterns) else 0):
        fitted = np.bincount(
            patterns[active_set.members].ravel(), np.repeat(counts, 3), len(histogram)
        )
        gradient = ((histogram - fitted) * weights).take(columns).sum(axis=0)
        best = int(gradient.argmax())
        if gradient[best] <= _TOLERANCE:
            break
        counts = np.append(counts, 0.0)
        target = counts + active_set.add(best, gradient[best])
        while len(negative := np.flatnonzero(target < 0)):
            step_sizes = counts[negative] / (counts[negative] - target[negative])
            position = negative[step_sizes.argmin()]
            counts = np.delete(
                counts + step_sizes.min() * (target - counts), position
            ).clip(0)
            target = active_set.remove(position, target)
        counts = target
    return np.bincount(active_set.members, counts, len(patterns))


def _round_pattern_counts(
    patterns: np.ndarray, counts: np.ndarray, remaining: np.ndarray
) -> Counter[Pattern]:
    """Round counts to integers without exceeding ``remaining``, which is decremented in place."""
    plan: Counter[Pattern] = Counter()
    whole, fraction = np.divmod(counts, 1)
    for target_counts in (whole, fraction >= _ROUND_UP_THRESHOLD):
        for index in sorted(
            np.flatnonzero(target_counts), key=lambda index: -fraction[index]
        ):
            pattern = tuple(length for length in patterns[index].tolist() if length)
            lengths, per_sequence = np.unique(pattern, return_counts=True)
            count = int(
                min(target_counts[index], *(remaining[lengths] // per_sequence))
            )
            remaining[lengths] -= count * per_sequence
            plan[pattern] += count
    return +plan


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack pieces longest first into the tightest fit, updating identical sequences as a group."""
    capacity = len(histogram) - 1
    groups = [(capacity, (), int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_pieces = int(histogram[length])
        while n_pieces:
            free_space, pattern, count = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(free_space // length, n_pieces)
            n_filled = min(count, n_pieces // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    pattern + per_sequence * (length,),
                    n_filled,
                ),
            )
            if n_filled < count:
                insort(groups, (free_space, pattern, count - n_filled))
            n_pieces -= n_filled * per_sequence
    plan: Counter[Pattern] = Counter()
    for _, pattern, count in groups:
        plan[pattern] += count if pattern else 0
    return +plan


def plan_patterns(histogram: np.ndarray) -> Counter[Pattern]:
    """Return pattern counts that pack exactly ``histogram[n]`` pieces of each length n >= 1."""
    patterns = enumerate_full_patterns(histogram)
    remaining = histogram.copy()
    relative_lengths = np.linspace(0, 1, len(histogram))
    weights = np.where(relative_lengths > 0.5, _LONG_PIECE_WEIGHT, relative_lengths > 0)
    plan = _round_pattern_counts(
        patterns, solve_pattern_counts(patterns, histogram, weights), remaining
    )
    return plan + best_fit_decreasing(remaining)
