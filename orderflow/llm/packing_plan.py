"""Plan sequence packing from the histogram of piece lengths alone, so the plan's size is independent of corpus size.

This follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021): enumerate the patterns of a
few lengths that fill a sequence exactly, and fit each pattern's count by non-negative least squares. The counts are
then rounded subject to the available pieces, and the remaining pieces are packed with best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

# All but one length in a pattern come from the top N by frequency, which bounds the pattern count for any capacity.
_MAX_PATTERN_LENGTHS = 1024
_FIT_STEPS = 300

# Candidate thresholds for rounding up a fractional pattern count. The best one depends on how sparse the histogram is.
_ROUNDING_THRESHOLDS = (0.02, 0.2, 0.5)

PackingPlan = Counter[tuple[int, ...]]


def plan_packing(histogram: np.ndarray) -> PackingPlan:
    """Return the number of sequences to build for each length pattern, so that every piece has exactly one slot.

    ``histogram[n]`` is the number of pieces of length n, from 0 (which has no pieces) up to the sequence capacity.
    """
    patterns = enumerate_full_patterns(histogram)
    pattern_counts = fit_pattern_counts(patterns, histogram)
    candidates = (
        _round_pattern_counts(patterns, pattern_counts, histogram, threshold)
        for threshold in _ROUNDING_THRESHOLDS
    )
    return min(
        (plan + _pack_best_fit_decreasing(remaining) for plan, remaining in candidates),
        key=Counter.total,
    )


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return the patterns of up to three observed lengths that fill a sequence exactly, one per row and zero-padded."""
    capacity = len(histogram) - 1
    top_lengths = np.argsort(-histogram, kind="stable")[
        : min(_MAX_PATTERN_LENGTHS, np.count_nonzero(histogram))
    ]
    lengths = np.append(0, top_lengths)
    first, second = (lengths[indices] for indices in np.triu_indices(len(lengths)))
    third = capacity - first - second
    is_feasible = histogram[np.maximum(third, 0)] > 0
    patterns = np.sort(np.column_stack([first, second, third])[is_feasible], axis=1)
    return patterns[
        np.unique(patterns[:, 0] * capacity + patterns[:, 1], return_index=True)[1],
        ::-1,
    ]


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative pattern counts that minimise the weighted squared error against the histogram.

    The solver is accelerated projected gradient descent, and never materializes the length-by-pattern matrix.
    """
    columns = np.ascontiguousarray(patterns.T)

    def sum_by_length(pattern_values: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(lengths, pattern_values, len(histogram)) for lengths in columns
        )

    def sum_by_pattern(length_values: np.ndarray) -> np.ndarray:
        return sum(length_values.take(lengths) for lengths in columns)

    # A length is in one pair but hundreds of triples, so pairs get a larger step, which also conserves short pieces.
    # The weights make every row of the scaled Hessian sum to at most 1, so that no step overshoots.
    step_sizes = np.where(patterns[:, -1] == 0, float(_MAX_PATTERN_LENGTHS), 1.0)
    weights = (histogram > 0) / np.maximum(len(columns) * sum_by_length(step_sizes), 1)
    counts = lookahead = np.zeros(len(patterns))
    for step in range(_FIT_STEPS):
        next_counts = np.maximum(
            lookahead
            - step_sizes
            * sum_by_pattern(weights * (sum_by_length(lookahead) - histogram)),
            0,
        )
        counts, lookahead = next_counts, next_counts + step / (step + 3) * (
            next_counts - counts
        )
    return counts


def _round_pattern_counts(
    patterns: np.ndarray,
    pattern_counts: np.ndarray,
    histogram: np.ndarray,
    threshold: float,
) -> tuple[PackingPlan, list[int]]:
    """Round counts down, then up by largest remainder while pieces last. Return the plan and the leftover histogram."""
    plan, remaining = Counter(), histogram.tolist()
    fractional_parts, integer_parts = np.modf(pattern_counts)
    for amounts in (integer_parts, fractional_parts):
        selected = np.argsort(-amounts, kind="stable")[
            : np.count_nonzero(amounts >= threshold)
        ]
        for padded_pattern, target_count in zip(
            patterns[selected].tolist(),
            np.ceil(amounts[selected]).astype(np.int64).tolist(),
        ):
            pattern = tuple(filter(None, padded_pattern))
            count = min(
                target_count,
                *(remaining[length] // pattern.count(length) for length in pattern)
            )
            plan[pattern] += count
            for length in pattern:
                remaining[length] -= count
    return +plan, remaining


def _pack_best_fit_decreasing(histogram: list[int]) -> PackingPlan:
    """Pack with best-fit decreasing, filling all sequences with the same pattern at once instead of piece by piece."""
    capacity = len(histogram) - 1
    bins_by_free_space = defaultdict(list)
    free_spaces = []

    def add_bins(pattern: tuple[int, ...], count: int) -> None:
        if count:
            bins_by_free_space[capacity - sum(pattern)].append((pattern, count))
            insort(free_spaces, capacity - sum(pattern))

    add_bins((), sum(histogram))
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space = free_spaces.pop(bisect_left(free_spaces, length))
            pattern, count = bins_by_free_space[free_space].pop()
            pieces_per_bin = min(free_space // length, remaining)
            filled_count = min(count, remaining // pieces_per_bin)
            add_bins(pattern, count - filled_count)
            add_bins(pattern + (length,) * pieces_per_bin, filled_count)
            remaining -= filled_count * pieces_per_bin
    plan = Counter()
    for pattern, count in (
        entry
        for free_space, entries in bins_by_free_space.items()
        if free_space < capacity
        for entry in entries
    ):
        plan[pattern] += count
    return plan
