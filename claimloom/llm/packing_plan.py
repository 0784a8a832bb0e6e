"""Build a sequence packing plan from a length histogram (based on Krell, Kosec, Perez and Fitzgibbon, 2021).

Planning cost depends only on the sequence capacity, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

from claimloom.llm.arrays import concat_ranges

# Each entry is a packing pattern (the piece lengths in a sequence) and the number of sequences that use it.
PackingPlan = list[tuple[tuple[int, ...], int]]

_STEPS_PER_FIT = 40
_FINAL_STEPS = 2000


def plan_sequences(histogram: np.ndarray) -> PackingPlan:
    """Plan sequences that hold exactly ``histogram[n]`` pieces of each length ``n``; the last index is the capacity.

    Enumerates patterns of up to three lengths that fill a sequence, fits their repeat counts to the histogram by
    non-negative least squares, rounds the counts, and packs the remaining pieces by best fit.
    """
    patterns, repeats = fit_repeats(enumerate_patterns(histogram), histogram)
    remaining = histogram.tolist()
    return _round_repeats(patterns, repeats, remaining) + pack_best_fit(remaining)


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return one column per descending triple of observed lengths that fills a sequence. Zero means no piece."""
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    longest = np.flatnonzero(is_present)
    min_second = (capacity - longest + 1) // 2
    num_choices = np.maximum(
        np.minimum(longest, capacity - longest) - min_second + 1, 0
    )
    first = np.repeat(longest, num_choices)
    second = concat_ranges(min_second, num_choices)
    patterns = np.stack((first, second, capacity - first - second))
    return patterns[:, is_present[patterns].all(axis=0)]


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select a small subset of patterns and fit non-negative repeat counts that approximate the histogram.

    Errors are weighted by squared length, since leftover short pieces are easy to place. Many solutions fit equally
    well, and a dense one with tiny counts for every pattern would round to zero. To keep the solution sparse, the
    least-used third is pruned and the rest refitted until about as many patterns as lengths remain.
    """
    weights = np.linspace(0, 1, len(histogram)) ** 2
    available = np.append(np.inf, histogram[1:])
    repeats = available[patterns].min(axis=0) * np.where(
        patterns[2] > 0, 1 / len(histogram), 1
    )
    while len(repeats) > 2 * np.count_nonzero(histogram):
        repeats = _apply_multiplicative_updates(
            patterns, repeats, histogram, weights, _STEPS_PER_FIT
        )
        keep_idx = np.sort(
            np.argsort(repeats / available[patterns].min(axis=0), kind="stable")[
                (len(repeats) + 2) // 3 :
            ]
        )
        patterns = patterns[:, keep_idx]
        repeats = repeats[keep_idx]
    return patterns, _apply_multiplicative_updates(
        patterns, repeats, histogram, weights, _FINAL_STEPS
    )


def pack_best_fit(histogram: list[int]) -> PackingPlan:
    """Pack pieces using best-fit decreasing. Sequences with the same pattern are processed as a group."""
    capacity = len(histogram) - 1
    by_free_space: dict[int, PackingPlan] = defaultdict(
        list, {capacity: [((), sum(histogram))]}
    )
    free_spaces = [capacity]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space = free_spaces.pop(bisect_left(free_spaces, length))
            lengths, num_sequences = by_free_space[free_space].pop()
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            remaining -= num_filled * per_sequence
            for num_added, count in (
                (per_sequence, num_filled),
                (0, num_sequences - num_filled),
            ):
                if count:
                    by_free_space[free_space - num_added * length].append(
                        (lengths + (length,) * num_added, count)
                    )
                    insort(free_spaces, free_space - num_added * length)
    return [
        (lengths, count)
        for groups in by_free_space.values()
        for lengths, count in groups
        if lengths
    ]


def _apply_multiplicative_updates(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Reduce the weighted squared error with multiplicative updates, which keep every count non-negative."""
    patterns = np.ascontiguousarray(patterns)
    target = (weights * histogram)[patterns].sum(axis=0)
    for _ in range(steps):
        weighted_counts = weights * sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in patterns
        )
        repeats = (
            repeats
            * target
            / np.maximum(sum(map(weighted_counts.take, patterns)), np.finfo(float).tiny)
        )
    return repeats


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, remaining: list[int]
) -> PackingPlan:
    """Round each repeat count, capped by the available pieces, and subtract those used from ``remaining`` in place."""
    plan = []
    for idx in np.lexsort((-repeats, -patterns[0])):
        lengths = tuple(length for length in patterns[:, idx].tolist() if length)
        if count := min(
            round(repeats[idx]),
            *(remaining[length] // lengths.count(length) for length in lengths),
        ):
            plan.append((lengths, count))
            for length in lengths:
                remaining[length] -= count
    return plan
