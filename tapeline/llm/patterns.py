"""Plan sequence packing from a length histogram using non-negative least squares (NNLS).

A pattern is a combination of chunk lengths packed into one sequence. Planning cost depends only on the sequence
length, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

# The chunk lengths in a sequence, run-length encoded as (length, count) pairs in placement order.
Pattern = tuple[tuple[int, int], ...]

DEFAULT_MAX_DOCUMENTS = 6

_VARIANTS = 4
_FIT_STEPS = 2_000

# One irrational step per sampled length. Its multiples form a low-discrepancy sequence of quantiles.
_QUANTILE_STEPS = np.sqrt([2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37, 41, 43])


def plan_packing_patterns(
    histogram: np.ndarray, max_documents: int = DEFAULT_MAX_DOCUMENTS
) -> list[tuple[Pattern, int]]:
    """Return (pattern, repeat count) pairs that exactly cover `histogram`, whose last index is the sequence length.

    Enumerate patterns that fill a sequence, fit their repeat counts to the histogram, and round them. Any
    remaining chunks are packed with best-fit decreasing.
    """
    candidates = enumerate_full_patterns(histogram, max_documents)
    repeats, residual = round_repeats(
        candidates, fit_repeats(candidates, histogram), histogram
    )
    fitted_plan = [
        (_run_length_encode(candidates[row]), int(repeats[row]))
        for row in np.flatnonzero(repeats)
    ]
    return fitted_plan + best_fit_decreasing(residual)


def enumerate_full_patterns(histogram: np.ndarray, max_documents: int) -> np.ndarray:
    """Return candidate patterns of at most `max_documents` observed lengths that exactly fill a sequence.

    Each row is sorted in descending order and zero-padded. All patterns of one or two chunks are included. Larger
    patterns are too numerous to enumerate, so a few of each size are sampled per starting length: further lengths
    come from evenly spread quantiles of those that still fit, and the last one fills the remaining capacity.
    """
    if not 2 <= max_documents <= len(_QUANTILE_STEPS) + 2:
        raise ValueError(
            f"max_documents must be between 2 and {len(_QUANTILE_STEPS) + 2}."
        )
    capacity = len(histogram) - 1
    cumulative_counts = np.cumsum(histogram)
    first_lengths = np.repeat(np.flatnonzero(histogram), _VARIANTS)
    candidates = []
    for size in range(2, max_documents + 1):
        patterns = np.zeros((len(first_lengths), max_documents), np.int64)
        patterns[:, 0] = first_lengths
        for column in range(1, size - 1):
            quantile = (
                (np.arange(len(first_lengths)) + size * len(first_lengths))
                * _QUANTILE_STEPS[column - 1]
            ) % 1
            free_space = capacity - patterns.sum(axis=1)
            sampled_lengths = np.searchsorted(
                cumulative_counts,
                quantile * cumulative_counts[free_space],
                side="right",
            )
            patterns[:, column] = np.where(
                sampled_lengths <= free_space, sampled_lengths, 0
            )
        patterns[:, size - 1] = last_lengths = capacity - patterns.sum(axis=1)
        candidates.append(patterns[(last_lengths == 0) | (histogram[last_lengths] > 0)])
    return np.unique(-np.sort(-np.concatenate(candidates), axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Repeats, none negative, whose lengths come nearest the histogram in least squares.

    The method is projected gradient descent with momentum. Each length's error is weighted by the inverse of its
    count, so that one very frequent length does not drown the others.
    """
    weights = np.where(histogram > 0, 1 / np.maximum(histogram, 1), 0)
    columns = np.ascontiguousarray(patterns.T)

    def compute_gradient(
        repeats: np.ndarray, target_counts: np.ndarray | int
    ) -> np.ndarray:
        packed_counts = sum(
            np.bincount(column, repeats, len(histogram)) for column in columns
        )
        return ((packed_counts - target_counts) * weights)[columns].sum(axis=0)

    # Derive a safe step size per pattern from a curvature bound evaluated at each pattern's maximum repeat count.
    max_repeats = np.where(columns > 0, histogram[columns], np.inf).min(
        axis=0, initial=np.inf
    )
    step_sizes = max_repeats / compute_gradient(max_repeats, 0)
    repeats = lookahead = np.zeros(len(patterns))
    for step in range(_FIT_STEPS):
        updated = np.maximum(
            lookahead - step_sizes * compute_gradient(lookahead, histogram), 0
        )
        repeats, lookahead = updated, updated + step / (step + 3) * (updated - repeats)
    return repeats


def round_repeats(
    patterns: np.ndarray, fitted_repeats: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer repeat counts that do not exceed the available chunks, along with the residual histogram."""
    repeats = np.zeros(len(patterns), np.int64)
    residual = histogram.astype(np.int64)
    target_repeats = np.floor(fitted_repeats + 1e-3).astype(np.int64)
    for row in np.argsort(-fitted_repeats, kind="stable")[
        : np.count_nonzero(target_repeats)
    ]:
        runs = _run_length_encode(patterns[row])
        repeats[row] = min(
            target_repeats[row], *(residual[length] // count for length, count in runs)
        )
        for length, count in runs:
            residual[length] -= count * repeats[row]
    return repeats, residual


def best_fit_decreasing(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Pack chunks longest first, each into the fullest sequence it fits. Identical sequences are processed in bulk."""
    capacity = len(histogram) - 1
    bins_by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    sorted_free_spaces: list[int] = []

    def add_bins(free_space: int, pattern: Pattern, n_bins: int) -> None:
        if n_bins:
            if not bins_by_free_space[free_space]:
                insort(sorted_free_spaces, free_space)
            bins_by_free_space[free_space].append((pattern, n_bins))

    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        while n_remaining:
            index = bisect_left(sorted_free_spaces, length)
            if index < len(sorted_free_spaces):
                free_space = sorted_free_spaces[index]
                pattern, n_bins = bins_by_free_space[free_space].pop()
                if not bins_by_free_space[free_space]:
                    del sorted_free_spaces[index]
            else:
                free_space, pattern, n_bins = (
                    capacity,
                    (),
                    max(n_remaining // (capacity // length), 1),
                )
            chunks_per_bin = min(free_space // length, n_remaining)
            n_filled = min(n_bins, n_remaining // chunks_per_bin)
            add_bins(free_space, pattern, n_bins - n_filled)
            add_bins(
                free_space - chunks_per_bin * length,
                (*pattern, (length, chunks_per_bin)),
                n_filled,
            )
            n_remaining -= chunks_per_bin * n_filled
    return [
        entry
        for free_space in sorted_free_spaces
        for entry in bins_by_free_space[free_space]
    ]


def _run_length_encode(lengths: np.ndarray) -> Pattern:
    return tuple(Counter(lengths[lengths > 0].tolist()).items())
