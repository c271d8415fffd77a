"""Plan sequence packing using only the histogram of chunk lengths.

Uses non-negative least-squares (NNLS) histogram packing (Krell et al., "Efficient sequence packing
without cross-contamination", 2021). The cost depends on the window size, not the corpus size.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tripmart.llm.arrays import lengths_to_offsets

# For NNLS, lengths are rounded up into this many size classes, with up to three chunks per pattern.
SIZE_CLASSES = 256
MAX_DEPTH = 3


@dataclass(frozen=True)
class PackingPlan:
    """Run-length encoded mapping from a chunk's rank, ordered by length, to its position.

    A position is a global token offset across all sequences. Each run starts at ``first_rank`` and
    assigns chunks in groups of ``together``, beginning at ``position`` and advancing by ``stride``
    per group. Chunks packed by a pattern get the start position of their sequence. ``solved`` is
    the number of sequences packed by NNLS.
    """

    first_rank: np.ndarray
    position: np.ndarray
    together: np.ndarray
    stride: np.ndarray
    solved: int

    def positions(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position for each chunk rank."""
        run_idx = np.searchsorted(self.first_rank, ranks, "right") - 1
        group_idx = (ranks - self.first_rank[run_idx]) // self.together[run_idx]
        return self.position[run_idx] + group_idx * self.stride[run_idx]


def plan_packing(histogram: np.ndarray, min_fill: float) -> PackingPlan:
    """Plan sequences of ``len(histogram) - 1`` tokens for ``histogram[n]`` chunks of each length n.

    NNLS chooses a repeat count for each pattern that fills the window. Chunks remaining after
    rounding are packed greedily. Any that would still fill less than ``min_fill`` of a sequence are
    concatenated instead, to be split at sequence boundaries.
    """
    window = len(histogram) - 1
    n_classes = min(SIZE_CLASSES, window)
    length_to_class = -(-np.arange(window + 1) * n_classes // window)
    first_ranks = lengths_to_offsets(histogram)
    class_ends = first_ranks[
        np.searchsorted(length_to_class, np.arange(n_classes + 1), "right")
    ]
    runs, position = [], 0

    for pattern, repeats in _least_squares_patterns(np.diff(class_ends, prepend=0)):
        for size, count in pattern.items():
            class_ends[size] -= count * repeats
            runs.append((class_ends[size], position, count, window))
        position += repeats * window
    n_nnls_sequences = position // window

    remaining = np.clip(class_ends[length_to_class] - first_ranks[:-1], 0, histogram)
    for pattern, repeats in _greedy_patterns(remaining.tolist()):
        if (
            sum(length * count for length, count in pattern.items())
            >= min_fill * window
        ):
            for length, count in pattern.items():
                remaining[length] -= count * repeats
                runs.append(
                    (first_ranks[length] + remaining[length], position, count, window)
                )
            position += repeats * window

    for length in np.flatnonzero(remaining)[::-1]:
        runs.append((first_ranks[length], position, 1, length))
        position += length * remaining[length]
    return PackingPlan(
        *np.array(sorted(runs), np.int64).reshape(-1, 4).T, n_nnls_sequences
    )


def integer_partitions(
    total: int, max_parts: int, min_size: int = 1
) -> Iterator[tuple[int, ...]]:
    """Yield all partitions of ``total`` into up to ``max_parts`` parts of at least ``min_size``."""
    yield (total,)
    if max_parts > 1:
        for size in range(min_size, total // 2 + 1):
            for rest in integer_partitions(total - size, max_parts - 1, size):
                yield (size, *rest)


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimize ``||matrix @ x - target||`` for ``x >= 0`` with the Lawson-Hanson active-set method.

    The solution has at most one positive entry per matrix row, so the error from rounding is small.
    """
    solution = np.zeros(matrix.shape[1])
    active = np.zeros(0, np.int64)
    tolerance = 1e-7 * max(np.abs(target).max(), 1)
    for _ in range(10 * len(target)):
        gradient = (target - matrix[:, active] @ solution[active]) @ matrix
        gradient[active] = 0
        if gradient.max() <= tolerance:
            break
        active = np.append(active, gradient.argmax())
        while True:
            columns = matrix[:, active]
            current = solution[active]
            trial = np.linalg.solve(columns.T @ columns, target @ columns)
            infeasible = np.flatnonzero(trial < 0)
            if not len(infeasible):
                break
            step_sizes = current[infeasible] / (current[infeasible] - trial[infeasible])
            leaving_idx = infeasible[step_sizes.argmin()]
            solution[active] = np.maximum(
                current + step_sizes.min() * (trial - current), 0
            )
            solution[active[leaving_idx]] = 0
            active = np.delete(active, leaving_idx)
        solution[active] = trial
    return solution


def _least_squares_patterns(counts: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Yield size-class patterns and rounded NNLS repeat counts, capped by the available chunks."""
    patterns = [
        Counter(sizes) for sizes in integer_partitions(len(counts) - 1, MAX_DEPTH)
    ]
    matrix = np.zeros((len(counts), len(patterns)), order="F")
    for column, pattern in enumerate(patterns):
        matrix[list(pattern), column] = list(pattern.values())
    target_repeats = np.rint(
        non_negative_least_squares(matrix, counts.astype(float))
    ).astype(np.int64)

    remaining = counts.tolist()
    for column in np.argsort(-target_repeats, kind="stable")[
        : np.count_nonzero(target_repeats)
    ]:
        if repeats := _consume_pattern(
            remaining, patterns[column], int(target_repeats[column])
        ):
            yield patterns[column], repeats


def _greedy_patterns(remaining: list[int]) -> Iterator[tuple[Counter, int]]:
    """Yield greedy longest-first patterns and their repeat counts until no chunks remain."""
    window = len(remaining) - 1
    lengths = [length for length, count in enumerate(remaining) if count]
    while lengths:
        pattern = Counter()
        capacity = window
        length_idx = len(lengths)
        while length_idx := bisect_right(lengths, capacity, hi=length_idx):
            length_idx -= 1
            length = lengths[length_idx]
            pattern[length] = min(remaining[length], capacity // length)
            capacity -= pattern[length] * length
        yield pattern, _consume_pattern(remaining, pattern, remaining[lengths[-1]])
        for length in pattern:
            if not remaining[length]:
                lengths.remove(length)


def _consume_pattern(remaining: list[int], pattern: Counter, max_repeats: int) -> int:
    """Subtract ``pattern`` from ``remaining`` up to ``max_repeats`` times and return the count."""
    repeats = min(
        max_repeats, *(remaining[size] // count for size, count in pattern.items())
    )
    for size, count in pattern.items():
        remaining[size] -= count * repeats
    return repeats
