"""Plan the bin packing of pieces into windows (Krell et al., "Efficient Sequence Packing", 2021).

The plan is computed from the length histogram alone. Its size and cost depend on the window, not on
the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from operator import attrgetter
from typing import NamedTuple

import numpy as np

_LENGTH_CLASSES = 256


@dataclass(frozen=True)
class PackingPattern:
    """A layout shared by ``repeats`` sequences, each with these ``pieces`` (counts by length) and ``room`` unused tokens."""

    pieces: Counter[int]
    repeats: int
    room: int


class Run(NamedTuple):
    """The positions of ``pieces`` pieces of the same length, starting at row number ``first``.

    Positions are global token offsets across all sequences. ``per_sequence`` pieces are laid out
    contiguously from ``origin``, and the layout repeats with a stride of one window.
    """

    length: int
    first: int
    pieces: int
    per_sequence: int
    origin: int


def integer_partitions(
    total: int, depth: int, min_part: int = 1
) -> Iterator[tuple[int, ...]]:
    """Yield every partition of ``total`` into at most ``depth`` positive parts, with the parts in ascending order."""
    yield (total,)
    if depth > 1:
        for part in range(min_part, total // 2 + 1):
            yield from (
                (part, *rest)
                for rest in integer_partitions(total - part, depth - 1, part)
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve NNLS with the Lawson-Hanson active-set method. At most ``len(matrix)`` coefficients are positive."""
    active, coeffs = np.zeros(0, int), np.zeros(0)
    tolerance = 1e-9 * (target @ matrix).max()
    for _ in range(10 * len(matrix)):
        gradient = (target - matrix[:, active] @ coeffs) @ matrix
        gradient[active] = 0
        if gradient.max() <= tolerance:
            break
        active = np.append(active, gradient.argmax())
        coeffs = np.append(coeffs, 0)
        while True:
            columns = matrix[:, active]
            unconstrained = np.linalg.solve(
                columns.T @ columns + 1e-12 * np.eye(len(active)), target @ columns
            )
            if not len(infeasible := np.flatnonzero(unconstrained < 0)):
                break
            step_sizes = coeffs[infeasible] / (
                coeffs[infeasible] - unconstrained[infeasible]
            )
            coeffs = np.maximum(coeffs + step_sizes.min() * (unconstrained - coeffs), 0)
            active = np.delete(active, infeasible[step_sizes.argmin()])
            coeffs = np.delete(coeffs, infeasible[step_sizes.argmin()])
        coeffs = unconstrained
    solution = np.zeros(matrix.shape[1])
    solution[active] = coeffs
    return solution


def solve_patterns(
    histogram: Mapping[int, int], window: int, depth: int
) -> tuple[list[PackingPattern], Counter[int]]:
    """Return the patterns whose rounded repeat counts best fit the histogram, and the leftover pieces.

    Lengths are rounded up into at most 256 buckets for solving. Errors are weighted more heavily for longer
    lengths, since short pieces are easier to pack afterwards. Patterns never use more pieces than are available.
    """
    bucket_width = -(-window // _LENGTH_CLASSES)
    capacity = window // bucket_width
    remaining = Counter(histogram)
    lengths_by_bucket = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        lengths_by_bucket[min(-(-length // bucket_width), capacity)].append(length)
    candidates = [
        buckets
        for buckets in integer_partitions(capacity, depth)
        if all(lengths_by_bucket[bucket] for bucket in buckets)
    ]
    if not candidates:
        return [], remaining
    weights = np.sqrt(np.arange(capacity + 1) / capacity)
    packing_matrix = np.stack(
        [
            np.bincount(buckets, minlength=capacity + 1) * weights
            for buckets in candidates
        ],
        axis=1,
    )
    target = (
        np.array(
            [
                sum(remaining[length] for length in lengths_by_bucket[bucket])
                for bucket in range(capacity + 1)
            ]
        )
        * weights
    )
    repeat_counts = (
        np.rint(non_negative_least_squares(packing_matrix, target))
        .astype(np.int64)
        .tolist()
    )
    patterns = []
    for pending_repeats, buckets in sorted(
        zip(repeat_counts, candidates), reverse=True
    ):
        while pending_repeats:
            pieces = Counter()
            for bucket in buckets:
                pieces.update(
                    [
                        length
                        for length in lengths_by_bucket[bucket]
                        if remaining[length] > pieces[length]
                    ][:1]
                )
            if pieces.total() < len(buckets):
                break
            repeats = min(
                pending_repeats,
                *(
                    remaining[length] // per_sequence
                    for length, per_sequence in pieces.items()
                ),
            )
            patterns.append(
                PackingPattern(pieces, repeats, window - sum(pieces.elements()))
            )
            remaining.subtract(
                {
                    length: per_sequence * repeats
                    for length, per_sequence in pieces.items()
                }
            )
            pending_repeats -= repeats
    return patterns, +remaining


def pack_leftovers(
    patterns: list[PackingPattern], leftovers: Mapping[int, int], window: int
) -> list[PackingPattern]:
    """Pack the leftover pieces using best-fit decreasing, updating whole patterns rather than single sequences."""
    by_free_space = attrgetter("room")
    patterns = sorted(patterns, key=by_free_space)
    for length, remaining in sorted(leftovers.items(), reverse=True):
        while remaining:
            index = bisect_left(patterns, length, key=by_free_space)
            best_fit = (
                patterns.pop(index)
                if index < len(patterns)
                else PackingPattern(Counter(), remaining, window)
            )
            per_sequence = min(best_fit.room // length, remaining)
            repeats = min(best_fit.repeats, remaining // per_sequence)
            extended = PackingPattern(
                best_fit.pieces + Counter({length: per_sequence}),
                repeats,
                best_fit.room - per_sequence * length,
            )
            insort(patterns, extended, key=by_free_space)
            if best_fit.pieces and repeats < best_fit.repeats:
                insort(
                    patterns,
                    replace(best_fit, repeats=best_fit.repeats - repeats),
                    key=by_free_space,
                )
            remaining -= per_sequence * repeats
    return patterns


def plan_runs(
    histogram: Mapping[int, int], window: int, depth: int, min_fill: float
) -> list[Run]:
    """Assign a position to every piece. Pieces from sequences below ``min_fill`` are concatenated at the end."""
    runs, assigned, num_sequences = [], Counter(), 0
    for pattern in pack_leftovers(*solve_patterns(histogram, window, depth), window):
        if window - pattern.room < min_fill * window:
            continue
        origin = num_sequences * window
        for length, per_sequence in sorted(pattern.pieces.items(), reverse=True):
            runs.append(
                Run(
                    length,
                    assigned[length],
                    per_sequence * pattern.repeats,
                    per_sequence,
                    origin,
                )
            )
            assigned[length] += per_sequence * pattern.repeats
            origin += per_sequence * length
        num_sequences += pattern.repeats
    origin = num_sequences * window
    for length, remaining in sorted(
        (Counter(histogram) - assigned).items(), reverse=True
    ):
        runs.append(Run(length, assigned[length], remaining, remaining, origin))
        origin += remaining * length
    return runs
