"""The numpy steps that tasks run on one bounded block of vectors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# The size of the largest intermediate matrix.
MAX_ELEMENTS_IN_MEMORY = 2**20

_SEED_TRIALS = 4


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as an array of lists."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalise_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """The vectors scaled to length 1, without overflow for huge numbers. A zero vector stays zero."""
    matrix = to_matrix(vectors)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    lengths = np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))
    return matrix / np.where(lengths > 0, lengths, 1.0)


def iter_top_k_pairs(
    wanted: np.ndarray,
    stored: np.ndarray,
    limits: np.ndarray,
    bonus_of: Callable[[int], np.ndarray] | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks of (row of ``wanted``, row of ``stored``, product): each wanted row's best, ties going to the first.

    A matrix product in single precision only draws up a short list, since its last digits depend on a row's place.
    The short list is scored again pair by pair, so equal vectors tie exactly. ``bonus_of`` a wanted row is added.
    """
    rough_stored = stored.T.astype(np.float32)
    step = max(1, MAX_ELEMENTS_IN_MEMORY // len(stored))
    rounding = (stored.shape[1] + 4) * np.finfo(np.float32).eps
    for start in range(0, len(wanted), step):
        part, part_limits = wanted[start : start + step], np.minimum(
            limits[start : start + step], len(stored)
        )
        rough = part.astype(np.float32) @ rough_stored
        if bonus_of:
            bonus = np.stack([bonus_of(start + at) for at in range(len(part))])
            rough = rough + bonus
        is_listed = rough >= _top_k_lower_bound(part_limits, rough)[:, None] - rounding
        rows, columns = np.divmod(np.flatnonzero(is_listed), len(stored))
        scores = _products(part, rows, stored, columns) + (
            bonus[rows, columns] if bonus_of else 0.0
        )
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
        best = np.lexsort((-scores, rows))[ranks < part_limits[rows]]
        yield start + rows[best], columns[best], scores[best]


def _top_k_lower_bound(counts: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Per row a high score that at least its count of entries reach. Folding the rows first spares a full sort."""
    while (half := scores.shape[1] // 2) >= 4 * counts.max():
        scores = np.maximum(scores[:, :half], scores[:, half : 2 * half])
    return np.sort(scores, axis=1)[np.arange(len(scores)), -counts]


def _products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    step = max(1, MAX_ELEMENTS_IN_MEMORY // left.shape[1])
    spans = (slice(start, start + step) for start in range(0, len(rows), step))
    return np.concatenate(
        [(left[rows[span]] * right[columns[span]]).sum(axis=1) for span in spans]
    )


def find_nearest_centroid(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The position of each point's nearest centre. Distances are coarsened so that equal points always agree."""
    return np.around(
        np.square(centres).sum(axis=1) - 2 * points @ centres.T, 10
    ).argmin(axis=1)


def k_means(
    points: np.ndarray, weights: np.ndarray, count: int, tolerance: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """At most ``count`` centres of weighted points, none of them empty, and each point's centre.

    It iterates until a step lowers the sum of squared distances by no more than the share ``tolerance``. The result
    depends on the points alone, not on their order.
    """
    distinct, original = np.unique(
        np.around(points, 12) + 0.0, axis=0, return_inverse=True
    )
    weights = np.bincount(original, weights)
    centres = _init_centroids(distinct, weights, min(count, len(distinct)))
    cost = np.inf
    while True:
        labels = np.unique(
            find_nearest_centroid(distinct, centres), return_inverse=True
        )[1]
        sums = np.stack(
            [np.bincount(labels, weights * axis) for axis in distinct.T], axis=1
        )
        centres = sums / np.bincount(labels, weights)[:, None]
        previous = cost
        cost = weights @ np.square(distinct - centres[labels]).sum(axis=1)
        if previous - cost <= tolerance * cost:
            return centres, labels[original]


def _init_centroids(points: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """Greedy k-means++ (Arthur and Vassilvitskii, 2007): draw far points and keep the one that helps most."""
    random = np.random.default_rng(0)
    squares = np.square(points).sum(axis=1)
    chosen, distances = [], np.full(len(points), 4.0)
    while len(chosen) < count and (cost := weights @ distances) > 0:
        trials = random.choice(len(points), _SEED_TRIALS, p=weights * distances / cost)
        improved = np.clip(
            squares[trials, None] + squares - 2 * points[trials] @ points.T,
            0,
            distances,
        )
        best = (improved @ weights).argmin()
        chosen.append(trials[best])
        distances = improved[best]
    return points[chosen]
