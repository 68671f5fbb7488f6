"""Exact maximum inner product search over vectors bucketed by norm (based on Teflioudi et al., 2015).

Each query tracks a top-k *cutoff*: the score and id of its k-th best match so far. To reach it, a vector in a bucket
needs a cosine similarity of at least ``cutoff / (|query| * max norm in the bucket)``, the *local threshold*. Above 1,
the bucket is skipped. Near 1, few directions qualify, so vectors are pruned by their coordinates. Otherwise they are
pruned by norm only. Inner products are computed exactly for all remaining candidates.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tillmart.llm.arrays import concat_ranges, runs

BUCKET_VECTORS = 512
# Norms within a bucket differ by less than this factor.
BUCKET_SPREAD = 1.1
# The minimum local threshold at which coordinate pruning is worth its cost, and the number of coordinates tested.
COORDINATE_THRESHOLD = 0.95
FOCUS_COORDINATES = 4

# Tolerance that widens the floating-point bounds so that rounding error never prunes a match.
EPSILON = 1e-6

_PAIR_BATCH_SIZE = 4096

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class Vectors(NamedTuple):
    ids: np.ndarray
    components: np.ndarray
    norms: np.ndarray

    @classmethod
    def from_lists(cls, ids: pa.Array, vectors: pa.Array, dimension: int) -> Self:
        """Build from an Arrow array of integer vectors, zero-padding each to ``dimension``."""
        components = np.zeros((len(vectors), dimension), np.int64)
        components[
            np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]
        ] = vectors.flatten().to_numpy()
        return cls(ids.to_numpy(), components, np.linalg.norm(components, axis=1))

    def take(self, rows: np.ndarray | slice) -> Self:
        return type(self)(*(field[rows] for field in self))


def find_top_k_matches(
    queries: Vectors,
    cutoff_scores: np.ndarray,
    cutoff_ids: np.ndarray,
    vectors: Vectors,
    k: int,
) -> Pairs:
    """Return the query row, vector id and score of up to ``k`` matches per query that beat its cutoff.

    Ties are broken by the smaller id. Self-matches (vectors with the query's id) are excluded.
    """
    cutoff_scores = cutoff_scores.copy()
    cutoff_ids = cutoff_ids.copy()
    top_k = np.empty((3, 0), np.int64)
    for bucket in _bucket_by_norm(vectors):
        rows, columns, scores = _find_pairs_above_threshold(
            queries, cutoff_scores, bucket
        )
        ids = bucket.ids[columns]
        is_match = ((scores > cutoff_scores[rows]) | (ids < cutoff_ids[rows])) & (
            ids != queries.ids[rows]
        )
        top_k = np.hstack((top_k, (rows[is_match], ids[is_match], scores[is_match])))
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        run_starts, run_sizes = runs(top_k[0])
        full_rows, kth_ids, kth_scores = top_k[:, run_starts[run_sizes >= k] + k - 1]
        cutoff_scores[full_rows], cutoff_ids[full_rows] = kth_scores, kth_ids
        top_k = top_k[:, concat_ranges(run_starts, run_sizes.clip(max=k))]
    return top_k[0], top_k[1], top_k[2]


def _bucket_by_norm(vectors: Vectors) -> list[Vectors]:
    """Group vectors into buckets of similar norm, in descending norm order."""
    vectors = vectors.take(np.lexsort((vectors.ids, -vectors.norms)))
    norm_bins = np.floor(np.log(vectors.norms.clip(min=0.5)) / np.log(BUCKET_SPREAD))
    return [
        vectors.take(slice(start, min(start + BUCKET_VECTORS, run_start + run_size)))
        for run_start, run_size in zip(*runs(norm_bins))
        for start in range(run_start, run_start + run_size, BUCKET_VECTORS)
    ]


def _find_pairs_above_threshold(
    queries: Vectors, bars: np.ndarray, bucket: Vectors
) -> Pairs:
    """Return the query row, bucket row and score of every pair scoring at least the query's cutoff in ``bars``."""
    # A non-zero integer vector has a norm of at least 1, so the clip only affects zero vectors.
    thresholds = bars / (queries.norms * bucket.norms[0]).clip(min=0.5) - EPSILON
    norm_rows = np.flatnonzero(thresholds < COORDINATE_THRESHOLD)
    coordinate_rows = np.flatnonzero(
        (thresholds >= COORDINATE_THRESHOLD) & (thresholds <= 1)
    )
    pairs = [np.empty((3, 0), np.int64)]
    for rows, prune in (
        (norm_rows, _prune_by_norm),
        (coordinate_rows, _prune_by_coordinates),
    ):
        if len(rows):
            local_rows, columns, scores = prune(
                queries.take(rows), bars[rows], thresholds[rows], bucket
            )
            pairs.append((rows[local_rows], columns, scores))
    return tuple(np.hstack(pairs))


def _prune_by_norm(
    queries: Vectors, bars: np.ndarray, thresholds: np.ndarray, bucket: Vectors
) -> Pairs:
    candidates = bucket.components[bucket.norms >= thresholds.min() * bucket.norms[0]]
    # float64 is exact for integers below 2**53, and its matrix multiplication is much faster than int64's.
    dtype = np.float64 if queries.norms.max() * bucket.norms[0] < 2**52 else np.int64
    scores = (queries.components.astype(dtype) @ candidates.astype(dtype).T).astype(
        np.int64
    )
    rows, columns = np.nonzero(scores >= bars[:, None])
    return rows, columns, scores[rows, columns]


def _prune_by_coordinates(
    queries: Vectors, bars: np.ndarray, thresholds: np.ndarray, bucket: Vectors
) -> Pairs:
    """Prune vectors using per-coordinate bounds and return the pairs that reach the cutoff.

    If a vector is within some angle of the query, their angles to any axis differ by at most that angle.
    """
    directions = bucket.components.T / bucket.norms
    max_angle = np.arccos(thresholds)
    is_feasible = np.ones((len(bars), len(bucket.ids)), bool)
    for axis in np.argsort(-np.abs(queries.components), axis=1)[
        :, :FOCUS_COORDINATES
    ].T:
        angle = np.arccos(
            (queries.components[np.arange(len(axis)), axis] / queries.norms).clip(-1, 1)
        )
        lower = np.cos((angle + max_angle).clip(max=np.pi))
        upper = np.cos((angle - max_angle).clip(min=0))
        is_feasible &= (directions[axis] >= lower[:, None] - EPSILON) & (
            directions[axis] <= upper[:, None] + EPSILON
        )
    rows, columns = np.nonzero(is_feasible)
    scores = np.empty(len(rows), np.int64)
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        scores[batch] = np.einsum(
            "ij,ij->i",
            queries.components[rows[batch]],
            bucket.components[columns[batch]],
        )
    meets_cutoff = scores >= bars[rows]
    return rows[meets_cutoff], columns[meets_cutoff], scores[meets_cutoff]
