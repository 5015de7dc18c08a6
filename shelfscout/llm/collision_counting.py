"""Collision-counting LSH over one segment of vectors (Gan et al., SIGMOD 2012; Huang et al., VLDB 2015).

Each hash function is a single projection, and its hash table is the vectors sorted by that projection. A vector
collides with a query if it lies in a window centred on the query's projection. Widening the windows replaces
rehashing with a larger radius (virtual rehashing), and a vector is scored exactly once it has enough collisions.

Inner product search is reduced to nearest neighbour search on a sphere (Huang et al., KDD 2018): with ``m`` the
segment's maximum norm, a vector ``x`` maps to ``(x / m, sqrt(1 - |x / m|^2))`` and a query to ``(q / |q|, 0)``.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from shelfscout.llm.vectors import TopKAccumulator

# Window half-width, in standard deviations of the projected distance of a vector at the current radius.
_HALF_WINDOW = 1.4
# Rounding error can push a score above the product of the two norms, but never by this factor.
_ROUNDING_FACTOR = 1 + 1e-9
_TRIAL_OFFSETS = 4_096
_QUERIES_PER_COUNT = 8
_QUERIES_PER_STEP = 128


class Segment(NamedTuple):
    """An index segment. ``orders`` holds each projection's argsort, and ``page_starts`` each page's first value."""

    ids: np.ndarray
    vectors: np.ndarray
    directions: np.ndarray
    orders: np.ndarray
    page_starts: np.ndarray


@dataclass(frozen=True)
class CollisionHashing:
    """Collision-counting LSH parameters, with methods to build and search a segment.

    A vector within the current radius reaches the collision threshold with probability at least ``certainty``.
    The radius starts at ``first_radius`` (the sphere's diameter is 2) and grows by a factor of ``growth``. Windows
    are rounded outwards to whole ``pages``.
    """

    projections: int = 128
    pages: int = 256
    certainty: float = 0.95
    first_radius: float = 0.5
    growth: float = 1.1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.projections.bit_count() != 1
            or self.first_radius <= 0
            or self.growth <= 1
        ):
            raise ValueError(
                "Projections are a power of two, and the radius starts above 0 and grows"
            )

    def directions(self, dim: int) -> np.ndarray:
        """Return one column per projection. Orthogonal projections give less noisy counts than independent ones."""
        max_dim = max(dim, self.projections)
        min_dim = min(dim, self.projections)
        basis = np.linalg.qr(
            np.random.default_rng(self.seed).normal(size=(max_dim, min_dim))
        )[0] * np.sqrt(max_dim)
        return basis if dim == max_dim else basis.T

    def threshold(self, directions: np.ndarray) -> int:
        """Estimate the collision count that a vector exactly at the radius reaches with probability ``certainty``."""
        offsets = _normalize_rows(
            np.random.default_rng(self.seed + 1).normal(
                size=(_TRIAL_OFFSETS, len(directions))
            )
        )[0]
        collisions = np.sum(np.abs(offsets @ directions) <= _HALF_WINDOW, axis=1)
        return int(np.quantile(collisions, 1 - self.certainty, method="lower"))

    def sort_segment(self, ids: np.ndarray, vectors: np.ndarray) -> Segment:
        """Build a segment by sorting non-zero vectors by each projection."""
        unit_vectors, norms = _normalize_rows(vectors.astype(np.float64))
        scaled_norms = norms / norms.max()
        augmented = np.column_stack(
            [unit_vectors * scaled_norms[:, None], np.sqrt(1 - scaled_norms**2)]
        )
        directions = self.directions(augmented.shape[1])
        projected = np.ascontiguousarray((augmented @ directions).T)
        orders = np.argsort(projected, axis=1, kind="stable")
        page_starts = np.take_along_axis(
            projected, orders[:, _page_bounds(len(ids), self.pages)[:-1]], axis=1
        )
        return Segment(
            ids,
            vectors,
            directions,
            orders.astype(np.min_scalar_type(len(ids))),
            page_starts,
        )

    def search(
        self,
        segment: Segment,
        queries: np.ndarray,
        k: int,
        query_ids: np.ndarray | None,
        min_scores: ArrayLike = -np.inf,
    ) -> tuple[TopKAccumulator, int]:
        """Return the top-k matches for each query and the total number of candidates scored.

        Self-matches are excluded if ``query_ids`` is given. A query terminates once its k-th result lies within the
        search radius, or its windows cover the whole segment.

        ``min_scores`` holds each query's k-th score from other segments. A query that has one needs only the single
        radius covering all higher scores, and is skipped if this segment's norms are too small to reach that score.
        """
        unit_queries, norms = _normalize_rows(queries)
        max_scores = np.maximum(
            norms * _normalize_rows(segment.vectors.astype(np.float64))[1].max(), 1e-300
        )
        min_scores = np.broadcast_to(min_scores, len(queries))
        top_k = TopKAccumulator(len(queries), k)
        num_scored = 0
        eligible = np.flatnonzero(min_scores <= max_scores * _ROUNDING_FACTOR)
        if not len(eligible):
            return top_k, num_scored

        windows = _WindowBitsets(segment)
        threshold = self.threshold(segment.directions)
        centres = unit_queries @ segment.directions[:-1]
        components = np.ascontiguousarray(queries.T), np.ascontiguousarray(
            segment.vectors.T, np.float64
        )
        initial_radii = np.maximum(
            np.where(
                min_scores > -np.inf, _scores_to_radius(min_scores, max_scores), 0
            ),
            self.first_radius,
        )
        for start in range(0, len(eligible), _QUERIES_PER_STEP):
            active = eligible[start : start + _QUERIES_PER_STEP]
            radii = initial_radii[active]
            seen = np.zeros((len(active), windows.words), np.uint64)
            while len(active):
                candidates = windows.colliding(
                    centres[active], radii * _HALF_WINDOW, threshold
                )
                rows, vec_indices = _unpack_bitsets(candidates & ~seen)
                if query_ids is not None:
                    rows, vec_indices = np.compress(
                        segment.ids[vec_indices] != query_ids[active[rows]],
                        [rows, vec_indices],
                        axis=1,
                    )
                top_k.offer(
                    active[rows],
                    segment.ids[vec_indices],
                    _inner_products(*components, active[rows], vec_indices),
                )
                num_scored += len(vec_indices)

                target_radii = _scores_to_radius(
                    np.maximum(top_k.scores[active, -1], min_scores[active]),
                    max_scores[active],
                )
                still_active = (target_radii > radii) & (
                    np.bitwise_count(candidates).sum(axis=1) < len(segment.ids)
                )
                radii = np.minimum(radii * self.growth, target_radii)
                active = active[still_active]
                radii = radii[still_active]
                seen = candidates[still_active]
        return top_k, num_scored


class _WindowBitsets:
    """Per-page prefix bitsets over the sorted projections. A window is the difference of two prefixes."""

    def __init__(self, segment: Segment):
        (num_projections, count), num_pages = (
            segment.orders.shape,
            segment.page_starts.shape[1],
        )
        self.words = -(-count // 64)
        self._page_starts = segment.page_starts
        self._before = np.zeros((num_projections, num_pages + 1, self.words), np.uint64)
        next_page = np.repeat(
            np.arange(1, num_pages + 1), np.diff(_page_bounds(count, num_pages))
        )
        for bitsets, order in zip(
            self._before, segment.orders.astype(np.int64), strict=True
        ):
            np.add.at(
                bitsets.ravel(),
                next_page * self.words + order // 64,
                np.uint64(1) << (order % 64).view(np.uint64),
            )
            np.bitwise_or.accumulate(bitsets, axis=0, out=bitsets)

    def colliding(
        self, centres: np.ndarray, half_widths: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return, for each query, a bitset of the vectors that lie in at least ``threshold`` of its windows."""
        start_pages, end_pages = np.empty((2, *centres.T.shape), np.int64)
        for index, (page_starts, centre) in enumerate(
            zip(self._page_starts, centres.T, strict=True)
        ):
            start_pages[index] = page_starts[1:].searchsorted(
                centre - half_widths, "left"
            )
            end_pages[index] = page_starts.searchsorted(centre + half_widths, "right")
        projections = np.arange(len(start_pages))[:, None]
        bitsets = []
        for start in range(0, len(centres), _QUERIES_PER_COUNT):
            batch = slice(start, start + _QUERIES_PER_COUNT)
            in_window = (
                self._before[projections, end_pages[:, batch]]
                ^ self._before[projections, start_pages[:, batch]]
            )
            bitsets.append(_threshold_bitset(_bit_sliced_count(in_window), threshold))
        return np.concatenate(bitsets)


def _scores_to_radius(scores: np.ndarray, max_scores: np.ndarray) -> np.ndarray:
    """Convert each score to the radius on the sphere that contains all vectors scoring at least as high."""
    return np.sqrt(2 - 2 * np.fmin(scores / max_scores, 1))


def _page_bounds(count: int, num_pages: int) -> np.ndarray:
    return np.unique(np.arange(num_pages + 1) * count // num_pages)


def _bit_sliced_count(bitsets: np.ndarray) -> list[np.ndarray]:
    """Count the bitsets containing each member by adding halves. Return bit planes, least significant first."""
    planes = [bitsets]
    while half := len(planes[0]) // 2:
        sums = [planes[0][:half] ^ planes[0][half:]]
        carry = planes[0][:half] & planes[0][half:]
        for plane in planes[1:]:
            partial_sum = plane[:half] ^ plane[half:]
            sums.append(partial_sum ^ carry)
            carry = plane[:half] & plane[half:] | partial_sum & carry
        planes = [*sums, carry]
    return [plane[0] for plane in planes]


def _threshold_bitset(planes: list[np.ndarray], threshold: int) -> np.ndarray:
    """Return a bitset of the members whose count reaches ``threshold``, which is clamped to at least 1."""
    above_cutoff = np.zeros_like(planes[0])
    cutoff = max(threshold - 1, 0)
    for bit, plane in enumerate(planes):
        above_cutoff = (
            above_cutoff & plane if cutoff >> bit & 1 else above_cutoff | plane
        )
    return above_cutoff


def _unpack_bitsets(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitset index and bit position of every set bit."""
    rows, words = np.nonzero(bitsets)
    indices, bits = np.divmod(
        np.flatnonzero(
            np.unpackbits(bitsets[rows, words].view(np.uint8), bitorder="little")
        ),
        64,
    )
    return rows[indices], 64 * words[indices] + bits


def _normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms. Zero rows are left unchanged."""
    norms = np.hypot.reduce(matrix, axis=1, initial=0)
    return matrix / np.where(norms > 0, norms, 1)[:, None], norms


def _inner_products(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_indices: np.ndarray,
    vec_indices: np.ndarray,
) -> np.ndarray:
    """Compute inner products in a fixed summation order, so identical vectors tie exactly across segments."""
    scores = np.zeros(len(vec_indices))
    for query_component, vector_component in zip(queries, vectors, strict=True):
        scores += query_component.take(query_indices) * vector_component.take(
            vec_indices
        )
    return scores
