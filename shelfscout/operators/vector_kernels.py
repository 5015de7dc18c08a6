"""Executor-side NumPy kernels for vector search, applied to the Arrow batches of each Spark task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Round similarities to this many decimal places so that identical vectors tie regardless of which task scored them.
SIMILARITY_DECIMALS = 9
_MAX_MATRIX_ELEMENTS = 2**18


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of non-zero vectors of the same dimension to a matrix with L2-normalized rows."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def top_k_by_cosine(
    queries: np.ndarray, corpus: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of each query's top ``count`` corpus rows; lower indices win ties."""
    count = min(count, len(corpus))
    chunk_size = max(_MAX_MATRIX_ELEMENTS // len(corpus), 1)
    indices, similarities = [], []
    for start in range(0, len(queries), chunk_size):
        scores = queries[start : start + chunk_size] @ corpus.T
        rows, columns = np.divmod(
            np.flatnonzero(
                scores >= _top_k_lower_bound(scores, count) - 10.0**-SIMILARITY_DECIMALS
            ),
            len(corpus),
        )
        candidate_scores = scores[rows, columns].round(SIMILARITY_DECIMALS) + 0.0
        order = np.lexsort((columns, -candidate_scores, rows))
        top_k = order[
            np.searchsorted(rows, np.arange(len(scores)))[:, None] + np.arange(count)
        ]
        indices.append(columns[top_k])
        similarities.append(candidate_scores[top_k])
    return np.concatenate(indices), np.concatenate(similarities)


def _top_k_lower_bound(scores: np.ndarray, count: int) -> np.ndarray:
    """Return a lower bound on each row's top ``count`` scores that few other scores reach, without sorting the row."""
    num_groups = min(16 * count, scores.shape[1])
    group_maxima = (
        scores[:, : scores.shape[1] // num_groups * num_groups]
        .reshape(len(scores), -1, num_groups)
        .max(axis=1)
    )
    return np.partition(group_maxima, -count, axis=1)[:, [-count]]


def search_batches(
    batches: Iterator[pa.RecordBatch],
    query_ids: pa.Array,
    queries: np.ndarray,
    count: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's nearest (id, vector, ...) rows per query, with ``query_id`` and ``similarity`` appended."""
    for batch in batches:
        batch = batch.sort_by("id")
        indices, similarities = top_k_by_cosine(
            queries, to_normalized_matrix(batch["vector"]), count
        )
        repeated_query_ids = query_ids.take(
            np.repeat(np.arange(len(queries)), indices.shape[1])
        )
        matches = batch.take(indices.ravel()).append_column(
            "query_id", repeated_query_ids
        )
        yield matches.append_column("similarity", pa.array(similarities.ravel()))


def sum_by_cell(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Assign the partition's vectors to their nearest centroid and yield the count and vector sum per cell."""
    sums = np.zeros_like(centres)
    sizes = np.zeros(len(centres), np.int64)
    for batch in batches:
        vectors = to_normalized_matrix(batch["vector"])
        cells = top_k_by_cosine(vectors, centres, 1)[0].ravel()
        np.add.at(sums, cells, vectors)
        np.add.at(sizes, cells, 1)
    non_empty_cells = np.flatnonzero(sizes)
    sum_columns = {
        f"sum_{dim}": sums[non_empty_cells, dim] for dim in range(centres.shape[1])
    }
    yield pa.record_batch(
        {"cell": non_empty_cells, "size": sizes[non_empty_cells], **sum_columns}
    )


def add_cells(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray, count: int
) -> Iterator[pa.RecordBatch]:
    """Append a ``cells`` column with the indices of each vector's ``count`` nearest centroids, nearest first."""
    for batch in batches:
        cells = top_k_by_cosine(to_normalized_matrix(batch["vector"]), centres, count)[
            0
        ]
        offsets = np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]
        yield batch.append_column(
            "cells",
            pa.ListArray.from_arrays(offsets, pa.array(cells.ravel(), pa.int32())),
        )


def search_block(block: pa.Table, count: int) -> pa.Table:
    """Find each query row's nearest candidate (``offered``) rows in one bounded-size block, excluding self-matches."""
    candidates = block.filter(block["offered"]).sort_by("id")
    queries = block.filter(~pc.field("offered"))
    if not (len(candidates) and len(queries)):
        empty_ids = block["id"][:0]
        return pa.table(
            {
                "id": empty_ids,
                "neighbour": empty_ids,
                "similarity": pa.array([], "float64"),
            }
        )
    indices, similarities = top_k_by_cosine(
        to_normalized_matrix(queries["vector"]),
        to_normalized_matrix(candidates["vector"]),
        count + 1,
    )
    matches = {
        "id": queries["id"].take(np.repeat(np.arange(len(queries)), indices.shape[1])),
        "neighbour": candidates["id"].take(indices.ravel()),
        "similarity": similarities.ravel(),
    }
    return pa.table(matches).filter(pc.field("id") != pc.field("neighbour"))
