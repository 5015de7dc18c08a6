"""Exact top-k search by inner product, with a vector-approximation file (Weber, Schek and Blott, VLDB 1998).

The VA-file quantizes each vector component to a one-byte cell index instead of storing its exact value. A search has
two phases. The filter phase scans the cells to get lower and upper bounds on every score, and keeps the candidates
that could be in a query's top k. The refinement phase reads their exact vectors in descending order of upper bound,
until no remaining candidate can displace the k-th result. For distances (negated scores), this is lower-bound order.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfscout.llm.batches import flat_map, map_to_struct
from shelfscout.llm.vectors import (
    TopKAccumulator,
    QueryBatch,
    as_matrix,
    top_k_per_query,
    scan_in_batches,
    decode_binary_array,
    select_valid_vectors,
)
from shelfscout.operators.best_rows import row_number_sql
from shelfscout.operators.joins import join_salted
from shelfscout.sources.scratch import materialize

CELLS_PER_DIMENSION = 256
# Approximate number of components per VA-file block, e.g. 8,192 vectors of 64 dimensions.
BLOCK_COMPONENTS = 2**19

_BOUNDS_PER_STEP = 2**19
_MAX_BUFFERED_CANDIDATES = 2**20
# Widens the bounds by more than the floating-point summation error.
_ROUNDING_TOLERANCE = 1e-9


class CellBlock(NamedTuple):
    """One row of the VA-file. ``lows`` and ``highs`` hold the bounds of each cell in each dimension.

    ``copies_before`` counts the identical vectors in the block that have a smaller id and would therefore win a tie.
    """

    ids: np.ndarray
    copies_before: np.ndarray
    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> Self:
        """Quantize vectors into roughly equal-frequency cells, each bounded by the min and max of its values."""
        ids, vectors = np.sort(ids), vectors[np.argsort(ids)]
        cells = np.empty(vectors.shape, np.uint8)
        lows = np.full((vectors.shape[1], CELLS_PER_DIMENSION), np.inf)
        highs = np.full((vectors.shape[1], CELLS_PER_DIMENSION), -np.inf)
        for dimension, values in enumerate(vectors.T.astype(np.float64)):
            cells[:, dimension] = np.searchsorted(
                np.sort(values)[
                    np.arange(1, CELLS_PER_DIMENSION) * len(ids) // CELLS_PER_DIMENSION
                ],
                values,
            )
            np.minimum.at(lows[dimension], cells[:, dimension], values)
            np.maximum.at(highs[dimension], cells[:, dimension], values)
        vector_keys = pd.Series([vector.tobytes() for vector in vectors])
        return cls(
            ids,
            vector_keys.groupby(vector_keys, sort=False).cumcount().to_numpy(np.int32),
            cells,
            lows,
            highs,
        )

    @classmethod
    def read(cls, row: pa.StructScalar) -> Self:
        ids = decode_binary_array(row, "ids", np.int64)
        copies_before = decode_binary_array(row, "copies_before", np.int32)
        cell_bounds = [
            decode_binary_array(row, name, np.float64).reshape(-1, CELLS_PER_DIMENSION)
            for name in ("lows", "highs")
        ]
        return cls(
            ids,
            copies_before,
            decode_binary_array(row, "cells", np.uint8).reshape(len(ids), -1),
            *cell_bounds,
        )

    def without_copies_beyond(self, count: int) -> Self:
        mask = self.copies_before < count
        return self._replace(
            ids=self.ids[mask],
            copies_before=self.copies_before[mask],
            cells=self.cells[mask],
        )

    def score_bounds(
        self, queries: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield, for each chunk of queries, its offset and the lower and upper bounds on every vector's score."""
        dimensions = np.arange(self.cells.shape[1])
        lows = self.lows[dimensions, self.cells] / 2
        highs = self.highs[dimensions, self.cells] / 2
        centres = lows + highs
        radii = highs - lows + _ROUNDING_TOLERANCE * (np.abs(lows) + np.abs(highs))
        step = max(_BOUNDS_PER_STEP // len(self.ids), 1)
        for offset in range(0, len(queries), step):
            estimate = queries[offset : offset + step] @ centres.T
            max_error = np.abs(queries[offset : offset + step]) @ radii.T
            overflowed = ~np.isfinite(estimate)
            estimate[overflowed], max_error[overflowed] = 0, np.inf
            yield offset, estimate - max_error, estimate + max_error


def build_approximation_file(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Build the VA-file of all valid vectors, which can be stored and reused across searches. No vector is shuffled."""

    def build_block(vector_batch: pa.ListArray, ids: pa.Array) -> list:
        return [
            [array.tobytes()]
            for array in CellBlock.build(ids.to_numpy(), as_matrix(vector_batch))
        ]

    valid_vectors = select_valid_vectors(
        vectors, id_column, vector_column, _infer_element_type(vector_column, vectors)
    )
    ddl = ", ".join(f"{name} binary" for name in CellBlock._fields)
    return flat_map(
        valid_vectors.select("vector", "id"), build_block, ddl, block_components
    )


def top_k_by_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    approximations: DataFrame | None = None,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's ``k`` highest inner products, or all if there are fewer.

    Both tables have an integer id and an array column; ``approximations`` is an optional prebuilt VA-file of
    ``vectors``. Scores are exact integers if both arrays hold integers, otherwise doubles. Ties go to the smaller id.
    If a required score overflows its type, the search fails rather than dropping the vector.

    Vectors that are null or contain a null or non-finite component are skipped. Vectors may have any dimension;
    shorter ones are zero-padded. Rows with a null id are dropped, the rest are deduplicated by id (see
    :func:`deduplicate_by_id`), and other columns are ignored. If either table is empty, so is the result.
    """
    element_type = _infer_element_type(vector_column, queries, vectors)
    valid_queries, valid_vectors = (
        select_valid_vectors(table, id_column, vector_column, element_type)
        for table in (queries, vectors)
    )
    valid_queries = materialize(valid_queries, "queries")
    if approximations is None:
        approximations = materialize(
            build_approximation_file(vectors, id_column, vector_column), "cells"
        )
    scan = partial(
        _scan_cells, k=k, skip_own_id=skip_own_id, whole_scores=element_type == "bigint"
    )
    candidates = scan_in_batches(
        approximations,
        valid_queries,
        k,
        scan,
        "query_id long, vec_id long, at_most double, at_least double",
    )

    top_lower_bounds = top_k_per_query(
        candidates.withColumnRenamed("at_least", "score"), k
    )
    candidate_rank = F.expr(row_number_sql(["query_id"], ["at_most DESC", "vec_id"]))
    pending = materialize(
        _prune_candidates(candidates, top_lower_bounds, k).withColumn(
            "turn", candidate_rank
        ),
        "unread",
    )
    rank_limit = k
    top_k = None
    while top_k is None or not pending.isEmpty():
        scored = _read_exact(
            pending.where(F.col("turn") <= rank_limit),
            valid_queries,
            valid_vectors,
            element_type,
        )
        top_k = materialize(
            top_k_per_query(
                scored if top_k is None else scored.union(top_k.drop("rank")), k
            ),
            "best",
        )
        pending = materialize(
            _prune_candidates(pending.where(F.col("turn") > rank_limit), top_k, k),
            "unread",
        )
        rank_limit *= 2
    return top_k


def _infer_element_type(vector_column: str, *tables: DataFrame) -> str:
    element_types = [
        table.select(vector_column).schema[0].dataType.elementType for table in tables
    ]
    return (
        "bigint"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )


def _scan_cells(
    lot: QueryBatch,
    rows: Iterator[pa.StructScalar],
    k: int,
    skip_own_id: bool,
    whole_scores: bool,
) -> Iterator[tuple]:
    """Yield the candidates in a task's blocks whose upper bound could beat the top ``k`` lower bounds seen so far."""
    top_lower_bounds = TopKAccumulator(len(lot.ids), k)
    buffer = []
    buffered_count = 0

    def flush_buffer() -> Iterator[tuple]:
        while buffer:
            query_idx, ids, upper, lower = buffer.pop()
            mask = top_lower_bounds.could_lead(query_idx, ids, upper)
            yield lot.ids[query_idx[mask]], ids[mask], upper[mask], lower[mask]

    # Keep k + 1 duplicates of a vector, as one of them may be the query itself.
    for block in (CellBlock.read(row).without_copies_beyond(k + 1) for row in rows):
        for offset, lower, upper in block.score_bounds(
            lot.at_width(block.cells.shape[1])
        ):
            thresholds = top_lower_bounds.scores[offset : offset + len(lower), -1]
            if len(block.ids) > k and np.isinf(thresholds).any():
                thresholds = np.partition(lower, -k - 1, axis=1)[:, -k - 1]
            query_idx, vector_idx = np.nonzero(upper >= thresholds[:, None])
            if skip_own_id:
                query_idx, vector_idx = np.compress(
                    block.ids[vector_idx] != lot.ids[offset + query_idx],
                    [query_idx, vector_idx],
                    axis=1,
                )
            lower, upper = lower[query_idx, vector_idx], upper[query_idx, vector_idx]
            if whole_scores:
                lower, upper = np.ceil(lower), np.floor(upper)
            top_lower_bounds.offer(offset + query_idx, block.ids[vector_idx], lower)
            buffer.append((offset + query_idx, block.ids[vector_idx], upper, lower))
            if (
                buffered_count := buffered_count + len(vector_idx)
            ) > _MAX_BUFFERED_CANDIDATES:
                yield from flush_buffer()
                buffered_count = 0
    yield from flush_buffer()


def _prune_candidates(candidates: DataFrame, best: DataFrame, k: int) -> DataFrame:
    """Drop candidates whose upper bound ``at_most`` ranks below their query's k-th result in ``best``, if it has one."""
    kth_results = best.where(F.col("rank") == k).selectExpr(
        "query_id", "score AS last_score", "vec_id AS last_id"
    )
    can_enter_top_k = "last_id IS NULL OR at_most > last_score OR at_most = last_score AND vec_id <= last_id"
    return (
        candidates.join(kth_results, "query_id", "left")
        .where(can_enter_top_k)
        .select(candidates.columns)
    )


def _read_exact(
    pairs: DataFrame, queries: DataFrame, vectors: DataFrame, number: str
) -> DataFrame:
    """Compute exact (query_id, vec_id, score) rows. The join is salted, as one high-norm vector may match every query."""
    with_vectors = join_salted(
        pairs.select("query_id", "vec_id"), vectors.toDF("vec_id", "vector"), ["vec_id"]
    )
    joined = with_vectors.join(queries.toDF("query_id", "query"), "query_id")
    score = map_to_struct(
        _inner_products, f"score {number}", F.col("vector"), F.col("query")
    )["score"]
    return joined.select("query_id", "vec_id", score.alias("score"))


def _inner_products(*sides: pa.ListArray) -> tuple:
    matrices = [as_matrix(side) for side in sides]
    left, right = (
        matrix[:, : min(m.shape[1] for m in matrices)] for matrix in matrices
    )
    # Sum sequentially, so that zero padding never changes the floating-point rounding.
    scores = np.cumsum(left * right, axis=1)[:, -1]
    in_range = np.isfinite(scores)
    if scores.dtype == np.int64:
        may_overflow = np.abs(left.astype(np.float64) * right).sum(axis=1) >= 2.0**62
        in_range[may_overflow] = (
            left[may_overflow].astype(object) * right[may_overflow].astype(object)
        ).sum(axis=1) == scores[may_overflow]
    if not in_range.all():
        raise OverflowError(
            f"An inner product doesn't fit {scores.dtype}; scale the vectors down"
        )
    return (scores,)
