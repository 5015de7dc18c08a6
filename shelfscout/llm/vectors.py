"""Shared vector search utilities: vector validation, query batching and top-k selection."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.llm.batches import arrow_schema, to_batch, to_numpy
from shelfscout.llm.rows import deduplicate_by_id
from shelfscout.operators.best_rows import top_n_per_group
from shelfscout.operators.ordering import number_rows
from shelfscout.sources.scratch import scratch_folder

# Per-task memory budget for a query batch and its results. Batch size affects the plan, not the result.
LOT_BYTES = 32 * 2**20

_SENTINEL_ID = np.iinfo(np.int64).max


class QueryBatch(NamedTuple):
    """A batch of queries. ``floors`` optionally holds a lower bound on each query's k-th best score."""

    ids: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray | None = None

    def at_width(self, width: int) -> np.ndarray:
        """Return the vectors as float64, truncated or zero-padded to ``width`` dimensions."""
        truncated = self.vectors[:, :width].astype(np.float64)
        return np.pad(truncated, [(0, 0), (0, width - truncated.shape[1])])


# Takes a query batch and one partition's index rows, and yields result batches with one sequence per column.
ScanFunction = Callable[[QueryBatch, Iterator[pa.StructScalar]], Iterable[Sequence]]


class TopKAccumulator:
    """Track the top ``k`` scores per query, breaking ties by smaller id. Queries are identified by batch index."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), _SENTINEL_ID)
        self._counts = np.zeros(queries, np.int64)

    def could_lead(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that rank at least as high as their query's current k-th result."""
        kth_scores = self.scores[query_indices, -1]
        return (scores > kth_scores) | (scores == kth_scores) & (
            ids <= self.ids[query_indices, -1]
        )

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidates into the top k. Each candidate must be submitted only once per query."""
        mask = self.could_lead(query_indices, ids, scores)
        k = self.ids.shape[1]
        updated, new_counts = np.unique(query_indices[mask], return_counts=True)
        query_indices = np.concatenate([query_indices[mask], np.repeat(updated, k)])
        ids = np.append(ids[mask], self.ids[updated])
        scores = np.append(scores[mask], self.scores[updated])
        starts = np.cumsum(new_counts + k) - new_counts - k
        top_k = np.lexsort((ids, -scores, query_indices))[
            starts[:, None] + np.arange(k)
        ]
        self.ids[updated], self.scores[updated] = ids[top_k], scores[top_k]
        self._counts[updated] += new_counts

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, ids and scores of the accumulated results."""
        filled = np.arange(self.ids.shape[1]) < self._counts[:, None]
        return np.nonzero(filled)[0], self.ids[filled], self.scores[filled]


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    """Return one (id, vector) row per id, keeping only non-null, finite vectors cast to ``element_type``."""
    cast_df = df.select(
        F.col(id_column).cast("long"),
        F.col(vector_column).cast(f"array<{element_type}>"),
    )
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    return deduplicate_by_id(cast_df.toDF("id", "vector").filter(is_finite), "id")


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the length of the longest."""
    lengths = vectors.value_lengths().to_numpy()
    values = to_numpy(vectors.flatten())
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def decode_binary_array(
    row: pa.StructScalar, field_name: str, dtype: np.dtype | type | str
) -> np.ndarray:
    """Decode a binary field of an index row into a NumPy array."""
    return np.frombuffer(row[field_name].as_py(), dtype)


def scan_in_batches(
    index_df: DataFrame, queries: DataFrame, k: int, scan_fn: ScanFunction, ddl: str
) -> DataFrame:
    """Run the (id, vector) ``queries`` against a stored index in batches of at most ``LOT_BYTES``.

    Queries are broadcast, so the index is never shuffled. Each batch's results are written before the next starts.
    An optional ``floor`` column is passed to ``scan_fn`` with the queries.
    """
    if k < 1:
        raise ValueError("Ask for at least one result per query")
    spark = index_df.sparkSession
    output_dir = scratch_folder(index_df.sparkSession, "scanned")
    numbered_df = number_rows(queries, [F.col("id")], "position")
    query_count, width = numbered_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not query_count:
        return spark.createDataFrame([], ddl)
    batch_size = max(LOT_BYTES // (8 * (width + 2 * k + 1)), 1)
    for start in range(1, query_count + 1, batch_size):
        rows = numbered_df.filter(
            F.col("position").between(start, start + batch_size - 1)
        ).toArrow()
        floors = rows["floor"].to_numpy() if "floor" in rows.column_names else None
        batch = spark.sparkContext.broadcast(
            (rows["id"].to_numpy(), as_matrix(rows["vector"].combine_chunks()), floors)
        )
        _scan_batch(index_df, batch, scan_fn, ddl).write.parquet(
            output_dir, mode="append"
        )
        batch.destroy()
    return spark.read.schema(ddl).parquet(output_dir)


def _scan_batch(
    index_df: DataFrame, query_broadcast: Broadcast, scan_fn: ScanFunction, ddl: str
) -> DataFrame:
    schema = arrow_schema(ddl)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for columns in scan_fn(QueryBatch(*query_broadcast.value), rows):
            yield to_batch(columns, schema)

    return index_df.mapInArrow(scan_partition, ddl)


def top_k_per_query(candidates_df: DataFrame, k: int) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top ``k`` scores, breaking ties by smaller id."""
    ranked_df = top_n_per_group(
        candidates_df, ["query_id"], ["score DESC", "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def measure_recall(results_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact (query_id, vec_id) pairs found in ``results_df``, or 1 if there are none."""
    hits_df = exact_df.join(
        results_df.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    expected_count, hit_count = hits_df.agg(F.count("*"), F.count("hit")).first()
    return hit_count / expected_count if expected_count else 1.0
