"""Approximate top-k inner product search over a persisted collision-counting LSH index.

Every vector is indexed, with no training or sampling. The index is a table with one row per segment, which holds a
few thousand vectors of similar norm and their sorted projections. See :mod:`shelfscout.llm.collision_counting`.

Segments are searched in waves of increasing size, in descending order of norm. A query's results from earlier waves
narrow its windows in later ones, so the fraction of vectors scored exactly decreases as the index grows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from shelfscout.llm.batches import arrow_schema
from shelfscout.llm.collision_counting import CollisionHashing, Segment
from shelfscout.llm.vectors import (
    TopKAccumulator,
    QueryBatch,
    as_matrix,
    top_k_per_query,
    scan_in_batches,
    decode_binary_array,
    select_valid_vectors,
)
from shelfscout.operators.joins import LookupTable
from shelfscout.sources.scratch import materialize

DEFAULT_HASHING = CollisionHashing()
SEGMENT_VECTORS = 8_192
# Number of segments in the first wave, and the factor by which each later wave multiplies the total searched.
WAVE_GROWTH = 8
INDEX_SCHEMA = "wave int, element string, " + ", ".join(
    f"{name} binary" for name in Segment._fields
)

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_SEGMENTS_PER_FILE = 8


def build_collision_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    hashing: CollisionHashing = DEFAULT_HASHING,
    segment_vectors: int = SEGMENT_VECTORS,
) -> DataFrame:
    """Build an index that can be persisted and searched repeatedly. Indexes over disjoint ids can be unioned.

    Vectors are hash-partitioned into segments by id, so duplicate vectors don't cause skew and the index doesn't
    depend on the input partitioning. Norms within a segment differ by at most a factor of two.
    """
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    bucketed = _select_nonzero_vectors(vectors, id_column, vector_column).withColumn(
        "octave", F.rint(F.log2(squared_norm) / 2)
    )
    norm_buckets = bucketed.groupBy("octave").agg(
        F.ceil(F.count("*") / segment_vectors).alias("segments")
    )
    # A double's range allows only about a thousand power-of-two norm buckets, so an unpartitioned window is safe.
    segment_offset = F.sum("segments").over(Window.orderBy(F.desc("octave"))) - F.col(
        "segments"
    )
    bucket_lookup = LookupTable(
        norm_buckets.withColumn("longer", segment_offset), ["octave"]
    )
    num_segments = bucket_lookup.table.agg(F.sum("segments")).first()[0] or 1
    num_files = max(
        num_segments // _SEGMENTS_PER_FILE,
        min(4 * num_segments, vectors.sparkSession.sparkContext.defaultParallelism),
    )
    segment_id = F.col("longer") + F.pmod(F.xxhash64("id"), "segments")
    assigned = bucket_lookup.join(bucketed).select(
        "id", "vector", segment_id.alias("segment")
    )
    schema = arrow_schema(INDEX_SCHEMA)

    def build_segment(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        segment = hashing.sort_segment(
            group["id"].to_numpy(), as_matrix(group["vector"].combine_chunks())
        )
        wave = len(np.base_repr(group["segment"][0].as_py(), WAVE_GROWTH))
        return pa.table(
            [
                [wave],
                [segment.vectors.dtype.str],
                *[[array.tobytes()] for array in segment],
            ],
            schema=schema,
        )

    return (
        assigned.repartition(num_files, "segment")
        .groupBy("segment")
        .applyInArrow(build_segment, INDEX_SCHEMA)
    )


def search_collision_index(
    queries: DataFrame,
    index: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    hashing: CollisionHashing = DEFAULT_HASHING,
    skip_own_id: bool = True,
) -> DataFrame:
    """Run :func:`approximate_top_k` against a prebuilt index.

    The certainty and radius settings of ``hashing`` may differ from those used to build the index. Searching a
    segment depends only on completed waves, so the result is independent of how the work is split into tasks.
    """

    def search_partition(
        batch: QueryBatch, rows: Iterator[pa.StructScalar]
    ) -> Iterator[tuple]:
        top_k = TopKAccumulator(len(batch.ids), k)
        for segment in map(_read_segment, rows):
            query_matrix = batch.at_width(segment.vectors.shape[1])
            segment_top_k, _ = hashing.search(
                segment,
                query_matrix,
                k,
                batch.ids if skip_own_id else None,
                batch.floors,
            )
            top_k.offer(*segment_top_k.results())
        query_indices, ids, scores = top_k.results()
        meets_min_score = scores >= batch.floors[query_indices]
        yield batch.ids[query_indices[meets_min_score]], ids[meets_min_score], scores[
            meets_min_score
        ]

    def search_wave(wave: int, wave_queries: DataFrame) -> DataFrame:
        return scan_in_batches(
            index.filter(F.col("wave") == wave),
            wave_queries,
            k,
            search_partition,
            _MATCH_SCHEMA,
        )

    valid_queries = _select_nonzero_vectors(queries, id_column, vector_column)
    default_min_score = float("-inf")
    matches = search_wave(
        1, valid_queries.withColumn("floor", F.lit(default_min_score))
    )
    for wave in range(2, 1 + (index.agg(F.max("wave")).first()[0] or 1)):
        top_matches = materialize(top_k_per_query(matches, k), "nearest-so-far")
        min_scores = top_matches.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        wave_queries = valid_queries.join(min_scores, "id", "left").fillna(
            default_min_score, ["floor"]
        )
        matches = top_matches.drop("rank").union(search_wave(wave, wave_queries))
    return top_k_per_query(matches, k)


def approximate_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    hashing: CollisionHashing = DEFAULT_HASHING,
    skip_own_id: bool = True,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to ``k`` of the highest inner products found for each query.

    A true neighbour is found with probability at least ``hashing.certainty``. Scores are exact, in double precision,
    and ties are broken by the smaller id.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are excluded. Vectors may have any
    dimension; shorter ones are zero-padded. Rows with a null id are dropped, rows are deduplicated by id (see
    :func:`deduplicate_by_id`), and other columns are ignored. If either input is empty, the result is empty.
    """
    index = materialize(
        build_collision_index(vectors, id_column, vector_column, hashing),
        "collision-index",
    )
    return search_collision_index(
        queries, index, k, id_column, vector_column, hashing, skip_own_id
    )


def _select_nonzero_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select the valid, non-zero vectors. Float input isn't widened to double, which losslessly halves the index."""
    is_float = isinstance(
        df.select(vector_column).schema[0].dataType.elementType, FloatType
    )
    nonzero_df = df.filter(F.exists(vector_column, lambda x: x != 0))
    return select_valid_vectors(
        nonzero_df, id_column, vector_column, "float" if is_float else "double"
    )


def _read_segment(row: pa.StructScalar) -> Segment:
    ids = decode_binary_array(row, "ids", np.int64)
    vectors = decode_binary_array(row, "vectors", row["element"].as_py()).reshape(
        len(ids), -1
    )
    directions = decode_binary_array(row, "directions", np.float64).reshape(
        vectors.shape[1] + 1, -1
    )
    orders = decode_binary_array(row, "orders", np.min_scalar_type(len(ids))).reshape(
        -1, len(ids)
    )
    page_starts = decode_binary_array(row, "page_starts", np.float64).reshape(
        len(orders), -1
    )
    return Segment(ids, vectors, directions, orders, page_starts)
