"""Cosine nearest neighbours: exact for a list of queries, and by an inverted file for all rows at once.

Inputs have the columns ``id`` (unique) and ``vector`` (see :func:`is_usable`).
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.operators import vector_kernels
from shelfscout.operators.best_rows import top_n_per_group
from shelfscout.operators.joins import join_lookup
from shelfscout.session import register_pickle_by_value
from shelfscout.sources.scratch import materialize

register_pickle_by_value(vector_kernels.__name__)

# A bound on what is sent to every task.
MAX_QUERIES_PER_PASS = 8192

# The index has this many cells per square root of its rows, at every size. Finding a point's cells and searching
# them then cost about the same, n ** 1.5 in all, and ten billion points need only 50,000 centres.
CELLS_PER_SQRT_POINTS = 0.5
KMEANS_ITERATIONS = 2
# A task compares at most about this many asking rows with as many rows on offer.
BLOCK_ROWS = 8192
# The number of cells to search is set from the exact neighbours of a fixed sample of this many points.
CALIBRATION_QUERIES = 1024


def is_valid_vector(vector: str, dimensions: int) -> Column:
    """Whether a vector has a direction: the right length, only finite numbers, and not only zeros."""
    # Looking for NaN gives null, and so no match, if an element is null.
    complete = (F.size(vector) == dimensions) & ~F.array_contains(
        vector, F.lit(math.nan).cast("float")
    )
    largest = F.greatest(F.array_max(vector), -F.array_min(vector))
    return complete & (largest > 0) & (largest < math.inf)


def find_exact_neighbours(
    corpus: DataFrame, queries: DataFrame, count: int
) -> DataFrame:
    """Each query's ``count`` closest corpus rows, with ``query_id``, ``similarity`` and ``rank`` added.

    The corpus is never shuffled. Queries go to it in lots of a checked size, one scan per lot, and
    each task passes on only its own best rows. Ties go to the lower id.
    """
    schema = f"{corpus.schema.toDDL()}, query_id {_id_type(queries)}, similarity double"
    queries = queries.select("id", "vector")

    def scan(lot: pa.Table) -> DataFrame:
        if not len(lot):
            return corpus.sparkSession.createDataFrame([], schema).limit(0)
        asked = {
            "query_ids": lot["id"].combine_chunks(),
            "queries": vector_kernels.to_normalized_matrix(lot["vector"]),
        }
        return corpus.mapInArrow(
            partial(vector_kernels.search_batches, count=count, **asked), schema
        )

    def best(found: DataFrame) -> DataFrame:
        return top_n_per_group(
            found, ["query_id"], ["similarity DESC", "id"], count, "rank"
        )

    if (
        len(only_lot := queries.limit(MAX_QUERIES_PER_PASS + 1).toArrow())
        <= MAX_QUERIES_PER_PASS
    ):
        return best(scan(only_lot))
    # Each lot's answer is stored before the next lot is fetched, so only one is ever held in memory.
    parts = math.ceil(2 * queries.count() / MAX_QUERIES_PER_PASS)
    lots = (
        queries.where(F.pmod(F.xxhash64("id"), parts) == part).toArrow()
        for part in range(parts)
    )
    return reduce(
        DataFrame.union, [materialize(best(scan(lot)), "neighbours") for lot in lots]
    )


def find_approximate_neighbours(
    points: DataFrame, count: int, recall: float = 0.97
) -> DataFrame:
    """(id, rank, neighbour, similarity): about the ``count`` closest other points of every point.

    Points are filed into cells by k-means, and each looks in the few cells closest to it. How many is
    measured on the data, so that about the share ``recall`` of true neighbours is found at any size.
    Similarities are exact. Crowded cells are divided among tasks, and nothing in them is left out.
    """
    points = materialize(_mark_candidates(points, count), "points")
    offered = points.where("offered").drop("offered")
    centres = _fit_centroids(
        offered,
        int(CELLS_PER_SQRT_POINTS * math.sqrt(offered.count())),
        min_size=count + 1,
    )
    if len(centres) > 1:
        probes = _calibrate_probe_count(
            points.drop("offered"), offered, centres, count, recall
        )
        file_points = partial(vector_kernels.add_cells, centres=centres, count=probes)
        filed = materialize(
            points.mapInArrow(
                file_points, f"{points.schema.toDDL()}, cells array<int>"
            ),
            "filed",
        )
    else:
        filed = points.withColumn("cells", F.array(F.lit(0)))

    found = (
        _assign_blocks(filed)
        .groupBy("cell", "asking_part", "offered_part")
        .applyInArrow(
            lambda block: vector_kernels.search_block(block, count),
            f"id {_id_type(points)}, neighbour {_id_type(points)}, similarity double",
        )
    )
    return top_n_per_group(
        found, ["id"], ["similarity DESC", "neighbour"], count, "rank"
    )


def _id_type(points: DataFrame) -> str:
    return points.schema["id"].dataType.simpleString()


def _mark_candidates(points: DataFrame, count: int) -> DataFrame:
    """Add ``offered``. Of many points with the same vector, only the first few can be anyone's neighbours."""
    points = points.withColumn("copy_of", F.xxhash64("vector"))
    first_few = top_n_per_group(
        points.drop("vector"), ["copy_of"], ["id"], count + 1, "place"
    )
    cut_offs = first_few.where(F.col("place") == count + 1).selectExpr(
        "copy_of", "id AS last_offered"
    )
    marked = join_lookup(points, cut_offs, ["copy_of"], "left")
    return marked.selectExpr(
        "id", "vector", "coalesce(id <= last_offered, true) AS offered"
    )


def _sample_points(points: DataFrame, count: int, seed: int) -> DataFrame:
    return points.orderBy(F.xxhash64(F.lit(seed), "id")).limit(count)


def _fit_centroids(points: DataFrame, cells: int, min_size: int) -> np.ndarray:
    """At most ``cells`` centres from a few passes of k-means, each closest to at least ``min_size`` points."""
    if cells < 2:
        return np.empty(0)
    moved = vector_kernels.to_normalized_matrix(
        _sample_points(points, cells, seed=1).toArrow()["vector"]
    )
    axes = [f"sum_{axis}" for axis in range(moved.shape[1])]
    schema = "cell bigint, size bigint, " + ", ".join(f"{name} double" for name in axes)
    for _ in range(KMEANS_ITERATIONS + 1):
        per_task = points.select("vector").mapInArrow(
            partial(vector_kernels.sum_by_cell, centres=moved), schema
        )
        per_cell = per_task.groupBy("cell").agg(
            *[F.sum(name).alias(name) for name in ("size", *axes)]
        )
        totals = (
            per_cell.where(F.col("size") >= min_size)
            .toArrow()
            .sort_by("cell")
            .to_pandas()
        )
        # Sizes are known only for the centres that this pass started from, so those are the ones returned.
        counted = moved[totals["cell"]]
        sums = totals[axes].to_numpy()
        moved = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-12)
    return counted


def _calibrate_probe_count(
    points: DataFrame,
    offered: DataFrame,
    centres: np.ndarray,
    count: int,
    recall: float,
) -> int:
    """How many cells a point must look in, judged by the exact neighbours of a fixed number of points."""

    def closest_cells(rows: pa.Table, cells: int) -> np.ndarray:
        return vector_kernels.top_k_by_cosine(
            vector_kernels.to_normalized_matrix(rows["vector"]), centres, cells
        )[0]

    trial = _sample_points(points, CALIBRATION_QUERIES, seed=2).toArrow()
    neighbours = find_exact_neighbours(
        offered, points.sparkSession.createDataFrame(trial), count + 1
    )
    truth = neighbours.where("id <> query_id").select("query_id", "vector").toArrow()
    # For each true neighbour: how far down its query's list of cells its own cell comes.
    places = np.argsort(closest_cells(trial, len(centres)), axis=1)
    needed = (
        places[
            pc.index_in(truth["query_id"], trial["id"]), closest_cells(truth, 1).ravel()
        ]
        + 1
    )
    return int(np.quantile(needed, recall, method="higher"))


def _assign_blocks(filed: DataFrame) -> DataFrame:
    """Each point as on offer in its own cell and as asking in all its cells, with large cells cut into a grid."""
    on_offer = filed.where("offered").selectExpr(
        "id", "vector", "cells[0] AS cell", "offered"
    )
    rows = on_offer.union(
        filed.selectExpr("id", "vector", "explode(cells) AS cell", "false AS offered")
    )
    grid = rows.groupBy("cell").agg(
        F.expr(f"count_if(offered) div {BLOCK_ROWS} + 1 AS offered_parts"),
        F.expr(f"count_if(NOT offered) div {BLOCK_ROWS} + 1 AS asking_parts"),
    )
    return (
        join_lookup(rows, grid, ["cell"])
        .withColumn(
            "own",
            F.expr("pmod(xxhash64(id), if(offered, offered_parts, asking_parts))"),
        )
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0, if(offered, asking_parts, offered_parts) - 1))"
            ),
        )
        .selectExpr(
            "id",
            "vector",
            "offered",
            "cell",
            "if(offered, other, own) AS asking_part",
            "if(offered, own, other) AS offered_part",
        )
    )
