import math

import numpy as np
import pytest

from shelfscout.llm import queries, vectors
from shelfscout.llm.approximate_search import (
    approximate_top_k,
    build_collision_index,
    search_collision_index,
)
from shelfscout.llm.collision_counting import (
    CollisionHashing,
    _unpack_bitsets,
    _WindowBitsets,
)
from shelfscout.llm.vectors import TopKAccumulator, measure_recall
from shelfscout.sources.scratch import materialize
from shelfscout.sources.tables import small_table
from tests.llm.support import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"
RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


def brute_force_top_k(embeddings: dict, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = [
            (-inner_product(embeddings[query_id], vector), vec_id)
            for vec_id, vector in embeddings.items()
        ]
        top_k = [candidate for candidate in sorted(scores) if candidate[1] != query_id][
            :k
        ]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def inner_product(left, right) -> float:
    total = 0.0
    for a, b in zip(left, right, strict=False):
        total += a * b
    return total


def generate_point_cloud(distribution: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(4)
    points = rng.normal(size=(count, {"flat": 2, "wide": 300}.get(distribution, 64)))
    if distribution == "clustered":
        points = 0.3 * points + rng.normal(size=(40, 64))[rng.integers(40, size=count)]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    return (
        points * rng.uniform(1, 2, (count, 1)) if distribution == "uneven" else points
    )


def test_accumulator_keeps_top_k_across_uneven_batches():
    rng = np.random.default_rng(0)
    query_indices = rng.integers(0, 5, 200)
    ids = rng.permutation(200)
    scores = rng.integers(0, 4, 200).astype(float)
    query_indices[0], top_k = 6, TopKAccumulator(7, 3)
    for batch in np.array_split(np.arange(200), [0, 1, 90]):
        top_k.offer(query_indices[batch], ids[batch], scores[batch])
    ranked = sorted(zip(query_indices, -scores, ids, strict=True))
    expected = [
        row
        for query in range(7)
        for row in [entry for entry in ranked if entry[0] == query][:3]
    ]
    assert [
        (query, -score, vec_id)
        for query, vec_id, score in zip(*top_k.results(), strict=True)
    ] == expected


@pytest.mark.parametrize("threshold", [1, 9, 16])
def test_bitset_collisions_match_naive_per_window_counts(threshold):
    points = generate_point_cloud("even", 150)
    segment = CollisionHashing(projections=16, pages=150).sort_segment(
        np.arange(150), points
    )
    centres = np.random.default_rng(1).normal(size=(11, 16))
    half_widths = np.linspace(0.2, 4, 11)
    counts = np.zeros((11, 150), int)
    for query, projection in np.ndindex(centres.shape):
        offsets = segment.page_starts[projection] - centres[query, projection]
        # Each page's range ends at the start of the next page.
        overlaps = (offsets <= half_widths[query]) & (
            np.append(offsets[1:], np.inf) >= -half_widths[query]
        )
        counts[query, segment.orders[projection, overlaps]] += 1
    actual = _unpack_bitsets(
        _WindowBitsets(segment).colliding(centres, half_widths, threshold)
    )
    assert np.array_equal(actual, np.nonzero(counts >= threshold))


@pytest.mark.parametrize(
    ("name", "most_verified"),
    [("even", 0.1), ("clustered", 0.05), ("uneven", 0.2), ("flat", 0.3), ("wide", 0.9)],
)
def test_search_meets_recall_target_within_verification_budget(name, most_verified):
    points = generate_point_cloud(name, 8_000)
    hashing = CollisionHashing()
    segment = hashing.sort_segment(np.arange(len(points)), points)
    query_ids = np.arange(200)
    top_k, n_verified = hashing.search(segment, points[query_ids], 20, query_ids)
    scores = points[query_ids] @ points.T
    scores[query_ids, query_ids] = -np.inf
    hits = [
        len(np.intersect1d(*pair))
        for pair in zip(top_k.ids, np.argsort(-scores)[:, :20], strict=True)
    ]
    assert np.mean(hits) / 20 >= hashing.certainty
    assert n_verified < most_verified * scores.size


def test_min_scores_from_other_segments_prune_most_candidates():
    points = generate_point_cloud("even", 100_000)
    hashing = CollisionHashing()
    query_vectors = points[:200]
    indexed = points[200:8_200]
    others = points[8_200:]
    segment = hashing.sort_segment(np.arange(len(indexed)), indexed)
    min_scores = np.partition(query_vectors @ others.T, -20)[:, -20]
    top_k, n_verified = hashing.search(segment, query_vectors, 20, None, min_scores)
    expected = set(
        zip(*np.nonzero(query_vectors @ indexed.T >= min_scores[:, None]), strict=True)
    )
    assert len(
        expected & set(zip(*top_k.results()[:2], strict=True))
    ) >= hashing.certainty * len(expected)
    assert n_verified < hashing.search(segment, query_vectors, 20, None)[1] / 2
    assert (
        hashing.search(
            hashing.sort_segment(segment.ids, indexed / 4),
            query_vectors,
            20,
            None,
            min_scores,
        )[1]
        == 0
    )


def test_min_score_is_inclusive():
    points = generate_point_cloud("even", 300)
    hashing = CollisionHashing()
    min_scores = np.array([inner_product(point, point) for point in points])
    top_k, _ = hashing.search(
        hashing.sort_segment(np.arange(300), points), points, 1, None, min_scores
    )
    assert top_k.ids[:, 0].tolist() == list(range(300))


def test_recall_holds_across_waves_when_first_wave_has_fewer_than_k_vectors(spark):
    points = generate_point_cloud("uneven", 3_000)
    points[:10] *= 4.0 ** np.arange(1, 11)[:, None]
    df = small_table(spark, list(enumerate(points.tolist())), SCHEMA)
    index = materialize(build_collision_index(df, segment_vectors=30))
    assert (
        dict(index.filter("wave < 3").groupBy("wave").count().collect())
        == {1: 8, 2: 56}
        and index.count() > 100
    )
    actual = search_collision_index(df.filter("vec_id % 20 = 0"), index, 20).collect()
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    exact = {
        (query, vec_id)
        for query in range(0, 3_000, 20)
        for vec_id in np.argsort(-scores[query])[:20]
    }
    assert len(actual) == len(exact)
    assert len(exact & {(row.query_id, row.vec_id) for row in actual}) >= 0.95 * len(
        exact
    )


def test_returns_all_candidates_when_fewer_than_k_and_skips_invalid_rows(spark):
    valid = {
        1: [1.0, 0.5],
        2: [-1.0, -0.5],
        3: [4e7, 0.0],
        4: [1e-30],
        5: [0.0] * 999 + [2.0],
        6: [1.0, 0.5],
    }
    invalid = [
        (7, None),
        (8, []),
        (9, [0.0, -0.0]),
        (10, [1.0, None]),
        (11, [math.nan, 1.0]),
        (12, [1.0, -math.inf]),
    ]
    df = small_table(
        spark, [*valid.items(), (1, valid[1]), (None, [9.0]), *invalid], SCHEMA
    )
    df = with_conflicting_columns(df, "octave", "segment", "score", "position")
    assert sorted(
        map(tuple, approximate_top_k(df, df, 20).collect())
    ) == brute_force_top_k(valid, valid, 20)
    assert approximate_top_k(df, df.limit(0), 5).collect() == []
    assert approximate_top_k(df.limit(0), df, 5).collect() == []


def test_stored_index_results_are_independent_of_partitioning_and_break_ties_by_smaller_id(
    spark, monkeypatch
):
    points = dict(enumerate(generate_point_cloud("uneven", 900).tolist()))
    points |= dict.fromkeys(range(0, 900, 3), points[0])
    df = small_table(spark, points.items(), SCHEMA)
    results = []
    for num_partitions, batch_bytes in ((1, 2**20), (7, 12_000)):
        monkeypatch.setattr(vectors, "LOT_BYTES", batch_bytes)
        index = materialize(
            build_collision_index(df.repartition(num_partitions), segment_vectors=100)
        )
        results.append(
            sorted(
                map(
                    tuple,
                    search_collision_index(
                        df.filter("vec_id % 20 = 0"), index, 5
                    ).collect(),
                )
            )
        )
    assert results[0] == results[1]
    assert [row[2] for row in results[0] if row[0] == 60] == [0, 3, 6, 9, 12]
    segment_sizes = [len(row.ids) // 8 for row in index.collect()]
    assert sum(segment_sizes) == 900 and max(segment_sizes) < 150
    self_match_df = search_collision_index(
        df.filter("vec_id = 0"), index, 1, skip_own_id=False
    )
    assert self_match_df.select("query_id", "vec_id").collect() == [(0, 0)]


def test_query_has_exact_scores_and_high_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    embeddings = dict(queries.read_table(spark, data_dir, "embeddings").collect())
    exact = brute_force_top_k(
        embeddings, [vec_id for vec_id in embeddings if vec_id % 20 == 0], 20
    )
    result_df = materialize(queries.approximate_neighbours(spark, data_dir))
    rows = result_df.orderBy("query_id", "rank").collect()
    assert [row[:2] for row in rows] == sorted(row[:2] for row in exact)
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    assert all(
        row.score == inner_product(embeddings[row.query_id], embeddings[row.vec_id])
        for row in rows
    )
    hits = {(row.query_id, row.vec_id) for row in rows} & {
        (row[0], row[2]) for row in exact
    }
    assert (
        measure_recall(result_df, small_table(spark, exact, RESULT_SCHEMA))
        == len(hits) / len(exact)
        >= 0.95
    )
