import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from shelfscout.llm import queries, vector_search
from shelfscout.llm import vectors as shared
from shelfscout.llm.vector_search import (
    CellBlock,
    build_approximation_file,
    top_k_by_inner_product,
)
from shelfscout.sources.scratch import materialize
from shelfscout.sources.tables import small_table
from tests.llm.support import expected_result, with_conflicting_columns
from tests.support import assert_same_rows


def test_top_k_matches_brute_force_across_blocks_with_ties_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(shared, "LOT_BYTES", 2_500)
    rng = np.random.default_rng(0)
    valid_vectors = {vec_id: rng.integers(-3, 4, 6).tolist() for vec_id in range(200)}
    valid_vectors |= {vec_id: [3, 3, 3, 0, 0, 0] for vec_id in range(200, 300)} | {
        300: [],
        310: [5],
        320: [0] * 6 + [9],
    }
    valid_vectors |= {421: [2**60], 422: [2**60, 1], 423: [2**60 + 1]}
    rows = [
        *valid_vectors.items(),
        (0, valid_vectors[0]),
        (None, [9] * 6),
        (400, None),
        (410, [1, None]),
    ]
    vectors = with_conflicting_columns(
        small_table(spark, rows, "vec_id bigint, embedding array<bigint>"),
        "score",
        "block",
    )
    approximations = materialize(
        build_approximation_file(vectors, block_components=150).repartition(2)
    )
    result = top_k_by_inner_product(
        vectors.filter("vec_id % 10 = 0"), vectors, 7, approximations=approximations
    )
    expected = []
    for query_id in (vec_id for vec_id in valid_vectors if vec_id % 10 == 0):
        scores = [
            (
                -sum(
                    map(math.prod, zip(valid_vectors[query_id], vector, strict=False))
                ),
                vec_id,
            )
            for vec_id, vector in valid_vectors.items()
        ]
        top_k = [candidate for candidate in sorted(scores) if candidate[1] != query_id][
            :7
        ]
        expected += [
            (query_id, rank, vec_id, -distance)
            for rank, (distance, vec_id) in enumerate(top_k, 1)
        ]
    assert sorted(map(tuple, result.collect())) == expected


def test_handles_float_embeddings_and_fewer_than_k_vectors(spark):
    rows = [
        (1, [0.5, 1.0]),
        (2, [2.0, -0.25]),
        (3, [math.nan, 1.0]),
        (4, [math.inf, 1.0]),
    ]
    vectors = small_table(spark, rows, "vec_id bigint, embedding array<float>")
    result = top_k_by_inner_product(vectors, vectors, 5)
    assert sorted(map(tuple, result.collect())) == [(1, 1, 2, 0.75), (2, 1, 1, 0.75)]
    assert top_k_by_inner_product(vectors, vectors.limit(0), 5).collect() == []
    assert top_k_by_inner_product(vectors.limit(0), vectors, 5).collect() == []


def test_large_norm_vector_ranks_first_and_only_score_overflow_raises(spark, tmp_path):
    rows = [(0, [1.0, 0.5]), (1, [4e7, 0.0]), (2, [1.0, 1.0])]
    small_table(spark, rows, queries.SCHEMAS["embeddings"]).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result = queries.nearest_vectors(spark, str(tmp_path))
    assert sorted(result.collect()) == [(0, 1, 1, 163_840_000_000), (0, 2, 2, 6_144)]

    rows = [(0, [2**40, 2**40]), (1, [2**40 + 1, -(2**40)]), (2, [2**40, 0])]
    vectors = small_table(spark, rows, "vec_id bigint, embedding array<bigint>")
    assert top_k_by_inner_product(
        vectors.filter("vec_id = 0"), vectors.filter("vec_id < 2"), 1
    ).collect() == [(0, 1, 1, 2**40)]
    with pytest.raises(PySparkException, match="doesn't fit"):
        top_k_by_inner_product(vectors.filter("vec_id = 0"), vectors, 1)


def test_score_bounds_contain_exact_scores():
    rng = np.random.default_rng(1)
    embeddings = rng.standard_cauchy(size=(10_000, 32))
    query_vectors = rng.normal(size=(5, 32))
    ((_, lower, upper),) = CellBlock.build(
        np.arange(len(embeddings)), embeddings
    ).score_bounds(query_vectors)
    assert np.all(
        (lower <= query_vectors @ embeddings.T)
        & (query_vectors @ embeddings.T <= upper)
    )


def test_pruning_limits_exact_reads_with_many_duplicate_vectors(spark, monkeypatch):
    embeddings = np.random.default_rng(2).normal(size=(6_000, 16))
    read_counts = []
    read_exact = vector_search._read_exact
    embeddings[::3] = 2 * embeddings[0]

    def read_exact_spy(pairs, *tables):
        read_counts.append(pairs.count())
        return read_exact(pairs, *tables)

    monkeypatch.setattr(vector_search, "_read_exact", read_exact_spy)
    vectors = small_table(
        spark, enumerate(embeddings.tolist()), "vec_id bigint, embedding array<double>"
    )
    vectors = materialize(vectors.coalesce(2))
    result = top_k_by_inner_product(
        vectors.filter("vec_id < 30"), vectors, 10, skip_own_id=False
    )
    expected = [
        np.argsort(-(embeddings * query).sum(axis=1), kind="stable")[:10]
        for query in embeddings[:30]
    ]
    assert [row.vec_id for row in sorted(result.collect())] == np.concatenate(
        expected
    ).tolist()
    assert read_counts[0] == 300 and sum(read_counts) < 900


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.nearest_vectors(spark, sample_dir),
        expected_result("nearest_vectors", sample_dir),
    )
