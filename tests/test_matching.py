"""Tests for title and vector similarity search, checked against brute-force pairwise comparison."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscout.operators import neighbours, similar_sets
from shelfscout.plans import matching
from shelfscout.queries.index import QUERIES
from shelfscout.sources.tables import small_table
from tests.support import table


@pytest.mark.parametrize(
    ("threshold", "bucket_sets", "path_words"),
    [(Fraction(4, 5), 64, 6), (Fraction(4, 5), 2, 3), (Fraction(1, 2), 8, 2)],
)
def test_similar_pairs_are_exact_with_oversized_buckets(
    spark, monkeypatch, threshold, bucket_sets, path_words
):
    monkeypatch.setattr(similar_sets, "MAX_BUCKET_SETS", bucket_sets)
    monkeypatch.setattr(similar_sets, "MAX_PATH_WORDS", path_words)
    monkeypatch.setattr(similar_sets, "SETS_PER_SHARE", 16)
    rng = random.Random(6)
    sets = [set(rng.sample("abcdefghijklmn", rng.randrange(13))) for _ in range(400)]
    sets += [{*"abcdefghi", f"own{i}"} for i in range(40)]
    expected = {
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }
    items_df = small_table(
        spark,
        [(key, list(words)) for key, words in enumerate(sets)],
        "id int, words array<string>",
    )
    assert sorted(
        similar_sets.find_similar_pairs(items_df, threshold).collect()
    ) == sorted(expected)


def test_pairs_for_a_skewed_title_are_spread_across_partitions(spark, as_if_large):
    items_df = small_table(
        spark,
        [(key, ["usb", "cable"]) for key in range(300)],
        "id int, words array<string>",
    )
    pairs_df = similar_sets.find_similar_pairs(items_df.coalesce(1), Fraction(4, 5))
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300 * 299 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 2


def clustered_vectors(count):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(30, 32))[rng.integers(30, size=count)] + rng.normal(
        size=(count, 32)
    )
    vectors[: count // 3] = vectors[0]
    return vectors.astype(np.float32)


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize(("count", "least_hits"), [(4, 1.0), (3000, 0.9)])
def test_similar_products_meet_minimum_recall(spark, monkeypatch, count, least_hits):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 256)
    vectors = clustered_vectors(count)
    rows = [
        {"product_id": f"{key:04}", "embedding": vector.tolist()}
        for key, vector in enumerate(vectors)
    ]
    invalid_vectors = [
        None,
        [0.0] * 32,
        [1.0] * 31,
        [float("inf")] * 32,
        [1.0] * 31 + [None],
    ]
    rows += [
        {"product_id": f"odd{key}", "embedding": vector}
        for key, vector in enumerate(invalid_vectors)
    ]
    exact_similarities = cosine_similarity_matrix(vectors)
    np.fill_diagonal(exact_similarities, -2)
    k = min(5, count - 1)

    matches_by_product = defaultdict(list)
    for key, _, neighbour_id, similarity in sorted(
        matching.similar_products(table(spark, "product_vectors", rows)).collect()
    ):
        assert similarity == pytest.approx(
            exact_similarities[int(key), int(neighbour_id)], abs=1e-6
        )
        matches_by_product[int(key)].append((-similarity, neighbour_id))
    assert len(matches_by_product) == count
    assert all(
        len(set(matches)) == k and matches == sorted(matches)
        for matches in matches_by_product.values()
    )
    top_k_thresholds = np.sort(exact_similarities, axis=1)[:, -k] - 1e-6
    assert (
        np.mean(
            [
                -score >= top_k_thresholds[key]
                for key, matches in matches_by_product.items()
                for score, _ in matches
            ]
        )
        >= least_hits
    )


def test_exact_search_handles_multiple_query_batches(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_QUERIES_PER_PASS", 30)
    vectors = clustered_vectors(60)
    vectors_df = small_table(
        spark, enumerate(vectors.tolist()), "id int, vector array<float>"
    ).repartition(3)
    result_df = neighbours.find_exact_neighbours(vectors_df, vectors_df, 3).select(
        "query_id", "rank", "id"
    )
    expected_ids = np.argsort(
        -cosine_similarity_matrix(vectors).round(9), axis=1, kind="stable"
    )[:, :3]
    assert [
        row.id for row in sorted(result_df.collect())
    ] == expected_ids.ravel().tolist()


def test_similar_products_handle_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir
):
    assert all(
        row.product_id != row.neighbour_id
        for row in QUERIES["similar_products"](spark, awkward_dir).collect()
    )
    assert not QUERIES["similar_products"](spark, empty_dir).collect()
