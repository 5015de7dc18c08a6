"""Sketch-based estimates stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from shelfscout.plans import estimates
from shelfscout.queries.index import QUERIES
from shelfscout.sources.tables import small_table
from tests.support import listing, table


def test_finds_all_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    rng = random.Random(1)
    ids = (
        [f"rare{number}" for number in range(30_000)] + ["hot"] * 20_000 + [None] * 5000
    )
    ids += [f"often{count}" for count in range(10, 90) for _ in range(count)]
    rng.shuffle(ids)
    exact_counts = Counter(filter(None, ids))
    total = exact_counts.total()
    raw_df = small_table(
        spark, [(key,) for key in ids], "product_id string"
    ).repartition(3)
    heavy_hitters = {
        key: (approx_count, reported_total)
        for key, approx_count, reported_total in estimates.frequent_listings(
            raw_df
        ).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= total / 1000
    } <= heavy_hitters.keys()
    for key, (approx_count, reported_total) in heavy_hitters.items():
        assert reported_total == total
        assert exact_counts[key] >= total / 2000
        assert abs(approx_count - exact_counts[key]) <= total / 2000


def test_distinct_products_per_category(spark):
    export_rows = [
        listing(f"p{number % 30_000}", category="Big") for number in range(40_000)
    ]
    export_rows += [listing("p1", category=None), listing(None, category="No ids")]
    feed_rows = [
        listing(f"p{number}", category="Big|Sub") for number in range(20_000, 45_000)
    ]
    actual_df = estimates.approx_distinct_products(
        table(spark, "raw_listings", export_rows),
        table(spark, "raw_listings", feed_rows),
    )
    assert {row[:3]: row.approx_products for row in actual_df.collect()} == {
        ("export", "Big", 40_000): pytest.approx(30_000, rel=0.05),
        ("feed", "Big", 25_000): pytest.approx(25_000, rel=0.05),
        ("combined", "Big", 65_000): pytest.approx(45_000, rel=0.05),
        ("export", "Uncategorized", 1): 1,
        ("combined", "Uncategorized", 1): 1,
    }


def test_quantiles_are_observed_prices_within_rank_error(spark):
    rng = random.Random(2)
    prices = {
        "spread": sorted(
            Decimal(int(rng.lognormvariate(9, 2)) % 10**9) / 100 for _ in range(30_000)
        ),
        "tied": sorted(Decimal(rng.choice([-1, 0, 0, 0, 7])) for _ in range(500)),
        "single": [Decimal(3)],
    }
    rows = [
        (category, price)
        for category, values in prices.items()
        for price in [*values, None]
    ] + [("unpriced", None)]
    products_df = small_table(
        spark, rows, "primary_category string, discounted_price decimal(13,4)"
    ).repartition(5)
    quantiles = defaultdict(list)
    for category, percentile, count, price in sorted(
        estimates.approx_price_quantiles(products_df).collect()
    ):
        min_rank = bisect_left(prices[category], price) + 1
        max_rank = bisect_right(prices[category], price)
        assert count == len(prices[category])
        assert min_rank <= max_rank
        assert (
            min_rank - count / 100 - 1
            <= count * percentile / 100
            <= max_rank + count / 100 + 1
        )
        quantiles[category].append(price)
    assert quantiles.keys() == prices.keys()
    assert all(
        len(values) == 6 and values == sorted(values) for values in quantiles.values()
    )


@pytest.mark.parametrize(
    "name", ["frequent_listings", "approx_distinct_products", "approx_price_quantiles"]
)
def test_returns_rows_for_edge_case_tables_and_none_for_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    assert QUERIES[name](spark, awkward_dir).collect()
    assert not QUERIES[name](spark, empty_dir).collect()
