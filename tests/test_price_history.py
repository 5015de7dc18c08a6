"""Tests for price history analytics, using small snapshot feeds with hand-computed results."""

import datetime
import math
from decimal import Decimal

import pytest

from shelfscout.plans.backtest import backtest_action_flags
from shelfscout.plans.price_history import (
    compute_category_price_index,
    estimate_price_elasticity,
    compute_real_discounts,
)
from shelfscout.plans.report import SNIPE
from tests.support import timestamp_at, by_key, make_snapshot, table


def feed(spark, *observations):
    """Build snapshots from (product ID, day, USD price, overrides) tuples, with sequential IDs and every row duplicated."""
    rows = [
        make_snapshot(
            i,
            product_id,
            timestamp_at(day),
            discounted_price=f"₹{price_usd * 100}",
            **overrides,
        )
        | overrides
        for i, (product_id, day, price_usd, overrides) in enumerate(observations)
    ]
    return table(spark, "listing_snapshots", rows * 2)


def test_real_discounts(spark):
    observations = [
        ("usual", -40, 1, {}),
        ("usual", 0, 9, {}),
        ("usual", 10, 2, {"status": "out_of_stock"}),
    ]
    observations += [("usual", 20, 50, {}), ("usual", 20, 3, {}), ("usual", 30, 5, {})]
    observations += [
        ("equal", 0, 4, {}),
        ("equal", 5, 4, {}),
        ("low", 0, 4, {}),
        ("low", 90, 3, {}),
    ]
    observations += [
        ("new", 0, 4, {}),
        ("gone", 0, 4, {}),
        ("gone", 1, 4, {"status": "delisted"}),
    ]
    assert {
        key: row[3:]
        for key, row in by_key(
            compute_real_discounts(feed(spark, *observations))
        ).items()
    } == {
        "usual": (20, 6, Decimal(3), "below_usual"),
        "equal": (5, 4, Decimal(4), "no_bargain"),
        "low": (30, 4, Decimal(4), "new_low"),
        "new": (0, None, None, "unknown"),
    }


def test_price_index_uses_only_matched_products(spark):
    observations = [
        ("a", 0, 7, {}),
        ("a", 6, 1, {}),
        ("a", 7, 2, {}),
        ("a", 21, 9, {}),
        ("b", 0, 1, {}),
        ("b", 7, 8, {}),
    ]
    observations += [("moved", 0, 1, {"category": "Toys"}), ("moved", 7, 500, {})]
    rows = (
        compute_category_price_index(feed(spark, *observations))
        .filter("primary_category = 'Home'")
        .orderBy("week_start")
        .collect()
    )
    assert [row[2:] for row in rows] == [
        pytest.approx(expected)
        for expected in [(2, 0, None, 100), (3, 2, 4, 400), (1, 0, None, 400)]
    ]


def test_elasticity_matches_maximum_likelihood_estimate(spark):
    def make_observations(product_id, category, *history):
        return [
            (product_id, day, price, {"rating_count": str(count), "category": category})
            for day, price, count in history
        ]

    # Doubling the price cuts both products' rating count growth to a quarter, despite very different base rates.
    observations = make_observations(
        "fast",
        "Elastic",
        (0, 1, 10),
        (1, 1, 410),
        (2, 2, 500),
        (4, 2, 700),
        (5, 2, 600),
    )
    observations += make_observations(
        "slow", "Elastic", (0, 30, 1), (2, 30, 9), (3, 60, 9), (4, 60, 10)
    )
    observations += make_observations("one price", "Elastic", (0, 5, 1), (1, 5, 90))
    observations += make_observations(
        "uneven", "Uneven", (0, 2, 1), (1, 2, 8), (2, 5, 8), (4, 5, 11)
    )
    observations += make_observations(
        "only when dear", "Luxury", (0, 1, 5), (1, 1, 5), (2, 900, 5), (3, 900, 6)
    )
    estimates = by_key(
        estimate_price_elasticity(feed(spark, *observations)), "primary_category"
    )
    assert {key: row[1:] for key, row in estimates.items()} == {
        "Elastic": pytest.approx((2, 4, -2), abs=1e-3),
        "Uneven": pytest.approx((1, 2, math.log(1.5 / 7) / math.log(2.5)), abs=1e-3),
        "Luxury": pytest.approx((1, 2, 10), abs=1e-3),
    }
    assert estimate_price_elasticity(feed(spark)).collect() == []


def test_backtest_has_no_lookahead_bias(spark):
    observations = [
        ("a", 1, 4, {}),
        ("a", 6, 1, {"received_at": timestamp_at(7)}),
        ("a", 7, 3, {}),
    ]
    observations += [
        ("a", 34, 2, {"rating_count": "17", "status": "delisted"}),
        ("a", 35, 99, {}),
        ("unseen", 1, 4, {}),
    ]
    monday = datetime.date(2025, 1, 13)
    assert backtest_action_flags(feed(spark, *observations), monday, 1).collect() == [
        (monday, SNIPE, 2, 1, 1, 0.5, 7)
    ]
