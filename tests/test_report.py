"""Tests for staging and the product report, checked against hand-computed results."""

from decimal import Decimal

import pytest

from shelfscout.plans import marts
from shelfscout.plans.benchmarks import compute_category_benchmarks
from shelfscout.plans.report import (
    AVERAGE,
    GEM,
    LIQUIDATING,
    SNIPE,
    TRAP,
    build_product_report,
)
from shelfscout.plans.sourcing import compute_target_prices
from shelfscout.plans.staging import stage_products
from shelfscout.queries import inputs
from tests import example
from tests.support import assert_same_rows, by_key, listing, table


def make_staged_df(spark, rows, **options):
    return stage_products(table(spark, "raw_listings", rows), **options)


def build_report_by_key(spark, rows):
    return by_key(
        build_product_report(marts.select_usd_products(make_staged_df(spark, rows)))
    )


def test_labels_and_deltas(example_report):
    columns = ["category_product_segment", "pricing_segment", "business_action_flag"]
    columns += ["rating_delta", "volume_pct_delta", "item_discount_pct"]
    assert {
        key: row[1:]
        for key, row in by_key(example_report.select("product_id", *columns)).items()
    } == {
        "a1": ("High R / High Qty", "Deep Discount Product", SNIPE, 0.6, 100.0, 60.0),
        "a2": ("High R / Low Qty", "Deep Discount Product", GEM, 0.7, -90.0, 40.0),
        "a3": ("Low R / High Qty", "Premium Price Product", TRAP, -0.7, 80.0, 10.0),
        "a4": (
            "Low R / Low Qty",
            "Deep Discount Product",
            LIQUIDATING,
            -0.4,
            -90.0,
            70.0,
        ),
        # The rating count equals the category mean, so a5 is "High Qty" but is not flagged as TRAP.
        "a5": ("Low R / High Qty", "Premium Price Product", AVERAGE, -0.2, 0.0, 10.0),
        "a6": ("High R / High Qty", "Deep Discount Product", SNIPE, 0.0, 0.0, 2.0),
        "h1": ("High R / High Qty", "Average Market Value", AVERAGE, 2.0, 100.0, 10.0),
        "h2": (
            "Low R / Low Qty",
            "Deep Discount Product",
            LIQUIDATING,
            -2.0,
            -100.0,
            50.0,
        ),
        "u1": ("High R / High Qty", "Deep Discount Product", SNIPE, 0.0, None, None),
    }


def test_category_benchmarks(example_report):
    assert sorted(compute_category_benchmarks(example_report).collect()) == [
        ("Audio", 6, 3.9, 1000.0, 25.0, 19.6, 21.6),
        ("Home", 2, 2.0, 5.0, 10.0, 7.0, 30.0),
        ("Uncategorized", 1, 0.0, 0.0, 0.0, 0.0, None),
    ]


def test_rating_counts_rank_numerically_unless_rank_by_is_text(spark):
    assert by_key(make_staged_df(spark, example.rows()))["a1"].rating_count == 2000
    assert (
        by_key(make_staged_df(spark, example.rows(), rank_by="text"))["a1"].rating_count
        == 950
    )
    with pytest.raises(ValueError, match="rank_by"):
        make_staged_df(spark, [], rank_by="size")


def test_deduplication_keeps_one_whole_row_on_ties_and_groups_null_ids(spark):
    rows = [
        listing("p", discounted_price=None, product_name="no price"),
        listing("p", discounted_price="₹700", rating="4.9", product_name="a"),
        listing("p", discounted_price="₹700", rating="4.1", product_name="b"),
        listing(None, rating_count="1"),
        listing(None, rating_count="2"),
        listing("P"),
    ]
    products = by_key(make_staged_df(spark, rows))
    assert products.keys() == {"p", "P", None}
    assert (products["p"].product_name, products["p"].rating) == ("b", Decimal("4.1"))
    assert products[None].rating_count == 2


def test_identical_ratings_compare_equal_to_category_mean(spark):
    products = build_report_by_key(
        spark, [listing(key, rating="3.7") for key in "abc"]
    ).values()
    assert {
        (row.avg_rating_by_category, row.business_action_flag) for row in products
    } == {(3.7, SNIPE)}


def test_null_prices_are_excluded_from_means_and_match_no_rule(spark):
    products = build_report_by_key(
        spark,
        [
            listing("a", discounted_price=None),
            listing("b", actual_price="ask"),
            listing(None),
        ],
    )
    assert products.keys() == {"a", "b"}
    assert (products["a"].pricing_segment, products["a"].business_action_flag) == (
        "Average Market Value",
        AVERAGE,
    )
    assert (
        products["b"].item_discount_pct,
        products["b"].category_avg_discount_pct,
    ) == (None, 20.0)


def test_action_flag_changes_exactly_at_target_price(spark):
    peer_listings = [
        listing(key, discounted_price=price)
        for key, price in (("a", "₹100"), ("b", "₹100"), ("c", "₹100.02"))
    ]
    products_df = marts.select_usd_products(
        make_staged_df(
            spark, [*peer_listings, listing("dear", discounted_price="₹400")]
        )
    )
    assert compute_target_prices(products_df).collect() == [
        ("dear", "Home", 4, 1, 75.0, SNIPE)
    ]
    for price, expected_flag in (("₹100.00", SNIPE), ("₹100.01", AVERAGE)):
        assert (
            build_report_by_key(
                spark, [*peer_listings, listing("dear", discounted_price=price)]
            )["dear"].business_action_flag
            == expected_flag
        )


def test_fact_to_dimension_join_drops_unmatched_products(spark):
    products_df = make_staged_df(
        spark, [listing("a"), listing("b"), listing("c"), listing(None)]
    )
    fact_df = marts.fct_product_metrics(products_df).filter(
        "product_id IS DISTINCT FROM 'a'"
    )
    dimension_df = marts.dim_products(products_df).filter(
        "product_id IS DISTINCT FROM 'b'"
    )
    assert by_key(marts.join_star(fact_df, dimension_df)).keys() == {"c"}


def test_report_is_invariant_to_row_order_partitioning_and_duplicates(
    spark, awkward_dir
):
    raw_df = inputs.raw_listings(spark, awkward_dir)
    reports = [
        build_product_report(marts.select_usd_products(stage_products(df)))
        for df in (raw_df, raw_df.union(raw_df).repartition(7))
    ]
    assert_same_rows(*reports)
