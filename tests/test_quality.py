"""Tests that data quality rules pass on clean rows and detect each synthetic violation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfscout.plans import marts
from shelfscout.plans.quality import RULES, quality_report, with_rule_violations
from shelfscout.plans.staging import parse_listings, stage_products
from shelfscout.sources.scratch import materialize
from tests import example
from tests.support import listing, table

PRICE_COLUMNS = [
    "actual_price_inr",
    "actual_price_usd",
    "discounted_price_inr",
    "discounted_price_usd",
]


@pytest.fixture(scope="module")
def clean(spark):
    staged_df = materialize(
        stage_products(table(spark, "raw_listings", example.rows()))
    )
    return {
        "stg_products": staged_df,
        "dim_products": marts.dim_products(staged_df),
        "fct_product_metrics": marts.fct_product_metrics(staged_df),
    }


def failures(tables):
    results = quality_report(tables).collect()
    assert len(results) == 36
    assert all(row.passed == (row.failures == 0) for row in results)
    return {row[:3]: row.failures for row in results if not row.passed}


def test_rule_counts_by_kind():
    counts_by_kind = Counter(rule.kind for rules in RULES.values() for rule in rules)
    assert counts_by_kind == {
        "not_null": 20,
        "expression": 8,
        "range": 5,
        "unique": 2,
        "relationship": 1,
    }


def test_clean_tables_pass(clean):
    assert failures(clean) == {}


def test_reports_all_violations_in_stored_tables(clean):
    dimension_df = clean["dim_products"]
    is_a2 = F.col("product_id") == "a2"
    duplicate_df = dimension_df.filter(is_a2)
    invalid_tables = clean | {
        "stg_products": clean["stg_products"].withColumn(
            "primary_category", F.when(~is_a2, "Audio")
        ),
        "dim_products": dimension_df.filter("product_id <> 'a3'")
        .union(duplicate_df)
        .union(duplicate_df),
    }
    assert failures(invalid_tables) == {
        ("stg_products", "primary_category", "not_null"): 1,
        ("dim_products", "product_id", "unique"): 1,
        ("fct_product_metrics", "product_id", "relationship"): 1,
    }


def test_invalid_listings_violate_exactly_the_expected_rules(spark):
    cases = [
        (listing(), []),
        (
            listing(
                category=None,
                rating="n/a",
                rating_count=None,
                discounted_price="₹1,000",
            ),
            [],
        ),
        (listing(None), ["product_id:not_null"]),
        (listing(product_name=None), ["product_name:not_null"]),
        (listing(rating="5.1"), ["rating:range"]),
        (listing(rating_count="-1"), ["rating_count:range"]),
        (listing(discount_percentage="120%"), ["discount_percentage:range"]),
        (
            listing(actual_price="$10"),
            [f"{column}:not_null" for column in PRICE_COLUMNS[:2]],
        ),
        (
            listing(discounted_price="₹1,500"),
            [f"{column}:expression" for column in PRICE_COLUMNS],
        ),
        (
            listing(discounted_price="-₹1"),
            [f"{column}:expression" for column in PRICE_COLUMNS[2:]],
        ),
    ]
    validated_df = with_rule_violations(
        parse_listings(table(spark, "raw_listings", [row for row, _ in cases]))
    )
    assert [row.broken_rules for row in validated_df.collect()] == [
        ",".join(rules) or None for _, rules in cases
    ]
