"""Edge-case tests for feed summaries, profiles and comparisons, with hand-computed expected results."""

import datetime
from decimal import Decimal

import pytest

from shelfscout.plans import changes, feed
from shelfscout.plans.marts import select_usd_products
from shelfscout.plans.report import SNIPE, build_product_report
from shelfscout.plans.staging import stage_products
from shelfscout.sources.tables import small_table
from tests.support import timestamp_at, by_key, listing, make_snapshot, table


def make_snapshots_df(spark, *rows):
    return table(spark, "listing_snapshots", rows)


def make_staged_df(spark, *rows):
    return stage_products(table(spark, "raw_listings", rows))


def build_report(spark, *rows):
    return build_product_report(select_usd_products(make_staged_df(spark, *rows)))


def test_freshness_at_two_day_and_one_week_boundaries(spark):
    rows = [
        make_snapshot(1, "a week", timestamp_at(3)),
        make_snapshot(2, "older", timestamp_at(3, hours=-0.01)),
        make_snapshot(3, "two days", timestamp_at(8)),
        make_snapshot(4, "gone", timestamp_at(9), status="delisted")
        | {"received_at": timestamp_at(10)},
        make_snapshot(5, "toy", timestamp_at(8, hours=-0.01), category="Toys"),
    ]
    actual = by_key(
        feed.source_freshness(make_snapshots_df(spark, *rows)), "primary_category"
    )
    assert {
        key: (row.product_count, row.stale_count, row.is_fresh)
        for key, row in actual.items()
    } == {
        "Home": (3, 1, True),
        "Toys": (1, 0, False),
    }


def test_review_velocity_requires_full_week_and_ties_share_rank(spark):
    days_and_gain = {
        "week": (7, 14),
        "fortnight": (14, 28),
        "falling": (7, -7),
        "brief": (6.99, 900),
    }
    rows = [
        make_snapshot(0, product_id, timestamp_at(0)) for product_id in days_and_gain
    ]
    rows += [
        make_snapshot(1, product_id, timestamp_at(days), rating_count=str(10 + gain))
        for product_id, (days, gain) in days_and_gain.items()
    ]
    actual = by_key(feed.compute_review_velocity(make_snapshots_df(spark, *rows)))
    assert {
        key: (row.daily_gain, row.category_rank) for key, row in actual.items()
    } == {
        "week": (2, 1),
        "fortnight": (2, 1),
        "falling": (-1, 3),
    }


def test_volatility_deduplicates_snapshots_and_ignores_null_sellers(spark):
    observations = [
        ("₹100", 1, "active"),
        ("₹300", None, "out_of_stock"),
        ("₹300", 2, "active"),
        ("₹100", 1, None),
    ]
    rows = [
        make_snapshot(day, "a", timestamp_at(day), discounted_price=price)
        | {"seller_id": seller_id, "status": status}
        for day, (price, seller_id, status) in enumerate(observations)
    ]
    actual = feed.compute_listing_volatility(
        make_snapshots_df(
            spark, *rows, *rows, make_snapshot(9, "seen once", timestamp_at(0))
        )
    ).collect()
    assert [tuple(row) for row in actual] == [
        pytest.approx(("a", 4, 2, 1, 2, 0.5, 0.25))
    ]


def test_history_adds_version_only_when_tracked_columns_change(spark):
    rows = [
        make_snapshot(1, "a", timestamp_at(0)),
        make_snapshot(2, "a", timestamp_at(1), rating="1"),
        make_snapshot(3, "a", timestamp_at(2), discounted_price="₹1"),
    ]
    rows += [
        make_snapshot(4, "a", timestamp_at(2), discounted_price="₹500"),
        make_snapshot(5, "a", timestamp_at(3)),
        make_snapshot(6, "a", None),
    ]
    history_df = feed.build_product_history(make_snapshots_df(spark, *rows))
    valid_days_expr = "(unix_seconds(valid_to) - unix_seconds(valid_from)) div 86400"
    assert sorted(
        history_df.selectExpr(
            "version_number", "discounted_price_usd", valid_days_expr, "is_current"
        ).collect()
    ) == [
        (1, 8, 2, False),
        (2, 5, 1, False),
        (3, 8, None, True),
    ]


def test_change_types(spark):
    before_df = make_staged_df(
        spark, listing("same", product_name=None), listing("renamed"), listing(None)
    )
    after_df = make_staged_df(
        spark,
        listing("same", product_name=None),
        listing("renamed", product_name=None),
        listing(None),
        listing("new"),
    )
    assert dict(
        changes.with_change_type(before_df, after_df)
        .select("product_id", "change_type")
        .collect()
    ) == {
        "same": "unchanged",
        "renamed": "updated",
        None: "unchanged",
        "new": "inserted",
    }


def test_flag_changes_include_cause(spark):
    before_df = build_report(
        spark,
        listing("still"),
        listing("cut"),
        listing("toy", category="Toys"),
        listing("dear", category="Toys"),
    )
    after_df = build_report(
        spark,
        listing("still"),
        listing("cut", discounted_price="₹400"),
        listing("toy", category="Toys"),
        listing("dear", category="Toys", discounted_price="₹900"),
        listing("new", category="Garden"),
    )
    actual = dict(
        changes.detect_flag_changes(before_df, after_df)
        .select("product_id", "cause")
        .collect()
    )
    assert actual == {"still": "benchmarks", "dear": "own_values", "new": "new"}


def test_report_differences(spark):
    def make_listing_in_own_category(product_id, **overrides):
        return listing(product_id, category=product_id, **overrides)

    dev_df = build_report(
        spark,
        make_listing_in_own_category("same"),
        make_listing_in_own_category("dev"),
        make_listing_in_own_category("price"),
        make_listing_in_own_category("flag"),
    )
    prod_df = build_report(
        spark,
        make_listing_in_own_category("same"),
        make_listing_in_own_category("prod"),
        make_listing_in_own_category("price", discounted_price="₹801"),
        make_listing_in_own_category("flag", discounted_price=None),
    )
    actual = by_key(changes.diff_reports(dev_df, prod_df))
    assert {key: row.difference for key, row in actual.items()} == {
        "dev": "only_dev",
        "prod": "only_prod",
        "price": "price",
        "flag": "flag",
    }
    assert actual["price"][2:] == (SNIPE, SNIPE, Decimal(8), Decimal("8.01"))


def test_transitions_do_not_span_missing_week(spark):
    week_1, week_2, week_4 = (datetime.date(2025, 1, day) for day in (6, 13, 27))
    rows = [
        ("a", week_1, "x"),
        ("a", week_2, "y"),
        ("a", week_4, "y"),
        ("b", week_1, "x"),
    ]
    weekly_df = small_table(
        spark, rows, "product_id string, week_start date, business_action_flag string"
    )
    assert set(changes.count_weekly_transitions(weekly_df).collect()) == {
        (week_1, None, "x", 2),
        (week_2, "x", "y", 1),
        (week_4, None, "y", 1),
    }
