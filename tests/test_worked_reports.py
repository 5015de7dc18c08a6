"""Edge-case tests for rollups, profiles and rankings, with hand-computed expected results."""

from decimal import Decimal

import pytest

from shelfscout.plans.report import AVERAGE, GEM, SNIPE
from shelfscout.queries.index import QUERIES
from tests.awkward import write_tables
from tests.support import timestamp_at, listing, make_snapshot

# The average discounted price is $6 for Home, $2 for Home|Cables and $10 for Home|Lamps. All list prices are $10.
HOME_LISTINGS = [
    listing("cheap cable", category="Home|Cables|USB", discounted_price="₹100"),
    listing("dear cable", category="Home|Cables|", discounted_price="₹300"),
    listing("lamp", category="Home|Lamps", discounted_price="₹1,000"),
    listing("other lamp", category="Home|Lamps", discounted_price="₹1,000"),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, *columns, **tables):
        rows = (
            QUERIES[query_name](spark, write_tables(tmp_path, tables))
            .select(*columns or "*")
            .collect()
        )
        assert len(set(rows)) == len(rows)
        return {tuple(row) for row in rows}

    return run_query


def test_subcategory_flag_can_differ_from_category_flag(run):
    columns = (
        "product_id",
        "peer_avg_discounted_price",
        "subcategory_flag",
        "business_action_flag",
    )
    assert run("subcategory_action_flags", *columns, raw_listings=HOME_LISTINGS) == {
        ("cheap cable", 2, SNIPE, SNIPE),
        ("dear cable", 2, AVERAGE, SNIPE),
        ("lamp", 10, SNIPE, AVERAGE),
        ("other lamp", 10, SNIPE, AVERAGE),
    }


def test_category_tree_keeps_empty_levels(run):
    rows = [*HOME_LISTINGS, listing("lost", category=None, discounted_price=None)]
    assert run("category_tree_rollup", raw_listings=rows) == {
        ("Home", 1, 4, 2, 4, 6),
        ("Home|Cables", 2, 2, 2, 4, 2),
        ("Home|Cables|USB", 3, 1, 1, 4, 1),
        ("Home|Cables|", 3, 1, 1, 4, 3),
        ("Home|Lamps", 2, 2, 0, 4, 10),
        ("Uncategorized", 1, 1, 0, 4, None),
    }


def test_cube_distinguishes_category_named_all_from_total(run):
    cube_rows = run(
        "segment_cube",
        raw_listings=[
            *HOME_LISTINGS,
            listing("odd", category="All", discounted_price="₹1,100"),
        ],
    )
    assert {row for row in cube_rows if row[0] in (3, 7)} == {
        (3, "Home", "All", "All", 4, 40, 16),
        (3, "All", "All", "All", 1, 10, -1),
        (7, "All", "All", "All", 5, 50, 15),
    }
    assert [
        sum(row[4] for row in cube_rows if row[0] == grouping_id)
        for grouping_id in range(8)
    ] == [5] * 8


def test_flag_matrix_fills_missing_flags_with_zero(run):
    assert run("category_flag_matrix", raw_listings=HOME_LISTINGS) == {
        ("Home", 2, 0, 0, 0, 2)
    }


def test_flag_shares_round_half_up_and_may_not_sum_to_100(run):
    rows = [
        listing("snipe", rating_count="99"),
        *(listing(f"gem{i}") for i in range(31)),
    ]
    views = [
        {"view_id": 1, "category_filter": "H_me", "flag_filter": "%"},
        {"view_id": 2, "flag_filter": "%"},
    ]
    assert run("flag_share_pct", raw_listings=rows, dashboard_views=views) == {
        (1, SNIPE, 1, 3.13),
        (1, GEM, 31, 96.88),
    }


def test_top_opportunities_are_limited_to_ten_despite_ties(run):
    rows = [listing(f"p{i:02}") for i in range(12)] + [
        listing("z", actual_price="₹1,001")
    ]
    rows.append(listing("no margin", category="Toys", actual_price="₹800"))
    assert run(
        "top_opportunities_per_category",
        "category_rank",
        "product_id",
        raw_listings=rows,
    ) == {
        (1, "z"),
        *((i + 2, f"p{i:02}") for i in range(9)),
    }


def test_discount_mismatch_tolerates_exactly_one_percentage_point(run):
    rows = [
        listing(stated_pct, discount_percentage=stated_pct)
        for stated_pct in ("21%", "19%", "21.01%", "-5%", "none")
    ]
    assert run(
        "stated_discount_mismatch",
        "product_id",
        "computed_pct",
        "direction",
        raw_listings=rows,
    ) == {
        ("21.01%", 20, "overstated"),
        ("-5%", 20, "understated"),
    }


def test_duplicate_conflicts_compare_parsed_values(run):
    rows = [
        listing("same"),
        listing("same", actual_price="1000"),
        listing("a"),
        listing("a"),
    ]
    rows += [
        listing("a", discounted_price=None),
        listing("a", category="Toys", discounted_price="₹50", rating_count="9"),
    ]
    assert run("duplicate_conflicts", raw_listings=rows) == {
        ("a", 4, 3, 2, Decimal("0.5"), 8, 2)
    }


def test_column_profiles_infer_narrowest_type(run):
    values_by_column = {
        "rating_count": [" -7 ", "9" * 18, None],
        "rating": ["4", "4.5", "4"],
        "product_id": ["9" * 19, "", "é"],
    }
    rows = [
        dict(zip(values_by_column, row, strict=True))
        for row in zip(*values_by_column.values(), strict=True)
    ]
    assert run("profile_raw_columns", raw_listings=rows) >= {
        ("rating_count", 1, 2, 18, 2, 2, "bigint"),
        ("rating", 0, 2, 3, 2, 3, "double"),
        ("product_id", 0, 3, 19, 0, 0, "string"),
        ("category", 3, 0, None, 0, 0, "string"),
    }


def test_seller_scorecard_credits_all_sellers_tied_for_lowest_price(run):
    offers = [
        (1, "a", 5, "active"),
        (1, "a", 9, "out_of_stock"),
        (2, "a", 5, "active"),
        (3, "a", 6, "active"),
        (3, "b", 1, None),
    ]
    rows = [
        make_snapshot(
            snapshot_id,
            product_id,
            timestamp_at(snapshot_id),
            discounted_price=str(price),
        )
        | {"seller_id": seller_id, "status": status}
        for snapshot_id, (seller_id, product_id, price, status) in enumerate(offers)
    ]
    assert run("seller_scorecard", listing_snapshots=rows * 2) == {
        (1, 2, 1, 0.5, 1, 1),
        (2, 1, 1, 0, 1, 1),
        (3, 2, 2, 0, 1, 0),
    }
