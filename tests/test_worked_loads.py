"""Tests for lineage, drift and snipe lifetimes, with hand-computed expected results."""

import pytest

from shelfscout.jobs.landing import StaleReportError, trace_lineage
from shelfscout.jobs.refresh import refresh_warehouse
from shelfscout.plans.drift import compute_load_drift
from shelfscout.plans.lifetimes import (
    find_snipe_episodes,
    estimate_survival_by_category,
)
from shelfscout.plans.marts import select_usd_products
from shelfscout.plans.staging import stage_products
from shelfscout.sources.tables import LISTING_COLUMNS, small_table
from tests import example
from tests.support import timestamp_at, by_key, listing, make_snapshot, table


def test_lineage_traces_product_to_first_top_ranked_record(spark, warehouse, tmp_path):
    header, top_ranked_line, lower_ranked_line, other_product_line, *_ = (
        example.CSV.splitlines()
    )
    (tmp_path / "10.csv").write_text(
        "\n".join([header, top_ranked_line, other_product_line])
    )
    reformatted_line = top_ranked_line.replace("₹800", " 800")
    (tmp_path / "9.csv").write_text(
        "\n".join(
            [
                header,
                lower_ranked_line,
                "",
                '"rejected,\ntwo lines"',
                reformatted_line,
                reformatted_line,
            ]
        )
    )
    refresh_warehouse(warehouse, str(tmp_path))
    trace_lineage(warehouse)
    lineage_df = spark.table("trial_marts.report_lineage")
    columns = [
        "product_id",
        "file_id",
        "record_number",
        "raw_discounted_price",
        "record_count",
        "file_count",
    ]
    assert sorted(lineage_df.select(columns).collect()) == [
        ("a1", 9, 3, " 800", 4, 2),
        ("a2", 10, 2, "₹600", 1, 1),
    ]
    assert by_key(lineage_df)["a1"].source_file.endswith("/9.csv")

    refresh_warehouse(
        warehouse,
        example.write_example_export(tmp_path, rating="5.1", rating_count="101"),
    )
    with pytest.raises(StaleReportError):
        trace_lineage(warehouse)


def test_drift_for_shifted_unchanged_removed_and_new_categories(spark):
    def make_load_rows(load_id, category, prices):
        listings = [
            listing(f"{category}{i}", category=category, discounted_price=price)
            for i, price in enumerate(prices)
        ]
        return [
            (load_id, *[row[column] for column in LISTING_COLUMNS]) for row in listings
        ]

    rows = make_load_rows(
        1, "Home", ["-5", "100", "100", "900000"]
    ) * 2 + make_load_rows(1, "Lost", ["1"])
    rows += make_load_rows(
        3, "Home", ["100", "2000", "900000", "900000", "900001", None]
    ) + make_load_rows(3, "New", [None])
    records_df = small_table(
        spark, rows, f"load int, {' string, '.join(LISTING_COLUMNS)} string"
    )
    loads_df = small_table(spark, [(1,), (3,), (3,), (4,)], "load int")
    drift = {
        row[:3]: row[3:]
        for row in compute_load_drift(
            records_df, loads_df, critical_value=0.8
        ).collect()
    }

    assert len(drift) == 4 * (3 + 2)
    # At ₹100 the empirical CDF is 3/4 for old prices and 1/5 for new; the KS threshold is 0.8 * sqrt(1/5 + 1/4) = 0.537.
    assert drift[3, "Home", "discounted_price_usd"] == (5, 4, 0.55, True)
    assert drift[3, "Home", "rating"] == (6, 4, 0.0, False)
    assert drift[3, "Lost", "rating_count"] == (0, 1, None, None)
    assert drift[3, "New", "discounted_price_usd"] == (0, 0, None, None)
    assert drift[4, "Home", "actual_price_usd"] == (0, 6, None, None)


@pytest.mark.parametrize("large", [False, True])
def test_snipe_episodes_and_survival_estimates(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    above_avg_price = {"discounted_price": "₹801"}
    rows = [
        *[
            make_snapshot(
                day,
                "a",
                timestamp_at(day),
                **(above_avg_price if day in (0, 3) else {}),
            )
            for day in range(7)
        ],
        *[
            make_snapshot(10, "b", timestamp_at(0)),
            make_snapshot(11, "b", timestamp_at(2, 23.9)),
            make_snapshot(12, "b", timestamp_at(2, 23.9), status=None),
        ]
        * 2,
        make_snapshot(20, "c", timestamp_at(5)),
        make_snapshot(21, "c", None, **above_avg_price),
        make_snapshot(30, "d", timestamp_at(0)),
        make_snapshot(31, "d", timestamp_at(9), category="Unknown"),
    ]
    products_df = select_usd_products(
        stage_products(table(spark, "raw_listings", [listing()]))
    )
    episodes_df = find_snipe_episodes(
        table(spark, "listing_snapshots", rows), products_df
    )
    assert sorted(
        episodes_df.select("product_id", "length_days", "ended").collect()
    ) == [
        ("a", 2, False),
        ("a", 2, True),
        ("b", 2, True),
        ("c", 0, False),
        ("d", 9, True),
    ]
    assert sorted(estimate_survival_by_category(episodes_df).collect()) == [
        ("Home", 0, 5, 0, 1, 1.0),
        ("Home", 2, 4, 2, 1, 0.5),
        ("Home", 9, 1, 1, 0, 0.0),
    ]
