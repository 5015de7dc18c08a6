"""Tests for dashboard tiles, filters, the sourcing queue and its exports."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfscout.functions.text import format_dollars, format_percent, matches_pattern
from shelfscout.jobs import publish
from shelfscout.plans import dashboard, queue, views
from shelfscout.plans.report import AVERAGE, GEM, LIQUIDATING, SNIPE, TRAP
from shelfscout.sources.csv_exports import read_csv
from shelfscout.sources.tables import small_table
from tests import example
from tests.support import assert_same_rows, by_key, table


def get_ids_in_queue_order(queue_df):
    return [row.product_id for row in queue_df.orderBy("queue_position").collect()]


def test_total_metrics(example_report):
    assert dashboard.total_metrics(example_report).first() == (1, 3, 1, 2)
    assert dashboard.total_metrics(
        example_report.filter("product_id = 'h1'")
    ).first() == (0, 0, 0, 0)
    assert dashboard.total_metrics(example_report.limit(0)).collect() == [
        (None, None, None, None)
    ]


def test_summaries_are_sorted_and_exclude_null_flags(example_report):
    report_df = example_report.replace(TRAP, None)
    assert [
        row[:3] for row in dashboard.action_flags_by_category(report_df).collect()
    ] == [
        ("Audio", SNIPE, 2),
        ("Audio", AVERAGE, 1),
        ("Audio", LIQUIDATING, 1),
        ("Audio", GEM, 1),
        ("Home", AVERAGE, 1),
        ("Home", LIQUIDATING, 1),
        ("Uncategorized", SNIPE, 1),
    ]
    assert dashboard.list_business_action_flags(report_df).collect() == [
        (AVERAGE, 1),
        (LIQUIDATING, 2),
        (GEM, 3),
        (SNIPE, 4),
    ]


@pytest.mark.parametrize(
    ("pattern", "matched"),
    [
        ("%", {"Home", "home", "Kids'", "a\\b", "a\nb", ""}),
        ("Home", {"Home"}),
        ("_ome", {"Home", "home"}),
        ("Kids'", {"Kids'"}),
        ("a\\b", {"a\\b"}),
        ("a_b", {"a\\b", "a\nb"}),
        ("%\\", set()),
        ("' OR '1'='1", set()),
        (None, set()),
    ],
)
def test_only_percent_and_underscore_are_wildcards(spark, pattern, matched):
    df = small_table(
        spark,
        [(text,) for text in ("Home", "home", "Kids'", "a\\b", "a\nb", "", None)],
        "text string",
    )
    for pattern_arg in (pattern, F.lit(pattern).cast("string")):
        assert {
            row.text
            for row in df.filter(matches_pattern(F.col("text"), pattern_arg)).collect()
        } == matched


def test_queue_order(example_report):
    assert (
        get_ids_in_queue_order(queue.build_sourcing_queue(example_report))
        == example.QUEUE_ORDER
    )


@pytest.mark.parametrize("rows_in_one_task", [1000, 0])
def test_pagination_covers_entire_queue(example_report, monkeypatch, rows_in_one_task):
    monkeypatch.setattr(queue, "MAX_ROWS_IN_ONE_TASK", rows_in_one_task)
    pages = [
        get_ids_in_queue_order(queue.get_queue_page(example_report, page, size=5))
        for page in (1, 2, 3)
    ]
    assert pages == [example.QUEUE_ORDER[:5], example.QUEUE_ORDER[5:], []]
    with pytest.raises(ValueError, match="from 1"):
        queue.get_queue_page(example_report, 0)


def test_search_ignores_case_and_keeps_positions(example_report):
    queue_df = queue.build_sourcing_queue(example_report)
    assert [
        row[:2] for row in queue.search_queue(queue_df, "HIDDEN gem").collect()
    ] == [(4, "a2")]
    assert get_ids_in_queue_order(queue.search_queue(queue_df, '12"')) == ["a3"]
    assert get_ids_in_queue_order(queue.search_queue(queue_df, "%")) == []
    assert (
        get_ids_in_queue_order(queue.search_queue(queue_df, None))
        == example.QUEUE_ORDER
    )


def test_display_formats(spark):
    cases = {
        "0.125": ("$0.13", "12.5%"),
        "-0.0004": ("$0.00", "0.0%"),
        "-7": ("-$7.00", "-700.0%"),
        "1234.5": ("$1,234.50", "123450.0%"),
    }
    df = small_table(
        spark,
        [(text, Decimal(text)) for text in cases],
        "text string, amount decimal(13,4)",
    )
    formatted_rows = df.select(
        "text", format_dollars("amount"), format_percent("amount")
    ).collect()
    assert {
        text: (dollars, percent) for text, dollars, percent in formatted_rows
    } == cases


def test_csv_export_round_trips(spark, example_report, tmp_path):
    formatted_df = queue.format_queue(queue.build_sourcing_queue(example_report))
    actual_df = read_csv(spark, publish.export_csv(formatted_df, str(tmp_path)))
    assert_same_rows(
        actual_df,
        formatted_df.select(
            [F.col(name).cast("string") for name in formatted_df.columns]
        ),
    )


def test_page_can_span_multiple_queue_blocks(spark, example_report, monkeypatch):
    monkeypatch.setattr(views, "MIN_BLOCK_ROWS", 1)
    view_filters = [
        {"view_id": 1, "category_filter": "%", "flag_filter": "%", "page_number": 2},
        {
            "view_id": 2,
            "category_filter": "A%",
            "flag_filter": "%",
            "search_term": "R",
            "page_number": 1,
        },
    ]
    pages_df = views.build_view_pages(
        example_report, table(spark, "dashboard_views", view_filters), page_size=4
    )
    assert sorted(
        pages_df.select(
            "view_id", "view_position", "product_id", "match_count"
        ).collect()
    ) == [
        *[
            (1, position, product_id, 9)
            for position, product_id in enumerate(["a4", "h2", "a3", "a5"], start=5)
        ],
        *[
            (2, position, product_id, 4)
            for position, product_id in enumerate(["a1", "a6", "a3", "a5"], start=1)
        ],
    ]


def test_republish_overwrites_all_results_and_filters_only_lower_panels(
    spark, example_report, tmp_path
):
    publish.publish_dashboard(example_report, str(tmp_path))
    results = publish.publish_dashboard(example_report, str(tmp_path), category="Home")
    assert len(results) == 7
    assert results["total_metrics"].first() == (1, 3, 1, 2)
    assert get_ids_in_queue_order(
        publish.read_extract(spark, f"{tmp_path}/actionable_sourcing_queue")
    ) == ["h2", "h1"]
    assert by_key(results["business_action_flag_share"], "name").keys() == {
        AVERAGE,
        LIQUIDATING,
    }


def test_duplicate_view_filters_do_not_inflate_match_counts(spark, example_report):
    queue_df = views._assign_blocks(queue.build_sourcing_queue(example_report))
    groups_df = queue_df.select("category", "sourcing_flag").distinct()
    filters_df = groups_df.withColumn("term", F.explode(F.lit([""] * 50 + ["a"] * 50)))
    match_counts = dict(
        views.count_matches(queue_df, filters_df)
        .groupBy("term")
        .sum("matches")
        .collect()
    )
    assert match_counts == {
        "": queue_df.count(),
        "a": queue.search_queue(queue_df, "a").count(),
    }
