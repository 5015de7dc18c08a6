"""Compute results for many dashboard selections (views) in a fixed number of passes over the report."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscout.functions.exact import rounded_percent
from shelfscout.functions.text import matches_pattern
from shelfscout.operators.joins import LookupTable, join_lookup
from shelfscout.plans.dashboard import count_products_by_flag
from shelfscout.plans.queue import PAGE_SIZE, SEARCHED_COLUMNS, build_sourcing_queue
from shelfscout.plans.report import FLAGS

MIN_BLOCK_ROWS = 256

_GROUP_KEYS = ("category", "sourcing_flag")


def match_views_to_groups(report: DataFrame, views: DataFrame) -> DataFrame:
    """Join each view to the (category, flag) groups that match its filters, including their product counts.

    Patterns are evaluated per group rather than per product. Candidate groups are narrowed by an
    equi-join on the flag and, if the category pattern starts with a literal, on its first character.
    """
    view_filters = (
        views.withColumn("business_action_flag", F.explode(F.lit(list(FLAGS))))
        .filter(matches_pattern(F.col("business_action_flag"), F.col("flag_filter")))
        .withColumn("initial", F.regexp_extract("category_filter", "^[^%_]?", 0))
    )
    prefix_keys = F.array_distinct(
        F.array(F.lit(""), F.substring("primary_category", 1, 1))
    )
    return (
        count_products_by_flag(report)
        .withColumn("initial", F.explode(prefix_keys))
        .join(view_filters, ["business_action_flag", "initial"])
        .filter(matches_pattern(F.col("primary_category"), F.col("category_filter")))
    )


def flag_share_pct(report: DataFrame, views: DataFrame) -> DataFrame:
    """Compute each flag's product count and percentage share among the products matching each view's filters."""
    groups = match_views_to_groups(report, views).groupBy(
        "view_id", "business_action_flag"
    )
    view_total = F.sum("product_count").over(Window.partitionBy("view_id"))
    counts = groups.agg(F.sum("product_count").alias("product_count"))
    return counts.withColumn(
        "share_pct", rounded_percent(F.col("product_count"), view_total, 2)
    )


def build_view_pages(
    report: DataFrame, views: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each view's requested page of the filtered and searched queue, with its total match count.

    The queue is sorted once for all views and split into blocks of consecutive positions. Per-block
    match counts identify the blocks that overlap a view's page, and only those are ranked. This avoids
    a full sort per view, even when a view matches every product or requests a large page offset.
    """
    queue = _assign_blocks(build_sourcing_queue(report))
    selections = LookupTable(
        _build_view_selections(report, views, page_size), [*_GROUP_KEYS, "term"]
    )
    page_blocks = _find_page_blocks(
        selections.join(count_matches(queue, selections.table)), page_size
    )
    page_groups = LookupTable(
        page_blocks.join(selections.table, "view_id"), ["block", *_GROUP_KEYS]
    )
    position_in_block = F.row_number().over(
        Window.partitionBy("view_id", "block").orderBy("queue_position")
    )
    return (
        page_groups.join(queue)
        .filter(_matches_search_term())
        .withColumn("view_position", F.col("earlier") + position_in_block)
        .filter((F.col("view_position") - F.col("skipped")).between(1, page_size))
        .select(
            "view_id",
            "view_position",
            "product_id",
            "sourcing_flag",
            "arbitrage_spread",
            "match_count",
        )
    )


def count_matches(rows: DataFrame, selections: DataFrame) -> DataFrame:
    """Count matching queue rows per block, group and search term. An empty term means no search filter.

    Each product is counted once for all views without a term, and checked once per distinct term in its group.
    """
    terms = selections.filter("term <> ''").select(*_GROUP_KEYS, "term").distinct()
    keys = ["block", *_GROUP_KEYS, "term"]
    term_matches = (
        join_lookup(rows, terms, _GROUP_KEYS)
        .filter(_matches_search_term())
        .select(*keys)
    )
    empty_term_matches = rows.withColumn("term", F.lit("")).select(*keys)
    return (
        term_matches.union(empty_term_matches)
        .groupBy(*keys)
        .agg(F.count("*").alias("matches"))
    )


def _assign_blocks(queue: DataFrame) -> DataFrame:
    """Add ``block`` numbers to the queue, and lowercase its searchable columns once rather than per view."""
    block_size = max(math.isqrt(queue.count()), MIN_BLOCK_ROWS)
    lowercase_columns = {
        f"lower_{column}": F.lower(column) for column in SEARCHED_COLUMNS
    }
    return queue.withColumns(
        {"block": F.expr(f"queue_position div {block_size}"), **lowercase_columns}
    )


def _build_view_selections(
    report: DataFrame, views: DataFrame, page_size: int
) -> DataFrame:
    """Return one row per view and matching group, with the search ``term`` and page offset (``skipped``)."""
    return match_views_to_groups(report, views.filter("page_number >= 1")).selectExpr(
        "primary_category AS category",
        "business_action_flag AS sourcing_flag",
        "view_id",
        "lower(coalesce(search_term, '')) AS term",
        f"(page_number - 1L) * {page_size} AS skipped",
    )


def _matches_search_term() -> Column:
    return F.expr(
        " OR ".join(
            [
                "term = ''",
                *[f"contains(lower_{column}, term)" for column in SEARCHED_COLUMNS],
            ]
        )
    )


def _find_page_blocks(matches: DataFrame, page_size: int) -> DataFrame:
    """Find the blocks that overlap each view's page, with its match counts in ``earlier`` blocks and overall."""
    view_window = Window.partitionBy("view_id")
    return (
        matches.groupBy("view_id", "skipped", "block")
        .agg(F.sum("matches").alias("matches"))
        .withColumn("match_count", F.sum("matches").over(view_window))
        .withColumn(
            "earlier",
            F.sum("matches").over(view_window.orderBy("block")) - F.col("matches"),
        )
        .filter(f"earlier + matches > skipped AND earlier < skipped + {page_size}")
        .select("block", "view_id", "earlier", "match_count")
    )
