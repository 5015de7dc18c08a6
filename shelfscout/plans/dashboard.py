"""Queries over the product report for the dashboard's tiles, charts and filter lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscout.functions.text import MATCH_ALL, matches_pattern
from shelfscout.operators.ordering import number_few_rows, sort_summary
from shelfscout.plans.report import AVERAGE, GEM, LIQUIDATING, SNIPE, TRAP

_TILE_FLAGS = {
    "total_risky_products": TRAP,
    "arbitrage_snipes": SNIPE,
    "potential_gems": GEM,
    "liquidating_products": LIQUIDATING,
}
_MATRIX_COLUMNS = {
    "snipes": SNIPE,
    "gems": GEM,
    "traps": TRAP,
    "liquidating": LIQUIDATING,
    "average_products": AVERAGE,
}


def _count_flags(flags_by_alias: dict[str, str]) -> list[Column]:
    flag = F.col("business_action_flag")
    return [
        F.sum(flag.eqNullSafe(value).cast("bigint")).alias(name)
        for name, value in flags_by_alias.items()
    ]


def filter_products(
    report: DataFrame, category: str | None = MATCH_ALL, flag: str | None = MATCH_ALL
) -> DataFrame:
    """Filter products by category and flag patterns. Labels are not recomputed for the filtered subset."""
    return report.filter(
        matches_pattern(F.col("primary_category"), category)
        & matches_pattern(F.col("business_action_flag"), flag)
    )


def filter_flagged_products(report: DataFrame) -> DataFrame:
    """Return the products with a non-null action flag."""
    return report.filter(F.col("business_action_flag").isNotNull())


def total_metrics(report: DataFrame) -> DataFrame:
    """Return one row with the trap, snipe, gem and liquidating product counts, which are null for an empty report."""
    return report.agg(*_count_flags(_TILE_FLAGS))


def count_products_by_flag(report: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count products per category and flag."""
    grouped = filter_flagged_products(report).groupBy(
        *within, "primary_category", "business_action_flag"
    )
    return grouped.agg(F.count("*").alias("product_count"))


def with_category_totals(counts: DataFrame) -> DataFrame:
    """Add category totals to :func:`count_products_by_flag` output. The window is safe: at most five rows per category."""
    total = F.sum("product_count").over(Window.partitionBy("primary_category"))
    return counts.withColumn("total_category_products", total)


def action_flags_by_category(report: DataFrame) -> DataFrame:
    """Return product counts per category and flag, largest categories first."""
    order = [
        F.desc("total_category_products"),
        F.desc("product_count"),
        F.asc("primary_category"),
        F.asc("business_action_flag"),
    ]
    return sort_summary(with_category_totals(count_products_by_flag(report)), order)


def category_flag_matrix(report: DataFrame) -> DataFrame:
    """Pivot product counts to one row per category and one column per flag."""
    return report.groupBy("primary_category").agg(*_count_flags(_MATRIX_COLUMNS))


def list_primary_categories(report: DataFrame) -> DataFrame:
    """Return the sorted distinct categories for the dashboard filter."""
    return sort_summary(
        report.select("primary_category").distinct(),
        [F.asc_nulls_last("primary_category")],
    )


def list_business_action_flags(report: DataFrame) -> DataFrame:
    """Return the sorted distinct flags for the dashboard filter. There are at most five."""
    flags = filter_flagged_products(report).select("business_action_flag").distinct()
    return number_few_rows(flags, [F.asc("business_action_flag")], "sort_position")


def business_action_flag_share(report: DataFrame) -> DataFrame:
    """Return the product count per flag as (name, value), largest first."""
    counts = report.groupBy(F.col("business_action_flag").alias("name")).agg(
        F.count("*").alias("value")
    )
    return number_few_rows(
        counts, [F.desc("value"), F.asc_nulls_last("name")], "sort_position"
    )
