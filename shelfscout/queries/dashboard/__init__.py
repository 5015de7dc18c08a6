"""Dashboard queries: KPI tiles, charts, filter options and the sourcing queue."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.jobs import publish
from shelfscout.operators import ordering
from shelfscout.plans import dashboard, queue, views
from shelfscout.plans.marts import select_usd_products
from shelfscout.queries import inputs
from shelfscout.sources.scratch import scratch_folder
from shelfscout.sources.tables import read_table

# SQL expression for the product count per row of each published result. The two filter option lists have no count.
_PRODUCT_COUNT_EXPRESSIONS = {
    "total_metrics": "total_risky_products + arbitrage_snipes + potential_gems + liquidating_products",
    "action_flags_by_category": "product_count",
    "business_action_flag_share": "value",
    "filter_products": "1",
    "actionable_sourcing_queue": "1",
}


def total_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPI tiles: counts of risky products, snipes, gems and liquidating products."""
    return dashboard.total_metrics(inputs.load_report(spark, data_dir, names=False))


def action_flags_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per category and flag, with category totals, sorted for the chart."""
    return dashboard.action_flags_by_category(
        inputs.load_report(spark, data_dir, names=False)
    )


def category_flag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot product counts to one row per category and one column per flag for the stacked chart."""
    return dashboard.category_flag_matrix(
        inputs.load_report(spark, data_dir, names=False)
    )


def primary_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted options for the category filter. No benchmarks are needed to compute them."""
    return dashboard.list_primary_categories(
        select_usd_products(inputs.load_staged_products(spark, data_dir))
    )


def business_action_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted options for the flag filter."""
    return dashboard.list_business_action_flags(
        inputs.load_report(spark, data_dir, names=False)
    )


def filter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the report to snipes and gems in categories that start with 'Home'."""
    category = "Home%"
    return dashboard.filter_products(
        inputs.load_report(spark, data_dir, category=category), category, flag="P%"
    )


def business_action_flag_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 'Sound&Vision' products per flag for the share chart, in descending order."""
    return dashboard.business_action_flag_share(
        inputs.load_report(spark, data_dir, names=False, category="Sound&Vision")
    )


def actionable_sourcing_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products for sourcing: snipes, then gems, then the rest, each by descending discount."""
    return queue.build_sourcing_queue(inputs.load_report(spark, data_dir))


def search_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue rows that contain 'édition', ignoring case."""
    return queue.search_queue(actionable_sourcing_queue(spark, data_dir), "édition")


def queue_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the third page of the queue."""
    return queue.get_queue_page(inputs.load_report(spark, data_dir), page=3)


def format_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the queue for display, export it to a directory of CSV files and return it."""
    formatted = queue.format_queue(actionable_sourcing_queue(spark, data_dir))
    publish.export_csv(formatted, scratch_folder(spark, "queue-csv"))
    return formatted


def top_opportunities_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten snipes and gems per category by USD margin."""
    return queue.find_top_opportunities(
        inputs.load_report(spark, data_dir, names=False)
    )


def flag_share_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flag's percentage share of the filtered products for every dashboard view."""
    dashboard_views = read_table(spark, data_dir, "dashboard_views")
    return views.flag_share_pct(
        inputs.load_report(spark, data_dir, names=False), dashboard_views
    )


def serve_dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested queue page for every dashboard view, applying its filters and search term."""
    return views.build_view_pages(
        inputs.load_report(spark, data_dir),
        read_table(spark, data_dir, "dashboard_views"),
    )


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all seven dashboard results from one extract and return the row and product counts of each."""
    results = publish.publish_dashboard(
        inputs.load_report(spark, data_dir), scratch_folder(spark, "dashboard")
    )
    return reduce(
        DataFrame.union, [_summarize_result(name, df) for name, df in results.items()]
    )


def _summarize_result(name: str, rows: DataFrame) -> DataFrame:
    total_expr = (
        f"coalesce(sum({_PRODUCT_COUNT_EXPRESSIONS[name]}), 0)"
        if name in _PRODUCT_COUNT_EXPRESSIONS
        else "bigint(NULL)"
    )
    return rows.selectExpr(
        f"'{name}' AS result_name",
        "count(*) AS row_count",
        f"{total_expr} AS product_total",
    )


def flagged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged products in the report. Only these are counted in the charts."""
    flagged = dashboard.filter_flagged_products(
        inputs.load_report(spark, data_dir, names=False)
    )
    return flagged.select("product_id", "primary_category", "business_action_flag")


def queue_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten queue columns for every product, skipping the cost of ranking."""
    return queue.select_queue_columns(inputs.load_report(spark, data_dir))


def group_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per category and flag, with category totals, unsorted."""
    return dashboard.with_category_totals(
        dashboard.count_products_by_flag(
            inputs.load_report(spark, data_dir, names=False)
        )
    )


def sort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subcategories sorted by descending product count."""
    products = select_usd_products(inputs.load_staged_products(spark, data_dir))
    counts = products.groupBy("primary_category", "sub_category").agg(
        F.count("*").alias("product_count")
    )
    return ordering.sort_summary(
        counts,
        [F.desc("product_count"), F.asc("primary_category"), F.asc("sub_category")],
    )
