"""Product report queries: benchmarks, labels, deltas and alternative product comparisons."""

from pyspark.sql import DataFrame, SparkSession

from shelfscout.plans import benchmarks, estimates, peers, rollups, sourcing, trimming
from shelfscout.plans import report as report_plan
from shelfscout.plans.benchmarks import MEAN_COLUMNS
from shelfscout.plans.marts import select_usd_products
from shelfscout.plans.staging import stage_products
from shelfscout.queries import inputs
from shelfscout.sources.scratch import materialize


def _select_report_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return inputs.load_report(spark, data_dir, names=False).select(
        "product_id", *columns
    )


def category_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's mean rating, rating count, list price and sale price, and the implied discount."""
    return benchmarks.compute_category_benchmarks(
        select_usd_products(inputs.load_staged_products(spark, data_dir))
    )


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's rating/volume segment and pricing segment, relative to its category."""
    return _select_report_columns(
        spark,
        data_dir,
        "primary_category",
        "category_product_segment",
        "pricing_segment",
    )


def action_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's business action flag."""
    return _select_report_columns(
        spark, data_dir, "primary_category", "business_action_flag"
    )


def product_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's rating and volume deltas from the category means, and its discount percentage."""
    return _select_report_columns(
        spark, data_dir, "rating_delta", "volume_pct_delta", "item_discount_pct"
    )


def group_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's four measures with the corresponding category means."""
    return _select_report_columns(
        spark, data_dir, "primary_category", *MEAN_COLUMNS, *MEAN_COLUMNS.values()
    )


def rating_volume_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's rating/volume segment with the measures and category means it is derived from."""
    input_columns = (
        "rating",
        MEAN_COLUMNS["rating"],
        "rating_count",
        MEAN_COLUMNS["rating_count"],
    )
    return _select_report_columns(
        spark, data_dir, *input_columns, "category_product_segment"
    )


def pricing_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's pricing segment with the sale price and category mean prices it is derived from."""
    mean_columns = (MEAN_COLUMNS["actual_price"], MEAN_COLUMNS["discounted_price"])
    return _select_report_columns(
        spark, data_dir, "discounted_price", *mean_columns, "pricing_segment"
    )


def action_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's business action flag with the measures and category means it is derived from."""
    measure_columns = ("rating", "rating_count", "discounted_price")
    return _select_report_columns(
        spark,
        data_dir,
        *measure_columns,
        *MEAN_COLUMNS.values(),
        "business_action_flag"
    )


def rating_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's rating, the category mean rating and their difference."""
    return _select_report_columns(
        spark, data_dir, "rating", MEAN_COLUMNS["rating"], "rating_delta"
    )


def volume_pct_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's rating count, the category mean count and their percentage difference."""
    return _select_report_columns(
        spark,
        data_dir,
        "rating_count",
        MEAN_COLUMNS["rating_count"],
        "volume_pct_delta",
    )


def item_discount_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's list price, sale price and implied discount percentage."""
    discount = report_plan.item_discount_pct().alias("item_discount_pct")
    products = select_usd_products(inputs.load_staged_products(spark, data_dir))
    return products.select("product_id", "actual_price", "discounted_price", discount)


def category_avg_discount_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's mean list and sale prices and their implied discount (not the mean item discount)."""
    mean_columns = (MEAN_COLUMNS["actual_price"], MEAN_COLUMNS["discounted_price"])
    return category_benchmarks(spark, data_dir).select(
        "primary_category", *mean_columns, "category_avg_discount_pct"
    )


def subcategory_action_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag products against subcategory benchmarks, so that, for example, cables aren't compared with computers."""
    return peers.subcategory_action_flags(inputs.products(spark, data_dir, names=False))


def median_action_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag products against category medians, which are robust to outliers."""
    return peers.compute_median_action_flags(
        inputs.products(spark, data_dir, names=False)
    )


def target_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target sale price at which each well-rated product would become a snipe or a gem."""
    return sourcing.compute_target_prices(inputs.products(spark, data_dir, names=False))


def trimmed_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's mean sale price after iteratively removing outliers beyond four standard deviations."""
    return trimming.compute_trimmed_benchmarks(
        select_usd_products(inputs.load_staged_products(spark, data_dir))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale price quantiles per category to show how representative the mean is."""
    return estimates.approx_price_quantiles(
        select_usd_products(inputs.load_staged_products(spark, data_dir))
    )


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up product counts, snipe counts and means to every level of the category tree."""
    staged = stage_products(inputs.raw_listings(spark, data_dir), keep=["category"])
    products = materialize(select_usd_products(staged, keep=["category"]), "products")
    return rollups.category_tree_rollup(
        report_plan.build_product_report(products, keep=["category"])
    )


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of product counts, ratings and margin by category, rating/volume segment and pricing segment."""
    return rollups.segment_cube(inputs.load_report(spark, data_dir, names=False))
