"""Parsing and deduplication queries, both end to end and per step, and input data profiling."""

from pyspark.sql import DataFrame, SparkSession

from shelfscout.functions import parsing
from shelfscout.operators import best_rows
from shelfscout.plans import estimates, profiling, staging
from shelfscout.queries import inputs


def parse_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row into typed prices, discount, rating, rating count and category levels."""
    return staging.parse_listings(inputs.raw_listings(spark, data_dir))


def stage_products_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage products, ranking duplicates by the raw rating count string to reconcile with warehouses that do so."""
    return staging.stage_products(inputs.raw_listings(spark, data_dir), rank_by="text")


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw list and sale prices with their parsed INR amounts."""
    price_columns = ("actual_price", "discounted_price")
    amount_exprs = [
        f"{parsing.parse_money(column)} AS {column}_inr" for column in price_columns
    ]
    return inputs.raw_listings(spark, data_dir).selectExpr(
        "product_id", *price_columns, *amount_exprs
    )


def parse_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw discount percentage and its parsed value as a fraction."""
    return _select_raw_and_parsed(
        spark,
        data_dir,
        "discount_percentage",
        parsing.parse_percent("discount_percentage"),
    )


def parse_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw rating and its parsed value, which defaults to 0."""
    return _select_raw_and_parsed(
        spark, data_dir, "rating", parsing.parse_rating("rating")
    )


def parse_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw rating count and its parsed value, which defaults to 0."""
    return _select_raw_and_parsed(
        spark, data_dir, "rating_count", parsing.parse_count("rating_count")
    )


def _select_raw_and_parsed(
    spark: SparkSession, data_dir: str, column: str, parsed: str
) -> DataFrame:
    raw = inputs.raw_listings(spark, data_dir)
    return raw.selectExpr(
        "product_id", f"{column} AS raw_text", f"{parsed} AS parsed_value"
    )


def split_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each raw category path into one row per level."""
    levels_expr = f"posexplode({parsing.split_path('category')}) AS (index, level)"
    exploded = inputs.raw_listings(spark, data_dir).selectExpr(
        "product_id", "category", levels_expr
    )
    return exploded.selectExpr("product_id", "category", "index + 1 AS depth", "level")


def path_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw category path and its first two levels, using defaults for missing levels."""
    parsed = staging.parse_listings(
        inputs.raw_listings(spark, data_dir), keep=["category"]
    )
    return parsed.select("product_id", "category", "primary_category", "sub_category")


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's prices in INR and USD."""
    price_columns = [
        f"{column}_{currency}"
        for column in ("actual_price", "discounted_price")
        for currency in ("inr", "usd")
    ]
    return parse_listings(spark, data_dir).select("product_id", *price_columns)


def keep_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw snapshot with the highest rating count per product, breaking ties by lowest snapshot ID."""
    order_by = [f"{parsing.parse_count('rating_count')} DESC", "snapshot_id"]
    return best_rows.first_row_per_group(
        inputs.read_snapshots(spark, data_dir), ["product_id"], order_by
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null count, distinct count, maximum length and narrowest compatible type."""
    return profiling.profile_columns(inputs.raw_listings(spark, data_dir))


def parse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values silently coerced to null or 0, and report the most common invalid value per column."""
    return profiling.parse_failure_report(inputs.raw_listings(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with conflicting duplicate listings, where the result depends on which row is kept."""
    return profiling.duplicate_conflicts(inputs.raw_listings(spark, data_dir))


def frequent_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that each account for at least 0.1% of the export's rows."""
    return estimates.frequent_listings(inputs.raw_listings(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct product count per category in the export, the feed and their union."""
    return estimates.approx_distinct_products(
        inputs.raw_listings(spark, data_dir), inputs.read_snapshots(spark, data_dir)
    )
