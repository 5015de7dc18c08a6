"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from pyspark.sql import DataFrame, SparkSession

from shelfscout.jobs.relations import DIMENSION, FACT, STAGING
from shelfscout.operators.checks import Unique
from shelfscout.plans import marts, profiling, quality
from shelfscout.queries import inputs
from shelfscout.sources.scratch import materialize


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 36 rules on the staging, dimension and fact tables and return the failure count per rule."""
    staged = materialize(inputs.load_staged_products(spark, data_dir), "staged")
    return quality.quality_report(
        {
            STAGING.name: staged,
            DIMENSION.name: marts.dim_products(staged),
            FACT.name: marts.fct_product_metrics(staged),
        }
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate product IDs in the raw export with their occurrence counts."""
    return Unique("product_id").violations(inputs.raw_listings(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged products with a null in a required column, reported per column."""
    return quality.missing_values(inputs.load_staged_products(spark, data_dir))


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged products whose rating, rating count or stated discount is out of range."""
    return quality.find_out_of_range_values(
        inputs.load_staged_products(spark, data_dir)
    )


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged products with a negative price or a sale price above the list price."""
    return quality.find_invalid_prices(inputs.load_staged_products(spark, data_dir))


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows that reference a product missing from the dimension table.

    Staging preserves every product ID, so the export's distinct IDs can be used without ranking duplicate rows.
    """
    feed = inputs.read_snapshots(spark, data_dir).select(
        "snapshot_id", "product_id", "received_at"
    )
    dimension_ids = inputs.raw_listings(spark, data_dir).select("product_id").distinct()
    return quality.PRODUCT_FOREIGN_KEY_RULE.violations(feed, dimension_ids)


def stated_discount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose stated and price-implied discounts differ by more than one percentage point."""
    return profiling.stated_discount_mismatch(
        inputs.load_staged_products(spark, data_dir)
    )
