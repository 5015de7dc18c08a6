"""Recompute the action flag against benchmarks other than the category mean."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.operators.joins import join_lookup
from shelfscout.plans.benchmarks import (
    CATEGORY_KEYS,
    MEAN_COLUMNS,
    compute_mean_benchmarks,
    compute_median_benchmarks,
)
from shelfscout.plans.marts import DIMENSION_COLUMNS
from shelfscout.plans.report import action_flag, build_product_report

SUB_CATEGORY_KEYS = (*CATEGORY_KEYS, "sub_category")


def _with_report_flags(products: DataFrame) -> DataFrame:
    return build_product_report(products).select(
        *DIMENSION_COLUMNS, *MEAN_COLUMNS, "business_action_flag"
    )


def subcategory_action_flags(products: DataFrame) -> DataFrame:
    """Return each product's action flag based on sub-category means, alongside the report's flag."""
    return join_lookup(
        _with_report_flags(products),
        compute_mean_benchmarks(products, SUB_CATEGORY_KEYS),
        SUB_CATEGORY_KEYS,
    ).select(
        "product_id",
        *SUB_CATEGORY_KEYS,
        F.col("product_count").alias("peer_count"),
        F.col(MEAN_COLUMNS["discounted_price"]).alias("peer_avg_discounted_price"),
        action_flag().alias("subcategory_flag"),
        "business_action_flag",
    )


def compute_median_action_flags(products: DataFrame) -> DataFrame:
    """Return each product's action flag based on category medians (robust to outliers), alongside the report's flag."""
    return join_lookup(
        _with_report_flags(products), compute_median_benchmarks(products), CATEGORY_KEYS
    ).select(
        "product_id",
        *CATEGORY_KEYS,
        F.col("typical_rating_count").cast("double").alias("median_rating_count"),
        F.col("typical_discounted_price")
        .cast("double")
        .alias("median_discounted_price"),
        action_flag().alias("median_flag"),
        "business_action_flag",
    )
