"""Rollups of the product report. Products are pre-aggregated so that only the aggregates are expanded to each level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.exact import mean_as_double, sum_fixed_point
from shelfscout.functions.parsing import path_prefix, split_path
from shelfscout.plans.report import SNIPE, arbitrage_spread
from shelfscout.plans.staging import DEFAULT_CATEGORY

SUBTOTAL_LABEL = "All"
_CUBE_KEYS = ("primary_category", "category_product_segment", "pricing_segment")


def category_tree_rollup(report: DataFrame) -> DataFrame:
    """Return product counts, ``SNIPE`` counts and means per category tree node. Requires the raw ``category`` column."""
    leaf_totals = report.groupBy(
        F.coalesce("category", F.lit(DEFAULT_CATEGORY)).alias("leaf")
    ).agg(
        F.count("*").alias("products"),
        F.count_if(F.col("business_action_flag") == SNIPE).alias("snipes"),
        sum_fixed_point("rating").alias("ratings"),
        sum_fixed_point("discounted_price").alias("prices"),
        F.count("discounted_price").alias("priced"),
    )
    return (
        leaf_totals.withColumn(
            "depth", F.explode(F.sequence(F.lit(1), F.size(F.expr(split_path("leaf")))))
        )
        .groupBy(F.expr(path_prefix("leaf", "depth")).alias("category_path"), "depth")
        .agg(
            F.sum("products").alias("product_count"),
            F.sum("snipes").alias("snipe_count"),
            mean_as_double("sum(ratings)", "sum(products)").alias("avg_rating"),
            mean_as_double("sum(prices)", "sum(priced)").alias("avg_discounted_price"),
        )
    )


def segment_cube(report: DataFrame) -> DataFrame:
    """Build a cube of product count, rating count and margin by category, rating/volume segment and pricing segment.

    Rolled-up dimensions show 'All'. ``rolled_up`` is the grouping ID, to which they add 4, 2 and 1 respectively.
    """
    segment_totals = report.groupBy(*_CUBE_KEYS).agg(
        F.count("*").alias("products"),
        F.sum("rating_count").alias("ratings"),
        F.sum(arbitrage_spread()).alias("spread"),
    )
    measures = {
        "product_count": F.sum("products"),
        "total_rating_count": F.sum("ratings"),
        "total_spread": F.sum("spread").cast("decimal(24,4)"),
    }
    cube = segment_totals.cube(*_CUBE_KEYS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *[measure.alias(name) for name, measure in measures.items()]
    )
    return cube.select(
        "rolled_up",
        *[F.coalesce(key, F.lit(SUBTOTAL_LABEL)).alias(key) for key in _CUBE_KEYS],
        *measures
    )
