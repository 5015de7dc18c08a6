"""Approximate aggregates using mergeable sketches, which need a single scan and shuffle only the sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.plans.staging import parse_listings

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14
# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 2000
PERCENTILES = (10, 25, 50, 75, 90, 99)
_SKETCH_MERGE_BUCKETS = 256


def _sketch_merge_key() -> Column:
    """Return a bucket key for two-stage sketch merging, so that no task receives a sketch from every partition."""
    return F.spark_partition_id() % _SKETCH_MERGE_BUCKETS


def approx_distinct_products(export: DataFrame, feed: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct products per category for the export, the feed and both 'combined'."""

    def build_sketches(raw: DataFrame, source_name: str) -> DataFrame:
        listings = parse_listings(raw).filter("product_id IS NOT NULL")
        return listings.groupBy("primary_category", _sketch_merge_key()).agg(
            F.explode(F.lit([source_name, "combined"])).alias("source_name"),
            F.count("*").alias("records"),
            F.hll_sketch_agg(F.xxhash64("product_id"), DISTINCT_SKETCH_BITS).alias(
                "sketch"
            ),
        )

    return (
        build_sketches(export, "export")
        .union(build_sketches(feed, "feed"))
        .groupBy("source_name", "primary_category")
        .agg(
            F.sum("records").alias("record_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_products"),
        )
    )


def approx_price_quantiles(
    products: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate sale price percentiles per category. Every estimate is an observed price, never an interpolation."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = (
        products.filter("discounted_price IS NOT NULL")
        .groupBy("primary_category")
        .agg(
            F.count("*").alias("priced_count"),
            F.percentile_approx("discounted_price", fractions, QUANTILE_ACCURACY).alias(
                "prices"
            ),
        )
    )
    price_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "prices")
    return quantiles.select(
        "*", F.explode(price_by_percentile).alias("percent_point", "approx_price")
    ).select("primary_category", "percent_point", "priced_count", "approx_price")


def frequent_listings(raw: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find heavy hitters: all products with at least ``1 / one_in`` of the rows, and none below half that threshold.

    The frequent-items sketch never undercounts, and overcounts by less than a third of the threshold.
    """
    max_items_tracked = 10 * one_in
    partial_sketches = (
        raw.filter("product_id IS NOT NULL")
        .groupBy(_sketch_merge_key())
        .agg(
            F.count("*").alias("records"),
            F.expr(
                f"approx_top_k_accumulate(product_id, {max_items_tracked}) AS sketch"
            ),
        )
    )
    # Group by a constant so that empty input, which has no sketch to combine, produces no row.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("records").alias("total_rows"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    return (
        merged.selectExpr(
            "total_rows", f"inline(approx_top_k_estimate(sketch, {2 * one_in}))"
        )
        .filter(f"count * {one_in} >= total_rows")
        .selectExpr("item AS product_id", "count AS approx_rows", "total_rows")
    )
