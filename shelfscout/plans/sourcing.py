"""Sourcing metrics that supplement the queue: target prices, margin at risk and seller scorecards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.exact import (
    FIXED_POINT_SCALE,
    to_fixed_point,
    rounded_percent,
)
from shelfscout.operators.joins import join_lookup
from shelfscout.plans.benchmarks import with_benchmarks
from shelfscout.plans.feed import OUT_OF_STOCK, get_valid_observations
from shelfscout.plans.report import (
    GEM,
    SNIPE,
    arbitrage_spread,
    is_cheap,
    is_popular,
    is_well_rated,
)
from shelfscout.sources.scratch import materialize


def compute_target_prices(products: DataFrame) -> DataFrame:
    """For each well-rated product priced too high to source, compute the highest sale price at which it would qualify.

    A product's own price contributes to its category mean, so the target is the leave-one-out mean.
    """
    leave_one_out_mean = F.expr(
        "(total_discounted_price - current) div nullif(known_discounted_price - 1, 0)"
    )
    return (
        with_benchmarks(products)
        .filter(is_well_rated() & ~is_cheap())
        .withColumn("current", to_fixed_point("discounted_price"))
        .withColumn("target", leave_one_out_mean)
        .filter("target > 0")
        .select(
            "product_id",
            "primary_category",
            "discounted_price",
            (F.col("target").cast("decimal(13,0)") / FIXED_POINT_SCALE)
            .cast("decimal(13,4)")
            .alias("target_price"),
            rounded_percent(
                F.col("current") - F.col("target"), F.col("current"), 1
            ).alias("needed_cut_pct"),
            F.when(is_popular(), SNIPE).otherwise(GEM).alias("flag_at_target"),
        )
    )


def margin_at_risk(report: DataFrame, churn: DataFrame) -> DataFrame:
    """Compute the expected dollar cost of waiting (margin times churn probability) for tracked ``SNIPE``/``GEM`` products."""
    margins = report.select(
        "product_id",
        "business_action_flag",
        arbitrage_spread().alias("arbitrage_spread"),
    )
    return (
        margins.filter(
            F.col("business_action_flag").isin(SNIPE, GEM)
            & (F.col("arbitrage_spread") > 0)
        )
        .join(churn.select("product_id", "churn_probability"), "product_id")
        .withColumn(
            "margin_at_risk", F.col("arbitrage_spread") * F.col("churn_probability")
        )
    )


def seller_scorecard(snapshots: DataFrame) -> DataFrame:
    """Return each seller's offer and product counts, out-of-stock share and number of products where it is cheapest.

    ``contested_count`` and ``cheapest_count`` cover only multi-seller products. Ties for the lowest price count for all.
    """
    offers = get_valid_observations(snapshots).filter(
        "seller_id IS NOT NULL AND discounted_price_usd > 0"
    )
    seller_products = (
        offers.select(
            "snapshot_id", "product_id", "seller_id", "status", "discounted_price_usd"
        )
        .distinct()
        .groupBy("product_id", "seller_id")
        .agg(
            F.count("*").alias("offers"),
            F.count_if(F.col("status") == OUT_OF_STOCK).alias("sold_out"),
            F.min("discounted_price_usd").alias("own_lowest"),
        )
    )
    seller_products = materialize(seller_products, "offers")
    product_stats = seller_products.groupBy("product_id").agg(
        F.min("own_lowest").alias("lowest"), F.count("*").alias("sellers")
    )
    return (
        join_lookup(
            seller_products, product_stats.filter("sellers > 1"), ["product_id"], "left"
        )
        .groupBy("seller_id")
        .agg(
            F.sum("offers").alias("offer_count"),
            F.count("*").alias("product_count"),
            (F.sum("sold_out") / F.sum("offers")).alias("out_of_stock_share"),
            F.count("lowest").alias("contested_count"),
            F.count_if(F.col("own_lowest") == F.col("lowest")).alias("cheapest_count"),
        )
    )
