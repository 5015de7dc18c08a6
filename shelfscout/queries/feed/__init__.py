"""Batch jobs over the snapshot feed: incremental tables, product history and time-series analysis of listings."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfscout.jobs import incremental
from shelfscout.plans import backtest, changes, feed, lifetimes, price_history, sourcing
from shelfscout.plans.dashboard import count_products_by_flag
from shelfscout.plans.marts import select_usd_products
from shelfscout.plans.report import build_product_report
from shelfscout.queries import inputs
from shelfscout.sources.replay import split_by_arrival_time
from shelfscout.sources.scratch import materialize, scratch_folder
from shelfscout.sources.warehouse import Warehouse


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged products, upsert the feed in batches and label each product with its change type."""
    table = incremental.BestProducts(spark, scratch_folder(spark, "products"))
    table.merge_listings(inputs.raw_listings(spark, data_dir))
    before = table.read()
    for batch in split_by_arrival_time(
        inputs.read_snapshots(spark, data_dir), "received_at"
    ):
        table.merge_listings(batch)
    return changes.with_change_type(before, table.read())


def flag_changes_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the staged products and return those with a new or changed flag, with the reason."""
    table = incremental.BestProducts(spark, scratch_folder(spark, "products"))
    table.merge_listings(inputs.raw_listings(spark, data_dir))
    before = select_usd_products(table.read())
    table.merge_listings(inputs.read_snapshots(spark, data_dir))
    after = materialize(select_usd_products(table.read()), "products")
    return changes.detect_flag_changes(
        build_product_report(before), build_product_report(after)
    )


def sync_latest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed in batches and return each tracked listing's latest state, excluding delisted ones."""
    table = incremental.LatestListings(spark, scratch_folder(spark, "listings"))
    for batch in split_by_arrival_time(
        inputs.read_snapshots(spark, data_dir), "received_at"
    ):
        table.merge_snapshots(batch)
    offer_columns = [
        "seller_id",
        "status",
        "discounted_price_usd",
        "rating",
        "rating_count",
    ]
    return table.current().select(
        "product_id", "snapshot_id", "scraped_at", *offer_columns
    )


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product's price and status history as an SCD Type 2 table and read it back."""
    return incremental.store_product_history(
        Warehouse.scratch(spark), inputs.read_snapshots(spark, data_dir)
    )


def weekly_flag_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a report for every week of the feed and count products per week, category and flag."""
    weekly_reports = incremental.backfill_weekly_reports(
        Warehouse.scratch(spark), inputs.read_snapshots(spark, data_dir)
    )
    return count_products_by_flag(weekly_reports, within=["week_start"])


def weekly_flag_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products for each week-over-week flag transition."""
    weekly_reports = incremental.backfill_weekly_reports(
        Warehouse.scratch(spark), inputs.read_snapshots(spark, data_dir)
    )
    return changes.count_weekly_transitions(weekly_reports)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each seller's offer volume, out-of-stock frequency and number of lowest-priced products."""
    return sourcing.seller_scorecard(inputs.read_snapshots(spark, data_dir))


def listing_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price, seller and stock volatility for each tracked product."""
    return feed.compute_listing_volatility(inputs.read_snapshots(spark, data_dir))


def review_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tracked products within each category by new ratings per day."""
    return feed.compute_review_velocity(inputs.read_snapshots(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed freshness per category, including the number of stale listings (no snapshot for a week)."""
    return feed.source_freshness(inputs.read_snapshots(spark, data_dir))


def backtest_action_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute action flags as of eight past Mondays and measure outcomes over the following four weeks."""
    return backtest.backtest_action_flags(
        inputs.read_snapshots(spark, data_dir), datetime.date(2025, 1, 13), weeks=8
    )


def real_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each current offer is below the product's price over the previous 30 days."""
    return price_history.compute_real_discounts(inputs.read_snapshots(spark, data_dir))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly like-for-like price index for each category."""
    return price_history.compute_category_price_index(
        inputs.read_snapshots(spark, data_dir)
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate own-price elasticity per category, using new ratings as a proxy for demand."""
    return price_history.estimate_price_elasticity(
        inputs.read_snapshots(spark, data_dir)
    )


def snipe_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long snipes stay available in each category, treating ongoing episodes as right-censored."""
    episodes = lifetimes.find_snipe_episodes(
        inputs.read_snapshots(spark, data_dir),
        select_usd_products(inputs.load_staged_products(spark, data_dir)),
    )
    return lifetimes.estimate_survival_by_category(episodes)
