"""Tables maintained incrementally from the snapshot feed, without a full rebuild."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.functions.times import utc_week
from shelfscout.jobs.relations import HISTORY, WEEKLY_REPORT
from shelfscout.plans.feed import (
    LATEST_FIRST_ORDER,
    get_valid_observations,
    build_product_history,
    exclude_delisted,
)
from shelfscout.plans.marts import select_usd_products
from shelfscout.plans.report import build_product_report
from shelfscout.plans.staging import DEDUPLICATION_ORDER, parse_listings, stage_products
from shelfscout.sources.keyed_table import KeyedTable
from shelfscout.sources.scratch import materialize
from shelfscout.sources.warehouse import Warehouse


class BestProducts(KeyedTable):
    """Incremental staging table holding the top-ranked row per product across all merged listings."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["product_id"], DEDUPLICATION_ORDER)

    def merge_listings(self, raw_df: DataFrame) -> None:
        """Upsert listings: insert new products, and replace the entire stored row when a listing outranks it."""
        self.merge(parse_listings(raw_df))


class LatestListings(KeyedTable):
    """The latest snapshot of each tracked product, regardless of merge order.

    A delisting is stored as a tombstone snapshot and filtered out on read, so a late-arriving older
    snapshot can't restore the product, while a newer one does.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["product_id"], LATEST_FIRST_ORDER)

    def merge_snapshots(self, snapshots_df: DataFrame) -> None:
        self.merge(get_valid_observations(snapshots_df))

    def current(self) -> DataFrame:
        """Return the currently listed products."""
        return exclude_delisted(self.read())


def store_product_history(warehouse: Warehouse, snapshots_df: DataFrame) -> DataFrame:
    """Overwrite the history table with the price and status versions from the full feed, and return the table."""
    warehouse.replace(HISTORY, build_product_history(snapshots_df))
    return warehouse.table(HISTORY)


def backfill_weekly_reports(
    warehouse: Warehouse,
    snapshots_df: DataFrame,
    weeks: Sequence[datetime.date] | None = None,
) -> DataFrame:
    """Build each week's report from only that week's snapshots, and return the full weekly table.

    All weeks are built in a single pass. Passing ``weeks``, as Monday dates, rebuilds only those partitions.
    """
    dated_df = snapshots_df.filter("scraped_at IS NOT NULL").withColumn(
        "week_start", utc_week("scraped_at")
    )
    if weeks is not None:
        dated_df = dated_df.filter(_build_week_filter(weeks))
    products_df = select_usd_products(
        stage_products(dated_df, within=["week_start"]), keep=["week_start"]
    )
    report_df = build_product_report(
        materialize(products_df, "weekly-products"), within=["week_start"]
    )
    warehouse.replace_partitions(
        WEEKLY_REPORT,
        report_df,
        "week_start",
        emptied=[str(week) for week in weeks or ()],
    )
    return warehouse.table(WEEKLY_REPORT)


def _build_week_filter(weeks: Sequence[datetime.date]) -> Column:
    """Build a filter for the given weeks, with bounds on ``scraped_at`` to enable Parquet predicate pushdown."""
    if not weeks or any(week.weekday() for week in weeks):
        raise ValueError("Name at least one week, each by its Monday")
    first_week, last_week = (
        datetime.datetime.combine(week, datetime.time(), datetime.UTC)
        for week in (min(weeks), max(weeks))
    )
    scraped_at = F.col("scraped_at")
    return (
        F.col("week_start").isin(*weeks)
        & (scraped_at >= first_week)
        & (scraped_at < last_week + datetime.timedelta(weeks=1))
    )
