"""Jobs that upsert one row per key. The top-ranked row wins regardless of arrival order, so replays are idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.functions.times import utc_day
from shelfscout.jobs.incremental import BestProducts, LatestListings
from shelfscout.operators.joins import LookupTable
from shelfscout.plans.benchmarks import (
    CATEGORY_KEYS,
    MEAN_COLUMNS,
    compute_mean_benchmarks,
)
from shelfscout.plans.dashboard import count_products_by_flag
from shelfscout.plans.feed import ACTIVE, get_valid_observations
from shelfscout.plans.marts import select_usd_products
from shelfscout.plans.report import SNIPE, action_flag, build_product_report
from shelfscout.sources.keyed_table import KeyedTable
from shelfscout.streaming.base import FeedJob

_MEAN_SALE_PRICE = MEAN_COLUMNS["discounted_price"]


class BestListings(FeedJob):
    """Maintains the cleaned, top-ranked row per product, matching what staging would select from the full feed."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.products = BestProducts(spark, f"{folder}/products")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.products.merge_listings(batch_df)
        self.products.discard_superseded()

    def result(self) -> DataFrame:
        return self.products.read()


class FlagCounts(FeedJob):
    """Maintains the count of currently listed products per category and flag, with the category's mean sale price.

    A single price change shifts the category mean and can change other products' flags, so the summary
    is recomputed from the current products after each batch. The feed's history is not rescanned.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.listings = LatestListings(spark, f"{folder}/listings")
        self.summary = self.table("summary")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.listings.merge_snapshots(batch_df)
        self.listings.discard_superseded()
        # Materialize the current products: the report reads them twice, and resolving them is the expensive step.
        products_draft = self.summary.draft(
            select_usd_products(self.listings.current())
        )
        counts_df = count_products_by_flag(
            build_product_report(products_draft.read()), within=[_MEAN_SALE_PRICE]
        )
        self.summary.append(
            counts_df.select(
                *CATEGORY_KEYS,
                "business_action_flag",
                "product_count",
                _MEAN_SALE_PRICE,
            ),
            batch_id,
        )
        products_draft.folder.remove()
        self.summary.discard_before(batch_id - 1)

    def result(self) -> DataFrame:
        return self.summary.read_latest()


class SnipeAlerts(FeedJob):
    """Maintains one alert per product and UTC day: the cheapest active offer that would be flagged as a snipe.

    Benchmarks are computed from ``products`` as stored in the warehouse when the job is created.
    """

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame):
        super().__init__(spark, folder)
        self.alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            keys=["product_id", "alert_date"],
            order=["discounted_price_usd", "snapshot_id"],
        )
        self._benchmarks = LookupTable(compute_mean_benchmarks(products), CATEGORY_KEYS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        offers_df = get_valid_observations(
            batch_df.filter(F.col("status") == ACTIVE)
        ).filter("discounted_price_usd > 0")
        benchmarked_df = self._benchmarks.join(
            select_usd_products(offers_df, keep=["snapshot_id", "scraped_at"])
        )
        snipes_df = benchmarked_df.filter(action_flag() == SNIPE).select(
            "product_id",
            utc_day("scraped_at").alias("alert_date"),
            "snapshot_id",
            *CATEGORY_KEYS,
            F.col("discounted_price").alias("discounted_price_usd"),
        )
        self.alerts.merge(snipes_df)
        self.alerts.discard_superseded()

    def result(self) -> DataFrame:
        return self.alerts.read()
