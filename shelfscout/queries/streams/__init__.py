"""Run the streaming jobs by replaying historical data in batches, restarting the stream after each batch."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.jobs.relations import RAW
from shelfscout.plans.marts import select_usd_products
from shelfscout.queries import inputs
from shelfscout.session import run_concurrently
from shelfscout.sources.csv_exports import land_exports
from shelfscout.sources.replay import split_by_arrival_time, replay_batches
from shelfscout.sources.scratch import scratch_folder
from shelfscout.sources.tables import read_table
from shelfscout.sources.warehouse import ENVIRONMENTS, Warehouse
from shelfscout.streaming.base import FeedJob
from shelfscout.streaming.current_state import BestListings, FlagCounts, SnipeAlerts
from shelfscout.streaming.daily import DailyCategoryPrices, QualityMonitor
from shelfscout.streaming.exports import ExportIngestion
from shelfscout.streaming.price_drops import PriceDrops


def _replay_feed(job: FeedJob, data_dir: str) -> DataFrame:
    landing_dir = scratch_folder(job.spark, "feed")
    for _ in replay_batches(
        split_by_arrival_time(
            inputs.read_snapshots(job.spark, data_dir), "received_at"
        ),
        landing_dir,
    ):
        job.catch_up(landing_dir)
    return job.result()


def stream_best_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top-ranked cleaned row for each product as snapshots arrive."""
    return _replay_feed(
        BestListings(spark, scratch_folder(spark, "best-listings")), data_dir
    )


def stream_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts of listed products per category and flag as listings are updated or delisted."""
    return _replay_feed(
        FlagCounts(spark, scratch_folder(spark, "flag-counts")), data_dir
    )


def stream_daily_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sale prices per category, dropping snapshots that arrive more than two days late."""
    return _replay_feed(
        DailyCategoryPrices(spark, scratch_folder(spark, "daily-prices")), data_dir
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of incoming snapshots quarantined for violating a staging rule."""
    return _replay_feed(
        QualityMonitor(spark, scratch_folder(spark, "quality")), data_dir
    )


def stream_snipe_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per product and day when a streamed offer qualifies as a snipe against the export's benchmarks."""
    products = select_usd_products(inputs.load_staged_products(spark, data_dir))
    return _replay_feed(
        SnipeAlerts(spark, scratch_folder(spark, "alerts"), products), data_dir
    )


def stream_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sale price drops of at least 10% between consecutive snapshots of a product."""
    return _replay_feed(
        PriceDrops(spark, scratch_folder(spark, "price-drops")), data_dir
    )


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append CSV exports to the raw tables as they arrive, and count the ingested rows and products per file."""
    landing_dir = scratch_folder(spark, "landing")
    warehouses = [Warehouse.scratch(spark, env) for env in ENVIRONMENTS]
    for batch in split_by_arrival_time(
        read_table(spark, data_dir, "listing_files"), "landed_at"
    ):
        land_exports(batch, landing_dir, ENVIRONMENTS)
        run_concurrently(
            spark,
            *[
                partial(
                    ExportIngestion(warehouse).catch_up,
                    f"{landing_dir}/{warehouse.env}",
                )
                for warehouse in warehouses
            ],
        )
    raw_tables = [
        warehouse.table(RAW).withColumn("env", F.lit(warehouse.env))
        for warehouse in warehouses
    ]
    return (
        reduce(DataFrame.union, raw_tables)
        .groupBy("file_id", "env")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("product_id").alias("product_count"),
        )
    )
