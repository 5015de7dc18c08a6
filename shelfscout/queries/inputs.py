"""Input loaders and setup helpers shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.functions.text import MATCH_ALL, matches_pattern
from shelfscout.jobs.relations import RAW
from shelfscout.plans.marts import select_usd_products
from shelfscout.plans.report import build_product_report
from shelfscout.plans.staging import stage_products
from shelfscout.sources.csv_exports import land_exports
from shelfscout.sources.scratch import materialize, scratch_folder
from shelfscout.sources.tables import read_table, table_path
from shelfscout.sources.warehouse import ENVIRONMENTS, Warehouse


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_listings")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_snapshots")


def load_staged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged products without materializing them, for plans that read them once."""
    return stage_products(raw_listings(spark, data_dir))


def products(
    spark: SparkSession, data_dir: str, names: bool = True, category: str = MATCH_ALL
) -> DataFrame:
    """Materialize the report's input products, for plans that read them multiple times.

    Product names account for most of the row size; ``names=False`` sets them to null to avoid storing them.
    """
    df = select_usd_products(load_staged_products(spark, data_dir)).filter(
        matches_pattern(F.col("primary_category"), category)
    )
    return materialize(
        df if names else df.withColumn("product_name", F.lit(None).cast("string")),
        "products",
    )


def load_report(
    spark: SparkSession, data_dir: str, names: bool = True, category: str = MATCH_ALL
) -> DataFrame:
    """Build the product report directly from staging.

    Each row depends only on its own category, so the ``category`` filter is applied before building the report.
    """
    return build_product_report(products(spark, data_dir, names, category))


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse whose raw table points to ``raw_listings`` without copying the data."""
    warehouse = Warehouse.scratch(spark)
    warehouse.link(
        RAW, table_path(data_dir, "raw_listings"), raw_listings(spark, data_dir).schema
    )
    return warehouse


def write_landing_files(
    spark: SparkSession, data_dir: str, environments: tuple[str, ...] = ENVIRONMENTS
) -> dict[str, str]:
    """Write ``listing_files`` as CSV files and return each environment's landing directory."""
    landing_dir = scratch_folder(spark, "landing")
    land_exports(
        read_table(spark, data_dir, "listing_files"), landing_dir, environments
    )
    return {env: f"{landing_dir}/{env}" for env in environments}
