"""Publish the report to downstream consumers as an extract, dashboard datasets and the sourcing queue.

Each output folder holds its latest result in ``current``; see :mod:`shelfscout.sources.extracts`.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfscout.functions.text import MATCH_ALL
from shelfscout.jobs.refresh import refresh_warehouse, require_passed
from shelfscout.jobs.relations import REPORT
from shelfscout.plans import dashboard
from shelfscout.plans.queue import build_sourcing_queue
from shelfscout.session import map_concurrently
from shelfscout.sources.csv_exports import CSV_OPTIONS, SEPARATORS
from shelfscout.sources.extracts import ExtractFolder
from shelfscout.sources.warehouse import Warehouse

MAX_ROWS_PER_FILE = 1_000_000


def export_extract(df: DataFrame, folder: str, origin: str = "") -> DataFrame:
    """Overwrite the Parquet extract in ``folder`` with ``df``, record ``origin`` as its source, and read it back."""
    path = ExtractFolder(df.sparkSession, folder).replace(
        df, origin, maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Read the last complete extract in ``folder``, even if an overwrite was interrupted."""
    return spark.read.parquet(ExtractFolder(spark, folder).last_good())


def export_csv(df: DataFrame, folder: str) -> str:
    """Overwrite the CSV files in ``folder``, each with a header row, and return the output path."""
    options = {"format": "csv", "maxRecordsPerFile": MAX_ROWS_PER_FILE, **CSV_OPTIONS}
    return ExtractFolder(df.sparkSession, folder).replace(df, **options)


def publish_dashboard(
    report: DataFrame,
    folder: str,
    category: str | None = MATCH_ALL,
    flag: str | None = MATCH_ALL,
) -> dict[str, DataFrame]:
    """Write an extract of the report, then build all seven dashboard datasets from that extract.

    Each dataset is written to a subfolder of the same name and read back from there. The filters apply
    to the product list, the queue and the share chart; the overview is always unfiltered.
    """
    extract = export_extract(report, f"{folder}/extract")
    filtered = dashboard.filter_products(extract, category, flag)
    dataset_builders: dict[str, Callable[[], DataFrame]] = {
        "total_metrics": lambda: dashboard.total_metrics(extract),
        "action_flags_by_category": lambda: dashboard.action_flags_by_category(extract),
        "primary_categories": lambda: dashboard.list_primary_categories(extract),
        "business_action_flags": lambda: dashboard.list_business_action_flags(extract),
        "filter_products": lambda: filtered,
        "actionable_sourcing_queue": lambda: build_sourcing_queue(filtered),
        "business_action_flag_share": lambda: dashboard.business_action_flag_share(
            filtered
        ),
    }

    def export_dataset(name: str) -> DataFrame:
        return export_extract(dataset_builders[name](), f"{folder}/{name}")

    return map_concurrently(report.sparkSession, export_dataset, dataset_builders)


def refresh_and_export_queue(
    warehouse: Warehouse,
    source: str,
    output: str,
    category: str | None = MATCH_ALL,
    flag: str | None = MATCH_ALL,
    separators: Mapping[str, str] = SEPARATORS,
) -> DataFrame:
    """Refresh the warehouse from the CSV exports in ``source`` and write the filtered queue to ``output``.

    If a quality gate fails, no queue is written and :class:`~shelfscout.jobs.refresh.QualityGateError`
    is raised with the failed rules.
    """
    require_passed(refresh_warehouse(warehouse, source, separators=separators))
    filtered = dashboard.filter_products(warehouse.table(REPORT), category, flag)
    return export_extract(build_sourcing_queue(filtered), output)
