"""Queries that load, refresh and read the warehouse."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime
from decimal import Decimal
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.functions.times import utc_week
from shelfscout.jobs import publish, refresh
from shelfscout.jobs.ingest import LoadAudit, load_exports
from shelfscout.jobs.landing import trace_lineage, withdraw_high_error_exports
from shelfscout.jobs.relations import DIMENSION, FACT, QUARANTINE, RAW, REPORT, STAGING
from shelfscout.operators.joins import LookupTable
from shelfscout.plans import blame, changes, marts
from shelfscout.plans.drift import compute_load_drift
from shelfscout.plans.overlap import compute_file_overlap
from shelfscout.plans.queue import QUEUE_SCHEMA
from shelfscout.queries import inputs
from shelfscout.session import map_concurrently
from shelfscout.sources.csv_exports import ExportFiles, land_exports, list_exports
from shelfscout.sources.scratch import scratch_folder
from shelfscout.sources.tables import LISTING_COLUMNS, read_table, small_table
from shelfscout.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)
T = TypeVar("T")

_LAST_GOOD_SCHEMA = (
    "product_id string, load_number int, primary_category string, discounted_price decimal(13,4),"
    " business_action_flag string"
)
_VERSIONS_SCHEMA = (
    "run_number int, product_id string, is_current boolean, primary_category string,"
    " discounted_price decimal(13,4), business_action_flag string"
)
_REFRESH_TIMES = (
    datetime(2025, 2, 3, tzinfo=UTC),
    datetime(2025, 3, 3, tzinfo=UTC),
    None,
)
_MARGIN_BY_SUB_CATEGORY = """
    SELECT sub_category, business_action_flag, count(*) AS product_count,
           CAST(sum(actual_price - discounted_price) AS DECIMAL(24,4)) AS total_spread
    FROM {report}
    WHERE primary_category = :category AND rating >= :lowest_rating
    GROUP BY sub_category, business_action_flag
"""


def _run_per_environment(
    spark: SparkSession, data_dir: str, job: Callable[[Warehouse, str], T]
) -> dict[str, T]:
    """Run a job concurrently for each environment, passing it an empty warehouse and the landing folder."""
    landing_dirs = inputs.write_landing_files(spark, data_dir)

    def run_job(env: str) -> T:
        return job(Warehouse.scratch(spark, env), landing_dirs[env])

    return map_concurrently(spark, run_job, landing_dirs)


def _build_report_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(REPORT, inputs.load_report(spark, data_dir))
    return warehouse


def ingest_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each environment's CSV exports into its raw table and return the accepted records."""

    def load_raw(warehouse: Warehouse, landing_dir: str) -> DataFrame:
        load_exports(warehouse, landing_dir)
        env_col = F.lit(warehouse.env).alias("env")
        return warehouse.table(RAW).select(
            env_col, "file_id", *LISTING_COLUMNS, "about_product"
        )

    return reduce(
        DataFrame.union, _run_per_environment(spark, data_dir, load_raw).values()
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports twice and return each raw table's audit counts. The second load overwrites the first."""

    def load_twice(warehouse: Warehouse, landing_dir: str) -> LoadAudit:
        load_exports(warehouse, landing_dir)
        return load_exports(warehouse, landing_dir)

    audits = _run_per_environment(spark, data_dir, load_twice).values()
    rows = [
        (
            audit.env,
            audit.table_name,
            audit.file_count,
            audit.row_count,
            audit.rejected_count,
        )
        for audit in audits
    ]
    schema = "env string, table_name string, file_count bigint, row_count bigint, rejected_count bigint"
    return small_table(spark, rows, schema)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every environment with quality gates enabled and return the build status of each relation."""
    rows = [
        (
            env,
            result.relation.name,
            result.status,
            result.row_count,
            _failed_rule_count(result),
        )
        for env, results in _run_per_environment(
            spark, data_dir, refresh.refresh_warehouse
        ).items()
        for result in results
    ]
    schema = "env string, relation_name string, status string, row_count bigint, failed_rules int"
    return small_table(spark, rows, schema)


def _failed_rule_count(result: refresh.BuildResult) -> int | None:
    return None if result.status == "skipped" else len(result.failed_rules)


def refresh_keeps_last_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the prod exports, then from all exports, and return the report of the last successful load."""
    landing_dirs = inputs.write_landing_files(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "prod")
    last_good_load = None
    for load_number, sources in enumerate(
        [[landing_dirs["prod"]], landing_dirs.values()], start=1
    ):
        try:
            refresh.require_passed(refresh.refresh_warehouse(warehouse, *sources))
            last_good_load = load_number
        except refresh.QualityGateError as exc:
            logger.warning("Load %d was refused. %s", load_number, exc)
    if last_good_load is None:
        return small_table(spark, [], _LAST_GOOD_SCHEMA)
    report_df = warehouse.table(REPORT).withColumn("load_number", F.lit(last_good_load))
    return report_df.select(
        "product_id",
        "load_number",
        "primary_category",
        "discounted_price",
        "business_action_flag",
    )


def publish_stable_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh prod three times as its exports arrive and return the retained report versions.

    The latest version is read by its catalog name, ``prod_marts.product_quadrants``, as a dashboard would read it.
    """
    files_df = read_table(spark, data_dir, "listing_files")
    root = scratch_folder(spark, "warehouse")
    run_by_version = {}
    for run_number, cutoff in enumerate(_REFRESH_TIMES, start=1):
        landing_root = scratch_folder(spark, "landing")
        land_exports(
            files_df.filter(F.col("landed_at") < cutoff) if cutoff else files_df,
            landing_root,
            ["prod"],
        )
        warehouse = Warehouse(spark, root, "prod")
        if (
            refresh.refresh_warehouse(warehouse, f"{landing_root}/prod")[-1].status
            == "ok"
        ):
            run_by_version[warehouse.current(REPORT).number] = run_number

    report_folder = warehouse.folder(REPORT)
    version_dfs = [small_table(spark, [], _VERSIONS_SCHEMA)]
    for version in report_folder.versions():
        is_current = version.number == max(run_by_version)
        df = (
            spark.table(warehouse.name(REPORT))
            if is_current
            else report_folder.read([version])
        )
        df = df.withColumns(
            {
                "run_number": F.lit(run_by_version[version.number]),
                "is_current": F.lit(is_current),
            }
        )
        version_dfs.append(df.select(version_dfs[0].columns))
    return reduce(DataFrame.union, version_dfs)


def files_to_sourcing_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sourcing queue of snipes and gems from the prod exports. Return no rows if a quality gate fails."""
    landing_dir = inputs.write_landing_files(spark, data_dir, ("prod",))["prod"]
    warehouse = Warehouse.scratch(spark, "prod")
    output_dir = scratch_folder(spark, "queue")
    try:
        return publish.refresh_and_export_queue(
            warehouse, landing_dir, output_dir, flag="P%"
        )
    except refresh.QualityGateError as exc:
        logger.warning("No queue was written. %s", exc)
        return small_table(spark, [], QUEUE_SCHEMA)


def environment_report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dev and prod reports without quality gates and return the products that differ."""

    def build_report(warehouse: Warehouse, landing_dir: str) -> DataFrame:
        refresh.refresh_warehouse(warehouse, landing_dir, gated=False)
        return warehouse.table(REPORT)

    reports = _run_per_environment(spark, data_dir, build_report)
    return changes.diff_reports(reports["dev"], reports["prod"])


def trace_report_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every product in each environment's report back to its source file and record."""

    def build_lineage(warehouse: Warehouse, landing_dir: str) -> DataFrame:
        refresh.refresh_warehouse(warehouse, landing_dir, gated=False)
        return (
            trace_lineage(warehouse)
            .drop("source_file")
            .select(F.lit(warehouse.env).alias("env"), "*")
        )

    return reduce(
        DataFrame.union, _run_per_environment(spark, data_dir, build_lineage).values()
    )


def export_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings first seen in or unique to each loaded export, and identify duplicate exports."""

    def compute_overlap(warehouse: Warehouse, landing_dir: str) -> DataFrame:
        load_exports(warehouse, landing_dir)
        return (
            compute_file_overlap(warehouse.table(RAW))
            .drop("source_file")
            .select(F.lit(warehouse.env).alias("env"), "*")
        )

    return reduce(
        DataFrame.union, _run_per_environment(spark, data_dir, compute_overlap).values()
    )


def blame_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute quality gate failures to their source exports and report what withdrawing each would lose or fix."""

    def compute_impact(warehouse: Warehouse, landing_dir: str) -> DataFrame:
        load_exports(warehouse, landing_dir)
        impact_df = blame.compute_export_impact(warehouse.table(RAW)).drop(
            "source_file"
        )
        return impact_df.select(F.lit(warehouse.env).alias("env"), "*")

    return reduce(
        DataFrame.union, _run_per_environment(spark, data_dir, compute_impact).values()
    )


def withdraw_unreliable_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw loaded exports with a record error rate above 10% and build the report from the remaining ones."""

    def withdraw_and_build(warehouse: Warehouse, landing_dir: str) -> DataFrame:
        load_exports(warehouse, landing_dir)
        withdraw_high_error_exports(warehouse)
        refresh.build_models(warehouse, gated=False)
        columns = (
            "product_id",
            "primary_category",
            "discounted_price",
            "business_action_flag",
        )
        return warehouse.table(REPORT).select(
            F.lit(warehouse.env).alias("env"), *columns
        )

    return reduce(
        DataFrame.union,
        _run_per_environment(spark, data_dir, withdraw_and_build).values(),
    )


def load_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's price, rating and volume drift between consecutive weekly loads."""
    files_df = read_table(spark, data_dir, "listing_files")
    week_lookup = LookupTable(
        files_df.select("file_id", "env", utc_week("landed_at").alias("week_start")),
        ["file_id"],
    )
    exports = ExportFiles(
        list_exports(spark, list(inputs.write_landing_files(spark, data_dir).values()))
    )
    return compute_load_drift(
        week_lookup.join(exports.accepted_records()), week_lookup.table.drop("file_id")
    )


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed, deduplicated row per product from the staging view, which is not materialized."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir)
    refresh.build_models(warehouse, [STAGING], gated=False)
    return warehouse.table(STAGING)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the product dimension, and read it back."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir)
    refresh.build_models(warehouse, [STAGING, DIMENSION], gated=False)
    return warehouse.table(DIMENSION)


def fct_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the product fact table, and read it back."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir)
    refresh.build_models(warehouse, [STAGING, FACT], gated=False)
    return warehouse.table(FACT)


def product_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension, fact and report tables and return the report, which flags products worth reselling."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir)
    refresh.build_models(warehouse, gated=False)
    return warehouse.table(REPORT)


def refresh_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged product, either quarantined with its failed rules or published with its action flag."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir)
    refresh.require_passed(refresh.build_with_quarantine(warehouse))
    quarantined_df = warehouse.table(QUARANTINE).selectExpr(
        "product_id", "true AS quarantined", "broken_rules"
    )
    published_df = warehouse.table(REPORT).selectExpr(
        "product_id", "false AS quarantined", "business_action_flag"
    )
    return quarantined_df.unionByName(published_df, allowMissingColumns=True)


def export_report_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored report twice to one folder and read it back. The second export overwrites the first."""
    report_df = _build_report_warehouse(spark, data_dir).table(REPORT)
    output_dir = scratch_folder(spark, "extract")
    for _ in range(2):
        publish.export_extract(report_df, output_dir)
    return publish.read_extract(spark, output_dir)


def run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized query on the stored report for the margins of one category's highly rated products."""
    params = {"category": "Kids'Corner", "lowest_rating": Decimal("4.0")}
    return _build_report_warehouse(spark, data_dir).sql(
        _MARGIN_BY_SUB_CATEGORY, params, report=REPORT
    )


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the export rows in the raw table with the feed's listings, and read the table back."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir)
    warehouse.replace(
        RAW, inputs.read_snapshots(spark, data_dir).select(*LISTING_COLUMNS)
    )
    return warehouse.table(RAW)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reopen a warehouse from its root folder alone, and read its raw table by environment, layer and name."""
    existing_warehouse = inputs.create_scratch_warehouse(spark, data_dir)
    return Warehouse(spark, existing_warehouse.root, existing_warehouse.env).table(RAW)


def export_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged products as a Parquet extract, and read it back."""
    return publish.export_extract(
        inputs.load_staged_products(spark, data_dir), scratch_folder(spark, "extract")
    )


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored fact table to the stored dimension, with prices in dollars."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir)
    refresh.build_models(warehouse, [STAGING, DIMENSION, FACT], gated=False)
    return marts.join_star(warehouse.table(FACT), warehouse.table(DIMENSION))
