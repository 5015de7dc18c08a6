"""Audit landed files: per-file load status, report lineage and drift between loads."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.jobs.ingest import (
    DamagedExportsError,
    build_file_audit,
    get_raw_fingerprint,
    withdraw_exports,
)
from shelfscout.jobs.publish import export_extract
from shelfscout.jobs.refresh import BuildResult, refresh_warehouse, update_models
from shelfscout.jobs.relations import LINEAGE, RAW, REJECTED, REPORT
from shelfscout.plans.blame import count_errors_by_file
from shelfscout.plans.drift import CRITICAL_VALUE, compute_load_drift
from shelfscout.plans.lineage import report_lineage
from shelfscout.plans.report import SNIPE
from shelfscout.sources.csv_exports import (
    DAMAGED,
    SEPARATORS,
    ExportFiles,
    list_exports,
)
from shelfscout.sources.extracts import ExtractFolder
from shelfscout.sources.warehouse import Warehouse

MAX_ERROR_PERCENT = 10


class StaleReportError(RuntimeError):
    """Raised when the stored report was not built from the current contents of the raw table."""


def refresh_and_audit(
    warehouse: Warehouse, source: str, separators: Mapping[str, str] = SEPARATORS
) -> DataFrame:
    """Run a gated refresh from ``source``, skipping damaged exports, and return :func:`audit_files_with_snipe_counts`."""
    refresh_warehouse(warehouse, source, separators=separators, skip_damaged=True)
    return audit_files_with_snipe_counts(warehouse)


def report_is_current(warehouse: Warehouse) -> bool:
    """Return whether the stored report covers all loaded data. A failed quality gate leaves it stale."""
    report = warehouse.current(REPORT)
    return report is not None and report.facts.get("source") == get_raw_fingerprint(
        warehouse
    )


def refresh_if_stale(
    warehouse: Warehouse, extract_folder: str | None = None
) -> list[BuildResult]:
    """Run a gated rebuild if the raw table has changed, and export the last good report if the extract is outdated."""
    build_results = [] if report_is_current(warehouse) else update_models(warehouse)
    # An interrupted run may have published a report without exporting it, so check even if this run failed its gate.
    report = warehouse.current(REPORT)
    if (
        extract_folder
        and report
        and ExtractFolder(warehouse.spark, extract_folder).origin() != report.uri
    ):
        export_extract(warehouse.table(REPORT), extract_folder, origin=report.uri)
    return build_results


def withdraw_high_error_exports(
    warehouse: Warehouse, max_error_percent: float = MAX_ERROR_PERCENT
) -> int:
    """Withdraw files whose error rate exceeds ``max_error_percent`` and return how many were withdrawn.

    If a file has many invalid records, its other values can't be trusted either, even though they pass validation.
    See :func:`count_errors_by_file` for how errors are counted.
    """
    error_counts = count_errors_by_file(warehouse.table(RAW), warehouse.table(REJECTED))
    exceeds_threshold = 100 * F.col("error_count") > max_error_percent * F.col(
        "record_count"
    )
    return withdraw_exports(warehouse, error_counts.filter(exceeds_threshold))


def audit_files_with_snipe_counts(warehouse: Warehouse) -> DataFrame:
    """Return :func:`build_file_audit` with ``snipe_count``, the number of snipe-flagged products in each file.

    The count shows which suppliers' exports are valuable. It is null if no up-to-date report passed the quality gates.
    """
    audit = build_file_audit(warehouse)
    if not report_is_current(warehouse):
        return audit.withColumn("snipe_count", F.lit(None).cast("bigint"))
    snipes = (
        warehouse.table(REPORT)
        .filter(F.col("business_action_flag") == SNIPE)
        .select("product_id")
    )
    file_snipes = (
        warehouse.table(RAW)
        .select("source_file", "product_id")
        .distinct()
        .join(snipes, "product_id", "left_semi")
    )
    joined = audit.join(
        file_snipes.groupBy("source_file").agg(F.count("*").alias("snipe_count")),
        "source_file",
        "left",
    )
    return joined.withColumn(
        "snipe_count",
        F.when(F.isnotnull("row_count"), F.coalesce("snipe_count", F.lit(0))),
    )


def trace_lineage(warehouse: Warehouse) -> DataFrame:
    """Write the output of :func:`report_lineage` to the lineage table and return that table."""
    if not report_is_current(warehouse):
        raise StaleReportError(
            f"{warehouse.name(REPORT)} doesn't come from the loaded exports; refresh it first"
        )
    lineage = report_lineage(warehouse.table(RAW), warehouse.table(REPORT))
    warehouse.replace(LINEAGE, lineage, source=get_raw_fingerprint(warehouse))
    return warehouse.table(LINEAGE)


def compare_loads(
    spark: SparkSession,
    folders: Sequence[str],
    separators: Mapping[str, str] = SEPARATORS,
    critical_value: float = CRITICAL_VALUE,
    nested: bool = False,
) -> DataFrame:
    """Run :func:`compute_load_drift` on consecutive export folders, with ``load`` as the zero-based folder index."""
    load_dfs = []
    for load_index, folder in enumerate(folders):
        files = ExportFiles(list_exports(spark, [folder], nested), separators)
        if files.counts[DAMAGED]:
            raise DamagedExportsError(
                f"Nothing was compared. {files.describe(DAMAGED)}"
            )
        load_dfs.append(
            files.accepted_records().withColumn(
                "load", F.lit(load_index).cast("bigint")
            )
        )
    load_ids = spark.range(len(folders)).toDF("load")
    return compute_load_drift(
        reduce(DataFrame.union, load_dfs), load_ids, critical_value
    )
