"""Ingest CSV exports into the raw table as they land, and optionally refresh the dashboard extract."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfscout.jobs.ingest import (
    append_new_exports,
    create_raw_tables,
    build_file_audit,
)
from shelfscout.jobs.landing import audit_files_with_snipe_counts, refresh_if_stale
from shelfscout.sources.csv_exports import SEPARATORS, watch_exports
from shelfscout.sources.extracts import ExtractFolder
from shelfscout.sources.warehouse import Warehouse
from shelfscout.streaming.base import StreamJob


class ExportIngestion(StreamJob):
    """Ingests each file exactly once, producing the same rows as a full load of the folder's intact files.

    ``separators`` maps file name patterns to field separators. For non-atomic uploads, ``settle_seconds``
    defers a file until it has been unmodified for that long. ``nested`` includes subfolders. See
    :func:`append_new_exports` for corrupt file handling and ``reload_changed``.
    """

    name = "exports"

    def __init__(
        self,
        warehouse: Warehouse,
        separators: Mapping[str, str] = SEPARATORS,
        settle_seconds: float = 0,
        nested: bool = False,
        reload_changed: bool = False,
    ):
        super().__init__(warehouse.spark, warehouse.stream_folder(self.name))
        self._warehouse = warehouse
        self._separators = separators
        self._settle_seconds = settle_seconds
        self._nested = nested
        self._reload_changed = reload_changed
        create_raw_tables(warehouse)

    def source(self, landing_dir: str) -> DataFrame:
        listing_args = self._separators, self._settle_seconds, self._nested
        return watch_exports(
            self.spark, landing_dir, *listing_args, reload_changed=self._reload_changed
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        append_new_exports(
            self._warehouse, batch_df, self._separators, self._reload_changed
        )

    def result(self) -> DataFrame:
        """Return the ingestion status of every file seen so far."""
        return build_file_audit(self._warehouse)


class DashboardFeed(ExportIngestion):
    """After each batch, refreshes the models, runs their quality gates and exports the report if they pass.

    A failed gate does not stop the stream: the last good report and extract are kept, and the next batch runs as usual.
    """

    name = "dashboard"

    def __init__(
        self,
        warehouse: Warehouse,
        extract_folder: str,
        separators: Mapping[str, str] = SEPARATORS,
        settle_seconds: float = 0,
        nested: bool = False,
        reload_changed: bool = False,
    ):
        super().__init__(warehouse, separators, settle_seconds, nested, reload_changed)
        self._extract_folder = extract_folder
        ExtractFolder(self.spark, extract_folder).recover()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        refresh_if_stale(self._warehouse, self._extract_folder)

    def result(self) -> DataFrame:
        return audit_files_with_snipe_counts(self._warehouse)
