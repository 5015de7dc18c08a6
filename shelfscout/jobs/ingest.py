"""Load CSV exports into an environment's raw table, routing malformed records to the rejected table.

The ``landed_files`` ledger tracks the ingestion status of every file. A full load overwrites all three tables,
and an incremental load appends files that are not yet in the ledger, so the two modes can be interleaved.
A file's records are deleted when the file is withdrawn or superseded by a corrected version.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscout.jobs.relations import LANDED_FILES, RAW, REJECTED
from shelfscout.operators.best_rows import first_row_per_group
from shelfscout.operators.joins import LookupTable
from shelfscout.session import run_concurrently
from shelfscout.sources.csv_exports import (
    CHANGED,
    DAMAGED,
    IGNORED,
    LISTING_SCHEMA,
    LOADED,
    RECORD_FIELDS,
    SEPARATORS,
    WITHDRAWN,
    ExportFiles,
    file_name,
    inspect_contents,
    inspect_exports,
    list_exports,
    path_suffix,
    separator_by_name,
)
from shelfscout.sources.scratch import checkpoint
from shelfscout.sources.table_folder import Draft
from shelfscout.sources.tables import small_table
from shelfscout.sources.warehouse import Relation, Warehouse

logger = logging.getLogger(__name__)

SCHEMAS = {
    LANDED_FILES: f"{LISTING_SCHEMA}, batch bigint",
    REJECTED: "file_id bigint, source_file string, record_number bigint, rejected_record string",
    RAW: f"file_id bigint, {RECORD_FIELDS}",
}

# Statuses of files whose records are stored in the raw layer.
_STORED_STATUSES = (LOADED, CHANGED)


@dataclass(frozen=True)
class LoadAudit:
    """Target location and file and row counts of a load."""

    env: str
    table_name: str
    location: str
    file_count: int
    row_count: int
    rejected_count: int
    ignored_count: int
    damaged_count: int


class DamagedExportsError(RuntimeError):
    """Some exports can't be read, so the raw table was not replaced."""


class UnknownExportError(ValueError):
    """A name fits no landed file, or several."""


def load_exports(
    warehouse: Warehouse,
    *folders: str,
    files: ExportFiles | None = None,
    skip_damaged: bool = False,
) -> LoadAudit:
    """Overwrite the raw table with all records from the exports in ``folders``, storing every value as a string.

    Pass ``files`` to reuse an existing listing of those folders. A missing file would skew every benchmark, so a
    damaged file raises :class:`DamagedExportsError` before anything is written, unless ``skip_damaged`` is set.
    """
    spark = warehouse.spark
    files = files or ExportFiles(list_exports(spark, folders))
    if files.counts[DAMAGED] and not skip_damaged:
        raise DamagedExportsError(f"Nothing was loaded. {files.describe(DAMAGED)}")
    write_ledger_draft = partial(
        warehouse.draft, LANDED_FILES, _build_ledger_rows(files, batch=None)
    )
    (accepted, rejected), ledger = run_concurrently(
        spark, partial(_write_record_drafts, warehouse, files), write_ledger_draft
    )
    row_count, rejected_count = run_concurrently(
        spark, accepted.read().count, rejected.read().count
    )
    warehouse.publish(LANDED_FILES, ledger, source=files.fingerprint)
    warehouse.publish(REJECTED, rejected, source=files.fingerprint, rows=rejected_count)
    version = warehouse.publish(RAW, accepted, source=files.fingerprint, rows=row_count)
    audit = LoadAudit(
        env=warehouse.env,
        table_name=warehouse.name(RAW),
        location=version.uri,
        file_count=files.counts[LOADED],
        row_count=row_count,
        rejected_count=rejected_count,
        ignored_count=files.counts[IGNORED],
        damaged_count=files.counts[DAMAGED],
    )
    logger.info("Loaded %s", audit)
    return audit


def append_new_exports(
    warehouse: Warehouse,
    entries_df: DataFrame,
    separators: Mapping[str, str] = SEPARATORS,
    reload_changed: bool = False,
) -> None:
    """Append records from the landing folder files in ``entries_df`` that aren't loaded yet, each file exactly once.

    A batch is recorded in the ledger before it is read, so the next call resumes the same batch after an interruption.
    A damaged file doesn't fail the batch and is retried once replaced; an ignored file is retried once a pattern matches
    it. Changes to a loaded file are only reported, unless ``reload_changed`` is set, in which case its old records are
    deleted and it is loaded as a new file. All reloads in a batch share one rewrite of the raw table.
    """
    batch = _get_next_batch_id(warehouse)
    files = ExportFiles(
        _detect_file_changes(
            entries_df, get_latest_ledger_entries(warehouse), separators, reload_changed
        ),
        separators=None,
    )
    if any(files.counts.values()):
        warehouse.append(LANDED_FILES, _build_ledger_rows(files, batch), batch)
        if reload_changed:
            _remove_superseded_records(warehouse, batch)
        _append_records(warehouse, files, batch)


def withdraw_exports(warehouse: Warehouse, exports_df: DataFrame) -> int:
    """Delete all raw and rejected records of the files in the ``source_file`` column, and return the file count.

    No export is re-read, and files that aren't loaded are skipped. The files remain in the landing folder: streams
    ignore them until they are replaced, and a full load ingests them again. A withdrawal is a regular batch, so after
    an interruption the next call to this function or :func:`append_new_exports` completes it.
    """
    paths_df = checkpoint(exports_df.select(F.col("source_file").alias("path")))
    batch = _get_next_batch_id(warehouse)
    stored_df = (
        get_latest_ledger_entries(warehouse)
        .filter(F.col("status").isin(*_STORED_STATUSES))
        .join(paths_df, "path", "left_semi")
    )
    files = ExportFiles(
        stored_df.drop("batch").withColumn("status", F.lit(WITHDRAWN)), separators=None
    )
    if files.counts[WITHDRAWN]:
        warehouse.append(LANDED_FILES, _build_ledger_rows(files, batch), batch)
        _remove_superseded_records(warehouse, batch)
        _append_records(warehouse, files, batch)
    return files.counts[WITHDRAWN]


def resolve_export_names(warehouse: Warehouse, names: Collection[str]) -> DataFrame:
    """Resolve each name, a path suffix such as ``7.csv`` or ``acme/7.csv``, to its ``source_file``.

    Raises :class:`UnknownExportError` unless each name matches exactly one file in the ledger.
    """
    paths_df = (
        warehouse.table(LANDED_FILES)
        .select(F.col("path").alias("source_file"))
        .distinct()
    )
    resolved_rows = []
    for name in names:
        matches = paths_df.filter(path_suffix("source_file", name) == name).take(2)
        if len(matches) != 1:
            raise UnknownExportError(
                f"{name!r} fits {'several landed files' if matches else 'no landed file'}"
            )
        resolved_rows.append(tuple(matches[0]))
    return small_table(warehouse.spark, resolved_rows, "source_file string")


def create_raw_tables(warehouse: Warehouse) -> None:
    """Create any missing raw layer tables as empty tables."""
    for relation, schema in SCHEMAS.items():
        warehouse.create_if_missing(relation, StructType.fromDDL(schema))


def get_raw_fingerprint(warehouse: Warehouse) -> str:
    """Return a fingerprint of the raw table, based on the files of its last full load and any later batches."""
    load_fingerprint = warehouse.current(RAW).facts.get("source", "")
    batch = warehouse.last_batch(RAW)
    return load_fingerprint if batch < 0 else f"{load_fingerprint}+{batch}"


def get_latest_ledger_entries(
    warehouse: Warehouse, before: int | None = None
) -> DataFrame:
    """Return each file's latest ledger entry, optionally ``before`` a batch. Damaged entries win ties within a batch."""
    ledger_df = warehouse.table(LANDED_FILES)
    if before is not None:
        ledger_df = ledger_df.filter(F.isnull("batch") | (F.col("batch") < before))
    return first_row_per_group(
        ledger_df, ["path"], ["batch DESC NULLS LAST", "damage DESC NULLS LAST"]
    )


def build_file_audit(warehouse: Warehouse) -> DataFrame:
    """Return each landed file's ``status``, its stored and rejected row counts if loaded, and any ``damage``."""
    audit_df = get_latest_ledger_entries(warehouse).withColumnRenamed(
        "path", "source_file"
    )
    for relation, count_column in ((RAW, "row_count"), (REJECTED, "rejected_count")):
        counts_df = (
            warehouse.table(relation)
            .groupBy("source_file")
            .agg(F.count("*").alias(count_column))
        )
        audit_df = audit_df.join(counts_df, "source_file", "left")
        audit_df = audit_df.withColumn(
            count_column,
            F.when(
                F.col("status").isin(*_STORED_STATUSES),
                F.coalesce(count_column, F.lit(0)),
            ),
        )
    landed_name = file_name("source_file").alias("landed_name")
    return audit_df.select(
        "source_file", landed_name, "status", "row_count", "rejected_count", "damage"
    )


def _require_consistent_ledger(warehouse: Warehouse) -> None:
    """Raise if the raw table and ledger are out of sync, since appending could then load a file twice."""
    create_raw_tables(warehouse)
    load_fingerprints = {
        warehouse.current(relation).facts.get("source") for relation in SCHEMAS
    }
    if len(load_fingerprints) > 1 or warehouse.last_batch(RAW) > warehouse.last_batch(
        LANDED_FILES
    ):
        raise RuntimeError(
            f"The last full load of {warehouse.name(RAW)} didn't finish; run it again first"
        )


def _get_next_batch_id(warehouse: Warehouse) -> int:
    """Recover any interrupted batch, then return the next batch id."""
    _require_consistent_ledger(warehouse)
    last_batch = warehouse.last_batch(LANDED_FILES)
    if warehouse.last_batch(RAW) < last_batch:
        _recover_batch(warehouse, last_batch)
    return last_batch + 1


def _recover_batch(warehouse: Warehouse, batch: int) -> None:
    """Complete a batch that was recorded in the ledger but interrupted before all its records were stored.

    A file that has since been deleted or corrupted gets a new damaged entry, and its stored records are rolled back.
    That entry has a null ``modified_at``, so the file is loaded if it reappears, even unchanged. Each step is idempotent.
    """

    def read_batch_entries() -> DataFrame:
        return (
            get_latest_ledger_entries(warehouse)
            .filter(F.col("batch") == batch)
            .drop("batch")
        )

    inspected_df = inspect_contents(
        read_batch_entries().filter(F.col("status") == LOADED)
    )
    null_mtime_df = inspected_df.withColumn(
        "modified_at", F.lit(None).cast("timestamp")
    )
    damaged_files = ExportFiles(
        null_mtime_df.filter(F.col("status") == DAMAGED), separators=None
    )
    if damaged_files.counts[DAMAGED]:
        warehouse.append(LANDED_FILES, _build_ledger_rows(damaged_files, batch))
    files = ExportFiles(read_batch_entries(), separators=None)
    if files.counts[DAMAGED] and warehouse.last_batch(REJECTED) == batch:
        _remove_records(
            warehouse, [REJECTED], files.listing.filter(F.col("status") == DAMAGED)
        )
    _remove_superseded_records(warehouse, batch)
    _append_records(warehouse, files, batch)


def _remove_superseded_records(warehouse: Warehouse, batch: int) -> None:
    """Delete previously loaded records of a batch's files from the tables that haven't committed the batch yet."""
    batch_paths_df = (
        warehouse.table(LANDED_FILES).filter(F.col("batch") == batch).select("path")
    )
    stored_df = get_latest_ledger_entries(warehouse, before=batch).filter(
        F.col("status").isin(*_STORED_STATUSES)
    )
    pending_relations = [
        relation
        for relation in (REJECTED, RAW)
        if warehouse.last_batch(relation) < batch
    ]
    _remove_records(
        warehouse,
        pending_relations,
        stored_df.join(batch_paths_df, "path", "left_semi"),
    )


def _remove_records(
    warehouse: Warehouse, relations: Collection[Relation], files: DataFrame
) -> None:
    """Rewrite tables without the records of the given files, preserving their load fingerprint and last batch id."""
    path_lookup = LookupTable(
        files.select(F.col("path").alias("source_file")), ["source_file"]
    )
    if path_lookup.table.isEmpty():
        return
    for relation in relations:
        metadata = warehouse.current(relation).facts | {
            "rows": None,
            "last_batch": warehouse.last_batch(relation),
        }
        warehouse.replace(
            relation,
            path_lookup.join(warehouse.table(relation), "left_anti"),
            **metadata,
        )


def _detect_file_changes(
    entries_df: DataFrame,
    known: DataFrame,
    separators: Mapping[str, str],
    reload_changed: bool,
) -> DataFrame:
    """Return the files that need a new ledger entry, in the schema of :func:`inspect_exports`."""
    before = known.select(
        "path", F.struct("status", "length", "modified_at").alias("before")
    )
    status = F.col("before.status")
    is_modified = ~F.struct("length", "modified_at").eqNullSafe(
        F.struct("before.length", "before.modified_at")
    )
    is_newly_matched = (status == IGNORED) & separator_by_name(separators).isNotNull()
    joined_df = entries_df.join(before, "path", "left")
    needs_update = (
        status.isNull() | is_newly_matched | (status != IGNORED) & is_modified
    )
    if reload_changed:
        return inspect_exports(
            joined_df.filter(needs_update | (status == CHANGED)), separators
        )
    updates_df = checkpoint(joined_df.filter(needs_update))
    changed_df = (
        updates_df.filter(status.isin(*_STORED_STATUSES))
        .drop("before")
        .withColumn("status", F.lit(CHANGED))
    )
    pending_df = updates_df.filter(status.isNull() | ~status.isin(*_STORED_STATUSES))
    return inspect_exports(pending_df, separators).unionByName(
        changed_df, allowMissingColumns=True
    )


def _build_ledger_rows(files: ExportFiles, batch: int | None) -> DataFrame:
    return files.listing.withColumn("batch", F.lit(batch).cast("bigint")).hint(
        "rebalance"
    )


def _append_records(warehouse: Warehouse, files: ExportFiles, batch: int) -> None:
    accepted, rejected = _write_record_drafts(warehouse, files)
    warehouse.append(REJECTED, rejected, batch)
    warehouse.append(RAW, accepted, batch)


def _write_record_drafts(
    warehouse: Warehouse, files: ExportFiles
) -> tuple[Draft, Draft]:
    """Write drafts of the raw and rejected tables in a single pass over the files."""
    for status in (IGNORED, DAMAGED, CHANGED, WITHDRAWN):
        if files.counts[status]:
            logger.warning("%s", files.describe(status))
    folder = warehouse.folder(RAW)
    if not files.counts[LOADED]:
        return tuple(
            folder.empty_draft(StructType.fromDDL(SCHEMAS[relation]))
            for relation in (RAW, REJECTED)
        )
    accepted, rejected = folder.draft_split(
        files.records(), F.col("rejected_record").isNull()
    )
    return accepted.select(SCHEMAS[RAW]), rejected.select(SCHEMAS[REJECTED])
