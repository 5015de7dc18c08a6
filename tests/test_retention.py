"""Tests for retention, cleanup and crash recovery across runs that share only storage."""

import shutil
from pathlib import Path

import pytest

from shelfscout.jobs.publish import export_extract, read_extract
from shelfscout.sources import extracts, table_folder
from shelfscout.sources.extracts import ExtractFolder
from shelfscout.sources.files import ManagedFolder
from shelfscout.sources.housekeeping import find_cleanup_candidates
from shelfscout.sources.keyed_table import KeyedTable
from shelfscout.sources.warehouse import Relation, Warehouse
from tests.support import killed_between_renames

NUMBERS_RELATION = Relation("marts", "numbers")


@pytest.fixture
def become(monkeypatch):
    """Return a function that switches to the given run ID, isolating each run's in-memory state."""
    state_by_run = {}

    def switch_run(run_id: str) -> None:
        own_versions, own_extracts = state_by_run.setdefault(run_id, ({}, {}))
        monkeypatch.setattr(table_folder, "THIS_RUN", run_id)
        monkeypatch.setattr(table_folder, "_own_versions", own_versions)
        monkeypatch.setattr(extracts, "_own_extracts", own_extracts)

    return switch_run


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_expired_versions_are_read_from_storage_regardless_of_caller_retention(
    spark, warehouse, become
):
    unmanaged_dir = to_local_path(warehouse.folder(NUMBERS_RELATION).uri) / "v000002"
    unmanaged_dir.mkdir(parents=True)
    (unmanaged_dir / "notes.txt").write_text("not the library's")
    for run_index in range(5):
        become(f"night {run_index}")
        Warehouse(spark, warehouse.root, warehouse.env, keep_versions=3).replace(
            NUMBERS_RELATION, spark.range(run_index + 1)
        )

    become("housekeeper")
    expired = Warehouse(spark, warehouse.root, warehouse.env, keep_versions=1).expired()
    assert [
        (to_local_path(candidate.uri).name, candidate.reason) for candidate in expired
    ] == [
        ("v000003", "expired version"),
        ("v000004", "expired version"),
    ]
    assert all(candidate.size > 0 for candidate in expired)
    for candidate in expired:
        shutil.rmtree(to_local_path(candidate.uri))
    assert [
        version.run for version in warehouse.folder(NUMBERS_RELATION).versions()
    ] == ["night 2", "night 3", "night 4"]
    assert (warehouse.table(NUMBERS_RELATION).count(), warehouse.expired()) == (5, [])
    assert [path.name for path in unmanaged_dir.iterdir()] == ["notes.txt"]


def test_version_appended_to_by_another_run_is_not_deleted(spark, warehouse, become):
    become("long-lived")
    warehouse.replace(NUMBERS_RELATION, spark.range(1))
    become("visitor")
    warehouse.append(NUMBERS_RELATION, spark.range(1))
    become("long-lived")
    for _ in range(3):
        warehouse.replace(NUMBERS_RELATION, spark.range(1))
    assert warehouse.folder(NUMBERS_RELATION).numbers() == [1, 3, 4]
    assert [to_local_path(candidate.uri).name for candidate in warehouse.expired()] == [
        "v000001"
    ]


def test_cleanup_candidates_include_stale_stream_state_and_abandoned_drafts(
    spark, warehouse, become
):
    for run_index in range(3):
        become(f"run {run_index}")
        state_table = KeyedTable(
            spark, f"{warehouse.stream_folder('best-listings')}/state", ["id"], ["id"]
        )
        state_table.merge(spark.range(run_index + 3))
        state_table.discard_superseded()
    warehouse.draft(NUMBERS_RELATION, spark.range(1))
    assert [candidate.reason for candidate in warehouse.expired()] == [
        "expired version"
    ] * 2
    cleanup_candidates = warehouse.expired(idle_hours=-1)
    assert sorted(candidate.reason for candidate in cleanup_candidates) == [
        "abandoned draft",
        *["expired version"] * 2,
    ]
    for candidate in cleanup_candidates:
        shutil.rmtree(to_local_path(candidate.uri))
    assert state_table.read().count() == 5


def test_reads_last_good_extract_after_crash_between_renames(spark, tmp_path, become):
    folder = str(tmp_path / "dashboard" / "extract")
    for row_count in range(1, 5):
        become(f"run {row_count}")
        export_extract(spark.range(row_count), folder)
    with killed_between_renames(), pytest.raises(InterruptedError):
        export_extract(spark.range(9), folder)

    become("reader")
    assert not Path(folder, "current").exists()
    assert read_extract(spark, folder).count() == 4
    replaced_extracts = find_cleanup_candidates(spark, str(tmp_path))
    assert [
        spark.read.parquet(candidate.uri).count() for candidate in replaced_extracts
    ] == [1, 2, 3]

    become("next writer")
    ExtractFolder(spark, folder).recover()
    assert spark.read.parquet(f"{folder}/current").count() == 4
    assert export_extract(spark.range(5), folder).count() == 5
    assert [
        candidate.reason for candidate in find_cleanup_candidates(spark, str(tmp_path))
    ] == ["replaced extract"] * 4


def test_failed_swap_rolls_back_to_previous_extract(spark, tmp_path, monkeypatch):
    export_extract(spark.range(2), str(tmp_path))
    original_rename = ManagedFolder.rename

    def fail_on_draft_rename(self, target):
        if "_drafts" in self.uri:
            raise PermissionError
        original_rename(self, target)

    with monkeypatch.context() as patcher, pytest.raises(PermissionError):
        patcher.setattr(ManagedFolder, "rename", fail_on_draft_rename)
        export_extract(spark.range(9), str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "current")).count() == 2
    assert export_extract(spark.range(3), str(tmp_path)).count() == 3
    assert find_cleanup_candidates(spark, str(tmp_path)) == []
    with pytest.raises(FileNotFoundError, match="Nothing has been exported"):
        read_extract(spark, str(tmp_path / "unused"))
