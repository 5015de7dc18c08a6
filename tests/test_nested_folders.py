"""Tests for ingesting landing folders with per-supplier or per-day subfolders."""

from shelfscout.jobs.ingest import build_file_audit
from shelfscout.jobs.refresh import refresh_warehouse
from shelfscout.jobs.relations import RAW
from shelfscout.sources.csv_exports import list_exports
from shelfscout.sources.warehouse import Warehouse
from shelfscout.streaming.exports import ExportIngestion
from tests.landing import write_landing_files, get_file_statuses, get_stored_ids
from tests.support import assert_same_rows

SEPARATORS = {"semi/*.csv": ";", "*.csv": ","}
NESTED_FILES = {
    "1.csv": b"product_id\na\n",
    "semi/1.csv": b"product_id;rating\nb,c;1\n",
    "semi/deeper/1.csv": b"product_id,rating\nd;e,1\n",
    "_late/day=2025-01-06/at 100%/2.csv": b"product_id\nf\n",
    ".upload/3.csv": b"product_id\nunfinished\n",
    "semi/_temporary/0/4.csv": b"product_id\nunfinished\n",
}


def test_streaming_ingestion_matches_full_load_for_nested_folders(
    spark, warehouse, tmp_path
):
    files = list(NESTED_FILES.items())
    (tmp_path / "empty").mkdir()
    for batch in (files[::2], files[1::2]):
        ExportIngestion(warehouse, SEPARATORS, nested=True).catch_up(
            write_landing_files(tmp_path, dict(batch))
        )
    full_load_warehouse = Warehouse.scratch(spark, "whole_tree")
    refresh_warehouse(
        full_load_warehouse,
        str(tmp_path),
        separators=SEPARATORS,
        models=[],
        nested=True,
    )

    assert get_stored_ids(warehouse) == ["a", "b,c", "d;e", "f"]
    ignored = {
        name
        for name, (status, _) in get_file_statuses(warehouse).items()
        if status == "ignored"
    }
    assert ignored == {".upload", "_temporary"}
    assert_same_rows(warehouse.table(RAW), full_load_warehouse.table(RAW))
    assert_same_rows(build_file_audit(warehouse), build_file_audit(full_load_warehouse))


def test_list_exports_deduplicates_overlapping_folders(spark, tmp_path):
    root = write_landing_files(tmp_path, NESTED_FILES)
    assert list_exports(spark, [root, f"{root}/"]).count() == 4
    assert list_exports(spark, [root, f"{root}/semi"], nested=True).count() == len(
        NESTED_FILES
    )
    assert list_exports(spark, [], nested=True).count() == 0
