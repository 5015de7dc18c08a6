"""Full loads and streaming ingestion account for every landed file. The corrupt files are synthetic."""

import bz2
import gzip
import os
from functools import partial

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from shelfscout.jobs.ingest import DamagedExportsError, build_file_audit, load_exports
from shelfscout.jobs.landing import refresh_and_audit
from shelfscout.jobs.publish import read_extract
from shelfscout.jobs.relations import LANDED_FILES, RAW, REJECTED, REPORT
from shelfscout.plans.overlap import compute_file_overlap
from shelfscout.sources import warehouse as warehouse_module
from shelfscout.sources.csv_exports import ExportFiles, list_exports
from shelfscout.sources.warehouse import Warehouse
from shelfscout.streaming.exports import DashboardFeed, ExportIngestion
from tests.landing import (
    RECORDS,
    SEPARATORS,
    append,
    make_csv_export,
    write_landing_files,
    get_file_statuses,
    stopped_before_appending_to,
    get_stored_ids,
)
from tests.support import assert_same_rows, by_key, killed_between_renames

GZIPPED_CSV = gzip.compress(
    "".join(
        ["product_id,rating\n", *(f"p{number},4\n" for number in range(5_000))]
    ).encode()
)
INTACT_FILES = {
    "1.csv": b"product_id,rating\na,1\nshort\n",
    "_4.CSV": b"rating,product_id\n2,b\n",
    "2.semi.csv": b"product_id;rating\nc,d;3\n",
    "3.tsv.gz": gzip.compress(b"product_id\trating\n") + gzip.compress(b"e\t4\n"),
    "packed [sic] 100%.csv": gzip.compress(b"product_id\nf\n"),
}
CORRUPT_FILES = {
    "half.csv.gz": GZIPPED_CSV[: len(GZIPPED_CSV) // 2],
    "checksum.csv.gz": GZIPPED_CSV[:-8] + bytes(8),
    "garbled.csv.gz": GZIPPED_CSV[:20] + b"\xff" * 40 + GZIPPED_CSV[60:],
    "nothing.csv.gz": b"",
    "error page.csv.gz": b"<html>Not found</html>",
    "wide.csv": "product_id\ng\n".encode("utf-16"),
}


@pytest.mark.parametrize(
    ("ending", "compress"),
    [("zst", partial(pa.compress, codec="zstd", asbytes=True)), ("bz2", bz2.compress)],
)
def test_zstd_and_bzip2_files_load_completely_or_not_at_all(
    warehouse, tmp_path, ending, compress
):
    compressed = compress(gzip.decompress(GZIPPED_CSV))
    intact = {
        "whole": compressed,
        "parts": compress(b'\xef\xbb\xbf"product_id"\n"a\n') + compress(b'b"\n'),
    }
    corrupt = {
        "half": compressed[: len(compressed) // 2],
        "end": compressed[:-2],
        "tail": compressed + b"junk" * 9,
        "text": b"a\n1\n",
    }
    files = {
        f"{name}.csv.{ending}": content for name, content in (intact | corrupt).items()
    }
    files |= {
        "misnamed.csv": compress(b"product_id\nc\n"),
        "lookalike.csv": b"BZh9,product_id\n1,d\n",
    }
    load_exports(
        warehouse,
        write_landing_files(tmp_path, files | {f"empty.csv.{ending}": compress(b"")}),
        skip_damaged=True,
    )
    assert {
        name.partition(".")[0]: status
        for name, status in get_file_statuses(warehouse).items()
    } == {
        "whole": ("loaded", 5_000),
        "empty": ("loaded", 0),
        **dict.fromkeys(["parts", "misnamed", "lookalike"], ("loaded", 1)),
        **dict.fromkeys(corrupt, ("damaged", None)),
    }
    assert get_stored_ids(warehouse) == [
        "a\nb",
        "c",
        "d",
        *sorted(f"p{number}" for number in range(5_000)),
    ]


def test_duplicate_files_are_detected_by_listings_regardless_of_format(
    warehouse, tmp_path
):
    files = {
        "2.csv": b"product_id,rating\na,1\nb,2\na,1\n",
        "10.tsv.gz": gzip.compress(b'rating\tproduct_id\n2\t"b"\n1\ta\n'),
        "11.csv": b"product_id,rating\nb,2\nb,3\nc,\nshort\n",
        "12.csv": b"product_id,rating\nb,3\n,c\n",
        "13.csv": b"product_id,rating\n",
    }
    append(warehouse, tmp_path, files)
    assert sorted(
        compute_file_overlap(warehouse.table(RAW)).drop("source_file").collect()
    ) == [
        (2, 3, 2, 2, 0, None),
        (10, 2, 2, 0, 0, "2.csv"),
        (11, 3, 3, 2, 1, None),
        (12, 2, 2, 1, 1, None),
    ]


def test_full_load_fails_naming_corrupt_files_and_leaves_table_unchanged(
    warehouse, tmp_path
):
    load_exports(
        warehouse, write_landing_files(tmp_path, {"1.csv": INTACT_FILES["1.csv"]})
    )
    with pytest.raises(
        DamagedExportsError, match="6 landed files are damaged"
    ) as exc_info:
        load_exports(
            warehouse, write_landing_files(tmp_path, INTACT_FILES | CORRUPT_FILES)
        )
    assert all(name in str(exc_info.value) for name in CORRUPT_FILES)
    assert get_stored_ids(warehouse) == ["a"]


def test_streaming_ingestion_matches_full_load(spark, warehouse, tmp_path):
    files = list((CORRUPT_FILES | INTACT_FILES | {"notes.txt": b"no export"}).items())
    for batch in (files[::2], files[1::2]):
        ExportIngestion(warehouse, SEPARATORS).catch_up(
            write_landing_files(tmp_path, dict(batch))
        )
    full_load_warehouse = Warehouse.scratch(spark, "at_once")
    export_files = ExportFiles(list_exports(spark, [str(tmp_path)]), SEPARATORS)
    audit = load_exports(full_load_warehouse, files=export_files, skip_damaged=True)

    assert (audit.file_count, audit.damaged_count, audit.ignored_count) == (5, 6, 1)
    assert get_stored_ids(warehouse) == ["a", "b", "c,d", "e", "f"]
    for relation in (RAW, REJECTED):
        assert_same_rows(warehouse.table(relation), full_load_warehouse.table(relation))
    assert_same_rows(build_file_audit(warehouse), build_file_audit(full_load_warehouse))
    assert get_file_statuses(warehouse) == {
        **dict.fromkeys(INTACT_FILES, ("loaded", 1)),
        **dict.fromkeys(CORRUPT_FILES, ("damaged", None)),
        "notes.txt": ("ignored", None),
    }


def test_running_stream_waits_for_upload_to_settle_regardless_of_file_name(
    warehouse, tmp_path
):
    write_landing_files(tmp_path, {"_4.CSV": b"product_id\na\n"})
    query = ExportIngestion(warehouse, settle_seconds=3_600).start(
        str(tmp_path), every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert get_file_statuses(warehouse) == {}
        write_landing_files(tmp_path, {"_4.CSV": b"product_id\na\nb\n"})
        os.utime(tmp_path / "_4.CSV", (1_000, 1_000))
        # The first call may return after a directory listing that started before the file changed.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert get_stored_ids(warehouse) == ["a", "b"]


def test_files_are_rechecked_when_contents_or_patterns_change(
    warehouse, tmp_path, caplog
):
    load_exports(
        warehouse,
        write_landing_files(
            tmp_path,
            {"1.csv": b"product_id\na\n", "3.tsv.gz": INTACT_FILES["3.tsv.gz"]},
        ),
    )
    intact_gzip = gzip.compress(b"product_id\nb\n")
    append(
        warehouse,
        tmp_path,
        {"2.csv.gz": intact_gzip[:-3]},
        {"*.csv": ",", "*.csv.gz": ","},
    )
    assert get_file_statuses(warehouse) == {
        "1.csv": ("loaded", 1),
        "2.csv.gz": ("damaged", None),
        "3.tsv.gz": ("ignored", None),
    }

    for files in ({"1.csv": b"product_id\na\nlate\n", "2.csv.gz": intact_gzip}, {}):
        append(warehouse, tmp_path, files)
    assert get_file_statuses(warehouse) == {
        "1.csv": ("changed", 1),
        "2.csv.gz": ("loaded", 1),
        "3.tsv.gz": ("loaded", 1),
    }
    assert (get_stored_ids(warehouse), warehouse.last_batch(RAW)) == (
        ["a", "b", "e"],
        1,
    )
    assert "1 landed files have changed" in caplog.text


@pytest.mark.parametrize(
    "stopped_at", [LANDED_FILES, REJECTED, RAW], ids=lambda relation: relation.name
)
def test_ingestion_is_exactly_once_when_new_files_land_after_interrupted_write(
    warehouse, tmp_path, stopped_at
):
    with stopped_before_appending_to(stopped_at):
        append(warehouse, tmp_path, {"1.csv": INTACT_FILES["1.csv"]})
    append(warehouse, tmp_path, {"_4.CSV": INTACT_FILES["_4.CSV"]})
    assert (get_stored_ids(warehouse), warehouse.table(REJECTED).count()) == (
        ["a", "b"],
        1,
    )


@pytest.mark.parametrize(
    "stopped_at", [REJECTED, RAW], ids=lambda relation: relation.name
)
def test_deleted_file_does_not_block_recovery_and_loads_when_restored(
    warehouse, tmp_path, stopped_at
):
    with stopped_before_appending_to(stopped_at):
        append(
            warehouse,
            tmp_path,
            {
                "1.csv": INTACT_FILES["1.csv"],
                "2.csv": b"product_id,rating\nb,2\nbrief\n",
            },
        )
    mtime_ns = (tmp_path / "1.csv").stat().st_mtime_ns
    (tmp_path / "1.csv").unlink()
    with stopped_before_appending_to(RAW):
        append(warehouse, tmp_path, {})
    append(warehouse, tmp_path, {})
    assert get_file_statuses(warehouse) == {
        "1.csv": ("damaged", None),
        "2.csv": ("loaded", 1),
    }
    assert [row.rejected_record for row in warehouse.table(REJECTED).collect()] == [
        "brief"
    ]

    write_landing_files(tmp_path, {"1.csv": INTACT_FILES["1.csv"]})
    os.utime(tmp_path / "1.csv", ns=(mtime_ns, mtime_ns))
    append(warehouse, tmp_path, {})
    assert (get_stored_ids(warehouse), warehouse.table(REJECTED).count()) == (
        ["a", "b"],
        2,
    )


def test_append_fails_after_incomplete_full_load(warehouse, tmp_path):
    load_exports(
        warehouse, write_landing_files(tmp_path, {"1.csv": INTACT_FILES["1.csv"]})
    )
    warehouse.replace(
        LANDED_FILES,
        warehouse.table(LANDED_FILES).limit(0),
        source="of a later, stopped load",
    )
    with pytest.raises(RuntimeError, match="didn't finish"):
        append(warehouse, tmp_path, {})


def test_appended_batches_are_compacted_and_replays_are_idempotent(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_APPENDED_FOLDERS", 3)
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 1, 6):
        warehouse.append(RAW, spark.sql(f"SELECT '{batch_id}' AS product_id"), batch_id)
        assert (
            len({path.rpartition("/")[0] for path in warehouse.table(RAW).inputFiles()})
            <= 3
        )
    assert (get_stored_ids(warehouse), warehouse.last_batch(RAW)) == (
        list("0123456"),
        6,
    )


def test_audit_counts_snipes_per_file_unless_report_is_skipped(warehouse, tmp_path):
    def load_and_audit(files):
        audit_df = refresh_and_audit(
            warehouse, write_landing_files(tmp_path, files), SEPARATORS
        )
        return {
            row[0]: row[1:] for row in audit_df.drop("source_file", "damage").collect()
        }

    # The products flagged as snipes are a1 (listed in the first two records), a6 and u1.
    files = {
        "1.csv": make_csv_export(*RECORDS[:3], "short"),
        "2.csv.gz": gzip.compress(make_csv_export(*RECORDS[1:])),
    }
    assert load_and_audit(
        files | {"_3.CSV": make_csv_export(), "4.csv.gz": b"", "notes.txt": b""}
    ) == {
        "1.csv": ("loaded", 3, 1, 1),
        "2.csv.gz": ("loaded", 9, 0, 3),
        "_3.CSV": ("loaded", 0, 0, 0),
        "4.csv.gz": ("damaged", None, None, None),
        "notes.txt": ("ignored", None, None, None),
    }
    failed_gate_audit = load_and_audit({"5.csv": b"product_id\nunnamed\n"})
    assert (failed_gate_audit["1.csv"], failed_gate_audit["5.csv"]) == (
        ("loaded", 3, 1, None),
        ("loaded", 1, 0, None),
    )


def test_dashboard_extract_survives_crash_and_quality_gate_failure(
    spark, warehouse, example_report, tmp_path
):
    extract_path = str(tmp_path / "extract")

    def run_feed(files) -> DashboardFeed:
        job = DashboardFeed(
            Warehouse(spark, warehouse.root, warehouse.env), extract_path, SEPARATORS
        )
        job.catch_up(write_landing_files(tmp_path / "landing", files))
        return job

    run_feed(
        {
            "1.csv": make_csv_export(*RECORDS[:3]),
            "half.csv.gz": CORRUPT_FILES["half.csv.gz"],
        }
    )
    with killed_between_renames(), pytest.raises(
        StreamingQueryException, match="made-up kill"
    ):
        run_feed({"_2.CSV": make_csv_export(*RECORDS[3:])})
    assert by_key(read_extract(spark, extract_path)).keys() == {"a1", "a2"}

    failed_gate_job = run_feed({"3.csv": make_csv_export("x1,,Audio,₹5,₹4,20%,4.0,1")})
    assert {row.snipe_count for row in failed_gate_job.result().collect()} == {None}
    assert_same_rows(spark.read.parquet(f"{extract_path}/current"), example_report)

    recovered_job = run_feed(
        {"4.csv": make_csv_export("x1,Now named,Toys,₹5,₹4,20%,4.0,2")}
    )
    snipe_counts = {
        row.landed_name: row.snipe_count for row in recovered_job.result().collect()
    }
    assert snipe_counts == {
        "1.csv": 1,
        "half.csv.gz": None,
        "_2.CSV": 2,
        "3.csv": 1,
        "4.csv": 1,
    }
    assert_same_rows(read_extract(spark, extract_path), warehouse.table(REPORT))
