"""Withdrawing or correcting exports matches a full load of the remaining files. The invalid files are synthetic."""

import pytest

from shelfscout import cli
from shelfscout.jobs.ingest import (
    UnknownExportError,
    append_new_exports,
    resolve_export_names,
    load_exports,
    withdraw_exports,
)
from shelfscout.jobs.landing import withdraw_high_error_exports
from shelfscout.jobs.publish import read_extract
from shelfscout.jobs.refresh import refresh_warehouse
from shelfscout.jobs.relations import RAW, REJECTED
from shelfscout.plans.blame import compute_export_impact
from shelfscout.sources.csv_exports import list_exports
from shelfscout.sources.warehouse import Warehouse
from shelfscout.streaming.exports import ExportIngestion
from tests.landing import (
    RECORDS,
    append,
    make_csv_export,
    write_landing_files,
    get_file_statuses,
    stopped_before_appending_to,
    get_stored_ids,
)
from tests.support import assert_same_rows

ORIGINAL_FILES = {
    "1.csv": b"product_id,rating\na,1\nshort\n",
    "2.csv": b"product_id,rating\nb,2\nbrief\n",
}
CORRECTED_FILES = {"1.csv": b"product_id,rating\nc,1\nd,1\ncurt\n"}


def offer(product_id: str, count: int, rating: int = 4) -> str:
    return f"{product_id},Lamp,Home,₹10,₹5,50%,{rating},{count}"


def get_stored_and_rejected(warehouse) -> tuple[list[str], list[str]]:
    return get_stored_ids(warehouse), sorted(
        row.rejected_record for row in warehouse.table(REJECTED).collect()
    )


def load_corrections(warehouse, landing_dir, files) -> None:
    append_new_exports(
        warehouse,
        list_exports(warehouse.spark, [write_landing_files(landing_dir, files)]),
        reload_changed=True,
    )


def test_withdrawn_file_is_excluded_until_replaced(warehouse, tmp_path):
    load_exports(warehouse, write_landing_files(tmp_path, ORIGINAL_FILES))
    assert [
        withdraw_exports(warehouse, resolve_export_names(warehouse, ["1.csv"]))
        for _ in range(2)
    ] == [1, 0]
    append(warehouse, tmp_path, {})
    assert get_file_statuses(warehouse) == {
        "1.csv": ("withdrawn", None),
        "2.csv": ("loaded", 1),
    }
    assert get_stored_and_rejected(warehouse) == (["b"], ["brief"])

    append(warehouse, tmp_path, CORRECTED_FILES)
    assert get_stored_and_rejected(warehouse) == (["b", "c", "d"], ["brief", "curt"])


def test_stream_reloads_changed_file_only_when_reload_is_enabled(warehouse, tmp_path):
    load_exports(warehouse, write_landing_files(tmp_path, ORIGINAL_FILES))
    ExportIngestion(warehouse).catch_up(write_landing_files(tmp_path, CORRECTED_FILES))
    assert get_stored_and_rejected(warehouse) == (["a", "b"], ["brief", "short"])
    ExportIngestion(warehouse, reload_changed=True).catch_up(str(tmp_path))
    assert get_stored_and_rejected(warehouse) == (["b", "c", "d"], ["brief", "curt"])


def test_corrupt_correction_removes_previously_loaded_records(warehouse, tmp_path):
    load_exports(warehouse, write_landing_files(tmp_path, ORIGINAL_FILES))
    load_corrections(warehouse, tmp_path, {"1.csv": b"\x1f\x8b\x08"})
    assert get_file_statuses(warehouse)["1.csv"] == ("damaged", None)
    assert get_stored_and_rejected(warehouse) == (["b"], ["brief"])


@pytest.mark.parametrize(
    "stopped_at", [REJECTED, RAW], ids=lambda relation: relation.name
)
def test_interrupted_correction_completes_even_with_reload_disabled(
    warehouse, tmp_path, stopped_at
):
    append(warehouse, tmp_path, ORIGINAL_FILES)
    with stopped_before_appending_to(stopped_at):
        load_corrections(warehouse, tmp_path, CORRECTED_FILES)
    append(warehouse, tmp_path, {})
    assert get_stored_and_rejected(warehouse) == (["b", "c", "d"], ["brief", "curt"])


def test_withdrawal_interrupted_between_rewrites_completes_on_next_append(
    warehouse, tmp_path
):
    load_exports(warehouse, write_landing_files(tmp_path, ORIGINAL_FILES))
    original_replace = Warehouse.replace

    def fail_on_raw_replace(self, relation, *args, **kwargs):
        if relation == RAW:
            raise InterruptedError
        original_replace(self, relation, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(InterruptedError):
        monkeypatch.setattr(Warehouse, "replace", fail_on_raw_replace)
        withdraw_exports(warehouse, resolve_export_names(warehouse, ["1.csv"]))
    append(warehouse, tmp_path, {})
    assert get_stored_and_rejected(warehouse) == (["b"], ["brief"])


def test_resumed_refresh_does_not_reuse_raw_table_after_withdrawal(warehouse, tmp_path):
    load_exports(warehouse, write_landing_files(tmp_path, ORIGINAL_FILES))
    withdraw_exports(warehouse, resolve_export_names(warehouse, ["1.csv"]))
    (outcome,) = refresh_warehouse(warehouse, str(tmp_path), models=[], resume=True)
    assert (outcome.reused, get_stored_ids(warehouse)) == (False, ["a", "b"])


def test_export_name_must_match_exactly_one_file(warehouse, tmp_path):
    files = {
        "acme/1.csv": ORIGINAL_FILES["1.csv"],
        "big acme/1.csv": ORIGINAL_FILES["2.csv"],
    }
    refresh_warehouse(
        warehouse, write_landing_files(tmp_path, files), models=[], nested=True
    )
    for name, expected_error in (
        ("1.csv", "several landed files"),
        ("me/1.csv", "no landed file"),
    ):
        with pytest.raises(UnknownExportError, match=expected_error):
            resolve_export_names(warehouse, ["acme/1.csv", name])
    assert resolve_export_names(warehouse, ["acme/1.csv"]).collect() == [
        (f"file:{tmp_path}/acme/1.csv",)
    ]


def test_file_at_error_threshold_is_not_withdrawn(warehouse, tmp_path):
    files = {
        "1.csv": make_csv_export(offer("a", 1), offer("b", 1, rating=9)),
        "2.csv": make_csv_export(offer("a", 2), offer("a", 1, rating=9), "short"),
        "3.csv": make_csv_export("short"),
        "4.csv": make_csv_export(),
    }
    load_exports(warehouse, write_landing_files(tmp_path, files))
    assert withdraw_high_error_exports(warehouse, max_error_percent=50) == 2
    assert get_stored_and_rejected(warehouse) == (["a", "b"], [])


def test_impact_is_attributed_to_file_whose_row_survives_deduplication(
    warehouse, tmp_path
):
    files = {
        "1.csv": make_csv_export(
            offer("same", 1), offer("spoilt", 1), offer("hidden", 1, rating=9)
        ),
        "2.csv": make_csv_export(
            offer("same", 1),
            offer("spoilt", 2),
            offer("spoilt", 3, rating=9),
            offer("only", 1),
        ),
        "3.csv": make_csv_export(offer("hidden", 2), offer("", 1)),
        "4.csv": make_csv_export(offer("same", 1)),
    }
    load_exports(warehouse, write_landing_files(tmp_path, files))
    assert sorted(
        compute_export_impact(warehouse.table(RAW)).drop("source_file").collect()
    ) == [
        (1, 3, 1, 0, None, None, 0, 0, 0),
        (2, 4, 2, 1, 3, "rating:range", 1, 1, 0),
        (3, 2, 2, 1, 2, "product_id:not_null", 1, 1, 1),
        (4, 1, 0, 0, None, None, 0, 0, 0),
    ]


def test_cli_withdraw_publishes_valid_extract_after_quality_gate_failure(
    spark, example_report, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    warehouse_args = ["--warehouse", f"{tmp_path}/warehouse", "--env", "mended"]
    extract_path = f"{tmp_path}/extract"
    landing_dir = write_landing_files(
        tmp_path / "landing",
        {
            "1.csv": make_csv_export(*RECORDS),
            "acme/2.csv": make_csv_export(offer("a1", 9_999, 9)),
        },
    )
    assert (
        cli.main(["refresh", landing_dir, "--nested", *warehouse_args])
        == cli.EXIT_GATE_FAILED
    )
    assert cli.main(["--show", "1", "blame", *warehouse_args]) == 0
    assert "acme/2.csv" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "withdraw",
                "--file",
                "acme/2.csv",
                "--extract",
                extract_path,
                *warehouse_args,
            ]
        )
        == 0
    )
    assert_same_rows(read_extract(spark, extract_path), example_report)
