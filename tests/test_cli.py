"""End-to-end CLI tests, from ingesting exports to publishing results."""

import pytest

from shelfscout import cli
from shelfscout.jobs.publish import read_extract
from shelfscout.sources.table_folder import TableFolder
from tests import example
from tests.support import timestamp_at, make_snapshot, table


@pytest.fixture
def shelfscout(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_end_to_end_workflow(spark, shelfscout, tmp_path, capsys, caplog):
    warehouse_args = ("--warehouse", tmp_path / "warehouse", "--env", "shop")
    valid_export = example.write_example_export(tmp_path / "good")
    invalid_export = example.write_example_export(tmp_path / "bad", product_name=None)

    assert (
        shelfscout(
            "queue",
            valid_export,
            *warehouse_args,
            "--flag",
            "P%",
            "--output",
            tmp_path / "queue",
        )
        == 0
    )
    queue_df = read_extract(spark, str(tmp_path / "queue")).orderBy("queue_position")
    assert [row.product_id for row in queue_df.collect()] == example.QUEUE_ORDER[:4]

    assert (
        shelfscout("refresh", invalid_export, *warehouse_args) == cli.EXIT_GATE_FAILED
    )
    assert "stg_products.product_name:not_null" in caplog.text

    capsys.readouterr()
    statement = "SELECT product_name FROM {product_quadrants} WHERE product_id = :id"
    assert shelfscout("sql", statement, "--bind", "id", "a2", *warehouse_args) == 0
    assert "Clip mic" in capsys.readouterr().out

    assert (
        shelfscout(
            "browse",
            "--search",
            "A",
            "--flag",
            "P%",
            "--page",
            "2",
            "--page-size",
            "1",
            *warehouse_args,
        )
        == 0
    )
    output = capsys.readouterr().out
    assert [product for product in example.QUEUE_ORDER if f"|{product} " in output] == [
        example.QUEUE_ORDER[1]
    ]

    assert shelfscout("overlap", *warehouse_args) == 0
    assert f"{invalid_export}/" in capsys.readouterr().out

    snapshot = make_snapshot(1, "bargain", timestamp_at(), discounted_price="₹100")
    TableFolder(spark, str(tmp_path / "feed")).append(
        table(spark, "listing_snapshots", [snapshot])
    )
    assert (
        shelfscout(
            "watch-feed",
            "snipe-alerts",
            "--landing",
            tmp_path / "feed",
            *warehouse_args,
        )
        == 0
    )
    assert "bargain" in capsys.readouterr().out


def test_lists_and_runs_predefined_queries(
    spark, shelfscout, awkward_dir, tmp_path, capsys
):
    assert shelfscout("list") == 0
    assert "actionable_sourcing_queue" in capsys.readouterr().out
    assert (
        shelfscout("run", "parse_failure_report", awkward_dir, "--output", tmp_path)
        == 0
    )
    assert read_extract(spark, str(tmp_path)).count() == 5


def test_watch_exports_and_file_inspection_commands(
    spark, shelfscout, tmp_path, capsys, caplog
):
    warehouse_args = ("--warehouse", tmp_path / "warehouse", "--env", "watched")
    landing_dir = tmp_path / "landing"
    example.write_example_export(landing_dir, "_7.txt")
    # Simulate a truncated upload.
    (landing_dir / "8.csv.gz").write_bytes(b"\x1f\x8b\x08")
    dialect_args = ("--separator", "*.txt", ",")
    assert (
        shelfscout("refresh", landing_dir, *warehouse_args, *dialect_args)
        == cli.EXIT_GATE_FAILED
    )
    assert "8.csv.gz" in caplog.text

    assert (
        shelfscout(
            "watch-exports",
            "--landing",
            landing_dir,
            "--extract",
            tmp_path / "out",
            *warehouse_args,
            *dialect_args,
        )
        == 0
    )
    assert read_extract(spark, str(tmp_path / "out")).count() == 9
    for command, expected_output in (
        (["files"], "|8.csv.gz   |damaged|"),
        (["trace", "a3"], "|7      |4            |"),
    ):
        capsys.readouterr()
        assert shelfscout(*command, *warehouse_args) == 0
        assert expected_output in capsys.readouterr().out

    TableFolder(spark, str(tmp_path / "out")).draft(spark.range(1))
    assert (
        shelfscout(
            "expired",
            "--output",
            tmp_path / "out",
            "--idle-hours",
            "-1",
            "--long",
            *warehouse_args,
        )
        == 0
    )
    assert capsys.readouterr().out.split("\t")[1:-1] == ["abandoned draft"]


def test_drift_reports_missing_category(shelfscout, tmp_path, capsys):
    earlier = example.write_example_export(tmp_path / "earlier", category="Toys")
    later = example.write_example_export(tmp_path / "later")
    assert shelfscout("drift", earlier, later) == cli.EXIT_GATE_FAILED
    assert "Toys" in capsys.readouterr().out
    assert shelfscout("drift", later, earlier) == 0
