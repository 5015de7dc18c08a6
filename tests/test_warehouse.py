"""Tests for table storage, quality-gated refreshes and recovery from interrupted runs."""

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfscout.jobs import publish, refresh
from shelfscout.jobs.incremental import backfill_weekly_reports
from shelfscout.jobs.relations import (
    DIMENSION,
    FACT,
    MODELS,
    RAW,
    REPORT,
    STAGING,
    get_model_and_downstream,
)
from shelfscout.sources import extracts, table_folder
from shelfscout.sources.catalog import Catalog
from shelfscout.sources.files import Folder
from shelfscout.sources.keyed_table import KeyedTable
from shelfscout.sources.table_folder import TableFolder
from shelfscout.sources.warehouse import Relation, Warehouse
from tests import example
from tests.support import (
    assert_same_rows,
    timestamp_at,
    by_key,
    listing,
    make_snapshot,
    table,
)

NUMBERS_RELATION = Relation("marts", "numbers")


def values(df):
    return sorted(row.id for row in df.collect())


def make_failing_df(spark):
    return spark.range(0, 100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 90).isNull()
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(NUMBERS_RELATION, spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.replace(NUMBERS_RELATION, make_failing_df(spark))
    assert values(warehouse.table(NUMBERS_RELATION)) == [0, 1]
    assert (
        Folder(spark, f"{warehouse.folder(NUMBERS_RELATION).uri}/_drafts").names() == []
    )
    warehouse.replace(
        NUMBERS_RELATION,
        warehouse.table(NUMBERS_RELATION).selectExpr("id + 5 AS id", "'new' AS added"),
    )
    assert values(spark.table("trial_marts.numbers")) == [5, 6]


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    for value, batch_id in enumerate([0, None, 1, 1, None]):
        warehouse.append(NUMBERS_RELATION, spark.range(value, value + 1), batch_id)
    assert values(warehouse.table(NUMBERS_RELATION)) == [0, 1, 2, 4]


def test_warehouse_reopens_from_storage_and_isolates_environments(spark, tmp_path):
    for env, row_count in (("first", 1), ("second", 2)):
        Warehouse(spark, str(tmp_path), env).replace(
            NUMBERS_RELATION, spark.range(row_count)
        )
    spark.sql("DROP NAMESPACE first_marts CASCADE")
    assert values(Warehouse(spark, str(tmp_path), "first").table(NUMBERS_RELATION)) == [
        0
    ]
    assert values(spark.table("second_marts.numbers")) == [0, 1]


def test_tables_owned_by_another_warehouse_are_not_overwritten(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "theirs"), "taken").replace(
        NUMBERS_RELATION, spark.range(1)
    )
    with pytest.raises(RuntimeError, match="doesn't belong"):
        Warehouse.scratch(spark, "taken").replace(NUMBERS_RELATION, spark.range(5))
    assert values(spark.table("taken_marts.numbers")) == [0]
    with pytest.raises(ValueError, match="lower-case"):
        Warehouse.scratch(spark, "dev; DROP TABLE x")


def test_replacing_extract_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for row_count in (3, 2):
        publish.export_extract(spark.range(row_count), str(tmp_path))
    assert values(publish.read_extract(spark, str(tmp_path))) == [0, 1]
    assert (tmp_path / "notes.txt").exists()


def test_extract_from_previous_run_is_replaced_for_all_readers(
    spark, tmp_path, monkeypatch
):
    for row_count in (5, 4, 3):
        publish.export_extract(spark.range(row_count), str(tmp_path))
        if row_count == 4:
            monkeypatch.setattr(extracts, "_own_extracts", {})
    assert values(spark.read.parquet(str(tmp_path / "current"))) == [0, 1, 2]
    assert values(spark.read.parquet(str(tmp_path), recursiveFileLookup=True)) == [
        0,
        1,
        2,
    ]
    assert len(list((tmp_path / "_earlier").iterdir())) == 1

    (tmp_path / "theirs" / "current").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="no extract"):
        publish.export_extract(spark.range(1), str(tmp_path / "theirs"))


def test_old_versions_are_deleted_or_listed_as_expired(spark, warehouse, monkeypatch):
    for row_count in range(5):
        warehouse.replace(NUMBERS_RELATION, spark.range(row_count))
    assert (warehouse.folder(NUMBERS_RELATION).numbers(), warehouse.expired()) == (
        [4, 5],
        [],
    )

    monkeypatch.setattr(table_folder, "_own_versions", {})
    reopened_warehouse = Warehouse(
        spark, warehouse.root, warehouse.env, keep_versions=1
    )
    for row_count in (7, 1):
        reopened_warehouse.replace(NUMBERS_RELATION, spark.range(row_count))
    assert reopened_warehouse.folder(NUMBERS_RELATION).numbers() == [4, 5, 7]
    assert [folder.uri[-7:] for folder in reopened_warehouse.expired()] == [
        "v000004",
        "v000005",
    ]
    assert values(spark.table("trial_marts.numbers")) == [0]


def test_scratch_warehouse_does_not_overwrite_other_application_tables(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "shelfscout-scratch-theirs"), "shared").replace(
        NUMBERS_RELATION, spark.range(1)
    )
    with pytest.raises(RuntimeError, match="doesn't belong"):
        Warehouse.scratch(spark, "shared").replace(NUMBERS_RELATION, spark.range(5))
    assert values(spark.table("shared_marts.numbers")) == [0]


def test_bound_parameters_prevent_sql_injection(spark, warehouse):
    warehouse.replace(NUMBERS_RELATION, spark.range(3))
    statement = "SELECT id FROM {numbers} WHERE string(id) = :wanted"
    assert values(
        warehouse.sql(statement, {"wanted": "1"}, numbers=NUMBERS_RELATION)
    ) == [1]
    assert (
        values(
            warehouse.sql(
                statement, {"wanted": "1' OR '1' = '1"}, numbers=NUMBERS_RELATION
            )
        )
        == []
    )


def test_keyed_table_merge_is_atomic_and_idempotent(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], ["id DESC"])
    batches = [
        spark.range(start, start + 4).withColumn("key", F.col("id") % 3)
        for start in (0, 8, 4, 8)
    ]
    for batch_df in batches:
        keyed_table.merge(batch_df)
        keyed_table.discard_superseded()
    with pytest.raises(PySparkException):
        keyed_table.merge(make_failing_df(spark).withColumn("key", F.col("id") % 3))
    assert values(keyed_table.read()) == [9, 10, 11]
    assert len(TableFolder(spark, str(tmp_path)).numbers()) < len(batches)


def test_quality_gate_failure_lists_failed_rules_and_keeps_last_good_report(
    warehouse, example_report, tmp_path
):
    outcomes = refresh.refresh_warehouse(
        warehouse, example.write_example_export(tmp_path / "good")
    )
    assert [(outcome.status, outcome.row_count) for outcome in outcomes] == [
        ("ok", 10),
        *[("ok", 9)] * 4,
    ]
    assert sum(len(outcome.rule_results) for outcome in outcomes) == 36

    invalid_export_path = example.write_example_export(tmp_path / "bad", rating="5.1")
    with pytest.raises(refresh.QualityGateError, match="stg_products.rating:range"):
        publish.refresh_and_export_queue(
            warehouse, invalid_export_path, str(tmp_path / "queue")
        )
    assert not (tmp_path / "queue").exists()
    assert_same_rows(warehouse.table(REPORT), example_report)

    refresh.require_passed(refresh.build_with_quarantine(warehouse))
    assert by_key(warehouse.table(REPORT)).keys() == set(example.QUEUE_ORDER) - {"a2"}


def test_interrupted_refresh_resumes_from_failed_model(
    warehouse, example_report, tmp_path, monkeypatch
):
    source_path = example.write_example_export(tmp_path)
    original_publish = Warehouse.publish

    def fail_on_fact_table(self, relation, *args, **kwargs):
        if relation == FACT:
            raise InterruptedError
        return original_publish(self, relation, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Warehouse, "publish", fail_on_fact_table)
        refresh.refresh_warehouse(warehouse, source_path)
    reopened_warehouse = Warehouse(warehouse.spark, warehouse.root, warehouse.env)
    outcomes = refresh.refresh_warehouse(reopened_warehouse, source_path, resume=True)
    assert [outcome.relation for outcome in outcomes if outcome.reused] == [
        RAW,
        STAGING,
        DIMENSION,
    ]
    assert_same_rows(reopened_warehouse.table(REPORT), example_report)

    example.write_example_export(tmp_path, "export_2.csv")
    outcomes = refresh.refresh_warehouse(
        reopened_warehouse, source_path, models=[STAGING], resume=True
    )
    assert not any(outcome.reused for outcome in outcomes)


def test_rebuild_model_only_rebuilds_model_and_downstream(
    spark, warehouse, as_if_large
):
    warehouse.replace(RAW, table(spark, "raw_listings", [listing("a")]))
    refresh.build_models(warehouse, gated=False)
    new_rows = [listing("a", category="Toys", rating_count="99"), listing("b")]
    warehouse.append(RAW, table(spark, "raw_listings", new_rows))
    outcomes = refresh.rebuild_model(warehouse, FACT.name, gated=False)
    assert [outcome.relation for outcome in outcomes] == [FACT, REPORT]
    report_df = warehouse.table(REPORT).select(
        "product_id", "primary_category", "rating_count"
    )
    assert report_df.collect() == [("a", "Home", 99)]
    with pytest.raises(refresh.QualityGateError, match="product_id:relationship"):
        refresh.require_passed(refresh.rebuild_model(warehouse, FACT.name))


def test_get_model_and_downstream():
    assert get_model_and_downstream(STAGING.name) == list(MODELS)
    with pytest.raises(ValueError, match="No model"):
        get_model_and_downstream("unknown")


def test_backfill_overwrites_only_requested_weeks(spark, warehouse, monkeypatch):
    def make_feed_df(prefix, days):
        return table(
            spark,
            "listing_snapshots",
            [make_snapshot(day, f"{prefix}{day}", timestamp_at(day)) for day in days],
        )

    backfill_weekly_reports(warehouse, make_feed_df("old", [0, 7, 14]))
    weeks = [datetime.date(2025, 1, 13), datetime.date(2025, 1, 20)]
    monkeypatch.setattr(
        Catalog, "_drop", lambda self, name: pytest.fail(f"{name} was unregistered")
    )
    for _ in range(2):
        weekly_df = backfill_weekly_reports(
            warehouse, make_feed_df("new", [6, 7]), weeks
        )
    assert sorted(
        weekly_df.selectExpr("product_id", "string(week_start)").collect()
    ) == [
        ("new7", "2025-01-13"),
        ("old0", "2025-01-06"),
    ]
