"""Tests for streaming jobs with late, duplicate and out-of-order data, and for crash recovery."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfscout.jobs.relations import RAW, REJECTED
from shelfscout.plans.report import SNIPE
from shelfscout.sources.table_folder import TableFolder
from shelfscout.streaming.current_state import BestListings, FlagCounts, SnipeAlerts
from shelfscout.streaming.daily import DailyCategoryPrices, QualityMonitor
from shelfscout.streaming.exports import ExportIngestion
from shelfscout.streaming.price_drops import PriceDrops
from tests import example
from tests.support import timestamp_at, make_snapshot, table


def crash_before_commit(job, landing_path):
    """Fail the job after it writes its next micro-batch but before the commit, so Spark replays the batch."""
    original_apply = job.apply

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise InterruptedError("made-up crash")

    job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up(landing_path)


@pytest.fixture
def run(spark, tmp_path: Path):
    """Return a runner that restarts the job for each batch and injects one crash during the last batch."""

    def run_batches(job_class, *batches, **options):
        landing_path = str(tmp_path / "landing")
        job_path = str(tmp_path / "job")
        for batch in batches:
            TableFolder(spark, landing_path).append(
                table(spark, "listing_snapshots", batch)
            )
            if batch is batches[-1]:
                crash_before_commit(job_class(spark, job_path, **options), landing_path)
            job = job_class(spark, job_path, **options)
            job.catch_up(landing_path)
        return job

    return run_batches


def test_best_listings_keeps_highest_rating_count(run):
    first_batch = [
        make_snapshot(1, "a", timestamp_at(0), rating_count="5"),
        make_snapshot(2, "b", None, rating_count="9"),
    ]
    second_batch = [
        make_snapshot(3, "a", timestamp_at(-30), rating_count="7"),
        make_snapshot(4, "b", timestamp_at(2), rating_count="8"),
        *first_batch,
    ]
    assert sorted(
        run(BestListings, first_batch, second_batch)
        .result()
        .select("product_id", "rating_count")
        .collect()
    ) == [
        ("a", 7),
        ("b", 9),
    ]


def test_only_newer_snapshot_reactivates_delisted_product(run):
    first_batch = [
        make_snapshot(1, "a", timestamp_at(5), status="delisted"),
        make_snapshot(2, "b", timestamp_at(5), status="delisted"),
    ]
    first_batch.append(make_snapshot(3, "c", timestamp_at(5), category="Toys"))
    second_batch = [
        make_snapshot(4, "a", timestamp_at(4)),
        make_snapshot(5, "b", timestamp_at(6)),
        make_snapshot(6, "c", timestamp_at(6), status="delisted"),
    ]
    assert run(FlagCounts, first_batch, second_batch).result().collect() == [
        ("Home", SNIPE, 1, 8.0)
    ]


def test_snipe_alerts_keep_cheapest_offer_per_day(run, example_report):
    def make_offer(snapshot_id, hours, price, **overrides):
        return make_snapshot(
            snapshot_id,
            "new",
            timestamp_at(hours=hours),
            discounted_price=price,
            **overrides,
        )

    first_batch = [make_offer(1, 1, "₹600"), make_offer(2, 25, "₹701")]
    second_batch = [
        make_offer(3, 23, "₹500"),
        make_offer(4, 2, "₹100", status="out_of_stock"),
        make_offer(5, 49, "₹700"),
    ]
    alerts_df = run(
        SnipeAlerts, first_batch, second_batch, products=example_report
    ).result()
    assert sorted(
        alerts_df.selectExpr("string(alert_date)", "snapshot_id").collect()
    ) == [
        ("2025-01-06", 3),
        ("2025-01-08", 5),
    ]


def test_daily_prices_count_each_on_time_snapshot_once(run):
    first_batch = [
        make_snapshot(1, "a", timestamp_at(0), discounted_price="₹100"),
        make_snapshot(2, "a", None),
    ]
    second_batch = [
        *first_batch,
        make_snapshot(3, None, timestamp_at(0), discounted_price="₹300")
        | {"received_at": timestamp_at(2)},
        make_snapshot(4, "b", timestamp_at(0))
        | {"received_at": timestamp_at(2, hours=0.01)},
    ]
    job = run(DailyCategoryPrices, first_batch, second_batch)
    assert [row[1:] for row in job.result().collect()] == [("Home", 2, 1, 3, 2.0)]
    assert sorted(job.set_aside.read().select("snapshot_id").collect()) == [(2,), (4,)]


def test_invalid_snapshots_are_quarantined_once_with_failed_rules(run):
    first_batch = [
        make_snapshot(1, "a", timestamp_at(0)),
        make_snapshot(2, "a", timestamp_at(0), rating="9", product_name=None),
    ]
    job = run(
        QualityMonitor,
        first_batch,
        [
            *first_batch,
            make_snapshot(3, "b", timestamp_at(0)),
            make_snapshot(3, "b", timestamp_at(0)),
        ],
    )
    assert [row[1:] for row in job.result().collect()] == [(3, 1, 1, 0, 1)]
    assert sorted(job.kept.read().select("snapshot_id").collect()) == [(1,), (3,)]
    assert job.set_aside.read().select("broken_rules").collect() == [
        ("product_name:not_null,rating:range",)
    ]


def test_late_snapshot_can_retract_or_create_price_drop(run):
    def make_price_snapshot(snapshot_id, product_id, hours, price):
        return make_snapshot(
            snapshot_id,
            product_id,
            timestamp_at(hours=hours),
            discounted_price=f"₹{price}",
        )

    batches = [
        [
            make_price_snapshot(1, "a", 0, 100),
            make_price_snapshot(2, "a", 10, 90),
            make_price_snapshot(3, "b", 0, 100),
            make_price_snapshot(4, "b", 10, 100),
            make_price_snapshot(5, "c", 0, 50),
        ],
        [make_price_snapshot(6, "d", 20, 10)],
        [make_snapshot(7, "a", None)],
        [
            make_price_snapshot(8, "a", 5, 95),
            make_price_snapshot(9, "b", 5, 200),
            make_price_snapshot(10, "c", 30, 45),
            make_price_snapshot(2, "a", 10, 90),
        ],
    ]
    drops_df = (
        run(PriceDrops, *batches)
        .result()
        .select("snapshot_id", "old_price", "new_price")
    )
    assert sorted(drops_df.collect()) == [
        (4, 2, 1),
        (10, Decimal("0.5"), Decimal("0.45")),
    ]


def test_each_landed_file_is_ingested_exactly_once(warehouse, tmp_path):
    landing_path = example.write_example_export(tmp_path, "export_1.csv")
    ExportIngestion(warehouse).catch_up(landing_path)
    example.write_example_export(tmp_path, "export_2.csv")
    (tmp_path / "export_3.csv").write_text("rating,product_id\n4,z\nshort\n")
    crash_before_commit(ExportIngestion(warehouse), landing_path)
    ExportIngestion(warehouse).catch_up(landing_path)
    assert dict(warehouse.table(RAW).groupBy("file_id").count().collect()) == {
        1: 10,
        2: 10,
        3: 1,
    }
    assert warehouse.table(REJECTED).count() == 1
