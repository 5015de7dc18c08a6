"""Test streaming correctness and per-batch cost over many micro-batches with late and duplicate rows."""

import random

from shelfscout.plans.feed import (
    filter_price_drops,
    compute_price_changes,
    get_priced_observations,
)
from shelfscout.session import run_concurrently
from shelfscout.streaming import batch_log
from shelfscout.streaming.batch_log import BatchLog
from shelfscout.streaming.daily import DailyCategoryPrices
from shelfscout.streaming.price_drops import PriceDrops
from tests.support import assert_same_rows, timestamp_at, make_snapshot, table


def test_batch_log_compacts_batches_into_few_directories(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "seen")
    for batch_id in [*range(26), 25]:
        log.append(
            log.folder.draft(
                spark.sql(
                    f"SELECT {batch_id} AS id, timestamp_micros({batch_id}) AS seen"
                )
            ),
            batch_id,
        )
        assert len(log.live()) <= batch_id // 8 + 7
    assert log.folder.numbers() == [7, 15, 23, 24, 25]
    assert sorted(row.id for row in log.read().collect()) == list(range(26))
    recent_df = log.between(before=25, first=22)
    assert sorted(row.id for row in recent_df.collect()) == [22, 23, 24]
    assert len({path.rpartition("/")[0] for path in recent_df.inputFiles()}) == 2
    assert log.between(before=26, first=26) is None


def test_streams_match_batch_results_with_bounded_write_amplification(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_log, "FAN_IN", 3)
    rng, batches = random.Random(9), []
    for batch_id in range(10):
        event_times = [
            timestamp_at(hours=batch_id * 4 - rng.randrange(12)) for _ in range(6)
        ]
        rows = [
            make_snapshot(
                batch_id * 6 + index,
                rng.choice("abcde"),
                event_time,
                discounted_price=f"₹{rng.randrange(50, 100)}",
            )
            for index, event_time in enumerate(event_times)
        ]
        batches.append(rows + rng.choice(batches or [[]])[:2])
    drops_job, daily_job, single_batch_job = PriceDrops(spark, f"{tmp_path}/a"), *(
        DailyCategoryPrices(spark, f"{tmp_path}/{name}") for name in "bc"
    )

    def apply_batches(job):
        for batch_id, rows in enumerate(batches):
            job.apply(table(spark, "listing_snapshots", rows), batch_id)

    snapshots_df = table(spark, "listing_snapshots", sum(batches, []))
    run_concurrently(
        spark,
        lambda: apply_batches(drops_job),
        lambda: apply_batches(daily_job),
        lambda: single_batch_job.apply(snapshots_df, 0),
    )
    assert_same_rows(
        drops_job.result(),
        filter_price_drops(
            compute_price_changes(get_priced_observations(snapshots_df))
        ),
    )
    assert_same_rows(daily_job.result(), single_batch_job.result())
    assert drops_job.steps.read().count() <= 2 * 60
    assert (
        len(drops_job.steps.folder.numbers())
        == len(daily_job.kept.folder.numbers())
        == 2
    )
