"""Jobs that route each snapshot exactly once to one of two tables and maintain daily aggregates."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.functions.exact import mean_as_double, sum_fixed_point
from shelfscout.functions.times import utc_day
from shelfscout.operators.best_rows import first_row_per_group
from shelfscout.operators.checks import (
    Expression,
    NotNull,
    Range,
    violates_any_rule,
    get_row_rules,
)
from shelfscout.plans.feed import is_on_time, parse_snapshots
from shelfscout.plans.quality import STAGING_ROW_RULES, with_rule_violations
from shelfscout.streaming.base import FeedJob
from shelfscout.streaming.batch_log import BatchLog, time_span


class DailyTotalsJob(FeedJob):
    """Appends each new snapshot to the ``kept`` or ``set_aside`` table and updates the ``daily`` aggregates.

    A redelivered snapshot keeps its ``received_at``, so deduplication only reads the stored batches that
    cover that time. This avoids storing or scanning an unbounded set of IDs.
    """

    def __init__(self, spark: SparkSession, folder: str, kept: str, set_aside: str):
        super().__init__(spark, folder)
        self.kept, self.set_aside = (
            BatchLog(spark, f"{folder}/{name}", "received_at")
            for name in (kept, set_aside)
        )
        self.daily = self.table("daily")

    def prepare(self, parsed_df: DataFrame) -> DataFrame:
        """Transform parsed snapshots into the rows to store."""
        return parsed_df

    @abstractmethod
    def is_kept(self) -> Column:
        """Return the predicate that routes a prepared row to ``kept``."""

    @abstractmethod
    def totals(self, kept: DataFrame, set_aside: DataFrame) -> DataFrame:
        """Compute the daily aggregates for one batch."""

    @abstractmethod
    def combine(self, totals_df: DataFrame) -> DataFrame:
        """Merge the partial daily aggregates of several batches."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.daily.numbers():
            return
        prepared_df = self.prepare(parse_snapshots(self._unseen(batch_df, batch_id)))
        accepted_draft, rejected_draft = self.kept.folder.draft_split(
            prepared_df, self.is_kept()
        )
        totals_df = self.totals(accepted_draft.read(), rejected_draft.read())
        if self.daily.latest():
            totals_df = self.combine(totals_df.union(self.daily.read_latest()))
        # Publish the totals last, because they act as the batch's commit marker.
        totals_draft = self.daily.draft(totals_df)
        self.kept.append(accepted_draft, batch_id)
        self.set_aside.append(rejected_draft, batch_id)
        self.daily.publish(totals_draft, batch_id)
        self.daily.discard_before(batch_id - 1)

    def _unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate snapshots within the batch and against earlier batches."""
        new_df, (start, end) = first_row_per_group(
            batch_df, ["snapshot_id"], ["received_at"]
        ), time_span(batch_df, "received_at")
        for log in (self.kept, self.set_aside) if start is not None else ():
            if (existing_df := log.between(batch_id, start, end)) is not None:
                new_df = new_df.join(existing_df, "snapshot_id", "left_anti")
        return new_df


class DailyCategoryPrices(DailyTotalsJob):
    """Tracks min, max and mean sale price per category and UTC day. Late and undated snapshots are stored separately."""

    _KEYS = ("scrape_date", "primary_category")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, kept="counted", set_aside="late")

    def is_kept(self) -> Column:
        return is_on_time()

    def totals(self, kept: DataFrame, set_aside: DataFrame) -> DataFrame:
        return kept.groupBy(
            utc_day("scraped_at").alias("scrape_date"), "primary_category"
        ).agg(
            F.count("*").alias("snapshot_count"),
            F.min("discounted_price_usd").alias("min_price"),
            F.max("discounted_price_usd").alias("max_price"),
            sum_fixed_point("discounted_price_usd").alias("price_units"),
            F.count("discounted_price_usd").alias("priced_count"),
        )

    def combine(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy(*self._KEYS).agg(
            F.sum("snapshot_count").alias("snapshot_count"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.sum("price_units").cast("decimal(28,0)").alias("price_units"),
            F.sum("priced_count").alias("priced_count"),
        )

    def result(self) -> DataFrame:
        avg_price = mean_as_double("price_units", "priced_count").alias("avg_price")
        return self.daily.read_latest().select(
            *self._KEYS, "snapshot_count", "min_price", "max_price", avg_price
        )


class QualityMonitor(DailyTotalsJob):
    """Validates each snapshot against the staging rules, quarantines failures, and counts them per received date."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, kept="clean", set_aside="quarantine")

    def prepare(self, parsed_df: DataFrame) -> DataFrame:
        return with_rule_violations(parsed_df)

    def is_kept(self) -> Column:
        return F.col("broken_rules").isNull()

    def totals(self, kept: DataFrame, set_aside: DataFrame) -> DataFrame:
        failure_counts = [
            F.count_if(
                violates_any_rule(get_row_rules(STAGING_ROW_RULES, rule_type))
            ).alias(f"{rule_type.kind}_failures")
            for rule_type in (NotNull, Range, Expression)
        ]
        by_date = kept.union(set_aside).groupBy(
            utc_day("received_at").alias("received_date")
        )
        quarantined_count = F.count("broken_rules").alias("quarantined_count")
        return by_date.agg(
            F.count("*").alias("snapshot_count"), *failure_counts, quarantined_count
        )

    def combine(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy("received_date").agg(
            *[F.sum(name).alias(name) for name in totals_df.columns[1:]]
        )

    def result(self) -> DataFrame:
        return self.daily.read_latest()
