"""Detect price drops between consecutive observations of a product, ordered by event time rather than arrival."""

from pyspark.sql import DataFrame, SparkSession

from shelfscout.operators.joins import LookupTable
from shelfscout.plans.feed import (
    LATEST_FIRST_ORDER,
    OBSERVATION_COLUMNS,
    filter_price_drops,
    compute_price_changes,
    get_priced_observations,
)
from shelfscout.sources.keyed_table import KeyedTable
from shelfscout.sources.scratch import checkpoint
from shelfscout.streaming.base import FeedJob
from shelfscout.streaming.batch_log import BatchLog, time_span

# Observations are append-only, so an observation's correct step is the stored one with the latest predecessor.
_LATEST_PAIR_ORDER = ("previous.scraped_at DESC", "previous.snapshot_id DESC")


class PriceDrops(FeedJob):
    """Maintains a table of price drops that is correct after every batch, including the most recent drops.

    A step pairs an observation with its predecessor. A new observation adds its own step and changes at most one
    other, its successor's, which may create or retract a drop. A batch therefore writes at most two steps per
    observation. It only reads its own products' steps since its earliest event time, and their ``latest`` rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.steps = BatchLog(spark, f"{folder}/steps", "scraped_at")
        self.latest = KeyedTable(
            spark, f"{folder}/latest", ["product_id"], LATEST_FIRST_ORDER
        )
        self.drops = KeyedTable(
            spark, f"{folder}/drops", ["snapshot_id"], _LATEST_PAIR_ORDER
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        observations_df = checkpoint(get_priced_observations(batch_df))
        # Steps are written second to last. Until then, a replayed batch sees the same state and computes the same steps.
        if batch_id not in self.steps.folder.numbers():
            changed_df = checkpoint(
                self._changed_steps(observations_df, batch_id).select(
                    *OBSERVATION_COLUMNS, "previous", "is_drop", "restates"
                )
            )
            self.drops.merge(changed_df.filter("is_drop OR restates").drop("restates"))
            self.steps.append(
                self.steps.folder.draft(changed_df.drop("is_drop", "restates")),
                batch_id,
            )
        self.latest.merge(observations_df)
        for table in (self.latest, self.drops):
            table.discard_superseded()

    def result(self) -> DataFrame:
        return filter_price_drops(self.drops.read())

    def _changed_steps(self, observations_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the steps not yet stored. ``restates`` flags those that revise an earlier batch's observation."""
        since, _ = time_span(observations_df, "scraped_at")
        if since is None or not self.steps.live(batch_id):
            return compute_price_changes(observations_df).selectExpr(
                "*", "false AS restates"
            )
        product_lookup = LookupTable(
            observations_df.select("product_id").distinct(), ["product_id"]
        )
        recent_df = self.steps.between(batch_id, since)
        stored_df = checkpoint(
            product_lookup.join(
                self.steps.read().limit(0) if recent_df is None else recent_df,
                "left_semi",
            )
        )
        # A product's last observation before ``since`` is either its latest one or the predecessor in a stored step.
        predecessors_df = stored_df.filter("previous IS NOT NULL").selectExpr(
            "product_id", "previous.*"
        )
        history_df = (
            stored_df.select(*OBSERVATION_COLUMNS)
            .unionByName(predecessors_df)
            .unionByName(product_lookup.join(self.latest.read(), "left_semi"))
        )
        steps_df = compute_price_changes(
            checkpoint(history_df.unionByName(observations_df))
        ).filter(f"unix_micros(scraped_at) >= {since}")
        is_same_step = (steps_df["snapshot_id"] == stored_df["snapshot_id"]) & steps_df[
            "previous"
        ].eqNullSafe(stored_df["previous"])
        stored_ids_df = stored_df.selectExpr(
            "snapshot_id", "true AS restates"
        ).distinct()
        return (
            steps_df.join(stored_df, is_same_step, "left_anti")
            .join(stored_ids_df, "snapshot_id", "left")
            .fillna(False, "restates")
        )
