"""Kaplan-Meier survival analysis of how long snipes stay available, treating ongoing episodes as right-censored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscout.functions.times import MICROS_PER_DAY, micros_between
from shelfscout.operators.best_rows import first_row_per_group
from shelfscout.operators.joins import join_lookup
from shelfscout.operators.timelines import Timeline, apply_over_timelines
from shelfscout.plans.benchmarks import CATEGORY_KEYS, compute_mean_benchmarks
from shelfscout.plans.feed import ACTIVE, PRODUCT_TIMELINE, get_valid_observations
from shelfscout.plans.marts import select_usd_products
from shelfscout.plans.report import SNIPE, action_flag
from shelfscout.sources.scratch import materialize


def find_snipe_episodes(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per run of consecutive observations in which a product was an active snipe.

    Flags use the mean benchmarks of ``products``. An episode takes the category of its first observation. It has
    ``ended`` at the next non-snipe observation, and is otherwise censored at its own last observation.
    ``length_days`` is rounded down. Observations with the same timestamp are deduplicated to the highest ``snapshot_id``.
    """
    observations = select_usd_products(
        get_valid_observations(snapshots), keep=["scraped_at", "snapshot_id", "status"]
    )
    benchmarked = join_lookup(
        observations, compute_mean_benchmarks(products), CATEGORY_KEYS, "left"
    )
    is_active_snipe = (
        (F.col("status") == ACTIVE)
        & (F.col("discounted_price") > 0)
        & (action_flag() == SNIPE)
    )
    flagged = benchmarked.select(
        "product_id",
        "scraped_at",
        "snapshot_id",
        *CATEGORY_KEYS,
        is_active_snipe.eqNullSafe(True).alias("is_snipe"),
    )
    return apply_over_timelines(
        materialize(flagged, "looks"), PRODUCT_TIMELINE, _build_episodes
    )


def estimate_survival_by_category(episodes: DataFrame) -> DataFrame:
    """Estimate the share of episodes that last longer than each observed duration, per category.

    An open episode is censored: it stays in the risk set while observed, then leaves without counting as an event.
    """
    counts = episodes.groupBy(*CATEGORY_KEYS, "length_days").agg(
        F.count_if("ended").alias("ended_count"),
        F.count_if(~F.col("ended")).alias("open_count"),
    )
    # The window is safe: a category has at most one row per day of the feed.
    category_window = Window.partitionBy(*CATEGORY_KEYS)
    at_risk = F.sum(F.col("ended_count") + F.col("open_count")).over(
        category_window.orderBy(F.desc("length_days"))
    )
    conditional_survival = (F.col("at_risk") - F.col("ended_count")) / F.col("at_risk")
    life_table = counts.select(
        *CATEGORY_KEYS,
        "length_days",
        at_risk.alias("at_risk"),
        "ended_count",
        "open_count",
    )
    return life_table.withColumn(
        "survival",
        F.product(conditional_survival).over(category_window.orderBy("length_days")),
    )


def _build_episodes(looks: DataFrame, timeline: Timeline) -> DataFrame:
    """Build episodes from the only observations needed: ``is_snipe`` transitions and each product's last observation."""
    deduplicated = first_row_per_group(
        looks, ["product_id", "scraped_at"], ["snapshot_id DESC"]
    )
    with_adjacent = timeline.with_next(
        timeline.with_previous(deduplicated, "previous", "is_snipe"), "next", "is_snipe"
    )
    with_change_flag = with_adjacent.withColumn(
        "changes", F.col("is_snipe") != F.col("previous.is_snipe").eqNullSafe(True)
    )
    boundaries = with_change_flag.filter("changes OR next IS NULL").drop(
        "previous", "next"
    )
    episode_starts = timeline.with_next(
        boundaries, "until", "scraped_at", "is_snipe"
    ).filter("changes AND is_snipe")
    duration_micros = micros_between(
        "scraped_at", F.coalesce("until.scraped_at", "scraped_at")
    )
    return episode_starts.select(
        "product_id",
        *CATEGORY_KEYS,
        F.col("scraped_at").alias("started_at"),
        F.call_function("div", duration_micros, F.lit(MICROS_PER_DAY))
        .cast("int")
        .alias("length_days"),
        F.col("until.is_snipe").eqNullSafe(False).alias("ended"),
    )
