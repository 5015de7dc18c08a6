"""Models over the snapshot feed: repeated observations of tracked listings that may be late, out of order or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    micros_between,
    daily_rate,
)
from shelfscout.operators.best_rows import first_row_per_group
from shelfscout.operators.joins import join_lookup
from shelfscout.operators.ordering import with_running_total
from shelfscout.operators.timelines import Timeline, apply_over_timelines
from shelfscout.plans.staging import parse_listings
from shelfscout.sources.scratch import materialize

# Snapshot status values.
ACTIVE = "active"
OUT_OF_STOCK = "out_of_stock"
DELISTED = "delisted"

FEED_COLUMNS = ("snapshot_id", "scraped_at", "received_at", "seller_id", "status")
OBSERVATION_COLUMNS = ("product_id", "scraped_at", "snapshot_id", "price")
PRODUCT_TIMELINE = Timeline("product_id", "scraped_at", "snapshot_id")
LATEST_FIRST_ORDER = ("scraped_at DESC", "snapshot_id DESC")

MAX_DELAY_HOURS = 48
STALE_AFTER_HOURS = 168
FRESH_WITHIN_HOURS = 48
MIN_RATE_DAYS = 7

_TRACKED_COLUMNS = ("actual_price_usd", "discounted_price_usd", "status")


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse the listing fields of every snapshot into typed columns."""
    return parse_listings(snapshots, keep=FEED_COLUMNS)


def get_valid_observations(snapshots: DataFrame) -> DataFrame:
    """Return the parsed snapshots with a non-null ``product_id`` and ``scraped_at``."""
    return parse_snapshots(
        snapshots.filter("product_id IS NOT NULL AND scraped_at IS NOT NULL")
    )


def is_on_time() -> Column:
    """Return whether a snapshot has both timestamps and arrived within the allowed delay. Never null."""
    delay = micros_between("scraped_at", "received_at")
    return F.coalesce(delay <= MAX_DELAY_HOURS * MICROS_PER_HOUR, F.lit(False))


def exclude_delisted(latest: DataFrame) -> DataFrame:
    """Filter out delisted products, given the latest snapshot of each product."""
    return latest.filter(~F.col("status").eqNullSafe(DELISTED))


def build_product_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a numbered version for each period of unchanged product prices and status."""

    def build_versions(observations: DataFrame, timeline: Timeline) -> DataFrame:
        deduplicated = first_row_per_group(
            observations, ["product_id", "scraped_at"], ["snapshot_id DESC"]
        )
        with_previous = timeline.with_previous(
            deduplicated, "previous", *_TRACKED_COLUMNS
        )
        version_starts = with_previous.filter(
            ~F.col("previous").eqNullSafe(F.struct(*_TRACKED_COLUMNS))
        ).drop("previous")
        return timeline.with_position(
            timeline.with_next(version_starts, "next", "scraped_at"), "version_number"
        )

    observations = get_valid_observations(snapshots).select(
        "product_id", "scraped_at", "snapshot_id", *_TRACKED_COLUMNS
    )
    return apply_over_timelines(
        observations, PRODUCT_TIMELINE, build_versions
    ).selectExpr(
        "product_id",
        "version_number",
        *_TRACKED_COLUMNS,
        "scraped_at AS valid_from",
        "next.scraped_at AS valid_to",
        "next IS NULL AS is_current",
    )


def _select_priced_observations(
    observations: DataFrame, *extra_columns: str
) -> DataFrame:
    priced = observations.filter("discounted_price_usd > 0")
    return priced.selectExpr(
        "product_id",
        "scraped_at",
        "snapshot_id",
        "discounted_price_usd AS price",
        *extra_columns,
    )


def compute_listing_volatility(snapshots: DataFrame) -> DataFrame:
    """Compute each product's price and seller change counts, price coefficient of variation and out-of-stock share."""

    def aggregate_volatility(observations: DataFrame, timeline: Timeline) -> DataFrame:
        with_previous = timeline.with_previous(
            observations.distinct(), "previous", "price", "seller_id"
        )
        return with_previous.groupBy("product_id").agg(
            F.count("*").alias("snapshot_count"),
            F.expr("count_if(price <> previous.price) AS price_changes"),
            F.expr("count_if(seller_id <> previous.seller_id) AS seller_switches"),
            F.count_distinct("seller_id").alias("seller_count"),
            F.expr(
                "if(min(price) = max(price), 0, stddev_pop(price) / avg(double(price))) AS price_variation"
            ),
            F.expr("count_if(sold_out) / count(*) AS out_of_stock_share"),
        )

    observations = _select_priced_observations(
        get_valid_observations(snapshots),
        "seller_id",
        f"status = '{OUT_OF_STOCK}' AS sold_out",
    )
    return apply_over_timelines(
        observations, PRODUCT_TIMELINE, aggregate_volatility
    ).filter("snapshot_count >= 2")


def get_priced_observations(snapshots: DataFrame) -> DataFrame:
    """Return (product_id, scraped_at, snapshot_id, price) for on-time snapshots with a positive sale price."""
    return _select_priced_observations(
        get_valid_observations(snapshots).filter(is_on_time())
    )


def compute_price_changes(observations: DataFrame, min_drop_pct: int = 10) -> DataFrame:
    """Deduplicate :func:`get_priced_observations` output and add the ``previous`` observation and an ``is_drop`` flag."""

    def add_previous_observation(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.with_previous(
            df.distinct(), "previous", *OBSERVATION_COLUMNS[1:]
        )

    is_drop = f"coalesce(price * 100 <= previous.price * {100 - min_drop_pct}, false)"
    return apply_over_timelines(
        observations, PRODUCT_TIMELINE, add_previous_observation
    ).withColumn("is_drop", F.expr(is_drop))


def filter_price_drops(price_changes: DataFrame) -> DataFrame:
    """Filter :func:`compute_price_changes` output to price drops, with the old and new price."""
    return price_changes.filter("is_drop").selectExpr(
        "snapshot_id",
        "product_id",
        "scraped_at",
        "previous.price AS old_price",
        "price AS new_price",
    )


def compute_review_velocity(snapshots: DataFrame) -> DataFrame:
    """Compute ratings gained per day between each product's first and last observation, ranked within its category."""
    observation_fields = "scraped_at, snapshot_id, rating_count"
    first_and_last = (
        get_valid_observations(snapshots)
        .filter("rating_count > 0")
        .groupBy("product_id")
        .agg(
            F.expr(f"min(struct({observation_fields})) AS first"),
            F.expr(f"max(struct({observation_fields}, primary_category)) AS last"),
        )
    )
    elapsed_micros = micros_between("first.scraped_at", "last.scraped_at")
    ratings_gained = F.col("last.rating_count").cast("bigint") - F.col(
        "first.rating_count"
    )
    rates = first_and_last.filter(
        elapsed_micros >= MIN_RATE_DAYS * MICROS_PER_DAY
    ).select(
        "product_id",
        "last.primary_category",
        ratings_gained.alias("ratings_gained"),
        daily_rate(ratings_gained, elapsed_micros).alias("daily_gain"),
    )
    rates = materialize(rates, "rates")

    # Derive ranks from a running count of products per distinct rate, in log-scale blocks about 0.1 percent wide.
    rank_keys = ["primary_category", "daily_gain"]
    block = F.expr("-floor(signum(daily_gain) * log1p(abs(daily_gain) * 1000) * 1000)")
    running_counts = with_running_total(
        rates.groupBy(*rank_keys).count(),
        rank_keys[:1],
        [F.desc("daily_gain")],
        block,
        F.col("count"),
    )
    return join_lookup(
        rates,
        running_counts.selectExpr(*rank_keys, "total_before + 1 AS category_rank"),
        rank_keys,
    )


def source_freshness(snapshots: DataFrame) -> DataFrame:
    """Compute listing freshness per category, as of the feed's latest ``received_at`` rather than wall-clock time."""
    as_of = snapshots.agg(F.max("received_at")).scalar()
    observations = get_valid_observations(snapshots).select(
        "product_id", "scraped_at", "snapshot_id", "status", "primary_category"
    )
    latest = exclude_delisted(
        first_row_per_group(observations, ["product_id"], LATEST_FIRST_ORDER)
    )
    return (
        latest.withColumn("age", micros_between("scraped_at", as_of))
        .groupBy("primary_category")
        .agg(
            F.count("*").alias("product_count"),
            F.max("scraped_at").alias("newest_scrape"),
            F.min("scraped_at").alias("oldest_scrape"),
            F.count_if(F.col("age") > STALE_AFTER_HOURS * MICROS_PER_HOUR).alias(
                "stale_count"
            ),
            (F.min("age") <= FRESH_WITHIN_HOURS * MICROS_PER_HOUR).alias("is_fresh"),
        )
    )
