"""Backtest of the action flags against outcomes later observed in the snapshot feed."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.times import utc_week
from shelfscout.operators.best_rows import first_row_per_group
from shelfscout.operators.ordering import compute_exact_medians
from shelfscout.plans.feed import (
    DELISTED,
    LATEST_FIRST_ORDER,
    get_valid_observations,
    exclude_delisted,
)
from shelfscout.plans.marts import select_usd_products
from shelfscout.plans.report import build_product_report
from shelfscout.sources.scratch import materialize

_PRODUCT_KEYS = ["cutoff_date", "product_id"]
_GROUP_KEYS = ["cutoff_date", "business_action_flag"]


def backtest_action_flags(
    snapshots: DataFrame,
    first_monday: datetime.date,
    weeks: int,
    horizon_weeks: int = 4,
) -> DataFrame:
    """Aggregate price changes, ratings gained and delistings over the horizon, per weekly cut-off and flag.

    To avoid look-ahead bias, flags use only snapshots that were both scraped and received before the
    cut-off. A product's outcome is its latest snapshot within the horizon.
    """
    if first_monday.weekday():
        raise ValueError("Cut-offs fall on Mondays")

    def week_index(timestamp_col: str) -> Column:
        return (F.datediff(utc_week(timestamp_col), F.lit(first_monday)) / 7).cast(
            "int"
        )

    def get_latest_per_cutoff(
        observations: DataFrame, first_week: Column, last_week: Column
    ) -> DataFrame:
        """Return each product's latest observation per cut-off, deduplicating to one per week before the explode."""
        with_ranges = observations.withColumns(
            {
                "first": F.greatest(first_week, F.lit(0)),
                "last": F.least(last_week, F.lit(weeks - 1)),
            }
        )
        weekly = first_row_per_group(
            with_ranges.filter("first <= last"),
            ["product_id", "first", "last"],
            LATEST_FIRST_ORDER,
        )
        exploded = weekly.withColumn("week", F.explode(F.sequence("first", "last")))
        return first_row_per_group(
            exploded.withColumn(
                "cutoff_date", F.date_add(F.lit(first_monday), F.col("week") * 7)
            ),
            _PRODUCT_KEYS,
            LATEST_FIRST_ORDER,
        )

    observations = get_valid_observations(snapshots).withColumn(
        "product_name", F.lit(None).cast("string")
    )
    as_of_cutoff = get_latest_per_cutoff(
        observations,
        F.greatest(week_index("scraped_at"), week_index("received_at")) + 1,
        F.lit(weeks - 1),
    )
    products = materialize(
        select_usd_products(exclude_delisted(as_of_cutoff), keep=["cutoff_date"]),
        "products",
    )
    outcomes = get_latest_per_cutoff(
        observations,
        week_index("scraped_at") - horizon_weeks + 1,
        week_index("scraped_at"),
    ).selectExpr(
        *_PRODUCT_KEYS,
        f"status <=> '{DELISTED}' AS delisted",
        "discounted_price_usd AS later_price",
        "rating_count AS later_count",
    )
    flag_outcomes = (
        build_product_report(products, within=["cutoff_date"])
        .join(outcomes, _PRODUCT_KEYS, "left")
        .selectExpr(
            *_GROUP_KEYS,
            "delisted",
            "if(later_price > 0 AND discounted_price > 0, ln(double(later_price) / discounted_price), NULL) AS log_ratio",
            "if(later_count > 0 AND rating_count > 0, later_count - rating_count, NULL) AS gained",
        )
    )
    flag_outcomes = materialize(flag_outcomes, "outcomes")
    totals = flag_outcomes.groupBy(*_GROUP_KEYS).agg(
        F.count("*").alias("product_count"),
        F.count("delisted").alias("observed_count"),
        F.count_if("delisted").alias("delisted_count"),
        F.exp(F.avg("log_ratio")).alias("price_ratio"),
    )
    medians = compute_exact_medians(flag_outcomes, _GROUP_KEYS, ["gained"]).selectExpr(
        *_GROUP_KEYS, "double(gained) AS median_ratings_gained"
    )
    return totals.join(medians, _GROUP_KEYS)
