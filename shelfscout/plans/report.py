"""The product report: compare each product with its category benchmarks and recommend a resale action."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.exact import to_fixed_point, rounded_percent
from shelfscout.plans.benchmarks import MEAN_COLUMNS, with_benchmarks
from shelfscout.plans.marts import DIMENSION_COLUMNS

# Resale action flags, in evaluation order.
SNIPE = "Prime Arbitrage Snipe"
GEM = "Potential Hidden Gem"
TRAP = "High-Churn Trap"
LIQUIDATING = "Liquidating / Low Demand"
AVERAGE = "Average Product"
FLAGS = (SNIPE, GEM, TRAP, LIQUIDATING, AVERAGE)

# Product segments by rating (R) and rating count (Qty).
HIGH_RATING_HIGH_VOLUME = "High R / High Qty"
HIGH_RATING_LOW_VOLUME = "High R / Low Qty"
LOW_RATING_HIGH_VOLUME = "Low R / High Qty"
LOW_RATING_LOW_VOLUME = "Low R / Low Qty"

# Pricing segments, from most to least expensive.
PREMIUM = "Premium Price Product"
MARKET_VALUE = "Average Market Value"
DEEP_DISCOUNT = "Deep Discount Product"

REPORT_COLUMNS = (
    *DIMENSION_COLUMNS,
    *MEAN_COLUMNS,
    *MEAN_COLUMNS.values(),
    "category_product_segment",
    "pricing_segment",
    "business_action_flag",
    "rating_delta",
    "volume_pct_delta",
    "item_discount_pct",
    "category_avg_discount_pct",
)


# Predicates comparing a product with the typical_* benchmark columns. Ratings and counts are never null;
# a product with a null price is neither cheap nor expensive.
def is_well_rated() -> Column:
    return F.expr("rating >= typical_rating")


def is_popular() -> Column:
    return F.expr("rating_count >= typical_rating_count")


def is_cheap() -> Column:
    return F.expr("discounted_price <= typical_discounted_price")


def is_expensive() -> Column:
    return F.expr("discounted_price > typical_actual_price")


def rating_volume_segment() -> Column:
    """Return the rating/volume segment. A rating or rating count is high if it is at or above the benchmark."""
    high_rating_segment = F.when(is_popular(), HIGH_RATING_HIGH_VOLUME).otherwise(
        HIGH_RATING_LOW_VOLUME
    )
    low_rating_segment = F.when(is_popular(), LOW_RATING_HIGH_VOLUME).otherwise(
        LOW_RATING_LOW_VOLUME
    )
    return F.when(is_well_rated(), high_rating_segment).otherwise(low_rating_segment)


def pricing_segment() -> Column:
    """Classify the sale price: premium above the benchmark list price, deep discount at or below the benchmark sale price."""
    return (
        F.when(is_expensive(), PREMIUM)
        .when(is_cheap(), DEEP_DISCOUNT)
        .otherwise(MARKET_VALUE)
    )


def action_flag() -> Column:
    """Return the recommended resale action.

    Cheap, well-rated products are worth buying: ``SNIPE`` if popular, otherwise ``GEM``. Expensive, poorly rated
    products with a rating count above the benchmark are ``TRAP``. Other cheap, unpopular products are ``LIQUIDATING``.
    """
    exceeds_typical_volume = F.expr("rating_count > typical_rating_count")
    return (
        F.when(is_cheap() & is_well_rated(), F.when(is_popular(), SNIPE).otherwise(GEM))
        .when(is_expensive() & ~is_well_rated() & exceeds_typical_volume, TRAP)
        .when(is_cheap() & ~is_popular(), LIQUIDATING)
        .otherwise(AVERAGE)
    )


def rating_delta() -> Column:
    """Return the rating minus the mean rating, rounded to two decimal places."""
    return F.expr("CAST(round(rating - typical_rating, 2) AS DOUBLE)")


def volume_pct_delta() -> Column:
    """Return the percentage difference from the mean rating count, to one decimal place, or null if the mean is 0."""
    scaled_diff = F.expr(
        "CAST(rating_count AS DECIMAL(10,0)) * product_count - group_rating_count"
    )
    return rounded_percent(scaled_diff, F.col("group_rating_count"), 1)


def item_discount_pct() -> Column:
    """Return the discount percentage computed from the prices, not the advertised one; null without a list price."""
    list_price = to_fixed_point("actual_price")
    return rounded_percent(
        list_price - to_fixed_point("discounted_price"), list_price, 1
    )


def arbitrage_spread() -> Column:
    """Return the list price minus the sale price, in dollars."""
    return F.col("actual_price") - F.col("discounted_price")


def build_product_report(
    products: DataFrame, within: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per product with its category means, segments, action flag and deltas.

    ``within`` lists additional grouping columns for the benchmarks, such as a week. These and the
    pass-through columns in ``keep`` are appended to the report columns. ``products`` is scanned twice.
    """
    derived_columns = {
        "category_product_segment": rating_volume_segment(),
        "pricing_segment": pricing_segment(),
        "business_action_flag": action_flag(),
        "rating_delta": rating_delta(),
        "volume_pct_delta": volume_pct_delta(),
        "item_discount_pct": item_discount_pct(),
    }
    benchmarked = with_benchmarks(products, [*within, "primary_category"])
    return benchmarked.withColumns(derived_columns).select(
        *REPORT_COLUMNS, *within, *keep
    )
