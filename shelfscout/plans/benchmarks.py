"""Mean and median benchmarks per product group, usually a category.

Benchmarks are aggregated and joined back rather than computed with a window because the data is
skewed: a few categories hold most products, and a window would send each category to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.exact import (
    FIXED_POINT_SCALE,
    mean_as_comparable_decimal,
    mean_as_double,
    rounded_percent,
    sum_fixed_point,
)
from shelfscout.operators.joins import join_lookup
from shelfscout.operators.ordering import compute_exact_medians

CATEGORY_KEYS = ("primary_category",)

# Maps each measure to the output column for its mean.
MEAN_COLUMNS = {
    "rating": "avg_rating_by_category",
    "rating_count": "avg_rating_count_by_category",
    "actual_price": "avg_price_by_category",
    "discounted_price": "avg_discounted_price_by_category",
}


def compute_mean_benchmarks(
    products: DataFrame, keys: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """Return one row per group with its product count, four means, average discount and total rating count.

    Each mean is returned as a double for reporting and as ``typical_{measure}`` for exact comparisons.
    Both derive from the fixed-point sum ``total_{measure}`` and the non-null count ``known_{measure}``.
    """
    aggregates = [F.count("*").alias("product_count")]
    means = []
    for measure, mean_col in MEAN_COLUMNS.items():
        sum_col = f"total_{measure}"
        count_col = f"known_{measure}"
        aggregates += [
            sum_fixed_point(measure).alias(sum_col),
            F.count(measure).alias(count_col),
        ]
        means += [
            mean_as_double(sum_col, count_col).alias(mean_col),
            mean_as_comparable_decimal(sum_col, count_col).alias(f"typical_{measure}"),
        ]
    # Cross-multiply to put the two mean prices over a common denominator.
    list_price = F.col("total_actual_price") * F.col("known_discounted_price")
    sale_price = F.col("total_discounted_price") * F.col("known_actual_price")
    discount = rounded_percent(list_price - sale_price, list_price, 1).alias(
        "category_avg_discount_pct"
    )
    group_rating_count = F.expr(f"total_rating_count div {FIXED_POINT_SCALE}").alias(
        "group_rating_count"
    )
    return (
        products.groupBy(*keys)
        .agg(*aggregates)
        .select("*", *means, discount, group_rating_count)
    )


def compute_category_benchmarks(products: DataFrame) -> DataFrame:
    """Return each category's product count and average rating, rating count, list price, sale price and discount."""
    columns = [
        *CATEGORY_KEYS,
        "product_count",
        *MEAN_COLUMNS.values(),
        "category_avg_discount_pct",
    ]
    return compute_mean_benchmarks(products).select(*columns)


def compute_median_benchmarks(
    products: DataFrame, keys: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """Return one row per group with the exact median of each measure as ``typical_{measure}``."""
    medians = compute_exact_medians(products, keys, list(MEAN_COLUMNS))
    return medians.withColumnsRenamed(
        {measure: f"typical_{measure}" for measure in MEAN_COLUMNS}
    )


def with_benchmarks(
    products: DataFrame, keys: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """Join each product to its group's benchmarks from :func:`compute_mean_benchmarks`.

    ``products`` is scanned twice, so materialize it first if it is expensive to compute.
    """
    return join_lookup(products, compute_mean_benchmarks(products, keys), keys)
