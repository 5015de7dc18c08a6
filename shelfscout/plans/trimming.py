"""Category price benchmarks that exclude outliers using iterative sigma clipping.

Clipping operates on each category's price histogram. The retained prices always form a single interval,
so each iteration only updates its bounds. A category with at most ``MAX_PRICES_IN_ONE_TASK`` distinct prices
converges in a single pass; larger categories use a distributed aggregation and run one iteration per pass.
"""

import math
from collections import deque
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.exact import FIXED_POINT_SCALE, to_fixed_point, mean_as_double
from shelfscout.operators.joins import join_lookup
from shelfscout.plans.benchmarks import CATEGORY_KEYS
from shelfscout.sources.scratch import checkpoint, checkpoint_with_metrics

MAX_PRICES_IN_ONE_TASK = 50_000

# Per-category state carried between passes, excluding the interval bounds.
_STATE_COLUMNS = [
    *CATEGORY_KEYS,
    "priced_count",
    "plain_mean",
    "rounds",
    "price_by_price",
]


def compute_trimmed_benchmarks(products: DataFrame, num_stddevs: int = 4) -> DataFrame:
    """Return each category's mean sale price and product count before and after trimming.

    Each iteration drops all prices more than ``num_stddevs`` standard deviations from the mean of the
    remaining prices, until none are dropped. ``rounds`` counts the iterations that dropped at least one price.
    """
    price_counts = checkpoint(_price_counts(products))
    pending = price_counts.groupBy(*CATEGORY_KEYS).agg(
        F.sum("products").alias("priced_count"),
        mean_as_double("sum(total)", "sum(products)").alias("plain_mean"),
        F.lit(0).alias("rounds"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        (F.count("*") <= MAX_PRICES_IN_ONE_TASK).alias("price_by_price"),
    )
    converged, has_pending = [], True
    while has_pending:
        state, (has_pending,) = checkpoint_with_metrics(
            _run_trim_pass(price_counts, pending, num_stddevs),
            F.count_if(~F.col("done")),
        )
        converged.append(state.filter("done"))
        pending = state.filter("NOT done").select(*_STATE_COLUMNS, "low", "high")
    trimmed_mean = (F.col("mean_units") / FIXED_POINT_SCALE).alias("trimmed_mean")
    results = reduce(DataFrame.union, converged)
    return results.select(
        *CATEGORY_KEYS,
        "priced_count",
        "kept_count",
        "rounds",
        "plain_mean",
        trimmed_mean,
    )


def _price_counts(products: DataFrame) -> DataFrame:
    """Return the product count, price sum and sum of squares for each category and fixed-point price."""
    priced = products.select(
        *CATEGORY_KEYS, to_fixed_point("discounted_price").alias("price")
    ).filter("price IS NOT NULL")
    price = F.col("price").cast("decimal(11,0)")
    return (
        priced.groupBy(*CATEGORY_KEYS, "price")
        .agg(F.count("*").alias("products"))
        .withColumns(
            {
                "total": price * F.col("products"),
                "squares": price * price * F.col("products"),
            }
        )
    )


def _run_trim_pass(
    price_counts: DataFrame, pending: DataFrame, num_stddevs: int
) -> DataFrame:
    """Run one clipping pass over pending categories, using one bucket per price, or a single bucket for large categories."""
    bucket = F.struct(
        F.min("price"),
        F.max("price"),
        F.sum("products"),
        F.sum("total"),
        F.sum("squares"),
    )
    return (
        join_lookup(price_counts, pending, CATEGORY_KEYS)
        .filter("price BETWEEN low AND high")
        .groupBy(*_STATE_COLUMNS, F.when(F.col("price_by_price"), F.col("price")))
        .agg(bucket.alias("part"))
        .groupBy(*_STATE_COLUMNS)
        .agg(_make_trim_udf(num_stddevs)(F.collect_list("part")).alias("trim"))
        .select(*_STATE_COLUMNS, "trim.*")
        .withColumn("rounds", F.col("rounds") + F.col("trims"))
    )


def _make_trim_udf(num_stddevs: int) -> Callable[[Column], Column]:
    """Build a UDF that clips one category's buckets. Arbitrary-precision integers keep prices exactly on the threshold."""

    class Bucket(NamedTuple):
        low: int
        high: int
        count: int
        total: int
        squares: int

    def trim(rows):
        buckets = deque(sorted(Bucket(*map(int, row)) for row in rows))
        _, _, count, total, squares = map(sum, zip(*buckets, strict=True))
        iterations = 0
        while True:
            # The maximum allowed deviation from the mean, multiplied by the count.
            threshold = math.isqrt(num_stddevs**2 * (count * squares - total**2))
            low = max(-((threshold - total) // count), buckets[0].low)
            high = min((total + threshold) // count, buckets[-1].high)
            if (low, high) == (buckets[0].low, buckets[-1].high):
                return True, iterations, low, high, count, total / count
            iterations += 1
            if len(buckets) == 1:
                return False, iterations, low, high, None, None
            while buckets[0].low < low or buckets[-1].high > high:
                dropped = buckets.popleft() if buckets[0].low < low else buckets.pop()
                count = count - dropped.count
                total = total - dropped.total
                squares = squares - dropped.squares

    result_schema = "done boolean, trims int, low bigint, high bigint, kept_count bigint, mean_units double"
    return F.udf(trim, result_schema, useArrow=True)
