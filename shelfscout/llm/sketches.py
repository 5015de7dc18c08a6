"""A mergeable quantile sketch with a relative error bound (Masson, Rim and Lee, "DDSketch", VLDB 2019).

A sketch is a set of (bucket, n) rows with geometrically growing buckets. Sketches merge by summing counts, so
results are independent of partitioning and merge order, and a sketch stays small for a group of any size.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
# Values below this, including zero, share one bucket and are reported as zero.
MIN_TRACKED_VALUE = 1e-6

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build (keys..., bucket, n) sketches of a non-negative ``value``. Null values are skipped."""
    bucket = F.when(value >= MIN_TRACKED_VALUE, F.ceil(F.log(value) / math.log(_GAMMA)))
    return (
        df.filter(value.isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge finer-grained sketches, or sketches from multiple loads, into one per value of ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return (keys..., n, one column per quantile). Quantile ``q`` is the value at rank ``ceil(q * n)``."""
    window = Window.partitionBy(*keys)
    value = F.coalesce(
        2 * F.pow(F.lit(_GAMMA), F.col("bucket")) / (_GAMMA + 1), F.lit(0.0)
    )
    cumulative_counts = sketches.withColumns(
        {
            "rank": F.sum("n").over(window.orderBy(F.asc_nulls_first("bucket"))),
            "total": F.sum("n").over(window),
        }
    )
    quantile_columns = [
        F.min(F.when(F.col("rank") >= q * F.col("total"), value)).alias(name)
        for name, q in quantiles.items()
    ]
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("n").alias("n"), *quantile_columns
    )
