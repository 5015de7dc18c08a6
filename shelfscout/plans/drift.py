"""Per-category distribution drift between loads, detected with the two-sample Kolmogorov-Smirnov (KS) test.

Row-level rules cannot detect that every price has doubled or that a category is missing, yet both affect the flags.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscout.operators.joins import join_lookup
from shelfscout.operators.ordering import with_running_total
from shelfscout.plans.staging import stage_products
from shelfscout.sources.scratch import materialize

# KS critical value at the 1% significance level.
CRITICAL_VALUE = 1.63

# Scale factor that converts each measure to an integer.
_MEASURE_SCALES = {
    "rating": 100,
    "rating_count": 1,
    "actual_price_usd": 10_000,
    "discounted_price_usd": 10_000,
}
# Limits each task to at most 2**16 distinct values of a category, or to one subtotal per such block.
_BLOCK_BITS = 16


def compute_load_drift(
    records: DataFrame, loads: DataFrame, critical_value: float = CRITICAL_VALUE
) -> DataFrame:
    """Compare each load with the previous one, returning a row per newer load, category in either load, and measure.

    ``loads`` has one row per load, including empty loads. Its last column orders the loads, and any others identify
    independent series. The raw ``records`` must contain all of these columns. Each load is staged separately.

    ``distance`` is the exact KS statistic: the maximum difference between the two loads' empirical CDFs.
    ``distance`` and ``drifted`` are null if either load has no values, in which case that load's count is zero.
    """
    keys = [*loads.columns, "primary_category", "measure"]
    value_counts = materialize(_counts_by_value(records, loads), "value-counts")
    sample_sizes = value_counts.groupBy(*keys).agg(
        F.sum("newer").alias("value_count"), F.sum("older").alias("previous_count")
    )
    n = F.col("value_count")
    m = F.col("previous_count")
    # Change in the CDF difference at each value, scaled by n * m to keep it an integer.
    diff_increment = F.col("newer") * m.cast("decimal(18,0)") - F.col("older") * n.cast(
        "decimal(18,0)"
    )
    counts_with_sizes = join_lookup(value_counts, sample_sizes, keys)
    cdf_diffs = with_running_total(
        counts_with_sizes,
        keys,
        ["value"],
        F.shiftright("value", _BLOCK_BITS),
        diff_increment,
    )
    max_diffs = cdf_diffs.groupBy(*keys, n, m).agg(
        F.max(F.abs("total_before")).alias("gap")
    )
    distance = F.try_divide(F.col("gap").cast("double"), n.cast("double") * m)
    threshold = critical_value * F.sqrt(
        F.try_divide(F.lit(1), n) + F.try_divide(F.lit(1), m)
    )
    return max_diffs.select(
        *keys, n, m, distance.alias("distance"), (distance > threshold).alias("drifted")
    )


def _counts_by_value(records: DataFrame, loads: DataFrame) -> DataFrame:
    """Count products per value in the ``newer`` and ``older`` load of each pair, keyed by the newer load."""
    *series_cols, load_col = loads.columns
    previous_load = F.lag(load_col).over(
        Window.partitionBy(*series_cols).orderBy(load_col)
    )
    load_pairs = (
        loads.distinct()
        .withColumn("previous", previous_load)
        .filter(F.col("previous").isNotNull())
    )
    pair_members = load_pairs.select(
        *series_cols,
        F.col(load_col).alias("later_load"),
        F.explode(F.array(load_col, "previous")).alias(load_col),
    )

    products = stage_products(
        records.filter(F.col("product_id").isNotNull()), within=loads.columns
    )
    measure_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            (F.col(name) * scale).cast("bigint").alias("value"),
        )
        for name, scale in _MEASURE_SCALES.items()
    ]
    unpivoted = join_lookup(products, pair_members, loads.columns).select(
        "*", F.inline(F.array(*measure_structs))
    )
    has_value = F.col("value").isNotNull()
    is_newer = F.col(load_col) == F.col("later_load")
    counts = unpivoted.groupBy(
        *series_cols, "later_load", "primary_category", "measure", "value"
    ).agg(
        F.count_if(has_value & is_newer).alias("newer"),
        F.count_if(has_value & ~is_newer).alias("older"),
    )
    return counts.withColumnRenamed("later_load", load_col)
