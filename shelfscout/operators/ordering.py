"""Row numbers, running totals and medians that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscout.functions.exact import to_fixed_point
from shelfscout.operators.joins import equi_join
from shelfscout.sources.scratch import checkpoint_with_metrics, materialize

MAX_ROWS_IN_ONE_TASK = 100_000

# monotonically_increasing_id() stores the row index in the lower 33 bits and the partition id in the upper bits.
_ROW_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add consecutive 1-based row numbers according to ``order``, which must be a total ordering.

    Rows are range-partitioned, sorted and materialized, which fixes each row's partition. The row number
    is then the row's position within its partition plus the row count of all preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_serial", F.monotonically_increasing_id()),
        "sorted",
    )
    partition_id = F.shiftright("_serial", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn(name, offset + F.col("_serial") % 2**_ROW_BITS).drop(
        "_serial"
    )


def number_few_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Single-partition version of :func:`number_rows` for tables known to be small. The result is sorted."""
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.withColumn(name, row_number)


def sort_summary(
    df: DataFrame, order: Sequence[Column], name: str = "sort_position"
) -> DataFrame:
    """Add row numbers to a summary table, which is usually small, choosing the strategy by row count."""
    summary_df, (row_count,) = checkpoint_with_metrics(df, F.count("*"))
    add_row_numbers = (
        number_few_rows if row_count <= MAX_ROWS_IN_ONE_TASK else number_rows
    )
    return add_row_numbers(summary_df, order, name)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    weight: Column,
) -> DataFrame:
    """Add ``total_before``, the sum of ``weight`` over the group's preceding rows, and ``total``, the group sum.

    ``block`` splits each group into contiguous ranges and must be non-decreasing in ``order``. Each window
    covers either one block's rows or one subtotal per block, so no task has to process a whole group.
    """

    def sum_preceding(window: Window) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_weight").over(preceding), F.lit(0))

    weighted_df = df.withColumns({"_block": block, "_weight": weight})
    group_window = Window.partitionBy(*keys)
    block_offsets_df = (
        weighted_df.groupBy(*keys, "_block")
        .agg(F.sum("_weight").alias("_weight"))
        .withColumns(
            {
                "_start": sum_preceding(group_window.orderBy("_block")),
                "total": F.sum("_weight").over(group_window),
            }
        )
        .drop("_weight")
    )
    local_sums_df = weighted_df.withColumn(
        "_within", sum_preceding(Window.partitionBy(*keys, "_block").orderBy(*order))
    )
    return (
        equi_join(local_sums_df, block_offsets_df, [*keys, "_block"])
        .withColumn("total_before", F.col("_start") + F.col("_within"))
        .drop("_block", "_weight", "_start", "_within")
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one row per group with the exact median of each measure, ignoring nulls.

    Equal values are pre-aggregated before the shuffle. Measures may have up to four decimal places.
    """
    values = F.array(*[to_fixed_point(measure) for measure in measures])
    unpivoted_df = df.select(*keys, F.posexplode(values).alias("measure", "units"))
    counts_df = unpivoted_df.groupBy(*keys, "measure", "units").count()
    weight = F.when(F.col("units").isNotNull(), F.col("count")).otherwise(0)
    # A block spans 2**22 fixed-point units (about 419 dollars or rating points), which bounds its distinct values.
    cumulative_df = with_running_total(
        counts_df, [*keys, "measure"], ["units"], F.shiftright("units", 22), weight
    )

    def median_expr(index: int) -> Column:
        lower, upper = (
            f"max(units) FILTER (WHERE measure = {index} AND total_before <= {position})"
            for position in ("(total - 1) div 2", "total div 2")
        )
        return F.expr(
            f"CAST(CAST({lower} + {upper} AS DECIMAL(15,0)) * 0.00005BD AS DECIMAL(15,5))"
        )

    return cumulative_df.groupBy(*keys).agg(
        *[median_expr(index).alias(name) for index, name in enumerate(measures)]
    )
