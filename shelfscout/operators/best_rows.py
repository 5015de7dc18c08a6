"""Select the first row or top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_number_sql(keys: Sequence[str], order_by: Sequence[str]) -> str:
    """Build a ``row_number()`` window expression. ``order_by`` holds SQL sort terms such as ``'x DESC'``."""
    return f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``count`` rows per group, with their 1-based rank in ``rank_column``.

    Spark optimises this filter into a window group limit on both sides of the shuffle (for counts up
    to 1,000), so each task shuffles at most ``count`` rows per group, regardless of group size.
    """
    return df.withColumn(rank_column, F.expr(row_number_sql(keys, order_by))).filter(
        F.col(rank_column) <= count
    )


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``. Null keys form their own group."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")
