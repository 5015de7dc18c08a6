"""Time-ordered lag, lead and row numbers that tolerate heavy skew, such as one key with a third of all rows.

A plain window sends all of a key's rows to one task. That is the cheapest plan, so it is used for regular
keys. Hot keys are partitioned into time slices, and only each slice's boundary rows are processed together.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscout.functions.times import MICROS_PER_HOUR, period_number
from shelfscout.operators.joins import find_hot_keys, equi_join
from shelfscout.operators.ordering import with_running_total

SLICE_MICROS = MICROS_PER_HOUR // 6


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by ``key`` and ordered by ``time``, then ``tie_break``. A key runs in one task."""

    key: str
    time: str
    tie_break: str

    def with_previous(self, df: DataFrame, name: str, *columns: str) -> DataFrame:
        """Add a struct of the previous row's ``columns``, null for a key's first row."""
        return self._with_neighbour(df, name, F.lag(F.struct(*columns)))

    def with_next(self, df: DataFrame, name: str, *columns: str) -> DataFrame:
        """Add a struct of the next row's ``columns``, null for a key's last row."""
        return self._with_neighbour(df, name, F.lead(F.struct(*columns)))

    def with_position(self, df: DataFrame, name: str) -> DataFrame:
        """Add the 1-based row number within each key."""
        return df.withColumn(name, F.row_number().over(self._window()))

    def _window(self, *partition_columns: Column) -> Window:
        return Window.partitionBy(self.key, *partition_columns).orderBy(
            self.time, self.tie_break
        )

    def _with_neighbour(
        self, df: DataFrame, name: str, window_expr: Column
    ) -> DataFrame:
        return df.withColumn(name, window_expr.over(self._window()))


class SlicedTimeline(Timeline):
    """A :class:`Timeline` for hot keys that gives the same results but also partitions by time slice."""

    def with_position(self, df: DataFrame, name: str) -> DataFrame:
        cumulative_df = with_running_total(
            df, [self.key], [self.time, self.tie_break], self._slice(), F.lit(1)
        )
        return cumulative_df.withColumn(
            name, (F.col("total_before") + 1).cast("int")
        ).drop("total_before", "total")

    def _slice(self) -> Column:
        return period_number(self.time, SLICE_MICROS)

    def _with_neighbour(
        self, df: DataFrame, name: str, window_expr: Column
    ) -> DataFrame:
        slice_window = self._window(self._slice())
        is_interior = (
            F.lag(self.time).over(slice_window).isNotNull()
            & F.lead(self.time).over(slice_window).isNotNull()
        )
        flagged_df = df.withColumns(
            {name: window_expr.over(slice_window), "_inner": is_interior}
        )
        # Interior rows stay partitioned by slice. The first and last rows of a key's slices share one window
        # partition, where a row with no lag or lead value in its own slice is adjacent to the row it needs.
        boundary_window = self._window(F.when(F.col("_inner"), self._slice()))
        return flagged_df.withColumn(
            name, F.coalesce(name, window_expr.over(boundary_window))
        ).drop("_inner")


def apply_over_timelines(
    df: DataFrame,
    timeline: Timeline,
    transform: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    """Apply ``transform`` using plain windows for regular keys and time-sliced windows for hot keys.

    Regular keys are shuffled once, and every aggregation or window on the key reuses that partitioning.
    ``transform`` must process each key independently, and the key and time columns must not be null.
    """
    keys = [timeline.key]
    hot_keys_df = find_hot_keys(df, keys)
    if hot_keys_df is None:
        return transform(df.repartition(*keys), timeline)
    sliced_timeline = SlicedTimeline(timeline.key, timeline.time, timeline.tie_break)
    regular_df = equi_join(df, hot_keys_df, keys, "left_anti").repartition(*keys)
    return transform(regular_df, timeline).unionByName(
        transform(equi_join(df, hot_keys_df, keys, "left_semi"), sliced_timeline)
    )
