"""Replay historical rows in arrival order to backfill an incremental job."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.session import run_concurrently
from shelfscout.sources.table_folder import TableFolder

REPLAY_BATCHES = 3


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, count: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into ``count`` batches covering equal time ranges of ``arrival_col``, which must be non-null."""
    min_micros, max_micros = (
        bound or 0
        for bound in df.agg(
            F.unix_micros(F.min(arrival_col)), F.unix_micros(F.max(arrival_col))
        ).first()
    )
    boundaries = [
        F.timestamp_micros(
            F.lit(min_micros + (max_micros + 1 - min_micros) * index // count)
        )
        for index in range(count + 1)
    ]
    return [
        df.filter((F.col(arrival_col) >= start) & (F.col(arrival_col) < end))
        for start, end in zip(boundaries, boundaries[1:])
    ]


def replay_batches(batches: list[DataFrame], landing_path: str) -> Iterator[int]:
    """Publish the batches to a landing folder as Parquet, yielding after each so that a stream can process it."""
    spark = batches[0].sparkSession
    folder = TableFolder(spark, landing_path)
    for draft in run_concurrently(
        spark, *[partial(folder.draft, batch) for batch in batches]
    ):
        yield folder.publish(draft).number
