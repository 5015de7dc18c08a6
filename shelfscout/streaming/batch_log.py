"""An append-only log of micro-batches with tiered compaction and time-range pruning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.sources.table_folder import Draft, TableFolder, Version

# Every 8th batch is compacted with the previous 7, every 64th with the previous 63, and so on up to the maximum.
# A row is therefore rewritten at most four times, and a year of one-minute batches takes about 150 folders.
FAN_IN = 8
MAX_BATCHES_PER_FOLDER = FAN_IN**4


def time_span(df: DataFrame, column: str) -> tuple[int | None, int | None]:
    """Return the min and max of a timestamp column in epoch microseconds, or (None, None) if it has no values."""
    return tuple(
        df.agg(F.unix_micros(F.min(column)), F.unix_micros(F.max(column))).first()
    )


class BatchLog:
    """A log in which each folder records its ``time_column`` range and its predecessor, so reads can skip folders."""

    def __init__(self, spark: SparkSession, path: str, time_column: str):
        self.folder = TableFolder(spark, path)
        self._time = time_column

    def append(self, draft: Draft, batch_id: int) -> None:
        """Append the rows of batch ``batch_id``, unless it is already stored."""
        live = self.live(before=batch_id)
        self.folder.discard(
            set(self.folder.numbers())
            - {batch_id, *(version.number for version in live)}
        )
        num_batches = 1
        while (
            num_batches < MAX_BATCHES_PER_FOLDER
            and (batch_id + 1) % (num_batches * FAN_IN) == 0
        ):
            num_batches *= FAN_IN
        if to_compact := [
            version for version in live if version.number > batch_id - num_batches
        ]:
            batch_draft = draft
            draft = self.folder.draft(
                draft.read().union(self.folder.read(to_compact)).hint("rebalance")
            )
            batch_draft.folder.remove()
        earlier = live[len(to_compact) :]
        time_range = time_span(draft.read(), self._time)
        self.folder.publish(
            draft,
            batch_id,
            span=time_range,
            after=earlier[0].number if earlier else None,
        )

    def live(self, before: float = float("inf")) -> list[Version]:
        """Return the versions that hold the batches with IDs below ``before``, newest first."""
        versions = []
        batch_id = max(
            (stored_id for stored_id in self.folder.numbers() if stored_id < before),
            default=None,
        )
        while batch_id is not None:
            versions.append(self.folder.version(batch_id))
            batch_id = versions[-1].facts["after"]
        return versions

    def read(self) -> DataFrame:
        return self.folder.read(self.live())

    def between(
        self, before: int, first: int, last: int | None = None
    ) -> DataFrame | None:
        """Read rows in the time range [first, last] from batches below ``before``; None if no folder overlaps it."""
        time_ranges = [
            (version, *version.facts["span"]) for version in self.live(before)
        ]
        overlapping = [
            version
            for version, start, end in time_ranges
            if end is not None and end >= first and (last is None or start <= last)
        ]
        if not overlapping:
            return None
        df = self.folder.read(overlapping).filter(
            F.col(self._time) >= F.timestamp_micros(F.lit(first))
        )
        return (
            df
            if last is None
            else df.filter(F.col(self._time) <= F.timestamp_micros(F.lit(last)))
        )
