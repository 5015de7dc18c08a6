"""A table with one row per key, whose upsert cost scales with the batch size rather than the table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfscout.operators.best_rows import first_row_per_group
from shelfscout.sources.table_folder import TableFolder, Version

MAX_PENDING_BATCHES = 64


class KeyedTable:
    """A merge-on-read table that keeps the top-ranked row for each key, according to a fixed ``order``.

    A merge writes the deduplicated batch as a delta, and a read resolves the deltas against the last full snapshot.
    Once the deltas are as large as the snapshot, the next merge compacts them into a new snapshot, so a read never
    scans much more than twice the table size. Merges are atomic and idempotent, and batches may arrive out of
    order, because the top-ranked row is kept regardless of when it arrives.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str]
    ):
        self._folder = TableFolder(spark, path)
        self._keys, self._order = keys, order

    def merge(self, df: DataFrame) -> None:
        """Upsert rows: insert new keys, and update existing keys where the incoming row ranks higher."""
        live_versions = self._live_versions()
        delta_sizes = [version.facts["bytes"] for version in live_versions[1:]]
        should_compact = bool(delta_sizes) and (
            sum(delta_sizes) >= live_versions[0].facts["bytes"]
            or len(delta_sizes) >= MAX_PENDING_BATCHES
        )
        if should_compact:
            df = df.unionByName(self._folder.read(live_versions))
        draft = self._folder.draft(first_row_per_group(df, self._keys, self._order))
        self._folder.publish(
            draft, full=should_compact or not live_versions, bytes=draft.folder.size()
        )

    def read(self) -> DataFrame:
        live_versions = self._live_versions()
        df = self._folder.read(live_versions)
        return (
            df
            if len(live_versions) == 1
            else first_row_per_group(df, self._keys, self._order)
        )

    def discard_superseded(self) -> None:
        """Delete the versions this process wrote before the last full snapshot. Invalidates earlier reads."""
        if live_versions := self._live_versions():
            self._folder.discard_before(live_versions[0].number)

    def _live_versions(self) -> list[Version]:
        """Return the last full snapshot followed by the deltas written since."""
        live_versions: list[Version] = []
        for number in reversed(self._folder.numbers()):
            live_versions.insert(0, self._folder.version(number))
            if live_versions[0].facts["full"]:
                break
        return live_versions
