"""List a landing folder, either once or as a streaming source.

Spark's file sources ignore names that start with an underscore and never reprocess a path, so they would miss
both ``_4.csv`` and a re-upload of a corrupt file. This module lists files with Arrow, which is also used to read them.
"""

import hashlib
import time
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from shelfscout.sources.csv_pieces import resolve_filesystem

ENTRY_SCHEMA = "path string, modified_at timestamp, length bigint"
# Name prefixes of the folders that hold in-progress uploads and uncommitted Hadoop job output.
IN_PROGRESS_PREFIXES = (".", "_temporary")

_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
        "leads_on": pa.bool_(),
    }
)
_MAX_LISTING_TASKS = 64


def list_folder(uri: str) -> list[tuple]:
    """Return (path, modification time, size) for each entry in a folder. The size is ``None`` for subfolders."""
    try:
        fs, path = resolve_filesystem(uri)
        entries = fs.get_file_info(arrow_fs.FileSelector(path))
    except (OSError, pa.ArrowException) as error:
        raise OSError(
            f"Can't list {uri}. Exports are read by Arrow, without Hadoop's settings"
        ) from error
    return sorted(
        (f"{uri}/{entry.base_name}", entry.mtime, entry.size) for entry in entries
    )


def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List each folder in the ``path`` column, flagging the subfolders to recurse into as ``leads_on``."""
    for batch in batches:
        for uri in batch["path"].to_pylist():
            if rows := [(*entry, _should_descend(entry)) for entry in list_folder(uri)]:
                yield pa.record_batch(
                    list(zip(*rows, strict=True)), schema=_LISTING_ARROW_SCHEMA
                )


def _should_descend(entry: tuple) -> bool:
    path, _, length = entry
    return length is None and not path.rpartition("/")[2].startswith(
        IN_PROGRESS_PREFIXES
    )


class LandingFolder(DataSource):
    """Emits the full listing of ``folder`` as a micro-batch whenever its contents or the ``rules`` option change.

    Files modified within the last ``settle_seconds`` are assumed to be still uploading and are not listed yet.
    With ``nested``, subfolders are listed recursively and distributed across tasks.
    """

    @classmethod
    def name(cls) -> str:
        return "landing_folder"

    def schema(self) -> str:
        return ENTRY_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        settle_seconds = float(self.options.get("settle_seconds", 0))
        nested = self.options.get("nested") == "true"
        return _LandingFolderReader(
            self.options["folder"],
            self.options.get("rules", ""),
            settle_seconds,
            nested,
        )


class _LandingFolderReader(DataSourceStreamReader):
    def __init__(self, uri: str, rules: str, settle_seconds: float, nested: bool):
        self._uri = uri
        self._rules = rules
        self._settle_seconds = settle_seconds
        self._nested = nested

    def initialOffset(self) -> dict:
        return {"listing": ""}

    def latestOffset(self) -> dict:
        # Store the latest modification time in the offset so that listing tasks don't rely on executor clocks.
        cutoff = time.time() - self._settle_seconds if self._settle_seconds else None
        digest = hashlib.sha256(self._rules.encode())
        latest_mtime = 0
        for entry in _filter_by_modified_time(cutoff, self._walk(self._uri)):
            digest.update(repr(entry).encode())
            latest_mtime = max(latest_mtime, entry[1].timestamp() if entry[1] else 0)
        return {
            "listing": digest.hexdigest(),
            "until": latest_mtime if self._settle_seconds else None,
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Return one partition for the top-level entries and one for each group of subfolders."""
        subfolders = (
            [entry[0] for entry in list_folder(self._uri) if _should_descend(entry)]
            if self._nested
            else []
        )
        groups = filter(
            None,
            (
                subfolders[index::_MAX_LISTING_TASKS]
                for index in range(_MAX_LISTING_TASKS)
            ),
        )
        return [InputPartition((end["until"], group)) for group in (None, *groups)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        cutoff, subfolders = partition.value
        if subfolders is None:
            return _filter_by_modified_time(
                cutoff,
                (entry for entry in list_folder(self._uri) if not self._enters(entry)),
            )
        return _filter_by_modified_time(
            cutoff, (entry for uri in subfolders for entry in self._walk(uri))
        )

    def _enters(self, entry: tuple) -> bool:
        return self._nested and _should_descend(entry)

    def _walk(self, uri: str) -> Iterator[tuple]:
        """Yield entries depth-first in a deterministic order, keeping only one listing per level in memory."""
        for entry in list_folder(uri):
            yield from self._walk(entry[0]) if self._enters(entry) else [entry]


def _filter_by_modified_time(
    cutoff: float | None, entries: Iterator[tuple]
) -> Iterator[tuple]:
    return (
        entry
        for entry in entries
        if cutoff is None or not entry[1] or entry[1].timestamp() <= cutoff
    )
