"""Extracts for external consumers, who read the latest one from the ``current`` subfolder.

File systems can't swap two folders atomically, so a replacement takes two renames: the old extract is archived in
``_earlier``, then the new one becomes ``current``. Extracts are numbered, so the last good one can be identified
from storage alone if the writer is interrupted at any point.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfscout.sources.files import Folder, ManagedFolder
from shelfscout.sources.table_folder import TableFolder

CURRENT_DIR = "current"
# Spark, Hive and Arrow all ignore folders whose names start with an underscore.
ARCHIVE_DIR = "_earlier"

_MARKER_PATTERN = re.compile(r"_extract-(?:(\d+)-)?[0-9a-f]{32}")

# Extracts written by this process, keyed by their unique marker file name.
_own_extracts: dict[str, ManagedFolder] = {}


class ExtractFolder:
    """An output folder that supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._uri = Folder(spark, path).uri
        self._current = Folder(spark, f"{self._uri}/{CURRENT_DIR}")

    def last_good(self) -> str:
        """Return the URI of the latest complete extract: ``current``, or the newest archived one during a swap."""
        if fallback := self._stand_in():
            return fallback.uri
        if not self._current.exists():
            raise FileNotFoundError(f"Nothing has been exported to {self._uri}")
        return self._current.uri

    def origin(self) -> str | None:
        """Return the source identifier recorded when the current extract was written."""
        marker = _find_marker(self._current)
        return marker and self._current.read_text(marker)

    def recover(self) -> None:
        """Restore the last good extract if an interrupted swap left no ``current``. Only the writer may call this."""
        if fallback := self._stand_in():
            self._handle(fallback).rename(self._current.uri)

    def replace(self, df: DataFrame, origin: str = "", **options) -> str:
        """Write ``df`` to a hidden draft, swap it in as ``current`` and return that path.

        Readers never see a partial write or a mix of two extracts. The previous extract is deleted if this process
        wrote it and otherwise stays in ``_earlier``. Raises ``FileExistsError`` if this library didn't write ``current``.
        """
        self.recover()
        old_marker = _find_marker(self._current)
        if self._current.exists() and not old_marker:
            raise FileExistsError(
                f"{self._current.uri} is no extract, so it can't be replaced; choose another folder"
            )
        new_marker = f"_extract-{_parse_extract_number(old_marker) + 1 if old_marker else 1:06d}-{uuid.uuid4().hex}"
        new_extract = TableFolder(self._spark, self._uri).draft(df, **options).folder
        new_extract.write_text(new_marker, origin)
        try:
            if old_marker:
                self._handle(self._current).rename(
                    f"{self._uri}/{ARCHIVE_DIR}/{old_marker}"
                )
            new_extract.rename(self._current.uri)
        finally:
            self.recover()
        _own_extracts[new_marker] = new_extract
        if old_extract := _own_extracts.pop(old_marker, None):
            old_extract.remove()
        return self._current.uri

    def superseded(self) -> list[Folder]:
        """Return the archived extracts that readers no longer need."""
        archived = self._earlier()
        return archived if self._current.exists() else archived[:-1]

    def _earlier(self) -> list[Folder]:
        markers = filter(
            _MARKER_PATTERN.fullmatch,
            Folder(self._spark, f"{self._uri}/{ARCHIVE_DIR}").names(),
        )
        return [
            Folder(self._spark, f"{self._uri}/{ARCHIVE_DIR}/{marker}")
            for marker in sorted(markers, key=_parse_extract_number)
        ]

    def _stand_in(self) -> Folder | None:
        archived = [] if self._current.exists() else self._earlier()
        return archived[-1] if archived and not self._current.exists() else None

    @staticmethod
    def _handle(extract: Folder) -> Folder:
        """Return the original ``ManagedFolder`` if this process wrote the extract, so renames update its path."""
        return _own_extracts.get(_find_marker(extract), extract)


def _find_marker(extract: Folder) -> str | None:
    return next(filter(_MARKER_PATTERN.fullmatch, extract.names()), None)


def _parse_extract_number(mark: str) -> int:
    return int(_MARKER_PATTERN.fullmatch(mark)[1] or 0)
