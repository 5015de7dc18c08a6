"""Find obsolete data left behind by previous runs.

The library only deletes data written in the current run, so reclaiming this space is up to the operator. Candidates
are determined from storage alone: writers mark the versions they expire, so the caller's configuration has no effect.
"""

import re
import time
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from shelfscout.sources.extracts import CURRENT_DIR, ARCHIVE_DIR, ExtractFolder
from shelfscout.sources.files import Folder
from shelfscout.sources.table_folder import (
    DRAFT_NAME,
    DRAFTS,
    VERSION_NAME_PATTERN,
    TableFolder,
)

# A draft that hasn't been modified for this long is assumed to belong to an interrupted run.
IDLE_HOURS = 24


class CleanupCandidate(NamedTuple):
    uri: str
    reason: str
    size: int


def find_cleanup_candidates(
    spark: SparkSession, *roots: str, idle_hours: float = IDLE_HOURS
) -> list[CleanupCandidate]:
    """Expired versions, replaced extracts and abandoned drafts below warehouse, stream and output folders.

    Folders that this library didn't write are never listed, nor is an extract that stands in for a missing one.
    """
    candidates = [
        candidate
        for root in roots
        for candidate in _iter_cleanup_candidates(
            spark, Folder(spark, root), time.time() - 3600 * idle_hours
        )
    ]
    return sorted(
        {
            CleanupCandidate(folder.uri, reason, folder.size())
            for folder, reason in candidates
        }
    )


def _iter_cleanup_candidates(
    spark: SparkSession, folder: Folder, idle_cutoff: float
) -> Iterator[tuple[Folder, str]]:
    for version in TableFolder(spark, folder.uri).expired():
        yield Folder(spark, version.uri), "expired version"
    for name in folder.subfolders():
        child = Folder(spark, f"{folder.uri}/{name}")
        if name == ARCHIVE_DIR:
            yield from (
                (extract, "replaced extract")
                for extract in ExtractFolder(spark, folder.uri).superseded()
            )
        elif name == DRAFTS:
            drafts = [
                Folder(spark, f"{child.uri}/{draft_name}")
                for draft_name in child.names()
                if re.fullmatch(DRAFT_NAME, draft_name)
            ]
            yield from (
                (draft, "abandoned draft")
                for draft in drafts
                if draft.last_change() < idle_cutoff
            )
        elif name != CURRENT_DIR and not re.fullmatch(VERSION_NAME_PATTERN, name):
            yield from _iter_cleanup_candidates(spark, child, idle_cutoff)
