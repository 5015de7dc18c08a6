"""Versioned tables in which each write commits a new folder, so readers never see a partial write.

Rows are first staged in a hidden draft, where they can be validated. Renaming the draft to
``v000001``, ``v000002``, ... publishes it atomically. The table is then its latest version (overwrite)
or the union of all its versions (append). This requires a single writer per table and, like
Structured Streaming checkpoints, a file system with atomic renames.
"""

import json
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscout.sources.files import Folder, ManagedFolder

VERSION_NAME_PATTERN = r"v\d{6,}"
DRAFTS = "_drafts"
DRAFT_NAME = r"draft-[0-9a-f]{32}"
# Run ID, recorded in the metadata of every version this run writes.
THIS_RUN = uuid.uuid4().hex

_METADATA_FILE = "_version.json"
_EXPIRY_MARKER = "_expired"

# Versions written by this process, keyed by URI. Only these are ever deleted.
_own_versions: dict[str, ManagedFolder] = {}


@dataclass(frozen=True)
class Draft:
    """Staged rows that are not yet part of a table. ``facts`` is saved as version metadata on publish."""

    spark: SparkSession
    folder: ManagedFolder
    schema: StructType
    facts: dict[str, Any] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder.uri)

    def select(self, columns: str | StructType) -> Self:
        """Return this draft projected to the given columns, without rewriting any data."""
        schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
        return replace(
            self, schema=StructType([self.schema[name] for name in schema.names])
        )


@dataclass(frozen=True)
class Version:
    """A published table version and the metadata recorded by its writer."""

    number: int
    uri: str
    schema: StructType
    facts: dict[str, Any]
    run: str | None


class TableFolder:
    """The root folder of a versioned table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.uri = self._folder.uri
        self._seen: dict[int, Version] = {}
        self._recorded: set[int] = set()
        self._expired: set[int] = set()

    def numbers(self) -> list[int]:
        """Return the published version numbers, ignoring folders that have no metadata file."""
        candidates = self._named_numbers()
        self._recorded |= {
            number
            for number in set(candidates) - self._recorded
            if self._holds(number, _METADATA_FILE)
        }
        return [number for number in candidates if number in self._recorded]

    def version(self, number: int) -> Version:
        if number not in self._seen:
            uri = self._uri_of(number)
            metadata = json.loads(Folder(self.spark, uri).read_text(_METADATA_FILE))
            schema = StructType.fromJson(metadata["schema"])
            self._seen[number] = Version(
                number, uri, schema, metadata["facts"], metadata.get("run")
            )
        return self._seen[number]

    def expired(self) -> list[Version]:
        """Return the versions that were marked as expired instead of deleted because another run wrote them."""
        return [
            self.version(number)
            for number in self.numbers()
            if self._holds(number, _EXPIRY_MARKER)
        ]

    def versions(self) -> list[Version]:
        return [self.version(number) for number in self.numbers()]

    def latest(self) -> Version | None:
        numbers = self.numbers()
        return self.version(numbers[-1]) if numbers else None

    def read(self, versions: Sequence[Version] | None = None) -> DataFrame:
        """Read the given versions, or all versions by default."""
        versions = self.versions() if versions is None else versions
        if not versions:
            raise FileNotFoundError(f"Nothing has been published in {self.uri}")
        return self.spark.read.schema(versions[-1].schema).parquet(
            *[version.uri for version in versions]
        )

    def read_latest(self) -> DataFrame:
        return self.read([self.version(number) for number in self.numbers()[-1:]])

    def empty_draft(self, schema: StructType, **facts) -> Draft:
        draft = self._new_draft(schema, **facts)
        draft.folder.create()
        return draft

    def draft(self, df: DataFrame, **options) -> Draft:
        """Stage ``df`` in a hidden draft, as Parquet unless the writer ``options`` specify another format."""
        draft = self._new_draft(df.schema)
        try:
            df.write.save(draft.folder.uri, **{"format": "parquet", **options})
        except Exception:
            draft.folder.remove()
            raise
        return draft

    def draft_split(self, df: DataFrame, condition: Column) -> tuple[Draft, Draft]:
        """Split ``df`` into two drafts in a single pass: the rows that match ``condition``, and the rest."""
        partitioned = self.draft(
            df.withColumn("side", F.when(condition, "met").otherwise("rest")),
            partitionBy="side",
        )
        matched = self._new_draft(df.schema)
        unmatched = self._new_draft(df.schema)
        for side, draft in (("met", matched), ("rest", unmatched)):
            partition_folder = Folder(
                self.spark, f"{partitioned.folder.uri}/side={side}"
            )
            if partition_folder.exists():
                partition_folder.rename(draft.folder.uri)
            else:
                draft.folder.create()
        partitioned.folder.remove()
        return matched, unmatched

    def publish(self, draft: Draft, number: int | None = None, **facts) -> Version:
        """Publish a draft as version ``number``, or as the next version by default.

        If ``number`` already exists, the draft is dropped and that version is returned, so retries are idempotent.
        """
        if number in self.numbers():
            draft.folder.remove()
            return self.version(number)
        number = max(self._named_numbers(), default=0) + 1 if number is None else number
        version = Version(
            number, self._uri_of(number), draft.schema, draft.facts | facts, THIS_RUN
        )
        metadata = {
            "schema": draft.schema.jsonValue(),
            "facts": version.facts,
            "run": THIS_RUN,
        }
        draft.folder.write_text(_METADATA_FILE, json.dumps(metadata))
        draft.folder.rename(version.uri)
        _own_versions[version.uri] = draft.folder
        self._seen[number] = version
        return version

    def append(self, df: DataFrame, number: int | None = None, **facts) -> Version:
        """Append ``df`` as a new version."""
        return self.publish(self.draft(df), number, **facts)

    def discard_before(self, number: int) -> None:
        self.discard([older for older in self.numbers() if older < number])

    def discard(self, numbers: Iterable[int]) -> None:
        """Delete the given versions if this run wrote them; otherwise only mark them as :meth:`expired`."""
        for number in set(numbers) - self._expired:
            self._seen.pop(number, None)
            owned_folder = _own_versions.pop(self._uri_of(number), None)
            if owned_folder and self._is_all_from_this_run(number):
                owned_folder.remove()
            else:
                if not self._holds(number, _EXPIRY_MARKER):
                    Folder(self.spark, self._uri_of(number)).write_text(
                        _EXPIRY_MARKER, ""
                    )
                self._expired.add(number)
            self._seen.pop(number, None)

    def _is_all_from_this_run(self, number: int) -> bool:
        """Check the stored metadata for whether this run wrote a version and all versions of its nested tables."""
        uri = self._uri_of(number)
        nested_tables = [
            TableFolder(self.spark, f"{uri}/{name}")
            for name in Folder(self.spark, uri).subfolders()
        ]
        versions = [
            self.version(number),
            *(version for table in nested_tables for version in table.versions()),
        ]
        return all(version.run == THIS_RUN for version in versions)

    def _named_numbers(self) -> list[int]:
        return sorted(
            int(name[1:])
            for name in self._folder.names()
            if re.fullmatch(VERSION_NAME_PATTERN, name)
        )

    def _holds(self, number: int, name: str) -> bool:
        return self._folder.has(f"v{number:06d}/{name}")

    def _new_draft(self, schema: StructType, **facts) -> Draft:
        return Draft(
            self.spark,
            ManagedFolder(self.spark, f"{self.uri}/{DRAFTS}", "draft"),
            schema.toNullable(),
            facts,
        )

    def _uri_of(self, number: int) -> str:
        return f"{self.uri}/v{number:06d}"
