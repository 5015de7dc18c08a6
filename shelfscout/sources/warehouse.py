"""Versioned table storage for one environment.

The folders under the warehouse root are the source of truth; the catalog only references them. A table
is replaced by publishing a new version and then updating its catalog entry, so readers see either the
old rows or the new ones, and any session can reopen the warehouse from its root path alone.
"""

import re
import zlib
from collections.abc import Collection, Mapping
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfscout.sources.catalog import Catalog
from shelfscout.sources.files import Folder
from shelfscout.sources.housekeeping import (
    IDLE_HOURS,
    CleanupCandidate,
    find_cleanup_candidates,
)
from shelfscout.sources.scratch import scratch_folder
from shelfscout.sources.table_folder import Draft, TableFolder, Version

ENVIRONMENTS = ("dev", "prod")
LAYERS = ("raw", "staging", "marts")

KEEP_VERSIONS = 2

# Compact a table once it has this many appended folders and they reach the target file count for its size.
# This keeps the folder count close to the file count and the amortized cost to at most one file per append.
MAX_APPENDED_FOLDERS = 64
_TARGET_FILE_BYTES = 128 * 2**20

_MAX_BUCKETS = 2**16


class Relation(NamedTuple):
    """An environment-independent identifier for a table or view."""

    layer: str
    name: str


class Warehouse:
    """The tables and views in the namespaces ``{env}_raw``, ``{env}_staging`` and ``{env}_marts``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        env: str,
        keep_versions: int = KEEP_VERSIONS,
    ):
        """Open the warehouse under ``root``, creating missing namespaces and registering stored relations.

        Each table retains its last ``keep_versions`` versions; keeping two lets in-flight reads finish. Older
        versions are deleted if this run wrote them. Otherwise they are marked in storage and listed by :meth:`expired`.
        """
        if keep_versions < 1:
            raise ValueError("The current version must be kept")
        self.spark = spark
        self.keep_versions = keep_versions
        self.root = Folder(spark, root).uri
        self.env = _validate_identifier(env)
        self._catalog = Catalog(spark, self.root)
        self._attach()

    @classmethod
    def scratch(cls, spark: SparkSession, env: str | None = None) -> Self:
        """Create an empty temporary warehouse scoped to the application, by default in its own environment.

        It only takes over catalog names from this application's scratch warehouses or from deleted warehouses.
        """
        default_env = (
            f"scratch{zlib.crc32(spark.sparkContext.applicationId.encode()):08x}"
        )
        return cls(spark, scratch_folder(spark, "warehouse"), env or default_env)

    def name(self, relation: Relation) -> str:
        """Return the qualified SQL name, such as ``prod_marts.dim_products``."""
        return f"{self.env}_{_validate_identifier(relation.layer)}.{_validate_identifier(relation.name)}"

    def folder(self, relation: Relation) -> TableFolder:
        """Return the folder that stores a relation's versions."""
        return TableFolder(
            self.spark, f"{self.root}/{self.name(relation).replace('.', '/')}"
        )

    def stream_folder(self, name: str) -> str:
        """Return a stream's checkpoint and state path, which is under the root so that it stays with the tables."""
        return f"{self.root}/streams/{self.env}_{name}"

    def current(self, relation: Relation) -> Version | None:
        """Return the relation's latest published version, or None if it has none."""
        return self.folder(relation).latest()

    def table(self, relation: Relation) -> DataFrame:
        """Read a table or view as a DataFrame."""
        if not self._catalog.has(self.name(relation)):
            self._attach()
        return self.spark.table(self.name(relation))

    def sql(
        self,
        statement: str,
        values: Mapping[str, Any] | None = None,
        **tables: Relation,
    ) -> DataFrame:
        """Run parameterized SQL, binding ``:name`` markers to ``values``, which are never interpreted as SQL.

        Each ``{key}`` placeholder resolves to the relation passed under that keyword, so the same
        statement works in every environment.
        """
        table_dfs = {key: self.table(relation) for key, relation in tables.items()}
        return self.spark.sql(statement, args=dict(values or {}), **table_dfs)

    def size(self, relation: Relation) -> int:
        """Return the size of a table's data in bytes."""
        version = self.current(relation)
        return (
            Folder(self.spark, version.facts.get("linked", version.uri)).size()
            if version
            else 0
        )

    def draft(
        self, relation: Relation, df: DataFrame, buckets: tuple[str, int] | None = None
    ) -> Draft:
        """Write ``df`` as an unpublished draft that can be validated before it is published.

        ``buckets`` is a (column, count) pair. Tables with the same bucketing join on that column without a shuffle.
        """
        if buckets is None:
            return self.folder(relation).draft(df)
        column = buckets[0]
        count = min(buckets[1], _MAX_BUCKETS)
        draft = self.folder(relation).empty_draft(df.schema, buckets=[column, count])
        self._catalog.write_buckets(
            df.repartition(count, column),
            self.name(relation),
            draft.folder.uri,
            column,
            count,
        )
        return draft

    def replace(self, relation: Relation, df: DataFrame, **facts) -> Version:
        """Create or fully overwrite a table."""
        return self.publish(relation, self.draft(relation, df), **facts)

    def publish(self, relation: Relation, draft: Draft, **facts) -> Version:
        """Publish a previously written draft as the table's current version."""
        folder = self.folder(relation)
        version = folder.publish(draft, **facts)
        self._catalog.register(self.name(relation), folder, version)
        folder.discard(self._unneeded(folder))
        return version

    def expired(
        self, *outputs: str, idle_hours: float = IDLE_HOURS
    ) -> list[CleanupCandidate]:
        """List cleanup candidates left by earlier runs in this environment's tables and streams, and in ``outputs``."""
        streams = Folder(self.spark, f"{self.root}/streams")
        folders = [f"{self.root}/{self.env}_{layer}" for layer in LAYERS]
        folders += [
            f"{streams.uri}/{name}"
            for name in streams.names()
            if name.rpartition("_")[0] == self.env
        ]
        return find_cleanup_candidates(
            self.spark, *folders, *outputs, idle_hours=idle_hours
        )

    def create_if_missing(self, relation: Relation, schema: StructType) -> Version:
        """Return the table's current version, creating an empty table if it does not exist."""
        return self.current(relation) or self.publish(
            relation, self.folder(relation).empty_draft(schema)
        )

    def append(
        self, relation: Relation, rows: DataFrame | Draft, batch: int | None = None
    ) -> None:
        """Append rows to a table, creating it if needed. Batches must arrive in order; replayed ones are ignored."""
        current = self.create_if_missing(relation, rows.schema)
        if current.facts.keys() & {"select", "linked", "partitions", "buckets"}:
            raise ValueError(
                f"{self.name(relation)} is not a plain table, so it can't be appended to"
            )
        draft = rows if isinstance(rows, Draft) else self.draft(relation, rows)
        if batch is not None and batch <= current.facts.get("last_batch", -1):
            draft.folder.remove()
            return
        appends, batches = self._additions(current)
        (appends if batch is None else batches).publish(draft, batch)
        self.spark.catalog.refreshTable(self.name(relation))
        num_folders = len(appends.numbers()) + len(batches.numbers())
        if (
            num_folders >= MAX_APPENDED_FOLDERS
            and num_folders * _TARGET_FILE_BYTES >= self.size(relation)
        ):
            metadata = current.facts | {"last_batch": self.last_batch(relation)}
            self.replace(relation, self.table(relation).hint("rebalance"), **metadata)

    def last_batch(self, relation: Relation) -> int:
        """Return the highest batch ID appended since the table was last replaced, or -1 if there is none."""
        current = self.current(relation)
        return max(
            self._additions(current)[1].numbers(),
            default=current.facts.get("last_batch", -1),
        )

    def replace_partitions(
        self,
        relation: Relation,
        df: DataFrame,
        column: str,
        emptied: Collection[str] = (),
    ) -> Version:
        """Overwrite only the partitions of the date ``column`` that are present in ``df``.

        Partitions listed in ``emptied`` are overwritten even if ``df`` has no rows for them.
        """
        folder = self.folder(relation)
        previous = folder.latest()
        draft = folder.draft(df, partitionBy=column)
        written = [
            name.removeprefix(f"{column}=")
            for name in draft.folder.names()
            if name.startswith(f"{column}=")
        ]
        previous_partitions = previous.facts["partitions"] if previous else {}
        next_version = previous.number + 1 if previous else 1
        partitions = {
            value: version
            for value, version in previous_partitions.items()
            if value not in emptied
        }
        partitions |= dict.fromkeys(written, next_version)
        return self.publish(
            relation, draft, partition_column=column, partitions=partitions
        )

    def link(self, relation: Relation, path: str, schema: StructType) -> Version:
        """Register existing Parquet data as a read-only external table, without copying it."""
        return self.publish(
            relation,
            self.folder(relation).empty_draft(schema),
            linked=Folder(self.spark, path).uri,
        )

    def replace_view(self, relation: Relation, select: str, **facts) -> Version:
        """Create or replace a view defined by a ``SELECT`` statement. No rows are stored."""
        return self.publish(
            relation,
            self.folder(relation).empty_draft(StructType()),
            select=select,
            **facts,
        )

    def _additions(self, version: Version) -> tuple[TableFolder, TableFolder]:
        """Return the folders for plain and batch appends, kept separate so a plain append never takes a batch ID."""
        return TableFolder(self.spark, f"{version.uri}/added"), TableFolder(
            self.spark, f"{version.uri}/batches"
        )

    def _attach(self) -> None:
        """Sync the catalog with this warehouse. Views are registered after their tables and dropped before them."""
        for layer in reversed(LAYERS):
            self._catalog.open_namespace(f"{self.env}_{layer}")
        for relation in self._stored():
            if version := self.current(relation):
                self._catalog.register(
                    self.name(relation), self.folder(relation), version
                )

    def _stored(self) -> list[Relation]:
        layer_folders = {
            layer: Folder(self.spark, f"{self.root}/{self.env}_{layer}")
            for layer in LAYERS
        }
        return [
            Relation(layer, name)
            for layer, folder in layer_folders.items()
            for name in folder.names()
        ]

    def _unneeded(self, folder: TableFolder) -> list[int]:
        """Return the versions past retention that hold no partition referenced by a retained version."""
        versions = folder.numbers()
        older = versions[: -self.keep_versions]
        retained = versions[-self.keep_versions :]
        partition_maps = [
            folder.version(version).facts.get("partitions", {})
            for version in retained
            if older
        ]
        return [
            version
            for version in older
            if not any(version in mapping.values() for mapping in partition_maps)
        ]


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must be lower-case letters, digits and underscores, starting with a letter"
        )
    return name
