"""Manage the Spark catalog entries that expose a warehouse's folders to SQL users.

All entries are views or external tables, so dropping one never deletes data files. Each is tagged with the
warehouse that owns it. Entries owned by other programs or by other non-scratch warehouses are not modified.
"""

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfscout.functions.parsing import to_sql_literal
from shelfscout.sources.scratch import is_scratch_path
from shelfscout.sources.table_folder import TableFolder, Version

_OWNER_PREFIX = "shelfscout warehouse at "


class Catalog:
    """Spark catalog operations scoped to the warehouse at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def open_namespace(self, namespace: str) -> None:
        """Create a namespace if it doesn't exist, and drop stale entries left in it by scratch warehouses."""
        # Dropping a namespace deletes its location, so keep that separate from the table data.
        location = to_sql_literal(f"{self._root}/_namespaces/{namespace}")
        self._spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location}"
        )
        for entry in self._spark.sql(f"SHOW TABLES IN {namespace}").collect():
            name = f"{namespace}.{entry.tableName}"
            if not entry.isTemporary and self._is_leftover(self._owner(name)):
                self._drop(name)

    def has(self, name: str) -> bool:
        """Return whether ``name`` refers to a relation owned by this warehouse."""
        return self._owner(name) == self._root

    def register(self, name: str, folder: TableFolder, version: Version) -> None:
        """Register a table or view version under ``name``, atomically where Spark allows it."""
        owner, metadata = self._owner(name), version.facts
        if owner not in (None, self._root) and not self._is_leftover(owner):
            raise RuntimeError(
                f"{name} doesn't belong to the warehouse at {self._root}; use another environment"
            )
        comment = f"COMMENT {to_sql_literal(_OWNER_PREFIX + self._root)}"
        if "select" in metadata:
            self._spark.sql(
                f"CREATE OR REPLACE VIEW {name} {comment} AS {metadata['select']}"
            )
            return
        location = f"LOCATION {to_sql_literal(metadata.get('linked', version.uri))}"
        ddl = _table_definition(version)
        ddl_hash = hashlib.sha256(ddl.encode()).hexdigest()
        if owner == self._root and self._shape(name) == ddl_hash:
            self._spark.sql(f"ALTER TABLE {name} SET {location}")
        else:
            if owner:
                self._drop(name)
            self._spark.sql(
                f"CREATE TABLE {name} {ddl} {comment} {location} TBLPROPERTIES (shape = '{ddl_hash}')"
            )
        if "partitions" in metadata:
            self._place_partitions(name, folder, version)

    def _place_partitions(
        self, name: str, folder: TableFolder, version: Version
    ) -> None:
        """Point each partition at the version that last overwrote it. The table stays readable throughout."""
        column = version.facts["partition_column"]
        partition_versions = version.facts["partitions"]
        existing = {
            row[0].removeprefix(f"{column}=")
            for row in self._spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        for value in sorted(existing | partition_versions.keys()):
            partition = f"PARTITION ({column} = {to_sql_literal(value)})"
            if value not in partition_versions:
                self._spark.sql(f"ALTER TABLE {name} DROP {partition}")
                continue
            location = "LOCATION " + to_sql_literal(
                f"{folder.version(partition_versions[value]).uri}/{column}={value}"
            )
            alter_clause = (
                f"{partition} SET {location}"
                if value in existing
                else f"ADD {partition} {location}"
            )
            self._spark.sql(f"ALTER TABLE {name} {alter_clause}")

    def write_buckets(
        self, df: DataFrame, name: str, path: str, column: str, num_buckets: int
    ) -> None:
        """Write bucketed Parquet files through a temporary table, since Spark only supports bucketing for tables."""
        temp_table = f"{name}_draft_{uuid.uuid4().hex}"
        df.write.bucketBy(num_buckets, column).saveAsTable(
            temp_table, format="parquet", path=path
        )
        self._drop(temp_table)

    def _owner(self, name: str) -> str | None:
        """Return the owning warehouse's root, '' if another program owns the entry, or None if it doesn't exist."""
        if not self._spark.catalog.tableExists(name):
            return None
        return (self._spark.catalog.getTable(name).description or "").partition(
            _OWNER_PREFIX
        )[2]

    def _is_leftover(self, owner: str | None) -> bool:
        return (
            bool(owner) and owner != self._root and is_scratch_path(self._spark, owner)
        )

    def _shape(self, name: str) -> str | None:
        """Return the hash of the schema and layout that the table was created with."""
        return dict(self._spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
            "shape"
        )

    def _drop(self, name: str) -> None:
        object_type = (
            "VIEW"
            if self._spark.catalog.getTable(name).tableType == "VIEW"
            else "TABLE"
        )
        self._spark.sql(f"DROP {object_type} {name}")


def _table_definition(version: Version) -> str:
    """Return the schema and layout clauses of the version's ``CREATE TABLE`` statement."""
    if "partitions" in version.facts:
        layout = f"PARTITIONED BY ({version.facts['partition_column']})"
    elif "buckets" in version.facts:
        column, num_buckets = version.facts["buckets"]
        layout = f"CLUSTERED BY ({column}) INTO {num_buckets} BUCKETS"
    else:
        # Appended rows are stored in subfolders of the version's folder.
        layout = "OPTIONS (recursiveFileLookup 'true')"
    return f"({version.schema.toDDL()}) USING parquet {layout}"
