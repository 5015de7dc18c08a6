"""Skew-resistant joins between a large table and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from shelfscout.session import shuffle_partitions
from shelfscout.sources.scratch import checkpoint_with_metrics

MAX_BROADCAST_BYTES = 64 * 2**20
_FIELD_BYTES = 24

# A key is hot if it has more than HOT_KEY_ROWS rows and is among the MAX_HOT_KEYS most frequent. Every
# other key therefore has at most HOT_KEY_ROWS rows or 1 / MAX_HOT_KEYS of the table.
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 10_000


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys with a broadcast hint (their count is bounded), or None if there are none."""
    key_counts_df = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > HOT_KEY_ROWS)
    )
    top_keys_df = (
        key_counts_df.orderBy(F.desc("_rows")).limit(MAX_HOT_KEYS).drop("_rows")
    )
    hot_keys_df, (hot_key_count,) = checkpoint_with_metrics(top_keys_df, F.count("*"))
    return F.broadcast(hot_keys_df) if hot_key_count else None


def equi_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_keys: bool = True,
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, or plain equality if ``null_keys`` is False."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} {'<=>' if null_keys else '='} {alias}" for key, alias in aliases.items()
    )
    return rows.join(
        lookup_df.withColumnsRenamed(aliases), F.expr(condition), how
    ).drop(*aliases.values())


def join_salted(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts hot keys across all partitions and replicates only their lookup rows."""
    hot_keys_df = find_hot_keys(rows, keys)
    if hot_keys_df is None:
        return equi_join(rows, lookup_df, keys, how)
    hot_keys_df = hot_keys_df.withColumn(
        "_salts", F.lit(shuffle_partitions(rows.sparkSession))
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            equi_join(df, hot_keys_df, keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    # Salt by input partition id because, unlike a random salt, it is stable across task retries.
    salted_df = add_salt(rows, F.spark_partition_id() % num_salts)
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return equi_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


class LookupTable:
    """A table with one or a few rows per key, checkpointed and sized once for joins to larger tables.

    Uses a broadcast join if its estimated size is at most ``MAX_BROADCAST_BYTES``, and a salted join otherwise.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        null_key_count = F.count_if(
            F.expr(" OR ".join(f"{key} IS NULL" for key in keys))
        )
        self.table, (size_bytes, null_key_rows) = checkpoint_with_metrics(
            df, F.sum(_estimate_row_bytes(df)), null_key_count
        )
        self.is_small = (size_bytes or 0) <= MAX_BROADCAST_BYTES
        self._has_null_keys = null_key_rows > 0

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table. ``how`` must be inner, left, left_semi or left_anti."""
        if self.is_small:
            return equi_join(
                rows,
                F.broadcast(self.table),
                self.keys,
                how,
                null_keys=self._has_null_keys,
            )
        return join_salted(rows, self.table, self.keys, how)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Return a conservative estimate of each row's in-memory size. The schema must be flat."""
    if not all(isinstance(field.dataType, AtomicType) for field in df.schema):
        raise TypeError(
            f"Nested columns can't be measured for a broadcast: {df.schema.simpleString()}"
        )
    variable_width_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    lengths = [
        f"coalesce(octet_length(`{name}`), 0)" for name in variable_width_columns
    ]
    return F.expr(" + ".join([f"{_FIELD_BYTES * len(df.columns)}L", *lengths]))


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table that has one or a few rows per key; see :class:`LookupTable`."""
    return LookupTable(lookup_df, keys).join(rows, how)
