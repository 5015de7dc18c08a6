"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.operators.joins import MAX_HOT_KEYS, LookupTable

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROWS_PER_SALT = 1_000


def count_words(text: Column | str) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def set_aside(df: DataFrame, /, **working_columns: Column) -> DataFrame:
    """Add ``working_columns`` and rename the input columns to placeholders to avoid name collisions."""
    return df.select("*", *working_columns.values()).toDF(
        *_placeholder_column_names(df), *working_columns
    )


def restore_columns(
    rows: DataFrame, original_df: DataFrame, /, **new_columns: Column | str
) -> DataFrame:
    """Undo :func:`set_aside`. Each of ``new_columns`` replaces the column with the same name, or is appended."""
    columns = {
        name: F.col(placeholder)
        for name, placeholder in zip(
            original_df.columns, _placeholder_column_names(original_df), strict=True
        )
    }
    for name, new_column in new_columns.items():
        columns = {
            name if old_name.lower() == name.lower() else old_name: column
            for old_name, column in columns.items()
        }
        columns[name] = F.col(new_column) if isinstance(new_column, str) else new_column
    return rows.select(*[column.alias(name) for name, column in columns.items()])


def append_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``df`` as top-level columns, replacing any with the same name."""
    rows = set_aside(df, fields=struct)
    return restore_columns(
        rows,
        df,
        **{
            name: F.col("fields")[name] for name in rows.schema["fields"].dataType.names
        },
    )


def _placeholder_column_names(df: DataFrame) -> list[str]:
    return [f"given_{index}" for index in range(len(df.columns))]


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop null ids and keep one row per id, choosing the row whose JSON representation sorts last.

    Only the ids are shuffled to detect duplicates; full rows are shuffled only for duplicated ids.
    """
    rows = set_aside(df, id=F.col(id_column)).filter(F.col("id").isNotNull())
    duplicate_ids = LookupTable(
        rows.groupBy("id").count().filter("count > 1").select("id"), ["id"]
    )
    if duplicate_ids.table.isEmpty():
        return restore_columns(rows, df)
    row_struct = F.struct(*rows.columns)
    deduplicated = (
        duplicate_ids.join(rows, "left_semi")
        .groupBy("id")
        .agg(F.max_by(row_struct, F.to_json(row_struct)).alias("row"))
    )
    return restore_columns(
        duplicate_ids.join(rows, "left_anti").unionByName(deduplicated.select("row.*")),
        df,
    )


def join_salted_by_size(
    rows: DataFrame,
    other: DataFrame,
    key_counts: DataFrame,
    key: str,
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Shuffle join on ``key``, salting the hot keys of ``rows`` by ``doc_id`` to spread them across tasks.

    ``key_counts`` is a materialized (key, n) table of row counts per key. Only the ``MAX_HOT_KEYS`` largest keys
    are broadcast; any other key then holds at most ``1 / MAX_HOT_KEYS`` of the rows.
    """
    hot_keys = (
        key_counts.filter(F.col("n") > ROWS_PER_SALT)
        .orderBy(F.desc("n"), key)
        .limit(MAX_HOT_KEYS)
    )
    salt_counts = F.broadcast(
        hot_keys.select(key, F.ceil(F.col("n") / ROWS_PER_SALT).alias("salts"))
    )
    num_salts = F.coalesce("salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(salt_counts, key, "left").withColumn("salt", salt).drop("salts")

    salted = add_salt(rows, F.pmod(F.xxhash64("doc_id"), num_salts))
    replicated = add_salt(other, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated, [key, *also_on, "salt"], how).drop("salt")


def deterministic_sample(
    rows: DataFrame, key: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Return up to ``max_rows`` distinct rows with the smallest hashes of ``key``.

    The sample is reproducible and unaffected by duplicate rows. Only the hashes and the sampled rows are shuffled.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    smallest_hashes = (
        rows.select(key_hash.alias("draw")).distinct().orderBy("draw").limit(max_rows)
    )
    (max_hash,) = smallest_hashes.agg(F.max("draw")).first()
    return (
        rows.filter(key_hash <= F.lit(max_hash))
        .distinct()
        .orderBy(key_hash, *rows.columns)
        .limit(max_rows)
    )
