"""Audit document filter interactions: removals per ordering, unique and redundant failures, and labelled losses.

Every metric can be derived from the number of documents that fail each combination of filters. The corpus is
therefore aggregated by failure bitmask, one bit per filter, and orderings are evaluated on those counts only.
"""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.llm.batches import as_bytes, map_to_struct, to_numpy
from shelfscout.llm.rows import append_struct_fields
from shelfscout.llm.words import split_words
from shelfscout.operators.joins import LookupTable
from shelfscout.sources.scratch import materialize

# Seven filters have 5,040 permutations. For more filters, use count_failure_combinations directly.
MAX_FILTERS_IN_ORDERS = 7
# Approximate number of duplicates per salt bucket. Salting spreads a large duplicate group over many tasks.
COPIES_PER_SALT = 64

_NON_UPPERCASE_BYTES = bytes(range(ord("A"))) + bytes(range(ord("Z") + 1, 256))


def count_words_and_capitals(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_distinct_words`` (case-sensitive) and ``n_capitals`` (A to Z), counted over the full text.

    Existing columns with the same names are replaced. All counts are zero for null text.
    """
    schema = "n_words long, n_distinct_words long, n_capitals long"
    return append_struct_fields(
        docs, map_to_struct(_count_words_and_capitals, schema, as_bytes(text_column))
    )


def find_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the ids of documents whose text is identical to that of a document with a smaller id.

    Uses a left-semi self-join on hash, text and id. Hashes are counted first, so only texts with a repeated hash are
    compared. The right side is aggregated to the minimum id per text, so each duplicate matches at most one row.

    Null text is treated as empty, and texts of any length are compared in full. Rows with a null id are dropped,
    and rows with the same id do not count as duplicates of each other.
    """
    df = docs.select(
        F.col(id_column).alias("id"), as_bytes(text_column).alias("text")
    ).where("id IS NOT NULL")
    df = df.withColumn("hash", text_hash(F.col("text")))
    dup_hashes = df.groupBy("hash").count().where("count > 1")
    salts = LookupTable(
        dup_hashes.select(
            "hash", F.ceil(F.col("count") / COPIES_PER_SALT).alias("salts")
        ),
        ["hash"],
    )
    candidates = materialize(salts.join(df), "suspected-copies")

    later = candidates.withColumn("salt", F.pmod(F.xxhash64("id"), "salts")).alias(
        "later"
    )
    min_ids = candidates.groupBy("hash", "salts", "text").agg(F.min("id").alias("id"))
    earlier = min_ids.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    ).alias("earlier")
    keys_match = [
        F.col(f"later.{key}") == F.col(f"earlier.{key}")
        for key in ("hash", "salt", "text")
    ]
    # Force a sort-merge join: duplicates compress so well that their on-disk size could trigger an unsafe broadcast.
    duplicates = later.join(
        earlier.hint("merge"),
        [*keys_match, F.col("earlier.id") < F.col("later.id")],
        "left_semi",
    )
    return duplicates.select(F.col("id").alias(id_column))


def text_hash(text: Column) -> Column:
    """Hash text to find duplicate candidates. Equality is always checked on the text, so collisions are harmless."""
    return F.xxhash64(text)


def count_failure_combinations(
    docs: DataFrame,
    failures: Sequence[DataFrame],
    group_key: Column,
    labelled_ids: Mapping[str, DataFrame] | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Count the documents in each group that fail exactly the filters in the ``failed`` bitmask.

    Returns ``part`` (the value of ``group_key``), ``failed``, ``documents`` and one count column per label.

    ``failures[i]`` holds the ids that fail filter ``i``, from this or any other job, and ``labelled_ids`` maps each
    label to its ids. Ids are deduplicated, and ignored if null or missing from ``docs``. An id that appears in
    several groups is counted in the one with the smallest key. A null group key is treated as the empty string.
    """
    labelled_ids = labelled_ids or {}
    id_dfs = [*failures, *labelled_ids.values()]
    if len(id_dfs) > 63:
        raise ValueError("Filters and labels share the 63 bits of one number")

    def tag_ids(df: DataFrame, group: Column, bit: int) -> DataFrame:
        return df.select(F.col(id_column), group, F.lit(bit).cast("long")).toDF(
            "id", "part", "bit"
        )

    doc_groups = tag_ids(docs, F.coalesce(group_key.cast("string"), F.lit("")), 0)
    flag_dfs = [
        tag_ids(ids, F.lit(None).cast("string"), 1 << i) for i, ids in enumerate(id_dfs)
    ]
    unioned = reduce(DataFrame.union, flag_dfs, doc_groups).where("id IS NOT NULL")
    masks = unioned.groupBy("id").agg(
        F.min("part").alias("part"), F.bit_or("bit").alias("bits")
    )
    failed = F.col("bits").bitwiseAND((1 << len(failures)) - 1).alias("failed")
    label_sums = [
        F.sum(F.bit_get("bits", F.lit(i))).alias(name)
        for i, name in enumerate(labelled_ids, len(failures))
    ]
    return (
        masks.where("part IS NOT NULL")
        .groupBy("part", failed)
        .agg(F.count("*").alias("documents"), *label_sums)
    )


def audit_filters(
    docs: DataFrame,
    failures: Mapping[str, DataFrame],
    group_key: Column,
    labelled_ids: Mapping[str, DataFrame] | None = None,
    id_column: str = "doc_id",
    joiner: str = "",
) -> DataFrame:
    """Return document counts, including zeros, per ``part``, ``filter_order`` (joined names) and 1-based ``step``.

    The counts are ``kept``, remaining after the step; ``removed``, dropped by the step; ``redundant``, failing its
    filter but already removed; ``unique_fails``, failing only its filter; ``<label>_lost``, removed with that label;
    and ``shapley``, the filter's removals summed over all orderings (its Shapley value times the number of orderings).

    Arguments, nulls and duplicates are handled as in :func:`count_failure_combinations`. Other columns are ignored
    regardless of their names, and empty input gives empty output.
    """
    if not 1 <= len(failures) <= MAX_FILTERS_IN_ORDERS:
        raise ValueError(
            f"All orders can be listed for 1 to {MAX_FILTERS_IN_ORDERS} filters"
        )
    labels = {f"{name}_lost": ids for name, ids in (labelled_ids or {}).items()}
    counts = count_failure_combinations(
        docs, list(failures.values()), group_key, labels, id_column
    )
    failed = F.col("failed")
    doc_count = F.col("documents")
    fails_current, fails_earlier = (
        failed.bitwiseAND(F.col(mask_column)) != 0 for mask_column in ("own", "earlier")
    )
    # A document that fails several filters is removed by each of them in an equal share of the orderings.
    orderings_per_filter = F.expr(f"{factorial(len(failures))} div bit_count(failed)")

    def sum_if(condition: Column, value: Column = doc_count) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    steps = counts.select(
        "*", F.inline(_build_permutation_steps(list(failures), joiner))
    )
    return steps.groupBy("part", "filter_order", "step").agg(
        sum_if(~fails_current & ~fails_earlier).alias("kept"),
        sum_if(fails_current & ~fails_earlier).alias("removed"),
        sum_if(fails_current & fails_earlier).alias("redundant"),
        sum_if(failed == F.col("own")).alias("unique_fails"),
        *[
            sum_if(fails_current & ~fails_earlier, F.col(name)).alias(name)
            for name in labels
        ],
        sum_if(fails_current, doc_count * orderings_per_filter).alias("shapley"),
    )


def _build_permutation_steps(names: Sequence[str], joiner: str) -> Column:
    """Build an array of all steps of all orderings, with bitmasks for each step's ``own`` and ``earlier`` filters."""
    rows = []
    for ordering in permutations(range(len(names))):
        ordering_name, bits = joiner.join(names[i] for i in ordering), [
            1 << i for i in ordering
        ]
        rows += [
            {
                "filter_order": ordering_name,
                "step": step_index + 1,
                "own": bit,
                "earlier": sum(bits[:step_index]),
            }
            for step_index, bit in enumerate(bits)
        ]
    return F.from_json(
        F.lit(json.dumps(rows)),
        "array<struct<filter_order:string,step:int,own:bigint,earlier:bigint>>",
    )


def _count_words_and_capitals(texts: pa.BinaryArray) -> tuple:
    words = split_words(texts)
    n_distinct = np.bincount(
        pd.unique(words.owners() << 32 | words.codes) >> 32, minlength=len(texts)
    )
    return (
        words.lengths,
        n_distinct,
        [len(text.translate(None, _NON_UPPERCASE_BYTES)) for text in to_numpy(texts)],
    )
