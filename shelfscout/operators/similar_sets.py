"""Exact Jaccard similarity self-join on word sets, without an all-pairs comparison.

Uses prefix filtering (Bayardo, Ma and Srikant, WWW 2007) with adaptive prefix lengths (Wang, Li and
Feng, SIGMOD 2012). Each set's words are sorted from rare to common. Similar sets differ in only a few
words, so each reaches their first shared words after skipping only a few of its own. Each such word
sequence, or *path*, is a bucket key, and only sets in the same bucket are compared. Oversized buckets
are split on one more shared word rather than truncated, so the result is exact.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.text import text_digest
from shelfscout.operators.joins import LookupTable, join_lookup, join_salted
from shelfscout.sources.scratch import materialize

MAX_BUCKET_SETS = 64
MAX_PATH_WORDS = 6
# Words in at most this many sets are treated as equally rare, which keeps the frequency table small.
RARE_WORD_MAX_SETS = 8
# Buckets still oversized at the maximum path length are sharded across tasks, with about this many sets per shard.
SETS_PER_SHARE = 1024


def find_similar_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (id_a, id_b, similarity) for all item pairs at or above ``threshold``, with ``id_a < id_b``.

    ``items`` has columns (id, words), where ``words`` is an array of distinct words without spaces.
    Items with no words never match.
    """
    # Deduplicate identical word sets by digest, so each distinct set is searched only once.
    canonical_df = items.select(
        "id", F.array_join(F.sort_array("words"), " ").alias("words")
    )
    members = materialize(
        canonical_df.withColumn("set", text_digest("words")), "word-sets"
    ).filter("words <> ''")
    sets_df = materialize(_encode_sets(members), "ranked-sets")

    # Each pair of sets is compared once, regardless of how many items share them.
    set_words_df = members.select("set", "words").distinct()
    pairs_df = materialize(_generate_candidate_pairs(sets_df, threshold), "set-pairs")
    for side in "ab":
        pairs_df = join_salted(
            pairs_df, set_words_df.toDF(f"set_{side}", f"words_{side}"), [f"set_{side}"]
        )
    self_pairs_df = sets_df.filter("items > 1").selectExpr(
        "set AS set_a", "set AS set_b", "1D AS similarity"
    )
    similar_df = materialize(
        _verify_pairs(pairs_df, threshold)
        .select(self_pairs_df.columns)
        .union(self_pairs_df),
        "similar-sets",
    )

    # Repartition by item before both joins, so a set shared by many items does not skew a single task.
    left_df, right_df = (
        members.selectExpr(f"id AS {side}", f"set AS set_{side}") for side in "ab"
    )
    left_expanded_df = join_salted(
        left_df.repartition("a"), similar_df, ["set_a"]
    ).repartition("a")
    expanded_df = join_salted(left_expanded_df, right_df, ["set_b"]).filter(
        "set_a <> set_b OR a < b"
    )
    return expanded_df.selectExpr(
        "least(a, b) AS id_a", "greatest(a, b) AS id_b", "similarity"
    )


def _encode_sets(members: DataFrame) -> DataFrame:
    """Encode each set as ``codes``, integer word codes sorted from rare to common, and ``bits``, a 64-bit signature."""

    def explode_word_hashes(df: DataFrame) -> DataFrame:
        words_df = df.withColumn("word", F.explode(F.split("words", " ")))
        return words_df.withColumn("word", F.xxhash64("word")).drop("words")

    common_words_df = (
        explode_word_hashes(members)
        .groupBy("word")
        .count()
        .filter(F.col("count") > RARE_WORD_MAX_SETS)
    )
    sets_df = members.groupBy("set", "words").agg(F.count("*").alias("items"))
    # Pack the word's log frequency into the high bits of its code and its hash into the remaining bits.
    log_frequency = F.expr("bigint(4 * log2(coalesce(count, 1)))")
    code = F.shiftleft(log_frequency, 55) + F.shiftrightunsigned("word", 9)
    return (
        join_lookup(explode_word_hashes(sets_df), common_words_df, ["word"], "left")
        .groupBy("set", "items")
        .agg(
            F.sort_array(F.collect_list(code)).alias("codes"),
            F.expr("bit_or(shiftleft(1L, int(word & 63))) AS bits"),
        )
    )


def _generate_candidate_pairs(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidates (set_a, set_b) with their combined ``sizes``: all similar pairs and few false positives."""
    shorter_df, longer_df = (
        reduce(DataFrame.union, side)
        for side in zip(*_generate_buckets(sets_df, threshold), strict=True)
    )
    # Bounds on the intersection and symmetric difference of similar sets, as fractions of their combined size.
    min_overlap = threshold / (1 + threshold)
    max_difference = (1 - threshold) / (1 + threshold)
    candidate_filter = f"""
        (a.size < b.size OR a.size = b.size AND a.set < b.set)
        AND bit_count(a.bits ^ b.bits) * {max_difference.denominator} <= (a.size + b.size) * {max_difference.numerator}
        AND least(a.size - a.skipped, b.size - b.skipped) * {min_overlap.denominator}
            >= (a.size + b.size) * {min_overlap.numerator}"""
    pairs_df = (
        shorter_df.alias("a")
        .join(longer_df.alias("b"), ["path", "share"])
        .filter(candidate_filter)
    )
    return pairs_df.selectExpr(
        "a.set AS set_a", "b.set AS set_b", "a.size + b.size AS sizes"
    ).distinct()


def _generate_buckets(
    sets_df: DataFrame, threshold: Fraction
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the bucket entries to compare at each path length, as (shorter side, longer side) DataFrames."""
    # Maximum fraction of a set's words that a similar set may lack: for either side, and for the shorter side.
    skip_ratio = 1 - threshold
    shorter_skip_ratio = (1 - threshold) / (1 + threshold)
    entries_df = sets_df.selectExpr(
        "set", "codes", "bits", "size(codes) AS size"
    ).selectExpr(
        "*",
        f"int(size * {skip_ratio.numerator} div {skip_ratio.denominator}) AS spare",
        f"int(size * {shorter_skip_ratio.numerator} div {shorter_skip_ratio.denominator}) AS spare_as_shorter",
        "0 AS skipped",
        "0L AS path",
    )
    for depth in range(1, MAX_PATH_WORDS + 1):
        skip_counts = F.expr(
            f"explode(sequence(skipped, least(spare, size - {depth})))"
        )
        extended_path = F.expr(f"xxhash64(path, codes[skipped + {depth - 1}])")
        entries_df = entries_df.withColumn("skipped", skip_counts).withColumn(
            "path", extended_path
        )
        is_shorter = F.col("skipped") <= F.col("spare_as_shorter")
        # Once a shorter set's path reaches its required overlap, it can't be extended and must be compared now.
        is_complete = is_shorter & F.expr(
            f"least(size - spare_as_shorter, {MAX_PATH_WORDS}) <= {depth}"
        )
        buckets_df = entries_df.groupBy("path").agg(
            F.count("*").alias("sets"),
            F.bool_or(is_complete).alias("compare_now"),
            F.bool_or(is_shorter & ~is_complete).alias("divide"),
        )
        oversized_buckets = LookupTable(
            buckets_df.filter(F.col("sets") > MAX_BUCKET_SETS), ["path"]
        )
        flagged_df = oversized_buckets.join(entries_df, "left")

        num_shards = F.expr(f"coalesce(sets, 0) div {SETS_PER_SHARE} + 1")
        all_shards = F.explode(F.sequence(F.lit(0), num_shards - 1))
        hash_shard = F.pmod(F.xxhash64("set"), num_shards)
        columns = ["path", "set", "bits", "size", "skipped"]
        is_small_bucket = F.col("sets").isNull()
        yield (
            flagged_df.filter(is_shorter & (is_small_bucket | is_complete)).select(
                *columns, all_shards.alias("share")
            ),
            flagged_df.filter(is_small_bucket | F.col("compare_now")).select(
                *columns, hash_shard.alias("share")
            ),
        )
        if oversized_buckets.table.filter("divide").isEmpty():
            return
        entries_df = flagged_df.filter(f"divide AND size - skipped > {depth}").select(
            entries_df.columns
        )


def _verify_pairs(pairs_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the candidate pairs that meet the threshold and add their exact Jaccard ``similarity``."""
    min_overlap = threshold / (1 + threshold)
    return (
        pairs_df.withColumn(
            "shared",
            F.size(F.array_intersect(F.split("words_a", " "), F.split("words_b", " "))),
        )
        .filter(
            f"shared * {min_overlap.denominator} >= sizes * {min_overlap.numerator}"
        )
        .withColumn("similarity", F.expr("shared / (sizes - shared)"))
    )
