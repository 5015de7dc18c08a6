"""Exact substring deduplication: remove passages found in an earlier document, using seed-and-extend.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) selects an anchor from each window of words based only on the
window's content, so identical windows have the same anchor at the same offset. Documents are joined on the anchors
only, about one for every sixteen words, and the words around a shared anchor are then compared.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfscout.llm.batches import (
    as_bytes,
    flat_map,
    map_to_struct,
    segment_sums,
    to_numpy,
)
from shelfscout.llm.rows import (
    join_salted_by_size,
    deduplicate_by_id,
    restore_columns,
    set_aside,
)
from shelfscout.llm.words import hash_ngrams, split_words
from shelfscout.operators.joins import join_lookup
from shelfscout.sources.scratch import checkpoint, materialize

_SPANS_TYPE = "array<struct<start:int,end:int>>"
_HASH_BYTES = 8
_WORD_WITH_SPACE = re.compile(rb"\S+\s*")


@dataclass(frozen=True)
class WinnowingConfig:
    """``min_words`` is the minimum match length. ``anchor_words`` is the anchor length and only affects performance."""

    min_words: int = 50
    anchor_words: int = 20

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must lie between 1 and min_words")

    def anchors(self, texts: pa.BinaryArray, ids: pa.Array) -> tuple:
        """Return (doc_id, anchor, position, first_window, last_window): each anchor and the windows selecting it."""
        words = split_words(texts)
        ngram_hashes = hash_ngrams(words.hashes(), self.anchor_words)
        # Pack the position into the low 32 bits, so the minimum key is the leftmost of the smallest hashes.
        keys = (ngram_hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        windows = words.window_starts(self.min_words)
        min_keys = _sliding_minimum(keys, self.min_words - self.anchor_words + 1)[
            windows
        ]
        selected = (min_keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first_idx = np.flatnonzero(np.diff(selected, prepend=-1))
        last_idx = np.flatnonzero(np.diff(selected, append=-1))
        positions = selected[first_idx]
        doc_idx = np.searchsorted(words.bounds, positions, "right") - 1
        doc_offsets = [
            pos - words.bounds[doc_idx]
            for pos in (positions, windows[first_idx], windows[last_idx])
        ]
        return ids.take(doc_idx), ngram_hashes[positions].view(np.int64), *doc_offsets

    def extend(
        self,
        doc_hashes: pa.BinaryArray,
        source_hashes: pa.BinaryArray,
        *columns: pa.Array,
    ) -> tuple:
        """Extend a batch of seed chains into (doc_id, source_id, digest, starts, length), given both sides' word hashes.

        A row with a null digest is a match found by seed extension. A row with a digest is a window that remains
        unmatched, with all of its start positions in the chain.
        """
        doc_ids, source_ids, *chain_columns = columns
        results = []
        chains = zip(
            to_numpy(doc_hashes),
            to_numpy(source_hashes),
            *[column.to_pylist() for column in chain_columns],
            strict=True,
        )
        for chain_idx, (
            doc_bytes,
            source_bytes,
            start,
            source_start,
            runs,
            has_frequent_anchor,
        ) in enumerate(chains):
            doc_words = np.frombuffer(doc_bytes, np.uint64)
            source_words = np.frombuffer(source_bytes, np.uint64)
            matched = np.zeros(len(doc_words) - self.min_words + 1, bool)
            for run in runs:
                offset = run["first_window"] - start
                run_words = doc_words[
                    offset : run["last_window"] - start + self.min_words
                ]
                equal = _aligned_equal(
                    run_words,
                    source_words,
                    run["first_window"] + run["shift"] - source_start,
                )
                for first, end in self._maximal_matches(
                    equal, np.array(run["seeds"]) - run["first_window"]
                ):
                    matched[offset + first : offset + end - self.min_words + 1] = True
            edges = np.flatnonzero(
                np.diff(matched, prepend=False, append=False)
            ).tolist()
            for first, stop in zip(edges[::2], edges[1::2], strict=True):
                results.append(
                    (
                        chain_idx,
                        None,
                        [start + first],
                        stop - 1 - first + self.min_words,
                    )
                )
            if has_frequent_anchor:
                windows = self._windows(
                    doc_bytes, np.flatnonzero(~matched).tolist(), start
                )
                results += [
                    (chain_idx, digest, starts, self.min_words)
                    for digest, starts in windows.items()
                ]
        chain_indices, *values = zip(*results, strict=True) if results else [[]] * 4
        return (
            doc_ids.take(np.array(chain_indices, int)),
            source_ids.take(np.array(chain_indices, int)),
            *values,
        )

    def _maximal_matches(
        self, equal: np.ndarray, seeds: np.ndarray
    ) -> list[tuple[int, int]]:
        """Extend each seed in both directions to the nearest mismatch and keep matches of at least ``min_words``."""
        mismatches = [-1, *np.flatnonzero(~equal).tolist(), len(equal)]
        matches = [
            (mismatches[i - 1] + 1, mismatches[i])
            for i in {bisect_left(mismatches, seed) for seed in seeds.tolist()}
        ]
        return [(first, end) for first, end in matches if end - first >= self.min_words]

    def _windows(
        self, hashes: bytes, offsets: list[int], start: int
    ) -> dict[bytes, list[int]]:
        """Group the start positions of the given windows by a 128-bit digest of their words."""
        starts_by_digest = defaultdict(list)
        for offset in offsets:
            window = hashes[
                offset * _HASH_BYTES : (offset + self.min_words) * _HASH_BYTES
            ]
            starts_by_digest[xxh3_128_digest(window)].append(start + offset)
        return starts_by_digest


DEFAULT_WINNOWING = WinnowingConfig()


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    winnowing: WinnowingConfig = DEFAULT_WINNOWING,
) -> DataFrame:
    """Remove from ``docs`` every ``min_words``-word window that also occurs in a document with a smaller id.

    The text column holds the remaining text. Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``,
    the maximal removed ranges of word positions, replacing any columns of those names. Windows are matched against
    the original input, and repeats within one document are ignored. A word is removed with its trailing whitespace.

    A text with nothing to remove, including a null, empty or short one, is returned unchanged, and long texts are
    never truncated. Rows with a null id are dropped, and the rest are deduplicated by id (see
    :func:`deduplicate_by_id`). Empty input gives empty output.
    """
    rows = set_aside(
        deduplicate_by_id(docs, id_column),
        doc_id=F.col(id_column),
        text=F.col(text_column),
    )
    repeated_spans = _merge_spans(
        find_repeated_spans(rows.select("doc_id", "text"), winnowing)
    )
    # Serialize the spans to JSON so that their size can be measured before they are broadcast or shuffled.
    with_spans = join_lookup(
        rows,
        repeated_spans.select("doc_id", F.to_json("spans").alias("spans")),
        ["doc_id"],
        "left",
    )
    with_spans = with_spans.withColumn(
        "spans", F.from_json(F.coalesce("spans", F.lit("[]")), _SPANS_TYPE)
    )
    removal_result = map_to_struct(
        _remove_spans,
        "n_words long, n_removed long, rest binary",
        as_bytes("text"),
        F.col("spans"),
    )
    return restore_columns(
        with_spans.withColumn("cut", removal_result),
        docs,
        **{text_column: F.coalesce(F.col("cut.rest").cast("string"), "text")},
        n_words="cut.n_words",
        n_removed="cut.n_removed",
        removed_spans="spans",
    )


def find_repeated_spans(
    texts: DataFrame, winnowing: WinnowingConfig = DEFAULT_WINNOWING
) -> DataFrame:
    """Return (doc_id, source_id, start, end): word ranges that also occur in the earlier document ``source_id``.

    ``texts`` is (doc_id, text) with distinct ids. Every occurrence of an anchor is extended against the anchor's
    first occurrence only, so a passage in a million documents costs a million comparisons. Two later documents may
    share more text around an anchor than either does with the first. Windows left unmatched for that reason are
    matched in a second pass on a digest of the whole window, which makes the result exact.
    """
    chains = materialize(_chain_seeds(_find_seeds(texts, winnowing)), "chains")
    candidate_ids = chains.select(
        F.explode(F.array("doc_id", "source_id")).alias("doc_id")
    ).distinct()
    word_hashes = map_to_struct(_hash_words, "words binary", as_bytes("text"))[
        "words"
    ].alias("words")
    words = materialize(
        join_lookup(texts, candidate_ids, ["doc_id"], "left_semi").select(
            "doc_id", word_hashes
        ),
        "words",
    )
    extended = materialize(_extend_chains(chains, words, winnowing), "extended")

    windows = extended.filter("digest IS NOT NULL").drop("source_id")
    window_stats = windows.groupBy("digest").agg(
        F.min("doc_id").alias("source_id"), *_occurrence_aggregates()
    )
    shared = materialize(
        window_stats.filter("source_id < last").drop("last"), "shared-windows"
    )
    matches = extended.filter("digest IS NULL").unionByName(
        join_salted_by_size(windows, shared.drop("n"), shared, "digest")
    )
    exploded = matches.filter("source_id < doc_id").withColumn(
        "start", F.explode("starts")
    )
    return exploded.select(
        "doc_id", "source_id", "start", (F.col("start") + F.col("length")).alias("end")
    )


def _occurrence_aggregates() -> list[Column]:
    """Return aggregate expressions for a group's largest document id and its occurrence count."""
    return [F.max("doc_id").alias("last"), F.count("*").alias("n")]


def _find_seeds(texts: DataFrame, winnowing: WinnowingConfig) -> DataFrame:
    """For each anchor found in multiple documents, pair every later occurrence with the location of the first."""
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, anchor long, position int, first_window int, last_window int"
    anchors = materialize(
        flat_map(texts.select(as_bytes("text"), "doc_id"), winnowing.anchors, schema),
        "anchors",
    )
    location = F.struct("doc_id", "position")
    anchor_stats = anchors.groupBy("anchor").agg(
        F.min(location).alias("first"), *_occurrence_aggregates()
    )
    shared = materialize(
        anchor_stats.filter("first.doc_id < last").drop("last"), "shared-anchors"
    )
    seeds = join_salted_by_size(anchors, shared, shared, "anchor").filter(
        location != F.col("first")
    )
    source_exprs = [
        "first.doc_id AS source_id",
        "first.position AS source_position",
        "first.position - position AS shift",
    ]
    return seeds.selectExpr(
        "doc_id",
        "position",
        "first_window",
        "last_window",
        *source_exprs,
        "n > 2 AS crowded",
    )


def _chain_seeds(seeds: DataFrame) -> DataFrame:
    """Merge adjacent seeds that point to the same range of the same source, so their words are shuffled only once.

    Seeds with the same alignment form a run. A chain has several runs where consecutive seeds hit repetitive text.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("first_window")

    def equals_previous(column: str) -> Column:
        return F.lag(column).over(doc_window) == F.col(column)

    adjacent = equals_previous("source_id") & (
        F.lag("last_window").over(doc_window) + 1 == F.col("first_window")
    )
    continues = {
        "run": adjacent & equals_previous("shift"),
        "start": adjacent
        & (equals_previous("shift") | equals_previous("source_position")),
    }
    with_group_starts = seeds.withColumns(
        {
            name: F.when(condition, None).otherwise(F.col("first_window"))
            for name, condition in continues.items()
        }
    )
    with_group_ids = with_group_starts.withColumns(
        {name: F.max(name).over(doc_window) for name in continues}
    )
    runs = with_group_ids.groupBy(
        "doc_id", "source_id", "start", F.col("run").alias("first_window"), "shift"
    ).agg(
        F.max("last_window").alias("last_window"),
        F.collect_list("position").alias("seeds"),
        F.bool_or("crowded").alias("crowded"),
    )
    return runs.groupBy("doc_id", "source_id", "start").agg(
        F.max("last_window").alias("last_window"),
        F.greatest(F.min(F.col("first_window") + F.col("shift")), F.lit(0)).alias(
            "source_start"
        ),
        F.max(F.col("last_window") + F.col("shift")).alias("source_last_window"),
        F.collect_list(F.struct("first_window", "last_window", "shift", "seeds")).alias(
            "runs"
        ),
        F.bool_or("crowded").alias("crowded"),
    )


def _extend_chains(
    chains: DataFrame, words: DataFrame, winnowing: WinnowingConfig
) -> DataFrame:
    """Join each chain to its document and source word hashes and extend it. Only the ranges it covers are moved."""
    doc_words = _slice_word_hashes(
        F.col("start"), F.col("last_window") + winnowing.min_words
    )
    source_words = _slice_word_hashes(
        F.col("source_start"), F.col("source_last_window") + winnowing.min_words
    )
    with_doc_words = (
        chains.join(words, "doc_id").withColumn("own", doc_words).drop("words")
    )
    chain_counts = checkpoint(chains.groupBy("source_id").agg(F.count("*").alias("n")))
    sources = words.withColumnRenamed("doc_id", "source_id").join(
        chain_counts, "source_id", "left_semi"
    )
    joined = join_salted_by_size(with_doc_words, sources, chain_counts, "source_id")
    extend_input = joined.select(
        "own",
        source_words,
        "doc_id",
        "source_id",
        "start",
        "source_start",
        "runs",
        "crowded",
    )
    id_ddl = chains.select("doc_id", "source_id").schema.toNullable().toDDL()
    return flat_map(
        extend_input,
        winnowing.extend,
        f"{id_ddl}, digest binary, starts array<int>, length int",
    )


def _slice_word_hashes(start: Column, end: Column) -> Column:
    return F.substring("words", start * _HASH_BYTES + 1, (end - start) * _HASH_BYTES)


def _merge_spans(repeated_spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges and return (doc_id, spans), sorted by position."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    with_group_ids = repeated_spans.withColumn("opens", group_start).withColumn(
        "first", F.max("opens").over(doc_window)
    )
    merged = with_group_ids.groupBy("doc_id", F.col("first").alias("start")).agg(
        F.max("end").alias("end")
    )
    return merged.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every ``width`` consecutive values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _aligned_equal(words: np.ndarray, source: np.ndarray, shift: int) -> np.ndarray:
    """Return a mask of ``words[i] == source[i + shift]``, false where the source index is out of bounds."""
    first = max(-shift, 0)
    end = min(len(words), len(source) - shift)
    equal = np.zeros(len(words), bool)
    equal[first:end] = words[first:end] == source[first + shift : end + shift]
    return equal


def _hash_words(texts: pa.BinaryArray) -> tuple:
    words = split_words(texts)
    return (
        [
            doc_hashes.tobytes()
            for doc_hashes in np.split(words.hashes(), words.bounds[1:-1])
        ],
    )


def _remove_spans(texts: pa.BinaryArray, spans: pa.ListArray) -> tuple:
    """Return each text's word count, removed word count and remaining text (None if nothing is removed)."""
    bounds = spans.offsets.to_numpy() - spans.offsets[0].as_py()
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    n_words, remaining_texts = [], []
    for text, first, last in zip(to_numpy(texts), bounds[:-1], bounds[1:], strict=True):
        words = _WORD_WITH_SPACE.findall(text) if first < last else text.split()
        n_words.append(len(words))
        retained_ranges = zip(
            [0, *ends[first:last]], [*starts[first:last], len(words)], strict=True
        )
        remaining_texts.append(
            b"".join(
                b"".join(words[start:end]) for start, end in retained_ranges
            ).rstrip()
            if first < last
            else None
        )
    return n_words, segment_sums(ends - starts, bounds), remaining_texts
