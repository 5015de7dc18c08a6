"""Score whole documents with a recurrent language model trained on the corpus itself.

A text is tokenized into words (ASCII-lowercased) followed by one end token. The network predicts symbols (word
classes): each of the most frequent words has its own symbol, and every other word maps to a symbol shared by its
suffix bucket. Within a shared symbol, a word has probability ``(count + 1) / (tokens + words + 1)``, where the last 1
accounts for unseen words. No word is dropped, regardless of vocabulary size. Words are identified by 64-bit hashes.
"""

import copy
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfscout.llm.batches import (
    as_bytes,
    lengths_to_offsets,
    iter_chunks,
    flat_map,
    list_array,
    map_to_struct,
    segment_sums,
)
from shelfscout.llm.gru import END, Gru, Trainer
from shelfscout.llm.rows import deduplicate_by_id
from shelfscout.llm.words import mix_hash64, split_words
from shelfscout.operators.joins import join_salted
from shelfscout.sources.scratch import materialize, scratch_folder

# Minimum fraction of all tokens for a word to count as frequent, which limits frequent words to 2**22.
MIN_WORD_FREQUENCY = 2.0**-22
# Training is a single epoch split into rounds of (tokens, batch size, learning rate). The last round repeats with a
# growing token count. Every corpus uses this same schedule and stops when its tokens run out.
TRAINING_ROUNDS = (
    (2**15, 8, 0.005),
    (2**18, 32, 0.007),
    (2**20, 128, 0.008),
    (2**23, 256, 0.008),
)
ROUND_GROWTH = 4
# Each round is partitioned into shards of roughly this many tokens, with one task per shard.
SHARD_TOKENS = 3 * 2**19
DEFAULT_NETWORK = Gru()

_SUFFIX_BUCKETS = 256
# The end token is counted as the empty word, which cannot occur in a text.
_END_TOKEN_HASH = int(np.uint64(xxh3_64_intdigest(b"")).astype(np.int64))
_STREAM_BYTES = 16 * 2**20
# Weights are averaged in fixed point at this scale, because integer sums don't depend on summation order.
_FIXED_POINT_SCALE = 2**40


class Lexicon(NamedTuple):
    """The vocabulary broadcast to every task: frequent words sorted by hash, and the symbol assignments."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    ending_symbols: np.ndarray
    # Denominator of the word probabilities within each suffix symbol; 0 for single-word symbols.
    shared_totals: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``rare_counts`` (word, count) holds all words not in the lexicon and is never collected."""

    network: Gru
    weights: np.ndarray
    lexicon: Broadcast
    rare_counts: DataFrame
    train_tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    network: Gru = DEFAULT_NETWORK,
    frequent_share: float = MIN_WORD_FREQUENCY,
) -> LanguageModel:
    """Count the words in ``docs`` and train the network for one epoch.

    A document's id hash determines its round, its shard and its position in the shard. All shards in a round start
    from the same weights, and Spark averages the results weighted by token count, so the model does not depend on
    input order or partitioning. Edge cases in texts and ids are handled as in :func:`score_documents`. Empty input
    yields a uniform distribution over symbols.
    """
    texts = _prepare_texts(docs, id_column, text_column)
    partial_counts = flat_map(
        texts.select("text"),
        _count_words,
        "word long, ending int, count long",
        _STREAM_BYTES,
    )
    counts = materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count")),
        "word-counts",
    )
    suffix_stats = (
        counts.groupBy("ending")
        .agg(F.sum("count").alias("tokens"), F.count("*").alias("words"))
        .collect()
    )
    n_tokens, vocab_size = (
        sum(row[name] for row in suffix_stats) for name in ("tokens", "words")
    )

    is_frequent = (F.col("count") >= n_tokens * frequent_share) | (
        F.col("word") == _END_TOKEN_HASH
    )
    lexicon, frequencies = _build_lexicon(
        counts.filter(is_frequent).toArrow(), suffix_stats, network.symbols
    )
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(tuple(lexicon))
    weights = _train(
        texts,
        n_tokens,
        broadcast_lexicon,
        network,
        network.initial_weights(frequencies),
    )
    return LanguageModel(
        network,
        weights,
        broadcast_lexicon,
        counts.filter(~is_frequent).select("word", "count"),
        n_tokens,
        vocab_size,
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score); both scores are log10 probabilities of the whole text.

    ``score`` comes from the network and ``base_score`` from an add-one smoothed unigram baseline. ``n_known`` counts
    the tokens seen in training. Frequent words are looked up in the broadcast lexicon; only rare words are joined to
    their counts, once per document. The join salts words that were rare in training but are common here.

    A null text is treated as empty and has one token. Long texts are never truncated. Rows with a null id are
    dropped, rows are deduplicated by id (see :func:`deduplicate_by_id`), and other columns are ignored. Empty input
    yields empty output.
    """
    network = model.network
    weights = model.weights
    lexicon = model.lexicon

    def score_batch(texts: pa.BinaryArray) -> Sequence:
        return _score(texts, Lexicon(*lexicon.value), network, weights)

    schema = "n_tokens long, n_known long, log_counts double, score double, rare array<struct<word:bigint,times:int>>"
    scored = map_to_struct(
        score_batch, schema, F.col("text"), chunk_bytes=_STREAM_BYTES
    ).alias("scored")
    partial_scores = (
        _prepare_texts(docs, id_column, text_column)
        .select("doc_id", scored)
        .select("doc_id", "scored.*")
    )
    partial_scores = materialize(partial_scores, "scores")

    rare_words = join_salted(
        partial_scores.select("doc_id", F.inline("rare")), model.rare_counts, ["word"]
    )
    log_counts = F.col("times") * F.log10(F.col("count") + 1)
    rare_terms = rare_words.select("doc_id", F.lit(0), "times", log_counts, log_counts)
    sum_columns = ("n_tokens", "n_known", "log_counts", "score")
    terms = partial_scores.select("doc_id", *sum_columns).union(rare_terms)
    totals = terms.groupBy("doc_id").agg(
        *[F.sum(name).alias(name) for name in sum_columns]
    )
    baseline = F.col("log_counts") - F.col("n_tokens") * math.log10(
        model.train_tokens + model.distinct_tokens + 1
    )
    return totals.select(
        "doc_id", "n_tokens", "n_known", baseline.alias("base_score"), "score"
    )


def _prepare_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return deduplicate_by_id(
        docs.select(
            F.col(id_column).alias("doc_id"), as_bytes(text_column).alias("text")
        ),
        "doc_id",
    )


def _tokenize(texts: pa.BinaryArray) -> tuple[np.ndarray, ...]:
    """Return each distinct token's hash and suffix bucket, the tokens as indices into those, and the text offsets."""
    words = split_words(texts, lower=True)
    last_bytes = (
        pc.binary_slice(words.distinct, -2)
        .to_numpy(zero_copy_only=False)
        .astype("S2")
        .view("<u2")
    )
    suffixes = (
        mix_hash64(last_bytes.astype(np.uint64)) % np.uint64(_SUFFIX_BUCKETS)
    ).astype(np.int32)
    hashes = np.append(words.distinct_hashes().view(np.int64), _END_TOKEN_HASH)
    codes = np.insert(words.codes, words.bounds[1:], len(suffixes))
    return hashes, np.append(suffixes, 0), codes, lengths_to_offsets(words.lengths + 1)


def _count_words(texts: pa.BinaryArray) -> tuple:
    parts = []
    for (chunk,) in iter_chunks([texts]):
        hashes, suffixes, codes, _ = _tokenize(chunk)
        parts.append((hashes, suffixes, np.bincount(codes)))
    hashes, suffixes, counts = map(np.concatenate, zip(*parts, strict=True))
    words, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    return words, suffixes[first_indices], np.bincount(inverse, counts).astype(np.int64)


def _build_lexicon(
    frequent_words: pa.Table, suffix_stats: list, n_symbols: int
) -> tuple[Lexicon, np.ndarray]:
    """Return the lexicon and symbol frequencies, with symbols ordered by descending frequency after the end token."""
    if n_symbols <= _SUFFIX_BUCKETS:
        raise ValueError(f"The network needs more than {_SUFFIX_BUCKETS} symbols")
    if not len(frequent_words):
        frequent_words = pa.table(
            {"word": [_END_TOKEN_HASH], "ending": [0], "count": [0]}
        )
    words, suffixes, counts = (
        frequent_words.sort_by("word")[name].to_numpy()
        for name in ("word", "ending", "count")
    )
    top_k = np.lexsort((words, -counts, words != _END_TOKEN_HASH))[
        : n_symbols - _SUFFIX_BUCKETS
    ]
    suffix_totals = np.ones(_SUFFIX_BUCKETS)
    for row in suffix_stats:
        suffix_totals[row["ending"]] += row["tokens"] + row["words"]
    np.subtract.at(suffix_totals, suffixes[top_k], counts[top_k] + (counts[top_k] > 0))

    # A small corpus leaves some symbols unused; give them near-zero probability.
    frequencies = np.concatenate(
        [
            counts[top_k] + 1,
            suffix_totals,
            np.full(n_symbols - _SUFFIX_BUCKETS - len(top_k), 1e-6),
        ]
    )
    ranking = np.concatenate([[END], 1 + np.argsort(-frequencies[1:], kind="stable")])
    symbol_ids = np.argsort(ranking).astype(np.int32)
    suffix_symbols = symbol_ids[len(top_k) : len(top_k) + _SUFFIX_BUCKETS]
    symbols = suffix_symbols[suffixes]
    shared_totals = np.zeros(n_symbols)
    symbols[top_k], shared_totals[suffix_symbols] = (
        symbol_ids[: len(top_k)],
        suffix_totals,
    )
    return (
        Lexicon(words, counts, symbols, suffix_symbols, shared_totals),
        frequencies[ranking],
    )


def _look_up_words(
    hashes: np.ndarray, suffixes: np.ndarray, lexicon: Lexicon
) -> tuple[np.ndarray, ...]:
    """Return each word's symbol, whether it is frequent, and its count (0 for rare words)."""
    indices = np.minimum(np.searchsorted(lexicon.words, hashes), len(lexicon.words) - 1)
    is_frequent = lexicon.words[indices] == hashes
    symbols = np.where(
        is_frequent, lexicon.symbols[indices], lexicon.ending_symbols[suffixes]
    )
    return symbols, is_frequent, lexicon.counts[indices] * is_frequent


def _iter_training_schedule(n_tokens: int) -> Iterator[tuple[int, int, int, float]]:
    """Yield (start token, exclusive end token, batch size, learning rate) for each round."""
    start, pending_rounds = 0, list(TRAINING_ROUNDS)
    while start < n_tokens:
        size, batch_size, learning_rate = pending_rounds.pop(0)
        yield start, min(start + size, n_tokens), batch_size, learning_rate
        start = start + size
        pending_rounds = pending_rounds or [
            (size * ROUND_GROWTH, batch_size, learning_rate)
        ]


def _train(
    texts: DataFrame,
    n_tokens: int,
    lexicon: Broadcast,
    network: Gru,
    weights: np.ndarray,
) -> np.ndarray:
    """Write the encoded documents once, partitioned by round, then train on each round in order."""
    if not n_tokens:
        return weights

    def encode_texts(chunk: pa.BinaryArray) -> tuple:
        hashes, suffixes, codes, offsets = _tokenize(chunk)
        symbols = _look_up_words(hashes, suffixes, Lexicon(*lexicon.value))[0].astype(
            np.min_scalar_type(network.symbols)
        )
        return (
            [
                sequence.tobytes()
                for sequence in np.split(symbols[codes], offsets[1:-1])
            ],
        )

    rounds = list(_iter_training_schedule(n_tokens))
    path = scratch_folder(texts.sparkSession, "symbols")
    # Hash each document to a uniformly distributed position in [0, n_tokens).
    position = F.shiftrightunsigned(F.xxhash64("doc_id"), 12) / 2.0**52 * n_tokens
    round_id = sum((position >= start).cast("int") for start, *_ in rounds)
    symbols = map_to_struct(encode_texts, "symbols binary", F.col("text"))["symbols"]
    encoded_df = texts.select(
        "doc_id",
        position.alias("place"),
        symbols.alias("symbols"),
        round_id.alias("round"),
    )
    encoded_df.write.parquet(path, partitionBy="round")
    stored_df = texts.sparkSession.read.schema(encoded_df.schema).parquet(path)
    for round_id, (start, end, batch_size, learning_rate) in enumerate(rounds, 1):
        n_shards = math.ceil((end - start) / SHARD_TOKENS)
        shard_id = ((F.col("place") - start) / (end - start) * n_shards).cast("int")
        sharded_df = stored_df.filter(F.col("round") == round_id).repartitionById(
            n_shards, shard_id
        )
        weights = _train_round(
            sharded_df,
            Trainer(network, weights, learning_rate, batch_size),
            end - start,
        )
    return weights


def _train_round(
    sharded_df: DataFrame, initial_trainer: Trainer, expected_tokens: int
) -> np.ndarray:
    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard := list(batches):
            trainer = copy.deepcopy(initial_trainer)
            sorted_shard = pa.Table.from_batches(shard).sort_by(
                [("place", "ascending"), ("doc_id", "ascending")]
            )
            symbols = b"".join(sorted_shard["symbols"].to_pylist())
            stream = np.frombuffer(
                symbols, np.min_scalar_type(trainer.network.symbols)
            ).astype(np.int32)
            trainer.learn(stream)
            # Append the shard's token fraction as an extra coordinate, so the same sum yields the denominator.
            weighted = np.append(trainer.weights.astype(np.float64), 1) * (
                len(stream) / expected_tokens * _FIXED_POINT_SCALE
            )
            yield pa.record_batch(
                {
                    "coordinate": np.arange(len(weighted)),
                    "weighted": weighted.astype(np.int64),
                }
            )

    sums = (
        sharded_df.mapInArrow(train_shard, "coordinate long, weighted long")
        .groupBy("coordinate")
        .sum("weighted")
    )
    totals = sums.toArrow().sort_by("coordinate")[1].to_numpy()
    return (
        (totals[:-1] / totals[-1]).astype(np.float32)
        if len(totals)
        else initial_trainer.weights
    )


def _score(
    texts: pa.BinaryArray, lexicon: Lexicon, network: Gru, weights: np.ndarray
) -> tuple:
    """Return each text's partial scores, which exclude rare-word counts, and its rare words for a later join."""
    parts = []
    for (chunk,) in iter_chunks([texts]):
        hashes, suffixes, codes, offsets = _tokenize(chunk)
        symbols, is_frequent, counts = _look_up_words(hashes, suffixes, lexicon)
        log_counts, totals = np.log10(counts + 1), lexicon.shared_totals[symbols]
        word_log_probs = np.where(
            totals > 0, log_counts - np.log10(np.maximum(totals, 1)), 0
        )
        sums = [
            np.add.reduceat(values[codes], offsets[:-1])
            for values in (log_counts, word_log_probs)
        ]
        doc_indices = np.repeat(np.arange(len(chunk)), np.diff(offsets))
        pairs, pair_counts = np.unique(
            (doc_indices << 32 | codes)[~is_frequent[codes]], return_counts=True
        )
        rare = (
            hashes[pairs & 0xFFFFFFFF],
            pair_counts,
            np.bincount(pairs >> 32, minlength=len(chunk)),
        )
        parts.append(
            (
                symbols[codes],
                np.diff(offsets),
                segment_sums((counts > 0)[codes], offsets),
                *sums,
                *rare,
            )
        )
    stream, lengths, n_known, log_counts, word_log_probs, *rare, n_rare = map(
        np.concatenate, zip(*parts, strict=True)
    )
    scores = (
        network.log_likelihoods(weights, stream, lengths_to_offsets(lengths))
        / math.log(10)
        + word_log_probs
    )
    rare_lists = list_array(
        pa.StructArray.from_arrays(rare, ["word", "times"]), lengths_to_offsets(n_rare)
    )
    return lengths, n_known, log_counts, scores, rare_lists
