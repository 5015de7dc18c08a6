"""Byte-pair encoding and decoding of whole texts, using forced-boundary splitting.

If two bytes are never adjacent within any vocabulary token, no merge can join them. Text is split at every such
pair, the fragments are encoded independently, and their tokens are concatenated. Fragments repeat far more often
than texts do, so they are deduplicated per batch and encoded together with vectorized operations.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfscout.llm.batches import (
    as_bytes,
    lengths_to_offsets,
    gather_segments,
    list_array,
    map_to_struct,
    segment_sums,
    to_numpy,
)
from shelfscout.llm.rows import append_struct_fields
from shelfscout.llm.words import split_words

_CHUNK_BYTES = 4 * 2**20
_NO_MERGE = np.iinfo(np.int32).max


class BpeVocabulary:
    """A ``tokenizers`` JSON file for byte-level BPE that drops white space and marks the ends of words.

    The file's own normalizer and pre-tokenizer are applied; the splitting and merging are done here.
    """

    def __init__(self, tokenizer_file: str):
        spec_json = Path(tokenizer_file).read_text(encoding="utf-8")
        spec = json.loads(spec_json)
        tokenizer = Tokenizer.from_str(spec_json)
        model = spec["model"]
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        marks_word_ends = (
            model["type"] == "BPE"
            and model["end_of_word_suffix"]
            and not spec["decoder"]
        )
        if not marks_word_ends or len(self._pieces("a \n b")) != 2:
            raise ValueError(
                f"{tokenizer_file} isn't a BPE tokenizer that drops white space and marks word ends"
            )
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.names = pa.array(
            [
                tokenizer.id_to_token(index)
                for index in range(tokenizer.get_vocab_size())
            ],
            pa.string(),
        )

        # The pre-tokenizer maps each byte to one character. A word's last byte uses a separate, suffixed token.
        alphabet = [token for token in vocab if len(token) == 1]
        size = max(map(ord, alphabet)) + 1
        self.byte_tokens = np.zeros((2, size), np.int32)
        self.joinable = np.zeros((size, size), bool)
        for char in alphabet:
            self.byte_tokens[:, ord(char)] = vocab[char], vocab[char + suffix]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        for left, right in merges:
            # Every adjacent byte pair in a token was the boundary of one of the merges that built it.
            self.joinable[ord(left[-1]), ord(right[0])] = True

        merge_ids = np.array(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merges
            ],
            np.int64,
        )
        left_ids, right_ids, self.merged = merge_ids.reshape(-1, 3).T
        if np.any(np.diff(self.merged) <= 0) or np.any(
            np.maximum(left_ids, right_ids) >= self.merged
        ):
            raise ValueError(
                f"The merges of {tokenizer_file} must each make a new token from earlier ones"
            )
        pairs = left_ids << 32 | right_ids
        self.pair_ranks = np.append(np.argsort(pairs), _NO_MERGE).astype(np.int32)
        self.pairs = np.append(np.sort(pairs), np.iinfo(np.int64).max)

    def encode(self, texts: pa.BinaryArray) -> tuple:
        """Encode each text as a list of token ids."""
        for special_token in self.special_ids:
            texts = pc.replace_substring(texts, special_token, f" {special_token} ")
        words = split_words(texts)
        tokens, offsets = self._encode_words(
            [word.decode(errors="replace") for word in to_numpy(words.distinct)]
        )
        positions, word_offsets = gather_segments(offsets, words.codes)
        return (list_array(tokens[positions], word_offsets[words.bounds]),)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to space-separated token strings, skipping null and out-of-vocabulary ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self.names))
        lengths = segment_sums(
            in_vocab,
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
        )
        return pc.binary_join(
            list_array(self.names.take(ids[in_vocab]), lengths_to_offsets(lengths)), " "
        )

    def _pieces(self, word: str) -> list[str]:
        normalized = self.normalizer.normalize_str(word) if self.normalizer else word
        return [piece for piece, _ in self.pre_tokenizer.pre_tokenize_str(normalized)]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words, and each word's offsets into them."""
        pieces, piece_counts = [], []
        for word in words:
            word_pieces = [] if word in self.special_ids else self._pieces(word)
            pieces += word_pieces
            piece_counts.append(len(word_pieces))
        tokens, piece_offsets = self._encode_pieces(pieces)
        offsets = piece_offsets[lengths_to_offsets(piece_counts)]
        special_indices = [
            index for index, word in enumerate(words) if word in self.special_ids
        ]
        tokens = np.insert(
            tokens,
            offsets[special_indices],
            [self.special_ids[words[index]] for index in special_indices],
        )
        return tokens, offsets + np.searchsorted(
            special_indices, np.arange(len(offsets))
        )

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        piece_offsets = lengths_to_offsets(list(map(len, pieces)))
        is_last = np.zeros(len(code_points), np.int8)
        is_last[piece_offsets[1:] - 1] = 1
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            is_last[:-1] | ~self.joinable[code_points[:-1], code_points[1:]]
        )
        boundaries = np.flatnonzero(is_boundary)

        buffers = [
            None,
            pa.py_buffer(boundaries * 4),
            pa.py_buffer(self.byte_tokens[is_last, code_points]),
        ]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        distinct = to_numpy(fragments.dictionary)
        lengths = np.fromiter(map(len, distinct), np.int64, len(distinct)) // 4
        tokens, offsets = self._merge(
            np.frombuffer(b"".join(distinct), np.int32), lengths
        )
        positions, fragment_offsets = gather_segments(
            offsets, fragments.indices.to_numpy()
        )
        return (
            tokens[positions],
            fragment_offsets[np.searchsorted(boundaries, piece_offsets)],
        )

    def _merge(
        self, byte_tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to many fragments at once. Each iteration applies every fragment's lowest-rank merge."""
        tokens = byte_tokens.copy()
        in_output = np.ones(len(byte_tokens), bool)
        fragment_ids = np.repeat(np.arange(len(lengths)), lengths)
        # ``active`` indexes the tokens of unfinished fragments; ``ranks`` holds the merge rank of each with the next.
        active = np.arange(len(tokens))
        ranks = self._ranks(tokens, fragment_ids, active, active)
        while len(active):
            starts = np.flatnonzero(np.diff(fragment_ids[active], prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(active))
            )
            still_active = min_ranks != _NO_MERGE
            to_merge = _drop_overlapping_pairs(
                np.flatnonzero(still_active & (ranks == min_ranks))
            )
            tokens[active[to_merge]] = self.merged[ranks[to_merge]]
            in_output[active[to_merge + 1]] = still_active[to_merge + 1] = False
            changed = np.zeros(len(active), bool)
            changed[to_merge] = True
            active = active[still_active]
            ranks = ranks[still_active]
            changed = changed[still_active]
            changed[:-1] |= changed[1:]
            ranks[changed] = self._ranks(
                tokens, fragment_ids, active, np.flatnonzero(changed)
            )
        return (
            tokens[in_output],
            lengths_to_offsets(in_output)[lengths_to_offsets(lengths)],
        )

    def _ranks(
        self,
        tokens: np.ndarray,
        fragment_ids: np.ndarray,
        active: np.ndarray,
        indices: np.ndarray,
    ) -> np.ndarray:
        left = active[indices]
        right = active[np.minimum(indices + 1, len(active) - 1)]
        pairs = tokens[left].astype(np.int64) << 32 | tokens[right]
        pair_indices = np.searchsorted(self.pairs, pairs)
        mergeable = (
            (self.pairs[pair_indices] == pairs)
            & (left != right)
            & (fragment_ids[left] == fragment_ids[right])
        )
        return np.where(mergeable, self.pair_ranks[pair_indices], _NO_MERGE)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in a run of overlapping pairs, as in ``aaaa``, starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def encode_texts(
    docs: DataFrame, vocabulary: BpeVocabulary, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``token_ids`` column, matching the output of the ``tokenizers`` library.

    No special tokens are added, but any that appear in the text are recognised. Null or blank text has no tokens,
    and text is never truncated. Rows are independent: duplicates are preserved, and empty input gives empty output.
    """
    return append_struct_fields(
        docs,
        map_to_struct(
            vocabulary.encode,
            "token_ids array<int>",
            as_bytes(text_column),
            chunk_bytes=_CHUNK_BYTES,
        ),
    )


def decode_tokens(
    docs: DataFrame, vocabulary: BpeVocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace the ``decoded_text`` column. Special tokens are preserved, and null decodes to ``''``."""

    def kernel(id_lists: pa.ListArray) -> tuple:
        return (vocabulary.decode(id_lists),)

    return append_struct_fields(
        docs,
        map_to_struct(
            kernel, "decoded_text string", F.col(ids_column).cast("array<int>")
        ),
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: BpeVocabulary, text_column: str = "text"
) -> DataFrame:
    """Run :func:`encode_texts` and :func:`decode_tokens` in one Python worker; chaining them would use two.

    Duplicate texts within a chunk, such as documents repeated by dataset mixing, are encoded and decoded only once.
    """

    def kernel(texts: pa.BinaryArray) -> tuple:
        distinct = texts.dictionary_encode()
        (id_lists,) = vocabulary.encode(distinct.dictionary)
        return id_lists.take(distinct.indices), vocabulary.decode(id_lists).take(
            distinct.indices
        )

    ddl = "token_ids array<int>, decoded_text string"
    return append_struct_fields(
        docs,
        map_to_struct(kernel, ddl, as_bytes(text_column), chunk_bytes=_CHUNK_BYTES),
    )
