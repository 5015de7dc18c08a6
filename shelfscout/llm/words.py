"""Vectorised tokenization and hashing. A word is a run of characters other than ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from shelfscout.llm.batches import lengths_to_offsets, to_numpy

# Constants from the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. Text ``i`` consists of the words ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def distinct_hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxh3_64_intdigest, to_numpy(self.distinct)),
            np.uint64,
            len(self.distinct),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return self.distinct_hashes()[self.codes]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start position of every n-gram of ``size`` words that lies within a single text."""
        counts = np.maximum(self.lengths - size + 1, 0)
        offsets = lengths_to_offsets(counts)
        return np.arange(offsets[-1]) + np.repeat(
            self.bounds[:-1] - offsets[:-1], counts
        )


def split_words(texts: pa.BinaryArray, lower: bool = False) -> TokenizedTexts:
    """Split non-null UTF-8 texts into words. ``lower`` lowercases ASCII letters only."""
    strings = texts.view(pa.string())
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(strings) if lower else strings
    )
    tokens = token_lists.values.view(pa.binary())
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    empty_indices = np.flatnonzero(
        np.diff(np.frombuffer(tokens.buffers()[1], np.int32, len(tokens) + 1)) == 0
    )
    if len(empty_indices):
        tokens = tokens.filter(pc.not_equal(tokens, b""))
        offsets = offsets - np.searchsorted(empty_indices, offsets)
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a fixed pseudo-random permutation of the 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every window of ``size`` consecutive word hashes. The result is indexed by start position."""
    count = max(len(hashes) - size + 1, 0)
    combined = np.full(count, size, np.uint64)
    for offset in range(size if count else 0):
        combined *= _GOLDEN
        combined += hashes[offset : offset + count]
    return mix_hash64(combined)
