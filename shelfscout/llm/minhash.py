"""Word shingles and their circulant MinHash signatures (Li and Li, "C-MinHash", ICML 2022)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from shelfscout.llm.batches import lengths_to_offsets, list_array, to_numpy
from shelfscout.llm.words import hash_ngrams, mix_hash64, split_words

# The multipliers are odd so that each step of the second permutation is invertible.
_FIRST, _SECOND = 0x7FEB352D, 0x846CA68B
_CACHE_BLOCK = 2**15


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash LSH for near duplicates: documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    A pair with similarity ``s`` collides in no band with probability ``(1 - s ** rows) ** bands``. With the
    defaults, this false negative rate is 3e-7 at the threshold and 7e-10 at 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 4
    seed: int = 0

    def shingle_sets(self, texts: pa.BinaryArray) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text shorter than a shingle forms a single shingle."""
        words = split_words(texts, lower=True)
        hashes = words.hashes()
        ngram_hashes = hash_ngrams(hashes, self.shingle_words)
        sets = []
        for start, end in zip(
            words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True
        ):
            if end - start < self.shingle_words:
                sets.append(hash_ngrams(hashes[start:end], max(end - start, 1)))
            else:
                sorted_hashes = np.sort(
                    ngram_hashes[start : end - self.shingle_words + 1]
                )
                sets.append(
                    sorted_hashes[
                        np.concatenate(
                            [[True], sorted_hashes[1:] != sorted_hashes[:-1]]
                        )
                    ]
                )
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set. Coordinate ``k`` is the minimum of ``pi(sigma(shingle) - k)``, mod 2**32.

        ``sigma`` is the initial permutation, applied once. The single permutation ``pi`` is then reused for every
        coordinate, circularly shifted by one position each time.
        """
        signature_length = self.bands * self.rows
        positions = mix_hash64(np.concatenate(sets) ^ np.uint64(self.seed)).astype(
            np.uint32
        )
        set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
        minima = np.full((signature_length, len(sets)), 2**32 - 1, np.uint32)
        for start in range(0, len(positions), _CACHE_BLOCK):
            block_set_ids, set_offsets = np.unique(
                set_ids[start : start + _CACHE_BLOCK], return_index=True
            )
            # pi starts with a multiplication, so shifting its argument by one reduces to a single subtraction.
            shifted = positions[start : start + _CACHE_BLOCK] * np.uint32(_FIRST)
            permuted = np.empty_like(shifted)
            block_minima = np.empty((signature_length, len(block_set_ids)), np.uint32)
            for coordinate in range(signature_length):
                shifted -= np.uint32(_FIRST)
                np.right_shift(shifted, 15, out=permuted)
                permuted ^= shifted
                permuted *= np.uint32(_SECOND)
                np.minimum.reduceat(permuted, set_offsets, out=block_minima[coordinate])
            minima[:, block_set_ids] = np.minimum(
                minima[:, block_set_ids], block_minima
            )
        return minima.T

    def summarise(self, texts: pa.BinaryArray) -> tuple:
        """Return each text's shingle count, a 128-bit digest of its shingle set, and its LSH bucket for each band."""
        sets = self.shingle_sets(texts)
        banded = self.signatures(sets).reshape(len(sets), self.bands, self.rows)
        buckets = np.arange(self.bands, dtype=np.uint64) << np.uint64(32)
        for row in range(self.rows):
            buckets = mix_hash64(buckets ^ banded[:, :, row])
        bucket_lists = list_array(
            buckets.ravel().view(np.int64), np.arange(len(sets) + 1) * self.bands
        )
        return (
            [len(shingles) for shingles in sets],
            [xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            bucket_lists,
        )

    def list_shingles(self, texts: pa.BinaryArray) -> tuple:
        sets = self.shingle_sets(texts)
        return (
            list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets([len(shingles) for shingles in sets]),
            ),
        )

    def confirm(self, texts: pa.BinaryArray, other_texts: pa.BinaryArray) -> tuple:
        """Return whether each pair meets the threshold, using exact Jaccard similarity on unhashed shingles."""
        is_similar = []
        cached_text = None
        other_shingles = set()
        for text, other_text in zip(
            to_numpy(texts), to_numpy(other_texts), strict=True
        ):
            if other_text != cached_text:
                cached_text = other_text
                other_shingles = self._word_shingles(other_text)
            shingles = self._word_shingles(text)
            overlap = len(shingles & other_shingles)
            is_similar.append(
                100 * overlap
                >= self.percent * (len(shingles) + len(other_shingles) - overlap)
            )
        return (is_similar,)

    def _word_shingles(self, text: bytes) -> set[tuple]:
        words = text.lower().split()
        return set(
            zip(
                *[
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ],
                strict=False
            )
        )
