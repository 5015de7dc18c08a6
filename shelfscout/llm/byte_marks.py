"""Rank and select over UTF-8 text, eight bytes at a time (Vigna, "Broadword rank/select", WEA 2008).

Bytes are viewed as little-endian 64-bit words. A mask *marks* a byte by setting its high bit, and every predicate
uses whole-word (SWAR) arithmetic that never carries from one byte into the next.
"""

import numpy as np
import pyarrow as pa

_LOW_BITS = np.uint64(0x0101010101010101)
_HIGH_BITS = _LOW_BITS * np.uint64(0x80)


class ByteMask:
    """A byte mask with per-word prefix counts for rank and select queries."""

    def __init__(self, mask: np.ndarray):
        self._marks = mask
        self._before = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(mask), dtype=np.int64)]
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the marked bytes before each byte position."""
        word_index, byte_index = np.divmod(positions, 8)
        lower_bytes = (np.uint64(1) << (8 * byte_index).astype(np.uint64)) - np.uint64(
            1
        )
        return self._before[word_index] + np.bitwise_count(
            self._marks[word_index] & lower_bytes
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the marked byte with each zero-based rank."""
        word_index = np.searchsorted(self._before, ranks, "right") - 1
        rank_in_word = (ranks - self._before[word_index]).astype(np.uint64)
        # Each byte of the product is a prefix sum of marks. Bytes with a sum <= ``rank_in_word`` precede the target.
        prefix_sums = (self._marks[word_index] >> np.uint64(7)) * _LOW_BITS
        preceding = ((rank_in_word * _LOW_BITS | _HIGH_BITS) - prefix_sums) & _HIGH_BITS
        return 8 * word_index + np.bitwise_count(preceding)


def pack_into_words(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated texts as 64-bit words, with at least one byte of padding, and their byte offsets."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    num_bytes = bounds[-1] - bounds[0]
    words = np.zeros(num_bytes // 8 + 1, "<u8")
    if num_bytes:
        words.view(np.uint8)[:num_bytes] = np.frombuffer(
            data, np.uint8, num_bytes, bounds[0]
        )
    return words, bounds - bounds[0]


def mask_character_starts(words: np.ndarray) -> np.ndarray:
    """Mark the first byte of each code point, i.e. every byte that isn't a continuation byte (``10xxxxxx``)."""
    return (~words | words << np.uint64(1)) & _HIGH_BITS


def character_ends(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mark the last byte of each code point."""
    return _mark_text_ends(_shift_from_next_byte(mask_character_starts(words)), bounds)


def token_ends(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mark the last byte of each token. A token is a word with its leading whitespace, or trailing whitespace."""
    whitespace = _mask_ascii_range(words, 0x09, 0x0D) | _mask_ascii_range(
        words, 0x20, 0x20
    )
    return _mark_text_ends(~whitespace & _shift_from_next_byte(whitespace), bounds)


def line_ends(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mark the last byte of each line, which is its line feed if it has one."""
    return _mark_text_ends(_mask_ascii_range(words, 0x0A, 0x0A), bounds)


def _mask_ascii_range(words: np.ndarray, low: int, high: int) -> np.ndarray:
    """Mark the bytes in an inclusive ASCII range. Adding ``128 - n`` to a 7-bit value >= ``n`` sets the high bit."""
    seven_bits = words & ~_HIGH_BITS
    at_least_low = seven_bits + _LOW_BITS * np.uint64(0x80 - low)
    above_high = seven_bits + _LOW_BITS * np.uint64(0x7F - high)
    return at_least_low & ~above_high & ~words & _HIGH_BITS


def _shift_from_next_byte(mask: np.ndarray) -> np.ndarray:
    shifted = mask >> np.uint64(8)
    shifted[:-1] |= mask[1:] << np.uint64(56)
    return shifted


def _mark_text_ends(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    mask.view(np.uint8)[bounds[bounds > 0] - 1] = 0x80
    return mask
