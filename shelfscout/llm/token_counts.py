"""Per-section token counts for documents that are tokenized as a whole.

Encoding sections separately produces different tokens at every boundary, so the totals differ from what a model
sees. Instead, each document is encoded once and its tokens' character spans are joined to its section spans.
"""

import base64
import heapq
import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.llm.batches import (
    as_text,
    lengths_to_offsets,
    list_array,
    map_to_struct,
    segment_sums,
    to_numpy,
)
from shelfscout.llm.rows import append_struct_fields

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches the piece that SPLIT_PATTERN produces for a long whitespace run, which would overflow the tokenizer's regex
# engine. Four separator control characters are excluded because Python treats them as whitespace and Unicode doesn't.
_SPACE, _LONG_RUN = r"[^\S\x1c-\x1f]", 10_000
_LONG_SPACE_PIECE = re.compile(rf"(?<!{_SPACE}){_SPACE}{{{_LONG_RUN},}}(?={_SPACE}|\Z)")

# Rules for assigning a token that spans more than one section.
FIRST_CHARACTER = "first_character"
LAST_CHARACTER = "last_character"
LARGEST_OVERLAP = "largest_overlap"

_RESULT_SCHEMA = (
    "n_tokens long, n_unassigned long, "
    "sections array<struct<name:string,start:int,end:int,n_tokens:bigint,n_crossing:bigint>>"
)


class TokenCounter:
    """Counts tokens per section using a byte-level BPE vocabulary from a ``.tiktoken`` rank file.

    ``rule`` assigns tokens that cross a section boundary. ``LARGEST_OVERLAP`` picks the section with most of the
    token's characters, breaking ties by the earlier one. The other two rules pick the first or last section it overlaps.
    """

    def __init__(
        self, ranks_file: str, rule: str = LARGEST_OVERLAP, pattern: str = SPLIT_PATTERN
    ):
        if rule not in (FIRST_CHARACTER, LAST_CHARACTER, LARGEST_OVERLAP):
            raise ValueError(f"Unknown rule {rule!r}")
        lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.rule, self.pattern = rule, pattern
        # Per token: the number of characters that start in it, and whether its first byte is a UTF-8 continuation byte.
        self.characters, self.continues = np.zeros(
            (2, max(self.ranks.values()) + 1), np.int64
        )
        for token, rank in self.ranks.items():
            self.characters[rank] = sum(byte & 0xC0 != 0x80 for byte in token)
            self.continues[rank] = token[0] & 0xC0 == 0x80

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a whole text into token ids."""
        parts, offset = [], 0
        may_overflow = len(text) >= _LONG_RUN and self.pattern == SPLIT_PATTERN
        for piece in _LONG_SPACE_PIECE.finditer(text) if may_overflow else ():
            parts.append(
                self._encoding.encode_to_numpy(
                    text[offset : piece.start()], disallowed_special=()
                )
            )
            parts.append(self._merge_pairs(piece[0].encode()))
            offset = piece.end()
        return np.concatenate(
            [
                *parts,
                self._encoding.encode_to_numpy(text[offset:], disallowed_special=()),
            ]
        )

    def _merge_pairs(self, piece: bytes) -> np.ndarray:
        """BPE-encode one piece: merge the lowest-ranked adjacent pair, leftmost first, until no pair is a token."""
        size = len(piece)
        # Linked list indexed by part start: the part's end (0 once merged away) and the start of the previous part.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = []

        def push_if_mergeable(start: int, end: int) -> None:
            if start >= 0 and end <= size and piece[start:end] in self.ranks:
                heapq.heappush(heap, (self.ranks[piece[start:end]], start, end))

        for start in range(size - 1):
            push_if_mergeable(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            if (middle := ends[start]) and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_if_mergeable(prev_starts[start], end)
                push_if_mergeable(start, ends[end])
        return np.array(
            [
                self.ranks[piece[start:end]]
                for start, end in enumerate(ends[:size])
                if end
            ],
            np.uint32,
        )

    def attribute(self, texts: Sequence[str], sections: Sequence[list[tuple]]) -> tuple:
        """Compute the result columns for texts and their (name, start, end) sections, which must be sorted and disjoint."""
        encoded = [self.encode(text) for text in texts]
        tokens = np.concatenate(encoded)
        token_bounds = lengths_to_offsets([len(doc_tokens) for doc_tokens in encoded])
        # Use character offsets into the concatenated texts, so that one sorted join handles the whole batch.
        token_ends = np.cumsum(self.characters[tokens])
        token_starts = token_ends - self.characters[tokens] - self.continues[tokens]
        section_counts = [len(doc_sections) for doc_sections in sections]
        flat_sections = [
            section for doc_sections in sections for section in doc_sections
        ]
        starts, ends = (
            np.array([section[field] for section in flat_sections], np.int64)
            for field in (1, 2)
        )
        text_offsets = np.repeat(
            lengths_to_offsets([len(text) for text in texts])[:-1], section_counts
        )
        section_idx, crossing = self._allocate(
            token_starts, token_ends, text_offsets + starts, text_offsets + ends
        )

        totals = [
            np.bincount(idx + 1, minlength=len(flat_sections) + 1)[1:]
            for idx in (section_idx, section_idx[crossing])
        ]
        fields = [
            pa.array([section[0] for section in flat_sections], pa.string()),
            starts,
            ends,
            *totals,
        ]
        rows = pa.StructArray.from_arrays(
            fields, ["name", "start", "end", "n_tokens", "n_crossing"]
        )
        return (
            np.diff(token_bounds),
            segment_sums(section_idx < 0, token_bounds),
            list_array(rows, lengths_to_offsets(section_counts)),
        )

    def _allocate(
        self,
        token_starts: np.ndarray,
        token_ends: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's section index (-1 if it overlaps none) and the indices of tokens that overlap several."""
        non_empty = np.flatnonzero(ends > starts)
        starts, ends = starts[non_empty], ends[non_empty]
        first = np.searchsorted(ends, token_starts, "right")
        stop = np.searchsorted(starts, token_ends, "left")
        crossing = np.flatnonzero(stop - first > 1)
        assigned = stop - 1 if self.rule == LAST_CHARACTER else first.copy()
        if self.rule == LARGEST_OVERLAP:
            max_overlap = np.zeros(len(crossing), np.int64)
            for step in range(np.max(stop - first, initial=0)):
                section = np.minimum(first[crossing] + step, stop[crossing] - 1)
                overlap = np.minimum(ends[section], token_ends[crossing]) - np.maximum(
                    starts[section], token_starts[crossing]
                )
                assigned[crossing[overlap > max_overlap]] = section[
                    overlap > max_overlap
                ]
                max_overlap = np.maximum(max_overlap, overlap)
        return np.append(non_empty, -1)[np.where(stop > first, assigned, -1)], crossing


def count_tokens_by_spans(
    docs: DataFrame, counter: TokenCounter, spans: Column, text: Column | str = "text"
) -> DataFrame:
    """Add ``n_tokens``, ``n_unassigned`` and ``sections`` to ``docs``, replacing any columns of those names.

    ``spans`` is an array of (name, start, end) structs, in zero-based code points with an exclusive end. Spans are
    returned sorted by position, each with its ``n_tokens`` and, of those, the ``n_crossing`` that also overlap another
    section. Tokens that overlap no section are unassigned, so the counts always add up to the document total.

    Spans are clipped to the text, an overlap belongs to the span that starts first, and spans with a null
    position are skipped. A null text is treated as empty, and long texts are never truncated. Rows are processed
    independently: duplicates are preserved, and empty input gives empty output.
    """

    def count_batch(texts: pa.Array, span_lists: pa.ListArray) -> tuple:
        strings = to_numpy(texts)
        return counter.attribute(
            strings,
            [
                _make_spans_disjoint(*row)
                for row in zip(span_lists.to_pylist(), strings, strict=True)
            ],
        )

    typed_spans = spans.cast("array<struct<name:string,start:bigint,end:bigint>>")
    return append_struct_fields(
        docs, map_to_struct(count_batch, _RESULT_SCHEMA, as_text(text), typed_spans)
    )


def count_tokens_by_separator(
    docs: DataFrame,
    counter: TokenCounter,
    separator: str = r"\n+",
    text: Column | str = "text",
) -> DataFrame:
    """Like :func:`count_tokens_by_spans`, with unnamed sections ending after each ``separator`` match or at end of text."""
    pattern = re.compile(separator)

    def split_sections(string: str) -> list[tuple]:
        boundaries = sorted(
            {0, *(match.end() for match in pattern.finditer(string)), len(string)}
        )
        return [
            (None, start, end)
            for start, end in zip(boundaries, boundaries[1:], strict=False)
        ]

    def count_batch(texts: pa.Array) -> tuple:
        strings = to_numpy(texts)
        return counter.attribute(
            strings, [split_sections(string) for string in strings]
        )

    return append_struct_fields(
        docs, map_to_struct(count_batch, _RESULT_SCHEMA, as_text(text))
    )


def count_tokens_by_fields(
    docs: DataFrame, counter: TokenCounter, fields: Sequence[str], joiner: str = "\n"
) -> DataFrame:
    """Like :func:`count_tokens_by_spans`, for concatenated ``fields`` with one section each. Nulls are treated as empty."""
    spans, start = [], F.lit(0)
    for field in fields:
        end = start + F.length(as_text(field))
        spans.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(joiner)
    return count_tokens_by_spans(
        docs, counter, F.array(*spans), F.concat_ws(joiner, *map(as_text, fields))
    )


def _make_spans_disjoint(spans: list[dict] | None, text: str) -> list[tuple]:
    valid_spans = [
        span
        for span in spans or ()
        if span and span["start"] is not None and span["end"] is not None
    ]
    sections, last_end = [], 0
    for span in sorted(valid_spans, key=lambda span: span["start"]):
        start = min(max(span["start"], last_end), len(text))
        last_end = min(max(span["end"], start), len(text))
        sections.append((span["name"], start, last_end))
    return sections
