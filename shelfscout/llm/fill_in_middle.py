"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022): move a document's middle span to its end.

Split points fall on token, line or character boundaries. Texts are never split into those units: the last byte of
each unit is flagged in a mask and counted one machine word at a time, and only the two split points are located.
"""

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.llm.batches import as_text, map_to_struct, to_numpy
from shelfscout.llm.byte_marks import (
    ByteMask,
    pack_into_words,
    character_ends,
    mask_character_starts,
    line_ends,
    token_ends,
)
from shelfscout.llm.rows import restore_columns, set_aside

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
BOUNDARY_FINDERS = {"token": token_ends, "line": line_ends, "character": character_ends}


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: ``percent`` of documents are transformed, and ``suffix_first_percent`` of those use SPM order."""

    percent: int = 50
    suffix_first_percent: int = 80
    unit: str = "token"
    seed: int = 42
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self) -> None:
        if self.unit not in BOUNDARY_FINDERS:
            raise ValueError(
                f"The unit is one of {sorted(BOUNDARY_FINDERS)}, not {self.unit!r}"
            )
        is_nested = any(inner in outer for inner, outer in permutations(self.marks, 2))
        suffixes = [
            sentinel[start:]
            for sentinel in self.marks
            for start in range(1, len(sentinel))
        ]
        if is_nested or any(
            sentinel.startswith(suffix)
            for sentinel, suffix in product(self.marks, suffixes)
        ):
            raise ValueError(
                "Marks that can overlap would make a text impossible to restore"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark

    def find_cuts(self, texts: pa.BinaryArray, *random_ints: pa.Array) -> tuple:
        """Return each text's unit count and prefix and middle lengths in code points, given two random integers."""
        words, offsets = pack_into_words(texts)
        ends = ByteMask(BOUNDARY_FINDERS[self.unit](words, offsets))
        char_starts = ByteMask(mask_character_starts(words))
        unit_offsets = ends.rank(offsets)
        unit_counts = np.diff(unit_offsets)
        splits = [offsets[:-1]]
        for n_units in np.sort(
            [to_numpy(values) % (unit_counts + 1) for values in random_ints], axis=0
        ):
            splits.append(offsets[:-1].copy())
            splits[-1][n_units > 0] = (
                ends.select((unit_offsets[:-1] + n_units - 1)[n_units > 0]) + 1
            )
        return unit_counts, *np.diff(
            [char_starts.rank(split) for split in splits], axis=0
        )


DEFAULT_INFILLING = InfillingConfig()


def fill_in_middle(
    docs: DataFrame,
    config: InfillingConfig = DEFAULT_INFILLING,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to ``docs``, without a shuffle.

    Split points and form are derived from the SHA-256 of the seed and id, so results are deterministic. The split
    points may coincide or fall at either end, which leaves a segment empty. A text stays ``plain``, with null
    lengths, if it isn't sampled, is empty, contains a sentinel token or has a null id. Null text is treated as empty,
    invalid bytes become U+FFFD, and long texts are neither chunked nor truncated. Rows are processed independently:
    duplicates are preserved, and empty input gives empty output. Existing columns with the same names are replaced.
    """
    df = set_aside(docs, id=F.col(id_column).cast("string"), text=as_text(text_column))
    text = F.col("text")
    digest = F.sha2(F.concat_ws(":", F.lit(str(config.seed)), "id"), 256)
    rands = [
        F.conv(F.substring(digest, 1 + 8 * index, 8), 16, 10).cast("long")
        for index in range(4)
    ]
    splits = map_to_struct(
        config.find_cuts,
        "units long, prefix long, middle long",
        text.cast("binary"),
        *rands[:2],
    )

    is_plain = F.col("id").isNull() | (text == "") | (rands[2] % 100 >= config.percent)
    for sentinel in config.marks:
        is_plain |= text.contains(sentinel)
    fim_order = F.when(
        rands[3] % 100 < config.suffix_first_percent, SUFFIX_FIRST
    ).otherwise(PREFIX_FIRST)
    df = df.withColumns(
        {"cuts": splits, "form": F.when(is_plain, PLAIN).otherwise(fim_order)}
    )

    form = F.col("form")
    prefix_chars = F.col("cuts.prefix")
    middle_chars = F.col("cuts.middle")
    prefix = F.lit(config.prefix_mark), F.substr(text, F.lit(1), prefix_chars)
    middle = F.lit(config.middle_mark), F.substr(text, prefix_chars + 1, middle_chars)
    suffix = F.lit(config.suffix_mark), F.substr(text, prefix_chars + middle_chars + 1)
    output = (
        F.when(form == PREFIX_FIRST, F.concat(*prefix, *suffix, *middle))
        .when(form == SUFFIX_FIRST, F.concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )
    lengths = {
        "prefix_chars": F.when(form != PLAIN, prefix_chars),
        "middle_chars": F.when(form != PLAIN, middle_chars),
    }
    return restore_columns(
        df, docs, n_units="cuts.units", form=form, **lengths, output=output
    )


def restore_original_text(
    output: Column, form: Column, config: InfillingConfig = DEFAULT_INFILLING
) -> Column:
    """Reconstruct the input text of :func:`fill_in_middle` from its ``output`` and ``form`` columns alone."""

    def extract(start_sentinel: str, end_sentinel: str | None = None) -> Column:
        remainder = F.substring_index(output, start_sentinel, -1)
        return (
            F.substring_index(remainder, end_sentinel, 1) if end_sentinel else remainder
        )

    prefix, suffix, middle = config.marks
    return (
        F.when(
            form == PREFIX_FIRST,
            F.concat(extract(prefix, suffix), extract(middle), extract(suffix, middle)),
        )
        .when(
            form == SUFFIX_FIRST,
            F.concat(extract(prefix, middle), extract(middle), extract(suffix, prefix)),
        )
        .otherwise(output)
    )
