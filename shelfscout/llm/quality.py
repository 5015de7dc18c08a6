"""Quality filters with adaptive thresholds for each language and source.

Distributions differ between groups: some languages have long words, and some sources have many symbols. Each
signal's thresholds are therefore Tukey-style outlier fences derived from two of the group's quantiles, rather than
hand-tuned values. Unlike a fixed percentile cutoff, a fence rejects nothing in a group that is entirely clean.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.llm.batches import as_bytes, map_to_struct, segment_sums, to_numpy
from shelfscout.llm.rows import append_struct_fields, restore_columns, set_aside
from shelfscout.llm.sketches import build_sketches, merge_sketches, estimate_quantiles
from shelfscout.llm.words import TokenizedTexts, hash_ngrams, mix_hash64, split_words
from shelfscout.operators.joins import join_lookup
from shelfscout.sources.scratch import checkpoint

GROUP_COLUMNS = ("lang", "source")
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_non_letters",
)

# Base rules, applied to every group.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

FENCE_MULTIPLIER = 4.0
# When shrinking towards its parent group, a group of n documents has weight n / (n + PRIOR_DOCUMENTS).
PRIOR_DOCUMENTS = 100
# To allow for sampling noise, a count must be outside its threshold by more than this many times sqrt(count).
TOLERANCE_STD_ERRORS = 2.0

_SYMBOLS = b"#*$%&|<>"
_SPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()
_REPEAT_WINDOW = 3


class Signal(NamedTuple):
    """A ratio of two metrics, with the pair of quantiles used to measure its spread."""

    name: str
    numerator: str
    denominator: str
    quantiles: tuple[float, float] = (0.25, 0.75)
    two_sided: bool = False

    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


# Signals that are zero in most documents have no interquartile range, so their spread uses a tail quantile.
# So does the non-letter share, since one phone number or address can inflate it in a clean text. Non-letters and
# symbols avoid the extreme tail, because junk that is high in both can be 10% of a crawl and more of a single source.
SIGNALS = (
    Signal("word_length", "word_chars", "n_words", two_sided=True),
    Signal("symbols_per_word", "n_symbols", "n_words", (0.5, 0.8)),
    Signal("non_letter_share", "n_non_letters", "word_chars", (0.15, 0.85)),
    Signal("repeated_line_share", "n_dup_lines", "n_lines", (0.5, 0.97)),
    Signal("repeated_word_share", "n_repeat_words", "n_words", (0.5, 0.97)),
)


def compute_quality_metrics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``METRIC_COLUMNS`` to ``docs``, replacing columns with the same names. Null text yields zero counts.

    In order, they count: words; code points in words; characters in ``#*$%&|<>``; non-blank lines that duplicate an
    earlier line; words in repeated trigrams; non-blank lines; ASCII digits and punctuation.
    """
    return append_struct_fields(
        docs,
        map_to_struct(
            _compute_text_metrics,
            ", ".join(f"{name} long" for name in METRIC_COLUMNS),
            as_bytes(text_column),
        ),
    )


def fit_thresholds(
    metrics: DataFrame,
    group_columns: Sequence[str] = GROUP_COLUMNS,
    prior_documents: float = PRIOR_DOCUMENTS,
) -> DataFrame:
    """Fit ``<signal>_low``, ``_median`` and ``_high`` per group, using the rows that pass the base rules.

    Each group's fences are shrunk towards those from its language's merged sketch, and those towards the corpus-wide
    fences, with the same formula for all group sizes. Null is a valid group key. Duplicate rows are all counted.
    """
    keys = _keys(group_columns)
    sketch_columns = {signal.name: signal.value() for signal in SIGNALS}
    sketch_columns |= {
        signal.denominator: F.col(signal.denominator).cast("double")
        for signal in SIGNALS
    }
    values = [
        F.struct(F.lit(name).alias("signal"), value.alias("value"))
        for name, value in sketch_columns.items()
    ]
    unpivoted = metrics.where(~_fails_base_rules()).select(
        *[
            F.col(name).alias(key)
            for name, key in zip(group_columns, keys, strict=True)
        ],
        F.inline(F.array(*values)),
    )
    sketches = checkpoint(build_sketches(unpivoted, [*keys, "signal"], F.col("value")))

    fences = None
    for depth in range(len(keys) + 1):
        group_fences = _compute_fences(
            merge_sketches(sketches, [*keys[:depth], "signal"]), keys[:depth]
        )
        fences = (
            group_fences
            if fences is None
            else _shrink_fences(group_fences, fences, keys[:depth], prior_documents)
        )
    threshold_columns = [
        F.max(F.when(F.col("signal") == signal.name, F.col(stat))).alias(
            f"{signal.name}_{stat}"
        )
        for signal in SIGNALS
        for stat in ("low", "median", "high")
    ]
    return fences.groupBy(
        *[F.col(key).alias(name) for name, key in zip(group_columns, keys, strict=True)]
    ).agg(*threshold_columns)


def apply_quality_thresholds(
    metrics: DataFrame,
    thresholds: DataFrame,
    group_columns: Sequence[str] = GROUP_COLUMNS,
) -> DataFrame:
    """Add ``base_failed``, ``outliers`` (the signals outside their fences) and ``kept`` to ``metrics``.

    Columns with the same names are replaced. Thresholds are inclusive after applying the noise tolerance, and groups
    without thresholds are checked against the base rules only.
    """
    keys = _keys(group_columns)
    key_columns = {
        key: F.col(name) for name, key in zip(group_columns, keys, strict=True)
    }
    rows = set_aside(
        metrics, **key_columns, **{name: F.col(name) for name in METRIC_COLUMNS}
    )
    rows = join_lookup(
        rows,
        thresholds.withColumnsRenamed(dict(zip(group_columns, keys, strict=True))),
        keys,
        "left",
    )
    outliers = F.array_compact(
        F.array(*[F.when(_is_outlier(signal), signal.name) for signal in SIGNALS])
    )
    return restore_columns(
        rows,
        metrics,
        base_failed=_fails_base_rules(),
        outliers=outliers,
        kept=~_fails_base_rules() & (F.size(outliers) == 0),
    )


def filter_by_quality(
    docs: DataFrame,
    group_columns: Sequence[str] = GROUP_COLUMNS,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass the quality rules, unchanged. Null and empty texts fail; empty input is allowed.

    Texts are never truncated. Metrics are computed twice, once to fit the thresholds and once to apply them, which is
    cheaper than shuffling the text. Duplicate rows get the same result, and extra columns may have any name.
    """
    keys = _keys(group_columns)
    metrics = compute_quality_metrics(
        set_aside(
            docs,
            text=F.col(text_column),
            **{key: F.col(name) for name, key in zip(group_columns, keys, strict=True)},
        )
    )
    return restore_columns(
        apply_quality_thresholds(metrics, fit_thresholds(metrics, keys), keys).where(
            "kept"
        ),
        docs,
    )


def _keys(group_columns: Sequence[str]) -> list[str]:
    return [f"group_{index}" for index in range(len(group_columns))]


def _fails_base_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def _is_outlier(signal: Signal) -> Column:
    count = F.col(signal.numerator)
    tolerance = TOLERANCE_STD_ERRORS * F.sqrt(signal.numerator)
    min_count, max_count = (
        F.col(f"{signal.name}_{bound}") * F.col(signal.denominator)
        for bound in ("low", "high")
    )
    return (count + tolerance < min_count) | (count - tolerance > max_count)


def _compute_fences(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute (keys..., n, signal, low, median, high) from each group's own sketches, without shrinkage.

    The resolution of a ratio of counts is one count in a document of the group's median size, so each fence is
    widened by that amount. This also keeps the upper threshold positive when the entire tail is zero.
    """
    levels = {0.5, *(level for signal in SIGNALS for level in signal.quantiles)}
    column_names = {
        level: f"quantile_{index}" for index, level in enumerate(sorted(levels))
    }
    quantiles = estimate_quantiles(
        sketches,
        [*keys, "signal"],
        {name: level for level, name in column_names.items()},
    )

    def get_quantile(signal_name: str, level: float) -> Column:
        return F.max(F.when(F.col("signal") == signal_name, F.col(column_names[level])))

    def build_fence(signal: Signal) -> Column:
        lower, upper = (get_quantile(signal.name, level) for level in signal.quantiles)
        margin = FENCE_MULTIPLIER * (upper - lower) + 1 / get_quantile(
            signal.denominator, 0.5
        )
        low = lower - margin if signal.two_sided else F.lit(0.0)
        fields = {
            "signal": F.lit(signal.name),
            "low": low,
            "median": get_quantile(signal.name, 0.5),
            "high": upper + margin,
        }
        return F.struct(*[column.alias(name) for name, column in fields.items()])

    group_fences = quantiles.groupBy(*keys).agg(
        F.max("n").alias("n"), F.array(*map(build_fence, SIGNALS)).alias("fences")
    )
    return group_fences.select(*keys, "n", F.inline("fences"))


def _shrink_fences(
    group_fences: DataFrame,
    parent_fences: DataFrame,
    keys: Sequence[str],
    prior_documents: float,
) -> DataFrame:
    """Shrink each group's fences towards those of its parent group.

    When the two medians differ, the blended estimate is less certain, so the fence is widened in the direction of the
    group's median. This prevents a homogeneous but atypical source from being rejected entirely.
    """
    join_keys = [*keys[:-1], "signal"]
    stats = ("low", "median", "high")
    joined = join_lookup(
        group_fences,
        parent_fences.select(
            *join_keys, *[F.col(stat).alias(f"wider_{stat}") for stat in stats]
        ),
        join_keys,
    )
    weight = F.col("n") / (F.col("n") + prior_documents)
    low, median, high = (
        weight * F.col(stat) + (1 - weight) * F.col(f"wider_{stat}") for stat in stats
    )
    uncertainty = (
        FENCE_MULTIPLIER
        * weight
        * (1 - weight)
        * (F.col("median") - F.col("wider_median"))
    )
    blended = {
        "low": low + F.least(uncertainty, F.lit(0)),
        "median": median,
        "high": high + F.greatest(uncertainty, F.lit(0)),
    }
    return joined.select(
        *keys, "signal", *[column.alias(stat) for stat, column in blended.items()]
    )


def _compute_text_metrics(texts: pa.BinaryArray) -> tuple:
    words = split_words(texts)
    word_chars, symbols, repeated_lines, lines, non_letters = zip(
        *map(_character_counts, to_numpy(texts)), strict=True
    )
    return (
        words.lengths,
        word_chars,
        symbols,
        repeated_lines,
        _count_repeated_words(words),
        lines,
        non_letters,
    )


def _character_counts(text: bytes) -> tuple[int, ...]:
    characters = text.translate(None, _SPACE_AND_CONTINUATION_BYTES)
    symbols, non_letters = (
        len(characters) - len(characters.translate(None, char_class))
        for char_class in (_SYMBOLS, _DIGITS_AND_PUNCTUATION)
    )
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(characters),
        symbols,
        len(lines) - len(set(lines)),
        len(lines),
        non_letters,
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    # Mix the document index into each word hash so that n-grams only match within the same document.
    word_hashes = mix_hash64((words.owners() << 32 | words.codes).view(np.uint64))
    starts = words.window_starts(_REPEAT_WINDOW)
    repeated_starts = starts[
        pd.Index(hash_ngrams(word_hashes, _REPEAT_WINDOW)[starts]).duplicated(
            keep=False
        )
    ]
    is_repeated = np.zeros(len(word_hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return segment_sums(is_repeated, words.bounds)
