"""Text matching, tokenization and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCH_ALL = "%"


def matches_pattern(value: Column, pattern: Column | str | None) -> Column:
    """Check whether the entire value matches a LIKE pattern in which only ``%`` and ``_`` are special.

    Matching is case-sensitive, backslashes are literal and a null pattern matches nothing.
    """
    if isinstance(pattern, Column):
        return F.like(value, F.replace(pattern, F.lit("\\"), F.lit("\\\\")))
    if pattern is None:
        return F.lit(False)
    return (
        value.isNotNull()
        if pattern == MATCH_ALL
        else value.like(pattern.replace("\\", "\\\\"))
    )


def contains_term(columns: list[str], term: Column) -> Column:
    """Check whether any of the columns contains the term, ignoring case. A null or empty term matches every row."""
    is_match = F.coalesce(term, F.lit("")) == ""
    for column in columns:
        is_match |= F.lower(column).contains(F.lower(term))
    return is_match


def extract_ascii_words(column: str) -> Column:
    """Extract an array of distinct, lowercase ASCII alphanumeric tokens."""
    tokens = F.regexp_extract_all(column, F.lit("[A-Za-z0-9]++"), 0)
    return F.array_distinct(F.transform(tokens, F.lower))


def extract_unicode_words(column: str) -> Column:
    """Extract lowercase words in any script, preserving order and skipping markup tags and entities."""
    word_or_markup = r"([a-z0-9\p{L}\p{M}\p{N}]++)|<[^<>]*+>|&#?\w++;"
    return F.array_remove(
        F.regexp_extract_all(F.lower(column), F.lit(word_or_markup), 1), ""
    )


def normalize_name(column: str) -> Column:
    """Lowercase a title and normalize its whitespace for exact matching."""
    # The pattern skips single spaces, so most titles need no replacement.
    return F.trim(F.regexp_replace(F.lower(column), "[ \t\r\n]{2,}|[\t\r\n]", " "))


def text_digest(text: Column | str) -> Column:
    """Hash text to a 16-byte grouping or join key, which is much cheaper to shuffle and sort than the text."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def format_dollars(column: str) -> Column:
    """Format an amount as ``'$1,234.50'`` or ``'-$7.00'``, rounding to cents, half away from zero."""
    rounded_amount = F.round(column, 2)
    return F.concat(
        F.when(rounded_amount < 0, "-$").otherwise("$"),
        F.format_number(F.abs(rounded_amount), 2),
    )


def format_percent(column: str) -> Column:
    """Format a fraction as a percentage with one decimal place: 0.46 becomes ``'46.0%'``."""
    return F.concat(
        (F.col(column) * 100).cast("decimal(18,1)").cast("string"), F.lit("%")
    )
