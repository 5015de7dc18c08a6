"""Parse raw listing strings into typed values.

Each function takes a column name (or any SQL expression) and returns a SQL string. Returning a string instead of a
Column lets DataFrames (``selectExpr``, ``F.expr``) and stored catalog views share one definition.
"""

import re
from decimal import Decimal

# Export format conventions: symbols to strip from prices, the fixed exchange rate and the category separator.
RUPEE_SYMBOLS = "₹,"
DOLLARS_PER_RUPEE = Decimal("0.01")
LEVEL_SEPARATOR = "|"


def to_sql_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _parse_number(column: str, sql_type: str, symbols: str = "") -> str:
    """Strip ``symbols`` and cast to ``sql_type``, returning null on failure."""
    stripped = column
    for symbol in symbols:
        stripped = f"replace({stripped}, {to_sql_literal(symbol)}, '')"
    # The cast alone would also accept exponents, non-ASCII digits and leading or trailing tabs or line breaks.
    number_pattern = to_sql_literal(f"^[-+. 0-9{re.escape(symbols)}]*+\\z")
    return f"CASE WHEN {column} RLIKE {number_pattern} THEN try_cast({stripped} AS {sql_type}) END"


def parse_money(column: str, symbols: str = RUPEE_SYMBOLS) -> str:
    """Parse ``'₹1,24,500'`` as 124500.00. Invalid or out-of-range values become null."""
    return _parse_number(column, "DECIMAL(10,2)", symbols)


def parse_percent(column: str) -> str:
    """Parse ``'64%'`` as 0.64. Invalid or out-of-range values become null."""
    return f"CAST({_parse_number(column, 'DECIMAL(5,2)', '%')} * 0.01BD AS DOUBLE)"


def try_parse_rating(column: str) -> str:
    """Parse ``'4.3'`` as 4.30. Invalid values become null."""
    return _parse_number(column, "DECIMAL(10,2)")


def parse_rating(column: str) -> str:
    """Parse a rating, defaulting to 0 if it is missing or invalid."""
    return f"coalesce({try_parse_rating(column)}, 0.00BD)"


def try_parse_count(column: str) -> str:
    """Parse ``'12,345'`` as 12345. Anything other than a 32-bit integer becomes null."""
    return _parse_number(column, "INT", ",")


def parse_count(column: str) -> str:
    """Parse a count, defaulting to 0 if it is missing or invalid."""
    return f"coalesce({try_parse_count(column)}, 0)"


def convert_currency(column: str, rate: Decimal = DOLLARS_PER_RUPEE) -> str:
    """Multiply an amount by a fixed exchange rate using exact decimal arithmetic."""
    return f"({column} * {rate:f}BD)"


def split_path(column: str) -> str:
    """Split a category path into an array of levels, preserving whitespace and empty levels."""
    return f"split({column}, '[{LEVEL_SEPARATOR}]', -1)"


def path_prefix(column: str, depth: int | str) -> str:
    """Return the first ``depth`` levels of a category path as a delimited string."""
    return f"substring_index({column}, '{LEVEL_SEPARATOR}', {depth})"


def path_level(column: str, level: int, default: str) -> str:
    """Return the given level (1-based) of a category path, or ``default`` if the path is null or too short."""
    if level == 1:
        return f"coalesce({path_prefix(column, 1)}, {to_sql_literal(default)})"
    has_level = f"{path_prefix(column, level - 1)} <> {column}"
    last_level = path_prefix(path_prefix(column, level), -1)
    return f"CASE WHEN {has_level} THEN {last_level} ELSE {to_sql_literal(default)} END"
