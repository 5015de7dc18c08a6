"""Staging: parse raw listings into typed columns and deduplicate to one row per product."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from shelfscout.functions import parsing
from shelfscout.operators.best_rows import first_row_per_group, row_number_sql

# Defaults for missing first- and second-level categories.
DEFAULT_CATEGORY = "Uncategorized"
DEFAULT_SUB_CATEGORY = "None"

# SQL expressions that derive each staged column from the raw text.
_PARSE_EXPRESSIONS = {
    "product_id": "product_id",
    "product_name": "product_name",
    "primary_category": parsing.path_level("category", 1, DEFAULT_CATEGORY),
    "sub_category": parsing.path_level("category", 2, DEFAULT_SUB_CATEGORY),
    "actual_price_inr": parsing.parse_money("actual_price"),
    "discounted_price_inr": parsing.parse_money("discounted_price"),
    "discount_percentage": parsing.parse_percent("discount_percentage"),
    "rating": parsing.parse_rating("rating"),
    "rating_count": parsing.parse_count("rating_count"),
}
_CONVERSION_EXPRESSIONS = {
    "actual_price_usd": parsing.convert_currency("actual_price_inr"),
    "discounted_price_usd": parsing.convert_currency("discounted_price_inr"),
}
STAGED_COLUMNS = (
    "product_id",
    "product_name",
    "primary_category",
    "sub_category",
    "actual_price_inr",
    "actual_price_usd",
    "discounted_price_inr",
    "discounted_price_usd",
    "discount_percentage",
    "rating",
    "rating_count",
)

# Deduplication keeps each product's row with the highest rating count. These tiebreakers make it deterministic.
_TIE_BREAKS = tuple(
    f"{column} NULLS LAST"
    for column in (
        "discounted_price_inr",
        "actual_price_inr",
        "rating",
        "discount_percentage",
        "product_name",
        "primary_category",
        "sub_category",
    )
)
DEDUPLICATION_ORDER = ("rating_count DESC", *_TIE_BREAKS)

_SELECT_PARSED = [f"{sql} AS {name}" for name, sql in _PARSE_EXPRESSIONS.items()]
_SELECT_STAGED = [
    f"{_CONVERSION_EXPRESSIONS.get(name, name)} AS {name}" for name in STAGED_COLUMNS
]


def parse_listings(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse raw rows into typed columns and append the raw columns listed in ``keep``. No rows are dropped."""
    return raw.selectExpr(*_SELECT_PARSED, *keep).selectExpr(*_SELECT_STAGED, *keep)


def stage_products(
    raw: DataFrame,
    rank_by: Literal["number", "text"] = "number",
    within: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse and deduplicate listings to one row per product. Null IDs count as one product; invalid rows are kept.

    ``rank_by="text"`` compares rating counts lexicographically, so '950' ranks above '2,000', to reconcile
    with warehouses that were built that way. ``within`` lists additional deduplication keys, such as a
    week. Raw columns in ``keep`` are passed through and used as final tiebreakers.
    """
    if rank_by not in ("number", "text"):
        raise ValueError(f"rank_by must be 'number' or 'text', not {rank_by!r}")
    primary_sort_key = (
        "rating_count DESC" if rank_by == "number" else "count_text DESC NULLS LAST"
    )
    order_by = [
        primary_sort_key,
        *_TIE_BREAKS,
        *[f"{column} NULLS LAST" for column in keep],
    ]
    parsed = raw.selectExpr(
        *_SELECT_PARSED, *within, *keep, "rating_count AS count_text"
    )
    return first_row_per_group(parsed, [*within, "product_id"], order_by).selectExpr(
        *_SELECT_STAGED, *within, *keep
    )


def staging_view_sql(raw_table: str) -> str:
    """Return the SQL equivalent of :func:`stage_products` over a catalog table, for use in a view definition."""
    parsed_sql = f"SELECT {', '.join(_SELECT_PARSED)} FROM {raw_table}"
    ranked_sql = f"SELECT *, {row_number_sql(['product_id'], DEDUPLICATION_ORDER)} AS place FROM ({parsed_sql})"
    return f"SELECT {', '.join(_SELECT_STAGED)} FROM ({ranked_sql}) WHERE place = 1"
