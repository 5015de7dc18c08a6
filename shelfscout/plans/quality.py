"""Data quality rules for the warehouse, declared separately from the models they validate."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.operators.checks import (
    Expression,
    NotNull,
    Range,
    Relationship,
    Rule,
    Unique,
    broken_rules,
    evaluate_rules,
    list_violations,
    get_row_rules,
)

CURRENCIES = ("inr", "usd")


def _price_rules(price: str, currency: str) -> list[Rule]:
    """Return rules requiring a non-null, non-negative price and a sale price no higher than the list price."""
    column = f"{price}_{currency}"
    condition = (
        f"{column} >= 0 AND actual_price_{currency} >= discounted_price_{currency}"
    )
    return [NotNull(column), Expression(column, condition)]


_IDENTITY_RULES = [
    NotNull("product_id"),
    Unique("product_id"),
    NotNull("product_name"),
    NotNull("primary_category"),
]
_METRIC_RULES = [
    NotNull("rating"),
    Range("rating", 0, 5),
    NotNull("rating_count"),
    Range("rating_count", 0),
    *[
        rule
        for price in ("actual_price", "discounted_price")
        for currency in CURRENCIES
        for rule in _price_rules(price, currency)
    ],
]
PRODUCT_FOREIGN_KEY_RULE = Relationship(
    "product_id", parent="dim_products", parent_column="product_id"
)

RULES: Mapping[str, Sequence[Rule]] = {
    "stg_products": [
        *_IDENTITY_RULES,
        *_METRIC_RULES,
        NotNull("discount_percentage"),
        Range("discount_percentage", 0, 1),
    ],
    "dim_products": _IDENTITY_RULES,
    "fct_product_metrics": [
        NotNull("product_id"),
        PRODUCT_FOREIGN_KEY_RULE,
        *_METRIC_RULES,
    ],
}
STAGING_ROW_RULES = get_row_rules(RULES["stg_products"])


def quality_report(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Rule]] = RULES
) -> DataFrame:
    """Return one row per rule with its failure count. All rules are evaluated even if some fail."""
    return reduce(
        DataFrame.union, [evaluate_rules(name, rules[name], tables) for name in rules]
    )


def with_rule_violations(parsed: DataFrame) -> DataFrame:
    """Add a ``broken_rules`` column listing the row-level staging rules each row violates, or null if there are none."""
    return parsed.withColumn("broken_rules", broken_rules(STAGING_ROW_RULES))


def missing_values(staged: DataFrame) -> DataFrame:
    """Return the product ID and column name for each null in a required column."""
    return list_violations(staged, get_row_rules(STAGING_ROW_RULES, NotNull)).select(
        "product_id", "column_name"
    )


def find_out_of_range_values(staged: DataFrame) -> DataFrame:
    """Return the product ID, column name and value for each range violation."""
    rules = get_row_rules(STAGING_ROW_RULES, Range)
    value = F.coalesce(
        *[
            F.when(F.col("column_name") == rule.column, F.col(rule.column))
            for rule in rules
        ]
    )
    return list_violations(staged, rules).select(
        "product_id", "column_name", value.cast("double").alias("bad_value")
    )


def find_invalid_prices(staged: DataFrame) -> DataFrame:
    """Return the product ID and column name for each price rule violation, with both prices in that column's currency."""
    is_inr = F.col("column_name").endswith("_inr")
    prices = [
        F.when(is_inr, F.col(f"{price}_inr"))
        .otherwise(F.col(f"{price}_usd"))
        .cast("decimal(13,4)")
        .alias(price)
        for price in ("actual_price", "discounted_price")
    ]
    violations = list_violations(staged, get_row_rules(STAGING_ROW_RULES, Expression))
    return violations.select("product_id", "column_name", *prices)
