"""Profile the raw export and report parse failures, conflicting duplicates and discount mismatches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.functions import parsing
from shelfscout.functions.exact import to_fixed_point
from shelfscout.plans.staging import parse_listings
from shelfscout.sources.tables import small_table

_INTEGER_PATTERN = r"^ *+[+-]?+[0-9]{1,18}+ *+\z"
_DECIMAL_PATTERN = r"^ *+[+-]?+[0-9]++\.[0-9]++ *+\z"

# Parsers for the numeric columns that return null on invalid input instead of defaulting to 0.
_STRICT_PARSERS = {
    "actual_price": parsing.parse_money,
    "discounted_price": parsing.parse_money,
    "discount_percentage": parsing.parse_percent,
    "rating": parsing.try_parse_rating,
    "rating_count": parsing.try_parse_count,
}


def _value_counts(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value frequencies as (column_name, value, times), including every column even if the table is empty.

    Aggregating first avoids shuffling and inspecting every occurrence of a repeated value.
    """
    string_values = F.array(*[F.col(name).cast("string") for name in columns])
    values = raw.select(F.posexplode(string_values).alias("index", "value"))
    counts = values.groupBy("index", "value").agg(F.count("*").alias("times"))
    placeholder_rows = [(index, None, 0) for index in range(len(columns))]
    placeholders = small_table(
        raw.sparkSession, placeholder_rows, "index int, value string, times bigint"
    )
    column_name = F.lit(list(columns))[F.col("index")]
    return counts.union(placeholders).select(
        column_name.alias("column_name"), "value", "times"
    )


def _count_rows_where(condition: str) -> Column:
    """Return an aggregate over :func:`_value_counts` that counts the source rows matching ``condition``."""
    return F.expr(f"sum(if({condition}, times, 0))")


def profile_columns(raw: DataFrame) -> DataFrame:
    """Return each column's null, distinct and numeric counts, maximum length and narrowest inferred type."""
    type_checks = {
        "is_integer": F.col("value").rlike(_INTEGER_PATTERN),
        "is_fraction": F.col("value").rlike(_DECIMAL_PATTERN),
    }
    values = _value_counts(raw, raw.columns).withColumns(type_checks)
    inferred_type = (
        F.when(F.bool_and("is_integer"), "bigint")
        .when(F.expr("bool_and(is_integer OR is_fraction)"), "double")
        .otherwise("string")
    )
    return values.groupBy("column_name").agg(
        _count_rows_where("value IS NULL").alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
        _count_rows_where("is_integer").alias("integer_count"),
        _count_rows_where("is_integer OR is_fraction").alias("number_count"),
        inferred_type.alias("inferred_type"),
    )


def parse_failure_report(raw: DataFrame) -> DataFrame:
    """Count missing, unparseable and parsed values per numeric column, and report the most frequent unparseable value."""
    parse_checks = [
        F.when(F.col("column_name") == name, F.expr(parse("value")).isNotNull())
        for name, parse in _STRICT_PARSERS.items()
    ]
    values = _value_counts(raw, list(_STRICT_PARSERS)).withColumn(
        "parses", F.coalesce(*parse_checks)
    )
    unparseable = "value IS NOT NULL AND NOT parses"
    return values.groupBy("column_name").agg(
        _count_rows_where("value IS NULL").alias("missing_count"),
        _count_rows_where(unparseable).alias("unparseable_count"),
        _count_rows_where("parses").alias("parsed_count"),
        F.expr(
            f"min_by(value, struct(-times, value)) FILTER (WHERE {unparseable}) AS top_bad_value"
        ),
        F.expr(f"max(times) FILTER (WHERE {unparseable}) AS top_bad_count"),
    )


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Return products whose parsed rows conflict, with the number of versions tied for the highest rating count."""
    parsed = (
        parse_listings(raw).filter("product_id IS NOT NULL").drop("actual_price_usd")
    )
    versions = parsed.groupBy(parsed.columns).agg(F.count("*").alias("records"))
    # Grouping sets aggregate each product by rating count and by category in a single shuffle.
    keys = ["product_id", "rating_count", "primary_category"]
    groups = versions.groupingSets(
        [["product_id", "rating_count"], ["product_id", "primary_category"]], *keys
    ).agg(
        F.sum("records").alias("records"),
        F.count("*").alias("versions"),
        F.min("discounted_price_usd").alias("low"),
        F.max("discounted_price_usd").alias("high"),
    )
    per_product = groups.groupBy("product_id").agg(
        F.expr("sum(records) FILTER (WHERE rating_count IS NOT NULL) AS record_count"),
        F.expr(
            "sum(versions) FILTER (WHERE rating_count IS NOT NULL) AS version_count"
        ),
        F.count("primary_category").alias("category_count"),
        F.min("low").alias("min_price"),
        F.max("high").alias("max_price"),
        F.max_by("versions", "rating_count").alias("tied_versions"),
    )
    return per_product.filter("version_count > 1")


def stated_discount_mismatch(staged: DataFrame, tolerance_pct: int = 1) -> DataFrame:
    """Return products whose advertised and computed discounts differ by more than ``tolerance_pct`` percentage points."""
    discounts = staged.filter("product_id IS NOT NULL AND actual_price_inr > 0").select(
        "product_id",
        F.rint(F.col("discount_percentage") * 10_000)
        .cast("bigint")
        .alias("stated_hundredths"),
        to_fixed_point("actual_price_usd").alias("list_price"),
        (
            to_fixed_point("actual_price_usd") - to_fixed_point("discounted_price_usd")
        ).alias("saving"),
    )
    # The difference in basis points, multiplied by the list price to keep the arithmetic in integers.
    scaled_diff = "stated_hundredths * list_price - 10000 * saving"
    return discounts.filter(
        f"abs({scaled_diff}) > {100 * tolerance_pct} * list_price"
    ).selectExpr(
        "product_id",
        "stated_hundredths / 100 AS stated_pct",
        "100 * saving / list_price AS computed_pct",
        f"if({scaled_diff} > 0, 'overstated', 'understated') AS direction",
    )
