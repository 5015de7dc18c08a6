"""The star schema (a product dimension and a fact table) and the input rows for the report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSION_COLUMNS = ("product_id", "product_name", "primary_category", "sub_category")
FACT_COLUMNS = (
    "product_id",
    "rating",
    "rating_count",
    "actual_price_inr",
    "actual_price_usd",
    "discounted_price_inr",
    "discounted_price_usd",
    "discount_percentage",
)


def dim_products(staged: DataFrame) -> DataFrame:
    """Build the product dimension: name and two category levels."""
    return staged.select(*DIMENSION_COLUMNS)


def fct_product_metrics(staged: DataFrame) -> DataFrame:
    """Build the product fact table: rating, rating count, prices in INR and USD, and stated discount."""
    return staged.select(*FACT_COLUMNS)


def select_usd_products(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select products with a non-null id, priced in USD. Equivalent to :func:`join_star` without the join."""
    return staged.filter(F.col("product_id").isNotNull()).selectExpr(
        *DIMENSION_COLUMNS,
        "rating",
        "rating_count",
        "actual_price_usd AS actual_price",
        "discounted_price_usd AS discounted_price",
        *keep,
    )


def join_star(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Inner join the fact and dimension tables, with prices in USD. The join key is unique in both, so there is no skew."""
    return select_usd_products(fact.join(dimension, "product_id"))
