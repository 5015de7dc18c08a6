"""Change detection between two versions of the staged products or the report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.operators.joins import equi_join
from shelfscout.plans.staging import STAGED_COLUMNS

# Product-level columns that the action flag depends on.
_FLAG_INPUT_COLUMNS = ("primary_category", "rating", "rating_count", "discounted_price")


def with_change_type(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each staged product ``after`` a merge as 'inserted', 'updated' or 'unchanged'."""
    values = F.struct(*STAGED_COLUMNS[1:])
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("old") == values, "unchanged")
        .otherwise("updated")
    )
    joined = equi_join(
        after, before.select("product_id", values.alias("old")), ["product_id"], "left"
    )
    return joined.select(*STAGED_COLUMNS, change_type.alias("change_type"))


def detect_flag_changes(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Return products with a new or changed flag, attributing each change to their own values or the benchmarks."""
    old_flags = old_report.select(
        "product_id",
        F.col("business_action_flag").alias("old_flag"),
        F.struct(*_FLAG_INPUT_COLUMNS).alias("old_inputs"),
    )
    cause = (
        F.when(F.col("old_flag").isNull(), "new")
        .when(F.col("old_inputs") == F.struct(*_FLAG_INPUT_COLUMNS), "benchmarks")
        .otherwise("own_values")
    )
    return (
        new_report.withColumnRenamed("business_action_flag", "new_flag")
        .join(old_flags, "product_id", "left")
        .filter("old_flag IS DISTINCT FROM new_flag")
        .select(
            "product_id",
            "primary_category",
            "old_flag",
            "new_flag",
            cause.alias("cause"),
        )
    )


def count_weekly_transitions(weekly_report: DataFrame) -> DataFrame:
    """Count products per week-over-week flag transition, as a measure of flag stability.

    ``old_flag`` is null for products that were not observed in the previous week.
    """
    flags = weekly_report.selectExpr(
        "product_id", "week_start", "business_action_flag AS new_flag"
    )
    previous_week = flags.selectExpr(
        "product_id", "date_add(week_start, 7) AS week_start", "new_flag AS old_flag"
    )
    return (
        flags.join(previous_week, ["product_id", "week_start"], "left")
        .groupBy("week_start", "old_flag", "new_flag")
        .agg(F.count("*").alias("product_count"))
    )


def diff_reports(dev_report: DataFrame, prod_report: DataFrame) -> DataFrame:
    """Return products that appear in only one report, or whose flag or sale price differs between the two."""
    dev, prod = (
        report.selectExpr(
            "product_id",
            f"business_action_flag AS {env}_flag",
            f"discounted_price AS {env}_price",
        )
        for env, report in (("dev", dev_report), ("prod", prod_report))
    )
    difference = (
        F.when(F.col("prod_flag").isNull(), "only_dev")
        .when(F.col("dev_flag").isNull(), "only_prod")
        .when(F.col("dev_flag") != F.col("prod_flag"), "flag")
        .when(~F.col("dev_price").eqNullSafe(F.col("prod_price")), "price")
    )
    return (
        dev.join(prod, "product_id", "full")
        .select(
            "product_id",
            difference.alias("difference"),
            "dev_flag",
            "prod_flag",
            "dev_price",
            "prod_price",
        )
        .filter("difference IS NOT NULL")
    )
