"""Attribution of quality gate failures to export files, and the impact of withdrawing each file."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscout.operators.best_rows import top_n_per_group
from shelfscout.plans.quality import with_rule_violations
from shelfscout.plans.staging import (
    DEDUPLICATION_ORDER,
    STAGED_COLUMNS,
    parse_listings,
    stage_products,
)


def compute_export_impact(raw: DataFrame) -> DataFrame:
    """For each file in ``raw``, count the staged products it supplies and how they would change without it.

    Of a file's ``record_count`` records, ``won_count`` survive deduplication, and ``broken_count`` of those violate a
    rule and so fail the quality gate. ``first_broken_record`` is the first of these; ``broken_rules`` lists its violations.

    If only this file were withdrawn, ``lost_count`` products would be dropped and ``changed_count`` would get different
    values from another file. ``broken_without_count`` is the number of replacement rows that violate a rule themselves.

    As in staging, ties go to the lower ``file_id`` and null ids count as one product. All metrics derive from each
    product's top two files, so staging is not rerun per file, and a hot product key shuffles at most one row per
    file and task.
    """
    candidates = stage_products(
        raw, within=["source_file"], keep=["file_id", "record_number"]
    )
    top_two = top_n_per_group(
        candidates,
        ["product_id"],
        [*DEDUPLICATION_ORDER, "file_id NULLS LAST", "source_file"],
        2,
        "place",
    )
    values = F.struct(*STAGED_COLUMNS)
    has_violations = F.isnotnull("broken_rules")
    candidate_struct = F.struct(
        values.alias("values"), has_violations.alias("is_broken")
    )
    runner_up = F.lead(candidate_struct).over(
        Window.partitionBy("product_id").orderBy("place")
    )
    winners = (
        with_rule_violations(top_two)
        .withColumn("runner_up", runner_up)
        .filter("place = 1")
    )
    impact_by_file = winners.groupBy("source_file").agg(
        F.count("*").alias("won_count"),
        F.count_if(has_violations).alias("broken_count"),
        F.min(F.when(has_violations, F.col("record_number"))).alias(
            "first_broken_record"
        ),
        F.min_by("broken_rules", F.when(has_violations, F.col("record_number"))).alias(
            "broken_rules"
        ),
        F.count_if(F.isnull("runner_up")).alias("lost_count"),
        F.count_if(F.col("runner_up.values") != values).alias("changed_count"),
        F.count_if("runner_up.is_broken").alias("broken_without_count"),
    )
    record_counts = raw.groupBy("source_file", "file_id").agg(
        F.count("*").alias("record_count")
    )
    count_columns = [name for name in impact_by_file.columns if name.endswith("_count")]
    return record_counts.join(impact_by_file, "source_file", "left").fillna(
        0, count_columns
    )


def count_errors_by_file(raw: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return (source_file, record_count, error_count), counting rejected records and row-level rule failures as errors.

    Unlike the quality gate, this also validates records that deduplication drops, so it measures the file as delivered.
    """
    validated = with_rule_violations(parse_listings(raw, keep=["source_file"]))
    records = validated.select(
        "source_file", F.isnotnull("broken_rules").alias("in_error")
    )
    by_file = records.union(rejected.select("source_file", F.lit(True))).groupBy(
        "source_file"
    )
    return by_file.agg(
        F.count("*").alias("record_count"), F.count_if("in_error").alias("error_count")
    )
