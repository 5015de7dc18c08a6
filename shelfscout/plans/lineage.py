"""Row-level lineage from each product in the report to its source record in the exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.plans.staging import stage_products

_SOURCE_COLUMNS = ("file_id", "record_number", "source_file", "raw_discounted_price")


def report_lineage(raw: DataFrame, report: DataFrame) -> DataFrame:
    """Return each product's flag and sale price, its source record and raw price, and its record and file counts.

    The source record is the one that staging kept during deduplication. Ties go to the lowest ``file_id``, then the
    lowest ``record_number``. Both the deduplication and the counts reduce each product's rows map-side before
    the shuffle, so a hot product key does not cause skew.
    """
    records_with_id = raw.filter(F.col("product_id").isNotNull())
    source_records = stage_products(
        records_with_id.withColumn("raw_discounted_price", F.col("discounted_price")),
        keep=_SOURCE_COLUMNS,
    )
    counts = records_with_id.groupBy("product_id").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("source_file").alias("file_count"),
    )
    flags = report.select("product_id", "business_action_flag", "discounted_price")
    return flags.join(
        source_records.select("product_id", *_SOURCE_COLUMNS), "product_id"
    ).join(counts, "product_id")
