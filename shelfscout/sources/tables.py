"""Input tables and their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# String columns common to every listing record, in both the exports and the feed.
LISTING_COLUMNS = (
    "product_id",
    "product_name",
    "category",
    "actual_price",
    "discounted_price",
    "discount_percentage",
    "rating",
    "rating_count",
)
_LISTING_FIELDS = ", ".join(f"{name} string" for name in LISTING_COLUMNS)

SCHEMAS = {
    "raw_listings": f"{_LISTING_FIELDS}, about_product string, img_link string",
    "listing_files": "file_id bigint, env string, file_name string, landed_at timestamp, content string",
    "listing_snapshots": (
        "snapshot_id bigint, scraped_at timestamp, received_at timestamp, seller_id bigint, status string, "
        + _LISTING_FIELDS
    ),
    "listing_outcomes": "product_id string, churned int",
    "product_vectors": "product_id string, embedding array<float>",
    "vector_queries": "query_id bigint, query_text string, embedding array<float>",
    "dashboard_views": (
        "view_id bigint, category_filter string, flag_filter string, search_term string, page_number int"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few status rows via Arrow, so reading it doesn't start Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
