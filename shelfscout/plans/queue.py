"""The sourcing queue: products from the report, ranked by priority for buyer review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.text import contains_term, format_dollars, format_percent
from shelfscout.operators.best_rows import top_n_per_group
from shelfscout.operators.ordering import (
    MAX_ROWS_IN_ONE_TASK,
    number_few_rows,
    number_rows,
)
from shelfscout.plans.report import GEM, SNIPE, arbitrage_spread

PAGE_SIZE = 10
DISPLAY_NAME_LENGTH = 80
SEARCHED_COLUMNS = ["product_id", "product_name", "category", "sourcing_flag"]
QUEUE_SCHEMA = (
    "queue_position bigint, product_id string, product_name string, category string, sourcing_flag string,"
    " rating decimal(10,2), reviews_volume int, msrp decimal(13,4), current_discounted_price decimal(13,4),"
    " arbitrage_spread decimal(14,4), discount_percentage double"
)


def select_queue_columns(report: DataFrame) -> DataFrame:
    """Project the report onto the ten columns displayed in the queue."""
    return report.select(
        "product_id",
        "product_name",
        F.col("primary_category").alias("category"),
        F.col("business_action_flag").alias("sourcing_flag"),
        "rating",
        F.col("rating_count").alias("reviews_volume"),
        F.col("actual_price").alias("msrp"),
        F.col("discounted_price").alias("current_discounted_price"),
        arbitrage_spread().alias("arbitrage_spread"),
        (F.col("item_discount_pct") / 100).alias("discount_percentage"),
    )


def _queue_order() -> list[Column]:
    """Return the sort keys: flag priority (``SNIPE``, ``GEM``, others), discount descending, then ID as a tiebreaker."""
    priority = F.array_position(F.lit([GEM, SNIPE]), F.col("sourcing_flag"))
    return [
        priority.desc_nulls_last(),
        F.desc_nulls_last("discount_percentage"),
        F.asc("product_id"),
    ]


def build_sourcing_queue(report: DataFrame) -> DataFrame:
    """Assign a 1-based ``queue_position`` to every product in a full or filtered report."""
    rows = select_queue_columns(report)
    return number_rows(rows, _queue_order(), "queue_position").select(
        "queue_position", *rows.columns
    )


def get_queue_page(report: DataFrame, page: int, size: int = PAGE_SIZE) -> DataFrame:
    """Return one page of the queue (1-based). Early pages use a top-N query to avoid a global sort."""
    if page < 1 or size < 1:
        raise ValueError("Pages are counted from 1 and hold at least one product")
    end_position = page * size
    if end_position > MAX_ROWS_IN_ONE_TASK:
        queue = build_sourcing_queue(report)
    else:
        rows = select_queue_columns(report)
        top_rows = rows.orderBy(*_queue_order()).limit(end_position)
        queue = number_few_rows(top_rows, _queue_order(), "queue_position").select(
            "queue_position", *rows.columns
        )
    return queue.filter(
        F.col("queue_position").between(end_position - size + 1, end_position)
    )


def search_queue(queue: DataFrame, term: str | None) -> DataFrame:
    """Filter the queue to rows whose ID, name, category or flag contains ``term``, preserving their positions."""
    return queue.filter(contains_term(SEARCHED_COLUMNS, F.lit(term).cast("string")))


def get_search_page(
    report: DataFrame, term: str | None, page: int, size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of the products that :func:`search_queue` would match, renumbered within the results."""
    search_columns = [
        "product_id",
        "product_name",
        "primary_category",
        "business_action_flag",
    ]
    return get_queue_page(
        report.filter(contains_term(search_columns, F.lit(term).cast("string"))),
        page,
        size,
    )


def format_queue(queue: DataFrame) -> DataFrame:
    """Format the queue for display with truncated names, thousands separators, dollar amounts and percentages."""
    return queue.drop("category").withColumns(
        {
            "product_name": F.substring("product_name", 1, DISPLAY_NAME_LENGTH),
            "reviews_volume": F.format_number("reviews_volume", 0),
            **{
                name: format_dollars(name)
                for name in ("msrp", "current_discounted_price", "arbitrage_spread")
            },
            "discount_percentage": format_percent("discount_percentage"),
        }
    )


def find_top_opportunities(report: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products flagged ``SNIPE`` or ``GEM`` in each category, ranked by positive dollar margin."""
    candidates = report.withColumn("arbitrage_spread", arbitrage_spread()).filter(
        F.col("business_action_flag").isin(SNIPE, GEM) & (F.col("arbitrage_spread") > 0)
    )
    ranked = top_n_per_group(
        candidates,
        ["primary_category"],
        ["arbitrage_spread DESC", "product_id"],
        count,
        "category_rank",
    )
    return ranked.select(
        "primary_category",
        "category_rank",
        "product_id",
        "business_action_flag",
        "arbitrage_spread",
    )
