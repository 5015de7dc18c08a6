"""Helpers for building small test corpora. All texts, pages and addresses in this folder are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout import llm
from shelfscout.llm.queries import SCHEMAS
from shelfscout.sources.tables import small_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One\x0btwo\x0cthree",
    "naïve\u00a0café Ünï 漢字 🙂",
    "x" * 200_000,
]

# Names that collide with the operators' own output or intermediate columns.
CONFLICTING_COLUMNS = "kept KEPT2 id size salt salts n count spans cut fields given_0 group_0 copies target whole seed _salt".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_prose(seed: int, count: int, vocabulary: int = 100_000) -> list[str]:
    """Generate ``count`` random words. With the default vocabulary size, two texts have almost no overlap."""
    rng = random.Random(seed)
    return [
        "".join("bcdfghjklm"[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(count)
    ]


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None] | dict,
    lang: str = "en",
    source: str = "web",
) -> DataFrame:
    """Build a documents DataFrame from texts, which get sequential IDs, or from a dict of ID to text."""
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    rows = [(doc_id, text, lang, source, len(text or "")) for doc_id, text in pairs]
    return small_table(spark, rows, SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def expected_result(query_name: str, data_dir: Path | str) -> pa.Table:
    """Run a query's reference SQL file in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if (path := Path(data_dir) / f"{table}.parquet").exists():
                connection.read_parquet(str(path)).create_view(table)
        return pa.table(
            connection.sql(
                Path(llm.__file__)
                .with_name(f"{query_name}.sql")
                .read_text(encoding="utf-8")
            )
        )
