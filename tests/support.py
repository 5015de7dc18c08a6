"""Helpers for building small inputs and comparing results."""

import datetime
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfscout.jobs import refresh
from shelfscout.operators import joins
from shelfscout.sources.files import Folder
from shelfscout.sources.tables import SCHEMAS, small_table

START = datetime.datetime(2025, 1, 6, tzinfo=datetime.UTC)


def timestamp_at(days: float = 0, hours: float = 0) -> datetime.datetime:
    """Return the timestamp at the given offset from ``START`` (a Monday, 00:00 UTC)."""
    return START + datetime.timedelta(days=days, hours=hours)


def listing(product_id: str | None = "p1", **overrides) -> dict:
    """Build a raw listing row from valid defaults and the given overrides."""
    defaults = {
        "product_name": "Desk lamp",
        "category": "Home|Lighting",
        "actual_price": "₹1,000",
        "discounted_price": "₹800",
        "discount_percentage": "20%",
        "rating": "4.0",
        "rating_count": "10",
    }
    return {"product_id": product_id, **defaults, **overrides}


def make_snapshot(
    snapshot_id: int,
    product_id: str | None,
    scraped_at: datetime.datetime | None,
    **overrides,
) -> dict:
    """Build a snapshot row that, unless overridden, is active and received an hour after it was scraped."""
    received_at = (scraped_at or START) + datetime.timedelta(hours=1)
    timestamps = {"scraped_at": scraped_at, "received_at": received_at}
    return {
        "snapshot_id": snapshot_id,
        **timestamps,
        "seller_id": 1,
        "status": "active",
        **listing(product_id, **overrides),
    }


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build the named input table from dictionaries, filling missing columns with null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return small_table(
        spark, [[row.get(column) for column in columns] for row in rows], SCHEMAS[name]
    )


def by_key(df: DataFrame, key: str = "product_id") -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def run_duckdb_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(statement))


def _sorted_rows(result: pa.Table, is_float: list[bool]) -> list[tuple]:
    """Return the rows as tuples with timestamps in UTC, sorted by the non-float columns first."""
    columns = [
        col.cast(pa.timestamp("us")) if pa.types.is_timestamp(col.type) else col
        for col in result.columns
    ]
    sort_order = sorted(range(len(columns)), key=is_float.__getitem__)
    rows = zip(*[column.to_pylist() for column in columns], strict=True)
    return sorted(
        rows,
        key=lambda row: [
            (False, 0) if row[index] is None else (True, row[index])
            for index in sort_order
        ],
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a small tolerance."""
    actual, expected = (
        side if isinstance(side, pa.Table) else side.toArrow()
        for side in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    is_float = [pa.types.is_floating(field.type) for field in actual.schema]
    for actual_row, expected_row in zip(
        _sorted_rows(actual, is_float), _sorted_rows(expected, is_float), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


@contextmanager
def limits_shrunk(spark: SparkSession) -> Iterator[None]:
    """Lower size thresholds so that small inputs exercise the code paths for large, skewed data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        patch.setattr(joins, "HOT_KEY_ROWS", 5)
        patch.setattr(refresh, "MIN_RAW_BYTES_FOR_BUCKETS", 0)
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def killed_between_renames() -> Iterator[None]:
    """Fail every rename to ``current``, simulating a writer crash after the old extract was moved aside."""
    original_rename = Folder.rename

    def failing_rename(folder: Folder, target: str) -> None:
        if target.endswith("/current"):
            raise InterruptedError("made-up kill")
        original_rename(folder, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "rename", failing_rename)
        yield


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
