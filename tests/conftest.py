"""Shared fixtures for the Spark session and test input data."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfscout.plans.marts import select_usd_products
from shelfscout.plans.report import build_product_report
from shelfscout.plans.staging import stage_products
from shelfscout.session import build_session
from shelfscout.sources.scratch import materialize
from shelfscout.sources.warehouse import Warehouse
from tests import awkward, example
from tests.support import limits_shrunk, table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a non-UTC zone to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.driver.memory": "4g",
        # Tests run many short jobs, for which the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Realistic input tables: 9,000 listings and 7,600 snapshots."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small edge-case input tables with nulls, ties, duplicates and unparseable values."""
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def example_report(spark: SparkSession) -> DataFrame:
    """The product report built from the hand-verified example export."""
    staged_df = stage_products(table(spark, "raw_listings", example.rows()))
    return materialize(build_product_report(select_usd_products(staged_df)))


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark, "trial")


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with limits_shrunk(spark):
        yield
