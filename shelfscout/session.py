"""Helpers for creating a SparkSession, running steps concurrently and shipping code to executors."""

import sys
import uuid
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

K = TypeVar("K")
T = TypeVar("T")

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Without this, a long-running stream would accumulate small checkpoints from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the CLI and tests. The library also works with any other session."""
    builder = SparkSession.builder.appName("shelfscout")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_arrow_batch_size(df: DataFrame, batch_bytes: int) -> DataFrame:
    """Return ``df`` bound to a copy of its session that flushes each Arrow batch once it reaches ``batch_bytes``.

    The caller's session is not modified, so concurrent steps keep their own batch size.
    """
    caller_session = df.sparkSession
    isolated_session = caller_session.newSession()
    view_name = f"batched_{uuid.uuid4().hex}"
    for key, value in (
        caller_session.conf.getAll.items() - isolated_session.conf.getAll.items()
    ):
        isolated_session.conf.set(key, value)
    isolated_session.conf.set(ARROW_BATCH_SETTING, batch_bytes)
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{isolated_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        caller_session.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so that small stages don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[K], T], keys: Collection[K]
) -> dict[K, T]:
    """Apply ``func`` to a small set of keys using :func:`run_concurrently` and return the results by key."""
    return dict(
        zip(
            keys,
            run_concurrently(spark, *[partial(func, key) for key in keys]),
            strict=True,
        )
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value with each task, so executors don't need the package installed.

    Anything the module imports from this package must be registered too.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
