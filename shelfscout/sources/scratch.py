"""Scratch storage for intermediate results, in the shared folder configured by ``spark.checkpoint.dir``.

Data stored here survives executor loss, so downstream steps don't depend on any single node staying up.
"""

import tempfile
import threading
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from shelfscout.sources.files import Folder, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_PREFIX = "shelfscout-scratch"

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the configured shared folder. Falls back to a temporary folder in local mode only."""
    context = spark.sparkContext
    with _lock:
        folder = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
        )
        if folder is None:
            if context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
                )
            folder = tempfile.mkdtemp(prefix="shelfscout-")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
            return (
                spark.conf.get(SHARED_FOLDER_SETTING, None)
                or context.getCheckpointDir()
            )
        return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. It is deleted when the application exits."""
    shared_root = shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_root)
    with _lock:
        if key not in _application_folders:
            folder = ManagedFolder(spark, shared_root, _PREFIX)
            folder.remove_at_exit()
            _application_folders[key] = folder.uri
    return f"{_application_folders[key]}/{label}-{uuid.uuid4().hex[:12]}"


def is_scratch_path(spark: SparkSession, path: str) -> bool:
    """Return whether the path came from :func:`scratch_folder`, in this application or one that has exited."""
    folder = Folder(spark, path)
    in_current_app = any(
        folder.uri.startswith(f"{app_folder}/")
        for app_folder in list(_application_folders.values())
    )
    return in_current_app or (f"/{_PREFIX}-" in folder.uri and not folder.exists())


def materialize(df: DataFrame, label: str = "rows") -> DataFrame:
    """Write a large result to Parquet and read it back, so downstream queries scan only the data they need."""
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute a result once and truncate its lineage. Cheaper than :func:`materialize` for small results."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """Run :func:`checkpoint` and also return the values of numeric aggregates computed in the same pass."""
    observed_df = df.observe(
        "measures", *[metric.alias(f"m{index}") for index, metric in enumerate(metrics)]
    )
    checkpointed_df = checkpoint(observed_df)
    # Read from the executed plan. An Observation would block on a listener event that a busy cluster may drop.
    metric_values = (
        observed_df._jdf.queryExecution().observedMetrics().apply("measures")
    )
    return checkpointed_df, [metric_values.get(index) for index in range(len(metrics))]
