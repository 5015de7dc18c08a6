"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfscout.queries import (
    cleaning,
    dashboard,
    discovery,
    feed,
    quality,
    report,
    streams,
    warehouse,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for package in (
        warehouse,
        cleaning,
        report,
        quality,
        dashboard,
        feed,
        streams,
        discovery,
    )
    for name, function in vars(package).items()
    if inspect.isfunction(function)
    and function.__module__ == package.__name__
    and not name.startswith("_")
}
