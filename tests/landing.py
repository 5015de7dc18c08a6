"""Test helpers for writing landing files and inspecting ingestion results."""

import tracemalloc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from shelfscout.jobs.ingest import append_new_exports, build_file_audit
from shelfscout.jobs.relations import RAW
from shelfscout.sources.csv_exports import list_exports
from shelfscout.sources.warehouse import Warehouse
from tests import example

SEPARATORS = {"*.semi.csv": ";", "*.tsv.gz": "\t", "*.csv": ",", "*.csv.gz": ","}
HEADER, *RECORDS = example.CSV.splitlines()


def write_landing_files(folder: Path, files: dict[str, bytes]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def make_csv_export(*records: str) -> bytes:
    return "\n".join([HEADER, *records]).encode()


def with_batch_size_limit(max_bytes: int, write_fn: Callable) -> Callable:
    """Wrap a file writer so that its task fails if Spark passes it a batch larger than ``max_bytes``."""

    def wrapper(batches, **options):
        for batch in batches:
            if batch.nbytes > max_bytes:
                raise MemoryError(
                    f"{batch.num_rows} files with {batch.nbytes} bytes came at once"
                )
            yield from write_fn([batch], **options)

    return wrapper


def collect_with_peak_memory(batches: Iterator) -> tuple[list, int]:
    """Consume the iterator and return its items and the peak memory allocated by Python, in bytes."""
    tracemalloc.start()
    try:
        return list(batches), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def get_file_statuses(warehouse) -> dict:
    return {
        row.landed_name: (row.status, row.row_count)
        for row in build_file_audit(warehouse).collect()
    }


def get_stored_ids(warehouse) -> list[str]:
    return sorted(row.product_id for row in warehouse.table(RAW).collect())


def append(
    warehouse, folder: Path, files: dict[str, bytes], separators=SEPARATORS
) -> None:
    append_new_exports(
        warehouse,
        list_exports(warehouse.spark, [write_landing_files(folder, files)]),
        separators,
    )


@contextmanager
def stopped_before_appending_to(stopped_at):
    original_append = Warehouse.append

    def failing_append(self, relation, *args):
        if relation == stopped_at:
            raise InterruptedError
        original_append(self, relation, *args)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(InterruptedError):
        monkeypatch.setattr(Warehouse, "append", failing_append)
        yield
