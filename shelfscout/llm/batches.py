"""Helpers for running NumPy kernels on Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 * 2**20

# Takes one Arrow array per input column and returns one sequence of values per output column.
Kernel = Callable[..., Sequence]


def iter_chunks(
    columns: Sequence[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield slices of whole rows, each with about ``chunk_bytes`` bytes (or list elements) of the first column."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    lengths = length_fn(columns[0]).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
    offsets = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(lengths)]
    for start, end in zip(offsets, offsets[1:], strict=False):
        yield [column.slice(start, end - start) for column in columns]


def to_batch(values: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from one NumPy array, Arrow array or list per schema field."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(values, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_to_struct(
    kernel: Kernel, ddl: str, *inputs: Column, chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply a kernel that returns one value per input row, producing a struct column with the schema ``ddl``."""
    schema = arrow_schema(ddl)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch.flatten(), chunk_bytes):
                yield to_batch(kernel(*chunk), schema).to_struct_array()
            _release_memory()

    # The kernel is deterministic, but marking it nondeterministic stops the optimizer re-evaluating it per filter.
    kernel_udf = F.arrow_udf(apply_kernel, StructType.fromDDL(ddl)).asNondeterministic()
    return kernel_udf(
        F.struct(
            *[column.alias(f"input_{index}") for index, column in enumerate(inputs)]
        )
    )


def flat_map(
    df: DataFrame, kernel: Kernel, ddl: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply a kernel that may return any number of rows. The first column of ``df`` must be text."""
    schema = arrow_schema(ddl)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch.columns, chunk_bytes):
                yield to_batch(kernel(*chunk), schema)
            _release_memory()

    return df.mapInArrow(apply_kernel, ddl)


def _release_memory() -> None:
    """Release unused Arrow memory. Spark keeps idle workers for reuse, which would retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def as_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def as_text(text: Column | str) -> Column:
    """Sanitize text so that Python can decode it: replace invalid bytes with U+FFFD and treat null as empty."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def to_numpy(array: pa.Array) -> np.ndarray:
    return array.to_numpy(zero_copy_only=False)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def gather_segments(
    offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated element positions of the segments at ``indices``, and the segments' new offsets."""
    lengths = np.diff(offsets)[indices]
    new_offsets = lengths_to_offsets(lengths)
    return (
        np.arange(new_offsets[-1])
        + np.repeat(offsets[indices] - new_offsets[:-1], lengths),
        new_offsets,
    )
