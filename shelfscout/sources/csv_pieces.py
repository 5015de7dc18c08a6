"""Executor-side CSV ingestion: write files to the landing folder and parse byte-range splits with Arrow."""

import codecs
import csv
import gzip
import io
import math
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv
import pyarrow.fs as arrow_fs

# File extension and magic-byte pattern for each compression codec.
CODECS = {
    "gzip": (".gz", rb"\x1f\x8b"),
    "zstd": (".zst", rb"\x28\xb5\x2f\xfd|[\x50-\x5f]\x2a\x4d\x18"),
    "bz2": (".bz2", rb"BZh[1-9](?:1AY&SY|\x17rE8P\x90)"),
}
# Arrow raises the same exception type for corrupt data and I/O failures, so match on the message.
_BAD_DATA_MESSAGE = re.compile("Truncated compressed stream|decompress failed")

# Several copies of a block are held in memory while it is scanned or parsed.
_BLOCK_BYTES = 2**20
_BATCH_BYTES = 4 * 2**20
_LONE_CARRIAGE_RETURN = re.compile(rb"\r(?!\n)")


class CompressionError(Exception):
    """A file is truncated, corrupt, or not in the compression format its extension or magic bytes indicate."""


# Errors caused by the file itself. Any other error may be transient, so it fails the task and Spark retries.
_UNREADABLE_FILE_ERRORS = (
    CompressionError,
    EOFError,
    gzip.BadGzipFile,
    zlib.error,
    csv.Error,
    FileNotFoundError,
    PermissionError,
)


def resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a Spark URI."""
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return arrow_fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def write_file(folder: str, name: str, parts: Iterable[bytes]) -> None:
    """Write chunks to a temporary file and rename it, so the file appears complete even if a task runs twice."""
    fs, path = resolve_filesystem(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.writelines(parts)
    fs.move(temp_path, f"{path}/{name}")


def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Call :func:`write_file` for each (folder, name, content) row and yield the file count per batch."""
    for batch in batches:
        for folder, name, content in zip(*batch.columns, strict=True):
            write_file(folder.as_py(), name.as_py(), [content.as_buffer()])
        yield pa.record_batch({"files": [batch.num_rows]})


def inspect_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append ``compressed`` and ``damage`` (error message) columns. Both are null for files without a separator."""
    for batch in batches:
        results = [
            _inspect_file(file["path"], file["separator"]) for file in batch.to_pylist()
        ]
        batch = batch.append_column(
            "compressed", pa.array([result[0] for result in results], pa.bool_())
        )
        yield batch.append_column(
            "damage", pa.array([result[1] for result in results], pa.string())
        )


def _inspect_file(uri: str, separator: str | None) -> tuple[bool | None, str | None]:
    """Return (compressed, error). Compressed files are read through to the checksum to prevent partial ingestion."""
    if separator is None:
        return None, None
    try:
        with _open_decompressed(uri) as file:
            if "\0" in "".join(_read_header(file, separator)):
                return None, "The header is not UTF-8 text"
            compressed = isinstance(file, gzip.GzipFile) or not file.seekable()
            while compressed and file.read(_BATCH_BYTES):
                pass
            return compressed, None
    except _UNREADABLE_FILE_ERRORS as error:
        return None, str(error)


def ends_in_quotes(
    lines: bytes, separator: str, starts_in_quotes: bool = False
) -> bool:
    """Return whether a block of complete lines ends inside a quoted field.

    As in the CSV parser, a quote opens a quoted field only as the field's first character and is a literal elsewhere.
    """
    lines = b'"' + lines if starts_in_quotes else lines
    closed_quotes_pattern = (
        rb'(?:[^"]++|(?<=%s)"|"(?:[^"]++|"")*+")*+' % _field_char_pattern(separator)
    )
    return re.match(closed_quotes_pattern, lines).end() < len(lines)


def _split_unclosed_record(records: bytes, separator: str) -> tuple[bytes, bytes]:
    """Return the complete records and, separately, any trailing record with an unclosed quoted field."""
    if not ends_in_quotes(records, separator):
        return records, b""
    complete_records_pattern = (
        rb'(?:(?:[^"\n]++|(?<=%s)"|"(?:[^"]++|"")*+")*+\n)*+'
        % _field_char_pattern(separator)
    )
    end = re.match(complete_records_pattern, records).end()
    return records[:end], records[end:]


def count_records(lines: bytes, separator: str, starts_in_quotes: bool = False) -> int:
    """Count the records that start in a block of complete lines, ignoring blank lines."""
    quoted_field_pattern = rb'"(?<!%s")(?:[^"]++|"")*+"?' % _field_char_pattern(
        separator
    )
    masked_lines = re.sub(
        quoted_field_pattern, b'""', b'"' + lines if starts_in_quotes else lines
    )
    return (
        sum(map(bool, masked_lines.replace(b"\r\n", b"\n").split(b"\n")))
        - starts_in_quotes
    )


def _field_char_pattern(separator: str) -> bytes:
    return b"[^%s\\n]" % re.escape(separator.encode())


def trace_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append each split's final quote state and the number of records that start in it.

    Both are computed for each possible initial state: outside quotes and inside quotes. A line belongs to a split
    if the preceding newline falls between the split's ``start`` and ``end`` offsets.
    """
    column_names = (
        "from_outside",
        "from_inside",
        "records_from_outside",
        "records_from_inside",
    )
    for batch in batches:
        results = [_scan_quote_states(split) for split in batch.to_pylist()]
        for name, column in zip(column_names, zip(*results, strict=True), strict=True):
            batch = batch.append_column(name, pa.array(column))
        yield batch


def _scan_quote_states(split: dict) -> tuple[bool, bool, int, int]:
    """Scan a split from both initial quote states, carrying each state from one block to the next."""
    quote_states = [False, True]
    record_counts = [0, 0]
    with _open_decompressed(split["path"]) as file:
        if split["start"]:
            file.seek(split["start"])
            file.readline()
        for lines in _iter_line_blocks(file, split["end"]):
            for index, in_quotes in enumerate(quote_states):
                record_counts[index] += count_records(
                    lines, split["separator"], in_quotes
                )
                quote_states[index] = ends_in_quotes(
                    lines, split["separator"], in_quotes
                )
    return *quote_states, *record_counts


class _DecompressedStream(io.RawIOBase):
    """A stream that decompresses a file with an Arrow codec. Supports ``tell`` but not ``seek``."""

    def __init__(self, raw_file: BinaryIO, codec: str):
        self._stream = pa.CompressedInputStream(raw_file, codec)
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        try:
            bytes_read = self._stream.readinto(buffer)
        except OSError as error:
            if _BAD_DATA_MESSAGE.search(str(error)):
                raise CompressionError(str(error)) from error
            raise
        self._position += bytes_read
        return bytes_read


def _wrap_decompressor(raw_file: io.BufferedReader, file_name: str) -> BinaryIO:
    """Choose a decompressor by magic bytes. Raise if none matches but the extension indicates compression."""
    for codec, (_, magic_pattern) in CODECS.items():
        if re.match(magic_pattern, raw_file.peek()):
            return (
                gzip.GzipFile(fileobj=raw_file)
                if codec == "gzip"
                else io.BufferedReader(_DecompressedStream(raw_file, codec))
            )
    for codec, (extension, _) in CODECS.items():
        if file_name.lower().endswith(extension):
            raise CompressionError(f"The file doesn't begin as {codec} data")
    return raw_file


@contextmanager
def _open_decompressed(uri: str) -> Iterator[BinaryIO]:
    """Open a file for reading, decompressing it if needed and skipping any UTF-8 byte-order mark."""
    fs, path = resolve_filesystem(uri)
    try:
        with io.BufferedReader(fs.open_input_file(path)) as raw_file:
            file = _wrap_decompressor(raw_file, uri)
            if file.peek(len(codecs.BOM_UTF8)).startswith(codecs.BOM_UTF8):
                file.read(len(codecs.BOM_UTF8))
            yield file
    except Exception as error:
        error.add_note(f"While reading {uri}")
        raise


def _iter_line_blocks(file: BinaryIO, end: float) -> Iterator[bytes]:
    """Yield blocks of complete lines that start at or before the ``end`` offset."""
    while file.tell() <= end and (
        lines := file.read(min(_BLOCK_BYTES, end - file.tell())) + file.readline()
    ):
        yield lines


def _read_record_remainder(
    file: BinaryIO, separator: str, in_quotes: bool
) -> Iterator[bytes]:
    """Yield lines up to and including the first one that ends outside quotes."""
    while line := file.readline():
        yield line
        if not (in_quotes := ends_in_quotes(line, separator, in_quotes)):
            return


def _read_header(file: BinaryIO, separator: str) -> list[str]:
    """Return the column names from the first non-blank record."""
    while record := b"".join(_read_record_remainder(file, separator, False)):
        if names := next(
            csv.reader(
                io.StringIO(record.decode(errors="replace"), newline=""),
                delimiter=separator,
            )
        ):
            return names
    return []


def _iter_record_blocks(file: BinaryIO, split: dict) -> Iterator[bytes]:
    """Yield bounded blocks of the complete records that start in a split. ``file`` must be just past the header."""
    separator = split["separator"]
    end = math.inf if split["end"] is None else split["end"]
    if split["start"] and split["start"] >= file.tell():
        file.seek(split["start"])
        file.readline()
        for _ in (
            _read_record_remainder(file, separator, True)
            if split["starts_in_quotes"]
            else ()
        ):
            if file.tell() > end:
                return
    for block in _iter_line_blocks(file, end):
        if file.peek(1) and ends_in_quotes(block, separator):
            block += b"".join(_read_record_remainder(file, separator, True))
        yield block


def _parse_records(
    body: bytes, num_columns: int, separator: str
) -> tuple[list[pa.Array], dict[int, str]]:
    """Return string columns for records with ``num_columns`` fields, and the others' raw text by record number."""
    rejected = {}

    def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
        rejected[row.number] = row.text
        return "skip"

    # Arrow treats a lone carriage return as a line terminator, so substitute a placeholder while parsing.
    placeholder = uuid.uuid4().hex
    body, num_replacements = _LONE_CARRIAGE_RETURN.subn(
        placeholder.encode(), body.decode(errors="replace").encode()
    )
    names = [str(index) for index in range(num_columns)]
    table = arrow_csv.read_csv(
        pa.BufferReader(b"\n" + body),
        arrow_csv.ReadOptions(
            column_names=names, block_size=len(body) + 2, use_threads=False
        ),
        arrow_csv.ParseOptions(
            delimiter=separator,
            newlines_in_values=True,
            invalid_row_handler=handle_invalid_row,
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
        ),
    )
    columns = [column.combine_chunks() for column in table.columns]
    if num_replacements:
        columns = [
            pc.replace_substring(column, placeholder, "\r") for column in columns
        ]
    return columns, {
        record_number: text.replace(placeholder, "\r")
        for record_number, text in rejected.items()
    }


def _to_map_array(columns: dict[str, pa.Array], rows: int) -> pa.Array:
    """Combine columns into a single map column keyed by column name."""
    num_columns = len(columns)
    keys = pa.array(list(columns)).take(np.tile(np.arange(num_columns), rows))
    values = pa.concat_arrays(list(columns.values())).take(
        np.arange(rows * num_columns).reshape(num_columns, rows).T.ravel()
    )
    return pa.MapArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * num_columns, keys, values
    )


def _read_split(
    split: dict, known: Sequence[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the records that start in a split. A split with no ``end`` covers the whole file."""

    def build_batch(
        record_numbers: np.ndarray, columns: dict[str, pa.Array]
    ) -> pa.RecordBatch:
        num_rows = len(record_numbers)
        columns |= {
            "source_file": pa.repeat(split["path"], num_rows),
            "record_number": pa.array(record_offset + record_numbers),
        }
        arrays = [
            (
                columns[field.name]
                if field.name in columns
                else pa.nulls(num_rows, field.type)
            )
            for field in schema
        ]
        return pa.record_batch(arrays, schema=schema)

    with _open_decompressed(split["path"]) as file:
        header, record_offset = (
            _read_header(file, split["separator"]),
            split["records_before"],
        )
        for block in _iter_record_blocks(file, split):
            complete, unclosed = (
                (block, b"")
                if file.peek(1)
                else _split_unclosed_record(block, split["separator"])
            )
            columns, rejected = _parse_records(
                complete, len(header), split["separator"]
            )
            if unclosed:
                rejected[len(columns[0]) + len(rejected) + 1] = unclosed.decode(
                    errors="replace"
                )
            accepted = np.setdiff1d(
                np.arange(len(columns[0]) + len(rejected)) + 1,
                list(rejected),
                assume_unique=True,
            )
            if num_accepted := len(accepted):
                by_name: dict[str, pa.Array] = {}
                for index, (name, column) in enumerate(
                    zip(header, columns, strict=True)
                ):
                    by_name[f"{name}_{index}" if name in by_name else name] = column
                extra_columns = {
                    name: by_name.pop(name)
                    for name in list(by_name)
                    if name not in known
                }
                yield build_batch(
                    accepted,
                    by_name
                    | (
                        {"other_columns": _to_map_array(extra_columns, num_accepted)}
                        if extra_columns
                        else {}
                    ),
                )
            if rejected:
                yield build_batch(
                    np.array(list(rejected)),
                    {"rejected_record": pa.array(list(rejected.values()))},
                )
            record_offset += num_accepted + len(rejected)


def read_pieces(
    batches: Iterator[pa.RecordBatch], known: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Read the records of every split, coalescing the output of small files into larger batches."""
    fields = [
        ("source_file", pa.string()),
        ("record_number", pa.int64()),
        *[(name, pa.string()) for name in known],
    ]
    fields += [
        ("other_columns", pa.map_(pa.string(), pa.string())),
        ("rejected_record", pa.string()),
    ]
    schema = pa.schema(fields)
    pending, pending_bytes = [], 0
    for batch in batches:
        for split in batch.to_pylist():
            for records in _read_split(split, known, schema):
                pending.append(records)
                pending_bytes += records.nbytes
                if pending_bytes >= _BATCH_BYTES:
                    yield pa.concat_batches(pending)
                    pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)
