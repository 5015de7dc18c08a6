"""Tests for reading landed CSV exports. The malformed files are synthetic."""

import csv
import gzip
import random

import pyarrow as pa
import pytest

from shelfscout.jobs.ingest import build_file_audit, load_exports
from shelfscout.jobs.relations import RAW, REJECTED
from shelfscout.sources import csv_pieces
from shelfscout.sources.csv_exports import (
    ExportFiles,
    land_exports,
    list_exports,
    read_csv,
)
from tests import example
from tests.landing import with_batch_size_limit, collect_with_peak_memory


def records(spark, landing_dir, piece_bytes=None):
    return ExportFiles(list_exports(spark, [str(landing_dir)])).records(piece_bytes)


@pytest.mark.parametrize("piece_bytes", [None, 7, 500])
def test_parsed_records_are_independent_of_split_size(spark, tmp_path, piece_bytes):
    rng = random.Random(5)
    symbols = ["a", "₹", '"', ",", "\n", "\r\n", "\r", "\\", " ", "#", "\t"]
    expected = [
        (str(number), "".join(rng.choices(symbols, k=rng.randrange(1, 40))))
        for number in range(200)
    ]
    with open(tmp_path / "export_1.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows([("product_id", "product_name"), *expected])
    actual_df = records(spark, tmp_path, piece_bytes).select(
        "product_id", "product_name"
    )
    assert sorted(actual_df.collect()) == sorted(expected)


@pytest.mark.parametrize("piece_bytes", [None, 11, 300])
def test_quote_in_unquoted_field_is_literal_for_any_split_size(
    spark, tmp_path, piece_bytes
):
    raw_to_parsed = {
        'Tablet 10" screen': 'Tablet 10" screen',
        '"two\n7,lines"': "two\n7,lines",
        '"a""\n"""': 'a"\n"',
        '"x"y"': 'xy"',
    }
    raw_fields = random.Random(6).choices(list(raw_to_parsed), k=150)
    text = "product_id,product_name\n" + "".join(
        f"{number},{field}\n" for number, field in enumerate(raw_fields)
    )
    (tmp_path / "export_1.csv").write_text(text)
    (tmp_path / "export_2.csv.gz").write_bytes(gzip.compress(text.encode()))
    actual_df = records(spark, tmp_path, piece_bytes).select(
        "file_id", "product_id", "product_name"
    )
    expected = [
        (file_id, str(number), raw_to_parsed[field])
        for file_id in (1, 2)
        for number, field in enumerate(raw_fields)
    ]
    assert sorted(actual_df.collect()) == sorted(expected)


@pytest.mark.parametrize("piece_bytes", [None, 5, 200])
def test_records_are_numbered_in_file_order_for_any_split_size(
    spark, tmp_path, piece_bytes
):
    rng = random.Random(7)
    lines = ["\ufeff\n\r\n", 'product_id,"two\nlines"\n']
    suffixes = [
        ",plain",
        ',10" wide',
        ',"a\n\n""b"",\r\n"',
        ",lone\rreturn",
        ",",
        "",
        ',"too\n",many',
    ]
    for number in range(1, 151):
        lines += [
            f"{number}{rng.choice(suffixes)}",
            rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n\n"]),
        ]
    (tmp_path / "1.csv").write_bytes("".join(lines[:-1]).encode())
    rows = records(spark, tmp_path, piece_bytes).collect()
    numbered = [
        (row.record_number, int((row.product_id or row.rejected_record).split(",")[0]))
        for row in rows
    ]
    assert sorted(numbered) == [(number, number) for number in range(1, 151)]


@pytest.mark.parametrize("piece_bytes", [None, 6])
def test_unterminated_quote_rejects_rest_of_file_as_one_record(
    spark, tmp_path, piece_bytes
):
    (tmp_path / "1.csv").write_text(
        'product_id,rating_count\na,"3,\n792"\nshort\nb,"12,3'
    )
    (tmp_path / "2.csv").write_text('product_id,rating_count\nc,"7\nd,8\ne,""9\n')
    (tmp_path / "3.csv").write_text('product_id,rating_count\nf,10"\ng,"1"""')
    actual_df = records(spark, tmp_path, piece_bytes).select(
        "file_id", "record_number", "rating_count", "rejected_record"
    )
    assert sorted(actual_df.collect()) == [
        (1, 1, "3,\n792", None),
        (1, 2, None, "short"),
        (1, 3, None, 'b,"12,3'),
        (2, 1, None, 'c,"7\nd,8\ne,""9\n'),
        (3, 1, '10"', None),
        (3, 2, '1"', None),
    ]


def test_every_landed_file_is_loaded_or_reported(warehouse, tmp_path, caplog):
    for name in ("ok.csv", "UP.CSV", "_under.csv", ".uploading.csv", "notes.txt"):
        (tmp_path / name).write_text("product_id,rating\na,1\n")
    (tmp_path / "z.tsv.gz").write_bytes(
        gzip.compress(b'\xef\xbb\xbf"product_id"\trating\na,b\t1\nshort\n')
    )
    (tmp_path / "folder.csv").mkdir()
    files = ExportFiles(
        list_exports(warehouse.spark, [str(tmp_path)]), {"*.tsv.gz": "\t", "*.csv": ","}
    )
    audit = load_exports(warehouse, files=files)
    assert (
        audit.file_count,
        audit.row_count,
        audit.rejected_count,
        audit.ignored_count,
    ) == (4, 4, 1, 3)
    assert "3 landed files are no exports" in caplog.text
    assert {row[1]: row[2:5] for row in build_file_audit(warehouse).collect()} == {
        **dict.fromkeys(["ok.csv", "UP.CSV", "_under.csv"], ("loaded", 1, 0)),
        **dict.fromkeys(
            [".uploading.csv", "notes.txt", "folder.csv"], ("ignored", None, None)
        ),
        "z.tsv.gz": ("loaded", 1, 1),
    }
    with pytest.raises(OSError, match="Can't list"):
        list_exports(warehouse.spark, [str(tmp_path / "missing")])


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a_1.csv").write_bytes(b'product_id,rating\r\n\r\na, 4 \r\n"",NULL\n')
    (tmp_path / "b_2.csv").write_bytes(b"rating,shelf,product_id\n3,top,b")
    (tmp_path / "header only.csv").write_bytes(b"product_id,rating\n")
    (tmp_path / "empty.csv").write_bytes(b"")
    (tmp_path / "notes.txt").write_bytes(b"product_id\nnot an export\n")
    actual_df = records(spark, tmp_path).select(
        "file_id", "product_id", "rating", "category", "other_columns"
    )
    assert actual_df.orderBy("rating").collect() == [
        (1, "a", " 4 ", None, None),
        (2, "b", "3", None, {"shelf": "top"}),
        (1, None, "NULL", None, None),
    ]


def test_wrong_field_count_is_rejected_and_reload_overwrites_both_tables(
    warehouse, tmp_path
):
    (tmp_path / "export_7.csv").write_text(
        'product_id,rating\na,1\nshort\nb,2,"too\nlong"\n\nc,3\n'
    )
    for _ in range(2):
        audit = load_exports(warehouse, str(tmp_path))
    assert (audit.table_name, audit.file_count) == ("trial_raw.raw_listings", 1)
    assert (audit.row_count, audit.rejected_count) == (2, 2)
    assert audit.location.startswith(warehouse.root)
    assert sorted(warehouse.table(RAW).select("product_id").collect()) == [
        ("a",),
        ("c",),
    ]
    rejected_df = warehouse.table(REJECTED).select("file_id", "rejected_record")
    assert sorted(rejected_df.collect()) == [(7, 'b,2,"too\nlong"'), (7, "short")]


def test_files_with_shared_header_load_as_strings_or_with_inferred_schema(
    spark, tmp_path
):
    rows = read_csv(spark, example.write_example_export(tmp_path / "exports")).collect()
    assert [row.asDict() for row in rows] == example.rows()
    (tmp_path / "stock.csv").write_text("item;units\nlamp;3\n")
    assert read_csv(
        spark, str(tmp_path / "stock.csv"), infer=True, sep=";"
    ).collect() == [("lamp", 3)]


def test_land_exports_bounds_batch_size_regardless_of_files_per_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        csv_pieces,
        "write_files",
        with_batch_size_limit(3 * 2**20, csv_pieces.write_files),
    )
    # Tiny files come first so their size can't predict that of later files. The last exceeds the target batch size.
    line_counts = [1] * 200 + [25_000] * 100 + [400_000]
    content_expr = "repeat('₹\\n', CASE WHEN id < 200 THEN 1 WHEN id < 300 THEN 25000 ELSE 400000 END) AS content"
    files_df = spark.range(len(line_counts), numPartitions=1).selectExpr(
        "id AS file_id", "'prod' AS env", content_expr
    )
    original_conf = spark.conf.getAll
    land_exports(files_df, str(tmp_path), ["prod"])
    landed_files = {
        file.name: file.read_bytes() for file in (tmp_path / "prod").iterdir()
    }
    assert landed_files == {
        f"export_{file_id}.csv": "₹\n".encode() * count
        for file_id, count in enumerate(line_counts)
    }
    assert spark.conf.getAll == original_conf


def make_whole_file_split(path) -> list[pa.RecordBatch]:
    split = {
        "path": path.as_uri(),
        "separator": ",",
        "start": 0,
        "end": path.stat().st_size,
    }
    return [
        pa.RecordBatch.from_pylist(
            [split | {"starts_in_quotes": False, "records_before": 0}]
        )
    ]


@pytest.fixture
def large_export(tmp_path):
    """Write a 24 MB export of 24,000 records, each with a quoted line break."""
    (tmp_path / "1.csv").write_bytes(
        b"product_id,product_name\n" + f'a,"{"₹" * 330}\nlamp"\n'.encode() * 24_000
    )
    return tmp_path / "1.csv"


def test_trace_quotes_uses_bounded_memory_on_large_split(large_export):
    (quote_states,), peak_bytes = collect_with_peak_memory(
        csv_pieces.trace_quotes(make_whole_file_split(large_export))
    )
    assert quote_states.select(
        ["from_outside", "records_from_outside"]
    ).to_pylist() == [{"from_outside": False, "records_from_outside": 24_001}]
    assert peak_bytes < large_export.stat().st_size / 2


def test_read_pieces_uses_bounded_memory_on_large_split(large_export):
    batches, peak_bytes = collect_with_peak_memory(
        csv_pieces.read_pieces(
            make_whole_file_split(large_export), ["product_id", "product_name"]
        )
    )
    arrow_table = pa.Table.from_batches(batches)
    assert arrow_table["record_number"].to_pylist() == list(range(1, 24_001))
    assert arrow_table["product_name"].unique().to_pylist() == [f"{'₹' * 330}\nlamp"]
    assert peak_bytes < large_export.stat().st_size / 2


@pytest.mark.parametrize("block_bytes", [1, 9, 100])
def test_trace_quotes_is_independent_of_block_size(tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr(csv_pieces, "_BLOCK_BYTES", block_bytes)
    rng = random.Random(8)
    for _ in range(200):
        content = "".join(
            rng.choices(
                ["a", "₹", '"', '""', ",", "\n", "\r\n", "\r"], k=rng.randrange(150)
            )
        ).encode()
        (tmp_path / "1.csv").write_bytes(content)
        (quote_state,) = next(
            csv_pieces.trace_quotes(make_whole_file_split(tmp_path / "1.csv"))
        ).to_pylist()
        for start_state, starts_in_quotes in (("outside", False), ("inside", True)):
            assert quote_state[f"from_{start_state}"] == csv_pieces.ends_in_quotes(
                content, ",", starts_in_quotes
            )
            assert quote_state[
                f"records_from_{start_state}"
            ] == csv_pieces.count_records(content, ",", starts_in_quotes)
