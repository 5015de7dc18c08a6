"""Measure the overlap between export files to identify duplicate deliveries and redundant exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.operators.joins import join_lookup
from shelfscout.sources.csv_exports import file_name
from shelfscout.sources.scratch import checkpoint, materialize
from shelfscout.sources.tables import LISTING_COLUMNS

# Key each listing by two 60-bit integers from its SHA-256 digest to avoid shuffling its text.
_DIGEST_COLUMNS = ("high", "low")
_HEX_DIGITS = 15


def compute_file_overlap(records: DataFrame) -> DataFrame:
    """Return overlap statistics for each non-empty ``source_file``. Files are ordered by ``file_id``, then by path.

    A listing is identified by a record's eight raw values. Of a file's ``listing_count`` distinct listings,
    ``new_count`` appear in no earlier file and ``only_count`` in no other file. For a duplicate file, ``copy_of`` names
    the first file with the same set of listings, regardless of row order, column order, delimiter or compression.

    Files are not compared pairwise. Partial aggregation before each shuffle keeps heavily repeated listings cheap.
    """
    digest = F.sha2(F.to_json(F.struct(*LISTING_COLUMNS)), 256).alias("digest")
    digest_parts = [
        F.conv(F.substring("digest", 1 + _HEX_DIGITS * index, _HEX_DIGITS), 16, 10)
        .cast("bigint")
        .alias(name)
        for index, name in enumerate(_DIGEST_COLUMNS)
    ]
    grouped = records.select("file_id", "source_file", digest).groupBy(
        "file_id", "source_file", *digest_parts
    )
    file_listings = materialize(
        grouped.agg(F.count("*").alias("records")), "listings-by-file"
    )

    first_file = F.min(F.struct("file_id", "source_file"))["source_file"]
    listings = file_listings.groupBy(*_DIGEST_COLUMNS).agg(
        first_file.alias("source_file"), F.count("*").alias("files")
    )
    new_listing_counts = listings.groupBy("source_file").agg(
        F.count("*").alias("new_count"),
        F.count_if(F.col("files") == 1).alias("only_count"),
    )
    counts = F.sum("records").alias("record_count"), F.count("*").alias("listing_count")
    checksums = [F.bit_xor(name).alias(name) for name in _DIGEST_COLUMNS]
    files = checkpoint(
        file_listings.groupBy("file_id", "source_file").agg(*counts, *checksums)
    )
    with_original = join_lookup(
        files,
        files.groupBy(*_DIGEST_COLUMNS).agg(first_file.alias("original")),
        _DIGEST_COLUMNS,
    )
    copy_of = F.when(
        F.col("original") != F.col("source_file"), file_name("original")
    ).alias("copy_of")
    overlap = with_original.join(new_listing_counts, "source_file", "left").fillna(
        0, ["new_count", "only_count"]
    )
    return overlap.select(
        "source_file",
        "file_id",
        "record_count",
        "listing_count",
        "new_count",
        "only_count",
        copy_of,
    )
