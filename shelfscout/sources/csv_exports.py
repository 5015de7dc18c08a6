"""Read and write CSV exports.

Spark's CSV source applies one schema by position to all files, and can't split a file that has
line breaks inside quotes. Landed exports differ in column order and can be very large, so
:class:`ExportFiles` splits them into byte ranges and parses each split using its own file's header.
"""

import fnmatch
import json
import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscout.session import with_arrow_batch_size, register_pickle_by_value
from shelfscout.sources import csv_pieces
from shelfscout.sources.files import Folder
from shelfscout.sources.landing_folder import (
    ENTRY_SCHEMA,
    LandingFolder,
    list_folder,
    list_folders,
)
from shelfscout.sources.scratch import checkpoint_with_metrics
from shelfscout.sources.tables import LISTING_COLUMNS, small_table

register_pickle_by_value(csv_pieces.__name__)
register_pickle_by_value(LandingFolder.__module__)

# Header names that map to top-level columns. Any others are kept in the ``other_columns`` map.
EXPORT_COLUMNS = (*LISTING_COLUMNS, "about_product", "img_link", "promo_badge")
RECORD_FIELDS = (
    f"source_file string, record_number bigint, {' string, '.join(EXPORT_COLUMNS)} string,"
    " other_columns map<string,string>"
)
# Field separator for each export glob pattern. Matching is case-insensitive and uses the first matching pattern.
SEPARATORS = {"*.csv": ",", "*.csv.gz": ",", "*.csv.zst": ",", "*.csv.bz2": ","}

# Options for reading and writing: standard quoting, with no whitespace trimming.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

MIN_SPLIT_BYTES = 2**20
MAX_SPLIT_BYTES = 64 * 2**20
LANDING_BATCH_BYTES = 2**20

# Statuses of a landed file, and the message text for each.
LOADED = "loaded"
IGNORED = "ignored"
DAMAGED = "damaged"
CHANGED = "changed"
WITHDRAWN = "withdrawn"
_STATUS_MESSAGES = {
    LOADED: "are loaded",
    IGNORED: "are no exports and aren't loaded",
    DAMAGED: "are damaged and aren't loaded",
    CHANGED: "have changed since they were loaded and aren't read again",
    WITHDRAWN: "are withdrawn, with all their records",
}
LISTING_SCHEMA = f"{ENTRY_SCHEMA}, separator string, compressed boolean, damage string, status string"

_MAX_NAMES_PER_MESSAGE = 20


def read_csv(
    spark: SparkSession, path: str, infer: bool = False, **options
) -> DataFrame:
    """Read CSV files that share one header. Columns are strings unless ``infer`` enables schema inference.

    Pass ``multiLine=False`` if no field contains a line break, so that Spark can split large files.
    """
    return spark.read.csv(
        path, **{**CSV_OPTIONS, "multiLine": True, "inferSchema": infer, **options}
    )


def land_exports(
    files_df: DataFrame, landing_root: str, environments: Sequence[str]
) -> None:
    """Write each (file_id, env, content) row as a file in ``{landing_root}/{env}``, from the executors."""
    spark = files_df.sparkSession
    for env in environments:
        Folder(spark, f"{landing_root}/{env}").create()
    output_df = files_df.filter(F.col("env").isin(*environments)).select(
        F.concat(F.lit(Folder(spark, landing_root).uri + "/"), "env").alias("folder"),
        F.concat(F.lit("export_"), "file_id", F.lit(".csv")).alias("name"),
        "content",
    )
    write_file_rows(output_df, csv_pieces.write_files)


def write_file_rows(files_df: DataFrame, write_fn: Callable) -> None:
    """Pass rows that each contain a whole file to ``write_fn`` on the executors, in small Arrow batches.

    A worker holds several copies of a batch, and Spark's default batches can contain thousands of files. Flushing each
    batch once it reaches ``LANDING_BATCH_BYTES`` makes memory usage scale with the largest file, not the file count.
    """
    written_df = with_arrow_batch_size(files_df, LANDING_BATCH_BYTES).mapInArrow(
        write_fn, "files bigint"
    )
    written_df.write.format("noop").mode("append").save()


def list_exports(
    spark: SparkSession, folders: Sequence[str], nested: bool = False
) -> DataFrame:
    """List the path, modification time and size of each distinct entry in ``folders``, without filtering by name.

    With ``nested``, subfolders are listed recursively, except those that hold incomplete uploads. The executors
    traverse the tree breadth-first, so the listing scales to any number of files.
    """
    uris = sorted({Folder(spark, folder).uri for folder in folders})
    if not nested or not uris:
        return small_table(
            spark, [entry for uri in uris for entry in list_folder(uri)], ENTRY_SCHEMA
        )
    level_dfs = []
    pending_df = small_table(spark, [(uri,) for uri in uris], "path string")
    pending_count = len(uris)
    while pending_count:
        partitioned_df = pending_df.repartition(
            min(pending_count, spark.sparkContext.defaultParallelism), "path"
        )
        entries_df = partitioned_df.mapInArrow(
            list_folders, f"{ENTRY_SCHEMA}, leads_on boolean"
        )
        level_df, (pending_count,) = checkpoint_with_metrics(
            entries_df, F.count_if("leads_on")
        )
        level_dfs.append(level_df.filter("NOT leads_on").drop("leads_on"))
        pending_df = level_df.filter("leads_on").select("path")
    return reduce(DataFrame.union, level_dfs).dropDuplicates(["path"])


def watch_exports(
    spark: SparkSession,
    folder: str,
    separators: Mapping[str, str] = SEPARATORS,
    settle_seconds: float = 0,
    nested: bool = False,
    **other_rules,
) -> DataFrame:
    """Stream the folder's full :func:`list_exports` result as one micro-batch whenever it or a read rule changes."""
    # Register the data source in a separate session so that its name doesn't leak into the caller's.
    session = spark.newSession()
    session.dataSource.register(LandingFolder)
    reader = session.readStream.format(LandingFolder.name()).options(
        settle_seconds=settle_seconds, nested=nested
    )
    return reader.load(
        folder=Folder(spark, folder).uri,
        rules=json.dumps([dict(separators), other_rules]),
    )


def file_name(path_col: str) -> Column:
    return F.substring_index(path_col, "/", -1)


def path_suffix(path_col: str, pattern: str) -> Column:
    """Return the file name preceded by as many parent folders as ``pattern`` contains."""
    return F.substring_index(path_col, "/", -1 - pattern.count("/"))


def separator_by_name(separators: Mapping[str, str]) -> Column:
    """Return a listed file's field separator. A pattern such as ``acme/*.csv`` also matches on the parent folder.

    The result is null for subfolders, dotfiles (such as incomplete uploads) and files that match no pattern.
    """
    if any(
        len(separator.encode()) != 1 or separator in '"\r\n'
        for separator in separators.values()
    ):
        raise ValueError(
            "A separator is one ASCII character other than a quote or a line end"
        )
    separator = F.when(
        F.col("length").isNull() | file_name("path").startswith("."),
        F.lit(None).cast("string"),
    )
    for pattern, character in separators.items():
        separator = separator.when(
            path_suffix("path", pattern).rlike(f"(?i)^{fnmatch.translate(pattern)}"),
            character,
        )
    return separator


def inspect_exports(entries_df: DataFrame, separators: Mapping[str, str]) -> DataFrame:
    """Extend :func:`list_exports` rows to ``LISTING_SCHEMA``, detecting exports by name and corruption by content."""
    return inspect_contents(
        entries_df.withColumn("separator", separator_by_name(separators))
    )


def inspect_contents(files_df: DataFrame) -> DataFrame:
    """Like :func:`inspect_exports`, for files that already have a ``separator``. Previous results are overwritten."""
    metadata_df = files_df.select("path", "modified_at", "length", "separator")
    schema = f"{ENTRY_SCHEMA}, separator string, compressed boolean, damage string"
    partitioned_df = metadata_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "path"
    )
    status = (
        F.when(F.isnull("separator"), IGNORED)
        .when(F.isnotnull("damage"), DAMAGED)
        .otherwise(LOADED)
    )
    return partitioned_df.mapInArrow(csv_pieces.inspect_files, schema).withColumn(
        "status", status
    )


class ExportFiles:
    """A snapshot of landed files, with their ``listing`` from :func:`inspect_exports` and ``counts`` by status."""

    def __init__(
        self, entries_df: DataFrame, separators: Mapping[str, str] | None = SEPARATORS
    ):
        """``entries_df`` comes from :func:`list_exports`. If ``separators`` is None, it must already be inspected."""
        self._cores = entries_df.sparkSession.sparkContext.defaultParallelism
        listing_df = (
            entries_df
            if separators is None
            else inspect_exports(entries_df, separators)
        )
        is_loaded = F.col("status") == LOADED
        loaded_bytes = F.when(is_loaded, F.col("length"))
        listing_hash = F.bit_xor(
            F.when(is_loaded, F.xxhash64("path", "length", "modified_at", "separator"))
        )
        count_exprs = [
            F.count_if(F.col("status") == status) for status in _STATUS_MESSAGES
        ]
        self.listing, (total_bytes, largest_bytes, digest, *counts) = (
            checkpoint_with_metrics(
                listing_df,
                F.sum(loaded_bytes),
                F.max(loaded_bytes),
                listing_hash,
                *count_exprs,
            )
        )
        self.counts = dict(zip(_STATUS_MESSAGES, counts, strict=True))
        self._files = self.listing.filter(is_loaded)
        self._total_bytes = total_bytes or 0
        self._largest_bytes = largest_bytes or 0
        self.fingerprint = f"{self._total_bytes}:{digest}"

    def describe(self, status: str) -> str:
        """Return a message with the number of files in ``status`` and a truncated list of their paths."""
        files = (
            self.listing.filter(F.col("status") == status)
            .orderBy("path")
            .take(_MAX_NAMES_PER_MESSAGE)
        )
        names = [
            f"{file.path} ({file.damage})" if file.damage else file.path
            for file in files
        ]
        overflow = ["..."] if self.counts[status] > len(names) else []
        return f"{self.counts[status]} landed files {_STATUS_MESSAGES[status]}: {', '.join(names + overflow)}"

    def accepted_records(self) -> DataFrame:
        return (
            self.records()
            .filter(F.col("rejected_record").isNull())
            .drop("rejected_record")
        )

    def records(self, split_bytes: int | None = None) -> DataFrame:
        """Return one row per record of the valid exports: its source position, export columns and ``other_columns``.

        A malformed record (wrong field count or unclosed quote) keeps only its raw text, in ``rejected_record``.
        ``record_number`` counts all records of a ``source_file`` from 1, regardless of how the file is split.
        ``file_id`` is the number before the file's extensions, if there is one.
        """
        # Aim for one split per core, clamped to avoid tiny splits and oversized tasks.
        split_bytes = split_bytes or min(
            max(self._total_bytes // self._cores, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES
        )
        max_tasks = max(self._cores, self._total_bytes // MAX_SPLIT_BYTES)
        num_tasks = min(math.ceil(self._total_bytes / split_bytes), max_tasks) or 1
        read_splits = partial(csv_pieces.read_pieces, known=EXPORT_COLUMNS)
        splits_df = self._pieces(split_bytes, num_tasks).repartition(num_tasks)
        records_df = splits_df.mapInArrow(
            read_splits, f"{RECORD_FIELDS}, rejected_record string"
        )
        file_id = F.regexp_extract(
            file_name("source_file"), r"(?:^|_)(-?\d+)(?:\.[A-Za-z]+)+$", 1
        )
        return records_df.select(
            F.nullif(file_id, F.lit("")).try_cast("bigint").alias("file_id"), "*"
        )

    def _pieces(self, split_bytes: int, num_tasks: int) -> DataFrame:
        """Return byte-range splits, each with the quote state at its first line and the number of preceding records.

        Compressed files are not splittable, so each becomes a single split that its task reads as a stream.
        """
        needs_split = (F.col("length") > split_bytes) & ~F.col("compressed")
        unsplit_df = self._files.filter(~needs_split).selectExpr(
            "path",
            "separator",
            "0L AS start",
            "bigint(NULL) AS end",
            "false AS starts_in_quotes",
        )
        unsplit_df = unsplit_df.withColumn("records_before", F.lit(0).cast("bigint"))
        if self._largest_bytes <= split_bytes:
            return unsplit_df
        start_offsets = F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(split_bytes))
        )
        ranges_df = self._files.filter(needs_split).withColumn("start", start_offsets)
        ranges_df = ranges_df.select(
            "path", "separator", "start", (F.col("start") + split_bytes).alias("end")
        )
        schema = (
            f"{ranges_df.schema.toDDL()}, from_outside boolean, from_inside boolean"
        )
        schema += ", records_from_outside bigint, records_from_inside bigint"
        transitions_df = ranges_df.repartition(num_tasks).mapInArrow(
            csv_pieces.trace_quotes, schema
        )

        # Each split either resets the quote state to a fixed value, preserves it or flips it. A split's initial
        # state is therefore the value from the last reset, flipped once for each flipping split since then.
        preceding = (
            Window.partitionBy("path")
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        flip_parity = (
            F.count_if(F.col("from_outside") & ~F.col("from_inside")).over(preceding)
            % 2
            == 1
        )
        reset_state = F.when(
            F.col("from_outside") == F.col("from_inside"),
            F.col("from_outside") != F.col("flipped"),
        )
        in_quotes = F.coalesce(
            F.last(reset_state, ignorenulls=True).over(preceding), F.lit(False)
        ) != F.col("flipped")
        splits_df = transitions_df.withColumn("flipped", flip_parity).withColumn(
            "starts_in_quotes", in_quotes
        )
        records_started = F.expr(
            "if(starts_in_quotes, records_from_inside, records_from_outside)"
        )
        data_records_before = F.greatest(
            F.sum(records_started).over(preceding) - 1, F.lit(0)
        )
        return unsplit_df.unionByName(
            splits_df.withColumn("records_before", data_records_before).select(
                unsplit_df.columns
            )
        )
