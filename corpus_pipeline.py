"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the output of the previous stage. All but the last return
the columns of ``documents``. Each stage's output is written as Parquet to the shared folder and read back, so
losing an executor never requires recomputing more than part of one stage.

The first stage filters out null and empty texts, although later stages also accept them. All stages process whole
texts of any length. Among duplicate documents or passages, the one with the smallest id is kept. The two
deduplication stages drop rows with a null id and treat rows with the same id as one. Extra columns pass through
unchanged regardless of name, except for the three that the last stage adds. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.llm.bpe import encode_and_decode
from shelfscout.llm.mixing import resample_documents
from shelfscout.llm.near_duplicates import drop_near_duplicates
from shelfscout.llm.quality import filter_by_quality
from shelfscout.llm.queries import (
    read_table,
    compute_sizes_and_mix_plan,
    load_word_vocabulary,
)
from shelfscout.llm.rows import restore_columns, set_aside
from shelfscout.llm.substrings import remove_repeated_passages
from shelfscout.session import ARROW_BATCH_SETTING, with_arrow_batch_size
from shelfscout.sources.scratch import scratch_folder

ARROW_BATCH_BYTES = 8 * 2**20


def with_arrow_batch_limit(docs: DataFrame) -> DataFrame:
    """Return ``docs`` in a session that limits Arrow batches to a few megabytes, unless a size is already configured.

    Each batch is held off-heap in the JVM and again in the Python worker, and Spark's default suits numeric rows.
    Stages are evaluated lazily on write, so the setting is applied to a copy of the caller's session bound to the result.
    """
    if docs.sparkSession.conf.get(ARROW_BATCH_SETTING, None) is not None:
        return docs
    return with_arrow_batch_size(docs, ARROW_BATCH_BYTES)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the thresholds for their language and source."""
    return filter_by_quality(with_arrow_batch_limit(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(with_arrow_batch_limit(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, update ``n_chars``, and drop fully duplicated documents."""
    deduplicated_df = remove_repeated_passages(
        set_aside(
            with_arrow_batch_limit(docs),
            doc_id=F.col("doc_id"),
            text=F.col("text"),
            n_chars=F.col("n_chars"),
        )
    )
    is_unchanged = F.col("n_removed") == 0
    remaining_df = deduplicated_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return restore_columns(remaining_df, docs, text="text", n_chars=n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their id."""
    _, mix_plan = compute_sizes_and_mix_plan(docs)
    return resample_documents(docs, mix_plan)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a SHA-256 hash of the decoded text."""
    encoded_df = encode_and_decode(
        set_aside(with_arrow_batch_limit(docs), text=F.col("text")),
        load_word_vocabulary(),
    )
    derived_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": F.sha2("decoded_text", 256),
    }
    return restore_columns(
        encoded_df, docs, token_ids="token_ids", **derived_columns
    ).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        output_dir = scratch_folder(spark, name)
        result_df.write.parquet(output_dir)
        docs = spark.read.schema(result_df.schema).parquet(output_dir)
    return docs
