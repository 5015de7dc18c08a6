"""Queries that run each corpus operator on a full input table, given a SparkSession and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscout.llm import (
    bpe,
    language_model,
    main_text,
    mixing,
    quality,
    substrings,
    token_counts,
    url_filter,
)
from shelfscout.llm.approximate_search import approximate_top_k
from shelfscout.llm.fill_in_middle import fill_in_middle, restore_original_text
from shelfscout.llm.filter_audit import (
    audit_filters,
    count_words_and_capitals,
    find_exact_duplicates,
)
from shelfscout.llm.near_duplicates import find_near_duplicates
from shelfscout.llm.rows import count_words
from shelfscout.llm.url_filter import ALLOW, BLOCK, Rule
from shelfscout.llm.vector_search import top_k_by_inner_product
from shelfscout.sources.scratch import materialize
from shelfscout.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "labels": "doc_id bigint, quality int, toxic int",
}

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (3, 1, 2)
TOTAL_EPOCHS = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_word_vocabulary() -> bpe.BpeVocabulary:
    return bpe.BpeVocabulary(get_tokenizer_path("word_bpe_49k.json"))


def compute_sizes_and_mix_plan(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each document's word count and the source mixing plan for ``SOURCE_WEIGHTS``."""
    doc_sizes = materialize(
        docs.select("doc_id", "source", count_words("text").alias("size")), "sizes"
    )
    return doc_sizes, mixing.plan_mix(
        doc_sizes,
        mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        TOTAL_EPOCHS,
        MAX_EPOCHS,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on the rule-labelled URLs."""
    verdicts = url_filter.filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each paragraph. A document without text yields one row with a null paragraph."""
    counter = token_counts.TokenCounter(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    doc_counts = token_counts.count_tokens_by_separator(
        read_table(spark, data_dir, "documents"), counter
    )
    paragraphs = doc_counts.select(
        "doc_id",
        F.col("n_tokens").alias("doc_tokens"),
        F.posexplode_outer("sections").alias("paragraph", "span"),
    )
    counts = [
        F.coalesce(f"span.{name}", F.lit(0)).alias(name)
        for name in ("n_tokens", "n_crossing")
    ]
    offsets = [F.col(f"span.{name}").alias(f"{name}_char") for name in ("start", "end")]
    return paragraphs.select("doc_id", "paragraph", *offsets, *counts, "doc_tokens")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    metrics = quality.compute_quality_metrics(
        read_table(spark, data_dir, "documents")
    ).select("doc_id", *quality.GROUP_COLUMNS, *quality.METRIC_COLUMNS)
    materialized_metrics = materialize(metrics, "measures")
    verdicts = quality.apply_quality_thresholds(
        materialized_metrics, quality.fit_thresholds(materialized_metrics)
    )
    return verdicts.select(
        "doc_id",
        *quality.METRIC_COLUMNS[:5],
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words removed from each document as repeated passages, and a hash of the remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a language model trained on 6/7 of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = language_model.train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    scored = language_model.score_documents(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    copy_counts = mixing.count_copies(
        *compute_sizes_and_mix_plan(read_table(spark, data_dir, "documents"))
    )
    return copy_counts.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    tokenized = bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), load_word_vocabulary()
    )
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded_text")).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, with embeddings quantized to 1/64."""
    quantized = F.transform(
        "embedding",
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 64)),
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return top_k_by_inner_product(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = main_text.extract_main_text(pages, main_text.fit_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th vector, using a hashing index."""
    vectors = read_table(spark, data_dir, "embeddings")
    return approximate_top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit five filters per language in every order: length, repetition, uppercase, symbols and exact duplicates."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    features = {
        "n_chars": F.length("text"),
        "has_symbols": F.col("text").rlike("[#$%&*|]"),
    }
    metrics = materialize(
        count_words_and_capitals(docs).withColumns(features).drop("text"), "measures"
    )
    failures = {
        "A": metrics.filter("n_words < 100"),
        "B": metrics.filter("100 * n_distinct_words < 80 * n_words"),
        "C": metrics.filter("10 * n_capitals > n_chars"),
        "D": metrics.filter("has_symbols"),
        "E": find_exact_duplicates(docs),
    }
    labelled = {
        "good": labels.filter("quality = 1"),
        "toxic": labels.filter("toxic = 1"),
    }
    return audit_filters(metrics, failures, F.col("lang"), labelled)


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points and hashes of the transformed and restored text."""
    infilled = fill_in_middle(read_table(spark, data_dir, "documents"))
    return infilled.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        _sha256(F.col("output")).alias("output_sha256"),
        _sha256(restore_original_text(F.col("output"), F.col("form"))).alias(
            "restored_sha256"
        ),
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
