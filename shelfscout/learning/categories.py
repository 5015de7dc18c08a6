"""Predict a category from product text, so that uncategorised products get meaningful benchmarks.

The model is a noisy-or classifier stored as a (word, category, weight) table. A word's weight measures
how much less often products with that word fall *outside* the category than products in general.
Uninformative words are pruned, so the table stays sparse for any number of words and categories.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.text import extract_unicode_words
from shelfscout.learning.evaluation import (
    Predictions,
    is_held_out,
    log_and_attach_metrics,
)
from shelfscout.operators.best_rows import first_row_per_group
from shelfscout.operators.joins import join_lookup, join_salted
from shelfscout.plans.staging import DEFAULT_CATEGORY
from shelfscout.sources.scratch import checkpoint, materialize

MIN_WEIGHT = 0.1
_IS_TRAINING = "known_category IS NOT NULL AND NOT held_out"


def predict_category(staged: DataFrame, raw: DataFrame) -> Predictions:
    """Return (product_id, held_out, known_category, predicted_category) for held-out and uncategorised products.

    The model is trained on each product's title and all the descriptions in its ``raw`` rows.
    """
    known_category = F.when(
        ~F.col("primary_category").isin(DEFAULT_CATEGORY, ""), F.col("primary_category")
    )
    products = staged.filter("product_id IS NOT NULL").select(
        "product_id",
        is_held_out().alias("held_out"),
        known_category.alias("known_category"),
        "product_name",
    )
    tokens = _tokenize_products(products, raw)
    category_sizes = checkpoint(
        products.filter(_IS_TRAINING)
        .groupBy("known_category")
        .agg(F.count("*").alias("size"))
    )
    majority_category_expr = F.min_by(
        "known_category", F.struct(-F.col("size"), "known_category")
    )
    training_count, majority_category = category_sizes.agg(
        F.sum("size"), majority_category_expr
    ).first()

    word_weights = _compute_word_weights(
        tokens.filter(_IS_TRAINING), category_sizes, training_count or 0
    )
    # Round the scores so that floating-point summation order can't decide a tie.
    category_scores = (
        join_lookup(tokens.filter(f"NOT ({_IS_TRAINING})"), word_weights, ["word"])
        .groupBy("product_id", "category")
        .agg(F.round(F.sum(F.col("share") * F.col("weight")), 9).alias("votes"))
    )
    predictions = (
        products.filter(f"NOT ({_IS_TRAINING})")
        .join(
            first_row_per_group(
                category_scores, ["product_id"], ["votes DESC", "category"]
            ),
            "product_id",
            "left",
        )
        .withColumn(
            "predicted_category", F.coalesce("category", F.lit(majority_category))
        )
        .select("product_id", "held_out", "known_category", "predicted_category")
    )
    predictions = materialize(predictions, "categories")
    metrics = predictions.selectExpr(
        "count(known_category) AS products",
        "avg(double(predicted_category = known_category)) AS accuracy",
    )
    return log_and_attach_metrics(
        "Category model", predictions, metrics.first().asDict()
    )


def _tokenize_products(products: DataFrame, raw: DataFrame) -> DataFrame:
    """Return one row per distinct word per text. ``share`` is 1 for a title and 1/n for each of n descriptions."""
    descriptions = (
        raw.select("product_id", F.col("about_product").alias("text"))
        .dropna()
        .distinct()
    )
    descriptions = materialize(descriptions, "descriptions")
    description_counts = products.drop("product_name").join(
        descriptions.groupBy("product_id").count(), "product_id"
    )
    columns = ["product_id", "held_out", "known_category"]
    texts = join_salted(descriptions, description_counts, ["product_id"]).selectExpr(
        *columns, "1 / count AS share", "text"
    )
    texts = texts.union(products.selectExpr(*columns, "1D", "product_name"))
    return texts.select(
        *columns,
        "share",
        F.explode(F.array_distinct(extract_unicode_words("text"))).alias("word"),
    )


def _compute_word_weights(
    tokens: DataFrame, category_sizes: DataFrame, training_count: int
) -> DataFrame:
    """Return (word, category, weight) rows that reach ``MIN_WEIGHT``, which allows at most ten categories per word."""
    counts = materialize(
        tokens.groupBy("word", "known_category").agg(F.sum("share").alias("inside")),
        "word-counts",
    )
    totals = counts.groupBy("word").agg(F.sum("inside").alias("total"))
    # Smooth the denominator by 2 to avoid overconfident weights for words seen only once or twice.
    weight = F.expr(
        f"ln((1 - size / ({training_count} + 2)) / (1 - inside / (total + 2)))"
    )
    return (
        join_lookup(counts, category_sizes, ["known_category"])
        .join(totals, "word")
        .select(
            "word", F.col("known_category").alias("category"), weight.alias("weight")
        )
        .filter(F.col("weight") >= MIN_WEIGHT)
    )
