"""Embed noisy product text using latent semantic analysis trained on the catalogue itself.

Words that co-occur in listings get similar vectors, so a search also finds products that use
related words. The leading singular vectors of the TF-IDF matrix come from subspace iteration (Halko,
Martinsson and Tropp, 2011): a few passes over all texts, in which only word vectors are shuffled.
Feature hashing keeps the model small without dropping any word from the vocabulary.
"""

from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.text import extract_unicode_words
from shelfscout.learning import text_kernels
from shelfscout.operators.best_rows import top_n_per_group
from shelfscout.operators.joins import join_lookup
from shelfscout.operators.neighbours import find_exact_neighbours, is_valid_vector
from shelfscout.plans.staging import stage_products
from shelfscout.session import register_pickle_by_value
from shelfscout.sources.scratch import materialize

register_pickle_by_value(text_kernels.__name__)

# FEATURES and DIMENSIONS limit the model, which is sent to every task, to 16 MB.
FEATURES = 2**15
DIMENSIONS = 128
FIT_ITERATIONS = 2
# Split evenly among the products containing a query word. A unique match outweighs any cosine similarity.
KEYWORD_BOOST = 2.0


@dataclass(frozen=True)
class TextModel:
    """An IDF weight (``rarity``) and a vector for each hashed feature. Both are zero for features unseen in training."""

    rarity: np.ndarray
    vectors: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, dimensions: int = DIMENSIONS) -> Self:
        """Fit the model on the space-separated ``words`` column."""
        texts = texts.select(_hash_features())
        doc_features = texts.select(
            F.explode(F.array_distinct("features")).alias("feature")
        )
        doc_freq = doc_features.groupBy("feature").count().toArrow()
        idf = np.zeros(FEATURES, np.float32)
        idf[doc_freq["feature"].to_numpy()] = np.log(
            (texts.count() + 1) / doc_freq["count"].to_numpy()
        )

        model = cls(
            idf,
            np.random.default_rng(0).standard_normal(
                (FEATURES, dimensions), np.float32
            ),
        )
        for _ in range(FIT_ITERATIONS if len(doc_freq) else 0):
            model = model._refined(texts)
        return model

    def _refined(self, texts: DataFrame) -> Self:
        """Run one subspace iteration: multiply the vectors by the word co-occurrence matrix, then orthonormalize."""
        kernel = partial(text_kernels.pull_together, **vars(self))
        partial_sums = texts.mapInArrow(kernel, "word bigint, vector array<double>")
        vector_sum = vector_to_array(Summarizer.sum(array_to_vector("vector")))
        word_sums = (
            partial_sums.groupBy("word")
            .agg(vector_sum.alias("vector"))
            .toArrow()
            .sort_by("word")
        )

        word_matrix = (
            pc.list_flatten(word_sums["vector"]).to_numpy().reshape(len(word_sums), -1)
        )
        basis = np.linalg.qr(word_matrix).Q
        # If there are fewer active features than dimensions, the remaining dimensions stay 0.
        vectors = np.zeros_like(self.vectors)
        vectors[word_sums["word"].to_numpy(), : basis.shape[1]] = basis
        return replace(self, vectors=vectors)

    def embed(self, texts: DataFrame) -> DataFrame:
        """Replace the ``words`` column with a unit-length ``embedding``, or a zero vector if no word is known."""
        kernel = partial(text_kernels.embed, **vars(self))
        passthrough = texts.drop("words")
        hashed = texts.select(*passthrough.columns, _hash_features())
        return hashed.mapInArrow(
            kernel, f"{passthrough.schema.toDDL()}, embedding array<float>"
        )


def _split_words() -> Column:
    return F.array_remove(F.split("words", " "), "")


def _hash_features() -> Column:
    return F.transform(
        _split_words(), lambda word: F.pmod(F.hash(word), F.lit(FEATURES))
    ).alias("features")


def build_product_texts(raw: DataFrame) -> DataFrame:
    """(product_id, product_name, words) from each product's best row. Title words count twice."""
    products = stage_products(raw, keep=["about_product"]).filter(
        "product_id IS NOT NULL"
    )
    title = F.concat_ws(" ", extract_unicode_words("product_name"))
    words = F.concat_ws(
        " ", F.array_repeat(title, 2), extract_unicode_words("about_product")
    )
    return materialize(
        products.select("product_id", "product_name", words.alias("words")), "texts"
    )


def embed_descriptions(raw: DataFrame) -> DataFrame:
    """Return (product_id, embedding) for every product, computed from its full title and description."""
    texts = build_product_texts(raw).drop("product_name")
    return TextModel.fit(texts).embed(texts)


def search_by_text(raw: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products for each (query_id, query_text) by hybrid search, with no external model.

    A low-dimensional embedding captures a topic but not a brand or model number, so products are ranked by
    ``similarity`` plus a boost for each matching query word, larger for rarer words. Every keyword match is scored.
    Boosts are never negative, so of the other products only the ``count`` nearest neighbours can reach the results.
    """
    texts = build_product_texts(raw).withColumnRenamed("product_id", "id")
    model = TextModel.fit(texts)

    def build_vectors(df: DataFrame) -> DataFrame:
        valid_embeddings = model.embed(df).filter(
            is_valid_vector("embedding", DIMENSIONS)
        )
        return materialize(
            valid_embeddings.withColumnRenamed("embedding", "vector"), "vectors"
        )

    query_texts = queries.select(
        F.col("query_id").alias("id"),
        F.concat_ws(" ", extract_unicode_words("query_text")).alias("words"),
    )
    product_vectors = build_vectors(texts)
    query_vectors = build_vectors(query_texts)
    neighbours = find_exact_neighbours(product_vectors, query_vectors, count).select(
        "query_id", "id", F.lit(0.0).alias("bonus")
    )
    candidates = (
        neighbours.union(_compute_keyword_boosts(texts, query_texts))
        .groupBy("query_id", "id")
        .max("bonus")
    )
    # Join products first, so each product vector is shuffled once rather than once per query.
    pairs = candidates.toDF("query_id", "id", "bonus").join(product_vectors, "id")
    cosine = F.expr(
        "round(aggregate(zip_with(vector, question, (a, b) -> double(a) * b), 0D, (a, b) -> a + b), 6)"
    )
    scored = pairs.join(
        query_vectors.toDF("query_id", "question"), "query_id"
    ).withColumn("similarity", cosine)
    top_results = top_n_per_group(
        scored, ["query_id"], ["similarity + bonus DESC", "id"], count, "rank"
    )
    return top_results.selectExpr(
        "query_id",
        "rank AS result_rank",
        "id AS product_id",
        "product_name",
        "similarity",
    )


def _compute_keyword_boosts(texts: DataFrame, query_texts: DataFrame) -> DataFrame:
    """Return (query_id, id, bonus) for every product that contains at least one word of a query."""
    word = F.explode(F.array_distinct(_split_words())).alias("word")
    query_words = query_texts.select(F.col("id").alias("query_id"), word)
    postings = materialize(
        join_lookup(
            texts.select("id", word), query_words.select("word").distinct(), ["word"]
        ),
        "matches",
    )
    # Decimal sums don't depend on summation order, so products matching the same words tie exactly.
    word_boosts = postings.groupBy("word").agg(
        (KEYWORD_BOOST / F.count("*")).cast("decimal(18,17)").alias("share")
    )
    matches = join_lookup(postings, query_words.join(word_boosts, "word"), ["word"])
    return matches.groupBy("query_id", "id").agg(
        F.sum("share").cast("double").alias("bonus")
    )
