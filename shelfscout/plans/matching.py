"""Product matching: near-duplicate detection, variant grouping and embedding similarity search."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.text import extract_ascii_words, text_digest, normalize_name
from shelfscout.operators.components import connected_components
from shelfscout.operators.joins import join_lookup
from shelfscout.operators.neighbours import (
    find_approximate_neighbours,
    find_exact_neighbours,
    is_valid_vector,
)
from shelfscout.operators.similar_sets import find_similar_pairs
from shelfscout.sources.scratch import materialize

EMBEDDING_SIZE = 32


def find_near_duplicate_names(
    staged: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find all product pairs whose titles share at least ``threshold`` of their words, ignoring order and case."""
    titles = staged.filter(
        "product_id IS NOT NULL AND product_name IS NOT NULL"
    ).select(
        F.col("product_id").alias("id"),
        extract_ascii_words("product_name").alias("words"),
    )
    return find_similar_pairs(titles, threshold).withColumnsRenamed(
        {"id_a": "product_id_a", "id_b": "product_id_b"}
    )


def group_variant_families(raw: DataFrame) -> DataFrame:
    """Group products into families: the connected components of products linked by a shared title or image.

    ``family_id`` is the lowest product id in the family. Products that share a title or image are linked to the
    lowest id among them rather than pairwise, so a placeholder image adds only one edge per product.
    """
    match_keys = materialize(_extract_match_keys(raw), "traits")
    non_null_keys = match_keys.filter("trait IS NOT NULL")
    id_ranges = non_null_keys.groupBy("trait").agg(
        F.min("product_id").alias("a"), F.max("product_id").alias("last")
    )
    edges = join_lookup(
        non_null_keys, id_ranges.filter("a <> last").drop("last"), ["trait"]
    ).selectExpr("a", "product_id AS b")
    members = materialize(connected_components(edges), "members")

    families = members.groupBy("component").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    product_families = join_lookup(members, families, ["component"]).withColumnRenamed(
        "node", "product_id"
    )
    return (
        match_keys.select("product_id")
        .distinct()
        .join(product_families, "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(lowest, product_id) AS family_id",
            "coalesce(size, 1) AS family_size",
        )
    )


def _extract_match_keys(raw: DataFrame) -> DataFrame:
    """Return (product_id, trait) with a hashed match key per product title and image link. Empty values give a null key."""
    distinct_listings = (
        raw.filter("product_id IS NOT NULL")
        .select("product_id", "product_name", "img_link")
        .distinct()
    )
    texts = F.posexplode(F.array(normalize_name("product_name"), "img_link")).alias(
        "kind", "text"
    )
    match_key = F.when(
        F.col("text") != "", text_digest(F.concat_ws(":", "kind", "text"))
    )
    return distinct_listings.select("product_id", texts).select(
        "product_id", match_key.alias("trait")
    )


def _select_valid_embeddings(
    df: DataFrame, id_col: str, embedding_size: int
) -> DataFrame:
    return df.filter(is_valid_vector("embedding", embedding_size)).selectExpr(
        f"{id_col} AS id", "embedding AS vector"
    )


def semantic_search(
    report: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    embedding_size: int = EMBEDDING_SIZE,
) -> DataFrame:
    """Find each query's exact ``count`` nearest report products by embedding, with their flag and sale price."""
    products = report.selectExpr(
        "product_id AS id", "business_action_flag", "discounted_price"
    )
    corpus = _select_valid_embeddings(vectors, "product_id", embedding_size).join(
        products, "id"
    )
    return find_exact_neighbours(
        corpus, _select_valid_embeddings(queries, "query_id", embedding_size), count
    ).selectExpr(
        "query_id",
        "rank AS result_rank",
        "id AS product_id",
        "similarity",
        "business_action_flag",
        "discounted_price",
    )


def similar_products(
    vectors: DataFrame, count: int = 5, embedding_size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Find the ``count`` approximate nearest neighbours of each product with a valid embedding, excluding itself."""
    return find_approximate_neighbours(
        _select_valid_embeddings(vectors, "product_id", embedding_size), count
    ).selectExpr(
        "id AS product_id",
        "rank AS neighbour_rank",
        "neighbour AS neighbour_id",
        "similarity",
    )
