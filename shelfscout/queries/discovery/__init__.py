"""Catalogue discovery queries: near-duplicate detection, variants, similarity search, clustering and prediction."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfscout.learning import categories, churn, demand, embeddings, prices, segments
from shelfscout.plans import matching, sourcing
from shelfscout.plans.marts import dim_products
from shelfscout.queries import inputs
from shelfscout.sources.scratch import materialize
from shelfscout.sources.tables import read_table

# Hold out the last four weeks of the twelve-week feed to evaluate the forecast.
FORECAST_CUTOFF = datetime.datetime(2025, 3, 3, tzinfo=datetime.UTC)


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all product pairs whose titles share at least 80% of their words."""
    return matching.find_near_duplicate_names(
        inputs.load_staged_products(spark, data_dir)
    )


def variant_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product IDs into variant families, linked directly or transitively by title or image."""
    return matching.group_variant_families(inputs.raw_listings(spark, data_dir))


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's ten nearest report products by description embedding, with flag and price."""
    vectors, queries = (
        read_table(spark, data_dir, name)
        for name in ("product_vectors", "vector_queries")
    )
    return matching.semantic_search(
        inputs.load_report(spark, data_dir, names=False), vectors, queries
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five approximate nearest neighbours of each product that has a description embedding."""
    return matching.similar_products(read_table(spark, data_dir, "product_vectors"))


def embed_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each product, trained on the catalogue's titles and descriptions."""
    return embeddings.embed_descriptions(inputs.raw_listings(spark, data_dir))


def search_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest products for each text query, using embeddings trained on the catalogue."""
    queries = read_table(spark, data_dir, "vector_queries")
    return embeddings.search_by_text(inputs.raw_listings(spark, data_dir), queries)


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into five segments by rating, volume and price."""
    return segments.product_clusters(inputs.load_staged_products(spark, data_dir))


def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each tracked listing's churn probability and log metrics on held-out products."""
    outcomes = read_table(spark, data_dir, "listing_outcomes")
    return churn.churn_propensity(inputs.read_snapshots(spark, data_dir), outcomes).rows


def margin_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritize snipes and gems for purchase by margin multiplied by churn probability."""
    return sourcing.margin_at_risk(
        inputs.load_report(spark, data_dir, names=False),
        churn_propensity(spark, data_dir),
    )


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked product's forecast and actual ratings per day over four weeks, and log the error."""
    return demand.forecast_demand(
        inputs.read_snapshots(spark, data_dir), FORECAST_CUTOFF
    ).rows


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorised and held-out products, and log the holdout accuracy."""
    staged = materialize(
        dim_products(inputs.load_staged_products(spark, data_dir)), "staged"
    )
    return categories.predict_category(
        staged, inputs.raw_listings(spark, data_dir)
    ).rows


def predict_fair_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's predicted fair price and current price, and log the holdout error."""
    return prices.predict_fair_price(inputs.load_staged_products(spark, data_dir)).rows
