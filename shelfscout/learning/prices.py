"""Estimate a product's fair price from similar products, as a finer benchmark than the category mean."""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.text import extract_unicode_words
from shelfscout.learning.evaluation import (
    Predictions,
    is_held_out,
    log_and_attach_metrics,
)
from shelfscout.sources.scratch import materialize

# Words and categories are hashed into this many features, so no term is dropped.
TERM_FEATURES = 2**16
# L2 penalty as a pseudo-count: the number of typically priced products that would offset one feature's evidence.
RIDGE_PENALTY = 3.0


def predict_fair_price(staged: DataFrame) -> Predictions:
    """Return (product_id, held_out, discounted_price_usd, fair_price, price_ratio) for products with a sale price.

    Fits a ridge regression of log price on title words, categories, rating and rating count.
    Price effects are multiplicative, so each word scales the fair price by its own factor.
    """
    products = materialize(_build_features(staged), "price-features")
    training_set = products.filter("NOT held_out")
    price_stats = training_set.agg(
        F.min("log_price"), F.approx_percentile("log_price", 0.5), F.max("log_price")
    )
    min_log_price, median_log_price, max_log_price = (
        F.lit(value).cast("double") for value in price_stats.first()
    )
    if training_set.filter(F.col("log_price") > min_log_price).isEmpty():
        scored = products.withColumn("prediction", min_log_price)
    else:
        scored = _with_predictions(products)

    # Clip predictions to the price range of the training set.
    fair_price = F.exp(F.least(F.greatest("prediction", min_log_price), max_log_price))
    predictions = scored.select(
        "product_id", "held_out", "discounted_price_usd", fair_price.alias("fair_price")
    )
    predictions = materialize(
        predictions.withColumn(
            "price_ratio", F.expr("discounted_price_usd / fair_price")
        ),
        "fair-prices",
    )
    metrics = predictions.filter("held_out").agg(
        F.count("*").alias("products"),
        F.avg(F.abs(F.ln("price_ratio"))).alias("mean_absolute_log_error"),
        F.avg(F.abs(F.ln("discounted_price_usd") - median_log_price)).alias(
            "median_price_log_error"
        ),
    )
    return log_and_attach_metrics(
        "Fair price model", predictions, metrics.first().asDict()
    )


def _build_features(staged: DataFrame) -> DataFrame:
    # Prefix categories with "|" so they don't collide with identical title words.
    category = F.concat(F.lit("|"), "primary_category")
    categories = F.array(category, F.concat_ws("|", category, "sub_category"))
    return staged.filter("product_id IS NOT NULL AND discounted_price_usd > 0").select(
        "product_id",
        is_held_out().alias("held_out"),
        "discounted_price_usd",
        F.ln("discounted_price_usd").alias("log_price"),
        F.array_union(
            categories, F.coalesce(extract_unicode_words("product_name"), F.array())
        ).alias("terms"),
        F.expr("double(least(greatest(rating, 0), 5)) AS stars"),
        F.expr("log1p(greatest(rating_count, 0)) AS log_ratings"),
    )


def _with_predictions(products: DataFrame) -> DataFrame:
    """Add a ``prediction`` column for ``log_price``, training only on products that aren't held out."""
    hasher = HashingTF(
        inputCol="terms", outputCol="has_term", numFeatures=TERM_FEATURES, binary=True
    )
    assembler = VectorAssembler(
        inputCols=["has_term", "stars", "log_ratings"], outputCol="features"
    )
    assembled = assembler.transform(hasher.transform(products))
    # Drop the feature name metadata, which would otherwise be serialized in every iteration.
    encoded = materialize(
        assembled.drop("terms", "has_term").withMetadata("features", {}),
        "price-vectors",
    )
    training_set = encoded.filter("NOT held_out")
    # Without standardization, the penalty shrinks rare words' weights towards zero and barely affects common words.
    ridge_params = {
        "regParam": RIDGE_PENALTY / training_set.count(),
        "standardization": False,
    }
    regression = LinearRegression(
        labelCol="log_price", solver="l-bfgs", maxIter=30, tol=1e-4, **ridge_params
    )
    return regression.fit(training_set).transform(encoded)
