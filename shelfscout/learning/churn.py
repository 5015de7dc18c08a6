"""Predict which tracked listings will churn from their price, seller and stock history."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.times import MICROS_PER_DAY
from shelfscout.learning.evaluation import (
    Predictions,
    area_under_roc,
    is_held_out,
    log_and_attach_metrics,
)
from shelfscout.operators.timelines import Timeline, apply_over_timelines
from shelfscout.plans.feed import (
    DELISTED,
    OUT_OF_STOCK,
    PRODUCT_TIMELINE,
    parse_snapshots,
)
from shelfscout.sources.scratch import materialize

# Aggregates over a product's observations. Rates are shrunk towards 0 when there are few observations, and
# each log price change is capped at 0.5 so that one mistyped price isn't mistaken for volatility.
_ABS_LOG_PRICE_CHANGE = "abs(log_price - previous.log_price)"
_BEHAVIOUR_FEATURE_EXPRS = {
    "seller_switch_rate": "count_if(seller_id <> previous.seller_id) / (count(*) + 2)",
    "price_change_rate": f"count_if({_ABS_LOG_PRICE_CHANGE} > 0) / (count(*) + 2)",
    "price_move_size": f"coalesce(sum(if({_ABS_LOG_PRICE_CHANGE} > 0.5, 0.5, {_ABS_LOG_PRICE_CHANGE})), 0) / (count(*) + 2)",
    "out_of_stock_rate": f"count_if(status = '{OUT_OF_STOCK}') / (count(*) + 2)",
    "delisted_rate": f"count_if(status = '{DELISTED}') / (count(*) + 2)",
    "ends_delisted": f"double(max_by(status <=> '{DELISTED}', struct(scraped_at, snapshot_id)))",
    "mean_rating": "coalesce(avg(double(rating)) FILTER (WHERE rating > 0 AND rating <= 5), 4)",
    "log_looks": "ln(count(*))",
}
FEATURES = [*_BEHAVIOUR_FEATURE_EXPRS, "log_idle_days"]


def build_behaviour_features(snapshots: DataFrame) -> DataFrame:
    """Return one feature row per product in the feed. A missing ``scraped_at`` falls back to ``received_at``."""

    def aggregate_features(observations: DataFrame, timeline: Timeline) -> DataFrame:
        lagged = timeline.with_previous(
            observations.distinct(), "previous", "log_price", "seller_id"
        )
        features = [
            F.expr(f"{sql} AS {name}") for name, sql in _BEHAVIOUR_FEATURE_EXPRS.items()
        ]
        return lagged.groupBy("product_id").agg(
            *features, F.max("scraped_at").alias("last_seen")
        )

    observations = parse_snapshots(
        snapshots.filter("product_id IS NOT NULL")
    ).selectExpr(
        "product_id",
        "coalesce(scraped_at, received_at) AS scraped_at",
        "snapshot_id",
        "seller_id",
        "status",
        "rating",
        "ln(discounted_price_usd) AS log_price",
    )
    as_of_micros = snapshots.agg(F.unix_micros(F.max("received_at"))).scalar()
    idle_days = F.greatest(
        (as_of_micros - F.unix_micros("last_seen")) / MICROS_PER_DAY, F.lit(0)
    )
    products = apply_over_timelines(observations, PRODUCT_TIMELINE, aggregate_features)
    return products.withColumn("log_idle_days", F.log1p(idle_days)).drop("last_seen")


def churn_propensity(snapshots: DataFrame, outcomes: DataFrame) -> Predictions:
    """Return (product_id, held_out, churned, churn_probability) for every tracked product, using logistic regression."""
    labels = outcomes.filter("churned IN (0, 1)").select("product_id", "churned")
    products = (
        build_behaviour_features(snapshots)
        .join(labels, "product_id", "left")
        .withColumn("held_out", is_held_out())
    )
    products = materialize(products, "churn-features")
    products = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        products
    )

    training_set = products.filter("churned IS NOT NULL AND NOT held_out")
    training_count, churned_count = training_set.agg(
        F.count("*"), F.count_if(F.col("churned") == 1)
    ).first()
    if 0 < churned_count < training_count:
        model = LogisticRegression(
            labelCol="churned", regParam=0.01, maxIter=30, tol=1e-4
        ).fit(training_set)
        scored = model.transform(products).withColumn(
            "churn_probability", vector_to_array("probability")[1]
        )
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed churn rate.
        scored = products.withColumn(
            "churn_probability", F.lit((churned_count + 1) / (training_count + 2))
        )
    predictions = scored.select(
        "product_id", "held_out", "churned", "churn_probability"
    )

    holdout_set = predictions.filter("held_out AND churned IS NOT NULL")
    metrics = holdout_set.selectExpr(
        "count(*) AS products",
        "avg(churned) AS churn_rate",
        "avg(churn_probability) AS mean_probability",
    ).first()
    auc = area_under_roc(holdout_set, "churn_probability", "churned")
    return log_and_attach_metrics(
        "Churn model", predictions, {**metrics.asDict(), "area_under_roc": auc}
    )
