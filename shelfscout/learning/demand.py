"""Forecast each product's daily gain in rating count, as a proxy for sales velocity."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscout.functions.times import MICROS_PER_DAY, micros_between, daily_rate
from shelfscout.learning.evaluation import Predictions, log_and_attach_metrics
from shelfscout.plans.feed import MIN_RATE_DAYS, get_valid_observations
from shelfscout.sources.scratch import materialize

# Exponential decay time constant: an observation's weight falls by a factor of e over this many days.
DECAY_DAYS = 7
# The fraction of a product's recent acceleration or deceleration that is expected to continue.
TREND_DAMPING = 0.5


def _daily_gain(start_col: str, end_col: str) -> Column:
    """Return ratings gained per day between two observations, or null if they are under ``MIN_RATE_DAYS`` apart."""
    elapsed_micros = micros_between(f"{start_col}.scraped_at", f"{end_col}.scraped_at")
    ratings_gained = F.col(f"{end_col}.rating_count") - F.col(
        f"{start_col}.rating_count"
    )
    return F.when(
        elapsed_micros >= MIN_RATE_DAYS * MICROS_PER_DAY,
        daily_rate(ratings_gained, elapsed_micros),
    )


def forecast_demand(
    snapshots: DataFrame, cutoff: datetime.datetime, horizon_days: int = 28
) -> Predictions:
    """Return (product_id, forecast_daily_gain, actual_daily_gain) for products with a week of history before ``cutoff``.

    The forecast is the slope of an exponentially weighted least-squares fit, plus a damped trend based on
    its difference from the overall slope. The fit needs only sums, so a product's observations are never
    collected or sorted. The actual gain is measured over the ``horizon_days`` after the cutoff.
    """
    horizon_end = cutoff + datetime.timedelta(days=horizon_days)
    observations = (
        get_valid_observations(snapshots.filter(F.col("scraped_at") < horizon_end))
        .filter("rating_count > 0")
        .select("product_id", "scraped_at", "snapshot_id", "rating_count")
        .distinct()
        .withColumn("day", micros_between(F.lit(cutoff), "scraped_at") / MICROS_PER_DAY)
        .withColumn(
            "weight", F.expr(f"CASE WHEN day < 0 THEN exp(day / {DECAY_DAYS}) END")
        )
    )
    observation_struct = "struct(scraped_at, snapshot_id, rating_count)"
    moment_terms = {
        "t": "day",
        "n": "rating_count",
        "tt": "day * day",
        "tn": "day * rating_count",
    }
    product_stats = observations.groupBy("product_id").agg(
        F.expr(f"min({observation_struct}) FILTER (WHERE day < 0) AS first"),
        F.expr(f"max({observation_struct}) FILTER (WHERE day < 0) AS last"),
        F.expr(f"max({observation_struct}) AS final"),
        *[
            F.expr(f"try_divide(sum(weight * {term}), sum(weight)) AS {name}")
            for name, term in moment_terms.items()
        ],
    )
    overall_slope = _daily_gain("first", "last")
    # If one observation dominates the weights, the time variance is too small to fit a slope; use the overall slope.
    recent_slope = F.coalesce(
        F.expr("CASE WHEN tt - t * t > 0.05 THEN (tn - t * n) / (tt - t * t) END"),
        overall_slope,
    )
    forecast = F.greatest(
        recent_slope + TREND_DAMPING * (recent_slope - overall_slope), F.lit(0.0)
    )
    predictions = product_stats.filter(overall_slope.isNotNull()).select(
        "product_id",
        forecast.alias("forecast_daily_gain"),
        _daily_gain("last", "final").alias("actual_daily_gain"),
    )
    predictions = materialize(predictions, "forecasts")
    metrics = predictions.selectExpr(
        "count(actual_daily_gain) AS products",
        "avg(abs(forecast_daily_gain - actual_daily_gain)) AS mean_absolute_error",
        "avg(abs(actual_daily_gain)) AS mean_absolute_gain",
    )
    return log_and_attach_metrics(
        "Demand forecast", predictions, metrics.first().asDict()
    )
