"""Holdout split and evaluation metrics for the models."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

_SCORE_BINS = 10_000


@dataclass(frozen=True)
class Predictions:
    """A model's predictions and its metrics on held-out data (None where there was no data to evaluate)."""

    rows: DataFrame
    quality: dict[str, float | None]


def is_held_out() -> Column:
    """Flag products whose id ends in a digit as held out from training. The split is deterministic across runs."""
    return F.col("product_id").rlike(r"[0-9]\z")


def log_and_attach_metrics(
    model_name: str, predictions: DataFrame, metrics: dict[str, float | None]
) -> Predictions:
    """Log a model's evaluation metrics and return them with its predictions."""
    logger.info("%s on held-out data: %s", model_name, metrics)
    return Predictions(predictions, metrics)


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return ROC AUC, the probability that a positive row outscores a negative one. Scores in [0, 1] use 10,000 bins."""
    score_bins = df.filter(F.col(label_col).isNotNull()).groupBy(
        F.floor(F.col(score_col) * _SCORE_BINS)
    )
    u_statistic = positives = negatives = 0
    for _, bin_positives, bin_count in sorted(
        score_bins.agg(F.sum(label_col), F.count("*")).collect()
    ):
        u_statistic += bin_positives * (negatives + (bin_count - bin_positives) / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_count - bin_positives
    return u_statistic / (positives * negatives) if positives and negatives else None
