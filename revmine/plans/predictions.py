"""Star predictions from the leanings of users and businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import tables

DAMPING = 10.0  # ratings of the mean that every user and business is given beforehand


def _leaning(rated: DataFrame, key: str, rest: F.Column, name: str) -> DataFrame:
    """How far a key's ratings lie from what is expected without it, damped for few ratings."""
    return rated.groupBy(key).agg((F.sum(rest) / (F.count(F.lit(1)) + DAMPING)).alias(name))


def star_predictions(spark: SparkSession, data_dir: str, cutoff: str = "2021-01-01 00:00:00",
                     report_path: str | None = None) -> DataFrame:
    """Stars that users gave businesses from ``cutoff`` (UTC) on, and what earlier reviews predict.

    A prediction is the mean of all earlier stars, plus the business's leaning, plus
    the user's leaning given the businesses they rated; unknown ones lean nowhere. How
    far off the predictions are is written to ``report_path`` as JSON, if it is given.
    """
    rated = tables.reviews(spark, data_dir).where(F.col("stars").isNotNull()) \
        .select("user_id", "business_id", "stars", "arrived_at")
    before = F.col("arrived_at") < F.lit(cutoff).cast(rated.schema["arrived_at"].dataType)
    past = rated.where(before)
    mean = past.agg(F.avg("stars")).first()[0] or 3.0
    business = _leaning(past, "business_id", F.col("stars") - mean, "_business")
    user = _leaning(past.join(business, "business_id"), "user_id", F.col("stars") - mean - F.col("_business"), "_user")
    later = rated.where(~before).groupBy("user_id", "business_id").agg(F.avg("stars").alias("stars"))
    guess = F.lit(mean) + F.coalesce("_business", F.lit(0.0)) + F.coalesce("_user", F.lit(0.0))
    found = (later.join(business, "business_id", "left").join(user, "user_id", "left")
             .select("user_id", "business_id", "stars", F.greatest(F.lit(1.0), F.least(F.lit(5.0), guess)).alias("predicted")))
    if report_path is not None:
        prediction_errors(found, mean).write.json(report_path)
    return found


def _error(predicted: F.Column) -> F.Column:
    return F.sqrt(F.avg(F.pow(predicted - F.col("stars"), F.lit(2))))


def prediction_errors(predictions: DataFrame, mean: float) -> DataFrame:
    """One row: how many pairs were predicted, the root mean squared error, and that of always saying ``mean``."""
    return predictions.agg(F.count(F.lit(1)).alias("n_pairs"), _error(F.col("predicted")).alias("rmse"),
                           _error(F.lit(mean)).alias("rmse_of_mean"))


def root_mean_squared_error(predictions: DataFrame) -> float:
    """How far ``predicted`` is from ``stars`` over all rows."""
    return predictions.agg(_error(F.col("predicted"))).first()[0]
