"""Approximate statistics with bounded error, from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.counting import count_by
from ..sources import tables

# HyperLogLog++ relative standard deviation; 1% keeps results well inside a
# 5% error bound.
DISTINCT_RSD = 0.01


def approx_distinct_users(spark: SparkSession, data_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    r = tables.reviews(spark, data_dir)
    return r.agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users"))


def approx_distinct_reviewers_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviewers of each business from one sketch each, which counts
    exactly while a business has few; beyond that a standard error is 1.6%."""
    r = tables.reviews(spark, data_dir)
    return r.groupBy("business_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 12)).cast("double").alias("n_users"))


def approx_review_count_quantiles(spark: SparkSession, data_dir: str,
                                  qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                                  accuracy: int = 10000) -> DataFrame:
    """Quantiles of reviews per business from a Greenwald-Khanna summary
    (rank error at most ``1 / accuracy`` of the businesses)."""
    counts = count_by(tables.reviews(spark, data_dir), "business_id", "n")
    q = counts.agg(F.percentile_approx("n", list(qs), accuracy).alias("v"))
    return q.select(F.posexplode("v").alias("i", "n_reviews")).select(
        F.element_at(F.array(*[F.lit(float(x)) for x in qs]), F.col("i") + 1).alias("q"),
        F.col("n_reviews").cast("long").alias("n_reviews"))
