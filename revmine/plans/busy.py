"""Busy businesses and how the result is spread over partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.counting import count_by
from ..operators.partitions import balanced_partitions, partition_profile as _profile, place_by_key, place_by_rule
from ..session import checkpoint_dir
from ..sources import tables


def busy_businesses(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Businesses with strictly more than ``n`` review rows."""
    counts = count_by(tables.reviews(spark, data_dir), "business_id", "n_reviews")
    return counts.where(F.col("n_reviews") > n)


def busy_business_report(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Busy businesses under the engine's default placement."""
    return busy_businesses(spark, data_dir, n)


def busy_business_report_partitioned(spark: SparkSession, data_dir: str, n: int = 10,
                                     n_partitions: int = 15) -> DataFrame:
    """Busy businesses hash-placed into exactly ``n_partitions`` partitions
    by business_id.

    The counts are aggregated first (partial counts on every map task, so a
    business with a large share of reviews costs one row per task), and only
    the small busy result is placed, rather than shuffling every review row
    into ``n_partitions`` partitions."""
    return place_by_key(busy_businesses(spark, data_dir, n), n_partitions, "business_id")


def default_profile(spark: SparkSession, busy: DataFrame) -> tuple[DataFrame, int, DataFrame]:
    """Materialise ``busy`` (so adaptive execution has fixed its partition
    count) and profile it: ``(materialised, n_partitions, profile)``."""
    checkpoint_dir(spark)
    done = busy.checkpoint(eager=True)
    n_parts = done.rdd.getNumPartitions()
    return done, n_parts, _profile(spark, done, n_parts)


def partition_profile(spark: SparkSession, data_dir: str, n: int = 10,
                      n_partitions: int = 15) -> DataFrame:
    """Rows per partition (0..n_partitions-1, empty ones included) of the
    busy businesses placed by business_id."""
    placed = busy_business_report_partitioned(spark, data_dir, n, n_partitions)
    return _profile(spark, placed, n_partitions)


def placed_reviews(spark: SparkSession, data_dir: str, n_partitions: int = 15, rule: Column | None = None) -> DataFrame:
    """All reviews, each in the partition that its ``partition_id`` names.

    Without a ``rule`` over the reviews' columns every business gets one partition and
    these are filled evenly.
    """
    rows = tables.reviews(spark, data_dir)
    if rule is None:
        rows = rows.join(balanced_partitions(rows, "business_id", n_partitions).drop("n_rows"), "business_id")
    else:
        rows = rows.withColumn("partition_id", F.coalesce(F.pmod(rule, F.lit(n_partitions)), F.lit(0)).cast("int"))
    return place_by_rule(rows, n_partitions, "partition_id")


def balanced_review_partitions(spark: SparkSession, data_dir: str, n_partitions: int = 15, rule: Column | None = None,
                               profile_path: str | None = None) -> DataFrame:
    """Where each business's reviews are after :func:`placed_reviews`, and how many.

    The rows held by each partition, empty ones included, are written to
    ``profile_path`` if it is given.
    """
    placed = placed_reviews(spark, data_dir, n_partitions, rule)
    if profile_path is not None:
        _profile(spark, placed, n_partitions).write.parquet(profile_path)
    return (placed.groupBy("business_id", F.spark_partition_id().alias("partition_id"))
            .agg(F.count(F.lit(1)).alias("n_reviews")))


# DuckDB statement of the busy-business rows (placement is free, so the
# profiles have no fixed statement).
BUSY_BUSINESSES_SQL = """
SELECT business_id, count(*) AS n_reviews FROM reviews GROUP BY business_id HAVING count(*) > 10"""
