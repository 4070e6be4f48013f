"""Ratings by business category.

Reviews are first reduced to one row per business (star sum and rated
count), then joined to the de-duplicated directory and exploded into
category pieces, so the join and the explode handle one row per business
instead of one per review. Sums of stars are exact in double precision,
so ``sum / count`` equals the mean over individual contributions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates
from ..functions.categories import category_pieces
from ..operators.counting import top_k
from ..operators.dedup import dedup_businesses, latest_by_key
from ..sources import tables
from .ingest import valid_records


def _businesses(spark, data_dir, *cols):
    b = tables.businesses(spark, data_dir).where(F.col("categories").isNotNull())
    return dedup_businesses(b.select("business_id", "categories", *cols))


def _star_sums(spark, data_dir, *keys):
    r = tables.reviews(spark, data_dir).where(F.col("stars").isNotNull())
    if "year" in keys:
        r = r.withColumn("year", dates.review_year("date")).where(F.col("year").isNotNull())
    return r.groupBy("business_id", *keys).agg(F.sum("stars").alias("_sum"), F.count(F.lit(1)).alias("_n"))


def _rate(per_business: DataFrame, businesses: DataFrame, group: list[str]) -> DataFrame:
    joined = per_business.join(businesses, "business_id")
    exploded = joined.select(*[c for c in group if c != "category"],
                             F.explode(category_pieces("categories")).alias("category"), "_sum", "_n")
    return (exploded.groupBy(*group)
            .agg(F.sum("_n").alias("n_ratings"), (F.sum("_sum") / F.sum("_n")).alias("avg_stars")))


def business_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per category piece of each distinct business."""
    b = _businesses(spark, data_dir)
    return b.select("business_id", F.explode(category_pieces("categories")).alias("category"))


def category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rate(_star_sums(spark, data_dir), _businesses(spark, data_dir), ["category"]) \
        .select("category", "n_ratings", "avg_stars")


def category_ranking(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` categories by mean stars, ties by name."""
    return top_k(category_ratings(spark, data_dir), n, [F.desc("avg_stars"), F.asc("category")]) \
        .select("rank", "category", "avg_stars")


def category_ratings_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rate(_star_sums(spark, data_dir), _businesses(spark, data_dir, "state"),
                 ["state", "category"]).select("state", "category", "n_ratings", "avg_stars")


def category_yearly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rate(_star_sums(spark, data_dir, "year"), _businesses(spark, data_dir),
                 ["category", "year"]).select("category", "year", "n_ratings", "avg_stars")


def category_rating_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the late delivery changes every category's mean stars.

    Each review counts with its stored version before, and after with the last
    delivered one if there is any. Both are summed per business in one pass.
    """
    columns = ["review_id", "business_id", "stars"]
    stored = latest_by_key(tables.reviews(spark, data_dir), "review_id", ["arrived_at", "stars", "business_id"], columns)
    delivered = latest_by_key(valid_records(tables.review_lines(spark, data_dir)), "review_id", ["line_id"], columns)
    both = (stored.withColumn("_new", F.lit(False)).union(delivered.withColumn("_new", F.lit(True)))
            .groupBy("review_id").agg(F.max_by(F.struct("business_id", "stars"), "_new").alias("after"),
                                      F.max_by(F.struct("business_id", "stars"), F.when(~F.col("_new"), 1)).alias("before")))
    versions = both.select(F.explode(F.array(F.struct(F.lit(0).alias("when"), "before.*"),
                                             F.struct(F.lit(1).alias("when"), "after.*"))).alias("v")).select("v.*")
    sums = [agg(F.when(F.col("when") == i, F.col("stars"))).alias(name) for i, agg, name in (
        (0, F.count, "n_before"), (1, F.count, "n_after"), (0, F.sum, "sum_before"), (1, F.sum, "sum_after"))]
    per_business = versions.where(F.col("stars").isNotNull()).groupBy("business_id").agg(*sums)
    per_category = (per_business.join(_businesses(spark, data_dir), "business_id")
                    .select(F.explode(category_pieces("categories")).alias("category"), "n_before", "n_after",
                            "sum_before", "sum_after")
                    .groupBy("category").agg(*(F.sum(c).alias(c) for c in ("n_before", "n_after", "sum_before", "sum_after"))))
    return per_category.select("category", "n_before", "n_after",
                               F.try_divide("sum_before", "n_before").alias("avg_before"),
                               F.try_divide("sum_after", "n_after").alias("avg_after"))


def category_business_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct businesses carrying each category piece."""
    pieces = business_categories(spark, data_dir).distinct()
    return pieces.groupBy("category").agg(F.count(F.lit(1)).alias("n_businesses"))


# DuckDB statements of the same results.
_PIECES_SQL = """
(SELECT business_id, unnest(string_split(categories, ', ')) AS category
 FROM (SELECT DISTINCT business_id, categories FROM businesses) WHERE categories IS NOT NULL)"""
BUSINESS_CATEGORIES_SQL = f"SELECT business_id, category FROM {_PIECES_SQL}"
CATEGORY_RATINGS_SQL = f"""
SELECT category, count(*) AS n_ratings, avg(stars) AS avg_stars
FROM reviews r JOIN {_PIECES_SQL} p USING (business_id) WHERE r.stars IS NOT NULL GROUP BY category"""
CATEGORY_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_stars DESC, category) AS INTEGER) AS rank, category, avg_stars
FROM ({CATEGORY_RATINGS_SQL}) ORDER BY avg_stars DESC, category LIMIT 10"""
CATEGORY_RATINGS_BY_STATE_SQL = """
SELECT b.state, p.category, count(*) AS n_ratings, avg(r.stars) AS avg_stars
FROM reviews r
JOIN (SELECT business_id, state, unnest(string_split(categories, ', ')) AS category
      FROM (SELECT DISTINCT business_id, state, categories FROM businesses) WHERE categories IS NOT NULL) p
  USING (business_id)
JOIN (SELECT DISTINCT business_id, state FROM businesses) b USING (business_id)
WHERE r.stars IS NOT NULL GROUP BY b.state, p.category"""
CATEGORY_BUSINESS_COUNTS_SQL = f"""
SELECT category, count(DISTINCT business_id) AS n_businesses FROM {_PIECES_SQL} GROUP BY category"""
