"""Review counts, per-key profiles and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates
from ..operators.counting import count_by, top_k
from ..operators.dedup import dedup_businesses
from ..sources import tables


def review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of review rows; repeats and edits each count."""
    return tables.reviews(spark, data_dir).agg(F.count(F.lit(1)).alias("n_reviews"))


def reviews_in_year(spark: SparkSession, data_dir: str, y: int = 2018) -> DataFrame:
    """Review rows of year ``y``: those whose date string contains its decimal
    text anywhere (so every date shape counts), or whose typed date lies in it."""
    r = tables.reviews(spark, data_dir)
    return r.where(dates.in_year(r, "date", y)).agg(F.count(F.lit(1)).alias("n_reviews_in_year"))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct review authors."""
    return tables.reviews(spark, data_dir).agg(F.count_distinct("user_id").alias("n_users"))


def reviews_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by(tables.reviews(spark, data_dir), "user_id", "n_reviews")


def reviews_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows per business id, known to the directory or not."""
    return count_by(tables.reviews(spark, data_dir), "business_id", "n_reviews")


def top_users(spark: SparkSession, data_dir: str, m: int = 10) -> DataFrame:
    """The ``m`` users with the most review rows, ties by user_id ascending."""
    counts = reviews_per_user(spark, data_dir)
    return top_k(counts, m, [F.desc("n_reviews"), F.asc("user_id")]) \
        .select("rank", "user_id", "n_reviews")


def business_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: rows, rows with stars, mean stars and distinct reviewers."""
    r = tables.reviews(spark, data_dir)
    return r.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("stars").alias("n_rated"),
        F.avg("stars").alias("avg_stars"),
        F.count_distinct("user_id").alias("n_users"))


def top_rated_businesses(spark: SparkSession, data_dir: str, n: int = 10, top: int = 10) -> DataFrame:
    """Highest mean stars among businesses with more than ``n`` rows; ties by
    row count descending, then business_id."""
    r = tables.reviews(spark, data_dir)
    per = (r.groupBy("business_id")
           .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("avg_stars"))
           .where((F.col("n_reviews") > n) & F.col("avg_stars").isNotNull()))
    return top_k(per, top, [F.desc("avg_stars"), F.desc("n_reviews"), F.asc("business_id")]) \
        .select("rank", "business_id", "n_reviews", "avg_stars")


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    r = tables.reviews(spark, data_dir)
    return r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("business_id").alias("n_businesses"),
        F.avg("stars").alias("avg_stars"))


def business_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean stars per business and ``YYYY-MM`` of the review date;
    dates of unknown shape are left out."""
    r = tables.reviews(spark, data_dir).select("business_id", "stars",
                                                dates.review_month("date").alias("month"))
    return (r.where(F.col("month").isNotNull())
            .groupBy("business_id", "month")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("avg_stars")))


def yearly_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    r = tables.reviews(spark, data_dir).select(dates.review_year("date").alias("year"))
    return count_by(r.where(F.col("year").isNotNull()), "year", "n_reviews")


def business_star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    r = tables.reviews(spark, data_dir).where(F.col("stars").isNotNull())
    return count_by(r, ["business_id", "stars"], "n_reviews")


def state_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and reviewed businesses per directory state (verbatim; null
    is its own group). Reviews are reduced to one row per business before the
    join, so the join and the state grouping see one row per business."""
    per_business = count_by(tables.reviews(spark, data_dir), "business_id", "n")
    biz = dedup_businesses(tables.businesses(spark, data_dir).select("business_id", "state"))
    return (per_business.join(biz, "business_id")
            .groupBy("state")
            .agg(F.sum("n").alias("n_reviews"), F.count(F.lit(1)).alias("n_businesses")))


def orphan_business_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business ids named by reviews but missing from the directory."""
    per_business = reviews_per_business(spark, data_dir)
    known = tables.businesses(spark, data_dir).select("business_id")
    return per_business.join(known, "business_id", "left_anti")


def review_summary(spark: SparkSession, data_dir: str, y: int = 2018, m: int = 10,
                   n: int = 10) -> DataFrame:
    """One-row report: total rows, rows in year ``y``, distinct users, the
    ``m`` top users with their counts and the ``n`` top words.

    One count per user gives the three scalars and the top users; the
    two rankings are top-k plans whose ``m`` and ``n`` rows are folded into
    arrays and attached to the one-row scalar result.
    """
    from .text import top_words

    r = tables.reviews(spark, data_dir)
    per_user = r.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_reviews"),
                                        F.count_if(dates.in_year(r, "date", y)).alias("_in_year"))
    scalars = per_user.agg(F.coalesce(F.sum("n_reviews"), F.lit(0)).alias("n_reviews"),
                           F.coalesce(F.sum("_in_year"), F.lit(0)).alias("n_reviews_in_year"),
                           F.count("user_id").alias("n_users"))
    users = top_k(per_user, m, [F.desc("n_reviews"), F.asc("user_id")]).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "user_id", "n_reviews"))),
                    lambda x: F.struct(x["user_id"].alias("user_id"), x["n_reviews"].alias("n_reviews")))
        .alias("top_users"))
    words = top_words(spark, data_dir, n).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda x: x["word"])
        .alias("top_words"))
    one = F.lit(1).alias("_k")
    return (scalars.select("*", one)
            .join(users.select("*", one), "_k")
            .join(words.select("*", one), "_k")
            .select("n_reviews", "n_reviews_in_year", "n_users",
                    F.coalesce("top_users", F.array().cast(
                        "array<struct<user_id:string,n_reviews:bigint>>")).alias("top_users"),
                    F.coalesce("top_words", F.array().cast("array<string>")).alias("top_words")))


# DuckDB statements of the same results, over views named after the tables.
_STD_DATE = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"
_CANONICAL_DATE_SQL = (
    "CASE WHEN regexp_matches(date, " + _STD_DATE + ") THEN date "
    r"WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$') "
    "THEN substr(date, 1, 10) || ' ' || substr(date, 12, 8) "
    r"WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN date || ' 00:00:00' "
    r"WHEN regexp_matches(date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') "
    "THEN substr(date, 7, 4) || '-' || substr(date, 1, 2) || '-' || substr(date, 4, 2) || ' 00:00:00' END")

REVIEW_COUNT_SQL = "SELECT count(*) AS n_reviews FROM reviews"
REVIEWS_IN_YEAR_SQL = "SELECT count(*) FILTER (WHERE contains(date, '2018')) AS n_reviews_in_year FROM reviews"
DISTINCT_USERS_SQL = "SELECT count(DISTINCT user_id) AS n_users FROM reviews"
REVIEWS_PER_USER_SQL = "SELECT user_id, count(*) AS n_reviews FROM reviews GROUP BY user_id"
REVIEWS_PER_BUSINESS_SQL = "SELECT business_id, count(*) AS n_reviews FROM reviews GROUP BY business_id"
TOP_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, user_id) AS INTEGER) AS rank, user_id, n_reviews
FROM (SELECT user_id, count(*) AS n_reviews FROM reviews GROUP BY user_id)
ORDER BY n_reviews DESC, user_id LIMIT 10"""
BUSINESS_RATING_SUMMARY_SQL = """
SELECT business_id, count(*) AS n_reviews, count(stars) AS n_rated, avg(stars) AS avg_stars,
       count(DISTINCT user_id) AS n_users
FROM reviews GROUP BY business_id"""
TOP_RATED_BUSINESSES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_stars DESC, n_reviews DESC, business_id) AS INTEGER) AS rank,
       business_id, n_reviews, avg_stars
FROM (SELECT business_id, count(*) AS n_reviews, avg(stars) AS avg_stars FROM reviews GROUP BY business_id)
WHERE n_reviews > 10 AND avg_stars IS NOT NULL
ORDER BY avg_stars DESC, n_reviews DESC, business_id LIMIT 10"""
USER_ACTIVITY_PROFILE_SQL = """
SELECT user_id, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses, avg(stars) AS avg_stars
FROM reviews GROUP BY user_id"""
BUSINESS_MONTHLY_RATINGS_SQL = f"""
SELECT business_id, month, count(*) AS n_reviews, avg(stars) AS avg_stars
FROM (SELECT business_id, stars, substr({_CANONICAL_DATE_SQL}, 1, 7) AS month FROM reviews)
WHERE month IS NOT NULL GROUP BY business_id, month"""
YEARLY_REVIEW_COUNTS_SQL = f"""
SELECT year, count(*) AS n_reviews
FROM (SELECT CAST(substr({_CANONICAL_DATE_SQL}, 1, 4) AS INTEGER) AS year FROM reviews)
WHERE year IS NOT NULL GROUP BY year"""
BUSINESS_STAR_DISTRIBUTION_SQL = """
SELECT business_id, stars, count(*) AS n_reviews FROM reviews WHERE stars IS NOT NULL GROUP BY business_id, stars"""
STATE_REVIEW_COUNTS_SQL = """
SELECT b.state, count(*) AS n_reviews, count(DISTINCT r.business_id) AS n_businesses
FROM reviews r JOIN (SELECT DISTINCT business_id, state FROM businesses) b USING (business_id)
GROUP BY b.state"""
ORPHAN_BUSINESS_IDS_SQL = """
SELECT business_id, count(*) AS n_reviews FROM reviews
WHERE business_id NOT IN (SELECT business_id FROM businesses) GROUP BY business_id"""
