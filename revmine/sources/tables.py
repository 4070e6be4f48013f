"""The stored tables of the review platform.

Every table is a Parquet dataset ``<data_dir>/<name>.parquet``; readers take
the folder as an argument. Parquet carries the schema, so there is no
inference pass, and Catalyst pushes filters and column selections into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVIEWS = "reviews"
BUSINESSES = "businesses"
REVIEW_LINES = "review_lines"
DELIVERY_LINES = "delivery_lines"
PAIR_LINES = "pair_lines"
STOPWORDS = "stopwords"

REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "stars", "useful", "funny",
                  "cool", "text", "date", "arrived_at")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REVIEWS)


def businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw directory; see :func:`revmine.operators.dedup.dedup_businesses`
    for one row per business."""
    return read_table(spark, data_dir, BUSINESSES)


def review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REVIEW_LINES)


def pair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAIR_LINES)


def stopword_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STOPWORDS)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as a ``line`` column (the form the review JSON, check-in
    CSV and stopword files arrive in)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Give raw lines a ``line_id`` that increases in file order within each
    file, so that the line-table operators can run on plain text files."""
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "line")
