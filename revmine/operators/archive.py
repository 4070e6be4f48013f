"""An archive of reviews with typed times, laid out by calendar year.

``<path>/reviews`` has a folder for each year, in which rows are sorted by time; rows
without a readable date are kept unchanged in ``<path>/undated``. A reader of one year
opens that year's folder only, and a narrower span of time skips most row groups in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates

YEAR = "review_year"


def write_archive(reviews: DataFrame, path: str, date: str = "date", time: str = "reviewed_at") -> None:
    """Store every row of ``reviews`` at ``path``, a new folder, with ``time`` in place of ``date``.

    Rows are dealt by year in pieces of a file's size: large years are split over
    several tasks and small ones put together.
    """
    typed = reviews.select(*(dates.utc_time(c).alias(time) if c == date else c for c in reviews.columns),
                           dates.review_year(date).alias(YEAR))
    (typed.where(F.col(time).isNotNull()).hint("rebalance", YEAR).sortWithinPartitions(YEAR, time)
     .write.partitionBy(YEAR).parquet(f"{path}/reviews"))
    reviews.where(dates.utc_time(date).isNull()).write.parquet(f"{path}/undated")


def read_year(spark: SparkSession, path: str, year: int) -> DataFrame:
    """The archived reviews of one year; without any, no rows."""
    return spark.read.parquet(f"{path}/reviews").where(F.col(YEAR) == year).drop(YEAR)


def read_between(spark: SparkSession, path: str, start: str, end: str, time: str = "reviewed_at") -> DataFrame:
    """Archived reviews from ``start`` until before ``end`` (UTC, ``YYYY-MM-DD[ HH:MM:SS]``)."""
    start, end = (t if " " in t else f"{t} 00:00:00" for t in (start, end))
    archived = spark.read.parquet(f"{path}/reviews")
    return (archived.where(F.col(YEAR).between(int(start[:4]), int(end[:4])))
            .where((F.col(time) >= F.lit(start + "Z").cast("timestamp")) & (F.col(time) < F.lit(end + "Z").cast("timestamp")))
            .drop(YEAR))


def read_undated(spark: SparkSession, path: str) -> DataFrame:
    """The archived rows without a readable date, as they came."""
    return spark.read.parquet(f"{path}/undated")
