"""Collapsing repeated rows and merging new record versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_businesses(businesses: DataFrame) -> DataFrame:
    """One row per business_id.

    Rows with the same business_id are copies of each other, so keeping any
    one per id equals collapsing identical rows; the dedup hashes only the id
    instead of every column.
    """
    return businesses.dropDuplicates(["business_id"])


def latest_by_key(df: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    Implemented as a ``max_by`` aggregation, which is computed partially on
    each map task, so a key with many versions never gathers its rows in one
    task (unlike a window over the key).
    """
    ordering = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in columns])
    return (df.groupBy(key)
            .agg(F.max_by(payload, ordering).alias("_row"))
            .select(F.col("_row.*")))


def current_versions(reviews: DataFrame) -> DataFrame:
    """The current version of every review: the row with the latest
    arrived_at per review_id, all columns unchanged. Exact repeats collapse;
    among different rows tied on arrived_at any one is kept."""
    return latest_by_key(reviews, "review_id", ["arrived_at"], reviews.columns)


def upsert(stored: DataFrame, delivered: DataFrame, key: str = "review_id",
           stored_order: str = "arrived_at", delivered_order: str = "line_id",
           columns: list[str] | None = None) -> DataFrame:
    """Merge a delivery into a table by key, delivered records winning.

    Every key of either side gives one row: the delivered record with the
    largest ``delivered_order`` when the key was delivered, otherwise the
    stored row with the largest ``stored_order``. Both sides are tagged with a
    precedence and reduced by one ``max_by`` aggregation (one shuffle, partial
    aggregation on every map task).
    """
    cols = columns or [c for c in delivered.columns if c != delivered_order]
    o1_type = stored.schema[stored_order].dataType
    o2_type = delivered.schema[delivered_order].dataType
    s = stored.select(*cols, F.lit(0).alias("_src"), F.col(stored_order).alias("_o1"),
                      F.lit(None).cast(o2_type).alias("_o2"))
    d = delivered.select(*cols, F.lit(1).alias("_src"), F.lit(None).cast(o1_type).alias("_o1"),
                         F.col(delivered_order).alias("_o2"))
    both = s.unionByName(d)
    return latest_by_key(both, key, ["_src", "_o2", "_o1"], cols)
