"""Keyed counts and ranked top-k lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, key: str | list[str], name: str = "n") -> DataFrame:
    """Rows per key. Planned as a partial (map-side) count, a hash shuffle of
    the partial counts and a final count, so a key holding a large share of
    the rows costs one row per map task in the shuffle."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` is planned as a per-partition top-k followed by
    a merge of at most ``k`` rows per partition (TakeOrderedAndProject), so
    only ``k`` rows per task move. The rank is numbered on those ``k`` rows.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: str | list[str], k: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, ranked 1..k.

    A ``row_number() <= k`` filter lets Spark insert a partial window-group
    limit before the shuffle, so each map task sends at most ``k`` rows per
    group even when one group holds most of the data.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))
