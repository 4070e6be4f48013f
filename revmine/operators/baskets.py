"""Interaction pairs and baskets.

A basket is the set of distinct items of one basket id: the businesses a user
visited (user baskets) or the users who visited a business (business
baskets). Mining works on the exploded form ``(basket, item)``, one row per
distinct pair, so no basket is ever held as one value; the array form is only
built for output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_items(pairs: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Distinct ``(basket, item)`` rows from a pair table."""
    return (pairs.where(F.col(basket_col).isNotNull() & F.col(item_col).isNotNull())
            .select(F.col(basket_col).alias("basket"), F.col(item_col).alias("item"))
            .distinct())


def basket_arrays(items: DataFrame, basket_name: str, items_name: str, size_name: str) -> DataFrame:
    """Array form of baskets: the distinct items of every basket sorted in
    code-point (binary string) order, and their number.

    ``items`` must already be distinct ``(basket, item)`` rows; collecting a
    list after the distinct avoids a second set-dedup pass.
    """
    return (items.groupBy("basket")
            .agg(F.array_sort(F.collect_list("item")).alias(items_name))
            .select(F.col("basket").alias(basket_name), items_name,
                    F.size(items_name).cast("int").alias(size_name)))


def businesses_in_state(businesses: DataFrame, state: str) -> DataFrame:
    """Distinct ids of the businesses whose state equals ``state`` exactly; the
    filter comes first, so it reaches the scan."""
    return businesses.where(F.col("state") == F.lit(state)).select("business_id").distinct()


def state_pairs(reviews: DataFrame, businesses: DataFrame, state: str = "NV") -> DataFrame:
    """One ``(user_id, business_id)`` pair per review of a business whose
    state equals ``state`` exactly (case and spaces matter, null is out).

    Repeated reviews give repeated pairs. The business side is de-duplicated
    and reduced to the ids in the state before the join; being a filtered
    directory it is usually broadcast, and when it is too large Spark falls
    back to a sort-merge join whose skewed partitions (a business with a
    large share of reviews) adaptive execution splits.
    """
    in_state = businesses_in_state(businesses, state)
    return reviews.select("user_id", "business_id").join(in_state, "business_id", "inner") \
        .select("user_id", "business_id")


def qualified_baskets(items: DataFrame, k: int) -> DataFrame:
    """Keep baskets with strictly more than ``k`` distinct items (rows stay
    in exploded form)."""
    sizes = items.groupBy("basket").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > k)
    return items.join(sizes.select("basket"), "basket", "left_semi")
