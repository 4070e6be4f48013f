"""How businesses' ratings develop, and how they compare with competitors nearby."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.categories import category_pieces
from ..operators.dedup import dedup_businesses
from ..sources import tables

EARTH_KM = 6371.0


def business_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business and month with a change: reviews counted at its end, and their mean stars.

    Every review counts once, for the business and with the stars of its latest version
    by then. A version adds its stars in the month it arrives and takes the earlier
    version's away; a business's running sums give its ratings. No month is worked out
    from all reviews before it.
    """
    rows = tables.reviews(spark, data_dir).select(
        "review_id", "business_id", "stars", "arrived_at", F.date_format("arrived_at", "yyyy-MM").alias("month"))
    version = F.struct("arrived_at", "stars", "business_id")
    known = rows.groupBy("review_id", "month").agg(F.max(version).alias("now"))
    known = known.withColumn("before", F.lag("now").over(Window.partitionBy("review_id").orderBy("month")))

    def change(row: Column, sign: int) -> Column:
        return F.struct(row.business_id.alias("business_id"), F.lit(sign).alias("n"),
                        F.when(row.stars.isNotNull(), sign).otherwise(0).alias("rated"),
                        F.coalesce(row.stars * sign, F.lit(0.0)).alias("stars"))
    changes = known.select("month", F.explode(F.array(change(F.col("now"), 1), change(F.col("before"), -1))).alias("c"))
    # a business has a row for a month even if a later version at once replaced the one that named it
    named = rows.select("month", F.struct("business_id", F.lit(0).alias("n"), F.lit(0).alias("rated"),
                                          F.lit(0.0).alias("stars")).alias("c"))
    monthly = (changes.union(named).where("c.business_id is not null").groupBy("c.business_id", "month")
               .agg(*(F.sum(f"c.{name}").alias(name) for name in ("n", "rated", "stars"))))
    so_far = Window.partitionBy("business_id").orderBy("month")
    total = {name: F.sum(name).over(so_far) for name in ("n", "rated", "stars")}
    return monthly.select("business_id", "month", total["n"].alias("n_reviews"),
                          F.when(total["rated"] > 0, total["stars"] / total["rated"]).alias("avg_stars"))


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Great-circle distance of two places given in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = (F.pow(F.sin((b - a) / 2), F.lit(2))
            + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2), F.lit(2)))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearby_competitors(spark: SparkSession, data_dir: str, radius: float = 2.0) -> DataFrame:
    """Every open business's mean stars beside those of its competitors.

    Competitors share a category and lie within ``radius`` km. Space is cut into cubes
    twice as wide as the radius. A business is in one, and is looked for from the eight at
    most that lie within the radius, at the poles and the date line too; cube and category
    are the join's keys. Two businesses
    count in the first category they share, so each task adds up competitors as it finds
    them and pairs are never stored.
    """
    places = (dedup_businesses(tables.businesses(spark, data_dir))
              .where("is_open = 1 and latitude between -90 and 90 and longitude between -180 and 180")
              .select("business_id", "latitude", "longitude", "categories"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    side = 2 * math.sin(min(radius / EARTH_KM, math.pi) / 2) * 1.001 or 1e-9  # a chord, in units of the earth's radius
    place = [x / side for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    stars = tables.reviews(spark, data_dir).groupBy("business_id").agg(F.sum("stars").alias("sum"), F.count("stars").alias("n"))
    here = (places.withColumn("all", F.array_sort(F.array_distinct(category_pieces("categories"))))
            .select("*", *(c.alias(name) for c, name in zip(place, "xyz", strict=True)), F.explode("all").alias("category"))
            .where("category <> ''"))
    near = here.join(stars, "business_id", "left")
    for name in "xyz":
        near = near.withColumn(name, F.explode(F.array_distinct(F.array(*(F.floor((F.col(name) + step) / 2) for step in (-1, 1))))))
        here = here.withColumn(name, F.floor(F.col(name) / 2))
    other = near.select("x", "y", "z", "category", F.col("business_id").alias("other"), F.col("all").alias("theirs"),
                        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "sum", "n")
    # the neighbouring cubes make many rows of a small table, so it mustn't be sent to every task
    pairs = (here.join(other.hint("merge"), ["x", "y", "z", "category"]).where("business_id <> other")
             .where(distance_km("latitude", "longitude", "lat", "lon") <= radius)
             .where("array_min(filter(array_intersect(all, theirs), c -> c <> '')) = category"))
    rivals = pairs.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_competitors"),
                                              (F.sum("sum") / F.nullif(F.sum("n"), F.lit(0))).alias("competitor_avg_stars"))
    return (places.select("business_id").join(stars, "business_id", "left").join(rivals, "business_id", "left")
            .select("business_id", F.coalesce("n_competitors", F.lit(0)).alias("n_competitors"),
                    (F.col("sum") / F.nullif(F.col("n"), F.lit(0))).alias("avg_stars"), "competitor_avg_stars"))


# DuckDB statements of the same results, by comparing every month and every two businesses.
BUSINESS_RATING_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT review_id, business_id, stars, arrived_at, strftime(arrived_at, '%Y-%m') AS month FROM reviews),
     known AS (SELECT m.month, r.review_id, r.business_id, r.stars FROM (SELECT DISTINCT month FROM r) m JOIN r ON r.month <= m.month
               QUALIFY row_number() OVER (PARTITION BY m.month, review_id
                                          ORDER BY arrived_at DESC, stars DESC NULLS LAST, business_id DESC) = 1),
     stopped AS (SELECT lead(month) OVER (PARTITION BY review_id ORDER BY month) AS month, business_id,
                        lead(business_id) OVER (PARTITION BY review_id ORDER BY month) AS next FROM known),
     wanted AS (SELECT business_id, month FROM r UNION SELECT business_id, month FROM stopped WHERE next <> business_id)
SELECT w.business_id, w.month, count(k.review_id) AS n_reviews, avg(k.stars) AS avg_stars
FROM wanted w LEFT JOIN known k USING (business_id, month) GROUP BY ALL"""
NEARBY_COMPETITORS_SQL = """
WITH b AS (SELECT DISTINCT business_id, radians(latitude) AS lat, radians(longitude) AS lon,
                  list_filter(string_split(categories, ', '), lambda c: c <> '') AS cats
           FROM businesses WHERE is_open = 1 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
     s AS (SELECT business_id, sum(stars) AS total, count(stars) AS n FROM reviews GROUP BY 1),
     p AS (SELECT a.business_id, o.business_id AS other FROM b a JOIN b o
           ON a.business_id <> o.business_id AND list_has_any(a.cats, o.cats)
           AND 2 * 6371 * asin(sqrt(least(1, sin((o.lat - a.lat) / 2) ** 2
                                             + cos(a.lat) * cos(o.lat) * sin((o.lon - a.lon) / 2) ** 2))) <= 2),
     c AS (SELECT p.business_id, count(*) AS n_competitors, sum(total) / nullif(sum(n), 0) AS competitor_avg_stars
           FROM p LEFT JOIN s ON s.business_id = p.other GROUP BY 1)
SELECT b.business_id, coalesce(n_competitors, 0) AS n_competitors, total / nullif(n, 0) AS avg_stars, competitor_avg_stars
FROM b LEFT JOIN s USING (business_id) LEFT JOIN c USING (business_id)"""
