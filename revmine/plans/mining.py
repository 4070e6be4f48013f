"""Baskets and frequent itemsets over check-ins and reviews."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import dates
from ..functions.categories import category_pieces
from ..functions.dates import REVIEW_TIME_SQL
from ..operators import itemsets as I
from ..operators.baskets import basket_arrays, basket_items, qualified_baskets, state_pairs
from ..operators.dedup import dedup_businesses
from ..session import checkpoint_dir
from ..sources import tables
from ..sources.pairs import parse_pair_lines

USER_BASKETS = 1       # baskets are users, items are businesses
BUSINESS_BASKETS = 2   # baskets are businesses, items are users


def pair_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in pairs parsed from the raw CSV lines, headers dropped."""
    return parse_pair_lines(tables.pair_lines(spark, data_dir))


def checkin_items(spark: SparkSession, data_dir: str, case: int = USER_BASKETS) -> DataFrame:
    """Distinct ``(basket, item)`` rows of the check-in pairs for a case."""
    pairs = pair_csv_scan(spark, data_dir)
    if case == USER_BASKETS:
        return basket_items(pairs, "user_id", "business_id")
    if case == BUSINESS_BASKETS:
        return basket_items(pairs, "business_id", "user_id")
    raise ValueError(f"case must be 1 (user baskets) or 2 (business baskets), not {case!r}")


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_arrays(checkin_items(spark, data_dir, USER_BASKETS), "user_id", "items", "n_items")


def business_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_arrays(checkin_items(spark, data_dir, BUSINESS_BASKETS), "business_id", "users", "n_users")


def state_review_items(spark: SparkSession, data_dir: str, state: str = "NV") -> DataFrame:
    pairs = state_pairs(tables.reviews(spark, data_dir), tables.businesses(spark, data_dir), state)
    return basket_items(pairs, "user_id", "business_id")


def active_user_baskets(spark: SparkSession, data_dir: str, state: str = "NV", k: int = 10) -> DataFrame:
    """Users with strictly more than ``k`` distinct reviewed businesses in ``state``."""
    items = qualified_baskets(state_review_items(spark, data_dir, state), k)
    return basket_arrays(items, "user_id", "items", "n_items")


def frequent_items(spark: SparkSession, data_dir: str, s: int = 8) -> DataFrame:
    return I.frequent_single_items(checkin_items(spark, data_dir), s)


def pruned_baskets(spark: SparkSession, data_dir: str, s: int = 8) -> DataFrame:
    return basket_arrays(I.prune_baskets(checkin_items(spark, data_dir), s), "user_id", "items", "n_items")


def frequent_pairs(spark: SparkSession, data_dir: str, s: int = 8) -> DataFrame:
    return I.frequent_pairs(checkin_items(spark, data_dir), s)


def frequent_item_pair_supports(spark: SparkSession, data_dir: str, s: int = 8) -> DataFrame:
    """Exact support of every co-occurring pair of frequent items, frequent
    or not (what a second pass counts)."""
    pairs = I.cooccurring_pairs(checkin_items(spark, data_dir), s)
    return pairs.select(F.array("item_a", "item_b").alias("itemset"), "support")


def apriori_triple_candidates(spark: SparkSession, data_dir: str, s: int = 8) -> DataFrame:
    pairs = frequent_pairs(spark, data_dir, s)
    checkpoint_dir(spark)
    return I.apriori_triple_candidates(pairs.checkpoint())  # joined with itself several times


def son_candidates(spark: SparkSession, data_dir: str, s: int = 8, n_chunks: int = 2) -> DataFrame:
    """First-pass SON candidates of the user baskets: ``itemset, size``."""
    cands, _ = I.son_candidates(checkin_items(spark, data_dir), s, n_chunks)
    return cands.select("itemset", F.size("itemset").cast("int").alias("size"))


def apriori_candidates(spark: SparkSession, data_dir: str, s: int = 8) -> DataFrame:
    """The candidates of every mining level after the pairs, with their support."""
    return I.counted_candidates(checkin_items(spark, data_dir), s)


def itemset_support(spark: SparkSession, data_dir: str, s: int = 8) -> DataFrame:
    """How many users reviewed all businesses of each set that users visit together."""
    found = I.levelwise(checkin_items(spark, data_dir), s).itemsets(spark)
    reviewed = I.itemset_support(found, basket_items(tables.reviews(spark, data_dir), "user_id", "business_id"))
    return (found.withColumnRenamed("support", "checkin_support")
            .join(reviewed.withColumnRenamed("support", "review_support"), "itemset"))


def pair_bucket_report(spark: SparkSession, data_dir: str, s: int = 8, n_buckets: int = 20) -> DataFrame:
    """What the hash-bucket prefilter of pair mining keeps in each bucket."""
    return I.pair_buckets(checkin_items(spark, data_dir), s, n_buckets)


def frequent_business_sets(spark: SparkSession, data_dir: str, s: int = 8,
                           method: str | None = None, n_buckets: int | None = None) -> DataFrame:
    return I.frequent_itemsets(checkin_items(spark, data_dir, USER_BASKETS), s, method=method, n_buckets=n_buckets)


def frequent_user_sets(spark: SparkSession, data_dir: str, s: int = 8,
                       method: str | None = None) -> DataFrame:
    return I.frequent_itemsets(checkin_items(spark, data_dir, BUSINESS_BASKETS), s, method=method)


def itemsets_by_size(spark: SparkSession, data_dir: str, s: int = 8) -> DataFrame:
    return I.itemsets_by_size(frequent_business_sets(spark, data_dir, s)) \
        .select("size", "n_itemsets", "itemsets")


def maximal_frequent_business_sets(spark: SparkSession, data_dir: str, s: int = 8) -> DataFrame:
    return I.maximal_itemsets(frequent_business_sets(spark, data_dir, s))


def closed_frequent_business_sets(spark: SparkSession, data_dir: str, s: int = 8) -> DataFrame:
    return I.closed_itemsets(frequent_business_sets(spark, data_dir, s))


def business_recommendations(spark: SparkSession, data_dir: str, s: int = 8,
                             min_confidence: float = 0.5) -> DataFrame:
    """Recommend to every user the businesses that visitors of the same places also visited.

    A rule applies when the user's basket holds its whole antecedent. The search for
    such baskets starts from those with the antecedent's rarest item.
    """
    items = checkin_items(spark, data_dir)
    rules = (I.association_rules(I.frequent_itemsets(items, s), 1, min_confidence)
             .groupBy("consequent", "antecedent").agg(F.max("confidence").alias("confidence")))
    antecedents = rules.select(F.col("antecedent").alias("itemset")).distinct()
    holders = I.holding_baskets(antecedents, items).withColumnRenamed("itemset", "antecedent")
    found = (holders.join(rules, "antecedent").groupBy("basket", F.col("consequent").alias("item"))
             .agg(F.max("confidence").alias("confidence")).join(items, ["basket", "item"], "left_anti"))
    order = Window.partitionBy("basket").orderBy(F.desc("confidence"), "item")
    return found.select(F.col("basket").alias("user_id"), F.col("item").alias("business_id"), "confidence",
                        F.row_number().over(order).alias("rank"))


def business_association_rules(spark: SparkSession, data_dir: str, s: int = 8,
                               min_confidence: float = 0.5) -> DataFrame:
    items = checkin_items(spark, data_dir)
    n = items.select("basket").distinct().count()
    return I.association_rules(I.frequent_itemsets(items, s), n, min_confidence)


def frequent_category_sets(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Category sets carried by at least ``ceil(min_share * N)`` of the ``N``
    businesses with categories; items are the distinct non-empty pieces."""
    b = dedup_businesses(tables.businesses(spark, data_dir).where(F.col("categories").isNotNull())
                         .select("business_id", "categories"))
    n = b.count()
    if n == 0:
        return I.empty_itemsets(spark)
    s = max(1, math.ceil(min_share * n - 1e-9))
    items = (b.select(F.col("business_id").alias("basket"),
                      F.explode(category_pieces("categories")).alias("item"))
             .where(F.col("item") != "").distinct())
    return I.frequent_itemsets(items, s)


def state_frequent_business_sets(spark: SparkSession, data_dir: str, s: int = 8) -> DataFrame:
    """Frequent co-reviewed business sets mined within each state.

    A business has one state, so a user's businesses in different states
    never share a basket when the basket key is ``(state, user)``; one mining
    run over those baskets therefore equals a separate run per state, and the
    state of an itemset is the state of any of its items.
    """
    biz = dedup_businesses(tables.businesses(spark, data_dir).where(F.col("state").isNotNull())
                           .select("business_id", "state"))
    pairs = tables.reviews(spark, data_dir).select("user_id", "business_id").join(biz, "business_id")
    items = pairs.select(F.concat_ws("\u0001", "state", "user_id").alias("basket"),
                         F.col("business_id").alias("item")).distinct()
    found = I.frequent_itemsets(items, s)
    return (found.join(biz.select(F.col("business_id").alias("_first"), "state"),
                       F.col("itemset")[0] == F.col("_first"))
            .select("state", "itemset", "size", "support"))


def business_reviewer_jaccard(spark: SparkSession, data_dir: str, min_common: int = 8) -> DataFrame:
    """Business pairs sharing at least ``min_common`` reviewers, with the
    Jaccard similarity of their reviewer sets.

    Shared reviewers are pair supports over user baskets, so the miner's search for
    frequent pairs finds them. It needn't pair all businesses of the most active users.
    """
    items = basket_items(tables.reviews(spark, data_dir), "user_id", "business_id")
    sizes = items.groupBy("item").agg(F.count(F.lit(1)).alias("n_users"))
    pairs = I.frequent_pairs(items, min_common).select(F.col("itemset")[0].alias("item_a"), F.col("itemset")[1].alias("item_b"), "support")
    sa = sizes.select(F.col("item").alias("item_a"), F.col("n_users").alias("na"))
    sb = sizes.select(F.col("item").alias("item_b"), F.col("n_users").alias("nb"))
    return (pairs.join(sa, "item_a").join(sb, "item_b")
            .select(F.col("item_a").alias("business_a"), F.col("item_b").alias("business_b"),
                    F.col("support").alias("n_common"),
                    (F.col("support") / (F.col("na") + F.col("nb") - F.col("support"))).alias("jaccard")))


def reviewer_overlap_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of businesses and year: users who by then reviewed both, the new ones and all so far.

    A user joins a pair in the year of their first review of the second business. Pairs
    grow with the square of a user's reviews, so they are counted where they are formed.
    """
    r = tables.reviews(spark, data_dir)
    first = (r.select("user_id", "business_id", F.year(dates.review_time("date")).alias("year")).where("year is not null")
             .groupBy("user_id", "business_id").agg(F.min("year").alias("year")))
    pairs = I.placed_pairs(first.select(F.col("user_id").alias("basket"), F.col("business_id").alias("item"), "year"))
    gains = (pairs.groupBy("block", F.col("a.item").alias("business_a"), F.col("b.item").alias("business_b"),
                           F.greatest("a.year", "b.year").alias("year"))
             .agg(F.count(F.lit(1)).alias("n_new")))
    so_far = Window.partitionBy("business_a", "business_b", "block").orderBy("year")
    return gains.withColumn("n_common", F.sum("n_new").over(so_far)).drop("block")


def frequent_review_sequences(spark: SparkSession, data_dir: str, s: int = 8) -> DataFrame:
    """Orders in which at least ``s`` users first reviewed businesses: ``sequence, size, support``.

    Pairs of businesses that s users reviewed at all are found first. Users who follow an
    order then follow a longer one if they also follow the order with another last
    business, first reviewed on a later day. Users and businesses are numbered
    meanwhile, which keeps the rows short.
    """
    if s < 1:
        raise ValueError("the support threshold s must be >= 1")
    r = tables.reviews(spark, data_dir)
    checkpoint_dir(spark)
    first = (r.select("user_id", "business_id", F.to_date(dates.review_time("date")).alias("day")).where("day is not null")
             .groupBy("user_id", "business_id").agg(F.min("day").alias("day")))
    number = F.monotonically_increasing_id()
    users = first.select("user_id").distinct().withColumn("user", number).checkpoint()
    names = first.select("business_id").distinct().withColumn("business", number).checkpoint()
    first = (first.join(users, "user_id").join(names, "business_id")
             .select(F.col("user").alias("user_id"), F.col("business").alias("business_id"), "day").checkpoint())
    items = basket_items(first, "user_id", "business_id")
    both = I.holding_baskets(I.frequent_pairs(items, s).select("itemset").checkpoint(), items)
    for i in (0, 1):
        both = both.withColumn("business_id", F.col("itemset")[i]).join(
            first.select(F.col("user_id").alias("basket"), "business_id", F.struct("day", "business_id").alias(f"v{i}")),
            ["basket", "business_id"]).drop("business_id")
    v = F.array_sort(F.array("v0", "v1"))
    follows = (both.where("v0.day <> v1.day").select("basket", v.business_id.alias("sequence"), v[1].day.alias("day")))
    out, size = spark.createDataFrame([], "sequence array<long>, size int, support long"), 2
    while True:
        follows = follows.checkpoint()
        found = (follows.groupBy("sequence").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= s)
                 .select("sequence", F.lit(size).alias("size"), "support").checkpoint())
        if found.isEmpty():
            break
        out = out.union(found)
        known = (follows.join(found, "sequence", "left_semi")
                 .withColumn("start", F.slice("sequence", 1, size - 1)))
        later = known.select("basket", "start", F.col("day").alias("next_day"), F.element_at("sequence", -1).alias("next"))
        follows = (known.join(later, ["basket", "start"]).where("next_day > day")
                   .select("basket", F.array_append("sequence", F.col("next")).alias("sequence"), F.col("next_day").alias("day")))
        size += 1
    named = out.select("*", F.posexplode("sequence").alias("place", "business")).join(names, "business")
    return (named.groupBy("sequence", "size", "support")
            .agg(F.array_sort(F.collect_list(F.struct("place", "business_id"))).alias("named"))
            .select(F.col("named.business_id").alias("sequence"), "size", "support"))


def state_pairs_extract(spark: SparkSession, data_dir: str, state: str = "NV",
                        output_path: str | None = None) -> DataFrame:
    """One ``(user_id, business_id)`` pair per review of a business in
    ``state``; with ``output_path`` the pairs are also written there as a CSV
    folder with header ``user_id,business_id``, replacing earlier output."""
    from ..sources.pairs import write_pair_csv

    pairs = state_pairs(tables.reviews(spark, data_dir), tables.businesses(spark, data_dir), state)
    if output_path is not None:
        write_pair_csv(pairs, output_path)
    return pairs


# DuckDB statements of the same results, over views named after the tables.
CHECKIN_PAIRS_SQL = r"""
(SELECT line_id, f[1] AS user_id, f[2] AS business_id
 FROM (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM pair_lines)
 WHERE len(f) = 2 AND f[1] <> 'user_id')"""
PAIR_CSV_SCAN_SQL = f"SELECT line_id, user_id, business_id FROM {CHECKIN_PAIRS_SQL}"
USER_BASKETS_SQL = f"""
SELECT user_id, list_sort(list(DISTINCT business_id)) AS items,
       CAST(count(DISTINCT business_id) AS INTEGER) AS n_items
FROM {CHECKIN_PAIRS_SQL} GROUP BY user_id"""
BUSINESS_BASKETS_SQL = f"""
SELECT business_id, list_sort(list(DISTINCT user_id)) AS users,
       CAST(count(DISTINCT user_id) AS INTEGER) AS n_users
FROM {CHECKIN_PAIRS_SQL} GROUP BY business_id"""
_NV_PAIRS_SQL = """
(SELECT r.user_id, r.business_id FROM reviews r
 JOIN (SELECT DISTINCT business_id FROM businesses WHERE state = 'NV') b USING (business_id))"""
ACTIVE_USER_BASKETS_SQL = f"""
SELECT user_id, list_sort(list(DISTINCT business_id)) AS items,
       CAST(count(DISTINCT business_id) AS INTEGER) AS n_items
FROM {_NV_PAIRS_SQL} GROUP BY user_id HAVING count(DISTINCT business_id) > 10"""
_USER_ITEMS_SQL = f"(SELECT DISTINCT user_id AS b, business_id AS i FROM {CHECKIN_PAIRS_SQL})"
FREQUENT_ITEMS_SQL = f"SELECT i AS item, count(*) AS support FROM {_USER_ITEMS_SQL} GROUP BY i HAVING count(*) >= 8"
PRUNED_BASKETS_SQL = f"""
SELECT b AS user_id, list_sort(list(i)) AS items, CAST(count(*) AS INTEGER) AS n_items
FROM {_USER_ITEMS_SQL} WHERE i IN (SELECT item FROM ({FREQUENT_ITEMS_SQL})) GROUP BY b"""
_FREQ_PAIR_ROWS_SQL = f"""
(SELECT x.i AS a, y.i AS c, count(*) AS support
 FROM {_USER_ITEMS_SQL} x JOIN {_USER_ITEMS_SQL} y ON x.b = y.b AND x.i < y.i
 WHERE x.i IN (SELECT item FROM ({FREQUENT_ITEMS_SQL})) AND y.i IN (SELECT item FROM ({FREQUENT_ITEMS_SQL}))
 GROUP BY x.i, y.i)"""
FREQUENT_ITEM_PAIR_SUPPORTS_SQL = f"SELECT [a, c] AS itemset, support FROM {_FREQ_PAIR_ROWS_SQL}"
FREQUENT_PAIRS_SQL = f"SELECT [a, c] AS itemset, support FROM {_FREQ_PAIR_ROWS_SQL} WHERE support >= 8"
APRIORI_TRIPLE_CANDIDATES_SQL = f"""
WITH fp AS (SELECT a, c FROM {_FREQ_PAIR_ROWS_SQL} WHERE support >= 8)
SELECT [p.a, p.c, q.c] AS itemset FROM fp p JOIN fp q ON p.a = q.a AND p.c < q.c
JOIN fp r ON r.a = p.c AND r.c = q.c"""


def levelwise_itemsets_sql(items_sql: str, s: str) -> str:
    """DuckDB recursive statement of all itemsets with support >= ``s`` over
    ``items_sql`` (distinct ``b, i`` rows): each level extends occurrences
    by a later item of the same basket and keeps the frequent ones."""
    return f"""
WITH RECURSIVE m AS (SELECT b, i FROM {items_sql}),
occ(b, itemset, tail) AS (
  SELECT b, [i], i FROM m QUALIFY count(*) OVER (PARTITION BY i) >= {s}
  UNION ALL
  SELECT occ.b, list_append(occ.itemset, m.i), m.i
  FROM occ JOIN m ON m.b = occ.b AND m.i > occ.tail
  QUALIFY count(*) OVER (PARTITION BY list_append(occ.itemset, m.i)) >= {s})
SELECT itemset, CAST(len(itemset) AS INTEGER) AS size, count(*) AS support FROM occ GROUP BY itemset"""


FREQUENT_BUSINESS_SETS_SQL = levelwise_itemsets_sql(_USER_ITEMS_SQL, "8")
FREQUENT_USER_SETS_SQL = levelwise_itemsets_sql(
    f"(SELECT DISTINCT business_id AS b, user_id AS i FROM {CHECKIN_PAIRS_SQL})", "8")
ITEMSETS_BY_SIZE_SQL = f"""
SELECT size, count(*) AS n_itemsets, list_sort(list(itemset)) AS itemsets
FROM ({FREQUENT_BUSINESS_SETS_SQL}) GROUP BY size"""
MAXIMAL_FREQUENT_BUSINESS_SETS_SQL = f"""
WITH f AS ({FREQUENT_BUSINESS_SETS_SQL})
SELECT x.* FROM f x WHERE NOT EXISTS (
  SELECT 1 FROM f y WHERE y.size = x.size + 1 AND list_has_all(y.itemset, x.itemset))"""
CLOSED_FREQUENT_BUSINESS_SETS_SQL = f"""
WITH f AS ({FREQUENT_BUSINESS_SETS_SQL})
SELECT x.* FROM f x WHERE NOT EXISTS (
  SELECT 1 FROM f y WHERE y.size = x.size + 1 AND y.support = x.support AND list_has_all(y.itemset, x.itemset))"""
BUSINESS_ASSOCIATION_RULES_SQL = f"""
WITH f AS ({FREQUENT_BUSINESS_SETS_SQL}),
n AS (SELECT count(DISTINCT b) AS n FROM {_USER_ITEMS_SQL}),
r AS (SELECT list_filter(itemset, lambda x: x <> y) AS antecedent, y AS consequent, support
      FROM (SELECT itemset, unnest(itemset) AS y, support FROM f WHERE size > 1))
SELECT r.antecedent, r.consequent, r.support, r.support / fx.support AS confidence,
       r.support / fx.support * n.n / fy.support AS lift
FROM r JOIN f fx ON fx.itemset = r.antecedent JOIN f fy ON fy.itemset = [r.consequent], n
WHERE r.support / fx.support >= 0.5"""
FREQUENT_CATEGORY_SETS_SQL = """
WITH RECURSIVE bz AS (SELECT DISTINCT business_id, categories FROM businesses WHERE categories IS NOT NULL),
m AS (SELECT DISTINCT business_id AS b, unnest(string_split(categories, ', ')) AS i FROM bz),
mm AS (SELECT b, i FROM m WHERE i <> ''),
t AS (SELECT CAST(ceil(0.01 * (SELECT count(*) FROM bz)) AS BIGINT) AS s),
occ(b, itemset, tail) AS (
  SELECT b, [i], i FROM mm QUALIFY count(*) OVER (PARTITION BY i) >= (SELECT s FROM t)
  UNION ALL
  SELECT occ.b, list_append(occ.itemset, mm.i), mm.i
  FROM occ JOIN mm ON mm.b = occ.b AND mm.i > occ.tail
  QUALIFY count(*) OVER (PARTITION BY list_append(occ.itemset, mm.i)) >= (SELECT s FROM t))
SELECT itemset, CAST(len(itemset) AS INTEGER) AS size, count(*) AS support FROM occ GROUP BY itemset"""
STATE_FREQUENT_BUSINESS_SETS_SQL = """
WITH RECURSIVE bz AS (SELECT DISTINCT business_id, state FROM businesses WHERE state IS NOT NULL),
m AS (SELECT DISTINCT bz.state, r.user_id AS u, r.business_id AS i FROM reviews r JOIN bz USING (business_id)),
occ(state, u, itemset, tail) AS (
  SELECT state, u, [i], i FROM m QUALIFY count(*) OVER (PARTITION BY state, i) >= 8
  UNION ALL
  SELECT occ.state, occ.u, list_append(occ.itemset, m.i), m.i
  FROM occ JOIN m ON m.state = occ.state AND m.u = occ.u AND m.i > occ.tail
  QUALIFY count(*) OVER (PARTITION BY occ.state, list_append(occ.itemset, m.i)) >= 8)
SELECT state, itemset, CAST(len(itemset) AS INTEGER) AS size, count(*) AS support FROM occ GROUP BY state, itemset"""
BUSINESS_REVIEWER_JACCARD_SQL = """
WITH ub AS (SELECT DISTINCT user_id, business_id FROM reviews),
sz AS (SELECT business_id, count(*) AS n FROM ub GROUP BY business_id),
pr AS (SELECT x.business_id AS business_a, y.business_id AS business_b, count(*) AS n_common
       FROM ub x JOIN ub y ON x.user_id = y.user_id AND x.business_id < y.business_id
       GROUP BY 1, 2 HAVING count(*) >= 8)
SELECT business_a, business_b, n_common, n_common / (sa.n + sb.n - n_common) AS jaccard
FROM pr JOIN sz sa ON sa.business_id = business_a JOIN sz sb ON sb.business_id = business_b"""
ACTIVE_USER_ITEMSETS_SQL = levelwise_itemsets_sql(f"""
(SELECT b, i FROM (SELECT DISTINCT user_id AS b, business_id AS i FROM {_NV_PAIRS_SQL})
 QUALIFY count(*) OVER (PARTITION BY b) > 10)""", "20")
ITEMSET_SUPPORT_SQL = f"""
WITH f AS ({FREQUENT_BUSINESS_SETS_SQL}),
u AS (SELECT user_id, list(DISTINCT business_id) AS items FROM reviews GROUP BY user_id)
SELECT itemset, size, support AS checkin_support,
       (SELECT count(*) FROM u WHERE list_has_all(u.items, f.itemset)) AS review_support FROM f"""
BUSINESS_RECOMMENDATIONS_SQL = f"""
WITH r AS ({BUSINESS_ASSOCIATION_RULES_SQL}),
u AS (SELECT b AS user_id, list(i) AS items FROM {_USER_ITEMS_SQL} GROUP BY b),
p AS (SELECT user_id, consequent AS business_id, max(confidence) AS confidence FROM u JOIN r
      ON list_has_all(items, antecedent) AND NOT list_contains(items, consequent) GROUP BY user_id, consequent)
SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY confidence DESC, business_id) AS INTEGER) AS rank FROM p"""
REVIEWER_OVERLAP_GROWTH_SQL = f"""
WITH first AS (SELECT user_id, business_id, min(year({REVIEW_TIME_SQL})) AS y FROM reviews
               WHERE {REVIEW_TIME_SQL} IS NOT NULL GROUP BY ALL),
     gains AS (SELECT a.business_id AS business_a, b.business_id AS business_b, greatest(a.y, b.y) AS year, count(*) AS n_new
               FROM first a JOIN first b ON a.user_id = b.user_id AND a.business_id < b.business_id GROUP BY ALL)
SELECT *, sum(n_new) OVER (PARTITION BY business_a, business_b ORDER BY year) AS n_common FROM gains"""
