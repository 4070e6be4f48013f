"""The JSON reports: review summary, category ranking, busy businesses and
itemsets. Each writes one JSON object (see :mod:`revmine.sources.reports`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import itemsets as I
from ..operators.baskets import basket_items, qualified_baskets, state_pairs
from ..session import scratch_path
from ..sources import tables
from ..sources.pairs import read_pair_csv, write_pair_csv
from ..sources.reports import JsonArray, write_json_report
from .busy import busy_businesses, default_profile
from .categories import category_ranking
from .mining import checkin_items
from .reviews import review_summary
from ..operators.partitions import partition_profile, place_by_key


def write_review_summary(spark: SparkSession, data_dir: str, output_path: str, y: int = 2018,
                         m: int = 10, n: int = 10) -> dict:
    """``{A, B, C, D, E}``: rows, rows in year ``y``, distinct users, the top
    ``m`` users as ``[user_id, count]`` and the top ``n`` words. The row is
    bounded by ``m`` and ``n``, so it is fetched and written as it is."""
    row = review_summary(spark, data_dir, y, m, n).first()
    report = {"A": row["n_reviews"], "B": row["n_reviews_in_year"], "C": row["n_users"],
              "D": [[u["user_id"], u["n_reviews"]] for u in row["top_users"]],
              "E": list(row["top_words"])}
    write_json_report(spark, list(report.items()), output_path)
    return report


def write_category_ranking(spark: SparkSession, data_dir: str, output_path: str, n: int = 10) -> dict:
    """``{result: [[category, avg_stars], ...]}`` in rank order (``n`` rows)."""
    rows = category_ranking(spark, data_dir, n).orderBy("rank").collect()
    report = {"result": [[r["category"], r["avg_stars"]] for r in rows]}
    write_json_report(spark, list(report.items()), output_path)
    return report


def write_busy_business_report(spark: SparkSession, data_dir: str, output_path: str, n: int = 10,
                               n_partitions: int | None = None) -> DataFrame:
    """``{n_partitions, n_items, result: [[business_id, n_reviews], ...]}``.

    Without ``n_partitions`` the result keeps the engine's placement;
    otherwise it is placed by business_id into exactly that many partitions.
    ``n_items`` (one count per partition) is small; ``result`` is written by
    the executors. Returns the busy-business rows.
    """
    busy = busy_businesses(spark, data_dir, n)
    if n_partitions is None:
        busy, n_parts, profile = default_profile(spark, busy)
    else:
        busy = place_by_key(busy, n_partitions, "business_id")
        n_parts, profile = n_partitions, partition_profile(spark, busy, n_partitions)
    n_items = [r["n_items"] for r in profile.orderBy("partition_id").collect()]
    # one element per row: ["<business_id>",<n_reviews>]
    element = F.expr("concat(substring(to_json(array(business_id)), 1, "
                     "length(to_json(array(business_id))) - 1), ',', cast(n_reviews AS STRING), ']')")
    result = JsonArray(busy, element, F.array("business_id"))
    write_json_report(spark, [("n_partitions", n_parts), ("n_items", n_items), ("result", result)], output_path)
    return busy


def write_itemset_report(spark: SparkSession, candidates: DataFrame, frequent: DataFrame,
                         output_path: str) -> None:
    """``{Candidates, Frequent Itemsets}``: each a list of size groups of
    sorted itemsets, smallest size first, written by the executors."""
    def arr(df: DataFrame) -> JsonArray:
        return JsonArray(df, F.to_json(F.col("itemset")), F.col("itemset"), F.size("itemset"))
    write_json_report(spark, [("Candidates", arr(candidates)), ("Frequent Itemsets", arr(frequent))],
                      output_path)


def mine_with_report(items: DataFrame, s: int, n_chunks: int = 2,
                     output_path: str | None = None) -> DataFrame:
    """SON over ``(basket, item)`` rows: first-pass candidates, exact second
    pass; optionally writes the itemset report. Returns the frequent
    itemsets (``itemset, size, support``)."""
    cands, frequent = I.son_itemsets(items, s, n_chunks)
    if output_path is not None:
        write_itemset_report(items.sparkSession, cands, frequent, output_path)
    return frequent


def itemset_report(spark: SparkSession, data_dir: str, case: int = 1, s: int = 8, n_chunks: int = 2,
                   output_path: str | None = None) -> DataFrame:
    """The mining script's two cases over the check-in pairs: case 1 mines
    business sets over user baskets, case 2 user sets over business baskets."""
    return mine_with_report(checkin_items(spark, data_dir, case), s, n_chunks, output_path)


def active_user_itemset_report(spark: SparkSession, data_dir: str, state: str = "NV", k: int = 10,
                               s: int = 20, n_chunks: int = 2, pairs_path: str | None = None,
                               output_path: str | None = None) -> DataFrame:
    """From reviews to itemsets: the in-state review pairs are written as a
    CSV folder with header, read back as the miner's input (header lines
    dropped), baskets with at most ``k`` businesses are dropped, and the rest
    are mined with SON at support ``s``."""
    pairs_path = pairs_path or scratch_path(spark, "state-pairs")
    write_pair_csv(state_pairs(tables.reviews(spark, data_dir), tables.businesses(spark, data_dir), state),
                   pairs_path)
    items = qualified_baskets(basket_items(read_pair_csv(spark, pairs_path), "user_id", "business_id"), k)
    return mine_with_report(items, s, n_chunks, output_path)
