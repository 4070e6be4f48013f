"""Exact frequent-itemset mining as Spark jobs.

Vocabulary: a basket is a set of items; ``support(X)`` is the number of
baskets containing every item of ``X``; ``X`` is frequent when its support is
at least ``s`` (an absolute count). Inputs are distinct ``(basket, item)``
rows (see :mod:`revmine.operators.baskets`).

Level-wise mining (Apriori's level order, counted the set-oriented way):

* level 1 counts items and keeps the occurrences of frequent ones;
* level 2 finds the frequent pairs without forming the pairs of the largest baskets
  (see :func:`frequent_pairs`), then the baskets that hold them;
* level ``k+1`` joins occurrences of frequent ``k``-itemsets that share their
  basket and all items but the last. Every frequent ``(k+1)``-itemset comes from
  two such itemsets. Of these only sets whose every subset is frequent are counted;
* mining stops at the first empty level. Each level is checkpointed to the
  session's checkpoint folder, which cuts the lineage and survives executor
  loss, and only its row count reaches the driver.

Hot baskets: a basket with more than ``hot_basket_items`` items is split into
groups of about that many. Every pair of groups is a join key of its own, so the
quadratic pair work of one huge basket is shared by many tasks.

SON (Savasere, Omiecinski and Navathe, 1995) deals the baskets into chunks, one to a
task. Each task mines its chunk at the scaled threshold ``count * N >= s * n_chunk``; the
union of what they find is the candidate set, which the tasks then count in their
baskets. So baskets are shuffled once and afterwards only candidates and counts are
(see :mod:`revmine.operators.local_mining`). ``method="fpgrowth"`` uses Spark ML's
parallel FP-growth instead.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_dir
from .local_mining import local_candidates, local_support
from .partitions import place_by_rule

ITEMSET_SCHEMA = T.StructType([
    T.StructField("itemset", T.ArrayType(T.StringType())),
    T.StructField("size", T.IntegerType()),
    T.StructField("support", T.LongType()),
])

# Baskets with more frequent items than this are split across tasks.
HOT_BASKET_ITEMS = 5_000
TASK_ROWS = 8_000_000   # rows of a chunk that one task mines in memory
SENT_SETS = 200_000     # candidates that are sent to every task
MOST_BUCKETS = 1 << 26  # a bitmap of 8 MB
MOST_LEFT_OUT = 8       # baskets of an item that pairs are first looked for without
PLACED_PAIRS = 1_000_000  # pair occurrences that one task forms and counts


def _check_support(s: int) -> None:
    if s < 1:
        raise ValueError("the support threshold s must be >= 1")


def _ckpt(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def empty_itemsets(spark: SparkSession) -> DataFrame:
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in ITEMSET_SCHEMA])


@dataclass
class LevelwiseResult:
    """Per-level tables of a level-wise run: ``levels[k-1]`` has ``itemset``,
    ``support`` (and ``chunk`` for SON's first pass)."""
    levels: list[DataFrame] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)

    def itemsets(self, spark: SparkSession) -> DataFrame:
        out = empty_itemsets(spark)
        for lvl in self.levels:
            out = out.unionByName(lvl.select("itemset", F.size("itemset").cast("int").alias("size"),
                                             F.col("support").cast("long").alias("support")))
        return out


def _kept_columns(df: DataFrame) -> list[str]:
    return ["basket"] + (["chunk"] if "chunk" in df.columns else [])


def basket_pairs(occ: DataFrame, hot_basket_items: int = HOT_BASKET_ITEMS) -> DataFrame:
    """Occurrences of all pairs of ``last`` items within each basket."""
    cols = _kept_columns(occ)
    # basket sizes by aggregation (partial counts), not by a window, so a
    # huge basket is never sorted inside one task
    groups = occ.groupBy("basket").agg(F.ceil(F.count(F.lit(1)) / F.lit(hot_basket_items)).cast("int").alias("_n"))
    sized = occ.select(*cols, "last").join(groups, "basket")
    own, others = F.pmod(F.hash("last"), F.col("_n")), F.explode(F.sequence(F.lit(0), F.col("_n") - 1))
    left = sized.select(*cols, own.alias("_i"), others.alias("_j"), F.col("last").alias("_a"))
    right = sized.select("basket", others.alias("_i"), own.alias("_j"), "last")
    return (left.join(right, ["basket", "_i", "_j"]).where(F.col("last") > F.col("_a"))
            .select(*cols, F.array("_a", "last").alias("itemset"), "last"))


def placed_pairs(rows: DataFrame, pairs_per_task: int = PLACED_PAIRS) -> DataFrame:
    """``block, a, b``: all pairs of items within each basket, every pair of items in one partition.

    ``rows`` has distinct ``basket, item`` and may have more columns; ``a`` and ``b`` are
    structs of all but the basket. Items are dealt into groups, and a block holds the pairs
    of two groups. It is sent what each basket has in these groups and forms the pairs
    itself. So pairs are never shuffled if they are counted by ``block`` and items.
    """
    rows = _ckpt(rows)
    pairs = rows.groupBy("basket").agg(F.count(F.lit(1)).alias("n")).agg(F.sum(F.expr("n * (n - 1D) / 2"))).first()[0]
    n = max(1, math.ceil(math.sqrt((pairs or 0) / pairs_per_task)))
    parts = (rows.groupBy("basket", F.pmod(F.xxhash64("item"), F.lit(n)).cast("int").alias("_group"))
             .agg(F.collect_list(F.struct("item", *[c for c in rows.columns if c not in ("basket", "item")])).alias("_part")))
    left = parts.select("basket", F.col("_group").alias("_i"), F.col("_part").alias("_left"))
    right = parts.select("basket", F.col("_group").alias("_j"), F.col("_part").alias("_right"))
    blocks = (left.join(right, "basket").where(F.array_min("_left") < F.array_max("_right"))
              .select((F.col("_i") * n + F.col("_j")).alias("block"), "_left", "_right"))
    return (place_by_rule(blocks, n * n, "block").select("block", F.explode("_left").alias("a"), "_right")
            .select("block", "a", F.explode("_right").alias("b")).where(F.col("a") < F.col("b")))


def _basket_extensions(occ: DataFrame, k: int) -> DataFrame:
    """Occurrences of ``k``-itemsets from two of size ``k-1`` that differ in their last item."""
    occ = occ.withColumn("_prefix", F.slice("itemset", 1, k - 2))
    right = occ.select("basket", "_prefix", F.col("last").alias("_next"))
    return (occ.join(right, ["basket", "_prefix"]).where(F.col("_next") > F.col("last"))
            .select(*_kept_columns(occ), F.array_append("itemset", F.col("_next")).alias("itemset"),
                    F.col("_next").alias("last")))


def pair_bucket(first_item: str, n_buckets: int) -> F.Column:
    """Hash bucket of a pair, by the CRC-32 of its smaller item."""
    return F.pmod(F.crc32(F.col(first_item).cast("binary")), F.lit(n_buckets)).cast("int")


def _in_full_buckets(pairs: DataFrame, s: int, n_buckets: int) -> DataFrame:
    """Pair occurrences in hash buckets that hold at least ``s`` of them (Park,
    Chen and Yu, 1995). A bucket has at least as many occurrences as each of
    its pairs, so no frequent pair is lost.

    The full buckets are a bitmap of ``n_buckets`` bits, in rows of 64. It is sent to
    the tasks that form the pairs, so that pairs in other buckets are never shuffled.
    """
    if not 1 <= n_buckets <= MOST_BUCKETS:
        raise ValueError(f"n_buckets must be from 1 to {MOST_BUCKETS}")
    bucket = F.pmod(F.xxhash64("itemset"), F.lit(n_buckets))
    counts = pairs.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= s)
    full = (counts.groupBy(F.expr("_bucket div 64").alias("_word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(_bucket % 64 as int))")).alias("_full")))
    return (pairs.withColumn("_bucket", bucket).withColumn("_word", F.expr("_bucket div 64"))
            .join(F.broadcast(full), "_word").where(F.expr("getbit(_full, _bucket % 64) = 1"))
            .drop("_word", "_bucket", "_full"))


def _count(occ: DataFrame) -> DataFrame:
    return occ.groupBy(*_kept_columns(occ)[1:], "itemset").agg(F.count(F.lit(1)).alias("support"))


def levelwise(items: DataFrame, s: int, *, chunk_sizes: DataFrame | None = None,
              n_baskets: int | None = None, candidates: DataFrame | None = None,
              max_size: int | None = None, n_buckets: int | None = None,
              hot_basket_items: int = HOT_BASKET_ITEMS) -> LevelwiseResult:
    """Level-wise mining over distinct ``(basket, item)`` rows.

    Without ``chunk_sizes`` it returns the itemsets with support >= ``s``. With
    it (SON's first pass; ``chunk, n_chunk``) every row has a ``chunk`` too and
    a level keeps ``(chunk, itemset)`` when ``support * n_baskets >= s * n_chunk``.
    With ``candidates`` (``itemset`` rows, SON's second pass) only candidate
    itemsets are counted. ``n_buckets`` switches on the pair prefilter.
    """
    _check_support(s)
    result = LevelwiseResult()
    if candidates is not None:
        candidates = _ckpt(candidates.select("itemset", F.size("itemset").alias("k")).distinct())

    def frequent(counts: DataFrame) -> DataFrame:
        if chunk_sizes is None:
            return counts.where(F.col("support") >= s)
        return (counts.join(chunk_sizes, "chunk")
                .where(F.col("support") * F.lit(n_baskets) >= F.lit(s) * F.col("n_chunk")).drop("n_chunk"))

    occ = items.select(*_kept_columns(items), F.array("item").alias("itemset"), F.col("item").alias("last"))
    k = 1
    while True:
        if candidates is not None:
            occ = occ.join(candidates.where(F.col("k") == k).select("itemset"), "itemset", "left_semi")
        occ = occ.persist()  # counted, then filtered
        level = _ckpt(frequent(_count(occ)))
        n_level = level.count()
        if n_level:
            result.levels.append(level)
            result.sizes.append(n_level)
        if not n_level or k == max_size:
            occ.unpersist()
            return result
        kept = _ckpt(occ.join(level.drop("support"), _kept_columns(occ)[1:] + ["itemset"], "left_semi"))
        occ.unpersist()
        k += 1
        if k > 2:
            occ = _basket_extensions(kept, k)
            if chunk_sizes is None and candidates is None:
                # sets with an infrequent subset can't be frequent; placed by itemset, the rest is counted there
                occ = occ.join(apriori_candidates(level, k - 1), "itemset", "left_semi")
        elif chunk_sizes is None and candidates is None and n_buckets is None:
            single = kept.select("basket", F.col("last").alias("item"))
            pairs = _ckpt(_common_pairs(single, s, hot_basket_items).select("itemset"))
            occ = holding_baskets(pairs, single).withColumn("last", F.col("itemset")[1])
        else:
            occ = basket_pairs(kept, hot_basket_items)
            if n_buckets is not None and chunk_sizes is None:
                occ = _in_full_buckets(occ, s, n_buckets)


def frequent_single_items(items: DataFrame, s: int) -> DataFrame:
    """Items contained in at least ``s`` baskets: ``item, support``."""
    _check_support(s)
    return (items.groupBy("item").agg(F.count(F.lit(1)).alias("support"))
            .where(F.col("support") >= s))


def prune_baskets(items: DataFrame, s: int) -> DataFrame:
    """Remove from every basket the items contained in fewer than ``s``
    baskets; baskets left empty disappear. Exploded rows."""
    freq = frequent_single_items(items, s).select("item")
    return items.join(freq, "item", "left_semi").select("basket", "item")


def cooccurring_pairs(items: DataFrame, min_item_support: int = 1,
                      hot_basket_items: int = HOT_BASKET_ITEMS) -> DataFrame:
    """Exact support of every pair of items (each in at least
    ``min_item_support`` baskets) occurring together in a basket:
    ``item_a < item_b, support``. One extension level of the miner."""
    return (_count(_frequent_item_pairs(items, min_item_support, hot_basket_items))
            .select(F.col("itemset")[0].alias("item_a"), F.col("itemset")[1].alias("item_b"), "support"))


def _frequent_item_pairs(items: DataFrame, s: int, hot_basket_items: int = HOT_BASKET_ITEMS) -> DataFrame:
    kept = _ckpt(prune_baskets(items, s))
    return basket_pairs(kept.withColumnRenamed("item", "last"), hot_basket_items)


def _common_pairs(items: DataFrame, s: int, hot_basket_items: int = HOT_BASKET_ITEMS) -> DataFrame:
    """``itemset, support`` of the pairs in at least ``s`` baskets, for stored rows of frequent items.

    Every item first leaves out its ``n`` largest baskets. A frequent pair may lose up to
    ``n`` common baskets for each of its items, but they are the same ones where both
    leave them out: in one order of baskets, the largest that the pair shares are among
    the first to go for either item. So ``s - n`` of them always stay. The few pairs with
    that many then get their support from the baskets left out.
    """
    n = min(s // 2, MOST_LEFT_OUT)
    sizes = items.groupBy("basket").agg(F.count(F.lit(1)).alias("_size"))
    largest_first = Window.partitionBy("item").orderBy(F.desc("_size"), "basket")
    left_out = _ckpt(items.join(sizes, "basket").withColumn("_nth", F.row_number().over(largest_first))
                     .where(F.col("_nth") <= n).select("basket", "item"))
    rest = items.join(left_out, ["basket", "item"], "left_anti")
    found = _ckpt(_count(basket_pairs(rest.withColumnRenamed("item", "last"), hot_basket_items))
                  .where(F.col("support") >= s - n))
    a, b = F.col("itemset")[0], F.col("itemset")[1]
    ends = found.select("itemset", F.explode(F.array(F.struct(a.alias("item"), b.alias("other")),
                                                     F.struct(b.alias("item"), a.alias("other")))).alias("_end"))
    more = (ends.select("itemset", "_end.*").join(left_out, "item")
            .join(items.withColumnRenamed("item", "other"), ["basket", "other"], "left_semi")
            .select("itemset", "basket").distinct())
    return (found.union(_count(more)).groupBy("itemset").agg(F.sum("support").alias("support"))
            .where(F.col("support") >= s))


def frequent_pairs(items: DataFrame, s: int, n_buckets: int | None = None) -> DataFrame:
    """Pairs of items contained together in at least ``s`` baskets:
    ``itemset`` (two items ascending) and ``support``.

    With ``n_buckets`` all pairs are formed, but only occurrences in full hash buckets
    are counted per pair; the result is the same.
    """
    _check_support(s)
    if n_buckets is None:
        return _common_pairs(_ckpt(prune_baskets(items, s)), s)
    pairs = _in_full_buckets(_frequent_item_pairs(items, s), s, n_buckets)
    return _count(pairs).where(F.col("support") >= s)


def pair_buckets(items: DataFrame, s: int, n_buckets: int) -> DataFrame:
    """What a prefilter with buckets by the pairs' smaller item would see in each:
    ``bucket, n_occurrences, is_kept, n_frequent_pairs``."""
    pairs = cooccurring_pairs(items, s)
    found = (pairs.groupBy(pair_bucket("item_a", n_buckets).alias("bucket"))
             .agg(F.sum("support").alias("n"), F.count_if(F.col("support") >= s).alias("frequent")))
    n = F.coalesce("n", F.lit(0))
    return (items.sparkSession.range(n_buckets).select(F.col("id").cast("int").alias("bucket"))
            .join(found, "bucket", "left")
            .select("bucket", n.alias("n_occurrences"), (n >= s).alias("is_kept"),
                    F.coalesce("frequent", F.lit(0)).alias("n_frequent_pairs")))


def holding_baskets(itemsets: DataFrame, items: DataFrame) -> DataFrame:
    """(itemset, basket): the baskets that contain each of the given itemsets.

    A set-containment join with an equi-key: each itemset is joined to the
    baskets holding its rarest item, and a basket contains the itemset when
    all its other items are found in it (an equi-join on ``(basket, item)``).
    Anchoring on the rarest item bounds the work by that item's support.
    """
    sup = items.groupBy("item").agg(F.count(F.lit(1)).alias("_sup"))
    exploded = itemsets.select("itemset", F.explode("itemset").alias("item")).join(sup, "item")
    # an itemset with an item that is in no basket never finds all its items
    anchor = (exploded.groupBy("itemset").agg(F.min(F.struct("_sup", "item"))["item"].alias("anchor"))
              .withColumn("_k", F.size(F.array_distinct("itemset"))))
    holders = anchor.join(items.withColumnRenamed("item", "anchor"), "anchor")
    others = (holders.select("itemset", "basket", "_k", F.explode(F.array_distinct("itemset")).alias("item"))
              .join(items, ["basket", "item"], "left_semi"))
    return (others.groupBy("itemset", "basket", "_k").agg(F.count(F.lit(1)).alias("_found"))
            .where(F.col("_found") == F.col("_k")).select("itemset", "basket"))


def itemset_support(itemsets: DataFrame, items: DataFrame) -> DataFrame:
    """Exact support of given itemsets (any sizes, not necessarily closed
    under subsets) over ``(basket, item)`` rows: ``itemset, support``."""
    counted = holding_baskets(itemsets, items).groupBy("itemset").agg(F.count(F.lit(1)).alias("support"))
    return (itemsets.select("itemset").distinct().join(counted, "itemset", "left")
            .select("itemset", F.coalesce("support", F.lit(0)).cast("long").alias("support")))


def apriori_triple_candidates(pairs: DataFrame) -> DataFrame:
    """Triples all three of whose pairs are in ``pairs`` (``itemset`` of two
    items): the triangles of the frequent-pair graph.

    Edges are oriented from the endpoint of lower ``(degree, id)`` to the
    higher one, and each triangle is found once from its lowest vertex by
    joining two out-edges and looking up the closing edge. Every out-degree
    is at most ``sqrt(2 * edges)``, so no vertex expands more than that many
    partners, whatever the degree of a popular item.
    """
    e = pairs.select(F.col("itemset")[0].alias("a"), F.col("itemset")[1].alias("b")).distinct()
    deg = (e.select(F.col("a").alias("v")).unionAll(e.select(F.col("b").alias("v")))
           .groupBy("v").agg(F.count(F.lit(1)).alias("d")))
    ea = (e.join(deg.withColumnRenamed("v", "a").withColumnRenamed("d", "da"), "a")
          .join(deg.withColumnRenamed("v", "b").withColumnRenamed("d", "db"), "b"))
    rank_a = F.struct(F.col("da").alias("d"), F.col("a").alias("v"))
    rank_b = F.struct(F.col("db").alias("d"), F.col("b").alias("v"))
    a_first = rank_a < rank_b
    out = ea.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("src"),
                    F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("dst"),
                    F.when(a_first, rank_b).otherwise(rank_a).alias("rk"))
    w1 = out.select("src", F.col("dst").alias("x"), F.col("rk").alias("rx"))
    w2 = out.select("src", F.col("dst").alias("y"), F.col("rk").alias("ry"))
    wedges = w1.join(w2, "src").where(F.col("rx") < F.col("ry"))
    closing = out.select(F.col("src").alias("x"), F.col("dst").alias("y"))
    tri = wedges.join(closing, ["x", "y"], "left_semi")
    return tri.select(F.array_sort(F.array("src", "x", "y")).alias("itemset"))


def apriori_candidates(level: DataFrame, k: int) -> DataFrame:
    """Size ``k+1`` itemsets all of whose ``k``-subsets are in ``level``
    (``itemset`` column of ``k``-itemsets).

    Two ``k``-itemsets sharing their first ``k-1`` items give a candidate;
    the remaining subsets are checked with a join on the exploded drop-one
    subsets. For ``k = 2`` the triangle listing above is used.
    """
    if k == 1:
        raise ValueError("pair candidates are all pairs of items; count co-occurring pairs instead")
    if k == 2:
        return apriori_triple_candidates(level)
    lv = level.select("itemset", F.slice("itemset", 1, k - 1).alias("prefix"),
                      F.element_at("itemset", k).alias("last"))
    a, b = lv.alias("a"), lv.alias("b")
    cand = (a.join(b, (F.col("a.prefix") == F.col("b.prefix")) & (F.col("a.last") < F.col("b.last")))
            .select(F.array_append(F.col("a.itemset"), F.col("b.last")).alias("itemset")))
    subsets = cand.select("itemset", F.explode(drop_one_subsets("itemset")).alias("sub"))
    found = subsets.join(level.select(F.col("itemset").alias("sub")), "sub")
    return (found.groupBy("itemset").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == k + 1).select("itemset"))


def drop_one_subsets(itemset: str) -> F.Column:
    """Array of the subsets of ``itemset`` with exactly one item removed."""
    arr = F.col(itemset)
    return F.transform(F.sequence(F.lit(0), F.size(arr) - 1),
                       lambda i: F.filter(arr, lambda x, j: j != i))


def counted_candidates(items: DataFrame, s: int) -> DataFrame:
    """Every candidate of three or more items, whose one-smaller subsets are all
    frequent, with its support: ``itemset, size, support``.

    A basket holds a candidate if it holds the two frequent itemsets that the candidate
    is made of, so only baskets of frequent itemsets are looked at.
    """
    _check_support(s)
    items = _ckpt(prune_baskets(items, s))
    level, k = _ckpt(_common_pairs(items, s)), 2
    occ = _ckpt(holding_baskets(level, items).withColumn("last", F.col("itemset")[1]))
    out = empty_itemsets(items.sparkSession)
    while True:
        candidates = _ckpt(apriori_candidates(level, k))
        if candidates.isEmpty():
            return out
        k += 1
        occ = _ckpt(_basket_extensions(occ, k).join(candidates, "itemset", "left_semi"))
        found = _ckpt(candidates.join(_count(occ), "itemset", "left")
                      .select("itemset", F.lit(k).alias("size"), F.coalesce("support", F.lit(0)).alias("support")))
        out = out.unionByName(found)
        level = found.where(F.col("support") >= s)
        occ = occ.join(level.select("itemset"), "itemset", "left_semi")


def merged_chunks(sizes: list[int], s: int) -> list[int]:
    """The new chunk of each chunk, so that every local threshold is above 1.

    A chunk with a share of 1/s of all baskets or less would call every subset
    of its baskets frequent. Small chunks are put together until they have more;
    what is left over joins the last chunk. With s = 1 there is one chunk.
    """
    new, chunk, held = [0] * len(sizes), 0, 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        new[i] = chunk
        held += sizes[i]
        if held * s > sum(sizes):
            chunk, held = chunk + 1, 0
    last = max(0, chunk - 1)
    return [min(c, last) for c in new]


@dataclass
class Chunks:
    """Baskets dealt into chunks: ``rows`` has (chunk, basket, item), a chunk to a partition, sorted by basket."""
    rows: DataFrame
    n_baskets: list[int]
    n_rows: list[int]

    def least(self, s: int) -> list[int]:
        """SON's local thresholds: a chunk's share of ``s``, rounded up."""
        return [-(-s * n // sum(self.n_baskets)) for n in self.n_baskets]


def dealt_baskets(items: DataFrame, s: int, n_chunks: int | None = None, task_rows: int = TASK_ROWS) -> Chunks:
    """Deal baskets by a hash of their ids into at most ``n_chunks`` chunks, of which small ones are merged.

    Without a number there are two, or as many as it takes for a chunk to fill half of
    ``task_rows``, but no more than half of ``s``: a threshold can't be shared further.
    """
    if n_chunks is None:
        items = _ckpt(items.select("basket", "item"))
        n_chunks = max(1, min(s // 2, max(2, -(-2 * items.count() // task_rows))))

    def placed(rows: DataFrame, chunk: F.Column, n: int) -> DataFrame:
        rows = rows.select("basket", "item", chunk.cast("int").alias("chunk"))
        return _ckpt(place_by_rule(rows, n, "chunk").sortWithinPartitions("basket"))

    rows = placed(items, F.pmod(F.xxhash64("basket"), F.lit(n_chunks)), n_chunks)
    n_baskets, n_rows = [0] * n_chunks, [0] * n_chunks
    for found in (rows.groupBy("chunk", "basket").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("chunk").agg(F.count(F.lit(1)).alias("baskets"), F.sum("n").alias("rows")).collect()):
        n_baskets[found["chunk"]], n_rows[found["chunk"]] = found["baskets"], found["rows"]
    new = merged_chunks(n_baskets, s)
    n_new = max(new) + 1
    if n_new < n_chunks:
        rows = placed(rows, F.array(*map(F.lit, new))[F.col("chunk")], n_new)
    total = lambda sizes: [sum(n for n, to in zip(sizes, new, strict=True) if to == c) for c in range(n_new)]
    return Chunks(rows, total(n_baskets), total(n_rows))


def chunk_candidates(chunks: Chunks, s: int, max_size: int | None = None, task_rows: int = TASK_ROWS) -> DataFrame:
    """SON's first pass: ``itemset`` rows frequent in at least one chunk at its share of the threshold.

    Each task mines its own chunk. With a chunk of more than ``task_rows`` rows, which
    a low threshold can enforce, all chunks are mined level by level as distributed tables.
    """
    spark = chunks.rows.sparkSession
    if not sum(chunks.n_rows):
        return spark.createDataFrame([], "itemset array<string>")
    if max(chunks.n_rows) <= task_rows:
        return _ckpt(local_candidates(chunks.rows, chunks.least(s), max_size))
    sizes = spark.createDataFrame(list(enumerate(chunks.n_baskets)), "chunk int, n_chunk long")
    found = levelwise(chunks.rows, s, chunk_sizes=sizes, n_baskets=sum(chunks.n_baskets), max_size=max_size)
    return found.itemsets(spark).select("itemset").distinct()


def son_candidates(items: DataFrame, s: int, n_chunks: int | None = 2, max_size: int | None = None,
                   task_rows: int = TASK_ROWS) -> tuple[DataFrame, int]:
    """SON's first pass over ``(basket, item)`` rows: ``(itemset rows, number of baskets)``."""
    _check_support(s)
    chunks = dealt_baskets(items, s, n_chunks, task_rows)
    return chunk_candidates(chunks, s, max_size, task_rows), sum(chunks.n_baskets)


def son_itemsets(items: DataFrame, s: int, n_chunks: int | None = None, max_size: int | None = None,
                 task_rows: int = TASK_ROWS, sent_sets: int = SENT_SETS) -> tuple[DataFrame, DataFrame]:
    """Both passes of SON: the candidates, and the frequent itemsets with their exact support.

    The second pass counts the candidates where the baskets already lie. More than
    ``sent_sets`` candidates aren't sent to the tasks but joined level by level.
    """
    _check_support(s)
    chunks = dealt_baskets(items, s, n_chunks, task_rows)
    candidates = chunk_candidates(chunks, s, max_size, task_rows)
    n = candidates.count()
    if n == 0:
        return candidates, empty_itemsets(items.sparkSession)
    if n > sent_sets:
        return candidates, levelwise(items, s, candidates=candidates).itemsets(items.sparkSession)
    support = local_support(chunks.rows, candidates.toArrow()).where(F.col("support") >= s)
    return candidates, support.select("itemset", F.size("itemset").alias("size"), "support")


def frequent_itemsets(items: DataFrame, s: int, method: str | None = None,
                      n_chunks: int | None = None, max_size: int | None = None,
                      n_buckets: int | None = None) -> DataFrame:
    """All itemsets with support >= ``s``: ``itemset`` (items ascending in
    code-point order), ``size``, ``support``.

    ``method`` is ``"levelwise"`` (default), ``"son"`` or ``"fpgrowth"`` (Spark ML).
    All three return the same rows. SON is quicker on small tables, but with a low
    threshold its chunks may call very many sets frequent. ``n_buckets`` gives
    level-wise mining a hash-bucket prefilter for pairs, with the same rows.
    """
    _check_support(s)
    spark = items.sparkSession
    if method in (None, "levelwise"):
        return levelwise(items, s, max_size=max_size, n_buckets=n_buckets).itemsets(spark)
    if method == "son":
        return son_itemsets(items, s, n_chunks, max_size)[1]
    if method == "fpgrowth":
        return fpgrowth_itemsets(items, s, max_size)
    raise ValueError(f"unknown method {method!r}")


def fpgrowth_itemsets(items: DataFrame, s: int, max_size: int | None = None) -> DataFrame:
    """Frequent itemsets with Spark ML's parallel FP-growth.

    FP-growth takes a fraction and rounds ``fraction * N`` up, so the
    threshold is passed as ``(s - 0.5) / N``; with ``s > N`` nothing can be
    frequent and no model is fitted.
    """
    from pyspark.ml.fpm import FPGrowth

    _check_support(s)
    spark = items.sparkSession
    baskets = items.groupBy("basket").agg(F.collect_list("item").alias("items"))
    n = baskets.count()
    if n == 0 or s > n:
        return empty_itemsets(spark)
    model = FPGrowth(itemsCol="items", minSupport=(s - 0.5) / n, minConfidence=1.0).fit(baskets)
    out = model.freqItemsets.select(F.array_sort("items").alias("itemset"),
                                    F.size("items").cast("int").alias("size"),
                                    F.col("freq").cast("long").alias("support")) \
        .where(F.col("support") >= s)
    if max_size is not None:
        out = out.where(F.col("size") <= max_size)
    return out


def itemsets_by_size(itemsets: DataFrame) -> DataFrame:
    """One row per size: ``size, n_itemsets, itemsets`` (sorted
    lexicographically item by item)."""
    return (itemsets.groupBy("size")
            .agg(F.count(F.lit(1)).alias("n_itemsets"),
                 F.array_sort(F.collect_list("itemset")).alias("itemsets")))


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Frequent itemsets contained in no larger frequent itemset. Frequent
    sets are closed under subsets, so only one-larger supersets need to be
    looked at: every drop-one subset of a frequent set is not maximal."""
    covered = (itemsets.where(F.col("size") > 1)
               .select(F.explode(drop_one_subsets("itemset")).alias("itemset")).distinct())
    return itemsets.join(covered, "itemset", "left_anti")


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Frequent itemsets with no proper superset of equal support. If a
    superset keeps the support, so does a one-larger superset, which is then
    frequent too; so only one-larger frequent supersets are compared."""
    sup = itemsets.select(F.col("itemset").alias("sub"), F.col("support").alias("sub_support"))
    pairs = (itemsets.where(F.col("size") > 1)
             .select(F.explode(drop_one_subsets("itemset")).alias("sub"), "support"))
    not_closed = (pairs.join(sup, "sub").where(F.col("support") == F.col("sub_support"))
                  .select(F.col("sub").alias("itemset")).distinct())
    return itemsets.join(not_closed, "itemset", "left_anti")


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float) -> DataFrame:
    """Rules ``X -> y`` from frequent itemsets: for every frequent ``Z`` with
    at least two items and every ``y`` in ``Z``, ``X = Z - {y}``;
    ``confidence = support(Z) / support(X)``, ``lift = confidence * N /
    support({y})``. Every subset of a frequent set is frequent, so both
    lookups are equi-joins on the itemset table."""
    z = itemsets.where(F.col("size") > 1).select("itemset", "support")
    rules = z.select(F.explode("itemset").alias("consequent"), "itemset", "support") \
        .select(F.array_remove("itemset", F.col("consequent")).alias("antecedent"), "consequent", "support")
    sup_x = itemsets.select(F.col("itemset").alias("antecedent"), F.col("support").alias("sup_x"))
    sup_y = itemsets.where(F.col("size") == 1).select(F.col("itemset")[0].alias("consequent"),
                                                      F.col("support").alias("sup_y"))
    return (rules.join(sup_x, "antecedent").join(sup_y, "consequent")
            .select("antecedent", "consequent", "support",
                    (F.col("support") / F.col("sup_x")).alias("confidence"),
                    (F.col("support") / F.col("sup_x") * F.lit(float(n_baskets)) / F.col("sup_y")).alias("lift"))
            .where(F.col("confidence") >= F.lit(min_confidence)))
