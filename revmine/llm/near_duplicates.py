"""Groups of near-duplicate documents by an exact Jaccard join on word n-grams.

A document is the set of its word n-grams. Documents with equal sets form a class,
and the join runs between classes:

1. N-grams that only one class has can't be in an intersection. They are found first,
   in hash buckets of packed n-grams, and with them all classes whose shared n-grams
   are too few for any link. This leaves the classes that may have a partner.
2. These are joined by prefix filtering. N-grams are ordered rare first, and two sets
   that are similar enough share one among their first few. Candidates that differ too
   much in length, meet too late in the order (positional filter) or agree too little
   in the rest (suffix filter, on counts by hash range) are dropped.
3. Each pair is verified once, on its whole sets.

A group of near copies would make candidates of all its pairs. So each n-gram's classes
are first compared with one of them, the one with the fewest n-grams of its own; only
classes that this leaves unconnected are compared with each other, and of these only
ones whose sizes and n-grams of their own leave room for a link.

Rows that repeat a doc_id are kept apart. An empty table gives an empty result.

Words are split at ASCII white space, and A-Z count as lower case. A shorter text is
one n-gram. Null texts and texts without words are in no group but their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmine.llm.components import components, stored
from revmine.llm.storage import new_folder
from revmine.llm.words import mixed, ngrams, pieces, word_hashes

BUCKET_GRAMS = 2_500_000     # n-grams that one task sorts at a time
RANGES = 16                  # hash ranges of the suffix filter
PACKED = "bucket long, known boolean, keys binary, sizes binary, counts binary, grams binary"
SUSPECTS = "key long, n int, grams array<long>"


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct n-grams in order, the places where they begin, and the sets' hashes."""
    grams, at = ngrams(*word_hashes(texts), words)
    doc = np.repeat(np.arange(len(texts)), np.diff(at))
    order = np.lexsort((grams, doc))
    grams, doc = grams[order], doc[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1])
    grams, doc = grams[new], doc[new]
    at = np.searchsorted(doc, np.arange(len(texts) + 1))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams))])
    return grams.view(np.int64), at, mixed(total[at[1:]] - total[at[:-1]]).view(np.int64)


def profiles(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n, key): size and hash of every document's n-gram set."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in pieces(batch.column(1)):
                _, cuts, keys = shingle_sets(part, words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), pa.array(np.diff(cuts)), pa.array(keys)],
                    ["doc_id", "n", "key"])
                at += len(part)
    return docs.select("doc_id", "text").mapInArrow(profile, "doc_id long, n long, key long")


def _packed(bucket: int, known: bool, keys: np.ndarray, sizes: np.ndarray, grams: np.ndarray) -> dict:
    """One row for n-grams whose sets (``keys``) come in runs."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return {"bucket": bucket, "known": known, "keys": keys[first].tobytes(),
            "sizes": sizes[first].astype(np.uint32).tobytes(),
            "counts": np.diff(np.append(first, len(keys))).astype(np.uint32).tobytes(), "grams": grams.tobytes()}


def _unpacked(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, size of its set, n-gram and the row's ``known`` for every packed n-gram."""
    joined = {name: b"".join(rows[name].to_pylist()) for name in ("keys", "sizes", "counts", "grams")}
    counts = np.frombuffer(joined["counts"], np.uint32)
    of_row = [len(k) // 8 for k in rows["keys"].to_pylist()]
    known = np.repeat(np.repeat(np.array(rows["known"].to_pylist(), bool), of_row), counts)
    return (np.repeat(np.frombuffer(joined["keys"], np.int64), counts),
            np.repeat(np.frombuffer(joined["sizes"], np.uint32), counts),
            np.frombuffer(joined["grams"], np.int64), known)


def _split(bucket: np.ndarray, known: bool, keys: np.ndarray, sizes: np.ndarray, grams: np.ndarray) -> Iterator[dict]:
    order = np.lexsort((keys, bucket))
    keys, sizes, grams, bucket = keys[order], sizes[order], grams[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    for some in np.split(np.arange(len(bucket)), cuts) if len(bucket) else ():
        s = slice(some[0], some[-1] + 1)
        yield _packed(int(bucket[s.start]), known, keys[s], sizes[s], grams[s])


def _rows(rows: Iterator[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(list(rows), pa.schema([
        ("bucket", pa.int64()), ("known", pa.bool_()), *((c, pa.binary()) for c in ("keys", "sizes", "counts", "grams"))]))


def suspects(docs: DataFrame, words: int, percent: int, buckets: int) -> DataFrame:
    """Classes of which enough n-grams occur in other classes, with these n-grams."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for part in (p for batch in batches for p in pieces(batch.column(0), 4 << 20)):
            grams, cuts, keys = shingle_sets(part, words)
            size = np.diff(cuts)
            _, first = np.unique(keys, return_index=True)  # equal sets count once in a task
            fresh = np.zeros(len(keys), bool)
            fresh[first] = True
            fresh &= (size > 0) & ~np.isin(keys, seen)
            seen = np.concatenate([seen, keys[fresh]])
            inside = np.repeat(fresh, size)
            grams, owner = grams[inside], np.repeat(np.flatnonzero(fresh), size[fresh])
            order = np.argsort(grams, kind="stable")
            grams, owner = grams[order], owner[order]
            again = np.zeros(len(grams), bool)
            again[1:] = grams[1:] == grams[:-1]
            more = np.zeros(len(grams), bool)
            more[:-1] = again[1:]
            bucket = (grams.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
            # Only one class of a task asks about an n-gram. If others here have it too, the answer is
            # known: those go straight to where their class is put together, past the bucket.
            for known, chosen, to in ((False, ~again & ~more, bucket), (True, ~again & more, bucket),
                                      (True, again, buckets + keys[owner] % buckets)):
                yield _rows(_split(to[chosen], known, keys[owner[chosen]], size[owner[chosen]], grams[chosen]))

    def shared(rows: pa.Table) -> pa.Table:
        keys, sizes, grams, known = _unpacked(rows)
        if rows["bucket"][0].as_py() < buckets:
            order = np.argsort(grams, kind="stable")
            keys, sizes, grams, known = keys[order], sizes[order], grams[order], known[order]
            first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
            differs = known.copy()
            differs[1:] |= (grams[1:] == grams[:-1]) & (keys[1:] != keys[:-1])
            kept = np.repeat(np.logical_or.reduceat(differs, first), np.diff(np.append(first, len(grams))))
            keys, sizes, grams = keys[kept], sizes[kept], grams[kept]
        return pa.Table.from_batches([_rows(_split(keys % buckets, True, keys, sizes, grams))])

    def gather(rows: pa.Table) -> pa.Table:
        keys, sizes, grams, _ = _unpacked(rows)
        order = np.lexsort((grams, keys))
        keys, sizes, grams = keys[order], sizes[order], grams[order]
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (grams[1:] != grams[:-1])])
        keys, sizes, grams = keys[new], sizes[new].astype(np.int64), grams[new]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        counts = np.diff(np.append(first, len(keys)))
        enough = 100 * counts >= percent * sizes[first]
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts[enough])]), pa.int32()),
                                         pa.array(grams[np.repeat(enough, counts)]))
        return pa.table({"key": keys[first][enough], "n": sizes[first][enough].astype(np.int32), "grams": lists})

    return (docs.select("text").mapInArrow(pack, PACKED).groupBy("bucket").applyInArrow(shared, PACKED)
            .groupBy("bucket").applyInArrow(gather, SUSPECTS))


def _needed(a: str, b: str, percent: int) -> Column:
    """The smallest intersection with which sets of these sizes are linked."""
    return F.ceil(percent * (F.col(a) + F.col(b)) / (100 + percent))


def _band(n: str, percent: int) -> Column:
    """Sets that are linked have sizes in the same band or in neighbouring ones."""
    return F.floor(F.log(n) / F.log(F.lit(100 / percent + 1e-9)))


def _prefixes(found: DataFrame, percent: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Sets with their n-grams rare first, and the n-grams of their prefixes."""
    each = found.select("key", "n", F.explode("grams").alias("gram"))
    often = each.groupBy("gram").agg(F.count("*").alias("often")).where("often > 1")
    sets = (each.join(often, "gram").groupBy("key", "n")
            .agg(F.sort_array(F.collect_list(F.struct("often", "gram"))).gram.alias("grams"))
            .withColumn("own", F.col("n") - F.size("grams"))
            .withColumn("prefix", F.col("n") - F.ceil(percent * F.col("n") / 100) + 1).where("own < prefix"))
    sets = stored(sets, folder, "sets")

    def in_range(number: int) -> Column:
        return F.size(F.filter("grams", lambda gram: F.pmod(gram, F.lit(RANGES)) == number))

    return sets, sets.withColumn("ranges", F.array(*map(in_range, range(RANGES)))).select(
        "key", "n", "own", "ranges", F.posexplode(F.expr("slice(grams, 1, cast(prefix - own as int))")).alias("i", "gram")
    ).select("key", "n", "own", "ranges", "gram", (F.col("own") + F.col("i")).alias("at"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of ``pairs`` (a, b, with sizes and hash ranges) that are links."""
    likely = pairs.where(
        (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
        & (F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at")) >= _needed("a.n", "b.n", percent))
        & (F.aggregate(F.zip_with("a.ranges", "b.ranges", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
           >= _needed("a.n", "b.n", percent)))
    once = likely.select(F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b")).distinct()
    side = lambda name: sets.select(F.col("key").alias(name), F.struct("n", "grams").alias(f"of_{name}"))
    return (once.join(side("a"), "a").join(side("b"), "b")
            .withColumn("both", F.size(F.array_intersect("of_a.grams", "of_b.grams")))
            .where(F.col("both") >= _needed("of_a.n", "of_b.n", percent)).select("a", "b"))


def _partners(rest: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of unconnected classes under one n-gram, as far as a link is still possible.

    What a class has left from this n-gram on bounds the size of its partners, ``most``. The
    smaller class of a pair must have room for one no smaller than itself. Pages of one template
    that differ too much for a link have no such room, so they never meet, however many they are.
    """
    rest = rest.withColumn("most", F.floor((F.col("a.n") - F.col("a.at")) * (100 + percent) / percent) - F.col("a.n"))
    small = rest.where("most >= a.n").withColumn("band", F.explode(F.sequence(_band("a.n", percent), _band("most", percent))))
    large = rest.select("gram", _band("a.n", percent).alias("band"), F.col("root").alias("other"),
                        F.col("a").alias("b"), F.col("most").alias("most_b"))
    return (small.join(large, ["gram", "band"])
            .where("root <> other and b.n <= most and a.n <= most_b and (a.n < b.n or (a.n = b.n and root < other))"))


def linked_classes(found: DataFrame, percent: int, folder: str) -> DataFrame:
    """(node, root): the connected classes among ``found`` (key, n, grams)."""
    sets, prefixes = _prefixes(found, percent, folder)
    prefixes = stored(prefixes, folder, "prefixes")
    # sizes in one band may be linked; the class with the fewest n-grams of its own is nearest to all
    band = _band("n", percent)
    row = F.struct("key", "n", "at", "ranges")
    centre = prefixes.groupBy("gram", band.alias("band")).agg(F.min_by(row, F.struct("own", "key")).alias("b"))
    stars = (prefixes.select("gram", band.alias("band"), row.alias("a")).join(centre, ["gram", "band"])
             .where("a.key <> b.key"))
    links = stored(_verified(stars, sets, percent), folder, "links")
    roots = components(links, folder)
    rest = (prefixes.join(roots.withColumnRenamed("node", "key"), "key", "left")
            .select("gram", F.coalesce("root", "key").alias("root"), row.alias("a")))
    mixed_ = rest.groupBy("gram").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y")
    rest = stored(rest.join(mixed_.select("gram"), "gram"), folder, "rest")
    more = stored(_verified(_partners(rest, percent), sets, percent), folder, "links")
    return roots if more.isEmpty() else components(links.union(more), folder)


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Documents are linked when their sets of n-grams of ``words`` words have a Jaccard
    similarity of at least ``percent`` / 100. ``component_id`` is the smallest doc_id
    that links lead to, its own included.
    """
    folder = new_folder(docs.sparkSession, "near")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profile = stored(profiles(docs, words), folder, "profiles")
    total = profile.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    found = stored(suspects(docs, words, percent, 1 + total // BUCKET_GRAMS), folder, "suspects")
    roots = linked_classes(found, percent, folder)
    classes = (profile.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("first"))
               .join(roots.withColumnRenamed("node", "key"), "key", "left")
               .withColumn("root", F.coalesce("root", "key")))
    smallest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = classes.join(smallest, "root").select("key", "component_id")
    return (profile.join(named, "key", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
