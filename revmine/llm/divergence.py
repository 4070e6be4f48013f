"""How far the sources of each language are apart in the words that they use.

Terms are runs of letters; a language keeps those in at least three of its documents.
Every source, and the language as a whole, gives each kept term a smoothed share in
units of a billionth, ``1 + floor(10^9 (count + 1) / (N + V))``, with N its kept terms'
occurrences and V their number. The divergence of a share p from another one q is
``floor((p - q)^2 / q)``. All of it is exact integer arithmetic.

Two sources are compared without going through their terms one by one. The terms of a
language are dealt into blocks. In a block each source has a bitmap of terms for every
count that occurs. Two bitmaps' AND has the terms with both counts, which all have the
same divergence, so their number is all that is needed; the terms that one source
lacks are those left over. Frequent terms have many different counts: they go into
narrow blocks, so that the number of bitmaps stays small.

Null texts, languages and sources count as empty. A source without kept terms takes
part with a count of 0 for each; in a language without kept terms all divergences are 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmine.llm.components import stored
from revmine.llm.storage import new_folder
from revmine.llm.words import pieces

UNIT = 1_000_000_000
LEAST_DOCUMENTS = 3
RANKS = 200          # terms reported for each source
WORD = 64            # terms in a narrow block: one machine word
FEW_COUNTS = 32      # terms that no source has more often share wide blocks
CELLS = 1 << 18      # terms times sources that one task compares at a time

BYTES = np.arange(256, dtype=np.uint8)
BYTES[ord("A"):ord("Z") + 1] += 32
BYTES[[b for b in range(128) if not chr(b).isalpha()]] = 0


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of a text column in order, and the row that each stands in."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1] or bytes(8), np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = BYTES[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    inside = data != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    breaks = offsets[:-1][offsets[:-1] < len(data)]
    first[breaks] = inside[breaks]
    letters = np.concatenate([[0], np.cumsum(inside)])
    starts = np.flatnonzero(first)
    cuts = np.append(letters[starts], letters[-1]).astype(np.int64)
    found = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(data[inside])])
    return found, np.searchsorted(offsets, starts, side="right") - 1


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, n_docs): occurrences of every term, and the documents that have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in pieces(batch["text"], 8 << 20):
                langs, sources = (batch[name].slice(at, len(part)).dictionary_encode() for name in ("lang", "source"))
                at += len(part)
                found, rows = terms(part)
                if not len(found):
                    continue
                found = found.dictionary_encode()
                each, wide = len(found.dictionary), len(sources.dictionary)
                groups = langs.indices.to_numpy().astype(np.int64) * wide + sources.indices.to_numpy()
                seen, n = np.unique(rows * each + found.indices.to_numpy(), return_counts=True)
                place = groups[seen // each] * each + seen % each
                order = np.argsort(place, kind="stable")
                place, begin, n_docs = np.unique(place[order], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(place // each // wide)),
                     sources.dictionary.take(pa.array(place // each % wide)),
                     found.dictionary.take(pa.array(place % each)).cast(pa.string()),
                     pa.array(np.add.reduceat(n[order], begin)), pa.array(n_docs)],
                    ["lang", "source", "term", "n", "n_docs"])

    return (docs.select("lang", "source", "text")
            .mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))


def share(count: str, size: str) -> Column:
    """A term's smoothed share; ``size``: occurrences and number of all kept terms."""
    return F.expr(f"1 + cast({count} + 1 as decimal(20)) * {UNIT} div {size}")


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def compare(lacking: np.ndarray, whose: np.ndarray, term: np.ndarray, share: np.ndarray, n_terms: int,
            wanted: np.ndarray, total: np.ndarray) -> None:
    """Add the divergences over one block of terms to ``total`` (source, other source).

    The bitmaps come from (``whose`` source, ``term``, its ``share`` there), one entry
    for each term that a source has. ``lacking``: every source's share of a term that
    it doesn't have. Only rows ``wanted`` of the total are worked out.
    """
    order = np.lexsort((share, whose))
    whose, term, share = whose[order], term[order], share[order]
    new = np.ones(len(whose), bool)
    new[1:] = (whose[1:] != whose[:-1]) | (share[1:] != share[:-1])
    level = np.cumsum(new) - 1
    whose, share = whose[new], share[new]
    bitmaps = np.zeros((len(whose), -(-n_terms // WORD)), np.uint64)
    np.bitwise_or.at(bitmaps, (level, term // WORD), np.uint64(1) << (term % WORD).astype(np.uint64))
    size = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    everyone = np.arange(len(lacking))
    begin, end = np.searchsorted(whose, everyone), np.searchsorted(whose, everyone, side="right")
    running = np.concatenate([[0], np.cumsum(size)])
    has = running[end] - running[begin]
    for s in wanted:
        mine = slice(begin[s], end[s])
        both = np.bitwise_count(bitmaps[mine, None] & bitmaps).sum(axis=2, dtype=np.int64)
        i, j = np.nonzero(both)
        np.add.at(total[s], whose[j], both[i, j] * divergence(share[mine][i], share[j]))
        shared = np.concatenate([np.zeros((len(both), 1), np.int64), both.cumsum(axis=1)], axis=1)
        shared = shared[:, end] - shared[:, begin]
        total[s] += ((size[mine, None] - shared) * divergence(share[mine, None], lacking)).sum(axis=0)
        np.add.at(total[s], whose, (size - both.sum(axis=0)) * divergence(lacking[s], share))
        total[s] += (n_terms - has[s] - has + shared.sum(axis=0)) * divergence(lacking[s], lacking)


def source_pairs(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Divergence of the sources over some of their language's terms.

    ``terms``: holders, a list of (source, n). ``sources``: source, size, and whether
    its row of the result is wanted.
    """
    sources = sources.sort_by("source")
    names, sizes = sources["source"].combine_chunks(), sources["size"].to_numpy()
    exact = lambda n, size: (1 + (n.astype(object) + 1) * UNIT // size).astype(np.int64)
    lacking = exact(np.zeros(len(sizes), np.int64), np.maximum(sizes, 1))
    wanted = np.flatnonzero(sources["wanted"].to_numpy())
    total = np.zeros((len(names), len(names)), np.int64)
    if terms.num_rows:
        holders = terms["holders"].combine_chunks()
        term = np.repeat(np.arange(len(holders)), pc.list_value_length(holders).to_numpy())
        source, n = holders.flatten().flatten()
        whose, n = pc.index_in(source, names).to_numpy().astype(np.int64), n.to_numpy()
        share = exact(n, sizes[whose])
        top = np.zeros(len(holders), np.int64)
        np.maximum.at(top, term, n)
        place = np.empty(len(top), np.int64)
        place[np.argsort(-top, kind="stable")] = np.arange(len(top))
        term = place[term]
        order = np.argsort(term, kind="stable")
        term, whose, share = term[order], whose[order], share[order]
        narrow = int((top > FEW_COUNTS).sum())
        cuts = [*range(0, narrow, WORD), narrow, len(top)]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            at = slice(*np.searchsorted(term, [start, stop]))
            if start < stop:
                compare(lacking, whose[at], term[at] - start, share[at], stop - start, wanted, total)
    row, column = np.repeat(wanted, len(names)), np.tile(np.arange(len(names)), len(wanted))
    row, column = row[row != column], column[row != column]
    return pa.table({"source": names.take(pa.array(row)), "item": names.take(pa.array(column)),
                     "value": total[row, column]})


def source_divergence(docs: DataFrame, ranks: int = RANKS) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets every source of ``docs`` apart.

    Part ``pair`` has the divergence from every other source of the language, summed
    over its kept terms. Part ``term`` has the ``ranks`` terms that the source uses
    more than its language does, by divergence from the language. Ranks go by value
    descending, then by item. ``docs``: lang, source, text.
    """
    folder = new_folder(docs.sparkSession, "divergence")
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    vocabulary = stored(
        term_counts(docs).groupBy("lang", "term")
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("holders"))
        .where(F.col("n_docs") >= LEAST_DOCUMENTS).drop("n_docs"), folder, "vocabulary")
    held = vocabulary.select("lang", "term", F.col("n").alias("in_lang"), F.explode("holders").alias("h")).select("*", "h.*").drop("h")
    languages = vocabulary.groupBy("lang").agg(F.sum("n").alias("all_n"), F.count("*").alias("n_terms"))
    groups = docs.select("lang", "source").distinct()
    none = F.lit(0)
    sources = stored(
        groups.join(held.groupBy("lang", "source").agg(F.sum("n").alias("source_n")), ["lang", "source"], "left")
        .join(languages, "lang", "left").join(groups.groupBy("lang").agg(F.count("*").alias("n_sources")), "lang")
        .select("lang", "source", "n_sources", F.coalesce("n_terms", none).alias("n_terms"),
                (F.coalesce("source_n", none) + F.coalesce("n_terms", none)).alias("size"),
                (F.coalesce("all_n", none) + F.coalesce("n_terms", none)).alias("lang_size")), folder, "sources")

    shares = (held.join(sources, ["lang", "source"])
              .select("lang", "source", F.col("term").alias("item"), share("n", "size").alias("p"),
                      share("in_lang", "lang_size").alias("q")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    telling = (shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item",
                                            F.expr("(p - q) * (p - q) div q").alias("value"))
               .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= ranks))

    # a language's terms are dealt over tasks, and so are the rows of its table of pairs
    n_parts = F.greatest(F.lit(1), F.ceil(F.col("n_terms") * F.col("n_sources") / CELLS)).cast("int")
    n_slices = F.ceil(F.col("n_sources") / F.lit(256)).cast("int")
    dealt = sources.select("lang", n_parts.alias("n_parts"), n_slices.alias("n_slices")).distinct()
    every_slice = F.explode(F.sequence(none, F.col("n_slices") - 1)).alias("slice")
    left = (vocabulary.join(dealt, "lang")
            .select("lang", F.pmod(F.xxhash64("term"), F.col("n_parts")).cast("int").alias("block"), "holders", every_slice))
    right = (sources.select("lang", "source", "size", n_parts.alias("n_parts"), n_slices.alias("n_slices"))
             .select("*", F.explode(F.sequence(none, F.col("n_parts") - 1)).alias("block")).select("*", every_slice)
             .select("lang", "source", "size", "block", "slice",
                     (F.pmod(F.xxhash64("source"), F.col("n_slices")) == F.col("slice")).alias("wanted")))

    def pairs(key: tuple, terms: pa.Table, sources: pa.Table) -> pa.Table:
        found = source_pairs(terms, sources)
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * len(found), pa.string()))

    keys = "lang", "block", "slice"
    apart = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInArrow(pairs, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank")))
    return apart.union(telling)
