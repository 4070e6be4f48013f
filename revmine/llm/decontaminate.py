"""Find benchmark items in training documents, copied or edited.

Every run of three words of an item is a seed, and so are three words with one
left out before the last, which still stand where every third word was changed,
added or dropped. An item of one or two words is a seed itself and is only found
as it stands, within longer texts too. Where a document has a seed,
Smith-Waterman alignment compares the words around it with the item: the score is
the aligned words' share of the item, less for each changed, added or missing one.
Passages whose words can't reach the least score in any order are not aligned. An
edited copy in which no seed is left is not found.

Words are runs of letters and digits, A-Z in lower case. Null and empty texts hold
no item, and items without words are in no document. Equal items are each reported.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from revmine.llm.words import LETTERS, mixed, pieces, word_hashes

SHAPES = ((0, 1, 2), (0, 1, 3))    # places of a seed's words, from its first
SHORT = {1: (0,), 2: (0, 1)}       # the seeds of items with so few words
FACTORS = mixed(np.arange(1, 4, dtype=np.uint64)) | np.uint64(1)
LEAST_SCORE = 0.5
MATCH, OTHER, GAP = 2, -1, -1
BLOCK_BYTES = 16 << 20        # benchmark text that tasks hold at once
MASK = np.uint64((1 << 20) - 1)

HITS = ArrayType(StructType([
    StructField("item_id", LongType()), StructField("score", DoubleType()),
    StructField("first_word", IntegerType()), StructField("n_words", IntegerType())]))


@dataclass
class Index:
    """Seeds in hash order with the item and word they stand at, and the items' words."""

    item_ids: list[int | None]
    words: np.ndarray
    cuts: np.ndarray
    seeds: np.ndarray
    items: np.ndarray
    places: np.ndarray
    shapes: tuple[tuple[int, ...], ...]

    def maybe(self) -> np.ndarray:
        """Which last 20 bits a seed has: most words are ruled out by this."""
        table = np.zeros(int(MASK) + 1, bool)
        table[self.seeds & MASK] = True
        return table


def find_seeds(words: np.ndarray, cuts: np.ndarray, shapes: Iterable[tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the seeds of each shape in all texts, and where among ``words`` they begin."""
    left = np.repeat(cuts[1:], np.diff(cuts)) - np.arange(len(words))
    seeds, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for shape in shapes:
        at = np.flatnonzero(left > shape[-1])
        total = np.zeros(len(at), np.uint64)
        for step, factor in zip(shape, FACTORS, strict=False):
            total += words[at + step] * factor
        seeds.append(mixed(total))
        places.append(at)
    return np.concatenate(seeds), np.concatenate(places)


def index_items(item_ids: list[int], texts: list[str | None]) -> Index:
    words, cuts = word_hashes(pa.array(texts, pa.string()), LETTERS)
    size = np.diff(cuts)
    short = [shape for n, shape in SHORT.items() if (size == n).any()]
    seeds, at = find_seeds(words, cuts, SHAPES)
    for n, shape in SHORT.items():
        some, places = find_seeds(words, cuts, [shape])
        own = np.repeat(size, size)[places] == n
        seeds, at = np.concatenate([seeds, some[own]]), np.concatenate([at, places[own]])
    items = np.searchsorted(cuts, at, side="right") - 1
    order = np.argsort(seeds, kind="stable")
    return Index(item_ids, words, cuts, seeds[order], items[order], (at - cuts[items])[order], (*SHAPES, *short))


def align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Best local alignment score, and the passage's word after it."""
    slope = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, OTHER))
        row = np.maximum.accumulate(new - GAP * slope) + GAP * slope
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def most(passage: np.ndarray, item: np.ndarray) -> int:
    """A score that no alignment exceeds: item words that the passage lacks can't match."""
    total = np.concatenate([[0], np.cumsum(np.where(np.isin(item, passage), MATCH, OTHER))])
    return int((total - np.minimum.accumulate(total)).max())


def _windows(starts: np.ndarray, length: int, n_words: int) -> Iterator[tuple[int, int]]:
    """Stretches of a document around the places where an item would begin."""
    slack = length // 2 + 1
    starts = np.sort(starts)
    new = np.flatnonzero(np.diff(starts) > length + 2 * slack) + 1
    for run in np.split(starts, new):
        yield max(0, int(run[0]) - slack), min(n_words, int(run[-1]) + length + slack)


def find_items(texts: pa.Array, index: Index, maybe: np.ndarray, least: float) -> list[list[dict]]:
    """The items in each text, with the best alignment of each."""
    words, cuts = word_hashes(texts, LETTERS)
    seeds, place = find_seeds(words, cuts, index.shapes)
    some = maybe[seeds & MASK]
    seeds, place = seeds[some], place[some]
    low, high = (np.searchsorted(index.seeds, seeds, side) for side in ("left", "right"))
    times = high - low
    place = np.repeat(place, times)
    seed = np.arange(len(place)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
    doc = np.searchsorted(cuts, place, side="right") - 1
    start = place - cuts[doc] - index.places[seed]
    order = np.lexsort((start, index.items[seed], doc))
    doc, item, start = doc[order], index.items[seed][order], start[order]
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    new = np.flatnonzero((np.diff(doc) != 0) | (np.diff(item) != 0)) + 1
    for some in np.split(np.arange(len(doc)), new) if len(doc) else ():
        d, i = int(doc[some[0]]), int(item[some[0]])
        own, wanted = words[cuts[d]:cuts[d + 1]], index.words[index.cuts[i]:index.cuts[i + 1]]
        full = MATCH * len(wanted)
        best, end, low = max(((*align(own[a:b], wanted), a) for a, b in _windows(start[some], len(wanted), len(own))
                              if most(own[a:b], wanted) / full >= least), default=(0, 0, 0))
        score = best / full
        if score >= least:
            _, back = align(own[low:low + end][::-1], wanted[::-1])
            found[d].append({"item_id": index.item_ids[i], "score": score,
                             "first_word": low + end - back, "n_words": back})
    return found


def benchmark_hits(docs: DataFrame, items: DataFrame, text: str = "text", least: float = LEAST_SCORE) -> Column:
    """A column for ``docs``: the ``items`` (item_id, text) that its text holds.

    Each hit has the item's id, its score from ``least`` to 1, and the words of the
    text that it takes up. Items are handled in blocks of bounded size.
    """
    blocks, size = [([], [])], 0
    for item_id, item in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        if size > BLOCK_BYTES:
            blocks.append(([], []))
            size = 0
        size += len(item or "")
        blocks[-1][0].append(item_id)
        blocks[-1][1].append(item)

    def column(index: Index) -> Column:
        @F.arrow_udf(HITS)
        def hits(texts: pa.Array) -> pa.Array:
            maybe = index.maybe()
            return pa.array([found for part in pieces(texts) for found in find_items(part, index, maybe, least)],
                            pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                                                ("first_word", pa.int32()), ("n_words", pa.int32())])))
        return hits(text)

    columns = []
    for ids, texts in blocks:
        index = index_items(ids, texts)
        if len(index.seeds):
            columns.append(column(index))
    return F.concat(*columns) if columns else F.array().cast(HITS)
