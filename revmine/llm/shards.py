"""Sorted shards of near-equal byte size by histogram sort.

The sort key's splitters are found before any row moves: each pass counts the
exact bytes and rows below a set of candidate keys in every partition, adds the
counts up, and places new candidates between the two that enclose each target.
When every splitter is as near to its target as one row allows, or within the
tolerance, the rows are exchanged once and sorted. Only the shards' own splitters
are searched, so their number does not grow with the table; a shard is sorted by
many tasks, and the counts of rows in each task give every row its slot.

Rows with equal keys are ordered by their place in the input, so a key that
holds much of the table is cut like any other run of rows. Places are numbered
once and stored with the rows. Null keys sort first. A table with fewer rows than
shards leaves shards empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmine.llm.components import stored
from revmine.llm.storage import new_folder

ROW_OVERHEAD = 16          # bytes that a row takes besides its text
CANDIDATES = 15            # new candidate keys a splitter and pass
LOWEST = -(1 << 63)


def _joined(key: np.ndarray, place: np.ndarray) -> np.ndarray:
    """(key, place) as 16 bytes that sort in the same order."""
    both = np.empty((len(key), 2), ">u8")
    both[:, 0] = key.astype("<i8").view("<u8") ^ np.uint64(1 << 63)
    both[:, 1] = place
    return both.view("S16").ravel()


def _packed(numbers: list[int]) -> np.ndarray:
    return np.array([n.to_bytes(16, "big") for n in numbers], "S16")


def _below(sized: DataFrame, candidates: list[int]) -> list[tuple[int, int]]:
    """Exact (bytes, rows) with a key below each of the sorted candidates."""
    cuts = _packed(candidates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(cuts) + 1), np.int64)
        for batch in batches:
            key, place, size = (c.to_numpy() for c in batch.columns)
            at = np.searchsorted(cuts, _joined(key, place), side="right")
            np.add.at(total[0], at, size)
            total[1] += np.bincount(at, minlength=len(cuts) + 1)
        at = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_pydict({"at": at, "bytes": total[0][at], "rows": total[1][at]})

    found = np.zeros((2, len(cuts) + 1), np.int64)
    counts = sized.mapInArrow(count, "at long, bytes long, rows long")
    for at, size, rows in counts.groupBy("at").agg(F.sum("bytes"), F.sum("rows")).collect():
        found[:, at] = size, rows
    return list(map(tuple, np.cumsum(found, axis=1)[:, :-1].T.tolist()))


def find_splitters(sized: DataFrame, ranges: int, total: tuple[int, int], tolerance: float) -> list[int]:
    """The splitters that cut ``sized`` (key, place, size) into ranges."""
    ends = {0: (0, 0), (1 << 128) - 1: total}  # candidate -> (bytes, rows) below it
    first, last = sized.agg(F.min("key"), F.max("key")).first()
    slack = tolerance * total[0] / ranges
    enclosed = [((first - LOWEST) << 64, min((last - LOWEST + 1) << 64, (1 << 128) - 1))] * (ranges - 1)
    ends |= {enclosed[0][0]: (0, 0), enclosed[0][1]: total} if enclosed else {}
    while True:
        new = set()
        for i, (low, high) in enumerate(enclosed):
            target = total[0] * (i + 1) / ranges
            near = min(target - ends[low][0], ends[high][0] - target)
            if near > slack and ends[high][1] - ends[low][1] > 1 and high - low > 1:
                new |= {low + (high - low) * j // (CANDIDATES + 1) for j in range(1, CANDIDATES + 1)}
        new = sorted(new.difference(ends))
        if not new:
            break
        ends |= dict(zip(new, _below(sized, new), strict=True))
        known = sorted(ends)
        sizes = [ends[k][0] for k in known]
        for i in range(len(enclosed)):
            at = int(np.searchsorted(sizes, total[0] * (i + 1) / ranges, side="right"))
            enclosed[i] = known[at - 1], known[min(at, len(known) - 1)]
    return [min(pair, key=lambda k, t=total[0] * (i + 1) / ranges: abs(ends[k][0] - t))
            for i, pair in enumerate(enclosed)]


def numbered(placed: DataFrame, folder: str) -> DataFrame:
    """Sort ``placed`` by key and place, and give every row its ``slot`` in its shard."""
    rows = stored(placed.repartitionByRange("key", "place").sortWithinPartitions("key", "place")
                  .select("doc", "size", "shard", F.spark_partition_id().alias("task"),
                          F.monotonically_increasing_id().alias("row")), folder, "sorted", compression="zstd")
    counts = rows.groupBy("shard", "task").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("start"))
    # one row for each sorting task and each border between shards, so small enough to broadcast
    return (rows.join(F.broadcast(starts), ["shard", "task"])
            .select("doc", "size", "shard", (F.col("row") + F.col("start")).alias("slot")))


def shard_by_bytes(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                   tolerance: float = 0.001) -> DataFrame:
    """Put every row into one of ``shards`` key ranges of near-equal bytes.

    Returns ``doc`` (the row as a struct), ``size`` (UTF-8 bytes of its text and
    the row overhead), ``shard`` and ``slot``, its place in the shard from 0.
    """
    folder = new_folder(docs.sparkSession, "shards")
    rows = stored(docs.select(
        F.struct("*").alias("doc"), F.coalesce(F.col(key).cast("long"), F.lit(LOWEST)).alias("key"),
        F.monotonically_increasing_id().alias("place"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size")),
        folder, "rows", compression="zstd")
    sized = rows.select("key", "place", "size")
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    cuts = _packed(find_splitters(sized, shards, tuple(total), tolerance) if total[1] else [])

    @F.pandas_udf("int")
    def shard(key: pd.Series, place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, _joined(key.to_numpy(), place.to_numpy()), side="right"))

    return numbered(rows.withColumn("shard", shard("key", "place")), folder)
