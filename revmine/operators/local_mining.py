"""Frequent itemsets within the baskets of one task, counted on bit vectors.

The two passes of SON mining run on these functions: each task mines its own chunk of
baskets, then counts the candidates of all chunks in it. Neither pass shuffles baskets.

A chunk's items are taken from the rarest to the most frequent. An item is looked at
together with later ones only, in a matrix of bits with a row for each partner and a
column for each basket that holds the item. A partner is in at least as many baskets as
the item, so the matrix never has more cells than the chunk has rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTED_BYTES = 64 << 20  # bit vectors that the second pass holds
OUTPUT_ROWS = 10_000


def bit_rows(row: np.ndarray, column: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """A matrix with the given cells set, its rows packed into 64-bit words."""
    cells = np.zeros((shape[0], -(-shape[1] // 64) * 64), bool)
    cells[row, column] = True
    return np.packbits(cells, axis=1).view(np.uint64)


def count_bits(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=-1, dtype=np.int64)


def frequent_sets(item: np.ndarray, basket: np.ndarray, least: int, max_size: int | None) -> Iterator[tuple[int, ...]]:
    """All sets of items (codes from 0) that at least ``least`` baskets hold; one row for each item of a basket."""
    longest = max_size or len(item)
    support = np.bincount(item)
    by_support = np.argsort(support, kind="stable")
    rank = np.empty(len(support), np.int64)
    rank[by_support] = np.arange(len(support))
    kept = support[item] >= least
    if not kept.any():
        return
    item, basket = rank[item[kept]], basket[kept]
    order = np.lexsort((item, basket))
    item, basket = item[order], basket[order]
    end = np.searchsorted(basket, basket, side="right")
    places = np.argsort(item, kind="stable")
    present, first = np.unique(item[places], return_index=True)

    def grow(prefix: tuple[int, ...], items: np.ndarray, bits: np.ndarray) -> Iterator[tuple[int, ...]]:
        for i, one in enumerate(by_support[items].tolist()):
            found = (*prefix, one)
            yield found
            if len(found) < longest and i + 1 < len(items):
                both = bits[i + 1:] & bits[i]
                often = count_bits(both) >= least
                if often.any():
                    yield from grow(found, items[i + 1:][often], both[often])

    for one, at in zip(present.tolist(), np.split(places, first[1:]), strict=True):
        alone = (int(by_support[one]),)
        yield alone
        size = end[at] - at - 1
        if longest == 1 or not size.any():
            continue
        later = np.repeat(at + 1 - np.cumsum(size) + size, size) + np.arange(size.sum())
        holder = np.repeat(np.arange(len(at)), size)
        partners, row, often = np.unique(item[later], return_inverse=True, return_counts=True)
        often = often >= least
        if often.any():
            kept = often[row]
            place = (np.cumsum(often) - 1)[row[kept]]
            yield from grow(alone, partners[often], bit_rows(place, holder[kept], (int(often.sum()), len(at))))


def basket_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch of rows sorted by basket, with the running number of every row's basket."""
    number, last = -1, None
    for batch in batches:
        if not batch.num_rows:
            continue
        baskets = batch["basket"]
        new = np.ones(len(baskets), bool)
        new[1:] = pc.not_equal(baskets[1:], baskets[:-1]).to_numpy(zero_copy_only=False)
        new[0] = last is None or baskets[0] != last
        numbers = number + np.cumsum(new)
        number, last = int(numbers[-1]), baskets[-1]
        yield batch, numbers


def local_candidates(chunks: DataFrame, least: list[int], max_size: int | None = None) -> DataFrame:
    """(itemset): the itemsets that enough baskets of some partition hold.

    ``chunks`` has (chunk, basket, item), each chunk in one partition and sorted by
    basket; ``least`` is the number of baskets asked for in each chunk. A task holds
    its chunk in memory, at about 20 bytes a row.
    """
    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, baskets, chunk = [], [], None
        for batch, numbers in basket_numbers(batches):
            items.append(batch["item"].dictionary_encode())
            baskets.append(numbers.astype(np.int32))
            chunk = batch["chunk"][0].as_py()
        if chunk is None:
            return
        items = pa.chunked_array(items).unify_dictionaries()
        names = items.chunk(0).dictionary
        order = pc.sort_indices(names).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        codes = place[np.concatenate([part.indices.to_numpy() for part in items.chunks])]
        names = names.take(pa.array(order))
        found = frequent_sets(codes, np.concatenate(baskets), least[chunk], max_size)
        while sets := [sorted(s) for _, s in zip(range(OUTPUT_ROWS), found, strict=False)]:
            cuts = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(cuts), names.take(pa.array([i for s in sets for i in s])))], ["itemset"])

    return chunks.select("chunk", "basket", "item").mapInArrow(mine, "itemset array<string>").distinct()


def counter(sets: list[list[int]], n_items: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that counts the baskets holding each of ``sets``, given baskets' items row by row."""
    tree: dict[tuple[int, ...], dict[int, int]] = {}
    for number, items in enumerate(sets):
        for i in range(len(items)):
            children = tree.setdefault(tuple(items[:i]), {})
            children[items[i]] = number if i == len(items) - 1 else children.get(items[i], -1)
    nodes = {prefix: (np.fromiter(c, np.int64), np.fromiter(c.values(), np.int64)) for prefix, c in tree.items()}

    def count(item: np.ndarray, basket: np.ndarray) -> np.ndarray:
        support = np.zeros(len(sets) + 1, np.int64)  # the last is for beginnings that aren't asked for
        bits = bit_rows(item, basket, (n_items, int(basket[-1]) + 1))

        def walk(prefix: tuple[int, ...], within: np.ndarray | None) -> None:
            children, numbers = nodes[prefix]
            for start in range(0, len(children), 1024):
                some = children[start:start + 1024]
                held = bits[some] if within is None else bits[some] & within
                n = count_bits(held)
                support[numbers[start:start + 1024]] += n
                for i in np.flatnonzero(n).tolist():
                    longer = (*prefix, int(some[i]))
                    if longer in nodes:
                        walk(longer, held[i])
        walk((), None)
        return support[:-1]
    return count


def local_support(baskets: DataFrame, itemsets: pa.Table) -> DataFrame:
    """(itemset, support): how many baskets hold each itemset, for those that any does.

    ``baskets`` has (basket, item), whole baskets in each partition and sorted by basket.
    ``itemsets`` is sent to every task, so the caller bounds its size. Only the
    counts of each task are shuffled.
    """
    lists = itemsets["itemset"].combine_chunks()
    names = pc.unique(lists.flatten())
    names = names.take(pc.sort_indices(names))
    codes = pc.index_in(lists.flatten(), names).to_numpy()
    cuts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
    at_once = max(64, COUNTED_BYTES // max(1, len(names)))  # baskets; a cell takes a byte before it is packed

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        support_of = counter([sorted(set(codes[a:b].tolist())) for a, b in zip(cuts, cuts[1:], strict=False)], len(names))
        support = np.zeros(len(lists), np.int64)
        items, numbers, begin = [], [], 0

        def flush(until: int | None) -> None:
            """Count the baskets held, except the one that may go on."""
            nonlocal items, numbers, begin
            item, basket = np.concatenate(items), np.concatenate(numbers)
            for start in range(begin, int(basket[-1]) + 1 if until is None else until, at_once):
                stop = start + at_once if until is None else min(start + at_once, until)
                part = slice(*np.searchsorted(basket, [start, stop]))
                known = item[part] >= 0
                if known.any():
                    support[:] += support_of(item[part][known], basket[part][known] - start)
            if until is not None:
                rest = np.searchsorted(basket, until)
                items, numbers, begin = [item[rest:]], [basket[rest:]], until

        for batch, number in basket_numbers(batches):
            items.append(pc.index_in(batch["item"], names).fill_null(-1).to_numpy())
            numbers.append(number)
            if number[-1] - begin >= at_once:
                flush(int(number[-1]))
        if items:
            flush(None)
        some = np.flatnonzero(support)
        yield pa.RecordBatch.from_arrays([lists.take(pa.array(some)), pa.array(support[some])], ["itemset", "support"])

    return (baskets.select("basket", "item").mapInArrow(count, "itemset array<string>, support long")
            .groupBy("itemset").agg(F.sum("support").alias("support")))
