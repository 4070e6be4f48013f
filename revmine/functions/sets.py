"""Sets of items as sorted arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def subsets(items: Column | str, size: int) -> Column:
    """An array of all subsets of ``size`` items, each ascending, in lexicographic order.

    Every subset is built by adding a greater item to a smaller one. Repeated and null
    items count once and not at all; null has null for its subsets.
    """
    if size < 0:
        raise ValueError("size must be >= 0")
    sorted_items = F.array_sort(F.array_compact(F.array_distinct(items)))
    found = F.when(sorted_items.isNotNull(), F.array(F.slice(sorted_items, 1, 0)))
    for _ in range(size):
        found = F.flatten(F.transform(found, lambda subset: _longer(subset, sorted_items)))
    return found


def _longer(subset: Column, items: Column) -> Column:
    """``subset`` with each of the items that are greater than all in it."""
    last = F.try_element_at(subset, F.lit(-1))
    return F.transform(F.filter(items, lambda item: last.isNull() | (item > last)), lambda item: F.array_append(subset, item))
