"""Business category lists.

``categories`` joins names with ", ". Pieces are taken verbatim: nothing is
trimmed or case-folded, so ``''`` and ``'A,B'`` are categories of their own
and a name listed twice gives two pieces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ", "


def category_pieces(categories: Column | str) -> Column:
    col = F.col(categories) if isinstance(categories, str) else categories
    return F.split(col, SEPARATOR)
