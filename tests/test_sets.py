import itertools

import pytest

from revmine.functions.sets import subsets


@pytest.mark.parametrize("kind", ["string", "int"])
def test_subsets_equal_combinations(spark, kind):
    lists = [[], [3], [2, 1, 3], [5, 1, 4, 2, 3, 1], [1, None, 2]]
    lists = [[str(i) if kind == "string" and i else i for i in row] for row in lists]
    df = spark.createDataFrame([(row,) for row in [*lists, None]], f"items array<{kind}>")
    for size in range(5):
        got = [r[0] for r in df.select(subsets("items", size)).collect()]
        want = [[list(c) for c in itertools.combinations(sorted({i for i in row if i is not None}), size)] for row in lists]
        assert got == [*want, None]


def test_negative_size():
    with pytest.raises(ValueError):
        subsets("items", -1)
