"""Frequent review sequences against a search through all orders, on made-up visits."""

import itertools
import random

import pytest

from revmine.plans import mining

from .conftest import write_tables


@pytest.mark.parametrize("s", [1, 4, 12, 90])
def test_sequences_equal_a_full_search(spark, workdir, s):
    rng = random.Random(s)
    rows = [(f"u{rng.randrange(20)}", rng.choice("abcde"), f"2018-01-{rng.randrange(1, 9):02}") for _ in range(90)]
    rows += [("u1", "a", "01/01/2018"), ("u1", "b", "2018-02-30"), ("u2", "c", "never")]
    write_tables(spark, workdir, reviews=spark.createDataFrame(rows, "user_id string, business_id string, date string"))
    first = {}
    for user, business, day in rows:
        if day.startswith("2018-01"):
            day = int(day[-2:])
        elif day == "01/01/2018":
            day = 1
        else:
            continue
        days = first.setdefault(user, {})
        days[business] = min(day, days.get(business, 99))
    want = {}
    for size in range(2, 6):
        for order in itertools.permutations("abcde", size):
            n = sum(all(b in d for b in order) and all(d[x] < d[y] for x, y in zip(order, order[1:])) for d in first.values())
            if n >= s:
                want[order] = n
    got = mining.frequent_review_sequences(spark, workdir, s).collect()
    assert {tuple(r.sequence): r.support for r in got} == want and all(r.size == len(r.sequence) for r in got)


def test_many_businesses_on_one_day(spark, workdir):
    """Forty businesses of one day have no order among them, only before the one of the next day."""
    rows = [(f"u{u}", f"b{b:02}", "2018-01-01") for u in range(8) for b in range(40)] + [(f"u{u}", "z", "2018-01-02") for u in range(8)]
    write_tables(spark, workdir, reviews=spark.createDataFrame(rows, "user_id string, business_id string, date string"))
    got = mining.frequent_review_sequences(spark, workdir, 8).collect()
    assert {(*r.sequence, r.support) for r in got} == {(f"b{b:02}", "z", 8) for b in range(40)} and len(got) == 40
