"""What the itemset jobs ask of tasks and shuffles, on made-up check-ins and reviews."""

import itertools
from collections import Counter

import pytest

from revmine.operators import itemsets as I
from revmine.plans import mining

from .conftest import write_tables


@pytest.mark.parametrize("job", [
    mining.closed_frequent_business_sets,
    mining.business_recommendations,
    mining.business_association_rules,
    mining.maximal_frequent_business_sets,
])
def test_no_task_holds_a_chunk_of_baskets_in_python(spark, workdir, job):
    lines = [(u * 3 + b, f"u{u},b{b}") for u in range(9) for b in range(3) if u + b < 10]
    write_tables(spark, workdir, pair_lines=spark.createDataFrame(lines, "line_id long, line string"))
    found = job(spark, workdir)
    assert "InArrow" not in found._jdf.queryExecution().toString()
    found.collect()


def test_an_empty_result_starts_no_python_worker(spark):
    none = I.empty_itemsets(spark)
    assert none.schema == I.ITEMSET_SCHEMA and none.count() == 0
    assert "RDD" not in none._jdf.queryExecution().toString()


def test_overlaps_are_counted_where_pairs_are_formed(spark, workdir):
    visits = [("u1", f"b{n}", f"201{n % 5}-03-01") for n in range(9)] + [("u2", "b3", "2012-01-01"), ("u2", "b7", "2015-01-01")]
    write_tables(spark, workdir, reviews=spark.createDataFrame(visits, "user_id string, business_id string, date string"))
    found = mining.reviewer_overlap_growth(spark, workdir)
    after_pairs = found._jdf.queryExecution().executedPlan().toString().split("explode")[0]
    assert "Window" in after_pairs and "Exchange" not in after_pairs
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == 9 * 8 // 2 + 1
    assert {r[2:] for r in rows if r[:2] == ("b3", "b7")} == {(2013, 1, 1), (2015, 1, 2)}


@pytest.mark.parametrize("pairs_per_task", [1, 7, 1000])
def test_placed_pairs_meet_in_one_block(spark, pairs_per_task):
    baskets = {f"u{i}": [f"b{n}" for n in range(12) if n % (i + 1) == 0] for i in range(5)}
    rows = [(u, b, i) for u, items in baskets.items() for i, b in enumerate(items)]
    pairs = I.placed_pairs(spark.createDataFrame(rows, "basket string, item string, place int"), pairs_per_task)
    got = pairs.groupBy("block", "a.item", "b.item").count().collect()
    want = Counter(p for items in baskets.values() for p in itertools.combinations(sorted(items), 2))
    assert sorted((r[1], r[2], r[3]) for r in got) == sorted((*p, n) for p, n in want.items())
    assert (len({r["block"] for r in got}) > 1) == (pairs_per_task < 1000)
