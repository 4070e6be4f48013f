"""Frequent-itemset miners against brute force on small random baskets."""

import itertools
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revmine.operators import itemsets as I
from revmine.operators import local_mining


def brute(baskets, s):
    out = {}
    items = sorted({i for b in baskets.values() for i in b})
    for k in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, k):
            sup = sum(1 for b in baskets.values() if set(combo) <= b)
            if sup >= s:
                out[combo] = sup
                found = True
        if not found:
            break
    return out


def to_items(spark, baskets):
    rows = [(b, i) for b, its in baskets.items() for i in its]
    return spark.createDataFrame(rows, "basket string, item string")


def rows(df):
    return {tuple(r["itemset"]): r["support"] for r in df.collect()}


baskets_st = st.dictionaries(
    st.sampled_from([f"u{i}" for i in range(12)]),
    st.sets(st.sampled_from(["97", "98", "100", "a", "b", "c"]), min_size=1, max_size=6),
    min_size=1, max_size=12)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(baskets=baskets_st, s=st.integers(min_value=1, max_value=4))
def test_methods_agree_with_brute_force(spark, baskets, s):
    want = brute(baskets, s)
    items = to_items(spark, baskets)
    assert rows(I.frequent_itemsets(items, s, "levelwise")) == want
    assert rows(I.frequent_itemsets(items, s, "fpgrowth")) == want
    assert rows(I.frequent_itemsets(items, s, "son")) == want
    assert rows(I.frequent_itemsets(items, s, n_buckets=3)) == want


@pytest.mark.parametrize("sizes", [[5, 5], [1, 99], [0, 7], [3, 3, 3, 90, 1], [10] * 12, [1]])
@pytest.mark.parametrize("s", [1, 2, 3, 20])
def test_merged_chunks_have_thresholds_above_one(sizes, s):
    new = I.merged_chunks(sizes, s)
    held = [sum(n for n, c in zip(sizes, new, strict=True) if c == chunk) for chunk in set(new)]
    assert len(held) == 1 or all(s * n > sum(sizes) for n in held)
    assert set(new) == set(range(len(held)))


def test_son_with_many_small_chunks(spark):
    baskets = {f"u{i}": {"a", "b"} | ({"c"} if i % 3 else {"d"}) for i in range(9)}
    for s in (1, 2, 3):
        assert rows(I.frequent_itemsets(to_items(spark, baskets), s, "son", n_chunks=7)) == brute(baskets, s)


def test_son_passes_with_little_memory(spark):
    """Chunks too large for a task and candidates too many to send give the same itemsets."""
    baskets = {f"u{i}": {x for j, x in enumerate("abcdef") if i % (j + 2)} for i in range(40)}
    items, want = to_items(spark, baskets), brute(baskets, 9)
    for limits in ({}, {"task_rows": 10}, {"sent_sets": 5}, {"task_rows": 10, "sent_sets": 5}):
        candidates, found = I.son_itemsets(items, 9, 3, **limits)
        assert rows(found) == want
        assert set(want) <= {tuple(r.itemset) for r in candidates.collect()}
    assert rows(I.son_itemsets(items, 9, 3, max_size=2)[1]) == {k: n for k, n in want.items() if len(k) < 3}


def test_son_candidates_are_those_of_the_chunks(spark):
    baskets = {f"u{i}": {x for j, x in enumerate("abcdef") if (i * 7 + j * i) % (j + 2)} for i in range(60)}
    chunks = I.dealt_baskets(to_items(spark, baskets), 12, 3)
    held = {}
    for r in chunks.rows.collect():
        held.setdefault(r.chunk, {}).setdefault(r.basket, set()).add(r.item)
    want = {c for part in held.values() for c in brute(part, -(-12 * len(part) // 60))}
    assert len(held) == 3 and {tuple(r.itemset) for r in I.chunk_candidates(chunks, 12).collect()} == want


def test_sets_of_one_task():
    """The in-memory miner on random baskets, for all thresholds and sizes."""
    rng = np.random.default_rng(2)
    for n in (0, 1, 5, 40, 200):
        baskets = {b: set(rng.integers(0, 7, rng.integers(1, 6)).tolist()) for b in range(n)}
        pairs = np.array([(i, b) for b, its in baskets.items() for i in its], np.int64).reshape(-1, 2)
        for least, max_size in ((1, None), (2, None), (2, 2), (n // 3 + 1, None), (3, 1)):
            found = [tuple(sorted(s)) for s in local_mining.frequent_sets(pairs[:, 0], pairs[:, 1], least, max_size)]
            assert len(found) == len(set(found))
            assert set(found) == {k for k in brute(baskets, least) if len(k) <= (max_size or 9)}


def test_support_is_counted_in_small_blocks():
    """Counting a few baskets at a time equals counting all at once."""
    rng = np.random.default_rng(1)
    baskets = [sorted(set(rng.integers(0, 6, 5).tolist())) for _ in range(300)]
    item, basket = np.concatenate(baskets), np.repeat(np.arange(300), [len(b) for b in baskets])
    sets = [[0], [1, 3], [0, 2, 5], [2, 3, 4, 5]]
    count = local_mining.counter(sets, 6)
    want = [sum(set(s) <= set(b) for b in baskets) for s in sets]
    assert count(item, basket).tolist() == want
    parts = [count(item[p], basket[p] - a) for a in range(0, 300, 70) for p in [(basket >= a) & (basket < a + 70)]]
    assert sum(parts).tolist() == want


def test_hot_basket_salting_keeps_counts(spark):
    baskets = {f"u{i}": {"a", "b", "c", f"x{i % 3}"} for i in range(6)}
    baskets["hot"] = {f"x{i}" for i in range(3)} | {"a", "b", "c", "d", "e"}
    items = to_items(spark, baskets)
    want = brute(baskets, 2)
    assert rows(I.levelwise(items, 2, hot_basket_items=2).itemsets(spark)) == want


def test_ten_equal_baskets(spark):
    items = to_items(spark, {f"u{i}": {"x", "y"} for i in range(10)})
    assert rows(I.frequent_itemsets(items, 4)) == {("x",): 10, ("y",): 10, ("x", "y"): 10}


def test_fpgrowth_threshold_rounding(spark):
    baskets = {f"u{i}": ({"a"} if i < 7 else {"z"}) for i in range(25)}
    assert rows(I.frequent_itemsets(to_items(spark, baskets), 7, "fpgrowth")) == {("a",): 7, ("z",): 18}


def test_empty_and_threshold_above_baskets(spark):
    empty = spark.createDataFrame([], "basket string, item string")
    for m in ("levelwise", "son", "fpgrowth"):
        assert I.frequent_itemsets(empty, 2, m).count() == 0
    items = to_items(spark, {"u1": {"a"}, "u2": {"a"}})
    assert I.frequent_itemsets(items, 3, "fpgrowth").count() == 0
    assert I.frequent_itemsets(items, 3).count() == 0


def test_bad_support_rejected(spark):
    with pytest.raises(ValueError):
        I.frequent_itemsets(to_items(spark, {"u": {"a"}}), 0)


def test_son_candidates_cover_frequent(spark):
    baskets = {f"u{i}": {"a", "b"} | ({"c"} if i % 2 else set()) for i in range(20)}
    items = to_items(spark, baskets)
    cands, n = I.son_candidates(items, 6, 2)
    assert n == 20
    assert set(brute(baskets, 6)) <= {tuple(r["itemset"]) for r in cands.collect()}


def test_triangle_candidates(spark):
    pairs = spark.createDataFrame([(["a", "b"],), (["a", "c"],), (["b", "c"],), (["c", "d"],), (["b", "d"],)],
                                  "itemset array<string>")
    got = {tuple(r["itemset"]) for r in I.apriori_triple_candidates(pairs).collect()}
    assert got == {("a", "b", "c"), ("b", "c", "d")}


def test_maximal_closed_rules(spark):
    baskets = {"u1": {"a", "b"}, "u2": {"a", "b"}, "u3": {"a"}}
    fi = I.frequent_itemsets(to_items(spark, baskets), 2)
    assert rows(I.maximal_itemsets(fi)) == {("a", "b"): 2}
    assert rows(I.closed_itemsets(fi)) == {("a",): 3, ("a", "b"): 2}
    rules = {(tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["lift"])
             for r in I.association_rules(fi, 3, 0.5).collect()}
    assert rules == {(("a",), "b"): (2 / 3, 1.0), (("b",), "a"): (1.0, 1.0)}


def test_bucket_prefilter_equals_exact_pairs(spark):
    baskets = {f"u{i}": {f"b{(i * j) % 7}" for j in range(1, 5)} for i in range(30)}
    items = to_items(spark, baskets)
    want = {k: v for k, v in brute(baskets, 3).items() if len(k) == 2}
    for n_buckets in (1, 3, 20):
        assert rows(I.frequent_pairs(items, 3, n_buckets=n_buckets)) == want
    assert rows(I.frequent_pairs(items, 3)) == want


def test_pairs_of_thin_buckets_are_not_shuffled(spark):
    """The bitmap is tested where pairs are formed: before the exchange that gathers equal pairs."""
    items = to_items(spark, {f"u{i}": {"a", "b"} | {f"x{i}", f"y{i}"} for i in range(50)})
    pairs = I._in_full_buckets(I._frequent_item_pairs(items, 1), 20, 1 << 20)
    assert {tuple(r.itemset) for r in pairs.collect()} == {("a", "b")}
    plan = I.frequent_pairs(items, 1, n_buckets=64)._jdf.queryExecution().sparkPlan().toString()
    count, test = plan.index("HashAggregate(keys=[itemset"), plan.index("getbit")
    assert "BroadcastHashJoin" in plan[count:] and "Exchange" not in plan[count:test]
    with pytest.raises(ValueError):
        I.frequent_pairs(items, 1, n_buckets=0)


def test_itemset_support_by_containment(spark):
    baskets = {"u1": {"a", "b", "c"}, "u2": {"a", "b"}, "u3": {"a", "c"}, "u4": {"d"}}
    items = to_items(spark, baskets)
    sets = spark.createDataFrame([(["a"],), (["a", "b"],), (["a", "b", "c"],), (["b", "d"],), (["c"],), (["b", "zz"],)],
                                 "itemset array<string>")
    got = rows(I.itemset_support(sets, items))
    assert got == {("a",): 3, ("a", "b"): 2, ("a", "b", "c"): 1, ("b", "d"): 0, ("c",): 2, ("b", "zz"): 0}


def test_candidates_of_every_level(spark):
    baskets = {f"u{i}": {x for j, x in enumerate("abcdef") if i % (j + 2)} for i in range(40)}
    everything = brute(baskets, 1)
    frequent = {k for k, n in everything.items() if n >= 12}
    want = {c: everything.get(c, 0) for k in range(3, 7) for c in itertools.combinations("abcdef", k)
            if all(sub in frequent for sub in itertools.combinations(c, k - 1))}
    assert max(map(len, want)) > 3 and min(want.values()) < 12
    assert rows(I.counted_candidates(to_items(spark, baskets), 12)) == want


def test_pair_buckets_account_for_all_pairs(spark):
    baskets = {f"u{i}": {f"b{(i * j) % 11}" for j in range(1, 6)} for i in range(30)}
    frequent = {k for k in brute(baskets, 5) if len(k) == 2}
    got = I.pair_buckets(to_items(spark, baskets), 5, 20).collect()
    assert sorted(r["bucket"] for r in got) == list(range(20))
    assert sum(r["n_frequent_pairs"] for r in got) == len(frequent)
    for r in got:
        mine = [k for k in frequent if crc32(k[0].encode()) % 20 == r["bucket"]]
        assert r["n_frequent_pairs"] == len(mine) and r["is_kept"] == (r["n_occurrences"] >= 5)


@pytest.mark.parametrize("s", [1, 2, 5, 9])
def test_pairs_are_exact_without_pairing_the_largest_baskets(spark, monkeypatch, s):
    rng = random.Random(s)
    rare = [f"x{n}" for n in range(60)]
    baskets = {f"u{i}": set(rng.sample("abcdefghij", rng.randrange(1, 6))) for i in range(40)}
    baskets |= {f"hot{i}": {*"abcdefghij", *rare} for i in range(s // 2)}
    baskets |= {f"{x} {i}": {x} for x in rare for i in range(s)}
    formed = []

    def kept(*args):
        formed.append(basket_pairs(*args))
        return formed[-1]
    basket_pairs = I.basket_pairs
    monkeypatch.setattr(I, "basket_pairs", kept)
    support = Counter(pair for b in baskets.values() for pair in itertools.combinations(sorted(b), 2))
    assert rows(I.frequent_pairs(to_items(spark, baskets), s)) == {pair: n for pair, n in support.items() if n >= s}
    assert sum(df.count() for df in formed) <= 40 * 10


def test_many_sets_just_below_the_threshold(spark):
    """Seven baskets share 40 items: half of them hold 2^40 sets that all baskets together don't hold often enough."""
    items = [f"i{n:02}" for n in range(40)]
    baskets = {f"u{i}": set(items) for i in range(7)} | {f"{x} alone": {x} for x in items}
    assert rows(I.frequent_itemsets(to_items(spark, baskets), 8)) == {(x,): 8 for x in items}
