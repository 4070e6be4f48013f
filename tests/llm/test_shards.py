import random

import pytest

from revmine.llm.shards import ROW_OVERHEAD, shard_by_bytes


def placed(spark, rows, shards, folder):
    # stored in files, as the order of equal keys is that of the files
    spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5).write.parquet(f"{folder}/t")
    out = shard_by_bytes(spark.read.parquet(f"{folder}/t"), shards)
    return [(r.doc.doc_id, r.size, r.shard, r.slot, r.doc.text) for r in out.collect()]


def check(rows, out, shards):
    size = lambda t: len((t or "").encode()) + ROW_OVERHEAD
    assert sorted((i, size(t)) for i, t, _ in rows if i is not None) == sorted(r[:2] for r in out if r[0] is not None)
    key = lambda r: (r[0] is not None, r[0] or 0)
    ordered = sorted(out, key=lambda r: (r[2], r[3]))
    assert [key(r) for r in ordered] == sorted(map(key, out))
    for s in range(shards):
        assert [r[3] for r in ordered if r[2] == s] == list(range(sum(r[2] == s for r in out)))
    total, largest = sum(r[1] for r in out), max(r[1] for r in out)
    for s in range(1, shards):  # each boundary is as near to its target as a row allows
        below = sum(r[1] for r in out if r[2] < s)
        assert abs(below - total * s / shards) <= largest / 2 + 0.001 * total / shards


def test_even_bytes_and_gapless_slots(spark, workdir):
    rng = random.Random(5)
    rows = [(i * i * 977 % 10**9, "é" * int(rng.paretovariate(1.2) * 20), "x") for i in range(3000)]
    rows += [(None, None, "x"), (-5, "", None)]
    check(rows, placed(spark, rows, 7, workdir), 7)


@pytest.mark.parametrize("n", [1, 3, 900])
def test_one_key_and_few_rows(spark, workdir, n):
    rows = [(42, "same text", "s")] * n
    check(rows, placed(spark, rows, 4, workdir), 4)


def test_empty_table(spark):
    assert shard_by_bytes(spark.createDataFrame([], "doc_id long, text string"), 4).collect() == []


def test_shards_sorted_by_several_tasks(spark, workdir):
    rows = [(i % 700, "é" * (i % 90), "x") for i in range(4000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        check(rows, placed(spark, rows, 3, workdir), 3)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
