"""Placing rows by a rule and filling partitions evenly."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from revmine.operators import partitions
from revmine.plans import busy


def check_bound(found, n):
    """``found``: (key, partition, rows)"""
    held = defaultdict(list)
    for _, partition, rows in found:
        held[partition].append(rows)
    share = sum(rows for *_, rows in found) / n
    assert set(held) <= set(range(n))
    assert all(len(rows) == 1 or sum(rows) <= share + min(rows) for rows in held.values())


@pytest.mark.parametrize("slice_keys", [100_000, 3])
@pytest.mark.parametrize("sizes", [[1] * 50, [500, 3, 3, 3, 2, 2, 1, 1, 1], [7], [5] * 3 + [1] * 40, [40, 40, 1]])
def test_partitions_are_filled_evenly(spark, monkeypatch, sizes, slice_keys):
    monkeypatch.setattr(partitions, "SLICE_KEYS", slice_keys)
    rows = spark.createDataFrame([(f"k{i}",) for i, n in enumerate(sizes) for _ in range(n)], "key string")
    for n in (1, 4, 15):
        found = [(r.key, r.partition_id, r.n_rows) for r in partitions.balanced_partitions(rows, "key", n).collect()]
        assert sorted((k, n_rows) for k, _, n_rows in found) == sorted((f"k{i}", size) for i, size in enumerate(sizes))
        check_bound(found, n)


def test_no_rows(spark):
    rows = spark.createDataFrame([], "key string")
    assert partitions.balanced_partitions(rows, "key", 4).collect() == []
    with pytest.raises(ValueError):
        partitions.place_by_rule(rows, 0, F.lit(1))


def test_reviews_are_where_the_report_says(spark, sf001, workdir):
    profile = os.path.join(workdir, "profile")
    found = busy.balanced_review_partitions(spark, sf001, 15, profile_path=profile).collect()
    check_bound([tuple(r) for r in found], 15)
    assert len({r.business_id for r in found}) == len(found)
    per_partition = {r.partition_id: r.n_items for r in spark.read.parquet(profile).collect()}
    assert sorted(per_partition) == list(range(15))
    for partition, n in per_partition.items():
        assert n == sum(r.n_reviews for r in found if r.partition_id == partition)


def test_a_rule_of_the_callers(spark, sf001):
    rule = F.when(F.col("stars") >= 4, F.lit(2)).when(F.col("stars") >= 2, F.lit(-3))
    placed = busy.placed_reviews(spark, sf001, 4, rule)
    got = {(r.stars, r.here) for r in placed.select("stars", F.spark_partition_id().alias("here")).distinct().collect()}
    assert got == {(s, 2 if s and s >= 4 else 1 if s and s >= 2 else 0) for s, _ in got}
    assert placed.count() == spark.read.parquet(f"{sf001}/reviews.parquet").count()
