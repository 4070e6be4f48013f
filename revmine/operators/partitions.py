"""Placing a result into partitions and profiling how many rows each holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

SLICE_KEYS = 100_000  # equally large keys that one task numbers


def place_by_key(df: DataFrame, n_partitions: int, key: str) -> DataFrame:
    """Hash-place rows into exactly ``n_partitions`` partitions by ``key``:
    every key lands in one partition, always the same one for the same key."""
    if n_partitions < 1:
        raise ValueError("n_partitions must be >= 1")
    return df.repartition(n_partitions, F.col(key))


def place_by_rule(df: DataFrame, n_partitions: int, rule: Column | str) -> DataFrame:
    """Place every row in the partition that ``rule``, a whole number, names.

    Numbers are taken modulo ``n_partitions``; null means partition 0.
    """
    if n_partitions < 1:
        raise ValueError("n_partitions must be >= 1")
    return df.repartitionById(n_partitions, rule)


def balanced_partitions(df: DataFrame, key: str, n_partitions: int) -> DataFrame:
    """(key, n_rows, partition_id): a partition for every key, so that rows are spread evenly.

    Keys are laid end to end, the largest first, and the line of all rows is cut into
    equal parts; a key belongs where it begins. So a partition holds at most its share
    and the rows of its smallest key, and a key larger than a share has one to itself.

    Where a key begins follows from how many keys are larger, which is added up over
    the few distinct sizes. Keys of one size are numbered in slices, since most keys may
    have the same one.
    """
    if n_partitions < 1:
        raise ValueError("n_partitions must be >= 1")
    checkpoint_dir(df.sparkSession)
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).checkpoint()
    slices = sizes.groupBy("n_rows").agg(F.ceil(F.count(F.lit(1)) / SLICE_KEYS).alias("_slices"))
    sliced = sizes.join(slices, "n_rows").withColumn("_slice", F.pmod(F.xxhash64(key), F.col("_slices"))).drop("_slices")
    larger = Window.orderBy(F.desc("n_rows"), "_slice")  # one row for each size and slice
    before = larger.rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy("n_rows", "_slice").agg(F.sum("n_rows").alias("_rows"))
              .select("n_rows", "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
                      F.sum("_rows").over(Window.partitionBy()).alias("_all")))
    nth = F.row_number().over(Window.partitionBy("n_rows", "_slice").orderBy(key)) - 1
    begin = F.col("_before") + nth * F.col("n_rows")
    return (sliced.join(starts, ["n_rows", "_slice"]).withColumn("_begin", begin)
            .select(key, "n_rows", F.expr(f"_begin * {n_partitions} div _all").cast("int").alias("partition_id")))


def partition_profile(spark: SparkSession, df: DataFrame, n_partitions: int) -> DataFrame:
    """Rows held by each partition of ``df``: ``partition_id`` 0..n-1 with
    ``n_items``, empty partitions included.

    ``df`` must be materialised with a known partition count (a checkpointed
    or freshly placed result). The count per partition is a distributed
    aggregate; only ``n_partitions`` rows are produced.
    """
    counts = (df.select(F.spark_partition_id().alias("partition_id"))
              .groupBy("partition_id").agg(F.count(F.lit(1)).alias("n_items")))
    ids = spark.range(n_partitions).select(F.col("id").cast("int").alias("partition_id"))
    return (ids.join(F.broadcast(counts), "partition_id", "left")
            .select("partition_id", F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items")))
