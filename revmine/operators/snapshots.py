"""A table kept as numbered Parquet snapshots in one folder.

Every write adds ``version=<n>``; earlier snapshots stay readable by number. A
snapshot counts once Spark has committed it, so readers never see a partial one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def versions(spark: SparkSession, table_path: str) -> list[int]:
    """The committed snapshots' numbers, ascending."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_path}/version=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or ())


def write_snapshot(df: DataFrame, table_path: str) -> int:
    """Store ``df`` as the next snapshot and return its number."""
    version = max(versions(df.sparkSession, table_path), default=0) + 1
    df.write.mode("overwrite").parquet(f"{table_path}/version={version}")
    return version


def read_snapshot(spark: SparkSession, table_path: str, version: int | None = None) -> DataFrame:
    """A snapshot by number, or the latest."""
    return spark.read.parquet(f"{table_path}/version={version or versions(spark, table_path)[-1]}")


def changed_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys whose row differs between two snapshots or is in only one of them."""
    def digest(df: DataFrame, name: str) -> DataFrame:
        columns = sorted(df.columns)
        nulls = F.array(*(F.col(c).isNull() for c in columns))
        return df.select(key, F.xxhash64(*columns, nulls).alias(name))
    return (digest(old, "_old").join(digest(new, "_new"), key, "full")
            .where(~F.col("_old").eqNullSafe(F.col("_new"))).select(key))
