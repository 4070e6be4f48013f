"""Tables stored between steps, and connected components of a link table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored(df: DataFrame, folder: str, name: str, **options: str) -> DataFrame:
    """Write a table in a shared folder and read it back, so that no later step repeats the work.

    ``options`` are those of the Parquet writer.
    """
    path = f"{folder}/{name}-{os.urandom(4).hex()}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node reachable.

    Each round points every node to its smallest neighbour, follows these pointers
    to their ends by doubling, and contracts the links to the ends, so the number
    of rounds grows with the logarithm of the longest path.
    """
    both = links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a"))
    open_ = stored(both.distinct(), folder, "links")
    labels = stored(open_.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct(), folder, "labels")
    while not open_.isEmpty():
        to = stored(open_.groupBy("a").agg(F.min("b").alias("b"))
                    .select("a", F.least("a", "b").alias("b")), folder, "to")
        while True:
            next_ = to.select(F.col("a").alias("b"), F.col("b").alias("c"))
            jumped = stored(to.join(next_, "b").select("a", F.col("c").alias("b"), (F.col("b") != F.col("c")).alias("moved")),
                            folder, "to")
            to = jumped.select("a", "b")
            if jumped.where("moved").isEmpty():
                break
        end = to.select(F.col("a").alias("root"), F.col("b").alias("end"))
        labels = stored(labels.join(end, "root", "left").select("node", F.coalesce("end", "root").alias("root")),
                        folder, "labels")
        open_ = stored(open_.join(end.toDF("a", "x"), "a").join(end.toDF("b", "y"), "b").where("x <> y")
                       .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), folder, "links")
    return labels
