"""JSON report sink.

A report is one JSON object. Small fields (counts, top-k lists) are rendered
on the driver; large array fields (all busy businesses, all itemsets) stay
distributed: every element becomes a text fragment with a sort key, the
fragments are range-partitioned and sorted by Spark, and each task writes its
own part file. Read in part order, the parts form the single JSON object, so
no task and not the driver ever holds the whole result.

A path that ends in ``.json`` gets one file instead, which any JSON reader loads. A
single task writes it, from fragments that it sorts on disk if need be.
"""

from __future__ import annotations

import glob
import json
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FRAGMENT_SCHEMA = T.StructType([
    T.StructField("f", T.IntegerType()),        # field number
    T.StructField("phase", T.IntegerType()),    # 0 opens the field, 1 body, 2 closes it
    T.StructField("g", T.LongType()),           # group within a nested array
    T.StructField("gphase", T.IntegerType()),   # 0 opens the group, 1 elements, 2 closes it
    T.StructField("key", T.ArrayType(T.StringType())),
    T.StructField("text", T.StringType()),
])


@dataclass
class JsonArray:
    """A large array field of a report.

    ``rows`` holds one element per row: ``element`` is a column of JSON text,
    ``key`` an ``array<string>`` column giving the element order, and
    ``group`` (optional) a numeric column; with a group the field is an array
    of arrays, one inner array per group value in ascending order.
    """
    rows: DataFrame
    element: Column
    key: Column
    group: Column | None = None


def _lit_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, _FRAGMENT_SCHEMA)


def report_fragments(spark: SparkSession, fields: list[tuple[str, object]]) -> DataFrame:
    """The fragments of a report, unsorted; see :func:`write_json_report`."""
    small: list[tuple] = []
    parts: list[DataFrame] = []
    for i, (name, value) in enumerate(fields):
        sep = "" if i == 0 else ","
        head = "{" if i == 0 else ""
        if not isinstance(value, JsonArray):
            small.append((i, 0, 0, 0, [], f"{head}{sep}{json.dumps(name)}: {json.dumps(value)}"))
            continue
        small.append((i, 0, 0, 0, [], f"{head}{sep}{json.dumps(name)}: ["))
        small.append((i, 2, 0, 0, [], "]"))
        group = value.group if value.group is not None else F.lit(0)
        elems = value.rows.select(group.cast("long").alias("g"), value.key.alias("key"),
                                  value.element.alias("text"))
        # first element of every group, and the first group of the field:
        # both tables have one row per group, so they are small
        firsts = elems.groupBy("g").agg(F.min("key").alias("first_key"))
        body = (elems.join(F.broadcast(firsts), "g")
                .select(F.lit(i).alias("f"), F.lit(1).alias("phase"), "g", F.lit(1).alias("gphase"),
                        "key",
                        F.when(F.col("key") == F.col("first_key"), F.col("text"))
                        .otherwise(F.concat(F.lit(","), F.col("text"))).alias("text")))
        parts.append(body)
        if value.group is not None:
            # one row per group (a handful of sizes), so a global window is cheap
            grp = firsts.withColumn("first_g", F.min("g").over(Window.partitionBy()))
            opens = grp.select(F.lit(i).alias("f"), F.lit(1).alias("phase"), "g",
                               F.lit(0).alias("gphase"),
                               F.array().cast("array<string>").alias("key"),
                               F.when(F.col("g") == F.col("first_g"), F.lit("["))
                               .otherwise(F.lit(",[")).alias("text"))
            closes = grp.select(F.lit(i).alias("f"), F.lit(1).alias("phase"), "g",
                                F.lit(2).alias("gphase"),
                                F.array().cast("array<string>").alias("key"), F.lit("]").alias("text"))
            parts.extend([opens, closes])
    small.append((len(fields), 0, 0, 0, [], "}"))
    out = _lit_rows(spark, small)
    for p in parts:
        out = out.unionByName(p)
    return out


def write_json_report(spark: SparkSession, fields: list[tuple[str, object]], path: str,
                      mode: str = "overwrite") -> None:
    """Write one JSON object with the given fields, in order, to folder ``path``.

    Plain values are written as they are; :class:`JsonArray` values are
    written by the executors. Earlier output at ``path`` is replaced. If ``path`` ends
    in ``.json`` it becomes a file, and must not be there yet.
    """
    frags = report_fragments(spark, fields)
    order = ["f", "phase", "g", "gphase", "key"]
    if path.endswith(".json"):
        _write_one_file(frags.repartition(1).sortWithinPartitions(*order).select("text"), path)
    else:
        frags.orderBy(*order).select("text").write.mode(mode).text(path)


def _write_one_file(lines: DataFrame, path: str) -> None:
    """Write a table's single partition to a new folder beside ``path``, and move its file there."""
    sc = lines.sparkSession.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    target, parts = hadoop.Path(path), hadoop.Path(f"{path}.parts-{os.urandom(6).hex()}")
    system = target.getFileSystem(sc._jsc.hadoopConfiguration())
    if system.exists(target):
        raise FileExistsError(path)
    lines.write.text(parts.toString())
    part = system.globStatus(hadoop.Path(parts, "part-*"))[0].getPath()
    moved = system.rename(part, target)
    system.delete(parts, True)  # made above
    if not moved:
        raise OSError(f"cannot move the report to {path}")


def read_json_report(path: str) -> object:
    """Load a report written by :func:`write_json_report` from a local or
    mounted folder or file (meant for small reports and checks)."""
    if os.path.isfile(path):
        with open(path, encoding="utf-8") as report:
            return json.load(report)
    text = "".join(open(p, encoding="utf-8").read()
                   for p in sorted(glob.glob(os.path.join(path, "part-*"))))
    return json.loads(text)
