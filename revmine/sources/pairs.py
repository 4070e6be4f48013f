"""Check-in pairs ``user_id,business_id`` as raw CSV lines, and the pair CSV
folder the state extract writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HEADER_FIELD = "user_id"
# unquoted, and ids exactly as they are: no trimming, an empty id as nothing
PAIR_CSV_OPTIONS = {"header": "true", "quote": "", "escape": "", "emptyValue": "",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def parse_pair_lines(lines: DataFrame, line_col: str = "line",
                     keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Parse raw CSV lines into ``(user_id, business_id)`` pairs.

    One trailing carriage return is removed, the line is split at every comma
    (fields are never quoted), lines whose first field is exactly ``user_id``
    are headers and are dropped wherever they occur (both header spellings
    start that way), and lines without exactly two fields are skipped. Fields
    are kept verbatim. Repeated pairs stay as separate rows.
    """
    line = F.col(line_col)
    stripped = F.when(line.endswith("\r"), F.expr(f"substring({line_col}, 1, length({line_col}) - 1)")) \
        .otherwise(line)
    fields = F.split(stripped, ",")
    return (lines
            .select(*keep, fields.alias("_f"))
            .where((F.size("_f") == 2) & (F.col("_f")[0] != HEADER_FIELD))
            .select(*keep, F.col("_f")[0].alias("user_id"), F.col("_f")[1].alias("business_id")))


def read_pair_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a pair CSV file or folder (with or without header lines)."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_pair_lines(lines, keep=())


def write_pair_csv(pairs: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write pairs as a CSV folder with header ``user_id,business_id``, unquoted.

    Each task writes its own part file, so the write scales with the data.
    """
    (pairs.select("user_id", "business_id").write.mode(mode)
     .options(**PAIR_CSV_OPTIONS).csv(path))
