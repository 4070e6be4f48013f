"""Reading the platform's exported files, and turning them into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables
from .deliveries import read_delivery

BUSINESS_SCHEMA = (
    "business_id string, name string, address string, city string, state string, postal_code string, "
    "latitude double, longitude double, is_open long, categories string, "
    "attributes struct<price_range: long, accepts_cards: boolean, wifi: string>")


def read_businesses_json(spark: SparkSession, path: str) -> DataFrame:
    """The business directory from JSON lines, with declared fields and types.

    Missing fields are null and unknown ones ignored; a malformed line fails the run.
    """
    return spark.read.schema(BUSINESS_SCHEMA).option("mode", "FAILFAST").json(path)


def load_files(spark: SparkSession, output_dir: str, reviews_json: str | None = None,
               businesses_json: str | None = None, stopwords_text: str | None = None,
               pairs_csv: str | None = None, review_lines: str | None = None,
               delivery_lines: str | None = None) -> None:
    """Store the given files as tables in ``output_dir``, which all jobs can read.

    ``review_lines`` and ``delivery_lines`` are folders of delivered JSON lines, kept raw
    with their file's name and order.

    Review lines pass the strict check of the declared schema. An export doesn't
    tell when its reviews arrived, so ``arrived_at`` is null.
    """
    from ..plans.ingest import strict_records

    loaded = {}
    if reviews_json:
        lines = tables.with_line_ids(tables.text_lines(spark, reviews_json))
        loaded[tables.REVIEWS] = strict_records(lines).withColumn("arrived_at", F.lit(None).cast("timestamp"))
    if businesses_json:
        loaded[tables.BUSINESSES] = read_businesses_json(spark, businesses_json)
    if stopwords_text:
        loaded[tables.STOPWORDS] = tables.text_lines(spark, stopwords_text)
    if pairs_csv:
        loaded[tables.PAIR_LINES] = tables.with_line_ids(tables.text_lines(spark, pairs_csv))
    for name, folder in ((tables.REVIEW_LINES, review_lines), (tables.DELIVERY_LINES, delivery_lines)):
        if folder:
            loaded[name] = read_delivery(spark, folder).select("line_id", "file_name", "line")
    for name, table in loaded.items():
        table.write.mode("overwrite").parquet(tables.table_path(output_dir, name))
