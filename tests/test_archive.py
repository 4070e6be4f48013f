"""The archive by year, and year filters that reach the scan."""

import datetime

import pytest
from pyspark.sql import functions as F
from revmine.operators import archive
from revmine.plans import reviews

from .conftest import write_tables

UTC = datetime.timezone.utc


def scan(df):
    """The scans of a plan, with what is pushed down to them."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return " ".join(part for part in plan.splitlines() if "FileScan" in part)


@pytest.fixture()
def dated(spark):
    shapes = ["2018-12-31 23:59:59", "2019-01-01T00:00:00Z", "2018-02-03", "12/31/2018", "2018-02-30", "31.12.2018",
              "2018-01-01 24:00:00", "13/01/2018", "2018-02-03"]
    return spark.createDataFrame([(str(i), None if i % 2 else 2.5, date) for i, date in enumerate(shapes)],
                                 "review_id string, stars double, date string")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_archive_holds_every_row_once(spark, dated, workdir, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        archive.write_archive(dated, f"{workdir}/a")
        year = archive.read_year(spark, f"{workdir}/a", 2018)
        got = {r.review_id: r.t for r in year.select("review_id", F.unix_timestamp("reviewed_at").alias("t")).collect()}
        assert "PartitionFilters: [isnotnull(review_year" in scan(year)
        first_half = archive.read_between(spark, f"{workdir}/a", "2018-01-01", "2018-06-30 12:00:00")
        assert sorted(r.review_id for r in first_half.collect()) == ["2", "8"]
        assert "GreaterThanOrEqual(reviewed_at" in scan(first_half)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = lambda *day: int(datetime.datetime(*day, tzinfo=UTC).timestamp())
    assert got == {"0": utc(2018, 12, 31, 23, 59, 59), "2": utc(2018, 2, 3), "3": utc(2018, 12, 31), "8": utc(2018, 2, 3)}
    assert [r.review_id for r in archive.read_year(spark, f"{workdir}/a", 2019).collect()] == ["1"]
    assert archive.read_year(spark, f"{workdir}/a", 1999).count() == 0
    undated = archive.read_undated(spark, f"{workdir}/a")
    assert sorted(map(tuple, undated.collect())) == [tuple(r) for r in dated.collect() if r.review_id in "4567"]


@pytest.mark.parametrize("kind", ["date", "timestamp", "timestamp_ntz"])
def test_typed_dates_are_pushed_to_the_scan(spark, workdir, kind):
    days = spark.createDataFrame([("2017-12-31 23:00:00",), ("2018-01-01 00:00:00",), ("2018-12-31 23:59:59",),
                                  ("2019-01-01 00:00:00",), (None,)], "date string")
    write_tables(spark, workdir, reviews=days.select(F.col("date").cast(kind)))
    found = reviews.reviews_in_year(spark, workdir, 2018)
    assert found.collect()[0].n_reviews_in_year == 2
    assert "GreaterThanOrEqual(date" in scan(found) and "LessThan(date" in scan(found)
