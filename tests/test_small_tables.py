"""Jobs on small tables with expected rows worked out by hand. All rows are made up."""

import datetime
import json
import os

import pytest
from revmine.plans import categories, predictions, reports
from revmine.sources.files import load_files
from revmine.sources.pairs import read_pair_csv, write_pair_csv

from .conftest import write_tables

REVIEW = ("review_id string, user_id string, business_id string, stars double, useful bigint, funny bigint, "
          "cool bigint, text string, date string, arrived_at timestamp")


def review(i, business, stars, date="2019-05-01", day=1, user="u"):
    return (i, user, business, stars, 0, 0, 0, "t", date, datetime.datetime(2020, 1, day))


def line(i, business, **more):
    return json.dumps({"review_id": i, "user_id": "u", "business_id": business, "date": "d"} | more)


@pytest.fixture()
def folder(spark, workdir):
    reviews = [review("r1", "b1", 5.0), review("r1", "b1", 1.0, day=2), review("r2", "b1", 4.0, "03/04/2018"),
               review("r3", "b2", None), review("r4", "b3", 2.0, "bad date"), review("r5", "gone", 3.0)]
    lines = [(1, "f1", line("r2", "b2", stars=1)), (2, "f1", ""), (3, "f1", line("r2", "b2", stars=3)),
             (4, "f2", line("r6", "b2", stars="5")), (5, "f2", line("r7", "b3", stars=4)), (6, "f2", "{"), (7, "f2", " ")]
    late = [(9, "f1", line("r1", "b1", stars=2)), (1, "f2", line("r1", "b1", stars=3)), (2, "f2", line("r8", "b1")),
            (3, "f2", "[]")]
    return write_tables(
        spark, workdir, reviews=spark.createDataFrame(reviews, REVIEW),
        businesses=spark.createDataFrame([("b1", "Food, Bars", "NV"), ("b1", "Food, Bars", "NV"), ("b2", "Food", "AZ"),
                                          ("b3", "Bars", "NV"), ("b4", None, "NV")],
                                         "business_id string, categories string, state string"),
        review_lines=spark.createDataFrame(lines, "line_id bigint, file_name string, line string"),
        delivery_lines=spark.createDataFrame(late, "line_id bigint, file_name string, line string"))


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_category_ratings_by_year(spark, folder):
    assert rows(categories.category_yearly_ratings(spark, folder)) == [
        ("Bars", 2018, 1, 4.0), ("Bars", 2019, 2, 3.0), ("Food", 2018, 1, 4.0), ("Food", 2019, 2, 3.0)]


def test_rating_refresh(spark, folder):
    # before: r1 1.0 and r2 4.0 for b1, r4 2.0 for b3; the delivery moves r2 to b2 with 3.0 and adds r7 with 4.0 to b3
    assert rows(categories.category_rating_refresh(spark, folder)) == [
        ("Bars", 3, 3, 7 / 3, 7 / 3), ("Food", 2, 2, 2.5, 2.0)]


def test_predictions_follow_leanings(spark, workdir):
    past = [(f"p{i}", f"u{i % 9}", f"b{i % 7}", 5.0 if i % 7 < 3 else 1.0, 0, 0, 0, "", "",
             datetime.datetime(2020, 1, 1)) for i in range(600)]
    later = [(f"l{i}", f"u{i}", f"b{i}", 5.0 if i < 3 else 1.0, 0, 0, 0, "", "", datetime.datetime(2021, 6, 1))
             for i in range(7)] + [("x", "new", "new", 3.0, 0, 0, 0, "", "", datetime.datetime(2022, 1, 1))]
    write_tables(spark, workdir, reviews=spark.createDataFrame(past + later, REVIEW))
    out = predictions.star_predictions(spark, workdir)
    assert out.count() == 8 and out.where("predicted is null or predicted < 1 or predicted > 5").isEmpty()
    assert predictions.root_mean_squared_error(out) < 0.6


def test_pair_files_keep_ids(spark, workdir):
    pairs = [("u ", " b"), ("", "x"), ('say "hi"', "b\\"), ("u", "b")]
    write_pair_csv(spark.createDataFrame(pairs, "user_id string, business_id string"), f"{workdir}/pairs")
    assert rows(read_pair_csv(spark, f"{workdir}/pairs")) == sorted(pairs)


def test_exported_files_become_tables(spark, workdir):
    for name, text in (("r.json", line("r1", "b1", stars=4) + "\n\n" + line("r2", "b1", stars=2)),
                       ("b.json", '{"business_id": "b1", "categories": "Food", "attributes": {}, "more": 1}\n'),
                       ("s.txt", "the a\n"), ("p.csv", "user_id,business_id\nu,b1\n")):
        with open(os.path.join(workdir, name), "w") as f:
            f.write(text)
    load_files(spark, f"{workdir}/t", *(f"{workdir}/{n}" for n in ("r.json", "b.json", "s.txt", "p.csv")))
    assert rows(categories.category_ratings(spark, f"{workdir}/t")) == [("Food", 2, 3.0)]
    assert rows(reports.checkin_items(spark, f"{workdir}/t")) == [("u", "b1")]
    with open(f"{workdir}/b.json", "a") as f:
        f.write("{broken\n")
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        load_files(spark, f"{workdir}/t2", businesses_json=f"{workdir}/b.json")


def test_prediction_report(spark, folder):
    path = os.path.join(folder, "errors")
    out = predictions.star_predictions(spark, folder, "2020-01-02 00:00:00", path)
    report = spark.read.json(path).first()
    assert report.n_pairs == out.count() == 1
    assert report.rmse == pytest.approx(predictions.root_mean_squared_error(out))
    assert report.rmse_of_mean == pytest.approx(3.5 - 1.0)
