"""Semantics on small, made-up tables (ids and texts are invented for the tests)."""

import datetime

import pytest
from pyspark.sql import functions as F

from revmine.functions.text import review_tokens, stopword_set
from revmine.plans import busy, categories, mining, reviews, text
from revmine.sources import tables
from revmine.sources.pairs import parse_pair_lines

from .conftest import write_tables

REVIEW_SCHEMA = ("review_id string, user_id string, business_id string, stars double, useful bigint, "
                 "funny bigint, cool bigint, text string, date string, arrived_at timestamp")
BUSINESS_SCHEMA = ("business_id string, name string, address string, city string, state string, "
                   "postal_code string, latitude double, longitude double, is_open bigint, categories string, "
                   "attributes struct<price_range:bigint,accepts_cards:boolean,wifi:string>")
T0 = datetime.datetime(2020, 1, 1)


def review(rid, user, biz, stars=4.0, text="", date="2018-01-05 10:00:00", arrived=T0):
    return (rid, user, biz, stars, 0, 0, 0, text, date, arrived)


def business(bid, state="NV", categories=None):
    return (bid, "n", "a", "c", state, None, None, None, 1, categories, None)


def make(spark, workdir, revs, bizs=(), stops=("the",)):
    return write_tables(
        spark, workdir,
        reviews=spark.createDataFrame(list(revs), REVIEW_SCHEMA),
        businesses=spark.createDataFrame(list(bizs), BUSINESS_SCHEMA),
        stopwords=spark.createDataFrame([(s,) for s in stops], "line string"))


def test_year_is_a_substring_test(spark, workdir):
    d = make(spark, workdir, [review("1", "u", "b", date="2018-01-05"), review("2", "u", "b", date="2017-03-18")])
    assert reviews.reviews_in_year(spark, d, 2018).first()[0] == 1
    assert reviews.reviews_in_year(spark, d, 18).first()[0] == 2


def test_top_user_ties_by_id(spark, workdir):
    d = make(spark, workdir, [review(str(i), u, "b") for i, u in enumerate(["b", "b", "a", "a"])])
    assert [tuple(r) for r in reviews.top_users(spark, d, 1).collect()] == [(1, "a", 2)]


def test_tokens_delete_punctuation_and_keep_apostrophes(spark, workdir):
    d = make(spark, workdir, [review("1", "u", "b", text="The (Pizza),  pizza! a.b don't ..."),
                              review("2", "u", "b", text="good\nfood"), review("3", "u", "b", text=None)],
             stops=("the", "don t"))
    got = {r["word"]: r["n"] for r in text.word_counts(spark, d).collect()}
    assert got == {"pizza": 2, "ab": 1, "don't": 1, "good\nfood": 1}


def test_unicode_lower_case(spark, workdir):
    d = make(spark, workdir, [review("1", "u", "b", text="İSTANBUL ΟΔΟΣ.")], stops=())
    assert {r["word"] for r in text.word_counts(spark, d).collect()} == {"i̇stanbul", "οδος"}


def test_review_tokens_positions(spark, workdir):
    d = make(spark, workdir, [review("1", "u", "b", text="the a  b")], stops=("the",))
    got = sorted(tuple(r) for r in text.review_tokens(spark, d).collect())
    assert got == [("1", 1, "a"), ("1", 3, "b")]


def test_stopword_lines_split_verbatim(spark, workdir):
    d = make(spark, workdir, [], stops=("the", "The", "ll ve", "the", ""))
    assert {r["word"] for r in text.stopword_scan(spark, d).collect()} == {"the", "The", "ll", "ve", ""}


def test_category_means_per_piece(spark, workdir):
    revs = [review("1", "u", "1", 5.0), review("2", "u", "1", 5.0), review("3", "u", "1", 5.0),
            review("4", "u", "2", 1.0), review("5", "u", "3", 2.0), review("6", "u", "9", 3.0)]
    bizs = [business("1", categories="A, B"), business("1", categories="A, B"), business("2", categories="A"),
            business("3", categories=None)]
    d = make(spark, workdir, revs, bizs)
    got = {r["category"]: r["avg_stars"] for r in categories.category_ratings(spark, d).collect()}
    assert got == {"B": 5.0, "A": 4.0}


def test_categories_are_verbatim(spark, workdir):
    d = make(spark, workdir, [], [business("1", categories="A,B"), business("2", categories=""),
                                  business("3", categories="X, X")])
    got = sorted(tuple(r) for r in categories.business_categories(spark, d).collect())
    assert got == [("1", "A,B"), ("2", ""), ("3", "X"), ("3", "X")]


def test_busy_threshold_is_strict_and_profile_sums(spark, workdir):
    revs = [review(f"{b}{i}", "u", b) for b, k in [("x", 3), ("y", 4), ("z", 5), ("w", 6)] for i in range(k)]
    d = make(spark, workdir, revs)
    assert {r["business_id"] for r in busy.busy_businesses(spark, d, 4).collect()} == {"z", "w"}
    prof = busy.partition_profile(spark, d, 3, 15).collect()
    assert len(prof) == 15 and sum(r["n_items"] for r in prof) == 3
    assert sorted(r["partition_id"] for r in prof) == list(range(15))


def test_state_pairs_keep_repeats_and_exact_state(spark, workdir):
    revs = [review("1", "u", "a"), review("1", "u", "a"), review("2", "v", "b"), review("3", "w", "c")]
    bizs = [business("a", "NV"), business("a", "NV"), business("b", "nv"), business("c", "NV ")]
    d = make(spark, workdir, revs, bizs)
    assert sorted(tuple(r) for r in mining.state_pairs_extract(spark, d).collect()) == [("u", "a"), ("u", "a")]


def test_pair_lines_headers_anywhere(spark):
    lines = ["user_id,business_id", "u1,b1", "user_id, business_id", "u2,b2\r", "bad", "u3,b3,x", "u4,"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id bigint, line string")
    got = sorted((r["user_id"], r["business_id"]) for r in parse_pair_lines(df).collect())
    assert got == [("u1", "b1"), ("u2", "b2"), ("u4", "")]


def test_orphans_and_state_counts(spark, workdir):
    revs = [review("1", "u", "a"), review("2", "u", "zz"), review("3", "v", "a")]
    d = make(spark, workdir, revs, [business("a", None)])
    assert [tuple(r) for r in reviews.orphan_business_ids(spark, d).collect()] == [("zz", 1)]
    assert [tuple(r) for r in reviews.state_review_counts(spark, d).collect()] == [(None, 2, 1)]


def test_review_summary_shape(spark, workdir):
    d = make(spark, workdir, [review("1", "u", "a", text="x y x"), review("2", "v", "a", text=None)], stops=())
    row = reviews.review_summary(spark, d, 2018, 1, 5).first()
    assert row["n_reviews"] == 2 and row["n_reviews_in_year"] == 2 and row["n_users"] == 2
    assert [tuple(u) for u in row["top_users"]] == [("u", 1)]
    assert list(row["top_words"]) == ["x", "y"]
