"""Approximate queries stay inside their stated error bounds."""

import math

from pyspark.sql import functions as F

from revmine.plans import approx, reviews, text


def test_distinct_users_within_five_percent(spark, sf001):
    est = approx.approx_distinct_users(spark, sf001).first()["n_users"]
    exact = reviews.distinct_users(spark, sf001).first()["n_users"]
    assert abs(est - exact) <= 0.05 * exact


def test_reviewers_per_business_within_bounds(spark, sf001):
    est = {r["business_id"]: r["n_users"] for r in approx.approx_distinct_reviewers_per_business(spark, sf001).collect()}
    exact = {r["business_id"]: r["n_users"] for r in reviews.business_rating_summary(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[b] - exact[b]) <= 0.05 * exact[b] and est[b] >= 1 for b in exact)


def test_quantile_ranks(spark, sf001):
    counts = sorted(r["n_reviews"] for r in reviews.reviews_per_business(spark, sf001).collect())
    b = len(counts)
    for r in approx.approx_review_count_quantiles(spark, sf001).collect():
        target = math.ceil(r["q"] * b)
        ranks = [i + 1 for i, c in enumerate(counts) if c == r["n_reviews"]]
        assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * b


def test_top_words_estimates(spark, sf001):
    exact = {r["word"]: r["n"] for r in text.word_counts(spark, sf001).collect()}
    c10 = sorted(exact.values(), reverse=True)[9]
    got = {r["word"]: r["n_estimate"] for r in text.approx_top_words(spark, sf001).collect()}
    assert len(got) <= 10
    assert all(abs(v - exact[w]) <= 0.01 * exact[w] for w, v in got.items())
    assert {w for w, c in exact.items() if c > 1.01 * c10} <= set(got)
    assert not {w for w in got if exact[w] < 0.99 * c10}
