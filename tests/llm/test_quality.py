import random

import pytest
from pyspark.sql import functions as F

from revmine.llm import quality
from revmine.llm.quality import quality_scores, train


def corpus(n):
    """Made-up documents: prose, and three kinds of junk of which one shows in the words only."""
    rng = random.Random(8)
    common = ["the", "of", "and", "with", "that"]
    word = lambda: "".join(rng.choice("bcdfglmnrst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 4)))
    rows = []
    for i in range(n):
        words = [rng.choice(common) if rng.random() < 0.4 else word() for _ in range(rng.randrange(20, 300))]
        kind = rng.randrange(8)
        if kind == 0:
            words = [w.upper() + "!!" for w in words]
        elif kind == 1:
            words = [w for w in words[:12] for _ in range(15)]
        elif kind == 2:
            words = [rng.choice(("spamword", "scamword")) if rng.random() < 0.05 else w for w in words]
            words[3] = "spamword"
        rows.append((i, " ".join(words), f"site{rng.randrange(9)}", "en", kind > 2, kind))
    return rows


def test_held_out_accuracy(spark):
    rows = corpus(3000)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, good boolean, text_score int")
    model = train(docs, docs.where("doc_id < 1500").select("doc_id", "good"))
    scored = docs.where("doc_id >= 1500").select("good", F.col("text_score").alias("kind"), quality_scores(model).good.alias("p"))
    shares = {r.kind: r.kept for r in scored.groupBy("kind").agg(F.avg((F.col("p") >= 0.5).cast("int")).alias("kept")).collect()}
    assert max(shares[k] for k in range(3)) < 0.15
    assert min(shares[k] for k in range(3, 8)) > 0.95


def test_co_training_does_no_harm(spark):
    """With few labels, what the views teach each other costs neither good documents nor the rejection of bad ones."""
    docs = spark.createDataFrame(corpus(3000), "doc_id long, text string, source string, lang string, good boolean, kind int")
    right = []
    for rounds in (0, 2):
        model = train(docs, docs.where("doc_id < 300").select("doc_id", "good"), rounds=rounds)
        scored = docs.where("doc_id >= 300").select("good", quality_scores(model).good.alias("p"))
        right.append({r.good: r.share for r in scored.groupBy("good").agg(
            F.avg(((F.col("p") >= 0.5) == F.col("good")).cast("int")).alias("share")).collect()})
    assert right[1][False] >= right[0][False] and right[1][True] >= right[0][True] - 0.01


def test_taught_documents_are_the_surest_of_all(spark):
    docs = spark.createDataFrame([(i, t, s, "en") for i, t, s in corpus_columns(900)],
                                 "doc_id long, text string, source string, lang string")
    good = docs.select("doc_id", F.col("text").rlike("^[a-z ]*$").alias("good"))
    model = train(docs, good.where("doc_id < 600"), rounds=0)
    scores = {r.doc_id: r.p for r in docs.select("doc_id", quality_scores(model).alias("p")).collect()}
    copies = docs.union(docs.withColumn("doc_id", F.col("doc_id") + 10_000))
    picked = quality.surest(copies, model, 7, 3).collect()
    for teacher in ("text", "page"):
        ranked = sorted(p[teacher] for p in scores.values())
        found = {g: sorted(scores[r.doc_id][teacher] for r in picked if r.teacher == teacher and r.good == g) for g in (0, 1)}
        assert len(found[1]) == 7 and len(found[0]) == 3
        assert found[0][0] == ranked[0] and found[1][-1] == ranked[-1]


def test_odd_rows_get_a_score(spark):
    rows = [(i, t, s, "en") for i, t, s in corpus_columns(400)] + [
        (None, None, None, None), (9001, "", "site1", None), (9002, "x" * 300_000, "é", "??")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2 == 0).alias("good"))
    model = train(docs, labels.union(labels).union(spark.createDataFrame([(3, None)], "doc_id long, good boolean")))
    scores = [r.s.good for r in docs.select(quality_scores(model).alias("s")).collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)
    assert docs.limit(0).select(quality_scores(model)).collect() == []


def corpus_columns(n):
    return [row[:3] for row in corpus(n)]


@pytest.mark.parametrize("labelled", ["false", "doc_id < 50"])
def test_without_both_kinds_of_labels_all_is_good(spark, labelled):
    docs = spark.createDataFrame([(i, t, s, "en") for i, t, s in corpus_columns(60)],
                                 "doc_id long, text string, source string, lang string")
    model = train(docs, docs.where(labelled).select("doc_id", F.lit(True).alias("good")))
    assert {r.g for r in docs.select(quality_scores(model).good.alias("g")).collect()} == {1.0}
