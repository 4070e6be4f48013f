"""The toxicity model on made-up documents, in which one or two sentences hold made-up insults."""

import random

import pytest
from pyspark.sql import functions as F

from revmine.llm.toxicity import toxicity, train

SCHEMA = "doc_id long, text string, toxic int, score double, bad string"


def corpus(n):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("bcdfglmnrst") + rng.choice("aeioué") for _ in range(rng.randrange(1, 5)))
    rows = []
    for i in range(n):
        sentences = [" ".join(word() for _ in range(rng.randrange(3, 15))) for _ in range(rng.randrange(1, 30))]
        bad, toxic = None, i % 5 == 0
        if toxic:
            insult = rng.choice(["You zwilk", "ZWILK", f"plonkö{word()}", f"such plonkö{word()}{word()}"])
            bad = rng.randrange(len(sentences))
            sentences[bad] += f" {insult} {word()}"
            bad = sentences[bad]
        rows.append((i, rng.choice([". ", "!\n", "? "]).join(sentences), int(toxic), 0.5, bad))
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(3000), SCHEMA)


@pytest.fixture(scope="module")
def model(docs):
    return train(docs, docs.where("doc_id < 1500"))


def test_held_out_documents_and_their_sentences(docs, model):
    rows = docs.where("doc_id >= 1500").withColumn("found", toxicity(model)).collect()
    caught = [r for r in rows if r.toxic and r.found.score >= 0.7]
    assert len(caught) >= 0.97 * sum(r.toxic for r in rows)
    assert sum(r.found.score >= 0.7 for r in rows if not r.toxic) <= 0.01 * len(rows)
    named = [[r.text[s.start:s.end].strip(" .!?\n") for s in r.found.offending] for r in caught]
    assert sum(spans == [r.bad.strip()] for r, spans in zip(caught, named, strict=True)) >= 0.95 * len(caught)


def test_odd_texts(spark, model):
    texts = [None, "", "...", "zwilk", "x" * 3_000_000, "lala. " * 400_000 + "Zwilk!", "nézwilk"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(1)
    scores = {r.doc_id: r.s for r in rows.select("doc_id", toxicity(model).alias("s")).collect()}
    assert [scores[i].score >= 0.7 for i in range(7)] == [False, False, False, True, False, True, False]
    assert 0 < scores[0].score == scores[1].score == scores[2].score
    assert [(s.start, s.end) for s in scores[5].offending] == [(2_399_999, 2_400_006)]
    assert rows.limit(0).select(toxicity(model)).collect() == []


@pytest.mark.parametrize("labelled", ["false", "toxic = 0"])
def test_without_toxic_labels_nothing_is_toxic(docs, labelled):
    few = docs.where("doc_id < 40")
    labels = few.where(labelled).select("doc_id", "toxic")
    scored = few.select(toxicity(train(few, labels.union(labels).union(few.select(F.lit(None), "toxic")))).score.alias("s"))
    assert max(r.s for r in scored.collect()) < 0.1
