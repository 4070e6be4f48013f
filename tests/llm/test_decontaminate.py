import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from revmine.llm.decontaminate import GAP, MATCH, OTHER, align, benchmark_hits


def plain_alignment(passage, item):
    table = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, x in enumerate(item, 1):
        for j, y in enumerate(passage, 1):
            table[i][j] = max(0, table[i - 1][j] + GAP, table[i][j - 1] + GAP,
                              table[i - 1][j - 1] + (MATCH if x == y else OTHER))
    return max(map(max, table))


def test_alignment_is_smith_waterman():
    rng = random.Random(2)
    for _ in range(200):
        a, b = (np.array([rng.randrange(5) for _ in range(rng.randrange(1, 15))]) for _ in range(2))
        assert align(a, b)[0] == plain_alignment(a, b)


def test_copies_and_edits_are_found(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(rng.randrange(1, 7)))
    prose = lambda n: [rng.choice(("the", "of", "and")) if rng.random() < 0.4 else word() for _ in range(n)]
    items = [prose(rng.randrange(15, 60)) for _ in range(30)]
    docs, expected = [], set()
    for i in range(120):
        text = prose(rng.randrange(5, 400))
        if i % 3 == 0:
            n = rng.randrange(30)
            copy = [word() if rng.random() < 0.12 else w for w in items[n] if rng.random() > 0.03]
            at = rng.randrange(len(text))
            text[at:at] = copy
        docs.append((i, " ".join(text).capitalize() + ".", "clash"))
    docs += [(900, None, ""), (901, "", ""), (902, " ".join(items[0] * 500), "")]
    for i, text, _ in docs:  # every document is aligned with every item
        own = np.array((text or "").lower().rstrip(".").split(), object)
        expected |= {(i, n) for n, item in enumerate(items) if align(own, np.array(item, object))[0] >= len(item) * MATCH / 2}
    assert len(expected) > 35
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string").repartition(3)
    table = spark.createDataFrame([(n, ", ".join(t)) for n, t in enumerate(items)] + [(77, None), (78, "")],
                                  "item_id long, text string")
    hits = benchmark_hits(docs, table)
    found = docs.select("doc_id", F.explode(hits).alias("hit")).select("doc_id", "hit.*").collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert all(0.5 <= r.score <= 1 and r.n_words > 5 for r in found)
    assert docs.select(F.size(benchmark_hits(docs, table.limit(0)))).distinct().first()[0] == 0
    assert docs.limit(0).select(benchmark_hits(docs.limit(0), table)).collect() == []


def edited(spark, edit):
    """How many of 40 items are found in a text with a copy that ``edit`` has changed."""
    rng = random.Random(5)
    items = [[f"w{rng.randrange(3000)}" for _ in range(rng.randrange(16, 60))] for _ in range(40)]
    docs = spark.createDataFrame([(n, " ".join(["before", *edit(item), "after"])) for n, item in enumerate(items)],
                                 "doc_id long, text string")
    table = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)], "item_id long, text string")
    hits = docs.select("doc_id", F.explode(benchmark_hits(docs, table)).alias("hit"))
    return hits.where("doc_id = hit.item_id").count()


def test_every_fourth_word_changed(spark):
    assert edited(spark, lambda item: ["new" if i % 4 == 3 else w for i, w in enumerate(item)]) == 40


@pytest.mark.parametrize(("step", "edit"), [
    (3, lambda word: ["new"]), (2, lambda word: [word, "new"]), (3, lambda word: [])], ids=["changed", "added", "dropped"])
def test_no_three_words_in_a_row(spark, step, edit):
    assert edited(spark, lambda item: [new for i, w in enumerate(item, 1) for new in ([w] if i % step else edit(w))]) == 40


def test_short_items_within_longer_texts(spark):
    docs = spark.createDataFrame([(1, "So, forty two it is"), (2, "two forty"), (3, "forty"), (4, "Paris"), (5, "in paris!"),
                                  (6, "Forty-two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Forty two"), (2, "Paris"), (3, "a much longer item of words")], "item_id long, text string")
    hits = docs.select("doc_id", F.explode(benchmark_hits(docs, items)).alias("hit")).select("doc_id", "hit.*").collect()
    assert {tuple(h) for h in hits} == {(1, 1, 1.0, 1, 2), (6, 1, 1.0, 0, 2), (4, 2, 1.0, 0, 1), (5, 2, 1.0, 1, 1)}
