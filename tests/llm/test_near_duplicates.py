import random
import re

import pytest

from revmine.llm import near_duplicates
from revmine.llm.near_duplicates import near_duplicate_groups


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def brute_force(rows, words, percent):
    sets = [(i, shingles(t, words)) for i, t in rows]
    group = {i: i for i, _ in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((root(i), root(j)))
                group[y] = x
    return sorted((i, len(s), root(i)) for i, s in sets)


def corpus(rng):
    """Made-up texts: unrelated ones, chains of ever more edited copies, and many copies of a few."""
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(300))
    texts = [None, "", " \n", "one", "One", "one two", "a b c d", "x y z w v"]
    texts += [" ".join(word() for _ in range(rng.randrange(1, 80))) for _ in range(60)]
    passage = [word() for _ in range(40)]
    for _ in range(8):
        some = [word() for _ in range(rng.randrange(20, 200))]
        for _ in range(rng.randrange(1, 14)):
            some = list(some)
            for _ in range(rng.randrange(4)):
                some[rng.randrange(len(some))] = word()
            texts.append(" ".join(some))
    texts += [" ".join(passage + [word() for _ in range(n)]) for n in (1, 2, 3, 5, 8, 9, 30, 60)]
    base = [word() for _ in range(120)]
    for _ in range(60):  # copies of one text, each with its own edit
        some = list(base)
        some[rng.randrange(120)] = word()
        texts += [" ".join(some)] * rng.choice((1, 1, 3))
    rng.shuffle(texts)
    ids = rng.sample(range(-50, 5000), len(texts))
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize(("words", "percent", "seed"), [(4, 85, 1), (5, 80, 2)])
def test_same_groups_as_comparing_all_pairs(spark, monkeypatch, words, percent, seed):
    monkeypatch.setattr(near_duplicates, "BUCKET_GRAMS", 4000)
    rows = corpus(random.Random(seed))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, key int").repartition(5)
    got = near_duplicate_groups(docs, words, percent)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, words, percent)


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(3, "a b c d e f"), (3, "a b c d e f"), (2, None)], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicate_groups(docs).collect())) == [(2, 0, 2), (3, 2, 3), (3, 2, 3)]
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_pages_of_one_template_are_not_compared_in_pairs(spark, monkeypatch):
    compared, verified = [], near_duplicates._verified

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return verified(pairs, sets, percent)
    monkeypatch.setattr(near_duplicates, "_verified", counted)
    template = " ".join(f"menu{i}" for i in range(180))
    pages = [(i, " ".join([template, *(f"w{i}x{j}" for j in range(20))])) for i in range(400)]
    got = near_duplicate_groups(spark.createDataFrame(pages, "doc_id long, text string"), 4, 85)
    assert all(r.component_id == r.doc_id for r in got.collect())
    assert sum(compared) < 10 * len(pages)
