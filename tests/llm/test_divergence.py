"""The audit of sources against the same figures worked out term by term."""

import random
import re
from collections import Counter, defaultdict

import pytest

from revmine.llm import divergence
from revmine.llm.divergence import source_divergence

SCHEMA = "doc_id long, lang string, source string, text string, rank int"
UNIT = 10**9


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(docs, ranks):
    counts, in_docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, lang, source, text, _ in docs:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        counts[lang or "", source or ""].update(words)
        in_docs[lang or ""].update(set(words))
        groups[lang or ""].add(source or "")
    out = set()
    for lang, sources in groups.items():
        kept = [w for w, n in in_docs[lang].items() if n >= 3]

        def shares(count):
            size = sum(count[w] for w in kept) + len(kept)
            return {w: 1 + UNIT * (count[w] + 1) // size for w in kept}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        p = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            parts = {"pair": [(-sum((p[s][w] - p[o][w]) ** 2 // p[o][w] for w in kept), o) for o in sources if o != s],
                     "term": [(-((p[s][w] - q[w]) ** 2 // q[w]), w) for w in kept
                              if counts[lang, s][w] and p[s][w] > q[w]]}
            for part, rows in parts.items():
                rows = sorted(rows, key=lambda row: (row[0], row[1].encode()))
                out |= {(lang, s, part, item, -value, i) for i, (value, item) in enumerate(rows, 1)
                        if part == "pair" or i <= ranks}
    return out


def corpus(n):
    rng = random.Random(5)
    words = ["the", "The", "of", "a1b", "Été", "été", "ÉTÉ", "x", "naïve", "\U0001f600", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = [(i, rng.choice(["en", "en", "fr"]), f"s{min(rng.randrange(9), 5)}",
             rng.choice([" ", "-", "\n", "9"]).join(rng.choices(words, range(36, 0, -1), k=rng.randrange(1, 80))), 1)
            for i in range(n)]
    return rows + [(None, None, None, None, None), (1, "en", "empty", "", 1), (2, "xx", "a", "once", 1),
                   (3, "xx", "b", "twice twice", 1), (4, "en", "s1", "the " * 50_000, 1)]


@pytest.mark.parametrize("cells", [1 << 18, 64])
def test_audit_equals_a_count_term_by_term(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "CELLS", cells)
    docs = corpus(300)
    got = {tuple(r) for r in source_divergence(spark.createDataFrame(docs, SCHEMA), ranks=7).collect()}
    assert got == expected(docs, 7)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
