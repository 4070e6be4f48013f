import random

import pytest

from revmine.llm.line_dedup import delete_repeated_lines


def brute_force(rows, least):
    """Drop every line that stands in a run of enough words of which an earlier copy exists."""
    docs = [(i, None if t is None else t.split("\n")) for i, t in sorted(rows, key=lambda r: r[0])]
    seen, out = set(), {}
    for i, lines in docs:
        drop = set()
        for a in range(len(lines or ())):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                if run in seen and sum(len(x.split()) for x in run) >= least:
                    drop.update(range(a, b))
                seen.add(run)
        kept = [x for n, x in enumerate(lines or ()) if n not in drop]
        if lines is None or kept:
            out[i] = None if lines is None else "\n".join(kept)
    return out


@pytest.mark.parametrize("seed", range(3))
def test_later_copies_of_runs_go(spark, seed):
    rng = random.Random(seed)
    lines = ["", "a", "b c", "d e f", "g h i j k", "l " * 9, "m n"] + [f"unique{i} x" for i in range(30)]
    rows = [(i * 3 - 20, "\n".join(rng.choice(lines[:7] if rng.random() < 0.8 else lines)
                                   for _ in range(rng.randrange(1, 25)))) for i in range(40)]
    rows += [(500, None), (501, ""), (502, "\n".join(["same line here"] * 40)), (503, rows[3][1])]
    docs = spark.createDataFrame([(i, t, len(t or ""), "kept") for i, t in rows],
                                 "doc_id long, text string, n_chars long, line string").repartition(4)
    got = delete_repeated_lines(docs, least_words=12)
    assert got.columns == docs.columns
    got = got.collect()
    assert {r.doc_id: r.text for r in got} == brute_force(rows, 12)
    assert all(r.n_chars == len(r.text or "") and r.line == "kept" for r in got)


def test_repeated_rows_and_no_rows(spark):
    text = "\n".join(f"line {i} of some words" for i in range(20))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert [tuple(r) for r in delete_repeated_lines(docs).collect()] == [(None, text)]
    assert [r.text for r in delete_repeated_lines(docs.where("doc_id = 1")).collect()] == [text] * 2
    assert delete_repeated_lines(docs.limit(0)).collect() == []
