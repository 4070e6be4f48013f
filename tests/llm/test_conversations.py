"""Conversation repair against a search through all repairs, on small made-up conversations."""

import hashlib
import random
import re

import pytest

from revmine.llm.conversations import conversation_reports, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, extra string, fault int"
SPEAK = {"u": "user", "a": "assistant"}


def all_repairs(rows, roles="", audit="", cost=0, room=3):
    """Every sequence of edits with at most three insertions: (cost, audit, repaired turns)."""
    if room:
        for r in "ua":
            yield from all_repairs(rows, (*roles, (SPEAK[r], "")), audit + "I", cost + 5, room - 1)
    if not rows:
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or " " for role, _ in roles)):
            yield cost, audit, roles
        return
    (_, role, text, fault), *rest = rows
    yield from all_repairs(rest, roles, audit + "D", cost + 2, room)
    if fault not in ("blank", "duplicate"):
        more = cost + 5 * (fault == "truncated")
        yield from all_repairs(rest, (*roles, (role, text)), audit + "K", more, room)
        for r in "ua":
            yield from all_repairs(rest, (*roles, (SPEAK[r], text)), audit + "R", more + 1, room)


def expected(turns):
    """The report of one conversation's (turn, role, text) in plain Python."""
    rows, seen, faults = [], set(), []
    for turn, role, text in sorted(((t, r or "", x or "") for t, r, x in turns),
                                   key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2])):
        said = text.strip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not said else "duplicate" if (role, text) in seen
                 else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
        faults.append(fault)
        rows.append((turn, role, text, fault))
    cost, audit, repaired = min(all_repairs(rows, ()))
    numbers = [t for t, *_ in rows if t is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest())


def made_up(rng, n):
    texts = ["Yes.", "No!", "why", " \n", "", None, "é?\t", "Yes. "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    return {i: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts[:3] * 3 + texts))
                for _ in range(rng.randrange(1, 6))] for i in range(n)}


@pytest.mark.parametrize(("rows", "held"), [(10_000, 1 << 20), (3, 0)])
def test_reports_equal_a_full_search(spark, rows, held):
    """With three rows a batch and nothing held in memory, conversations cross batches and files."""
    talks = made_up(random.Random(rows), 150)
    table = spark.createDataFrame([(i, *turn, "x", 1) for i, turns in talks.items() for turn in turns], SCHEMA)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    try:
        got = {r[0]: tuple(r)[1:] for r in conversation_reports(repair_turns(table, held)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == {i: expected(turns) for i, turns in talks.items()}


def test_edits_hold_the_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind.", None, None), (1, 1, "user", "Hello.", None, None),
            (1, 1, "user", "Hello.", None, None), (1, 3, "assistant", "Hello!", None, None)]
    edits = repair_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    assert "".join(r.edit for r in edits) == "KKDK"
    assert [(r.role, r.text) for r in edits if r.edit != "D"] == [
        ("system", "Be kind."), ("user", "Hello."), ("assistant", "Hello!")]


def test_long_conversation_and_empty_table(spark):
    rows = [(None, t, "user" if t % 2 else "assistant", f"Turn {t}.", None, None) for t in range(1, 20_001)]
    table = spark.createDataFrame(rows, SCHEMA)
    report = conversation_reports(repair_turns(table)).collect()
    assert [(r.conv_id, r.gaps, r.cost, r.audit) for r in report] == [(None, 0, 0, "K" * 20_000)]
    assert conversation_reports(repair_turns(table.limit(0))).collect() == []
