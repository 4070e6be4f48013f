import random

from revmine.llm.fingerprints import fingerprint, insert, likeness, paragraphs


def prints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return [r[0] for r in rows.repartition(3).select(fingerprint("text"), "i").orderBy("i").collect()]


def test_paragraphs_are_a_multiset(spark):
    a, b, double, changed, null, empty = prints(spark, [
        "One here. Two there.\nThree", "Three\nTwo there. One here.", "Three\nTwo there. One here.\nThree",
        "Three\nTwo there. One hers.", None, " \n"])
    assert a == b and len({a, double, changed, null}) == 4 and null == empty
    assert insert(a, "Three") == double and insert(double, "Three", -1) == a
    assert insert(insert(a, "One here.", -1), "One hers.") == changed


def test_likeness_follows_shared_paragraphs(spark):
    rng = random.Random(1)
    parts = [f"sentence {rng.random()}." for _ in range(120)]
    full, part, other = prints(spark, [" ".join(parts[:60]), " ".join(parts[20:60]), " ".join(parts[60:])])
    rows = spark.createDataFrame([(full, full), (full, part), (full, other)], "a string, b string")
    same, near, far = (r[0] for r in rows.select(likeness("a", "b")).collect())
    assert same == 1 and 0.6 < near < 0.98 and far < 0.35
    assert len(paragraphs(" ".join(parts))) == 120


def test_many_copies_of_different_paragraphs_differ(spark):
    n = 32_768
    one, other, double, empty = prints(spark, ["a line\n" * n, "another\n" * n, "a line\n" * 2 * n, ""])
    assert len({one, other, double, empty}) == 4
    assert insert(empty, "a line", n) == one and insert(double, "a line", -2 * n) == empty
