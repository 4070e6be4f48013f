"""Delete repeated runs of lines across a corpus, keeping each run's first copy.

The corpus is a sequence of line ids. Prefix doubling sorts its suffixes: a round
takes the ranks of all places by their first n lines, pairs each place's rank with
that of the place n lines on, and sorts the pairs into ranks by 2n lines. A place
whose lines occur nowhere else leaves the sort, so rounds shrink to what is repeated.

Places of one rank are an interval of suffixes with a common prefix. For a common
prefix of any length m between n and 2n, two overlapping ranks by n lines say whether
places agree in it. That is asked for the shortest run of ``least_words`` words that
begins at each line and the shortest that ends there: together they cover every
maximal repeated run of so many words, and no other line.

A run's first copy is that with the smallest document id and line. Only built-in
functions are used; groups of equal runs are aggregated before they are shuffled, so
a line of which a third of the corpus consists costs no more than any other.

A null text has no lines and stays null. Rows that repeat both id and text count as
one document and share its fate. Null ids come first. A column ``n_chars`` is
updated with the text; all other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmine.llm.components import stored
from revmine.llm.storage import new_folder

LEAST_WORDS = 50
DOC = ["id", "tag"]
LOWEST = -(1 << 63)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows as a struct, and the two numbers that name a document."""
    return docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(LOWEST)).alias("id"),
                       F.xxhash64(text_col).alias("tag"))


def _lines(keyed: DataFrame) -> DataFrame:
    """A row for each line, with its id and the words before it, and one for each text's end."""
    lines = F.transform(F.split("text", "\n", -1), lambda line: F.struct(
        F.xxhash64(line).alias("line"), F.regexp_count(line, F.lit(r"\S+")).alias("words")))
    rows = (keyed.where("text is not null").select(*DOC, F.posexplode(F.concat(lines, F.array(F.struct(
        F.lit(None).cast("long").alias("line"), F.lit(0).alias("words"))))).alias("at", "each"))
        .repartition(*DOC).dropDuplicates([*DOC, "at"]))
    before = Window.partitionBy(*DOC).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select(*DOC, "at", "each.line",
                       F.coalesce(F.sum("each.words").over(before), F.lit(0)).alias("before"))


def _runs(lines: DataFrame, least_words: int) -> DataFrame:
    """The shortest runs of ``least_words`` words from each line on, and up to each line."""
    after = (Window.partitionBy(*DOC).orderBy(F.col("before").desc())
             .rangeBetween(Window.unboundedPreceding, -least_words))
    until = Window.partitionBy(*DOC).orderBy("before").rangeBetween(Window.unboundedPreceding, -least_words)
    near = lines.select(*DOC, "at", F.min("at").over(after).alias("end"), F.max("at").over(until).alias("start"))
    ends = near.select(*DOC, F.explode(F.array(
        F.struct("at", "end"), F.struct(F.col("start").alias("at"), F.col("at").alias("end")))).alias("run"))
    return (ends.select(*DOC, "run.*").where("at is not null and end is not null").distinct()
            .withColumn("level", F.floor(F.log2(F.col("end") - F.col("at") + F.lit(0.5))).cast("int")))


def suffix_ranks(lines: DataFrame, levels: int, folder: str) -> DataFrame:
    """Ranks by the first 2^level lines of every place where these occur elsewhere too.

    Columns: the document, ``at``, ``level`` and ``rank``; ranks of a level sort like
    the lines' ids.
    """
    pairs = lines.where("line is not null").select(*DOC, "at", F.col("line").alias("a"), F.lit(0).alias("b"))
    order, found = Window.partitionBy(*DOC).orderBy("at"), None
    for level in range(levels + 1):
        shared = pairs.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1").drop("n")
        # ids given in sorted order are ranks; they are stored, so no later step sees others
        ranks = stored(shared.repartitionByRange("a", "b").sortWithinPartitions("a", "b")
                       .withColumn("rank", F.monotonically_increasing_id()), folder, "ranks")
        placed = stored(pairs.join(ranks, ["a", "b"]).select(*DOC, "at", F.lit(level).alias("level"), "rank"),
                        folder, "places")
        found = placed if found is None else found.unionByName(placed)
        if level == levels or placed.isEmpty():
            break
        # a place that has left the sort leaves a gap, which the run may not cross
        next_ = F.lead(F.struct("at", "rank"), 1 << level).over(order)
        pairs = (placed.withColumn("next", next_).where(F.col("next.at") == F.col("at") + (1 << level))
                 .select(*DOC, "at", F.col("rank").alias("a"), F.col("next.rank").alias("b")))
    return found


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least_words: int = LEAST_WORDS) -> DataFrame:
    """Maximal runs of lines (from ``first`` up to before ``end``) that are later copies."""
    folder = new_folder(docs.sparkSession, "lines")
    lines = stored(_lines(_keyed(docs, id_col, text_col)), folder, "lines")
    runs = stored(_runs(lines, least_words), folder, "runs")
    levels = runs.agg(F.max("level")).first()[0]
    ranks = suffix_ranks(lines, levels or 0, folder)
    named = (runs.withColumn("last", F.expr("end - shiftleft(1, level)"))
             .join(ranks.withColumnRenamed("rank", "a"), [*DOC, "at", "level"])
             .join(ranks.select(*DOC, F.col("at").alias("last"), "level", F.col("rank").alias("b")),
                   [*DOC, "last", "level"])
             .select(*DOC, "at", "end", "level", "a", "b", (F.col("end") - F.col("at")).alias("n")))
    name = ["level", "a", "b", "n"]
    firsts = (named.groupBy(*name).agg(F.min(F.struct(*DOC, "at")).alias("kept"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    firsts = stored(firsts, folder, "firsts")  # a join of its own, so that the copies of a common run can be split
    later = named.join(firsts, name).where(F.struct(*DOC, "at") != F.col("kept")).select(*DOC, "at", "end")
    order = Window.partitionBy(*DOC).orderBy("at", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (later.withColumn("new", F.coalesce(F.col("at") > reached, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*DOC, "run").agg(F.min("at").alias("first"), F.max("end").alias("end")).drop("run"))


def delete_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without later copies of repeated runs; a document that loses every line goes."""
    cuts = (repeated_runs(docs, id_col, text_col, least_words)
            .groupBy(*DOC).agg(F.collect_list(F.struct("first", "end")).alias("cuts")))
    kept = F.filter(F.split("text", "\n", -1), lambda line, at: ~F.exists(
        "cuts", lambda cut: (at >= cut["first"]) & (at < cut["end"])))
    joined = (_keyed(docs, id_col, text_col).join(cuts, DOC, "left")
              .withColumn("kept", F.when(F.col("cuts").isNotNull(), kept))
              .where("kept is null or size(kept) > 0"))
    text = F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n"))
    new = joined.withColumn("text", text)
    changed = {text_col: F.col("text"), "n_chars": F.coalesce(F.length("text"), F.lit(0)).cast("long")}
    return new.select(*(changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
