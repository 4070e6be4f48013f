"""Word statistics over review text (see :mod:`revmine.functions.text` for
the tokenising rules)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import pieces, review_tokens as _tokens, stopword_set, token_counts
from ..operators.counting import top_k, top_k_per_group
from ..session import checkpoint_dir
from ..sources import tables


def stopword_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words of the raw stopword lines, kept exactly as written."""
    return stopword_set(tables.stopword_lines(spark, data_dir))


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept tokens of every review row with their 0-based piece position."""
    r = tables.reviews(spark, data_dir)
    return _tokens(r, stopword_scan(spark, data_dir), keep=("review_id",), with_pos=True) \
        .select("review_id", F.col("pos").cast("int").alias("pos"), "token")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every kept token over all review rows."""
    r = tables.reviews(spark, data_dir)
    return token_counts(r, stopword_scan(spark, data_dir)).select(F.col("token").alias("word"), "n")


def top_words(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent kept tokens, ties by word ascending."""
    return top_k(word_counts(spark, data_dir), n, [F.desc("n"), F.asc("word")]) \
        .select("rank", "word", "n")


def business_keywords(spark: SparkSession, data_dir: str, n: int = 10, min_businesses: int = 5) -> DataFrame:
    """The ``n`` words of each business's reviews with the highest tf-idf over businesses.

    ``tf`` counts a word in the business's reviews; words of fewer than
    ``min_businesses`` businesses are left out. The counts are used three times, so
    they are checkpointed and the text is split only once.
    """
    checkpoint_dir(spark)
    counts = token_counts(tables.reviews(spark, data_dir), stopword_scan(spark, data_dir), ("business_id",)).checkpoint()
    spread = counts.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= min_businesses)
    businesses = counts.agg(F.count_distinct("business_id")).first()[0]
    score = F.round(F.col("n") * F.log(F.lit(businesses) / F.col("df")), 6)
    scored = counts.join(spread, "token").select("business_id", "token", F.col("n").alias("tf"), score.alias("score"))
    return top_k_per_group(scored, "business_id", n, [F.desc("score"), F.asc("token")]) \
        .select("business_id", "rank", "token", "tf", "score")


def word_review_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows using each kept token at least once. Tokens are made
    distinct within each row before exploding, so no shuffle is needed to
    de-duplicate (row, token) pairs."""
    r = tables.reviews(spark, data_dir).where(F.col("text").isNotNull())
    toks = (r.select(F.explode(F.array_distinct(pieces("text"))).alias("token"))
            .where(F.col("token") != ""))
    counts = toks.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n_reviews"))
    return counts.join(stopword_scan(spark, data_dir), "word", "left_anti")


def top_words_by_stars(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words per star rating. The per-rating top-k
    runs as a partial window-group limit before its shuffle, so a rating
    with many distinct words sends only ``n`` rows per task."""
    r = tables.reviews(spark, data_dir).where(F.col("stars").isNotNull())
    counts = token_counts(r, stopword_scan(spark, data_dir), ("stars",)).withColumnRenamed("token", "word")
    return top_k_per_group(counts, "stars", n, [F.desc("n"), F.asc("word")]) \
        .select("stars", "rank", "word", "n")


def approx_top_words(spark: SparkSession, data_dir: str, n: int = 10,
                     max_items_tracked: int = 262144) -> DataFrame:
    """The most frequent kept tokens from a mergeable frequent-items sketch.

    Every task summarises its tokens in a sketch of ``max_items_tracked``
    counters; sketches are merged instead of shuffling tokens. Counts are
    exact while the distinct tokens fit in the sketch; beyond that each
    estimate errs by at most about ``3.5 / max_items_tracked`` of all tokens.
    For a 1% bound on the n-th count ``c_n`` out of ``N`` tokens, use at
    least ``350 * N / c_n`` counters; review text puts the tenth word near
    0.5% of tokens (about 70,000 counters), and the default leaves room.
    """
    r = tables.reviews(spark, data_dir)
    toks = _tokens(r, stopword_scan(spark, data_dir))
    top = toks.agg(F.expr(f"approx_top_k(token, {int(n)}, {int(max_items_tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("n_estimate"))


# DuckDB statements of the same results. DuckDB lower-cases a capital dotted
# I to a plain i and has no final-sigma rule, so the expression first spells
# out those two mappings, then lower-cases and deletes the ten characters.
NORMALIZED_TEXT_SQL = (
    "translate(lower(regexp_replace(replace(text, 'İ', 'i̇'), '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g')), "
    "'([,.!?:;])', '')")
_STOPWORDS_SQL = "(SELECT DISTINCT unnest(string_split(line, ' ')) AS word FROM stopwords)"
_TOKENS_SQL = f"""
(SELECT token FROM (SELECT unnest(string_split({NORMALIZED_TEXT_SQL}, ' ')) AS token
                    FROM reviews WHERE text IS NOT NULL)
 WHERE token <> '' AND token NOT IN {_STOPWORDS_SQL})"""

STOPWORD_SCAN_SQL = f"SELECT word FROM {_STOPWORDS_SQL}"
WORD_COUNTS_SQL = f"SELECT token AS word, count(*) AS n FROM {_TOKENS_SQL} GROUP BY token"
TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({WORD_COUNTS_SQL}) ORDER BY n DESC, word LIMIT 10"""
REVIEW_TOKENS_SQL = f"""
SELECT review_id, CAST(pos AS INTEGER) AS pos, token FROM (
  SELECT review_id, unnest(string_split({NORMALIZED_TEXT_SQL}, ' ')) AS token,
         unnest(range(len(string_split({NORMALIZED_TEXT_SQL}, ' ')))) AS pos
  FROM reviews WHERE text IS NOT NULL)
WHERE token <> '' AND token NOT IN {_STOPWORDS_SQL}"""
WORD_REVIEW_FREQUENCY_SQL = f"""
SELECT token AS word, count(DISTINCT rid) AS n_reviews FROM (
  SELECT rid, unnest(string_split(norm, ' ')) AS token
  FROM (SELECT row_number() OVER () AS rid, {NORMALIZED_TEXT_SQL} AS norm FROM reviews WHERE text IS NOT NULL))
WHERE token <> '' AND token NOT IN {_STOPWORDS_SQL} GROUP BY token"""
TOP_WORDS_BY_STARS_SQL = f"""
SELECT stars, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT stars, word, n, row_number() OVER (PARTITION BY stars ORDER BY n DESC, word) AS rank
  FROM (SELECT stars, token AS word, count(*) AS n FROM (
          SELECT stars, unnest(string_split({NORMALIZED_TEXT_SQL}, ' ')) AS token
          FROM reviews WHERE text IS NOT NULL AND stars IS NOT NULL)
        WHERE token <> '' AND token NOT IN {_STOPWORDS_SQL} GROUP BY stars, token))
WHERE rank <= 10"""
BUSINESS_KEYWORDS_SQL = f"""
WITH t AS (SELECT business_id, unnest(string_split({NORMALIZED_TEXT_SQL}, ' ')) AS token
           FROM reviews WHERE text IS NOT NULL),
c AS (SELECT business_id, token, count(*) AS tf FROM t
      WHERE token <> '' AND token NOT IN {_STOPWORDS_SQL} GROUP BY business_id, token),
d AS (SELECT token, count(*) AS df FROM c GROUP BY token HAVING count(*) >= 5),
s AS (SELECT business_id, token, tf, round(tf * ln((SELECT count(DISTINCT business_id) FROM c) / df), 6) AS score
      FROM c JOIN d USING (token))
SELECT business_id, CAST(rank AS INTEGER) AS rank, token, tf, score
FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY score DESC, token) AS rank FROM s)
WHERE rank <= 10"""
