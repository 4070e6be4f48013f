"""Review text normalisation.

A review is split at every U+0020 space only (tabs, newlines and no-break
spaces stay inside a piece). Each piece is lower-cased with full Unicode case
mapping and no locale, then every one of ten punctuation characters is deleted
wherever it occurs, so ``a.b`` becomes ``ab`` while apostrophes, quotes and
hyphens survive (``don't`` stays one token).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ten characters deleted from every token: ( [ , . ! ? : ; ] )
PUNCTUATION = "([,.!?:;])"


def normalized_text(text: Column | str) -> Column:
    """Lower-case the whole text and delete the punctuation characters.

    Neither step creates or removes a space, so splitting afterwards gives the
    same pieces as splitting first and normalising each piece.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.translate(F.lower(col), PUNCTUATION, "")


def pieces(text: Column | str) -> Column:
    """Array of normalised pieces of the text, split at single spaces."""
    return F.split(normalized_text(text), " ")


def stopword_set(stopword_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct words of raw stopword lines: each line split at every space,
    pieces kept verbatim (no trimming or case folding)."""
    return (stopword_lines
            .select(F.explode(F.split(F.col(line_col), " ")).alias("word"))
            .distinct())


def all_tokens(reviews: DataFrame, keep: tuple[str, ...] = (), text_col: str = "text") -> DataFrame:
    """One row per non-empty token of each review row, stopwords included."""
    return (reviews.where(F.col(text_col).isNotNull())
            .select(*keep, F.explode(pieces(text_col)).alias("token")).where(F.col("token") != ""))


def token_counts(reviews: DataFrame, stopwords: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``token, n`` (for each ``by``): occurrences of every kept token. Tokens are
    counted first, so the stopwords meet one row per word, not one per occurrence."""
    counts = all_tokens(reviews, by).groupBy(*by, "token").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(stopwords.withColumnRenamed("word", "token"), "token", "left_anti")


def review_tokens(reviews: DataFrame, stopwords: DataFrame,
                  keep: tuple[str, ...] = (), with_pos: bool = False,
                  text_col: str = "text") -> DataFrame:
    """One row per kept token of each review row.

    ``stopwords`` has one column ``word``. Empty tokens and stopwords
    (compared exactly) are dropped; null text gives no tokens. The stopword
    set is a fixed, small list, so the anti-join is planned as a broadcast
    hash join when its size is under the broadcast threshold and as a
    shuffle join otherwise.
    """
    gen = F.posexplode(pieces(text_col)).alias("pos", "token") if with_pos \
        else F.explode(pieces(text_col)).alias("token")
    toks = (reviews.where(F.col(text_col).isNotNull())
            .select(*keep, gen)
            .where(F.col("token") != ""))
    return toks.join(stopwords.withColumnRenamed("word", "token"), "token", "left_anti")
