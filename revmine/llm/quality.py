"""Document quality by co-training two classifiers on different views.

The text view sees which words a document uses and how often it repeats them; the
page view sees its source, language, size and layout. Both are logistic models over
yes/no features. They learn from labelled documents. Then in rounds both score all
documents, and each labels those of which it is surest for the other one to learn from:
good and bad ones in the proportion of the true labels, so that neither view tilts the
other. A view keeps what it was taught only if it then fits the labelled
documents held out from both no worse. A last model, fitted on these, calibrates and combines
the two scores, and every document is scored.

The models are fitted on the driver, on at most ``labelled`` labelled documents, picked by
a hash of their ids, and a tenth as many taught ones in each round. These are chosen from
all documents, and copies of a document count as one.
Labels with a null quality are left out; an id labelled twice counts as bad if either
label says so. Null and empty texts are scored by the features that they have. Without
labels of both kinds there is nothing to learn, and every document scores 1.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from revmine.llm.components import stored
from revmine.llm.storage import new_folder
from revmine.llm.words import LETTERS, pieces, word_hashes

LABELLED = 20_000
ROUNDS = 2
TAUGHT = 0.1                 # documents that a view labels for the other in a round, as a share of the labelled ones
HELD_OUT = 4                 # every fourth labelled document calibrates
WORD_BITS = 18
PAGE_BITS = 12
LEAST_DOCUMENTS = 5          # a feature rarer than this says nothing
LEAST_Z = 3.0                # nor does one whose log-odds are within so many standard errors of 0

STEPS = np.concatenate([[0.0, 0.01, 0.02, 0.04], np.arange(0.05, 1, 0.05)])
UPPER, DIGIT, SYMBOL, LINE = (np.zeros(256, bool) for _ in range(4))
UPPER[ord("A"):ord("Z") + 1] = True
DIGIT[ord("0"):ord("9") + 1] = True
SYMBOL[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'"]] = True
LINE[ord("\n")] = True


@dataclass
class Features:
    """The features that each of n documents has, one document after another."""

    ids: np.ndarray
    cuts: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(weights[self.ids])])
        return total[self.cuts[1:]] - total[self.cuts[:-1]]

    def counts(self, documents: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.ids, np.repeat(documents, np.diff(self.cuts)), size)

    def rows(self, wanted: np.ndarray) -> Features:
        """The documents that ``wanted`` marks."""
        size = np.diff(self.cuts)
        return Features(self.ids[np.repeat(wanted, size)], np.concatenate([[0], np.cumsum(size[wanted])]))

    def __add__(self, other: Features) -> Features:
        return Features(np.concatenate([self.ids, other.ids]), np.concatenate([self.cuts, self.cuts[-1] + other.cuts[1:]]))

    def only(self, wanted: np.ndarray) -> Features:
        kept = wanted[self.ids]
        return Features(self.ids[kept], np.concatenate([[0], np.cumsum(kept)])[self.cuts])


def text_features(texts: pa.Array, wanted: np.ndarray | None = None) -> Features:
    """The distinct words of each text, and the share of its words that are new in it."""
    size = 1 << WORD_BITS
    hashes, cuts = word_hashes(texts, LETTERS)
    words = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), np.diff(cuts))
    distinct = np.unique(doc << WORD_BITS | words)
    fresh = np.bincount(distinct >> WORD_BITS, minlength=len(texts)) / np.maximum(np.diff(cuts), 1)
    if wanted is not None:
        distinct = distinct[wanted[distinct & (size - 1)]]
    # of texts of its length, how much does this one repeat? A feature for each step that it stays under
    length = np.minimum(np.log2(np.diff(cuts) + 1), 15).astype(int) // 3
    under = fresh[:, None] < np.arange(1, 16) / 15
    row, step = np.nonzero(under)
    parts = np.concatenate([distinct, row << WORD_BITS | length[row] * 16 + step, row << WORD_BITS | 256 + step])
    parts.sort()
    counts = np.bincount(parts >> WORD_BITS, minlength=len(texts))
    return Features(parts & (size - 1), np.concatenate([[0], np.cumsum(counts)]))


def page_features(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> Features:
    """Source, language, size and layout, as features that a document has or not."""
    large = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(large.buffers()[1] or bytes(8), np.int64)[large.offset:large.offset + len(large) + 1]
    data = np.frombuffer(large.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    size = np.maximum(np.diff(offsets), 1)
    share = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[data])])[offsets - offsets[0]])
    lines = share(LINE) + 1
    each = 1 << PAGE_BITS - 3
    ids = [np.array([crc32(str(x).encode()) % each + i * each for x in column.to_pylist()], np.int64)[:, None]
           for i, column in enumerate((sources, langs))]
    has = [np.ones((len(texts), 1), bool)] * 2
    numbers = [np.log2(size) / 20, np.log2(lines) / 14, np.log2(size / lines) / 14,
               *(share(table) / size for table in (UPPER, DIGIT, SYMBOL))]
    for i, number in enumerate(numbers, 2):  # a feature for each step that a number reaches
        ids.append(np.broadcast_to(i * each + np.arange(len(STEPS)), (len(texts), len(STEPS))))
        has.append(number[:, None] > STEPS)
    ids, has = np.concatenate(ids, axis=1), np.concatenate(has, axis=1)
    return Features(ids[has], np.concatenate([[0], np.cumsum(has.sum(axis=1))]))


def probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit(features: Features, good: np.ndarray, size: int, steps: int = 150, decay: float = 1e-3) -> np.ndarray:
    """Weights of a logistic model over the telling features; the last is the intercept."""
    yes, no = (features.counts(side.astype(float), size) for side in (good, ~good))
    odds = np.log((yes + 0.5) / (good.sum() + 1)) - np.log((no + 0.5) / ((~good).sum() + 1))
    telling = (yes + no >= LEAST_DOCUMENTS) & (np.abs(odds) >= LEAST_Z * np.sqrt(1 / (yes + 0.5) + 1 / (no + 0.5)))
    weights, speed = np.zeros(size + 1), np.full(size + 1, 1e-8)
    weights[-1] = np.log((good.sum() + 1) / ((~good).sum() + 1))
    features = features.only(telling)
    for _ in range(steps):  # gradient steps, scaled for each weight by its past gradients
        error = good - probability(features.sums(weights) + weights[-1])
        slope = np.append(features.counts(error, size), error.sum()) - decay * len(good) * weights / 10
        speed += slope * slope
        weights += 0.5 * slope / np.sqrt(speed)
    weights[:-1][~telling] = 0
    return weights


def evidence(text: np.ndarray, page: np.ndarray) -> np.ndarray:
    """What the last model sees: both views' log-odds, and the worse of them, as either may know of a fault."""
    text, page = np.clip(text, -8, 8), np.clip(page, -8, 8)
    return np.stack([text, page, np.minimum(text, page), np.ones(len(text))], axis=1)


@dataclass
class Model:
    text: np.ndarray
    page: np.ndarray
    combined: np.ndarray  # factors of the columns of evidence()

    def scores(self, texts: pa.Array, sources: pa.Array, langs: pa.Array) -> np.ndarray:
        """One row a document: both views' probabilities of good, and the combined one."""
        text = text_features(texts, self.text[:-1] != 0).sums(self.text) + self.text[-1]
        page = page_features(texts, sources, langs).sums(self.page) + self.page[-1]
        return probability(np.stack([text, page, self.combine(text, page)], axis=1))

    def combine(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        return evidence(text, page) @ self.combined


def calibrate(logits: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Newton's method for a logistic model of a few columns."""
    weights = np.zeros(logits.shape[1])
    for _ in range(25):
        p = probability(logits @ weights)
        slope = logits.T @ (good - p) - 0.1 * weights
        curve = (logits * (p * (1 - p))[:, None]).T @ logits + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def loss(logits: np.ndarray, good: np.ndarray) -> float:
    """How badly the log-odds fit the answers, a document on average."""
    return float(np.logaddexp(0, np.where(good, -logits, logits)).mean())


SAMPLE = StructType([StructField("text", ArrayType(IntegerType())), StructField("page", ArrayType(IntegerType()))])


@F.arrow_udf(SAMPLE)
def _features(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> pa.Array:
    parts, at = [], 0
    for part in pieces(texts):
        columns = part, sources.slice(at, len(part)), langs.slice(at, len(part))
        lists = [pa.ListArray.from_arrays(pa.array(f.cuts, pa.int32()), pa.array(f.ids, pa.int32()))
                 for f in (text_features(part), page_features(*columns))]
        parts.append(pa.StructArray.from_arrays(lists, ["text", "page"]))
        at += len(part)
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
        [("text", pa.list_(pa.int32())), ("page", pa.list_(pa.int32()))]))


def seen(docs: DataFrame, *columns: str) -> tuple[tuple[Features, Features], pa.Table]:
    """Both views' features of ``docs``, collected in the order of a hash of their ids, and the columns named."""
    table = (docs.select(*columns, F.xxhash64("doc_id").alias("at"), _features("text", "source", "lang").alias("seen"))
             .select(*columns, "at", "seen.text", "seen.page").toArrow().sort_by("at").combine_chunks())
    views = []
    for name in ("text", "page"):
        lists = table[name].combine_chunks()
        lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
        size = lists.value_lengths().to_numpy()
        views.append(Features(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(size)]).astype(np.int64)))
    return tuple(views), table


def surest(docs: DataFrame, model: Model, n_good: int, n_bad: int) -> DataFrame:
    """(doc_id, good, teacher): of all documents those of which each view is surest, as good and as bad."""
    scored = stored(docs.where("doc_id is not null").select("doc_id", quality_scores(model).alias("p"))
                    .groupBy("p.text", "p.page").agg(F.min("doc_id").alias("doc_id")),
                    new_folder(docs.sparkSession, "quality"), "scores")
    picked = []
    for teacher in ("text", "page"):
        for good, n in ((1, n_good), (0, n_bad)):
            order = F.desc(teacher) if good else F.asc(teacher)
            picked.append(scored.orderBy(order, F.xxhash64("doc_id")).limit(n)
                          .select("doc_id", F.lit(good).alias("good"), F.lit(teacher).alias("teacher")))
    return picked[0].union(picked[1]).union(picked[2]).union(picked[3])


def train(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, rounds: int = ROUNDS) -> Model | None:
    """Co-train on ``docs`` (doc_id, text, source, lang) and ``labels`` (doc_id, good)."""
    known = (labels.where("good is not null and doc_id is not null").groupBy("doc_id")
             .agg(F.min(F.col("good").cast("int")).alias("good"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled))
    docs = docs.select("doc_id", "text", "source", "lang")
    views, table = seen(docs.join(F.broadcast(known), "doc_id"), "good")
    good = table["good"].to_numpy() == 1
    if not good.any() or good.all():
        return None
    held = np.arange(len(good)) % HELD_OUT == 0
    sizes = 1 << WORD_BITS, 1 << PAGE_BITS
    lessons = [(view.rows(~held), good[~held]) for view in views]
    weights = [fit(*lesson, size) for lesson, size in zip(lessons, sizes, strict=True)]

    def judged(i: int, weights: np.ndarray) -> np.ndarray:
        return views[i].rows(held).sums(weights) + weights[-1]

    def model() -> Model:
        return Model(*weights, calibrate(evidence(judged(0, weights[0]), judged(1, weights[1])), good[held]))

    n_taught = int(TAUGHT * len(good))
    n_good = round(n_taught * good.mean())
    open_ = docs.join(F.broadcast(known.select("doc_id")), "doc_id", "left_anti")
    for _ in range(rounds if n_taught else 0):
        picked = surest(open_, model(), n_good, n_taught - n_good)
        taught, answers = seen(docs.join(F.broadcast(picked), "doc_id"), "good", "teacher")
        teacher = np.array(answers["teacher"].to_pylist())
        for i, other in enumerate(("page", "text")):
            mine = teacher == other
            lesson = lessons[i][0] + taught[i].rows(mine), np.append(lessons[i][1], answers["good"].to_numpy()[mine] == 1)
            learnt = fit(*lesson, sizes[i])
            if loss(judged(i, learnt), good[held]) <= loss(judged(i, weights[i]), good[held]):
                lessons[i], weights[i] = lesson, learnt
    return model()


SCORES = StructType([StructField(name, DoubleType()) for name in ("text", "page", "good")])


def quality_scores(model: Model | None) -> Column:
    """A struct column for (text, source, lang): the views' and the combined probability of good."""
    if model is None:
        return F.struct(*(F.lit(1.0).alias(f.name) for f in SCORES))

    @F.arrow_udf(SCORES)
    def scores(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> pa.Array:
        rows, at = [np.zeros((0, 3))], 0
        for part in pieces(texts):
            rows.append(model.scores(part, sources.slice(at, len(part)), langs.slice(at, len(part))))
            at += len(part)
        columns = np.concatenate(rows).T
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], [f.name for f in SCORES])
    return scores("text", "source", "lang")
