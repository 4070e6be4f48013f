"""Toxic documents and the sentences that make them so, learnt from labels of whole documents.

A document is toxic if at least one of its sentences is (multiple-instance learning).
Each sentence has a probability of its own, from a logistic model over the words in it;
the document's is their noisy-or, ``1 - (1 - leak) * product(1 - p)``. Training fits both
at once to the documents' labels, so the model has to find out which sentences are to
blame. Words are seen whole and by their beginnings of three to eight bytes, which
catches inflected and compound forms. Only such features count that toxic documents
have clearly more often than others; a sentence without any has probability 0.

Sentences end at ``.``, ``!``, ``?`` and line ends; case matters for non-ASCII letters
only. Null and empty texts have no sentence and score the leak, which is about the share
of toxic labels that no word explains. Labels without an id or an answer are left out;
of repeated ones the worst counts. Without a toxic label every document scores near 0.

The model is fitted on the driver on at most ``labelled`` documents, picked by a hash of
their ids. Scoring covers all rows and whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmine.llm.components import stored
from revmine.llm.storage import new_folder
from revmine.llm.words import pieces

LABELLED = 20_000
LEAST_DOCUMENTS = 5          # toxic documents that a feature must occur in
LEAST_Z = 4.0                # standard errors by which its log-odds must exceed 0
SHORTEST, LONGEST = 3, 8     # bytes of a word's beginning
BLOCK = 1 << 20
OFFENDING = 0.5              # sentences reported

BYTES = np.arange(256, dtype=np.uint8)
BYTES[ord("A"):ord("Z") + 1] += 32
BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 0
ENDS = np.isin(np.arange(256), list(b".!?\n"))
MASKS = np.array([(1 << 8 * n) - 1 for n in range(LONGEST + 1)], np.uint64)


def word_features(data: np.ndarray, breaks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and byte positions of all words in a block of texts that begin at ``breaks``.

    A feature is the bytes themselves: a word's beginning, or all of a short word
    and a space.
    """
    letters = np.concatenate([BYTES[data], np.zeros(LONGEST, np.uint8)])
    first = letters[:-LONGEST] != 0
    first[1:] &= letters[:-LONGEST - 1] == 0
    first[breaks] = letters[breaks] != 0
    start = np.flatnonzero(first)
    packed, size, going = np.zeros(len(start), np.uint64), np.zeros(len(start), np.int64), np.ones(len(start), bool)
    fresh = np.zeros(len(letters), bool)
    fresh[breaks] = True
    for i in range(LONGEST):
        byte = letters[start + i]
        going &= (byte != 0) & ~(fresh[start + i] & (i > 0))
        packed |= np.where(going, byte, 0).astype(np.uint64) << np.uint64(8 * i)
        size += going
    short = size < LONGEST
    yield packed[short] | np.uint64(32) << (8 * size[short]).astype(np.uint64), start[short]
    for n in range(SHORTEST, LONGEST + 1):
        long = size >= n
        yield packed[long] & MASKS[n], start[long]


@dataclass
class Texts:
    """A string column as bytes, with the places where its texts begin."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1] or bytes(8), np.int64)[column.offset:column.offset + len(column) + 1]
        return cls(np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0])

    def features(self, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All features and their byte positions, or places in ``wanted`` (sorted) of those in it."""
        found, places, start = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        while start < len(self.data):
            stop = min(start + BLOCK, len(self.data))
            if stop < len(self.data):  # a block ends between two words, if there are any
                gaps = np.flatnonzero(BYTES[self.data[max(start, stop - 4096):stop]] == 0)
                stop = max(start, stop - 4096) + int(gaps[-1]) + 1 if len(gaps) else stop
            begin, end = np.searchsorted(self.offsets[:-1], [start, stop])
            for features, at in word_features(self.data[start:stop], self.offsets[begin:end] - start):
                if wanted is not None:
                    place = np.minimum(np.searchsorted(wanted, features), max(len(wanted) - 1, 0))
                    hit = wanted[place] == features if len(wanted) else np.zeros(len(features), bool)
                    features, at = place[hit], at[hit]
                found.append(features)
                places.append(at + start)
            start = stop
        return np.concatenate(found[1:] or found), np.concatenate(places)

    def rows(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, places, side="right") - 1

    def sentences(self) -> np.ndarray:
        """The places where sentences begin, and the end of the last."""
        return np.unique(np.concatenate([self.offsets, np.flatnonzero(ENDS[self.data]) + 1]))


def distinct(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((features, rows))
    rows, features = rows[order], features[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (features[1:] != features[:-1])
    return rows[new], features[new]


@dataclass
class Model:
    features: np.ndarray     # sorted
    weights: np.ndarray      # of each feature in a sentence
    bias: float
    leak: float              # log-odds, as bias

    def sentence_logits(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and log-odds of every sentence with a feature."""
        found, places = texts.features(self.features)
        bounds = texts.sentences()
        sentence, feature = distinct(np.searchsorted(bounds, places, side="right") - 1, found)
        which, place = np.unique(sentence, return_inverse=True)
        logits = self.bias + np.bincount(place, self.weights[feature.astype(np.int64)], len(which))
        return bounds[which], bounds[which + 1] if len(which) else which, logits

    def scores(self, column: pa.Array) -> pa.Array:
        """For each text its score and offending sentences, with places counted in characters."""
        texts = Texts.of(column)
        start, end, logits = self.sentence_logits(texts)
        row = texts.rows(start)
        risk = softplus(self.leak) + np.bincount(row, softplus(logits), len(column))
        p = sigmoid(logits)
        bad = p >= OFFENDING
        start, end, row, p = start[bad], end[bad], row[bad], p[bad]
        characters = np.zeros((2, len(row)), np.int64)
        for text in np.unique(row):
            mine, first = row == text, texts.offsets[text]
            letters = np.cumsum((texts.data[first:texts.offsets[text + 1]] & 0xC0) != 0x80)
            for i, place in enumerate((start, end)):
                at = place[mine] - first
                characters[i, mine] = np.where(at > 0, letters[at - 1], 0)
        spans = pa.StructArray.from_arrays([pa.array(characters[0]), pa.array(characters[1]), pa.array(p)],
                                           ["start", "end", "score"])
        cuts = np.searchsorted(row, np.arange(len(column) + 1)).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(-np.expm1(-risk)), pa.ListArray.from_arrays(pa.array(cuts), spans)],
                                          ["score", "offending"])


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def softplus(x):
    """-log(1 - sigmoid(x))"""
    return np.logaddexp(0, x)


def fit(feature: np.ndarray, sentence: np.ndarray, document: np.ndarray, toxic: np.ndarray, n_features: int,
        steps: int = 300, decay: float = 1e-3) -> tuple[np.ndarray, float, float]:
    """Weights, bias and leak of the noisy-or model that explains the documents' labels best.

    ``feature`` and ``sentence`` name the features of each sentence, ``document`` each
    sentence's document.
    """
    x, speed = np.zeros(n_features + 2), np.full(n_features + 2, 1e-8)
    rate = (toxic.sum() + 0.01) / (len(toxic) + 1)
    x[-2:] = -1.0, np.log(rate / (1 - rate))
    for _ in range(steps):  # gradient steps, scaled for each weight by its past gradients
        logits = x[-2] + np.bincount(sentence, x[feature], len(document))
        risk = softplus(x[-1]) + np.bincount(document, softplus(logits), len(toxic))
        push = np.where(toxic, 1 / np.expm1(np.clip(risk, 1e-9, 50)), -1.0)
        each = sigmoid(logits) * push[document]
        slope = np.concatenate([np.bincount(feature, each[sentence], n_features) - decay * len(toxic) * x[:-2] / 10,
                                [each.sum(), sigmoid(x[-1]) * push.sum()]])
        speed += slope * slope
        x += 0.3 * slope / np.sqrt(speed)
    return x[:-2], x[-2], x[-1]


def document_counts(docs: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """(feature, n): in how many documents of ``docs`` each feature, or wanted one, occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch["text"]):
                texts = Texts.of(part)
                features, places = texts.features(wanted)
                features, n = np.unique(distinct(texts.rows(places), features)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(features.astype(np.uint64).view(np.int64)), pa.array(n)],
                                                 ["feature", "n"])
    return (docs.select("text").mapInArrow(count, "feature long, n long")
            .groupBy("feature").agg(F.sum("n").alias("n")))


def train(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> Model:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic: 0 or 1)."""
    known = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
             .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic"),
                    new_folder(docs.sparkSession, "toxicity"), "labelled")
    n = {row.toxic: row.n for row in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = n.get(1, 0), n.get(0, 0)
    seen = document_counts(sample.where("toxic = 1")).where(F.col("n") >= LEAST_DOCUMENTS).toArrow()
    features, yes = seen["feature"].to_numpy().view(np.uint64), seen["n"].to_numpy()
    order = np.argsort(features)
    features, yes = features[order], yes[order]
    no = np.zeros(len(features))
    clean = document_counts(sample.where("toxic = 0"), features).toArrow()
    no[clean["feature"].to_numpy()] = clean["n"].to_numpy()
    odds = np.log((yes + 0.5) / (n_toxic + 1)) - np.log((no + 0.5) / (n_clean + 1))
    features = features[odds >= LEAST_Z * np.sqrt(1 / (yes + 0.5) + 1 / (no + 0.5))]

    def sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in pieces(batch["text"]):
                texts = Texts.of(part)
                found, places = texts.features(features)
                sentence, found = distinct(np.searchsorted(texts.sentences(), places, side="right") - 1, found)
                row = texts.rows(texts.sentences()[sentence])
                cuts = pa.array(np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch["toxic"].slice(at, len(part)), pa.ListArray.from_arrays(cuts, pa.array(found.astype(np.int32))),
                     pa.ListArray.from_arrays(cuts, pa.array(sentence.astype(np.int32)))], ["toxic", "features", "sentences"])
                at += len(part)

    table = sample.mapInArrow(sentences, "toxic int, features array<int>, sentences array<int>").toArrow().combine_chunks()
    size = table["features"].combine_chunks().value_lengths().to_numpy()
    document = np.repeat(np.arange(len(size)), size)
    flat = [table[name].combine_chunks().flatten().to_numpy() for name in ("features", "sentences")]
    keys, sentence = np.unique(document << 32 | flat[1], return_inverse=True)
    return Model(features, *fit(flat[0], sentence, keys >> 32, table["toxic"].to_numpy() == 1, len(features)))


def toxicity(model: Model, text: str = "text") -> Column:
    """A struct column: ``score``, and ``offending`` sentences with their start, end and score."""
    @F.arrow_udf("struct<score: double, offending: array<struct<start: long, end: long, score: double>>>")
    def scores(texts: pa.Array) -> pa.Array:
        parts = [model.scores(part) for part in pieces(texts)]
        return pa.concat_arrays(parts) if parts else model.scores(texts)
    return scores(text)
