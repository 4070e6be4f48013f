"""Token ids in flat binary files that a training loop can memory-map.

Documents are encoded in ascending id order. Each file part holds

* ``<part>.bin``: the token ids, little-endian unsigned 16-bit integers
  (32-bit where the vocabulary needs it), one document after another;
* ``<part>.off``: n + 1 little-endian 64-bit offsets into it, in tokens;
* ``<part>.ids``: the n document ids, 64-bit.

A manifest with one row per part gives its token count. Prefix sums over the
manifest, one number per file, place every part in the whole sequence.

Null and empty texts become documents with the end id alone. Rows with the same
id stay apart, in the order of their texts. An empty table writes no file.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.llm.storage import attempt_name, new_folder, open_input, open_output

SYMBOLS = "".join(chr(b) for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'")
MANIFEST = "part int, name string, width int, documents long, tokens long"
READ_TOKENS = 1 << 20      # tokens that a reading task hands over at a time


class WordEncoder:
    """Encodes with a byte-level BPE tokenizer file, a repeated word only once.

    Such a tokenizer never joins text across the space before a word, so a text
    without double spaces is the sequence of its words' ids. Texts with double
    spaces are given to the tokenizer whole. ``keep`` bounds the words remembered.
    """

    def __init__(self, path: str, end_id: int, keep: int = 1_600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        self.letters = Tokenizer(self.whole.model)  # for words that have no boundary inside
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.dtype = np.dtype("<u2" if max(self.whole.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        self.end = self._bytes([end_id])
        self.keep, self.known, self.ends = keep, {}, {}

    def _bytes(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()

    def _pack(self, texts: list[str], tokenizer=None) -> list[bytes]:
        found = (tokenizer or self.whole).encode_batch_fast(texts, add_special_tokens=False)
        return [self._bytes(e.ids) for e in found]

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > self.keep:
            self.known.clear()
            self.ends.clear()
        words = words.difference(self.known)
        # symbols after a word's letters are a pre-token of their own, so the letters are encoded alone
        cores = {w: w.rstrip(SYMBOLS) for w in words if not w.isalpha()}
        split = {w: core for w, core in cores.items() if core.isalpha()}
        plain = list(words.difference(cores).union(split.values()).difference(self.known))
        self.known.update(zip(plain, self._pack([" " + w for w in plain], self.letters), strict=True))
        for word, core in split.items():
            end = word[len(core):]
            if end not in self.ends:
                self.ends[end] = self._pack([end])[0]
            self.known[word] = self.known[core] + self.ends[end]
        others = list(cores.keys() - split.keys())
        self.known.update(zip(others, self._pack([" " + w for w in others]), strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text, with the end id."""
        whole = [not t or "  " in t for t in texts]
        words = [[] if w else t.split(" ") for t, w in zip(texts, whole, strict=True)]
        self._learn(set().union(*words))
        heads = self._pack([(t or "") if w else some[0]
                            for t, w, some in zip(texts, whole, words, strict=True)])
        return [b"".join([head, *map(self.known.__getitem__, some[1:]), self.end])
                for head, some in zip(heads, words, strict=True)]


@lru_cache(maxsize=1)
def word_encoder(path: str, end_id: int) -> WordEncoder:
    """This process's encoder: tasks that share a Python worker share its words."""
    return WordEncoder(path, end_id)


def slices(column: pa.Array, characters: int = 1 << 20) -> Iterator[list[str | None]]:
    """The texts of a column in order, in lists of about so many characters."""
    some, size = [], 0
    for text in column:
        some.append(text.as_py())
        size += len(some[-1] or "")
        if size >= characters:
            yield some
            some, size = [], 0
    if some:
        yield some


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode ``docs`` into token files in ``folder``; returns the manifest.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers``
    library that every executor can read. The manifest is written beside the
    files, so each part is encoded once.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, name, lengths, keys, out = None, attempt_name("part"), [], [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            if encoder is None:
                encoder, out = word_encoder(tokenizer, end_id), open_output(folder, f"{name}.bin")
            keys.append(batch.column(0).to_numpy(zero_copy_only=False).astype("<i8"))
            sizes = []
            for texts in slices(batch.column(1)):
                ids = encoder.encode(texts)
                out.write(b"".join(ids))
                sizes += map(len, ids)
            lengths.append(np.array(sizes, "<i8") // encoder.dtype.itemsize)
        if out is None:
            return
        out.close()
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype("<i8")
        for end, values in (("off", offsets), ("ids", np.concatenate(keys))):
            with open_output(folder, f"{name}.{end}") as f:
                f.write(values.tobytes())
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "name": [name],
            "width": pa.array([encoder.dtype.itemsize], pa.int32()),
            "documents": [len(offsets) - 1], "tokens": [int(offsets[-1])]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    manifest = (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
                .mapInArrow(write, MANIFEST))
    manifest.write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def runs(offsets: np.ndarray, tokens: int) -> Iterator[tuple[int, int]]:
    """Cut documents into runs of at most so many tokens; a longer document is a run of its own."""
    at = 0
    while at < len(offsets) - 1:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + tokens, side="right")) - 1)
        yield at, end
        at = end


def read_token_files(spark: SparkSession, folder: str, batch_tokens: int = READ_TOKENS) -> DataFrame:
    """Read token files back: doc_id, start (tokens of all documents before it),
    n_tokens, and ids as packed little-endian unsigned 32-bit integers.

    Documents are read in batches of about ``batch_tokens`` tokens, however long each is.
    """
    parts = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").orderBy("part").collect()
    bases = accumulate((p.tokens for p in parts), initial=0)
    listed = [(p.name, p.width, base) for p, base in zip(parts, bases, strict=False)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            offsets, keys = (np.frombuffer(open_input(folder, f"{part['name']}.{end}").read_buffer(), "<i8")
                             for end in ("off", "ids"))
            dtype = np.dtype(f"<u{part['width']}")
            tokens = open_input(folder, f"{part['name']}.bin")
            for at, end in runs(offsets, batch_tokens):
                span = offsets[at:end + 1]
                tokens.seek(int(span[0]) * dtype.itemsize)
                ids = np.frombuffer(tokens.read_buffer(int(span[-1] - span[0]) * dtype.itemsize), dtype)
                packed = pa.Array.from_buffers(pa.large_binary(), len(span) - 1, [
                    None, pa.py_buffer(((span - span[0]) * 4).astype("<i8")), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": keys[at:end], "start": span[:-1] + part["base"],
                    "n_tokens": np.diff(span), "ids": packed.cast(pa.binary())})

    files = spark.createDataFrame(listed, "name string, width int, base long")
    return (files.repartition(max(1, len(listed)))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def corpus_token_files(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write all ``docs`` as token files in a new shared folder and read them back."""
    folder = new_folder(spark, "tokens")
    write_token_files(docs, folder, tokenizer, end_id)
    return read_token_files(spark, folder)
