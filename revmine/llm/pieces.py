"""Encode and decode texts with a SentencePiece BPE model, by suffix array.

No piece reaches across the space before a word, so a batch's new words are encoded
together and remembered:

* their concatenated text is indexed by a suffix array, sorted as far as the longest
  piece reaches;
* a binary search for every piece gives the range of its occurrences;
* the occurrences are edges between places of the text, kept by place;
* the text is relaxed along them as byte-pair encoding demands: of the edges that span
  two neighbouring symbols of a word, the one with the best score goes first, the
  leftmost of equal ones, until none is left.

Characters that no piece has become byte pieces. The ids are those that the
``sentencepiece`` library gives for models without text normalisation. Null and empty
texts have no ids; decoding gives every other text back, with U+2581 as a space.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from revmine.llm.token_files import slices

SPACE = "▁"
WORD = re.compile(f"[ {SPACE}]+[^ {SPACE}]*")
BREAK, OTHER, LAST = 1, 2, 0xFFFF     # codes of a word's end, of characters without a piece; above all codes
CHARACTERS = 400_000                  # text that one suffix array covers
LONG = 64                             # longer words are relaxed one by one


class PieceEncoder:
    def __init__(self, path: str, keep: int = 600_000):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        text = [i for i in range(len(names)) if not (
            model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        if any(model.get_score(i) % 1 for i in text):  # merges are ranked by whole numbers, unigrams weighted
            raise ValueError(f"{path} isn't a byte-pair encoding model")
        self.kind = np.dtype("<u2" if len(names) <= 1 << 16 else "<u4")
        self.byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.raw = [name.replace(SPACE, " ").encode() for name in names]
        for b, i in enumerate(self.byte):
            self.raw[i] = bytes([b])
        for i in range(len(names)):
            if model.is_control(i):
                self.raw[i] = b""
        self.raw = pa.array(self.raw, pa.binary())
        letters = sorted({c for i in text for c in names[i]})
        self.code = np.full(0x110000, OTHER, np.uint16)
        self.code[list(map(ord, letters))] = np.arange(OTHER + 1, OTHER + 1 + len(letters))
        self.longest = max(len(names[i]) for i in text)
        self.width = -(-self.longest // 4) * 4
        self.ids = np.array(text)
        self.size = np.array([len(names[i]) for i in text])
        codes = [self._codes(names[i]) for i in text]
        self.low, self.high = (self._keys(np.stack([np.pad(c, (0, self.width - len(c)), constant_values=end)
                                                    for c in codes])) for end in (0, LAST))
        order = sorted(range(len(names)), key=lambda i: -model.get_score(i))
        self.turn = np.empty(len(names) + 1, np.int64)  # pieces by falling score
        self.turn[order] = np.arange(len(names))
        self.keep, self.known = keep, {}

    def _codes(self, text: str) -> np.ndarray:
        return self.code[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]

    def _keys(self, rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(rows.astype(">u2")).view(f"S{2 * self.width}").ravel()

    def edges(self, codes: np.ndarray) -> np.ndarray:
        """The piece from each place of a text on, by its length; -1 where there is none."""
        ahead = np.lib.stride_tricks.sliding_window_view(np.append(codes, np.zeros(self.width, np.uint16)), self.width)
        keys = self._keys(ahead[:len(codes)])
        parts = keys.view(">u8").reshape(len(codes), -1).astype(np.uint64)
        suffixes = np.lexsort(parts.T[::-1])
        keys = keys[suffixes]
        first, last = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        times = last - first
        at = suffixes[np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)]
        found = np.full((len(codes), self.longest + 1), -1, np.int32)
        found[at, np.repeat(self.size, times)] = np.repeat(self.ids, times)
        return found

    def _relax_long(self, found: np.ndarray, start: int, end: int) -> list[int]:
        """Where the symbols of one word begin, by a queue of its edges."""
        after = {i: i + 1 for i in range(start, end)}
        before = {i + 1: i for i in range(start, end)}

        def edge(a: int) -> tuple | None:
            b = after.get(after[a])
            if b is not None and b - a <= self.longest and found[a, b - a] >= 0:
                return int(self.turn[found[a, b - a]]), a, b
            return None
        queue = [e for i in range(start, end) if (e := edge(i))]
        heapify(queue)
        while queue:
            turn, a, b = heappop(queue)
            if a not in after or edge(a) != (turn, a, b):
                continue  # one of its symbols has grown since
            del after[after[a]]
            after[a], before[b] = b, a
            for i in (a, before.get(a)):
                if i is not None and (e := edge(i)):
                    heappush(queue, e)
        return sorted(after)

    def relax(self, found: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The places where symbols begin after all edges were taken, in order."""
        size = ends - starts
        done = [np.array(self._relax_long(found, int(a), int(b)), np.int64)
                for a, b in zip(starts[size > LONG], ends[size > LONG], strict=True)]
        starts, size = starts[size <= LONG], size[size <= LONG]
        word = np.repeat(np.arange(len(starts)), size)
        at = np.arange(len(word)) + np.repeat(starts - np.cumsum(size) + size, size)
        stop = (starts + size)
        while len(at):
            end = np.append(at[1:], 0)  # a symbol ends where the next one begins, or with its word
            final = np.append(word[1:] != word[:-1], True)
            end[final] = stop[word[final]]
            pair = np.flatnonzero(~final)
            length = end[pair + 1] - at[pair]
            piece = np.where(length <= self.longest, found[at[pair], np.minimum(length, self.longest)], -1)
            pair, piece = pair[piece >= 0], piece[piece >= 0]
            turn = self.turn[piece] << 32 | pair
            group = np.flatnonzero(np.append(True, np.diff(word[pair]) != 0)) if len(pair) else pair
            best = np.minimum.reduceat(turn, group) & 0xFFFFFFFF if len(pair) else pair
            active = np.zeros(len(starts), bool)
            active[word[best]] = True
            done.append(at[~active[word]])
            left = active[word]
            left[best + 1] = False
            at, word = at[left], word[left]
        return np.sort(np.concatenate(done)) if done else np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        text = "\0".join(SPACE + w.replace(" ", SPACE) for w in words) + "\0"
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        size = np.array([len(w) + 1 for w in words])
        ends = np.cumsum(size + 1) - 1
        codes = self.code[points]
        codes[ends] = BREAK
        found = self.edges(codes)
        at = self.relax(found, ends - size, ends)
        word = np.searchsorted(ends, at, "right")
        end = np.append(at[1:], 0)
        final = np.append(word[1:] != word[:-1], True)
        end[final] = ends[word[final]]
        ids = found[at, end - at]
        plain = (ids < 0) & (points[at] < 128)
        ids[plain] = self.byte[points[at[plain]]]
        counts = np.ones(len(ids), np.int64)
        rare = np.flatnonzero(ids < 0)
        spelled = [chr(c).encode() for c in points[at[rare]]]
        counts[rare] = list(map(len, spelled))
        out = np.repeat(ids, counts).astype(self.kind)
        place = np.cumsum(counts) - counts
        for i, data in zip(rare, spelled, strict=True):
            out[place[i]:place[i] + len(data)] = self.byte[list(data)]
        cuts = self.kind.itemsize * np.append(0, np.cumsum(np.bincount(word, counts, len(words)))).astype(np.int64)
        data, cuts = out.tobytes(), cuts.tolist()
        self.known.update((w, data[a:b]) for w, a, b in zip(words, cuts, cuts[1:], strict=False))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as packed integers of ``kind``: two bytes each, or four for a large model."""
        words = [t.split(" ") if t and "  " not in t and SPACE not in t and t[0] != " "
                 else [w[1:] for w in WORD.findall(f" {t}")] if t else [] for t in texts]
        new = {w for some in words for w in some}
        if len(self.known) > self.keep:
            self.known.clear()
        some, size = [], 0
        for word in new.difference(self.known):
            some.append(word)
            size += len(word) + 2
            if size > CHARACTERS:
                self._learn(some)
                some, size = [], 0
        if some:
            self._learn(some)
        return [b"".join(map(self.known.__getitem__, some)) for some in words]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids, less the space that encoding puts before it.

        Bytes that aren't UTF-8, which only made-up ids spell, become U+FFFD.
        """
        cuts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())]).astype(np.int32)
        bytes_ = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts), self.raw.take(ids.flatten())), b"")
        if not len(bytes_) or bytes_.nbytes <= 4 * (len(bytes_) + 1):
            return pa.array([""] * len(bytes_), pa.string())
        offsets = np.frombuffer(bytes_.buffers()[1], np.int32)[:len(bytes_) + 1]
        data = np.frombuffer(bytes_.buffers()[2], np.uint8)[:offsets[-1]]
        first = offsets[:-1][np.diff(offsets) > 0]
        first = first[data[first] == ord(" ")]
        shift = np.searchsorted(first, offsets).astype(np.int32)
        texts = pa.Array.from_buffers(pa.binary(), len(bytes_), [
            None, pa.py_buffer(offsets - shift), pa.py_buffer(np.delete(data, first))])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.as_py().decode("utf-8", "replace") for text in texts], pa.string())


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """This process's encoder: tasks that share a Python worker share its words."""
    return PieceEncoder(path)


def encode_pieces(text: str | Column, model: str) -> Column:
    """The piece ids of a text column; ``model`` is a file that every executor can read."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = piece_encoder(model)
        packed = [ids for some in slices(texts, 2 << 20) for ids in encoder.encode(some)]
        cuts = np.append(0, np.cumsum([len(p) // encoder.kind.itemsize for p in packed], dtype=np.int64)).astype(np.int32)
        return pa.ListArray.from_arrays(cuts, np.frombuffer(b"".join(packed), encoder.kind).astype(np.int32))
    return encode(text)


def decode_pieces(ids: str | Column, model: str) -> Column:
    """The text of a column of piece ids."""
    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return piece_encoder(model).decode(column)
    return decode(ids)
