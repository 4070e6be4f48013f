"""Order-independent document fingerprints that can be updated in place.

A text is a multiset of paragraphs: its lines, cut further after sentence ends
so that one-line texts have parts too. Each paragraph is hashed to a wide vector,
and the fingerprint is the sum of these vectors. So equal multisets have equal
fingerprints in any order, adding a paragraph adds its vector, deleting one
subtracts it, and the fingerprint of a merged text is the sum of its parts'.

A vector has two kinds of lanes. The first are +1 or -1, summed modulo 2^16: as the
summands are small, the angle between two fingerprints tells how many paragraphs the
texts share. The others take any value below 2^64 and are summed modulo 2^64: they tell
texts apart that repeat different paragraphs so often that the small lanes agree. Up to
a billion copies of a paragraph equal as many of another one with a chance below 2^-128.
Null and empty texts have no paragraph: their fingerprint is all zeros.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

LANES = 128       # of +1 and -1
WIDE_LANES = 4    # of 64 bits
SIGNS = LANES // 8
PARAGRAPH = re.compile(r"[^\n]*?[.!?](?=\s)|[^\n]+")


def paragraphs(text: str | None) -> list[str]:
    return [p for p in map(str.strip, PARAGRAPH.findall(text or "")) if p]


def vector(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The sum of the paragraphs' vectors: small lanes before they are cut to 16 bits, and wide lanes."""
    small, wide = np.zeros(LANES, np.int64), np.zeros(WIDE_LANES, np.uint64)
    for at in range(0, len(parts), 4096):
        some = parts[at:at + 4096]
        data = b"".join([blake2b(p.encode(), digest_size=SIGNS + 8 * WIDE_LANES).digest() for p in some])
        rows = np.frombuffer(data, np.uint8).reshape(len(some), -1)
        small += 2 * np.unpackbits(rows[:, :SIGNS], axis=1).sum(axis=0, dtype=np.int64) - len(some)
        wide += np.ascontiguousarray(rows[:, SIGNS:]).view(">u8").sum(axis=0, dtype=np.uint64)
    return small, wide


def written(small: np.ndarray, wide: np.ndarray) -> str:
    return small.astype(">u2").tobytes().hex() + wide.astype(">u8").tobytes().hex()


def insert(fingerprint: str, paragraph: str, times: int = 1) -> str:
    """The fingerprint after ``paragraph`` is added ``times`` (negative: deleted)."""
    old, (small, wide) = bytes.fromhex(fingerprint), vector([paragraph])
    return written(np.frombuffer(old[:2 * LANES], ">u2") + times * small,
                   np.frombuffer(old[2 * LANES:], ">u8") + wide * np.uint64(times % (1 << 64)))


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    return text.map(lambda t: written(*vector(paragraphs(t))), na_action=None)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Cosine of two fingerprints, from 0 (nothing shared) to 1 (equal)."""
    if not len(a):
        return pd.Series([], dtype=float)
    x, y = (np.frombuffer(bytes.fromhex("".join(s.str[:4 * LANES])), ">u2").astype(np.int16).astype(float)
            .reshape(-1, LANES) for s in (a, b))
    norm = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    cosine = np.divide((x * y).sum(axis=1), norm, out=np.zeros(len(x)), where=norm > 0)
    return pd.Series(np.where(a.to_numpy() == b.to_numpy(), 1.0, np.clip(cosine, 0, 1)))
