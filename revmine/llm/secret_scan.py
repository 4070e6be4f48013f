"""Secrets in document texts: fixed patterns, and values too hard to guess.

Three patterns are always reported: ``assign`` (a credential name with a value),
``access`` (access key ids) and ``hex`` (long lower-case hexadecimal runs). Beside
them, the value of every credential context (the ``assign`` names and more, such
as ``pwd``, ``Authorization: Bearer`` or ``user:value@host`` in a URL) is priced as
a guesser would: the cheapest way to build it from known words, dates, repeats,
keyboard walks and brute-force characters, found by dynamic programming. A value
whose price reaches ``HARD_BITS`` is reported as a ``value`` span, so a real key
is found under any of these names while ``password: password123`` isn't priced as one.

Spans are in code points, end exclusive. Null and empty texts have none.
"""

from __future__ import annotations

import re
from math import log2

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

KINDS = ("assign", "access", "hex", "value")
CREDENTIAL = ("password", "passwd", "secret", "token", "api_key", "apikey")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# contexts of credential values; the last group that matched is the value
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|auth|credentials?|private[_-]?key|signature)"""
    r"""["']?\s{0,8}(?:[:=]|=>)\s{0,8}["']?([^\s"'<>,;]{6,})"""
    r"""|bearer\s{1,8}([\w+/.=~-]{6,})|://[^\s:/@]{1,200}:([^\s/@]{6,})@""", re.IGNORECASE | re.ASCII)
CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "api", "auth", "credential", "private", "signature", "bearer", "://")
HARD_BITS = 50.0
SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType()),
                              StructField("kind", StringType())]))

# words that guessers try first, commonest first
COMMON = ("password", "admin", "welcome", "letmein", "monkey", "dragon", "master", "login", "secret", "test",
          "user", "pass", "root", "hello", "love", "guest", "default", "example", "changeme", "token", "key",
          "demo", "sample", "your", "here", "null", "none", "true", "false", "summer", "winter", "spring",
          "autumn", "sunshine", "princess", "football", "baseball", "shadow", "superman", "batman", "michael",
          "jordan", "server", "client", "access", "prod", "dev", "staging", "local", "host", "string", "value",
          "insert", "replace", "placeholder", "the", "and", "for", "with", "this", "that", "from", "new", "my")
RANK = {word: rank for rank, word in enumerate(COMMON, 1)}
LONGEST_WORD = max(map(len, COMMON))
LEET = str.maketrans("4@3105$7", "aaeiosst")
WALKS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
STEPS = {pair for row in WALKS for pair in zip(row, row[1:], strict=False)}
STEPS |= {(b, a) for a, b in STEPS}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?(?:0[1-9]|1[0-2])(?:[-/._]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:19|20)\d\d")
# bits that a letter takes after another one, a row for each first letter from a to z: counted
# over the distinct words of English, German, French and Spanish program messages
LETTER_BITS = """
    75448756575343758344567867 27893887379378389457397979 39683992395599289574599989 38862887378677379558488979
    56445667587453758234667577 39873479299488369455499979 36872965497574479456397979 28972997398566399565497979
    45454558886452467444858786 27872997387987369769387989 28873874397687369555496969 27762779298478379954479969
    24882889399757349867498989 38433638476786489843578967 65558657686442658345466878 29773775498489359355499989
    49887989599799787887096999 36652768396656379554577977 38483784396678458743477968 39782885398688489455498967
    45564657476443759344977777 28781889299787379678699889 18872976398785489569598979 36463686297769539662686679
    27674979487644349645488979 27782976398687498886395977
""".split()
# bits that each pair saves over a random letter, less what it must save to read like a word
WORDLIKE = {chr(97 + a) + chr(97 + b): log2(26) - int(bits) - 0.8
            for a, row in enumerate(LETTER_BITS) for b, bits in enumerate(row)}
WORD_BITS = 17.0              # one of the 100,000 or so words in a dictionary
SHORTEST_GUESS, USUAL_GUESS, LONGEST_GUESS = 4, 8, 24
DATE_BITS = {4: log2(130), 6: log2(130 * 12), 7: log2(130 * 12) + 1}
FULL_DATE_BITS = log2(130 * 365)


def _runs(value: str, linked) -> list[tuple[int, int]]:
    """Maximal spans of three or more characters whose neighbours are linked."""
    runs, start = [], 0
    for i in range(1, len(value) + 1):
        if i == len(value) or not linked(value[i - 1], value[i]):
            if i - start >= 3:
                runs.append((start, i))
            start = i
    return runs


def _word_bits(length: int, fit: float, switches: int) -> float:
    """Price of a run of letters as a word: more if it is long, reads unlike one or mixes cases."""
    return WORD_BITS + 2 * max(0, length - USUAL_GUESS) + 2 * max(0.0, -fit) + 4 * switches


def guess_bits(value: str) -> float:
    """Base-2 logarithm of the guesses that the cheapest segmentation of ``value`` takes."""
    low = value.lower()
    plain, n = low.translate(LEET), len(value)
    alphabet = log2(sum(size for size, has in (
        (10, re.search(r"[0-9]", value)), (26, re.search(r"[a-z]", value)), (26, re.search(r"[A-Z]", value)),
        (33, re.search(r"[^0-9A-Za-z]", value))) if has) or 2)
    edges: dict[int, list[tuple[int, float]]] = {}  # end -> (start, bits)
    for start, end in _runs(low, lambda a, b: a == b):
        for stop in range(start + 3, end + 1):
            edges.setdefault(stop, []).append((start, alphabet + log2(stop - start)))
    for start, end in _runs(low, lambda a, b: (a, b) in STEPS):
        for stop in range(start + 3, end + 1):
            edges.setdefault(stop, []).append((start, log2(47 * 2) + log2(stop - start)))
    for start in range(n - 3):
        if (value[start].isdigit()) and (m := DATE.match(value, start)):
            edges.setdefault(m.end(), []).append((start, DATE_BITS.get(m.end() - start, FULL_DATE_BITS)))
    best, fit, switches, letters = [0.0], [0.0], [0], 0  # sums up to each end; letters: where their run began
    for end in range(1, n + 1):
        cost = best[end - 1] + alphabet
        pair = WORDLIKE.get(low[end - 2:end]) if end > 1 else None
        if pair is None:
            letters = end - 1
        fit.append(fit[-1] + (pair or 0.0))
        switches.append(switches[-1] + (pair is not None and value[end - 2].isupper() != value[end - 1].isupper()))
        for start in range(max(letters, end - LONGEST_GUESS), end - SHORTEST_GUESS + 1):
            # a capital at the start is no mix of cases
            bits = _word_bits(end - start, fit[end] - fit[start + 1], switches[end] - switches[start + 2])
            cost = min(cost, best[start] + bits + 1)
        for start, bits in edges.get(end, ()):
            cost = min(cost, best[start] + bits + 1)
        for start in range(max(0, end - LONGEST_WORD), end - 1):
            if rank := RANK.get(plain[start:end]):
                written = value[start:end]
                bits = log2(rank) + 1 + (written != low[start:end]) + (low[start:end] != plain[start:end])
                cost = min(cost, best[start] + bits + 1)
        best.append(cost)
    # a value that repeats one unit costs the unit and the count
    if (period := (value + value).find(value, 1)) < n:
        best[n] = min(best[n], best[period] + log2(n // period) + 1)
    return best[n]


def find_spans(text: str | None) -> list[tuple[int, int, str]]:
    """All (start, end, kind) of a text, by start, then in the order of ``KINDS``."""
    if not text:
        return []
    found = [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    low = text.lower()
    if any(word in low for word in CREDENTIAL):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if any(word in low for word in CONTEXT_WORDS):
        found += [(*m.span(m.lastindex), "value") for m in CONTEXT.finditer(text)
                  if guess_bits(m[m.lastindex]) >= HARD_BITS]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


@F.pandas_udf(SPANS)
def secret_spans(text: pd.Series) -> pd.Series:
    """The secrets of each text, as spans."""
    return text.map(lambda t: [{"start": a, "end": b, "kind": k} for a, b, k in find_spans(t)], na_action=None)

