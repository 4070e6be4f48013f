import random
import re

import numpy as np
import pyarrow as pa

from revmine.llm import words


def test_equal_words_and_only_those_share_a_hash(monkeypatch):
    rng = random.Random(3)
    texts = ["", None, "one", "One two  three\n\tfour five", " é ü x ", "x" * 9000, "a" * 5000 + " b"]
    texts += ["".join(rng.choice("abAB .\n") for _ in range(rng.randrange(200))) for _ in range(400)]
    for block in (1 << 19, 1000):
        monkeypatch.setattr(words, "BLOCK", block)
        for table, pattern in ((words.SPACED, r"[^\x20\x09-\x0D]+"), (words.LETTERS, r"[a-z0-9\u0080-\U0010ffff]+")):
            low = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
            expected = [re.findall(pattern, t) for t in low]
            hashes, cuts = words.word_hashes(pa.array(["skipped", *texts])[1:], table)
            assert np.diff(cuts).tolist() == list(map(len, expected))
            flat = [w for some in expected for w in some]
            assert len(set(zip(flat, hashes.tolist(), strict=True))) == len(set(flat)) == len(set(hashes.tolist()))
            grams, at = words.ngrams(hashes, cuts, 4)
            listed = [[tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else [] for w in expected]
            assert np.diff(at).tolist() == list(map(len, listed))
            flat = [g for some in listed for g in some]
            assert len(set(zip(flat, grams.tolist(), strict=True))) == len(set(flat)) == len(set(grams.tolist()))
