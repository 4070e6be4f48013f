import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from revmine.llm import pieces
from revmine.llm.pieces import PieceEncoder, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


# made-up texts that try white space, unknown characters and long words
TEXTS = ["Hello wörld, this is  a   test.", "", " lead and trail ", "new\nline\ttab", "漢字かな交じり文 🙂 ok", "a" * 700,
         "0123456789" * 30, "the " * 300, "  ", "\n", "international" * 12, "x́ \U0001F468‍\U0001F469", "<s> </s> <unk>"]


def test_ids_are_those_of_the_library(model, monkeypatch):
    rng = random.Random(9)
    texts = TEXTS + ["".join(rng.choice("abcdeinorst   .,\néA1") for _ in range(rng.randrange(300))) for _ in range(300)]
    expected = SentencePieceProcessor(model_file=model).encode(texts)
    for characters in (pieces.CHARACTERS, 500):
        monkeypatch.setattr(pieces, "CHARACTERS", characters)
        encoder = PieceEncoder(model, keep=2000)
        for at in range(0, len(texts), 50):
            for text, ids, right in zip(texts[at:], encoder.encode(texts[at:at + 50]), expected[at:], strict=False):
                assert np.frombuffer(ids, "<u2").tolist() == right, text
    assert encoder.decode(pa.array(expected, pa.list_(pa.int32()))).to_pylist() == texts


def test_decoding_of_ids_that_no_text_has(model):
    encoder = PieceEncoder(model)
    library = SentencePieceProcessor(model_file=model)
    ids = [None, [], [int(encoder.byte[0xC3])], library.encode("ab c"), [1, *library.encode("x")]]
    for rows in (ids, ids[:2], ids[1:2] + ids[3:], []):
        want = ["", "", "\ufffd", "ab c", "x"]
        got = encoder.decode(pa.array(rows, pa.list_(pa.int32()))).to_pylist()
        assert got == [want[ids.index(row)] for row in rows]


def test_other_models(model, monkeypatch):
    """Ids of a model with more than 65,536 pieces are kept whole; a unigram model is refused."""
    encoder = PieceEncoder(model)
    encoder.kind = np.dtype("<u4")
    assert np.frombuffer(encoder.encode(["a b"])[0], "<u4").tolist() == SentencePieceProcessor(model_file=model).encode("a b")
    monkeypatch.setattr(SentencePieceProcessor, "get_score", lambda self, i: -1.5)
    with pytest.raises(ValueError, match="byte-pair"):
        PieceEncoder(model)


def test_columns_round_trip(spark, model):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None])], "i int, text string").repartition(3)
    ids = docs.select("text", encode_pieces("text", model).alias("ids"))
    rows = ids.select("text", F.size("ids").alias("n"), decode_pieces("ids", model).alias("back")).collect()
    assert len(rows) == len(TEXTS) + 1
    assert all(r.back == (r.text or "") and (r.n > 0) == bool(r.text) for r in rows)
    assert ids.limit(0).collect() == []
