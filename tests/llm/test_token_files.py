import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from revmine.llm.token_files import corpus_token_files, read_token_files, runs, write_token_files


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# made-up texts that try white space, symbols and scripts
TEXTS = ["Hello world, it's 10 o'clock.", "", None, "a  b   c ", " lead", "tab\tand\n\nlines \n x\n  y", "x\x00y \x00 z",
         "naïve café 漢字 🙂   nbsp", "word " * 5000, "Hello world, it's 10 o'clock.", " ", "\n", "a  b"]


def test_files_hold_what_the_tokenizer_gives(spark, tokenizer):
    rows = [(i * 7 % 13, t, "extra") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    got = corpus_token_files(spark, docs, tokenizer, 2).orderBy("doc_id").collect()
    whole, start = Tokenizer.from_file(tokenizer), 0
    assert [r.doc_id for r in got] == sorted(r[0] for r in rows)
    for row, (_, text, _) in zip(got, sorted(rows), strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens) == (start, len(ids)), text
        assert zlib.crc32(row.ids) == zlib.crc32(ids.tobytes()), text
        start += len(ids)


def test_repeated_ids_and_empty_tables(spark, tokenizer):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a")], "doc_id long, text string")
    assert corpus_token_files(spark, docs, tokenizer, 2).count() == 3
    assert corpus_token_files(spark, docs.limit(0), tokenizer, 2).collect() == []


def test_documents_longer_than_a_batch(spark, tokenizer, workdir):
    rows = [(i, "word " * (i * 37 % 500)) for i in range(60)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), workdir, tokenizer, 2)
    whole = {r.doc_id: r for r in read_token_files(spark, workdir).collect()}
    assert {r.doc_id: r for r in read_token_files(spark, workdir, batch_tokens=100).collect()} == whole


def test_runs_cover_all_documents():
    offsets = np.array([0, 1, 2, 50, 51, 52, 53, 90])
    assert list(runs(offsets, 3)) == [(0, 2), (2, 3), (3, 6), (6, 7)]
    assert list(runs(np.array([0]), 3)) == []
