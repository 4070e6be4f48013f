import os
import random

import corpus_pipeline
from tests.conftest import write_tables


def test_each_stage_takes_out_its_own(spark, workdir):
    """Made-up tables with a bad document, a shared passage, a near copy and a benchmark item."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("bdglmnrst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    texts = {i: prose(rng.randrange(30, 200)) for i in range(400)}
    bad = set(range(0, 400, 5))
    for i in bad:
        texts[i] = " ".join(w.upper() + "!!" for w in texts[i].split())
    passage = prose(60)
    for i in (1, 2, 3):
        texts[i] = f"{texts[i]}\n{passage}\n{prose(40)}"
    texts[6] = prose(150)
    texts[7] = texts[6] + " " + word()
    item = prose(40)
    texts[8] = f"{prose(50)} {item} {prose(50)}"
    documents = spark.createDataFrame([(i, t, "en", f"site{i % 7}", len(t)) for i, t in texts.items()],
                                      "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i not in bad), 0) for i in range(30, 400)], "doc_id long, quality int, toxic int")
    write_tables(spark, workdir, documents=documents, labels=labels,
                 benchmark=spark.createDataFrame([(1, item), (2, prose(30))], "item_id long, text string"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, workdir).collect()}
    assert len(bad & set(got)) < 4
    lost = set(texts) - bad - set(got)
    assert {7, 8} <= lost and len(lost) < 8
    assert passage in got[1].text and passage not in got[2].text and passage not in got[3].text
    assert got[6].text == texts[6] and len(got[6].piece_ids) > 150


def test_stages_keep_the_columns(spark, workdir, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).columns == docs.columns
        empty = stage(spark, docs.limit(0), sf001)
        assert empty.columns == docs.columns and empty.count() == 0
