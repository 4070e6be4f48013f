import base64
import gzip
import hashlib
from collections import Counter

from pyspark.sql import functions as F

from revmine.llm import warc
from revmine.llm.storage import new_folder, open_input

# made-up pages
PAGES = [(1, "http://a.example/x?q=1", "<p>one</p>"), (2, "http://a.example/ü y\n", "<p>one</p>"), (3, None, None),
         (4, "u", ""), (5, "http://b.example/", "two\r\n\r\nWARC/1.1\r\n\r\n"), (9, "u", "<p>one</p>"),
         (7, "big", "漢" * 3_000_000), (8, "u", "x")]


def b32(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, "kept out") for p in PAGES], "page_id long, url string, html string, file string")
    folder = new_folder(spark, "warc-test")
    index = warc.write_archives(pages, folder)
    got = {r.page_id: r for r in warc.read_archives(index, folder).collect()}
    assert len(got) == len(PAGES)
    last = {}
    for i, _, html in sorted(PAGES, key=lambda p: p[0]):
        last[html or ""] = i
    for i, _, html in PAGES:
        stored = last[html or ""]
        assert (got[i].payload_bytes, got[i].payload_digest) == (len((html or "").encode()), b32(html))
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if stored == i else ("revisit", stored))
        assert got[i].payload == ((html or "").encode() if stored == i else None)
    some = warc.read_archives(index.where(F.col("url") == "u"), folder)
    assert sorted(r.page_id for r in some.collect()) == [4, 8, 9]
    # the files are plain gzipped WARC
    for name, n in Counter(r.file for r in index.collect()).items():
        assert gzip.decompress(open_input(folder, name).read()).count(b"WARC-Record-ID") == n


def test_repeated_rows_and_no_rows(spark):
    pages = spark.createDataFrame([(1, "u", "a"), (1, "u", "a"), (None, "u", "a")], "page_id long, url string, html string")
    folder = new_folder(spark, "warc-test")
    got = warc.read_archives(warc.write_archives(pages, folder), folder).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in got) == [
        (0, "revisit", 1), (1, "response", None), (1, "response", None)]
    folder = new_folder(spark, "warc-test")
    assert warc.read_archives(warc.write_archives(pages.limit(0), folder), folder).collect() == []
