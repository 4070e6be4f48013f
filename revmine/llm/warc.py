"""Web archives of the page table, with an index written first.

Every page becomes one WARC/1.1 record, a gzip member of its own. Of pages with
equal payloads, that with the largest id is stored in full and the others are
``revisit`` records that refer to it. Writing yields the index: file, offset,
length, URL and payload digest of every record. Reading starts from index rows,
whichever a job selects: they are sorted by place, and neighbouring byte ranges
are fetched in one read.

A null payload is stored as an empty one, and empty payloads are copies of each
other like any others. A null URL becomes the record's own URN. Rows that repeat
both the id and the payload of the stored page are stored in full too.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.llm.storage import attempt_name, open_input, open_output

INDEX = ("file string, offset long, length long, url string, payload_digest string, "
         "page_id long, record_type string")
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URN = "urn:x-page:"
GAP = 64 << 10             # unselected bytes that are cheaper to read than a second request
MOST = 8 << 20             # bytes in one read, if a record isn't longer
TASK_BYTES = 16 << 20


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = http if refers_to is not None else http + payload
    name = f"{URN}{'' if page_id is None else page_id}"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {name if url is None else quote(url, safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{URN}{refers_to}>", f"WARC-Profile: {REVISIT}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _number(urn: str | None) -> int | None:
    digits = (urn or "").strip("<>").removeprefix(URN)
    return int(digits) if digits else None


def _parsed(data: bytes) -> dict:
    head, block = gzip.decompress(data).split(b"\r\n\r\n", 1)
    named = _fields(head)
    http, payload = block[:int(named["Content-Length"])].split(b"\r\n\r\n", 1)
    kind, digest = named["WARC-Type"], named["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {named['WARC-Record-ID']}: its payload has another digest")
    return {"page_id": _number(named["WARC-Record-ID"]), "url": named["WARC-Target-URI"], "record_type": kind,
            "refers_to": _number(named.get("WARC-Refers-To")), "payload_digest": digest,
            "payload_bytes": int(_fields(http)["Content-Length"]),
            "payload": payload if kind == "response" else None}


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in ``folder``; returns their index.

    ``date`` is the capture time that the records carry.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url",
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    copied = (rows.groupBy("sha1").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    typed = rows.join(copied, "sha1", "left").select(
        "page_id", "url", "payload", F.unhex("sha1").alias("sha1"),
        F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, at, out = f"{attempt_name('pages')}.warc.gz", 0, None
        for batch in batches:
            index = []
            for page_id, url, payload, sha1, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                digest = base64.b32encode(sha1).decode()
                data = gzip.compress(_record(page_id, url, payload, digest, refers_to, date), 3, mtime=0)
                out = out or open_output(folder, name)
                out.write(data)
                index.append((name, at, len(data), url, digest, page_id,
                              "response" if refers_to is None else "revisit"))
                at += len(data)
            if index:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*index, strict=True), (
                        pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()),
                        strict=True)],
                    ["file", "offset", "length", "url", "payload_digest", "page_id", "record_type"])
        if out:
            out.close()

    typed.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records of ``index`` rows from the archives in ``folder``.

    A revisit record has no payload of its own; its digest and byte count are
    those of the page it refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: list[list] = []  # [file, start, end, [(offset, length), ...]]
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                last = runs[-1] if runs else None
                if (last and last[0] == file and 0 <= offset - last[2] <= GAP
                        and offset + length - last[1] <= MOST):
                    last[2] = offset + length
                    last[3].append((offset, length))
                else:
                    runs.append([file, offset, offset + length, [(offset, length)]])
            for file, start, end, places in runs:
                with open_input(folder, file) as source:
                    source.seek(start)
                    data = source.read(end - start)
                yield pa.RecordBatch.from_pylist(
                    [_parsed(data[a - start:a - start + n]) for a, n in places], schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    places = index.select("file", "offset", "length")
    tasks = 1 + (places.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    return (places.repartition(tasks, "file", F.floor(F.col("offset") / TASK_BYTES))
            .sortWithinPartitions("file", "offset").mapInArrow(read, RECORDS))
