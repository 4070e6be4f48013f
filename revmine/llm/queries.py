"""The corpus jobs over the tables ``documents``, ``pages``, ``benchmark`` and
``labels`` of a data folder, one function of (spark, data_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.llm import decontaminate, quality, secret_scan, shards, token_files, toxicity, warc
from revmine.llm.divergence import source_divergence
from revmine.llm.line_dedup import delete_repeated_lines
from revmine.llm.near_duplicates import near_duplicate_groups
from revmine.llm.pieces import decode_pieces, encode_pieces
from revmine.llm.storage import new_folder
from revmine.sources.tables import read_table

END_OF_DOCUMENT = 2
SHARDS = 40
BATCH_BYTES = 8 << 20


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the corpus, read by tasks whose Arrow batches are bounded in bytes.

    Texts are from one word to millions long, so a number of rows bounds nothing.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return read_table(spark, data_dir, name)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to binary files; report each one's place and checksum."""
    docs = corpus_table(spark, data_dir, "documents")
    read = token_files.corpus_token_files(spark, docs, tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the documents into 40 doc_id ranges of near-equal bytes."""
    placed = shards.shard_by_bytes(corpus_table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc.doc_id", "size", F.crc32(F.coalesce("doc.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of the pattern matches."""
    docs = corpus_table(spark, data_dir, "documents")
    found = docs.select("doc_id", secret_scan.secret_spans("text").alias("found"))

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id", *(count(kind) for kind in secret_scan.KINDS if kind != "value"),
        F.sha2(listed(F.filter("found", lambda s: s.kind != "value")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"), count("value"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC records, then read all of them back through the index."""
    folder = new_folder(spark, "warc")
    index = warc.write_archives(corpus_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return near_duplicate_groups(corpus_table(spark, data_dir, "documents"), words=4, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, copied or edited."""
    docs = corpus_table(spark, data_dir, "documents")
    hits = decontaminate.benchmark_hits(docs, corpus_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", F.explode(hits).alias("hit")).select("doc_id", "hit.*")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without later copies of repeated runs of lines."""
    return delete_repeated_lines(corpus_table(spark, data_dir, "documents"))


def accepted(labels: DataFrame) -> DataFrame:
    """Labels as one answer: good documents are well written and not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by two co-trained classifiers; ``keep`` says which ones to train on."""
    docs = corpus_table(spark, data_dir, "documents")
    model = quality.train(docs, accepted(corpus_table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", quality.quality_scores(model).alias("score"))
    return scored.select("doc_id", F.col("score.text").alias("text_score"), F.col("score.page").alias("page_score"),
                         F.col("score.good").alias("quality"), (F.col("score.good") >= 0.5).alias("keep"))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding them gives its text back."""
    docs, model = corpus_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model")
    encoded = docs.select("doc_id", "text", encode_pieces("text", model).alias("piece_ids"))
    return encoded.select("doc_id", "piece_ids", (decode_pieces("piece_ids", model) == F.coalesce("text", F.lit("")))
                          .alias("restored"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each language's sources are apart in their words, and the words that set each one apart."""
    return source_divergence(corpus_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity and its offending sentences; a third of the labels is held out to test it."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.train(docs, corpus_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"),
                         "found.offending")
