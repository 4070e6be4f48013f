"""From raw documents to token ids for training, in five stages.

1. Documents that the co-trained quality classifier rejects go.
2. Runs of 50 words or more, in whole lines, that stood in an earlier document go.
3. Of each group of near duplicates (shingles of five words, similarity 0.8), the
   document with the smallest id stays.
4. Documents that hold a benchmark item, copied or edited, go.
5. What is left is encoded with a SentencePiece model; its ids are a column.

A stage takes (spark, docs, data_dir) and works on all that the one before it kept.
Each result is written as Parquet and read again, so a lost executor costs no more
than its part of one stage. Rows that repeat a doc_id stay or go together in stage 3.
Null and empty texts are scored like others, have no lines, near duplicates or benchmark
items, and if the classifier keeps them they end with no ids. Without labels of both kinds
every document passes stage 1. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.llm import quality
from revmine.llm.components import stored
from revmine.llm.decontaminate import benchmark_hits
from revmine.llm.line_dedup import delete_repeated_lines
from revmine.llm.near_duplicates import near_duplicate_groups
from revmine.llm.pieces import encode_pieces
from revmine.llm.queries import accepted, corpus_table, tokenizer_file
from revmine.llm.storage import new_folder


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = quality.train(docs, accepted(corpus_table(spark, data_dir, "labels")))
    return docs.where(quality.quality_scores(model).good >= 0.5)


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return delete_repeated_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    copies = near_duplicate_groups(docs, words=5, percent=80).where("component_id <> doc_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti")


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return docs.where(F.size(benchmark_hits(docs, corpus_table(spark, data_dir, "benchmark"))) == 0)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return docs.withColumn("piece_ids", encode_pieces("text", tokenizer_file("piece_bpe_32k.model")))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", new_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    folder = new_folder(spark, "corpus")
    docs = corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), folder, "stage")
    return docs
