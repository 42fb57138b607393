"""Turn a table of raw documents into token ids for training, in five stages.

Rule-based filtering, near-duplicate removal, removal of repeated passages, mixing of sources, and
encoding. Every stage but the last returns the columns of the documents table, so stages can be left out
or run alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.outliers import add_statistics, judge_documents
from panelcast.llm.piece_encoding import default_model, encode_pieces
from panelcast.llm.repeats import remaining_text, remove_repeats
from panelcast.llm.simhash import near_groups
from panelcast.llm.source_mix import mix_sources, word_count
from panelcast.sources.store import work_dir
from panelcast.sources.tables import read_table


def drop_rejected(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the rules and whose statistics fit their language and source."""
    judged = judge_documents(add_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text"))
    return docs.join(judged.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of every group of near copies."""
    copies = near_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has, with the characters that a cut splits; no document goes."""
    left = remove_repeats(docs).withColumn("text", remaining_text())
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that sources have their target weights."""
    mixed = mix_sources(docs.withColumn("size", word_count(F.col("text"))))
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the source bytes of each piece."""
    return encode_pieces(docs.select("doc_id", "lang", "source", "text"), "text", default_model()).drop("text")


STAGES = [
    ("quality rules", drop_rejected),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each result is stored under spark.checkpoint.dir and read again."""
    docs, root = read_table(spark, folder, "documents"), f"{work_dir(spark)}/panelcast/corpus/{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
