"""From raw documents to packed training sequences, stage by stage.

Each stage gets what the one before it kept, does its work on all of it and returns the
columns of documents; the last one returns the places of documents in sequences.
Rows without an id can't be told apart and are never removed as copies.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from culdesac.llm import exact_dedup, packing, quality, queries, simhash
from culdesac.llm.common import documents, stored
from culdesac.llm.tokens import TokenizerFile


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    rows = docs.select("text", F.struct("*").alias("row"))  # as one column, so that no name can clash
    return quality.score(rows, queries.quality_network(spark, docs, folder), ["row"]).where("score >= 0.3").select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return docs.join(exact_dedup.exact_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs["*"])


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = simhash.near_duplicates(docs, shingle=3, distance=3).where("doc_id <> component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs["*"])


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give kinds of text, languages and sources their shares; a document may then occur several times."""
    copies = queries.mix(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    taken = rows.join(copies, rows["doc_id"].eqNullSafe(copies["doc_id"]))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 4096."""
    return packing.pack(docs, TokenizerFile.named("word_bpe_49k.json"), end_id=1, capacity=4096)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("mixing", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written and read again."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
