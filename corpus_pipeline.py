"""From raw documents to training shards, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.contamination import without_benchmark
from marketflow.llm.mixing import cycling_weights, mixture, word_count
from marketflow.llm.quality import score_quality
from marketflow.llm.sharding import document_shards
from marketflow.llm.shingles import join_similar
from marketflow.llm.staging import settled, staged
from marketflow.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the limits or are more likely bad than good.
    Rows are told apart by id and text, so a bad one takes no other with it."""
    rows = docs.select(F.struct("doc_id", F.xxhash64("text").alias("of_text")).alias("doc_id"), "text")
    rejected = score_quality(rows).where("not kept").select(
        F.col("doc_id.doc_id").alias("rejected"), F.col("doc_id.of_text").alias("of_text")).alias("r")
    return docs.alias("d").join(
        rejected, F.col("d.doc_id").eqNullSafe(F.col("r.rejected")) & (F.xxhash64("d.text") == F.col("r.of_text")),
        "left_anti").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near-equal documents, keep the one with the smallest
    id, and of rows that share an id the one with the smallest text. Rows
    without an id all stay."""
    copies = join_similar(docs, words=5, percent=80).where("component_id <> doc_id").select("doc_id")
    left = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    one = left.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("row")).select("row.*")
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(one)


def drop_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_benchmark(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out documents until sources meet their weights."""
    return mixture(docs, cycling_weights(docs), word_count(F.col("text")))


def assign_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Shard and slot of every document of the mix."""
    return document_shards(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``, each to what the one
    before kept. Only the result stays in the shared folder."""
    def chained() -> DataFrame:
        docs = read_table(spark, root, "documents")
        for _, stage in STAGES:
            docs = staged(stage(spark, docs, root), "corpus")
        return docs

    return settled(spark, chained, "corpus")
