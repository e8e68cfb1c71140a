"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard documents.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. `run` stores what
a stage returns and gives it to the next one, so a failed run loses one stage at
most. All stages but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm import decontamination, mixing, quality_rules, sharding, simhash
from basketcast.llm.queries import MAX_DIFFERING_BITS, SHARDS, SHINGLE_WORDS
from basketcast.llm.tables import stored, word_count
from basketcast.operators.joins import bounded_broadcast
from basketcast.session import table_path


def _whole_row() -> Column:
    """All columns in one, so that no column of a stage can clash with them."""
    return F.struct("*").alias("row")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    rules = quality_rules.fit(docs, spark.read.parquet(table_path(data_dir, "labels")))
    rows = docs.select(_whole_row(), "text")
    return quality_rules.judge(rows, rules).where("quality_check.kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their target weights."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    copies = mixing.mix(sized, mixing.ranked_weights(docs)).where("copies > 0")
    taken = copies.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "copies")
    rows = docs.select(_whole_row(), "doc_id", "source")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    mixed = rows.join(bounded_broadcast(stored(taken, "taken_documents")), same)
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds shard and slot of a reproducible shuffle."""
    return sharding.shuffled_shards(docs, "doc_id", ["n_chars"], SHARDS)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
