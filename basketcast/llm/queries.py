"""The corpus operators applied to the tables of a data folder with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm import (
    decontamination, mixing, pitman_yor, quality_rules, secrets, sharding, simhash, token_files, url_templates, warc,
)
from basketcast.llm.tables import word_count
from basketcast.session import run_dir, table_path

SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 2
SHARDS = 16
# A tokenizer that drops white space, and the id that ends a document.
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document, and whether the learned quality rules keep it."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    rules = quality_rules.fit(docs, _read(spark, data_dir, "labels"))
    return quality_rules.judge(docs, rules).select("doc_id", "quality_check.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_read(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a language model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return pitman_yor.score_texts(_read(spark, data_dir, "documents"), held_out)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and where it starts."""
    return decontamination.benchmark_overlaps(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mixing.mix(docs, mixing.ranked_weights(docs))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a shuffle with equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shuffled_shards(docs, "doc_id", ["text_crc32", "size"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, their positions, and how many look live."""
    docs = _read(spark, data_dir, "documents")
    found = secrets.find_secrets(docs, owner=F.col("source"), repository=F.concat_ws("/", "source", "lang"))
    by_form = F.filter("secrets", lambda s: s.kind != "opaque")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")

    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(secrets.joined_spans(by_form), 256).alias("base_sha256"),
        secrets.joined_spans(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s.live)).cast("long").alias("n_live"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the archives it was written to."""
    return warc.read_archives(spark, warc.write_archives(_read(spark, data_dir, "pages")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of every page's address, by rule or learned path template."""
    return url_templates.judge_urls(_read(spark, data_dir, "pages"), URL_RULES)


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back from the token files.

    tokenizer_dir defaults to the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    path = run_dir(spark, "token_files")
    token_files.write_tokens(_read(spark, data_dir, "documents"), path, tokenizer, END_ID, words_apart=True)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
