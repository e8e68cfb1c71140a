"""The stages of the corpus pipeline on real documents and a few made up for the test."""

from __future__ import annotations

import os

import corpus_pipeline
from basketcast.llm.tables import stored


def test_stages_drop_junk_copies_and_leaks_only(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    given = spark.read.parquet(f"{folder}/documents.parquet")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").orderBy("item_id").first()["text"]
    judge = corpus_pipeline.keep_good_quality(spark, given, folder).where("length(text) BETWEEN 1000 AND 3000")
    good, other = (r["text"] for r in judge.orderBy("doc_id").limit(2).collect())
    leak = other[:400] + " " + item + " " + other[400:]
    made = [(-1, good), (-2, good), (-3, leak), (-4, "junk " * 500), (-5, None)]
    planted = spark.createDataFrame(made, "doc_id long, text string")
    docs = given.unionByName(planted, allowMissingColumns=True)
    # Columns named like those that the stages work with.
    docs = stored(docs.selectExpr("*", "1 AS copies", "2 AS quality_check", "3 AS row", "4 AS doc_key"), "planted")
    after = []
    for _, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stored(stage(spark, docs, folder), "stage")
        after.append({r["doc_id"] for r in docs.select("doc_id").collect()})
        assert docs.columns[: len(columns)] == columns
    quality, single, clean, mixed, sharded = after
    assert {-1, -2} <= quality and not {-4, -5} & quality
    assert not {-1, -2} <= single
    assert -3 not in clean and (-3 in single) == (-3 in quality)
    assert mixed == sharded and mixed <= clean
    assert docs.groupBy("shard", "slot").count().where("count > 1").isEmpty()
