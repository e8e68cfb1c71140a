from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketcast.llm import sharding
from basketcast.llm.sharding import permuted, shuffled_shards, usable_seed, with_row_numbers


@pytest.mark.parametrize("n", [0, 1, 2, 3, 7, 16, 17, 1000, 5003])
def test_shards_differ_by_one_row_at_most_and_slots_have_no_gaps(spark, n):
    df = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard_name"))
    rows = shuffled_shards(df, "doc_id", [], 16).collect()
    counts = Counter(r["shard"] for r in rows)
    assert len(rows) == n and {r["doc_id"] for r in rows} == set(range(n))
    assert all(counts[s] in (n // 16, n // 16 + 1) for s in range(16))
    for s, count in counts.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(count))
    again = shuffled_shards(df.repartition(3), "doc_id", [], 16).collect()
    assert sorted(again) == sorted(rows)


def test_the_order_is_shuffled(spark):
    df = spark.range(4000).withColumnRenamed("id", "doc_id")
    place = {r["doc_id"]: r["slot"] * 16 + r["shard"] for r in shuffled_shards(df, "doc_id", [], 16).collect()}
    steps = [abs(place[i + 1] - place[i]) for i in range(3999)]
    assert 1000 < sum(steps) / len(steps) < 1700  # a third of the range for a random order


def test_permutation_covers_its_grid_once(spark):
    assert spark.range(90).select(permuted(F.col("id"), 89, 3).alias("p")).distinct().count() == 90
    assert usable_seed(spark.range(1), 90, 4) == 4


def test_repeated_and_null_keys_get_numbers_of_their_own(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, None), (2, "")], "doc_id long, text string")
    numbered, total = with_row_numbers(df, "doc_id", ["text"])
    assert total == 5 and sorted(r["row_number"] for r in numbered.collect()) == list(range(5))


def test_groups_of_numbered_rows_stay_small(spark, monkeypatch):
    monkeypatch.setattr(sharding, "NUMBERING_GROUPS", 1)
    monkeypatch.setattr(sharding, "GROUP_ROWS", 20)
    numbered, total = with_row_numbers(spark.range(2000).withColumnRenamed("id", "doc_id"), "doc_id", [])
    assert total == 2000 and sorted(r["row_number"] for r in numbered.collect()) == list(range(2000))
    groups = numbered.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(100))).agg(F.max("row_number") - F.min("row_number") + 1, F.count("*"))
    rows = groups.collect()
    assert len(rows) == 100 and all(span == n for _, span, n in rows)
