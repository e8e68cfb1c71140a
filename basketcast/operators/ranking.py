"""Ranking and evaluation of recommended pairs.

A pair logged under two categories is scored twice; it keeps its lower score
before ranking. The top K is taken overall, not per user, ordered by score, then
user, then item, so ties break deterministically. K is bounded, so the ranked
rows fit one task; for several days a per-day rank with a limit is pushed into
the window (WindowGroupLimit) instead of sorting all scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_pair_scores(scores: DataFrame) -> DataFrame:
    """One row per (target_date, user_id, item_id) with its lowest score."""
    return scores.groupBy("target_date", "user_id", "item_id").agg(F.min("score").alias("score"))


def top_k(pair_scores: DataFrame, k: int) -> DataFrame:
    """The K lowest-scoring pairs per target day, ranked 1..K."""
    w = Window.partitionBy("target_date").orderBy("score", "user_id", "item_id")
    return (
        pair_scores.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("target_date", "rank", "user_id", "item_id", "score")
    )


def top_k_of_day(pair_scores: DataFrame, k: int) -> DataFrame:
    """`top_k` for scores of a single target day: every task keeps its K best, whatever K is."""
    best = pair_scores.orderBy("score", "user_id", "item_id").limit(k)
    return top_k(best, k)


def prediction_hits(top: DataFrame, labels: DataFrame) -> DataFrame:
    """Ranked pairs that were bought on their target day."""
    return top.join(labels.select("target_date", "user_id", "item_id"), ["target_date", "user_id", "item_id"], "left_semi")


def evaluate_top_k(top: DataFrame, labels: DataFrame, k: int, days: DataFrame | None = None) -> DataFrame:
    """Per target day of `top`: hits, truth, precision (hits / k), recall and F1.

    Truth counts every distinct pair bought that day, candidate or not; K stays
    the precision divisor even when fewer pairs were ranked. `days` lists the
    evaluated days (default: the days present in `top`), so a day without
    candidates still gets its row.
    """
    truth_pairs = labels.select("target_date", "user_id", "item_id").distinct()
    if days is None:
        days = top.select("target_date").distinct()
    truth = truth_pairs.join(days, "target_date", "left_semi").groupBy("target_date").agg(
        F.count(F.lit(1)).alias("truth")
    )
    hits = prediction_hits(top, truth_pairs).groupBy("target_date").agg(F.count(F.lit(1)).alias("hits"))
    out = days.join(hits, "target_date", "left").join(truth, "target_date", "left").select(
        "target_date",
        F.lit(k).cast("int").alias("k"),
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce("truth", F.lit(0)).cast("bigint").alias("truth"),
    )
    return out.select(
        "*",
        (F.col("hits") / F.lit(float(k))).alias("precision"),
        F.when(F.col("truth") == 0, F.lit(0.0)).otherwise(F.col("hits") / F.col("truth")).alias("recall"),
        (F.col("hits") * 2.0 / (F.lit(k) + F.col("truth"))).alias("f1"),
    )
