"""Ranking jobs: top K, hits, evaluation and the submission file.

Without a trained model, the ranking uses a transparent stand-in score: the
user-item feature `ui_last_cart_age_after_buy` (a recent cart add after the last
purchase ranks first). The model-based jobs in `plans.prediction` rank with the
ensemble's scores through the same operators.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators.ranking import best_pair_scores, evaluate_top_k as evaluate, prediction_hits as hits_of, top_k
from basketcast.plans.candidates import merged_candidates
from basketcast.plans.common import PREDICT_DAY, TOP_K, ShopData
from basketcast.session import run_dir
from basketcast.sources.submission import read_submission_lines, write_submission


def stand_in_top_k(data: ShopData, day: date, k: int) -> DataFrame:
    merged = merged_candidates(data, day, with_user=False)
    scores = merged.select(
        "target_date", "user_id", "item_id", F.col("ui_last_cart_age_after_buy").cast("double").alias("score")
    )
    return top_k(best_pair_scores(scores), k)


def top_k_scores(spark: SparkSession, data_dir: str, day: date = PREDICT_DAY, k: int = TOP_K) -> DataFrame:
    """The K best pairs overall with rank and score, ties by user then item."""
    data = ShopData.load(spark, data_dir, stage=True)
    return stand_in_top_k(data, day, k).select("rank", "user_id", "item_id", "score")


def prediction_hits(spark: SparkSession, data_dir: str, day: date = PREDICT_DAY, k: int = TOP_K) -> DataFrame:
    """Ranked pairs that were bought on the predicted day."""
    data = ShopData.load(spark, data_dir, stage=True)
    return hits_of(stand_in_top_k(data, day, k), data.bought_pairs()).select("rank", "user_id", "item_id")


def evaluate_top_k(spark: SparkSession, data_dir: str, day: date = PREDICT_DAY, k: int = TOP_K) -> DataFrame:
    """Hits, truth, precision, recall and F1 of the top K against the day's purchases."""
    data = ShopData.load(spark, data_dir, stage=True)
    days = spark.createDataFrame([(day,)], "target_date date")
    return evaluate(stand_in_top_k(data, day, k), data.bought_pairs(), k, days=days)


def export_submission(
    spark: SparkSession, data_dir: str, day: date = PREDICT_DAY, k: int = TOP_K, output_path: str | None = None
) -> DataFrame:
    """Write the ranked pairs as a one-file CSV with a header; return its lines in order."""
    data = ShopData.load(spark, data_dir, stage=True)
    path = output_path or run_dir(spark, "submission")
    write_submission(stand_in_top_k(data, day, k), path)
    return read_submission_lines(spark, path)
