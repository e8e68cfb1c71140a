"""The prediction job as it runs night after night on stored candidates.

Under one folder, each day has its candidates with their model inputs, its labels, its
ranking, its metrics and its submission file. A night adds its own day and reads the two
before it, so features of a day are computed once. Running a night again replaces what
that night wrote.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.ml.ensemble import EmptyClassError
from basketcast.operators.candidates import feature_array
from basketcast.operators.labels import label_candidates
from basketcast.operators.registry import USER_ITEM_KEYS
from basketcast.plans.candidates import day_range, merged_candidates
from basketcast.plans.common import NEXT_DAY, PREDICT_DAY, TOP_K, ShopData
from basketcast.plans.prediction import fit_boosted_bags, rank_day, report_day
from basketcast.session import run_dir
from basketcast.sources.submission import write_submission

log = logging.getLogger(__name__)

CANDIDATES = "user_id long, item_id long, category_id long, features array<double>"
LABELS = "user_id long, item_id long"
RANKED = "rank int, user_id long, item_id long, score double"


def _write_day(df: DataFrame, path: str, table: str, day: date) -> None:
    df.drop("target_date").write.mode("overwrite").parquet(f"{path}/{table}/target_date={day}")


def _read_days(spark: SparkSession, path: str, table: str, schema: str, days: Sequence[date]) -> DataFrame:
    folders = [f"{path}/{table}/target_date={day}" for day in days]
    return spark.read.schema(f"{schema}, target_date date").option("basePath", f"{path}/{table}").parquet(*folders)


def store_candidates(data: ShopData, day: date, path: str) -> None:
    """Store the candidates of a day with their model inputs."""
    merged = merged_candidates(data, day, with_user=False)
    _write_day(merged.select(*USER_ITEM_KEYS, feature_array().alias("features")), path, "candidates", day)


def store_labels(data: ShopData, day: date, path: str) -> None:
    """Store the pairs bought on a day."""
    _write_day(data.bought_pairs().where(F.col("target_date") == F.lit(day)), path, "labels", day)


def run_night(data: ShopData, night: date, path: str, k: int = TOP_K) -> None:
    """Store the night's candidates, train on the two stored days before it, rank and export.

    Metrics are written once the night's purchases are in the log. A night whose
    training days lack buyers or non-buyers has an empty ranking.
    """
    spark, train_days = data.spark, [night - timedelta(days=2), night - timedelta(days=1)]
    store_candidates(data, night, path)
    store_labels(data, train_days[-1], path)
    candidates = _read_days(spark, path, "candidates", CANDIDATES, [*train_days, night])
    labels = _read_days(spark, path, "labels", LABELS, train_days)
    try:
        models = fit_boosted_bags(label_candidates(candidates, labels), train_days)
    except EmptyClassError as missing:
        log.warning("no model for %s: %s", night, missing)
        _write_day(spark.createDataFrame([], RANKED), path, "ranked", night)
        return
    _write_day(rank_day(models, candidates, night, k), path, "ranked", night)
    top = _read_days(spark, path, "ranked", RANKED, [night])
    write_submission(top, f"{path}/submission/{night}")
    if not data.bought_pairs().where(F.col("target_date") == F.lit(night)).isEmpty():
        _write_day(report_day(spark, top, data, night, k), path, "metrics", night)


def nightly_prediction_cycle(
    spark: SparkSession,
    data_dir: str,
    first: date = PREDICT_DAY,
    last: date = NEXT_DAY,
    k: int = TOP_K,
    output_path: str | None = None,
) -> DataFrame:
    """The top K pairs of every night of a range, each trained on the two days before it."""
    path = output_path or run_dir(spark, "nightly")
    data = ShopData.load(spark, data_dir, stage=True)
    for day in (first - timedelta(days=2), first - timedelta(days=1)):
        store_candidates(data, day, path)
    store_labels(data, first - timedelta(days=2), path)
    nights = day_range(first, last)
    for night in nights:
        run_night(data, night, path, k)
    return _read_days(spark, path, "ranked", RANKED, nights).select("target_date", "rank", "user_id", "item_id")
