"""Compare classifier settings on the same training bags, to choose model, tree count and class weights."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.ml.ensemble import EmptyClassError, fit_per_bag, forest, gbt, weighted
from basketcast.operators.ranking import evaluate_top_k
from basketcast.operators.registry import MERGED_FEATURES, MODEL_INPUTS
from basketcast.plans.common import PREDICT_DAY, TOP_K, TRAIN_DAYS, ShopData
from basketcast.plans.prediction import BAGS, L1_PENALTY, SEED, NoFeatureKept, features_kept_by_l1, materialised_rows, rank_day, stored_bags

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Setting:
    """Boosted trees, or a forest with weights for labels 0 and 1.

    A setting learns from the 16 model inputs, or from those of all features
    that an L1 penalty keeps.
    """

    name: str
    trees: int
    boosted: bool = False
    inputs_per_split: int = 10
    weights: tuple[float, float] = (1.0, 1.0)
    l1_selection: bool = False


SETTINGS = (
    Setting("boosted", 50, boosted=True),
    Setting("forest", 20),
    Setting("forest_positive_2", 20, inputs_per_split=30, weights=(1.0, 2.0), l1_selection=True),
    Setting("forest_negative_5", 100, inputs_per_split=30, weights=(5.0, 1.0), l1_selection=True),
)


def _only(rows: DataFrame, positions: list[int]) -> DataFrame:
    return rows.withColumn("features", F.array(*[F.col("features")[i] for i in positions]))


def _fit(bags: DataFrame, setting: Setting, inputs: int) -> list:
    if setting.boosted:
        return fit_per_bag(bags, lambda b: gbt(SEED + b, setting.trees), bags=BAGS)
    per_split = min(setting.inputs_per_split, inputs)
    return fit_per_bag(weighted(bags, *setting.weights), lambda b: forest(1, setting.trees, per_split), bags=BAGS)


def compare_classifier_settings(
    spark: SparkSession,
    data_dir: str,
    train_days: Sequence[date] = TRAIN_DAYS,
    day: date = PREDICT_DAY,
    k: int = TOP_K,
    settings: Sequence[Setting] = SETTINGS,
    l1_penalty: float = L1_PENALTY,
) -> DataFrame:
    """One row per setting: how many of its top K pairs of `day` were bought.

    A setting that cannot be trained, because a class is empty or the penalty keeps no
    feature, has no hits and rates; the log names the reason.
    """
    data = ShopData.load(spark, data_dir, stage=True)
    rows = materialised_rows(spark, data, [*train_days, day], MERGED_FEATURES)
    labels = data.bought_pairs().where(F.col("target_date") == F.lit(day))
    days = spark.createDataFrame([(day,)], "target_date date")
    truth, results = labels.count(), []
    inputs: dict[bool, list[int]] = {False: [MERGED_FEATURES.index(name) for name in MODEL_INPUTS], True: []}
    try:
        bags = stored_bags(rows, train_days)
        if any(s.l1_selection for s in settings):
            inputs[True] = features_kept_by_l1(bags, l1_penalty)
    except EmptyClassError as missing:
        log.warning("no setting can be trained: %s", missing)
        inputs[False] = []
    except NoFeatureKept as missing:
        log.warning("settings with selected features cannot be trained: %s", missing)
    for setting in settings:
        used, measured = inputs[setting.l1_selection], (None,) * 4
        if used:
            models = _fit(_only(bags, used), setting, len(used))
            row = evaluate_top_k(rank_day(models, _only(rows, used), day, k), labels, k, days=days).first()
            measured = row["hits"], row["precision"], row["recall"], row["f1"]
        results.append((setting.name, setting.trees, truth, *measured))
    return spark.createDataFrame(
        results, "setting string, trees int, truth long, hits long, precision double, recall double, f1 double"
    )
