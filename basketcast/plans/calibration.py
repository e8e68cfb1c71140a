"""Purchase probabilities from ensemble scores, and how well they hold on a later day."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.ml.ensemble import EmptyClassError, score
from basketcast.operators.registry import USER_ITEM_KEYS
from basketcast.plans.common import PREDICT_DAY, TRAIN_DAYS, ShopData
from basketcast.plans.prediction import fit_boosted_bags, materialised_rows
from basketcast.session import run_dir

log = logging.getLogger(__name__)

EARLIER_DAYS = (date(2026, 3, 27), date(2026, 3, 28))
RANGES = 10


def with_probability(fitted_on: DataFrame, scored: DataFrame) -> DataFrame:
    """`scored` with the share of label 1 that rows of such a score have in `fitted_on`, never rising with the score.

    Boosted scores are only a ranking; the antitonic regression gives them the level of real purchases.
    Rows of one score count as a single weighted point, since the regression holds all points of a range of scores in one task.
    """
    points = fitted_on.groupBy("score").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    calibration = IsotonicRegression(
        featuresCol="score", labelCol="label", weightCol="weight", predictionCol="probability", isotonic=False
    )
    model = calibration.fit(points)
    return model.transform(scored)


def reliability(rows: DataFrame, ranges: int = RANGES) -> DataFrame:
    """Per range of probability: rows, mean probability and the share bought."""
    at = F.least(F.floor(F.col("probability") * ranges), F.lit(ranges - 1)) / ranges
    return rows.groupBy(at.alias("from_probability")).agg(
        F.count("*").alias("rows"), F.avg("probability").alias("mean_probability"), F.avg("label").alias("share_bought")
    )


def calibrated_purchase_probability(
    spark: SparkSession, data_dir: str, train_days: Sequence[date] = EARLIER_DAYS, fit_days: Sequence[date] = TRAIN_DAYS,
    day: date = PREDICT_DAY, output_path: str | None = None,
) -> DataFrame:
    """Candidates of `day` with their label, ensemble score and purchase probability.

    The ensemble learns on train_days, the probabilities on fit_days, and the table stored beside the result compares them
    with the purchases of `day`. Without both classes to train on, scores and probabilities are null and the log names the reason.
    """
    data = ShopData.load(spark, data_dir, stage=True)
    rows = materialised_rows(spark, data, [*train_days, *fit_days, day])
    columns = [*USER_ITEM_KEYS, "label", "score", "probability"]
    fitting = F.col("target_date").isin(list(fit_days))
    nothing = F.lit(None).cast("double")
    try:
        models = fit_boosted_bags(rows, train_days)
        if rows.where(fitting).isEmpty():
            raise EmptyClassError("the days to fit probabilities on have no candidates")
    except EmptyClassError as reason:
        log.warning("no purchase probabilities for %s: %s", day, reason)
        return rows.where(F.col("target_date") == F.lit(day)).withColumns({"score": nothing, "probability": nothing}).select(*columns)
    path = output_path or run_dir(spark, "calibration")
    later = rows.where(~F.col("target_date").isin(list(train_days)))
    score(models, later).select(*USER_ITEM_KEYS, "label", "score").write.mode("overwrite").parquet(f"{path}/scores")
    scored = spark.read.parquet(f"{path}/scores")
    found = with_probability(scored.where(fitting), scored.where(F.col("target_date") == F.lit(day))).select(*columns)
    reliability(found).write.mode("overwrite").parquet(f"{path}/reliability")
    for r in spark.read.parquet(f"{path}/reliability").orderBy("from_probability").collect():  # at most RANGES rows
        log.info("probability from %.1f: %d rows, mean %.4f, bought %.4f", *r)
    return found
