"""Probabilities keep their promises on scores made up for the test and on the shop's log."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import functions as F

from basketcast.plans.calibration import calibrated_purchase_probability, reliability, with_probability
from basketcast.plans.candidates import labelled_candidates
from tests.conftest import data_dir


def test_probability_follows_the_share_bought(spark):
    rng = random.Random(3)
    scores = [round(rng.random() * 3, 2) for _ in range(3000)]  # many equal scores
    rows = [(s, int(rng.random() < (3 - s) / 6)) for s in scores]
    table = spark.createDataFrame(rows, "score double, label int").repartition(4)
    found = with_probability(table, table).orderBy("score").collect()
    values = [r["probability"] for r in found]
    assert values == sorted(values, reverse=True) and 0 <= values[-1] and values[0] <= 1
    assert sum(values) == pytest.approx(sum(label for _, label in rows))
    assert len({(r["score"], r["probability"]) for r in found}) == len(set(scores))
    assert all(abs(r["probability"] - (3 - r["score"]) / 6) < 0.25 for r in found)
    ranges = reliability(with_probability(table, table)).collect()
    assert sum(r["rows"] for r in ranges) == len(rows)
    assert all(r["mean_probability"] == pytest.approx(r["share_bought"], abs=0.1) for r in ranges if r["rows"] > 200)


def test_regression_holds_each_score_once(spark, monkeypatch):
    held, fit = [], IsotonicRegression.fit
    monkeypatch.setattr(IsotonicRegression, "fit", lambda self, points: held.append(points.count()) or fit(self, points))
    table = spark.range(1000).selectExpr("id % 4 / 2 AS score", "int(id % 4 < id % 5) AS label")
    found = {r["score"]: r["probability"] for r in with_probability(table, table).distinct().collect()}
    assert held == [4]
    assert found == pytest.approx({0.0: 0.8, 0.5: 0.6, 1.0: 0.4, 1.5: 0.2})


def test_whole_job(spark, tmp_path):
    path = data_dir("sf0.01")
    found = calibrated_purchase_probability(spark, path, output_path=str(tmp_path / "out"))
    keys = ["target_date", "user_id", "item_id", "category_id", "label"]
    assert sorted(found.select(keys).collect()) == sorted(labelled_candidates(spark, path).select(keys).collect())
    assert found.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1 OR score NOT BETWEEN 0 AND 3").count() == 0
    stored = spark.read.parquet(str(tmp_path / "out" / "reliability"))
    assert stored.agg(F.sum("rows")).first()[0] == found.count()


def test_no_purchases_to_learn_from(spark):
    before_the_log = (date(2026, 1, 1), date(2026, 1, 2))
    found = calibrated_purchase_probability(spark, data_dir("sf0.001"), train_days=before_the_log)
    assert found.count() > 0 and found.where("score IS NOT NULL OR probability IS NOT NULL").count() == 0
