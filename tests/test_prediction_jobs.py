"""The model jobs as a whole on a small made-up log in which a cart add foretells a purchase."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from basketcast.plans import model_comparison, nightly, prediction
from basketcast.plans.common import PREDICT_DAY
from basketcast.sources.actions import RAW_ACTIONS_SCHEMA

K = 40


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    """Made up for the test: pairs clicked twice a day; one in ten is put in the cart and bought the next day."""
    rng, rows = random.Random(5), []

    def add(user: int, item: int, code: str, day: date, hour: int) -> None:
        at = datetime(day.year, day.month, day.day, hour)
        rows.append((user, item, code, None, item % 5, f"{day} {hour:02}", at))

    for day in (date(2026, 3, 27) + timedelta(days=i) for i in range(6)):
        for user in range(200):
            item = rng.randrange(30)
            add(user, item, "1", day, 9)
            add(user, item, "1", day, 10)
            if rng.random() < 0.1:
                add(user, item, "3", day, 20)
                add(user, item, "4", day + timedelta(days=1), 8)
    folder = str(tmp_path_factory.mktemp("shop"))
    spark.createDataFrame(rows, RAW_ACTIONS_SCHEMA).write.parquet(f"{folder}/user_actions.parquet")
    items = spark.range(30).select(F.col("id").alias("item_id"), F.lit(None).cast("string").alias("item_geohash"), (F.col("id") % 5).alias("item_category"))
    items.write.parquet(f"{folder}/item_catalog.parquet")
    return folder


def test_bags_hold_all_positives_and_ten_negatives_each(spark, shop):
    bags = prediction.balanced_negative_bags(spark, shop).groupBy("bag").agg(F.count_if(F.col("label") == 1).alias("p"), F.count("*").alias("n")).collect()
    assert len(bags) == 3 and len({(b.p, b.n) for b in bags}) == 1
    assert 0 < bags[0].p and bags[0].n <= 11 * bags[0].p


def test_ranking_finds_the_planted_purchases(spark, shop, tmp_path):
    top = prediction.next_day_purchase_prediction(spark, shop, k=K, output_path=str(tmp_path)).collect()
    assert sorted(r["rank"] for r in top) == list(range(1, K + 1))
    metrics = spark.read.parquet(f"{tmp_path}/metrics").first()
    assert metrics["hits"] >= 0.7 * metrics["truth"] > 0
    lines = [r["value"] for r in spark.read.text(f"{tmp_path}/submission").collect()]
    ranked = sorted(top, key=lambda r: r["rank"])
    assert lines == ["user_id,item_id", *(f"{r['user_id']},{r['item_id']}" for r in ranked)]


def test_saved_models_are_used_without_training(spark, shop, tmp_path, monkeypatch):
    scores = prediction.persist_and_reload_models(spark, shop, models_path=str(tmp_path))
    assert scores.where("abs(score_before - score_after) > 1e-12").isEmpty()
    monkeypatch.setattr(prediction, "fit_per_bag", None)
    assert prediction.daily_submission_from_saved_models(spark, shop, str(tmp_path), k=K).count() == K


def test_forest_ranks_buyers_first(spark, shop):
    bought = prediction.ShopData.load(spark, shop).bought_pairs().where(F.col("target_date") == F.lit(PREDICT_DAY))
    scores = prediction.train_forest_ensemble(spark, shop).join(bought.withColumn("b", F.lit(1)), ["target_date", "user_id", "item_id"], "left")
    mean = {r["b"]: r["s"] for r in scores.groupBy("b").agg(F.avg("score").alias("s")).collect()}
    assert mean[1] < mean[None]


def test_nights_store_and_reuse_days(spark, shop, tmp_path):
    path = str(tmp_path)
    ranked = nightly.nightly_prediction_cycle(spark, shop, date(2026, 3, 31), date(2026, 4, 1), K, path)
    assert {(r["target_date"], r["count"]) for r in ranked.groupBy("target_date").count().collect()} == {
        (date(2026, 3, 31), K), (date(2026, 4, 1), K)
    }
    metrics = spark.read.parquet(f"{path}/metrics").collect()
    assert len(metrics) == 2
    assert all(m["hits"] >= 0.6 * m["truth"] for m in metrics)


def test_a_night_without_buyers_has_no_rows(spark, shop, tmp_path):
    early = date(2026, 3, 28)  # no history two days before it
    assert nightly.nightly_prediction_cycle(spark, shop, early, early, K, str(tmp_path)).count() == 0


def test_settings_are_compared_on_the_same_bags(spark, shop):
    settings = [model_comparison.Setting("boosted", 5, boosted=True), *model_comparison.SETTINGS[1:3]]
    rows = {r["setting"]: r for r in model_comparison.compare_classifier_settings(spark, shop, k=K, settings=settings).collect()}
    assert list(rows) == ["boosted", "forest", "forest_positive_2"]
    for row in rows.values():
        assert row["hits"] >= 0.6 * row["truth"] > 0
        assert row["precision"] == pytest.approx(row["hits"] / K, abs=1e-4)


def test_a_penalty_that_keeps_nothing_stops_only_the_settings_that_select(spark, shop, caplog):
    settings = [model_comparison.SETTINGS[1], model_comparison.SETTINGS[2]]
    compared = model_comparison.compare_classifier_settings(spark, shop, k=K, settings=settings, l1_penalty=100.0).collect()
    assert [r["hits"] is None for r in compared] == [False, True]
    assert "penalty" in caplog.text


def test_each_day_is_evaluated_even_without_a_model(spark, shop):
    days = prediction.walk_forward_evaluation(spark, shop, date(2026, 3, 28), date(2026, 3, 30), k=K).orderBy("target_date").collect()
    # The log starts on 27 March, so no day before 28 March has candidates to learn from.
    assert [d["hits"] > 0 for d in days] == [False, True, True]


def test_selected_features_rank_buyers_first(spark, shop):
    bought = prediction.ShopData.load(spark, shop).bought_pairs().where(F.col("target_date") == F.lit(PREDICT_DAY))
    scores = prediction.train_l1_selected_classifier(spark, shop)
    buyers = scores.join(bought, ["target_date", "user_id", "item_id"], "left_semi")
    assert buyers.agg(F.avg("score")).first()[0] < scores.agg(F.avg("score")).first()[0]


def test_selection_and_fitting_share_rows_dealt_out_once(spark, shop, monkeypatch):
    spread, passed, sizes = prediction.spread, spark.sparkContext.accumulator(0), []

    def counted(df, rows):
        def passing(batches):
            for batch in batches:
                passed.add(len(batch))
                yield batch

        sizes.append(rows)
        return spread(df.mapInPandas(passing, df.schema), rows)

    monkeypatch.setattr(prediction, "spread", counted)
    prediction.train_l1_selected_classifier(spark, shop)
    assert [passed.value] == sizes
