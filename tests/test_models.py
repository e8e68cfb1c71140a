"""Ensemble training on a planted signal: held-out ranking quality and save/load round trip."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from basketcast.ml.ensemble import balanced_bags, fit_per_bag, gbt, importances, load_models, save_models, score

KEYS = ["target_date", "user_id", "item_id", "category_id"]


def _rows(spark, n: int, seed: int):
    """Made-up candidates: bought when the first input is high, with label noise."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        x = [rng.random() for _ in range(16)]
        p = 0.9 if x[0] > 0.8 else 0.02
        label = 1 if rng.random() < p else 0
        out.append((date(2026, 3, 30), i, 1000 + i, 7, label, x))
    return spark.createDataFrame(
        out, "target_date date, user_id bigint, item_id bigint, category_id bigint, label int, features array<double>"
    )


def _auc(scored) -> float:
    """Probability that a random positive scores lower (likelier) than a random negative."""
    rows = sorted((r["score"], r["label"]) for r in scored.select("score", "label").collect())
    pos = sum(1 for _, y in rows if y == 1)
    neg = len(rows) - pos
    seen_neg = 0
    wins = 0.0
    for _, y in reversed(rows):
        if y == 0:
            seen_neg += 1
        else:
            wins += seen_neg
    return wins / (pos * neg)


@pytest.fixture(scope="module")
def trained(spark):
    train = _rows(spark, 3000, seed=1)
    bags = balanced_bags(train, KEYS, bags=3, ratio=10, seed=5)
    models = fit_per_bag(bags, lambda b: gbt(17 + b), bags=3)
    return models


def test_held_out_ranking_finds_the_signal(spark, trained):
    held_out = _rows(spark, 2000, seed=2)
    scored = score(trained, held_out)
    assert scored.count() == 2000
    assert scored.agg(F.min("score"), F.max("score")).first()[0] >= 0.0
    assert _auc(scored) > 0.9


def test_saved_models_score_the_same(spark, trained):
    held_out = _rows(spark, 300, seed=3)
    path = os.path.join(tempfile.mkdtemp(prefix="models-"), "ensemble")
    paths = save_models(trained, path)
    before = score(trained, held_out, "a").select("user_id", "a")
    after = score(load_models(paths), held_out, "b").select("user_id", "b")
    joined = before.join(after, "user_id").collect()
    assert len(joined) == 300
    assert all(abs(r["a"] - r["b"]) < 1e-12 for r in joined)


def test_importances_name_the_planted_input(spark, trained):
    names = [f"x{i}" for i in range(16)]
    table = importances(spark, trained[0], names, list(range(100, 116)), floor=0.01)
    rows = sorted(table.collect(), key=lambda r: -r["importance"])
    assert rows[0]["name"] == "x0" and rows[0]["position"] == 100
    assert all(r["importance"] >= 0.01 for r in rows)
