"""Bags, ranking, timelines and stored snapshots on rows the tests build."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from basketcast.ml.ensemble import EmptyClassError, balanced_bags
from basketcast.operators.candidates import candidate_rule, with_candidate_targets
from basketcast.operators.features import user_category_features, user_item_features
from basketcast.operators.ranking import best_pair_scores, evaluate_top_k, top_k
from basketcast.operators import rollup
from basketcast.operators.rollup import USER_CATEGORY_CLUSTER, summed_by_day, with_targets, with_wanted_targets
from basketcast.operators.timelines import build_timelines
from basketcast.plans import common
from basketcast.plans.preprocess import merge_late_rows, read_timelines, store_timeline_dates
from basketcast.session import run_dir
from basketcast.sources.timeline_text import pack_timelines, unpack_timelines

KEYS = ["target_date", "user_id", "item_id", "category_id"]


def _train(spark, positives, negatives):
    day = date(2026, 3, 1)
    rows = [(day, i, i % 97, i % 5, 1 if i < positives else 0) for i in range(positives + negatives)]
    return spark.createDataFrame(rows, "target_date date, user_id long, item_id long, category_id long, label int")


@pytest.mark.parametrize("positives,negatives", [(40, 5000), (7, 23), (300, 2999)])
def test_bags_have_exact_sizes(spark, positives, negatives):
    bags = balanced_bags(_train(spark, positives, negatives), KEYS, bags=3, ratio=10, seed=5).cache()
    want = min(10 * positives, negatives)
    sizes = {(r.bag, r.label): r["count"] for r in bags.groupBy("bag", "label").count().collect()}
    for b in range(3):
        assert sizes[(b, 1)] == positives
        assert sizes[(b, 0)] == want
    # No row twice within a bag, and a fixed seed gives the same bags.
    assert bags.select("bag", *KEYS).distinct().count() == bags.count()
    again = balanced_bags(_train(spark, positives, negatives), KEYS, bags=3, ratio=10, seed=5)
    assert again.exceptAll(bags).count() == 0


def test_bags_differ_between_bags(spark):
    bags = balanced_bags(_train(spark, 40, 5000), KEYS, bags=3, ratio=10, seed=5)
    neg = bags.where("label = 0")
    b0 = neg.where("bag = 0").select(*KEYS)
    b1 = neg.where("bag = 1").select(*KEYS)
    assert b0.exceptAll(b1).count() > 0


def test_bags_refuse_an_empty_class(spark):
    with pytest.raises(EmptyClassError):
        balanced_bags(_train(spark, 0, 50), KEYS)
    with pytest.raises(EmptyClassError):
        balanced_bags(_train(spark, 5, 0), KEYS)


def test_top_k_ties_and_two_categories(spark):
    d = date(2026, 3, 31)
    scores = spark.createDataFrame(
        [(d, 2, 5, 1.0), (d, 1, 9, 1.0), (d, 1, 3, 1.0), (d, 3, 3, 0.5), (d, 3, 3, 2.5), (d, 4, 1, 2.0)],
        "target_date date, user_id long, item_id long, score double",
    )
    top = top_k(best_pair_scores(scores), 3).orderBy("rank").collect()
    assert [(r.rank, r.user_id, r.item_id, r.score) for r in top] == [(1, 3, 3, 0.5), (2, 1, 3, 1.0), (3, 1, 9, 1.0)]
    labels = spark.createDataFrame([(d, 1, 9), (d, 7, 7), (d, 7, 7)], "target_date date, user_id long, item_id long")
    m = evaluate_top_k(top_k(best_pair_scores(scores), 400), labels, 400).first()
    assert (m.hits, m.truth, m.precision, m.recall) == (1, 2, 1 / 400, 0.5)


def _events(spark, rows):
    return spark.createDataFrame(
        [(u, i, c, b, ts, ts.date()) for u, i, c, b, ts in rows],
        "user_id long, item_id long, category_id long, behavior int, ts timestamp_ntz, event_date date",
    )


EVENTS = [
    (1, 10, 7, 1, datetime(2026, 3, 30, 9)),
    (1, 10, 7, 1, datetime(2026, 3, 30, 9)),
    (1, 10, 7, 4, datetime(2026, 3, 30, 9)),
    (1, 10, 7, 3, datetime(2026, 3, 29, 23)),
    (1, 10, 7, 2, datetime(2026, 4, 1, 8)),
    (1, 10, 8, 1, datetime(2026, 4, 1, 8)),
    (2, 11, 7, 1, datetime(2026, 4, 2, 1)),
]


def test_timelines_order_and_text_round_trip(spark):
    events = _events(spark, EVENTS)
    tl = {(r.user_id, r.item_id, r.category_id): r for r in build_timelines(events).collect()}
    first = tl[(1, 10, 7)]
    assert [(e.ts, e.behavior) for e in first.events] == [
        (datetime(2026, 3, 29, 23), 3),
        (datetime(2026, 3, 30, 9), 1),
        (datetime(2026, 3, 30, 9), 1),
        (datetime(2026, 3, 30, 9), 4),
        (datetime(2026, 4, 1, 8), 2),
    ]
    assert first.n_events == 5 and first.first_ts == datetime(2026, 3, 29, 23)
    packed = pack_timelines(build_timelines(events))
    lines = {r.line for r in packed.collect()}
    assert "1 10 7\t2026-03-29-23,3 2026-03-30-09,1 2026-03-30-09,1 2026-03-30-09,4 2026-04-01-08,2" in lines
    back = unpack_timelines(packed.withColumnRenamed("line", "value"))
    plain = events.select("user_id", "item_id", "category_id", "ts", "behavior")
    assert back.exceptAll(plain).count() == 0
    assert plain.exceptAll(back).count() == 0


def test_merging_any_day_again_or_late_rows_equals_a_rebuild(spark):
    events = _events(spark, EVENTS)
    path = run_dir(spark, "timelines_test")
    full = build_timelines(events)

    def assert_complete() -> None:
        merged = read_timelines(spark, path)
        assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0

    days = sorted(r[0] for r in events.select("event_date").distinct().collect())
    for day in [*days, days[0], days[-2]]:
        store_timeline_dates(events.where(F.col("event_date") == day), path)
    assert_complete()
    first = events.where(F.col("event_date") == days[0])
    store_timeline_dates(first.limit(1), path)  # the other rows of that day have yet to arrive
    merge_late_rows(events, first, path)
    assert_complete()


def test_partitions_follow_the_rows(spark, monkeypatch):
    """A longer log makes more tasks, not larger ones, also for a single target day."""
    monkeypatch.setattr(common, "TASK_ROWS", 50)
    day = date(2026, 3, 1)
    daily = spark.range(400).selectExpr(
        "id AS user_id", "id % 9 AS item_id", "id % 3 AS category_id", "date'2026-02-20' AS event_date", "1 AS n", "1 AS b1", "0 AS b2", "0 AS b3", "0 AS b4"
    )
    data = common.ShopData(spark, "", daily, daily, daily, daily, daily)
    assert data.partitions() == 9 and data.partitions(5) == 41
    aged = with_targets(daily, day, cluster_by=USER_CATEGORY_CLUSTER, partitions=data.partitions())
    assert aged.rdd.getNumPartitions() == 9 and aged.count() == 400
    wanted = spark.range(100).selectExpr("id AS user_id", "id % 3 AS category_id", "date'2026-03-01' AS target_date")
    some = with_wanted_targets(daily, F.broadcast(wanted), USER_CATEGORY_CLUSTER, partitions=41)
    assert some.rdd.getNumPartitions() == 41 and some.count() == 100


def test_a_longer_log_is_rolled_up_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(rollup, "TASK_ROWS", 10)
    events = spark.range(400).selectExpr(
        "id % 90 AS user_id", "id % 7 AS item_id", "id % 2 AS category_id", "3 AS behavior",
        "date_add(DATE'2026-03-02', CAST(id % 3 AS INT)) AS event_date",
    )
    found = rollup.bounded_rollup(events)
    assert found.rdd.getNumPartitions() == 41
    assert sorted(found.collect()) == sorted(rollup.daily_rollup(events).collect())


def _daily(spark):
    """Pairs with up to three active days, of one to three events each."""
    rows = []
    for pair in range(300):
        for k in range(1 + pair % 3):
            n = 1 + (pair // 3 + k) % 3 // (1 + pair % 2)
            day = date(2026, 3, 1) + timedelta(days=(pair * 7 + k * 5) % 20)
            rows.append((pair % 40, pair, pair % 4, day, n, n - n // 2, 0, n // 2, pair % 5 // 4))
    return spark.createDataFrame(
        rows, "user_id long, item_id long, category_id long, event_date date, n long, b1 long, b2 long, b3 long, b4 long"
    )


@pytest.mark.parametrize("days", [[date(2026, 3, 21)], [date(2026, 3, d) for d in (5, 9, 10, 16)]])
def test_pairs_ruled_out_early_are_no_candidates(spark, days):
    daily = _daily(spark)
    items = daily.select("item_id").distinct()
    aged, possible = with_targets(daily, days), with_candidate_targets(daily, days, 3)
    want = candidate_rule(user_item_features(aged, items))
    got = candidate_rule(user_item_features(possible, items))
    assert sorted(got.collect()) == sorted(want.collect()) and want.count() > 0
    assert possible.count() < aged.count()
    never_busy = daily.groupBy("item_id").agg(F.max("n").alias("most")).where("most < 2")
    assert never_busy.count() > 0 and possible.join(never_busy, "item_id").count() == 0


def test_category_features_from_days_summed_first(spark):
    daily, days = _daily(spark), [date(2026, 3, 9), date(2026, 3, 16)]
    categories = daily.select("category_id").where("category_id < 3").distinct()
    want = user_category_features(with_targets(daily, days), categories)
    summed = with_targets(summed_by_day(daily, USER_CATEGORY_CLUSTER), days)
    assert summed.count() < with_targets(daily, days).count()
    assert sorted(user_category_features(summed, categories, summed=True).collect()) == sorted(want.collect())
