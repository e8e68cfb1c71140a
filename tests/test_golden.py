"""Hand-worked golden log: every feature value in legacy and default mode.

The log below is made up for the test. Ids are numbers: users 1-3, items 11-14,
categories 101-102; the target day is 2014-12-19. It is fed through the raw line
parser, so the header, a row without hour and a broken row are dropped and a row
with an extra field is accepted, leaving 17 events.
"""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from basketcast.operators.candidates import candidate_rule
from basketcast.operators.features import (
    item_features,
    item_features_legacy,
    user_category_features,
    user_category_features_legacy,
    user_features,
    user_features_legacy,
    user_item_features,
    user_item_features_legacy,
)
from basketcast.operators.labels import distinct_labels, label_candidates, purchase_labels
from basketcast.operators.ranking import evaluate_top_k, top_k
from basketcast.operators.registry import ITEM_FEATURES, USER_CATEGORY_FEATURES, USER_FEATURES, USER_ITEM_FEATURES
from basketcast.operators.rollup import daily_rollup, with_targets
from basketcast.plans.candidates import labelled_vectors, merged_candidates
from basketcast.plans.common import ShopData
from basketcast.sources.lines import parse_lines, quarantine_lines

T = date(2014, 12, 19)

LOG = """user_id,item_id,behavior_type,user_geohash,item_category,time
1,11,1,,101,2014-12-18 23
1,11,1,,101,2014-12-18 23
1,11,1,,101,2014-11-27 09
1,11,1,,101,2014-12-12 00
1,11,3,,101,2014-12-16 10
1,11,4,,101,2014-12-16 11
1,11,1,,101,2014-12-16 20
1,11,2,,101,2014-12-17 08
1,11,4,,101,2014-12-19 00
1,11,4,,101,2014-12-19 05
1,13,3,,101,2014-12-18 12
1,14,4,,102,2014-12-11 23
2,11,1,,101,2014-12-19 09
2,12,1,,101,2014-12-05 10
2,12,1,,101,2014-12-05 11
2,12,4,,101,2014-12-15 10
3,12,1,,101,2014-12-17 10,extra
3,12,1,,101,2014-12-17
broken,row"""

UI_LEGACY = {
    (1, 11, 101): "2 100 2 1 0 2 1 3 0 7 1 3 3 4 4 1 5 3 5 1 1 22",
    (2, 11, 101): "100 100 0 0 0 0 0 0 0 0 0 100 0 0 0 100 0 0 0 0 0 0",
    (2, 12, 101): "100 100 0 0 0 0 0 0 1 1 1 4 0 1 2 4 2 2 2 0 0 11",
    (3, 12, 101): "100 100 1 0 0 0 1 0 0 1 0 100 1 1 1 2 1 1 1 0 0 1",
}
UC_LEGACY = {
    (1, 101): "2 1 2 1 1 3 1 3 0 8 1 3 3 4 4 1 5 3 0 0 1 1 5 1 2 22",
    (2, 101): "100 100 0 0 0 0 0 0 1 1 1 4 0 1 2 4 2 2 0 0 0 1 2 0 0 11",
    (3, 101): "100 100 1 0 0 0 1 0 0 1 0 100 1 1 1 2 1 1 0 0 0 0 1 0 0 1",
}
I_LEGACY = {
    (11,): "2 0 0 0 0 1 0 0 1 0 1 1 4 1 1 1 4 1 1 1 0.3333 1.0 0.0 0.0 0.0 0.0 1 1 0 1 2 1 1 0 0 0 4.0",
    (12,): "0 0 0 0 1 0 0 0 0 0 0 0 1 0 0 1 3 0 0 1 0.0 0.0 0.0 0.0 0.0 0.0 1 0 0 0 2 1 0 1 0 1 2.0",
}
U_LEGACY = {
    (1,): "4 1 2 1 4 1 2 2 0.25 1.0 0.5 0.5 1.0 1.0 3 3 4 5 1 6 3 0 1 1 2 0 1 0 3 1 2 1 3 2 1 2 0 0 3.3333",
    (2,): "0 0 0 1 2 0 0 1 0.0 0.0 0.0 0.5 0.0 0.0 4 0 1 2 4 2 2 0 0 1 0 0 0 0 0 0 0 0 2 1 0 0 0 1 1.5",
    (3,): "1 0 0 0 1 0 0 0 0.0 0.0 0.0 0.0 0.0 0.0 100 1 1 1 2 1 1 0 0 0 0 0 0 0 1 0 0 0 1 0 0 1 0 0 1.0",
}


@pytest.fixture(scope="module")
def golden(spark):
    rows = [("golden.csv", i + 1, line) for i, line in enumerate(LOG.split("\n"))]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    events = parse_lines(lines).drop("file_name", "line_no").cache()
    catalog = spark.createDataFrame([(11, None, 101), (12, "a", 101), (12, "b", 101)], "item_id bigint, item_geohash string, item_category bigint")
    items = catalog.select("item_id").distinct()
    categories = catalog.select(F.col("item_category").alias("category_id")).distinct()
    daily = daily_rollup(events)
    aged = with_targets(daily, T)
    return {"lines": lines, "events": events, "items": items, "categories": categories, "daily": daily, "aged": aged}


def _values(df, key_len, names):
    out = {}
    for row in df.collect():
        key = tuple(row[1 : 1 + key_len])
        out[key] = [row[n] for n in names]
    return out


def _expected(table):
    return {k: [float(x) if "." in x else int(x) for x in v.split()] for k, v in table.items()}


def test_parsing_keeps_17_events(golden):
    assert golden["events"].count() == 17
    reasons = {r["reason"] for r in quarantine_lines(golden["lines"]).collect()}
    assert reasons == {"header", "bad_time", "too_few_fields"}


def test_user_item_legacy(golden):
    g = golden
    got = _values(user_item_features_legacy(g["aged"], g["daily"], g["items"], T), 3, USER_ITEM_FEATURES)
    assert got == _expected(UI_LEGACY)


def test_user_category_legacy(golden):
    g = golden
    got = _values(user_category_features_legacy(g["aged"], g["daily"], g["categories"], T), 2, USER_CATEGORY_FEATURES)
    assert got == _expected(UC_LEGACY)


def test_item_legacy(golden):
    g = golden
    got = _values(item_features_legacy(g["aged"], g["daily"], g["items"], T), 1, ITEM_FEATURES)
    assert got == _expected(I_LEGACY)


def test_user_legacy(golden):
    g = golden
    got = _values(user_features_legacy(g["aged"], g["daily"], T), 1, USER_FEATURES)
    assert got == _expected(U_LEGACY)


def test_default_mode_differences(golden):
    g = golden
    ui = _values(user_item_features(g["aged"], g["items"]), 3, USER_ITEM_FEATURES)
    expected_ui = _expected(UI_LEGACY)
    del expected_ui[(2, 11, 101)]
    assert ui == expected_ui
    uc = _values(user_category_features(g["aged"], g["categories"]), 2, USER_CATEGORY_FEATURES)
    assert uc == _expected(UC_LEGACY)

    items = _values(item_features(g["aged"], g["items"]), 1, ITEM_FEATURES)
    i1 = dict(zip(ITEM_FEATURES, items[(11,)]))
    assert i1["i_users"] == 1 and i1["i_events_per_user"] == 8.0
    assert i1["i_cart_cvr_3d"] == 1.0
    assert (i1["i_click_cvr_14d"], i1["i_fav_cvr_14d"], i1["i_cart_cvr_14d"]) == (0.25, 1.0, 1.0)
    i2 = dict(zip(ITEM_FEATURES, items[(12,)]))
    assert i2["i_click_cvr_14d"] == 0.3333

    users = _values(user_features(g["aged"]), 1, USER_FEATURES)
    u2 = dict(zip(USER_FEATURES, users[(2,)]))
    assert u2["u_items"] == 1 and u2["u_events_per_item"] == 3.0
    legacy_u1 = dict(zip(USER_FEATURES, _expected(U_LEGACY)[(1,)]))
    assert dict(zip(USER_FEATURES, users[(1,)])) == legacy_u1


def test_candidates_labels_and_evaluation(spark, golden):
    g = golden
    cands = candidate_rule(user_item_features(g["aged"], g["items"]))
    assert {(r.user_id, r.item_id) for r in cands.collect()} == {(1, 11), (2, 12)}

    labels = purchase_labels(g["events"], g["items"])
    got = sorted((str(r.target_date), r.user_id, r.item_id) for r in labels.collect())
    assert got == [("2014-12-15", 2, 12), ("2014-12-16", 1, 11), ("2014-12-19", 1, 11), ("2014-12-19", 1, 11)]
    assert distinct_labels(labels).count() == 3

    labelled = {(r.user_id, r.item_id): r.label for r in label_candidates(cands, labels).collect()}
    assert labelled == {(1, 11): 1, (2, 12): 0}

    scores = cands.select("target_date", "user_id", "item_id", F.col("ui_last_cart_age_after_buy").cast("double").alias("score"))
    for k, precision, f1 in ((2, 0.5, 2 / 3), (400, 0.0025, 2 / 401)):
        m = evaluate_top_k(top_k(scores, k), distinct_labels(labels), k).first()
        assert (m.hits, m.truth) == (1, 1)
        assert m.precision == pytest.approx(precision)
        assert m.recall == 1.0
        assert m.f1 == pytest.approx(f1)


@pytest.fixture(scope="module")
def shop(spark, golden):
    g = golden
    return ShopData(spark, "", g["events"], None, g["items"], g["categories"], g["daily"], item_count=2)


def test_merged_row_with_all_features(shop):
    rows = {(r["user_id"], r["item_id"]): list(r)[4:] for r in merged_candidates(shop, T).collect()}
    assert set(rows) == {(1, 11), (2, 12)}
    # User and item, user and category, item, user. Without a look into the future, item 11 has one user.
    item = "2 0 0 0 0 1 0 0 1 0 1 1 4 1 1 1 4 1 1 1 0.3333 1.0 1.0 0.25 1.0 1.0 1 1 0 1 1 1 1 0 0 0 8.0"
    parts = [UI_LEGACY[(1, 11, 101)], UC_LEGACY[(1, 101)], item, U_LEGACY[(1,)]]
    want = [float(x) for x in " ".join(parts).split()]
    assert len(want) == 124 and [float(x) for x in rows[(1, 11)]] == want


def test_training_rows_of_two_days(shop):
    """The same pairs on two days, each with what was known before that day and its own label."""
    days = [date(2014, 12, 18), T]
    found = {(r["target_date"].day, r["user_id"], r["item_id"]): (r["label"], r["features"]) for r in labelled_vectors(shop, days).collect()}
    assert found == {
        (18, 1, 11): (0, [100, 0, 0, 1, 5, 2, 1, 3, 3, 1, 100, 1, 0, 0, 1, 1]),
        (18, 2, 12): (0, [100, 0, 0, 0, 1, 1, 3, 2, 2, 0, 100, 0, 1, 0, 0, 0]),
        (19, 1, 11): (1, [100, 2, 0, 2, 7, 3, 1, 3, 5, 1, 1, 3, 2, 0, 1, 1]),
        (19, 2, 12): (0, [100, 0, 0, 0, 1, 0, 4, 2, 2, 0, 100, 0, 0, 0, 0, 0]),
    }
