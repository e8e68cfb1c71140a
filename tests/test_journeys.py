"""Jobs that follow users, on hand-worked logs made up for the test and against event-level SQL."""

from __future__ import annotations

from datetime import date, datetime
from itertools import product

import pytest

from basketcast.operators import journeys
from basketcast.plans import journeys as jobs
from basketcast.plans import journeys_sql as ref
from tests.conftest import data_dir, duck
from tests.helpers import assert_same

SCHEMA = "user_id long, item_id long, category_id long, behavior int, ts timestamp_ntz, event_date date"


def hour(day: int, h: int) -> datetime:
    return datetime(2026, 3, day, h)


@pytest.fixture
def log(spark):
    def make(*rows):
        full = [(u, i, c, b, hour(d, h), date(2026, 3, d)) for u, i, c, b, d, h in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3)

    return make


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_latest_cart_up_to_the_purchase_hour(log):
    events = log((1, 5, 8, 3, 2, 9), (1, 5, 9, 3, 3, 10), (1, 5, 8, 4, 3, 10), (1, 5, 8, 4, 3, 10), (1, 5, 8, 4, 2, 8),
                 (1, 5, 8, 4, 4, 12), (1, 5, 8, 3, 4, 13), (2, 5, 8, 4, 4, 12), (1, 5, 8, 1, 4, 11))
    assert rows(journeys.last_cart_before_purchase(events)) == sorted([
        (1, 5, 8, hour(2, 8), None, None),
        (1, 5, 8, hour(3, 10), hour(3, 10), 0), (1, 5, 8, hour(3, 10), hour(3, 10), 0),
        (1, 5, 8, hour(4, 12), hour(3, 10), 26), (2, 5, 8, hour(4, 12), None, None),
    ], key=repr)


def test_funnel_only_counts_steps_in_order(log):
    events = log(
        (1, 5, 8, 4, 2, 1), (1, 5, 8, 1, 2, 2), (1, 5, 8, 1, 2, 2), (1, 5, 8, 4, 2, 3), (1, 5, 8, 2, 2, 4), (1, 5, 8, 3, 2, 5),
        (1, 5, 8, 4, 2, 6), (1, 5, 8, 4, 2, 6), (1, 5, 8, 2, 2, 7), (1, 5, 8, 1, 2, 8), (2, 5, 8, 1, 2, 1), (2, 5, 8, 3, 2, 1),
        (2, 5, 7, 9, 2, 1),
    )
    assert rows(journeys.ordered_funnel(events)) == [(7, 0, 0, 0, 0), (8, 3, 2, 1, 4)]


def test_sessions_end_with_a_pause_of_two_hours(log):
    events = log((1, 5, 8, 1, 2, 23), (1, 5, 9, 1, 2, 23), (1, 6, 8, 3, 3, 0), (1, 6, 8, 7, 3, 2), (1, 5, 8, 4, 3, 3), (2, 5, 8, 2, 3, 1))
    assert rows(journeys.sessions(events)) == [
        (1, hour(2, 23), hour(3, 0), 3, 2, 0, 1, 0, 2), (1, hour(3, 2), hour(3, 3), 2, 0, 0, 0, 1, 2),
        (2, hour(3, 1), hour(3, 1), 1, 0, 1, 0, 0, 1),
    ]


def test_survival_counts_open_carts_as_censored(log):
    events = log(
        (1, 5, 8, 3, 2, 9), (1, 5, 8, 4, 2, 8), (1, 5, 8, 4, 3, 1),  # bought after one day; an earlier purchase doesn't count
        (2, 5, 8, 3, 2, 9), (2, 5, 9, 4, 2, 9),  # bought at once
        (3, 5, 8, 3, 9, 9), (4, 5, 8, 3, 10, 9), (4, 5, 8, 4, 11, 9),  # open on the last day; the purchase is later
        (5, 5, 8, 4, 3, 9),
    )
    found = rows(journeys.cart_survival(events, date(2026, 3, 2), date(2026, 3, 10)))
    assert found == [(0, 4, 1, 1, 0.75), (1, 2, 1, 1, 0.375)]


def contains(days, path):
    at = 0
    for codes in path:
        while at < len(days) and not codes <= days[at]:
            at += 1
        if at == len(days):
            return False
        at += 1
    return True


def test_paths_match_a_plain_search(log):
    events = log(
        (1, 5, 8, 1, 2, 9), (1, 5, 8, 3, 2, 10), (1, 5, 8, 4, 4, 9), (1, 5, 8, 2, 4, 20), (1, 5, 8, 1, 5, 9),
        (2, 5, 8, 1, 2, 9), (2, 5, 8, 7, 3, 9), (2, 5, 8, 1, 3, 9), (2, 5, 8, 4, 3, 9), (3, 5, 8, 1, 2, 9), (4, 5, 8, 4, 2, 9),
    )
    sequences = [[{1, 3}, {2, 4}], [{1}, {1, 4}], [{4}]]
    sets = [{c for c in (1, 2, 3, 4) if bits >> c & 1} for bits in range(2, 32, 2)]
    want = {}
    for length in (1, 2, 3):
        for path in product(sets, repeat=length):
            n = sum(contains(s, path) for s in sequences)
            if n >= 2 and any(4 in codes for codes in path):
                want[">".join("".join(map(str, sorted(codes))) for codes in path)] = n
    found = journeys.paths_to_purchase(events, percent=34).collect()
    assert {r["path"]: r["timelines"] for r in found} == want and len(found) == len(want)
    assert {r["path"]: r["share"] for r in found}["4"] == 1.0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.purchase_with_last_cart, ref.LAST_CART_SQL), (jobs.ordered_purchase_funnel, ref.FUNNEL_SQL),
    (jobs.user_sessions, ref.SESSIONS_SQL), (jobs.cart_survival_curve, ref.CART_SURVIVAL_SQL),
])
def test_jobs_match_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert assert_same(job(spark, path), duck(path), sql) > 0


def test_empty_log(spark, log):
    none = spark.createDataFrame([], SCHEMA)
    days = date(2026, 3, 2), date(2026, 4, 1)
    for found in (journeys.last_cart_before_purchase(none), journeys.ordered_funnel(none), journeys.sessions(none),
                  journeys.cart_survival(none, *days), journeys.paths_to_purchase(none)):
        assert found.count() == 0
