"""The sketch-based profiles against exact counts computed by brute force in DuckDB."""

from __future__ import annotations

import pytest

from basketcast.plans import profiles
from tests.conftest import data_dir, duck

VALID_EVENTS = """
    SELECT user_id, item_id, CAST(trim(behavior_type, ' \t\n\r') AS INT) AS behavior,
           CAST(strptime(trim(time, ' \t\n\r'), '%Y-%m-%d %H') AS DATE) AS event_date
    FROM user_actions
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND item_category IS NOT NULL
      AND regexp_full_match(trim(behavior_type, ' \t\n\r'), '[0-9]+')
      AND TRY_CAST(trim(behavior_type, ' \t\n\r') AS INT) IS NOT NULL
      AND regexp_full_match(trim(time, ' \t\n\r'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}')
      AND try_strptime(trim(time, ' \t\n\r'), '%Y-%m-%d %H') IS NOT NULL
"""


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def _exact(folder: str, sql: str):
    return duck(folder).execute(f"WITH ev AS ({VALID_EVENTS}) {sql}").fetchall()


def test_unique_users_per_item(spark, folder):
    exact = dict(_exact(folder, "SELECT item_id, count(DISTINCT user_id) FROM ev GROUP BY item_id"))
    got = {r["item_id"]: r for r in profiles.approx_item_unique_users(spark, folder).collect()}
    assert set(got) == set(exact)
    for item, users in exact.items():
        assert abs(got[item]["users_estimate"] - users) <= max(1, 0.03 * users)


def test_daily_active_users(spark, folder):
    exact = dict(_exact(folder, "SELECT event_date, count(DISTINCT user_id) FROM ev GROUP BY event_date"))
    got = {r["event_date"]: r["users_estimate"] for r in profiles.approx_daily_active_users(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, users in exact.items():
        assert abs(got[day] - users) <= max(1, 0.02 * users)


def test_heavy_hitters_have_no_false_negative(spark, folder):
    share = 0.0075
    rows = _exact(folder, "SELECT item_id, count(*) FROM ev WHERE behavior = 1 GROUP BY item_id")
    total = sum(n for _, n in rows)
    exact = dict(rows)
    got = {r["item_id"]: r["clicks_estimate"] for r in profiles.approx_heavy_hitter_items(spark, folder, share).collect()}
    slack = 3.5 / 10_000 * total
    for item, clicks in exact.items():
        if clicks >= share * total + slack:
            assert item in got
    for item, estimate in got.items():
        assert abs(estimate - exact[item]) <= slack
        assert exact[item] >= share * total - slack


def test_activity_quantiles_have_small_rank_error(spark, folder):
    counts = [n for (n,) in _exact(folder, "SELECT count(*) FROM ev GROUP BY user_id")]
    users = len(counts)
    for row in profiles.approx_user_activity_quantiles(spark, folder).collect():
        q, value = row["quantile"], row["events"]
        at_most = sum(1 for n in counts if n <= value) / users
        below = sum(1 for n in counts if n < value) / users
        assert below <= q + 1e-3 and at_most >= q - 1e-3
