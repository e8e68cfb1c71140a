"""Reference SQL (DuckDB) for the stored rollup and the reports on training data."""

from __future__ import annotations

from datetime import date, timedelta

from basketcast.operators.registry import MODEL_INPUTS
from basketcast.plans.candidates_sql import model_vectors_sql
from basketcast.plans.common import PREDICT_DAY, TRAIN_DAYS
from basketcast.plans.events_sql import EVENTS_CTE
from basketcast.plans.preprocess_sql import PURCHASE_LABELS_SQL
from basketcast.plans.snapshots_sql import user_item_features_sql

_NAMES = "[" + ", ".join(f"'{name}'" for name in MODEL_INPUTS) + "]"


def _per_day(make, first: date, last: date) -> str:
    days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    return "\nUNION ALL\n".join(f"SELECT * FROM ({make(d)})" for d in days)


def feature_drift_sql(days: tuple[date, ...] = (*TRAIN_DAYS, PREDICT_DAY)) -> str:
    union = "\nUNION ALL\n".join(f"SELECT * FROM ({model_vectors_sql(d)})" for d in days)
    quantiles = ", ".join(f"quantile_disc(value, {p / 100}) AS p{p}" for p in (10, 50, 90, 99))
    return f"""SELECT target_date, feature, count(*) AS candidates, avg(value) AS mean, {quantiles}
FROM (SELECT target_date, unnest({_NAMES}) AS feature, unnest(features) AS value FROM ({union}))
GROUP BY target_date, feature"""


def _skew_of_day(t: date) -> str:
    complete = model_vectors_sql(t)
    known = complete.replace("FROM user_actions)", f"FROM user_actions WHERE landed_at < TIMESTAMP '{t} 00:00:00')")
    return f"""WITH c AS MATERIALIZED ({complete}), k AS MATERIALIZED ({known})
SELECT target_date, feature, count(*) AS candidates, count(*) FILTER (NOT is_known) AS missing,
  count(*) FILTER (is_known AND a <> b) AS changed, avg(a) FILTER (is_known) AS mean_complete, avg(b) AS mean_known
FROM (SELECT c.target_date, k.features IS NOT NULL AS is_known, unnest({_NAMES}) AS feature, unnest(c.features) AS a,
             unnest(k.features) AS b
      FROM c LEFT JOIN k USING (target_date, user_id, item_id, category_id))
GROUP BY target_date, feature"""


def late_data_skew_sql(first: date = date(2026, 3, 15), last: date = date(2026, 4, 1)) -> str:
    return _per_day(_skew_of_day, first, last)


def missed_purchases_sql(first: date = date(2026, 3, 15), last: date = date(2026, 4, 1)) -> str:
    return f"""WITH ui AS ({_per_day(user_item_features_sql, first, last)}),
t AS (SELECT DISTINCT target_date, user_id, item_id FROM ({PURCHASE_LABELS_SQL})
      WHERE target_date BETWEEN DATE '{first}' AND DATE '{last}'),
r AS (SELECT t.*, ui.category_id, ui_events_7d > 0 AS recent, ui_events_7d > 0 AND ui_max_daily_events >= 2 AS busy,
             ui.category_id IN (SELECT item_category FROM item_catalog) AS listed
      FROM t LEFT JOIN ui USING (target_date, user_id, item_id)),
p AS (SELECT target_date, user_id, item_id,
        CASE WHEN bool_or(busy AND listed) THEN 'candidate' WHEN count(category_id) = 0 THEN 'unseen'
             WHEN NOT bool_or(recent) THEN 'not_recent' WHEN NOT bool_or(busy) THEN 'no_busy_day' ELSE 'category' END AS outcome
      FROM r GROUP BY target_date, user_id, item_id)
SELECT target_date, outcome, count(*) AS pairs FROM p GROUP BY target_date, outcome"""


DAILY_ROLLUP_SQL = f"""WITH {EVENTS_CTE}
SELECT event_date, user_id, item_id, category_id,
  count(*) FILTER (behavior = 1) AS clicks, count(*) FILTER (behavior = 2) AS favs,
  count(*) FILTER (behavior = 3) AS carts, count(*) FILTER (behavior = 4) AS buys, count(*) AS events
FROM events GROUP BY ALL"""
CANDIDATE_FEATURE_DRIFT_SQL = feature_drift_sql()
LATE_DATA_FEATURE_SKEW_SQL = late_data_skew_sql()
MISSED_PURCHASE_REASONS_SQL = missed_purchases_sql()
