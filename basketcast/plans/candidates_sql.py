"""Reference SQL (DuckDB) for the candidate, labelling and ranking jobs.

Built from the feature-table reference queries: the candidate rule on the
user-item table, inner joins to the user-category and item tables, labels from
the purchase events.
"""

from __future__ import annotations

from datetime import date, timedelta

from basketcast.operators.registry import MERGED_FEATURES, MODEL_INPUTS
from basketcast.plans.common import NEXT_DAY, PREDICT_DAY, TOP_K, TRAIN_DAYS
from basketcast.plans.events_sql import EVENTS_CTE, sql_ratio
from basketcast.plans.preprocess_sql import PURCHASE_LABELS_SQL
from basketcast.plans.snapshots_sql import (
    item_features_sql,
    user_category_features_sql,
    user_features_sql,
    user_item_features_sql,
)

_RULE = "ui_events_7d > 0 AND ui_max_daily_events >= 2"


def purchase_candidates_sql(t: date = NEXT_DAY) -> str:
    return f"""SELECT target_date, user_id, item_id, category_id, ui_events_7d, ui_max_daily_events
FROM ({user_item_features_sql(t)}) WHERE {_RULE}"""


def merged_sql(t: date, with_user: bool = True) -> str:
    user = f"JOIN ({user_features_sql(t)}) u USING (target_date, user_id)" if with_user else ""
    return f"""SELECT target_date, user_id, item_id, category_id, {", ".join(MERGED_FEATURES if with_user else MERGED_FEATURES[:85])}
FROM (SELECT * FROM ({user_item_features_sql(t)}) WHERE {_RULE}) ui
JOIN ({user_category_features_sql(t)}) uc USING (target_date, user_id, category_id)
JOIN ({item_features_sql(t)}) i USING (target_date, item_id)
{user}"""


def _vector(names: list[str]) -> str:
    return "[" + ", ".join(f"CAST({n} AS DOUBLE)" for n in names) + "]"


def model_vectors_sql(t: date = NEXT_DAY) -> str:
    return f"""SELECT target_date, user_id, item_id, category_id, {_vector(MODEL_INPUTS)} AS features
FROM ({merged_sql(t, with_user=False)})"""


def _labelled(t: date, extra: str) -> str:
    return f"""SELECT m.target_date, m.user_id, m.item_id, m.category_id,
  CAST(CASE WHEN EXISTS (SELECT 1 FROM lab WHERE lab.target_date = m.target_date AND lab.user_id = m.user_id
                         AND lab.item_id = m.item_id) THEN 1 ELSE 0 END AS INTEGER) AS label{extra}
FROM ({merged_sql(t, with_user=False)}) m"""


def labelled_candidates_sql(t: date = PREDICT_DAY) -> str:
    return f"""WITH lab AS ({PURCHASE_LABELS_SQL})
{_labelled(t, "")}"""


def training_rows_sql(days: list[date]) -> str:
    extra = f", {_vector(MODEL_INPUTS)} AS features"
    union = "\nUNION ALL\n".join(f"SELECT * FROM ({_labelled(d, extra)})" for d in days)
    return f"""WITH lab AS ({PURCHASE_LABELS_SQL})
{union}"""


def _days(first: date, last: date) -> list[date]:
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def candidate_rule_recall_sql(first: date = date(2026, 3, 15), last: date = date(2026, 4, 1)) -> str:
    cands = "\nUNION ALL\n".join(
        f"SELECT DISTINCT target_date, user_id, item_id FROM ({merged_sql(d, with_user=False)})"
        for d in _days(first, last)
    )
    days = ", ".join(f"(DATE '{d}')" for d in _days(first, last))
    return f"""WITH c AS ({cands}),
t AS (SELECT DISTINCT target_date, user_id, item_id FROM ({PURCHASE_LABELS_SQL})),
p AS (SELECT * FROM c WHERE EXISTS (SELECT 1 FROM t WHERE t.target_date = c.target_date
                                    AND t.user_id = c.user_id AND t.item_id = c.item_id)),
d(target_date) AS (VALUES {days}),
agg AS (
  SELECT d.target_date,
    (SELECT count(*) FROM c WHERE c.target_date = d.target_date) AS candidates,
    (SELECT count(*) FROM t WHERE t.target_date = d.target_date) AS truth,
    (SELECT count(*) FROM p WHERE p.target_date = d.target_date) AS positives
  FROM d)
SELECT target_date, CAST(candidates AS BIGINT) AS candidates, CAST(truth AS BIGINT) AS truth,
  CAST(positives AS BIGINT) AS positives,
  {sql_ratio("positives", "truth")} AS recall, {sql_ratio("positives", "candidates")} AS base_rate
FROM agg"""


def ranked_sql(p: date = PREDICT_DAY, k: int = TOP_K) -> str:
    return f"""SELECT CAST(rank AS INTEGER) AS rank, user_id, item_id, score FROM (
  SELECT user_id, item_id, score, row_number() OVER (ORDER BY score, user_id, item_id) AS rank FROM (
    SELECT user_id, item_id, min(CAST(ui_last_cart_age_after_buy AS DOUBLE)) AS score
    FROM ({merged_sql(p, with_user=False)}) GROUP BY user_id, item_id))
WHERE rank <= {k}"""


def prediction_hits_sql(p: date = PREDICT_DAY, k: int = TOP_K) -> str:
    return f"""WITH lab AS ({PURCHASE_LABELS_SQL})
SELECT rank, user_id, item_id FROM ({ranked_sql(p, k)}) r
WHERE EXISTS (SELECT 1 FROM lab WHERE lab.target_date = DATE '{p}' AND lab.user_id = r.user_id AND lab.item_id = r.item_id)"""


def evaluate_sql(p: date = PREDICT_DAY, k: int = TOP_K) -> str:
    return f"""WITH h AS ({prediction_hits_sql(p, k)}),
lab AS ({PURCHASE_LABELS_SQL}),
t AS (SELECT DISTINCT user_id, item_id FROM lab WHERE target_date = DATE '{p}'),
s AS (SELECT (SELECT count(*) FROM h) AS hits, (SELECT count(*) FROM t) AS truth)
SELECT DATE '{p}' AS target_date, CAST({k} AS INTEGER) AS k, CAST(hits AS BIGINT) AS hits,
  CAST(truth AS BIGINT) AS truth, hits / {float(k)} AS precision,
  CASE WHEN truth = 0 THEN 0.0 ELSE hits / truth END AS recall,
  2.0 * hits / ({k} + truth) AS f1
FROM s"""


def submission_lines_sql(p: date = PREDICT_DAY, k: int = TOP_K) -> str:
    return f"""SELECT 1 AS line_no, 'user_id,item_id' AS line
UNION ALL
SELECT CAST(rank + 1 AS INTEGER), CAST(user_id AS VARCHAR) || ',' || CAST(item_id AS VARCHAR)
FROM ({ranked_sql(p, k)})"""


def arrival_time_candidates_sql(t: date = PREDICT_DAY) -> str:
    """Candidates from the rows landed before t: the log view is filtered first."""
    return purchase_candidates_sql(t).replace(
        "FROM user_actions)", f"FROM user_actions WHERE landed_at < TIMESTAMP '{t} 00:00:00')"
    )


PURCHASE_CANDIDATES_SQL = purchase_candidates_sql()
MERGE_CANDIDATE_FEATURES_SQL = merged_sql(NEXT_DAY)
MODEL_FEATURE_VECTORS_SQL = model_vectors_sql()
LABELLED_CANDIDATES_SQL = labelled_candidates_sql()
TRAINING_SET_UNION_SQL = training_rows_sql(list(TRAIN_DAYS))
LABELLED_CANDIDATE_BACKFILL_SQL = training_rows_sql(_days(date(2026, 3, 15), date(2026, 4, 1)))
CANDIDATE_RULE_RECALL_SQL = candidate_rule_recall_sql()
TOP_K_SCORES_SQL = ranked_sql()
PREDICTION_HITS_SQL = prediction_hits_sql()
EVALUATE_TOP_K_SQL = evaluate_sql()
EXPORT_SUBMISSION_SQL = submission_lines_sql()
ARRIVAL_TIME_CANDIDATES_SQL = arrival_time_candidates_sql()
