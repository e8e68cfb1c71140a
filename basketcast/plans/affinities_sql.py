"""Reference SQL (DuckDB) of the jobs about items that belong together and fading popularity."""

from __future__ import annotations

from basketcast.plans.events_sql import EVENTS_CTE

SIMILAR_ITEMS_SQL = f"""
WITH {EVENTS_CTE},
touched AS (SELECT DISTINCT user_id, item_id FROM events),
sizes AS (SELECT item_id, count(*) AS n FROM touched GROUP BY item_id),
common AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS common_users
  FROM touched a JOIN touched b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY 1, 2)
SELECT item_a, item_b, common_users, common_users / sqrt(a.n * b.n) AS similarity
FROM common JOIN sizes a ON a.item_id = item_a JOIN sizes b ON b.item_id = item_b
WHERE common_users >= 2 AND 4 * common_users * common_users >= a.n * b.n"""

ITEM_POPULARITY_SQL = f"""
WITH {EVENTS_CTE},
aged AS (SELECT *, pow(0.5, date_diff('hour', ts, TIMESTAMP '2026-04-02') / 168) AS weight FROM events WHERE ts < TIMESTAMP '2026-04-02')
SELECT item_id, sum(weight) AS popularity, coalesce(sum(weight) FILTER (behavior = 4), 0) AS buy_popularity
FROM aged GROUP BY item_id"""
