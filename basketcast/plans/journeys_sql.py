"""Reference SQL (DuckDB) of the jobs that follow users through the log, stated event by event."""

from __future__ import annotations

from basketcast.plans.events_sql import EVENTS_CTE

LAST_CART_SQL = f"""
WITH {EVENTS_CTE}
SELECT p.user_id, p.item_id, p.category_id, p.ts AS purchase_ts, c.ts AS cart_ts, date_diff('hour', c.ts, p.ts) AS hours_since_cart
FROM (SELECT * FROM events WHERE behavior = 4) p
ASOF LEFT JOIN (SELECT DISTINCT user_id, item_id, ts FROM events WHERE behavior = 3) c
  ON p.user_id = c.user_id AND p.item_id = c.item_id AND p.ts >= c.ts"""

# Codes of each timeline as a string in order. Regular expressions walk it: a run is a click, its first
# favourite or cart add after that and the first purchase after that; only the last run can be incomplete.
FUNNEL_SQL = f"""
WITH {EVENTS_CTE},
timelines AS (
  SELECT category_id, coalesce(string_agg(CAST(behavior AS VARCHAR), '' ORDER BY ts, behavior)
           FILTER (behavior BETWEEN 1 AND 4), '') AS codes, count_if(behavior = 4) AS buys
  FROM events GROUP BY user_id, item_id, category_id),
runs AS (
  SELECT *, len(regexp_extract_all(codes, '1[14]*[23][123]*4')) AS done,
         regexp_replace(codes, '1[14]*[23][123]*4', '', 'g') AS rest
  FROM timelines)
SELECT category_id,
       CAST(sum(done + CAST(contains(rest, '1') AS INT)) AS BIGINT) AS started,
       CAST(sum(done + CAST(regexp_matches(rest, '1.*[23]') AS INT)) AS BIGINT) AS advanced,
       CAST(sum(done) AS BIGINT) AS completed, CAST(sum(buys) AS BIGINT) AS purchases
FROM runs GROUP BY category_id"""

SESSIONS_SQL = f"""
WITH {EVENTS_CTE},
marked AS (
  SELECT *, CASE WHEN ts < lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 2 HOUR THEN 0 ELSE 1 END AS new
  FROM events),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       CAST(count_if(behavior = 1) AS BIGINT) AS clicks, CAST(count_if(behavior = 2) AS BIGINT) AS favs,
       CAST(count_if(behavior = 3) AS BIGINT) AS carts, CAST(count_if(behavior = 4) AS BIGINT) AS buys,
       count(DISTINCT item_id) AS items
FROM numbered GROUP BY user_id, session"""

CART_SURVIVAL_SQL = f"""
WITH {EVENTS_CTE},
seen AS (SELECT * FROM events WHERE event_date BETWEEN DATE '2026-03-02' AND DATE '2026-04-01'),
carts AS (SELECT user_id, item_id, min(ts) AS carted FROM seen WHERE behavior = 3 GROUP BY 1, 2),
cases AS (
  SELECT c.carted, min(p.ts) AS bought
  FROM carts c LEFT JOIN seen p ON p.behavior = 4 AND p.user_id = c.user_id AND p.item_id = c.item_id AND p.ts >= c.carted
  GROUP BY c.user_id, c.item_id, c.carted),
ended AS (SELECT *, CAST(coalesce(CAST(bought AS DATE), DATE '2026-04-01') - CAST(carted AS DATE) AS INTEGER) AS days FROM cases),
counts AS (
  SELECT d.days, (SELECT count(*) FROM ended e WHERE e.days >= d.days) AS at_risk,
         (SELECT count(bought) FROM ended e WHERE e.days = d.days) AS bought,
         (SELECT count(*) - count(bought) FROM ended e WHERE e.days = d.days) AS censored
  FROM (SELECT DISTINCT days FROM ended) d)
SELECT days, at_risk, bought, censored,
       (SELECT product(1 - b.bought / b.at_risk) FROM counts b WHERE b.days <= c.days) AS unbought
FROM counts c"""
