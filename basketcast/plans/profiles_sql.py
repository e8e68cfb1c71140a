"""Reference SQL (DuckDB) for the exact profiling jobs."""

from __future__ import annotations

from datetime import date

from basketcast.plans.common import NEXT_DAY
from basketcast.plans.events_sql import EVENTS_CTE, sql_cvr, sql_ratio

DAILY_BEHAVIOR_TOTALS_SQL = f"""WITH {EVENTS_CTE}
SELECT event_date, behavior, count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items
FROM events GROUP BY event_date, behavior"""

HOURLY_ACTIVITY_PROFILE_SQL = f"""WITH {EVENTS_CTE},
c AS (SELECT CAST(hour(ts) AS INTEGER) AS hour, behavior, count(*) AS events
      FROM events WHERE behavior BETWEEN 1 AND 4 GROUP BY 1, 2)
SELECT hour, behavior, events, events / sum(events) OVER (PARTITION BY behavior) AS share FROM c"""


def category_conversion_sql(t: date = NEXT_DAY) -> str:
    return f"""WITH {EVENTS_CTE},
w AS (SELECT * FROM events WHERE event_date < DATE '{t}' AND datediff('day', event_date, DATE '{t}') <= 7),
c AS (
  SELECT category_id,
    count(*) FILTER (WHERE behavior = 1) AS clicks, count(*) FILTER (WHERE behavior = 2) AS favs,
    count(*) FILTER (WHERE behavior = 3) AS carts, count(*) FILTER (WHERE behavior = 4) AS buys,
    count(DISTINCT user_id) FILTER (WHERE behavior = 4) AS buyers
  FROM w GROUP BY category_id)
SELECT *, {sql_cvr("buys", "clicks")} AS click_cvr, {sql_cvr("buys", "carts")} AS cart_cvr FROM c"""


def top_items_sql(t: date = NEXT_DAY) -> str:
    return f"""WITH {EVENTS_CTE},
b AS (
  SELECT category_id, item_id, count(*) AS buys FROM events
  WHERE behavior = 4 AND event_date < DATE '{t}' AND datediff('day', event_date, DATE '{t}') <= 7
    AND item_id IN (SELECT item_id FROM item_catalog)
    AND category_id IN (SELECT item_category FROM item_catalog)
  GROUP BY category_id, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY buys DESC, item_id) AS rank FROM b)
SELECT category_id, CAST(rank AS INTEGER) AS rank, item_id, buys FROM r WHERE rank <= 3"""


CART_TO_NEXT_DAY_PURCHASE_SQL = f"""WITH {EVENTS_CTE},
c AS (SELECT DISTINCT event_date AS cart_date, user_id, item_id FROM events
      WHERE behavior = 3 AND event_date BETWEEN DATE '2026-03-02' AND DATE '2026-03-31'),
b AS (SELECT DISTINCT event_date - 1 AS cart_date, user_id, item_id FROM events WHERE behavior = 4),
j AS (
  SELECT c.cart_date, count(*) AS cart_pairs, count(b.user_id) AS converted
  FROM c LEFT JOIN b ON c.cart_date = b.cart_date AND c.user_id = b.user_id AND c.item_id = b.item_id
  GROUP BY c.cart_date)
SELECT cart_date, cart_pairs, converted, {sql_ratio("converted", "cart_pairs")} AS rate FROM j"""

ITEM_CATEGORY_CONFLICTS_SQL = f"""WITH {EVENTS_CTE},
l AS (SELECT item_id, category_id, count(*) AS log_events FROM events GROUP BY 1, 2),
c AS (SELECT item_id, item_category AS category_id, count(*) AS catalog_listings FROM item_catalog GROUP BY 1, 2),
p AS (
  SELECT coalesce(l.item_id, c.item_id) AS item_id, coalesce(l.category_id, c.category_id) AS category_id,
         CAST(coalesce(log_events, 0) AS BIGINT) AS log_events,
         CAST(coalesce(catalog_listings, 0) AS BIGINT) AS catalog_listings
  FROM l FULL OUTER JOIN c ON l.item_id = c.item_id AND l.category_id = c.category_id)
SELECT * FROM p WHERE item_id IN (SELECT item_id FROM p GROUP BY item_id HAVING count(*) >= 2)"""

CATALOG_COVERAGE_SQL = f"""WITH {EVENTS_CTE},
ci AS (SELECT DISTINCT item_id FROM item_catalog),
cc AS (SELECT DISTINCT item_category AS category_id FROM item_catalog)
SELECT
  (SELECT count(*) FROM ci) AS catalog_items,
  (SELECT count(DISTINCT item_id) FROM events WHERE item_id IN (SELECT item_id FROM ci)) AS catalog_items_seen,
  (SELECT count(*) FROM events) AS events,
  (SELECT count(*) FROM events WHERE item_id IN (SELECT item_id FROM ci)) AS item_events,
  (SELECT count(*) FROM events WHERE category_id IN (SELECT category_id FROM cc)) AS category_events,
  (SELECT count(*) FROM events WHERE behavior = 4 AND item_id IN (SELECT item_id FROM ci)) AS item_purchases"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {EVENTS_CTE}
SELECT event_date, count(*) AS events,
  count(*) FILTER (WHERE CAST(landed_at AS DATE) > event_date) AS late_events,
  CAST(max(greatest(datediff('day', event_date, CAST(landed_at AS DATE)), 0)) AS INTEGER) AS max_days_late
FROM events WHERE event_date BETWEEN DATE '2026-03-02' AND DATE '2026-04-02'
GROUP BY event_date"""

REPEATED_ROW_REPORT_SQL = """
SELECT user_id, item_id, time, landed_at, count(*) AS copies
FROM user_actions
GROUP BY user_id, item_id, behavior_type, user_geohash, item_category, time, landed_at
HAVING count(*) > 1"""

CATEGORY_CONVERSION_SUMMARY_SQL = category_conversion_sql()
TOP_ITEMS_PER_CATEGORY_SQL = top_items_sql()
