"""Reference SQL (DuckDB) for the final state of the streaming jobs once all rows have arrived."""

from __future__ import annotations

from basketcast.plans.events_sql import EVENTS_CTE

DAILY_COUNTS_SQL = f"""WITH {EVENTS_CTE}
SELECT event_date, behavior, count(*) AS events FROM events GROUP BY event_date, behavior"""

USER_ITEM_STATE_SQL = f"""WITH {EVENTS_CTE}
SELECT user_id, item_id, category_id, count(*) AS events, count(*) FILTER (WHERE behavior = 3) AS carts,
       max(ts) AS last_ts, max(ts) FILTER (WHERE behavior = 4) AS last_purchase_ts
FROM events GROUP BY user_id, item_id, category_id"""
