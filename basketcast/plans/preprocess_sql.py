"""Reference SQL (DuckDB) for the preprocessing jobs."""

from __future__ import annotations

from basketcast.plans.events_sql import EVENTS_CTE

PARSE_ACTION_ROWS_SQL = f"""WITH {EVENTS_CTE}
SELECT user_id, item_id, category_id, behavior, ts, event_date, landed_at FROM events"""

QUARANTINE_INVALID_ACTIONS_SQL = r"""
SELECT user_id, item_id, behavior_type, user_geohash, item_category, time, landed_at, reason FROM (
  SELECT *, CASE
      WHEN user_id IS NULL THEN 'null_user'
      WHEN item_id IS NULL THEN 'null_item'
      WHEN item_category IS NULL THEN 'null_category'
      WHEN NOT coalesce(regexp_full_match(b, '[0-9]+') AND TRY_CAST(b AS INTEGER) IS NOT NULL, FALSE)
        THEN 'bad_behavior'
      WHEN NOT coalesce(regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}')
                        AND try_strptime(t, '%Y-%m-%d %H') IS NOT NULL, FALSE)
        THEN 'bad_time'
    END AS reason
  FROM (SELECT *, regexp_replace(behavior_type, '^\s+|\s+$', '', 'g') AS b,
               regexp_replace(time, '^\s+|\s+$', '', 'g') AS t FROM user_actions))
WHERE reason IS NOT NULL"""

CATALOG_DISTINCT_ITEMS_SQL = """
SELECT item_id, item_category AS category_id, count(*) AS listings
FROM item_catalog GROUP BY item_id, item_category"""

PURCHASE_LABELS_SQL = f"""WITH {EVENTS_CTE}
SELECT event_date AS target_date, user_id, item_id FROM events
WHERE behavior = 4 AND item_id IN (SELECT item_id FROM item_catalog)"""

DISTINCT_LABELS_SQL = f"""SELECT target_date, user_id, item_id, count(*) AS purchases
FROM ({PURCHASE_LABELS_SQL}) GROUP BY target_date, user_id, item_id"""

TIMELINES_SQL = f"""WITH {EVENTS_CTE}
SELECT user_id, item_id, category_id,
       list({{'ts': ts, 'behavior': behavior}} ORDER BY ts, behavior) AS events,
       count(*) AS n_events, min(ts) AS first_ts, max(ts) AS last_ts
FROM events GROUP BY user_id, item_id, category_id"""

TIMELINE_TEXT_SQL = f"""WITH {EVENTS_CTE}
SELECT CAST(user_id AS VARCHAR) || ' ' || CAST(item_id AS VARCHAR) || ' ' || CAST(category_id AS VARCHAR) || chr(9)
       || string_agg(strftime(ts, '%Y-%m-%d-%H') || ',' || CAST(behavior AS VARCHAR), ' ' ORDER BY ts, behavior) AS line
FROM events GROUP BY user_id, item_id, category_id"""

TIMELINE_EVENTS_SQL = f"""WITH {EVENTS_CTE}
SELECT user_id, item_id, category_id, ts, behavior FROM events"""

_LINES_CTE = r"""
lines AS (
  SELECT file_name, line_no, line, t, n, f,
         CASE WHEN regexp_full_match(regexp_replace(f[1], '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(regexp_replace(f[3], '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS INTEGER) END AS behavior,
         CASE WHEN regexp_full_match(regexp_replace(f[5], '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(f[5], '^\s+|\s+$', '', 'g') AS BIGINT) END AS category_id,
         CASE WHEN regexp_full_match(regexp_replace(f[6], '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}')
              THEN try_strptime(regexp_replace(f[6], '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H') END AS ts
  FROM (SELECT *, len(f) AS n FROM (
          SELECT *, string_split(t, ',') AS f FROM (
            SELECT *, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM log_lines)))),
checked AS (
  SELECT *, CASE
      WHEN t = 'user_id,item_id,behavior_type,user_geohash,item_category,time' THEN 'header'
      WHEN t = '' THEN 'blank'
      WHEN n < 6 THEN 'too_few_fields'
      WHEN user_id IS NULL THEN 'bad_user_id'
      WHEN item_id IS NULL THEN 'bad_item_id'
      WHEN behavior IS NULL THEN 'bad_behavior'
      WHEN category_id IS NULL THEN 'bad_category'
      WHEN ts IS NULL THEN 'bad_time'
    END AS reason
  FROM lines)"""

READ_RAW_LOG_LINES_SQL = f"""WITH {_LINES_CTE}
SELECT user_id, item_id, category_id, behavior, ts, CAST(ts AS DATE) AS event_date, file_name, line_no
FROM checked WHERE reason IS NULL"""

QUARANTINE_MALFORMED_LINES_SQL = f"""WITH {_LINES_CTE}
SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL"""

COMBINED_CHANNEL_EVENTS_SQL = f"""WITH {EVENTS_CTE}, {_LINES_CTE}
SELECT user_id, item_id, category_id, behavior, ts, event_date, 'log' AS channel FROM events
UNION ALL
SELECT user_id, item_id, category_id, behavior, ts, CAST(ts AS DATE), 'lines' FROM checked WHERE reason IS NULL"""
