"""Reference SQL (DuckDB) for reading the raw tables, shared by the jobs' reference queries.

The reference queries run over views named after the input tables
(user_actions, item_catalog, log_lines) and state each job's result at the
event level, independently of the rollup plan the Spark jobs use.
"""

from __future__ import annotations

# Valid log rows as typed events (same rules as sources.actions).
EVENTS_CTE = r"""
events AS (
  SELECT user_id, item_id, item_category AS category_id,
         CAST(b AS INTEGER) AS behavior, ts_raw AS ts, CAST(ts_raw AS DATE) AS event_date, landed_at
  FROM (
    SELECT *,
           regexp_replace(behavior_type, '^\s+|\s+$', '', 'g') AS b,
           regexp_replace(time, '^\s+|\s+$', '', 'g') AS t,
           try_strptime(regexp_replace(time, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H') AS ts_raw
    FROM user_actions) r
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND item_category IS NOT NULL
    AND regexp_full_match(b, '[0-9]+') AND TRY_CAST(b AS INTEGER) IS NOT NULL
    AND regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}') AND ts_raw IS NOT NULL
)"""


def sql_ratio(n: str, d: str) -> str:
    """n / d rounded half up to 4 places with integer arithmetic; 0 when d = 0."""
    return f"(CASE WHEN ({d}) = 0 THEN 0.0 ELSE CAST((20000 * ({n}) + ({d})) // (2 * ({d})) AS DOUBLE) / 10000 END)"


def sql_cvr(n: str, d: str) -> str:
    return f"least(1.0, {sql_ratio(n, d)})"
