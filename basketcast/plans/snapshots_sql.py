"""Reference SQL (DuckDB) for the four feature tables, default and legacy modes.

Each query states the features at the event level with windows and DISTINCT
aggregates, the direct reading of their definitions. The Spark jobs compute the
same values from the daily rollup.
"""

from __future__ import annotations

from datetime import date, timedelta

from basketcast.plans.common import NEXT_DAY
from basketcast.plans.events_sql import EVENTS_CTE, sql_cvr, sql_ratio
from basketcast.operators.registry import (
    ITEM_FEATURES,
    USER_CATEGORY_FEATURES,
    USER_FEATURES,
    USER_ITEM_FEATURES,
)

_CODES = [("clicks", 1), ("favs", 2), ("carts", 3), ("buys", 4)]


def _pair_select(p: str, buy_windows: bool) -> str:
    cols = [
        f"coalesce(min(age) FILTER (WHERE behavior = 2 AND age < last_buy), 100) AS {p}_last_fav_age_after_buy",
        f"coalesce(min(age) FILTER (WHERE behavior = 3 AND age < last_buy), 100) AS {p}_last_cart_age_after_buy",
        f"count(*) FILTER (WHERE behavior = 1 AND age < last_buy) AS {p}_clicks_after_buy",
        f"count(*) FILTER (WHERE behavior = 2 AND age < last_buy) AS {p}_favs_after_buy",
        f"count(*) FILTER (WHERE behavior = 3 AND age < last_buy) AS {p}_carts_after_buy",
        f"count(*) FILTER (WHERE age <= 1) AS {p}_events_1d",
        f"count(*) FILTER (WHERE age = 2) AS {p}_events_day2",
        f"count(*) FILTER (WHERE age = 3) AS {p}_events_day3",
        f"count(*) FILTER (WHERE age = 4) AS {p}_events_day4",
        f"count(*) FILTER (WHERE age <= 7) AS {p}_events_7d",
        f"count(*) FILTER (WHERE behavior = 4) AS {p}_buys",
        f"min(last_buy) AS {p}_last_buy_age",
        f"count(DISTINCT age) FILTER (WHERE age <= 3) AS {p}_active_days_3d",
        f"count(DISTINCT age) FILTER (WHERE age <= 7) AS {p}_active_days_7d",
        f"count(DISTINCT age) FILTER (WHERE age <= 21) AS {p}_active_days_21d",
        f"min(age) AS {p}_last_event_age",
        f"count(DISTINCT age) AS {p}_active_days",
        f"coalesce(max(day_n), 0) AS {p}_max_daily_events",
    ]
    if buy_windows:
        cols += [f"count(*) FILTER (WHERE behavior = 4 AND age <= {n}) AS {p}_buys_{n}d" for n in (1, 2, 3, 7)]
    cols += [
        f"count(*) FILTER (WHERE behavior = 1) AS {p}_clicks",
        f"count(*) FILTER (WHERE behavior = 2) AS {p}_favs",
        f"count(*) FILTER (WHERE behavior = 3) AS {p}_carts",
        f"coalesce(max(age) - min(age) + 1, 0) AS {p}_span_days",
    ]
    return ",\n  ".join(cols)


def _typed(names: list[str], doubles: set[str] = frozenset()) -> str:
    return ", ".join(f"CAST({n} AS {'DOUBLE' if n in doubles else 'BIGINT'}) AS {n}" for n in names)


def _scope_cte(t: date, where: str) -> str:
    return f"""scope AS (
  SELECT e.*, CAST(datediff('day', event_date, DATE '{t}') AS BIGINT) AS age
  FROM events e
  WHERE event_date < DATE '{t}' AND {where})"""


def user_item_features_sql(t: date = NEXT_DAY) -> str:
    return f"""WITH {EVENTS_CTE},
{_scope_cte(t, "item_id IN (SELECT item_id FROM item_catalog)")},
w AS (
  SELECT *, coalesce(min(CASE WHEN behavior = 4 THEN age END)
                       OVER (PARTITION BY user_id, item_id, category_id), 100) AS last_buy,
         count(*) OVER (PARTITION BY user_id, item_id, category_id, age) AS day_n
  FROM scope),
f AS (
  SELECT user_id, item_id, category_id,
  {_pair_select("ui", False)}
  FROM w GROUP BY user_id, item_id, category_id)
SELECT DATE '{t}' AS target_date, user_id, item_id, category_id, {_typed(USER_ITEM_FEATURES)} FROM f"""


def user_category_features_sql(t: date = NEXT_DAY) -> str:
    return f"""WITH {EVENTS_CTE},
{_scope_cte(t, "category_id IN (SELECT item_category FROM item_catalog)")},
w AS (
  SELECT *, coalesce(min(CASE WHEN behavior = 4 THEN age END)
                       OVER (PARTITION BY user_id, category_id), 100) AS last_buy,
         count(*) OVER (PARTITION BY user_id, category_id, age) AS day_n
  FROM scope),
f AS (
  SELECT user_id, category_id,
  {_pair_select("uc", True)}
  FROM w GROUP BY user_id, category_id)
SELECT DATE '{t}' AS target_date, user_id, category_id, {_typed(USER_CATEGORY_FEATURES)} FROM f"""


def _item_parts(t: date) -> str:
    windows = [("1d", "age <= 1"), ("day2", "age = 2"), ("day3", "age = 3"), ("7d", "age <= 7"), ("14d", "age <= 14")]
    counts = [
        f"count(*) FILTER (WHERE behavior = {code} AND {cond}) AS i_{name}_{suffix}"
        for suffix, cond in windows
        for name, code in _CODES
    ]
    counts += [f"count(*) FILTER (WHERE behavior = {code} AND age <= 3) AS s3_{code}" for _, code in _CODES]
    counts += [
        "count(*) FILTER (WHERE behavior = 4) AS i_buys",
        "count(*) FILTER (WHERE behavior = 1 AND age = last_buy) AS i_clicks_on_last_buy_day",
        "count(*) FILTER (WHERE behavior = 2 AND age = last_buy) AS i_favs_on_last_buy_day",
        "count(*) FILTER (WHERE behavior = 3 AND age = last_buy) AS i_carts_on_last_buy_day",
        "count(*) AS events",
    ]
    body = ",\n    ".join(counts)
    return f"""WITH {EVENTS_CTE},
{_scope_cte(t, "item_id IN (SELECT item_id FROM item_catalog)")},
w AS (
  SELECT *, coalesce(min(CASE WHEN behavior = 4 THEN age END) OVER (PARTITION BY item_id), 100) AS last_buy
  FROM scope),
d AS (
  SELECT item_id,
    {body}
  FROM w GROUP BY item_id),
tl AS (
  SELECT item_id, user_id, category_id, count(*) AS n,
         count(*) FILTER (WHERE behavior = 4) AS buys,
         count(*) FILTER (WHERE behavior = 4 AND age <= 3) AS buys3
  FROM scope GROUP BY item_id, user_id, category_id),
r AS (
  SELECT item_id, count(*) AS i_users,
         count(*) FILTER (WHERE buys > 0) AS i_buyers,
         count(*) FILTER (WHERE buys3 > 0) AS i_buyers_3d,
         count(*) FILTER (WHERE n = 1) AS i_users_once,
         count(*) FILTER (WHERE n = 2) AS i_users_twice,
         count(*) FILTER (WHERE n = 3) AS i_users_thrice
  FROM tl GROUP BY item_id)"""


_ITEM_DOUBLES = {n for n in ITEM_FEATURES if "cvr" in n or n.endswith("per_user")}
_USER_DOUBLES = {n for n in USER_FEATURES if "cvr" in n or n.endswith("per_item")}


def item_features_sql(t: date = NEXT_DAY) -> str:
    return f"""{_item_parts(t)},
f AS (
  SELECT d.*, r.i_users, r.i_buyers, r.i_buyers_3d, r.i_users_once, r.i_users_twice, r.i_users_thrice,
    {sql_cvr("s3_4", "s3_1")} AS i_click_cvr_3d,
    {sql_cvr("s3_4", "s3_2")} AS i_fav_cvr_3d,
    {sql_cvr("s3_4", "s3_3")} AS i_cart_cvr_3d,
    {sql_cvr("i_buys_14d", "i_clicks_14d")} AS i_click_cvr_14d,
    {sql_cvr("i_buys_14d", "i_favs_14d")} AS i_fav_cvr_14d,
    {sql_cvr("i_buys_14d", "i_carts_14d")} AS i_cart_cvr_14d,
    {sql_ratio("events", "r.i_users")} AS i_events_per_user
  FROM d JOIN r USING (item_id))
SELECT DATE '{t}' AS target_date, item_id, {_typed(ITEM_FEATURES, _ITEM_DOUBLES)} FROM f"""


def _user_parts(t: date) -> str:
    windows = [("7d", "age <= 7"), ("21d", "age <= 21"), ("1d", "age <= 1"), ("3d", "age <= 3")]
    counts = [
        f"count(*) FILTER (WHERE behavior = {code} AND {cond}) AS u_{name}_{suffix}"
        for suffix, cond in windows
        for name, code in _CODES
    ]
    counts += [
        "coalesce(min(age) FILTER (WHERE behavior = 4), 100) AS u_last_buy_age",
        "count(DISTINCT age) FILTER (WHERE age <= 3) AS u_active_days_3d",
        "count(DISTINCT age) FILTER (WHERE age <= 7) AS u_active_days_7d",
        "count(DISTINCT age) FILTER (WHERE age <= 21) AS u_active_days_21d",
        "min(age) AS u_last_event_age",
        "count(DISTINCT age) AS u_active_days",
        "max(day_n) AS u_max_daily_events",
        "count(*) AS events",
    ]
    body = ",\n    ".join(counts)
    return f"""WITH {EVENTS_CTE},
{_scope_cte(t, "TRUE")},
w AS (SELECT *, count(*) OVER (PARTITION BY user_id, age) AS day_n FROM scope),
d AS (
  SELECT user_id,
    {body}
  FROM w GROUP BY user_id),
tl AS (
  SELECT user_id, item_id, category_id, count(*) AS n,
         count(*) FILTER (WHERE behavior = 4) AS buys,
         count(*) FILTER (WHERE behavior = 4 AND age <= 3) AS buys3
  FROM scope GROUP BY user_id, item_id, category_id),
r AS (
  SELECT user_id, count(*) AS u_items,
         count(*) FILTER (WHERE buys > 0) AS u_items_bought,
         count(*) FILTER (WHERE buys3 > 0) AS u_items_bought_3d,
         count(*) FILTER (WHERE n = 1) AS u_items_once,
         count(*) FILTER (WHERE n = 2) AS u_items_twice,
         count(*) FILTER (WHERE n = 3) AS u_items_thrice
  FROM tl GROUP BY user_id)"""


def _user_rates() -> str:
    out = []
    for n in (7, 21):
        for x, name in (("clicks", "click"), ("favs", "fav"), ("carts", "cart")):
            out.append(f"{sql_cvr(f'u_buys_{n}d', f'u_{x}_{n}d')} AS u_{name}_cvr_{n}d")
    out += ["u_buys_1d AS u_recent_buys_1d", "u_buys_3d AS u_recent_buys_3d", "u_buys_7d AS u_recent_buys_7d"]
    return ",\n    ".join(out)


def user_features_sql(t: date = NEXT_DAY) -> str:
    return f"""{_user_parts(t)},
f AS (
  SELECT d.*, r.* EXCLUDE (user_id),
    {_user_rates()},
    {sql_ratio("events", "r.u_items")} AS u_events_per_item
  FROM d JOIN r USING (user_id))
SELECT DATE '{t}' AS target_date, user_id, {_typed(USER_FEATURES, _USER_DOUBLES)} FROM f"""


def user_item_features_legacy_sql(t: date = NEXT_DAY) -> str:
    ages = {f"ui_{a}" for a in ("last_fav_age_after_buy", "last_cart_age_after_buy", "last_buy_age", "last_event_age")}
    fill = ", ".join(f"coalesce(f.{n}, {100 if n in ages else 0}) AS {n}" for n in USER_ITEM_FEATURES)
    return f"""WITH f AS ({user_item_features_sql(t)}),
{EVENTS_CTE},
k AS (SELECT DISTINCT user_id, item_id, category_id FROM events
      WHERE item_id IN (SELECT item_id FROM item_catalog))
SELECT DATE '{t}' AS target_date, k.user_id, k.item_id, k.category_id, {fill}
FROM k LEFT JOIN f ON k.user_id = f.user_id AND k.item_id = f.item_id AND k.category_id = f.category_id"""


def user_category_features_legacy_sql(t: date = NEXT_DAY) -> str:
    ages = {f"uc_{a}" for a in ("last_fav_age_after_buy", "last_cart_age_after_buy", "last_buy_age", "last_event_age")}
    fill = ", ".join(f"coalesce(f.{n}, {100 if n in ages else 0}) AS {n}" for n in USER_CATEGORY_FEATURES)
    return f"""WITH f AS ({user_category_features_sql(t)}),
{EVENTS_CTE},
k AS (SELECT DISTINCT user_id, category_id FROM events
      WHERE category_id IN (SELECT item_category FROM item_catalog))
SELECT DATE '{t}' AS target_date, k.user_id, k.category_id, {fill}
FROM k LEFT JOIN f ON k.user_id = f.user_id AND k.category_id = f.category_id"""


def item_features_legacy_sql(t: date = NEXT_DAY) -> str:
    plain = [n for n in ITEM_FEATURES if n not in ("i_users", "i_events_per_user")]
    fill = ", ".join(f"coalesce(f0.{n}, 0) AS {n}" for n in plain if "cvr" not in n)
    return f"""{_item_parts(t)},
lu AS (
  SELECT item_id, count(*) AS i_users FROM (
    SELECT DISTINCT item_id, user_id, category_id FROM events
    WHERE item_id IN (SELECT item_id FROM item_catalog)) GROUP BY item_id),
f0 AS (
  SELECT d.*, r.i_buyers, r.i_buyers_3d, r.i_users_once, r.i_users_twice, r.i_users_thrice,
    {sql_cvr("s3_4", "s3_1")} AS i_click_cvr_3d,
    {sql_cvr("s3_4", "s3_2")} AS i_fav_cvr_3d,
    CASE WHEN i_carts_1d = 0 THEN 0.0 ELSE {sql_cvr("s3_4", "s3_3")} END AS i_cart_cvr_3d,
    {sql_cvr("i_buys_day2", "i_clicks_day2")} AS i_click_cvr_14d,
    {sql_cvr("i_buys_day2", "i_favs_day2")} AS i_fav_cvr_14d,
    {sql_cvr("i_buys_day2", "i_carts_day2")} AS i_cart_cvr_14d
  FROM d JOIN r USING (item_id)),
f AS (
  SELECT lu.item_id, lu.i_users,
    {fill},
    coalesce(f0.i_click_cvr_3d, 0.0) AS i_click_cvr_3d, coalesce(f0.i_fav_cvr_3d, 0.0) AS i_fav_cvr_3d,
    coalesce(f0.i_cart_cvr_3d, 0.0) AS i_cart_cvr_3d, coalesce(f0.i_click_cvr_14d, 0.0) AS i_click_cvr_14d,
    coalesce(f0.i_fav_cvr_14d, 0.0) AS i_fav_cvr_14d, coalesce(f0.i_cart_cvr_14d, 0.0) AS i_cart_cvr_14d,
    {sql_ratio("coalesce(f0.events, 0)", "lu.i_users")} AS i_events_per_user
  FROM lu LEFT JOIN f0 ON lu.item_id = f0.item_id)
SELECT DATE '{t}' AS target_date, item_id, {_typed(ITEM_FEATURES, _ITEM_DOUBLES)} FROM f"""


def user_features_legacy_sql(t: date = NEXT_DAY) -> str:
    plain = [n for n in USER_FEATURES if n not in ("u_items", "u_events_per_item")]
    ages = {"u_last_buy_age", "u_last_event_age"}
    fill = ", ".join(
        f"coalesce(g.{n}, {100 if n in ages else (0.0 if n in _USER_DOUBLES else 0)}) AS {n}" for n in plain
    )
    return f"""{_user_parts(t)},
lu AS (
  SELECT user_id, count(*) AS u_items FROM (
    SELECT DISTINCT user_id, item_id, category_id FROM events) GROUP BY user_id),
g AS (
  SELECT d.*, r.* EXCLUDE (user_id, u_items),
    {_user_rates()}
  FROM d JOIN r USING (user_id)),
f AS (
  SELECT lu.user_id, lu.u_items, {fill},
    {sql_ratio("coalesce(g.events, 0)", "lu.u_items")} AS u_events_per_item
  FROM lu LEFT JOIN g ON lu.user_id = g.user_id)
SELECT DATE '{t}' AS target_date, user_id, {_typed(USER_FEATURES, _USER_DOUBLES)} FROM f"""


USER_ITEM_FEATURES_SQL = user_item_features_sql()
USER_CATEGORY_FEATURES_SQL = user_category_features_sql()
ITEM_FEATURES_SQL = item_features_sql()
USER_FEATURES_SQL = user_features_sql()
USER_ITEM_FEATURES_LEGACY_SQL = user_item_features_legacy_sql()
USER_CATEGORY_FEATURES_LEGACY_SQL = user_category_features_legacy_sql()
ITEM_FEATURES_LEGACY_SQL = item_features_legacy_sql()
USER_FEATURES_LEGACY_SQL = user_features_legacy_sql()


def feature_backfill_counts_sql(first: date, last: date) -> str:
    """Rows of each feature table for every target day from first to last."""
    makers = [
        ("user_item", user_item_features_sql),
        ("user_category", user_category_features_sql),
        ("item", item_features_sql),
        ("user", user_features_sql),
    ]
    days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    parts = [
        f"SELECT '{name}' AS \"table\", DATE '{d.isoformat()}' AS target_date, count(*) AS \"rows\" FROM ({make(d)})"
        for name, make in makers
        for d in days
    ]
    return "\nUNION ALL\n".join(parts)


FEATURE_SNAPSHOT_BACKFILL_SQL = feature_backfill_counts_sql(date(2026, 3, 29), NEXT_DAY)
