"""The four point-in-time feature tables.

All four read the aged daily rollup (see `rollup`): rows of (target_date, key,
age) with counts. A per-key value such as the age of the last purchase is an
unbounded window over the key, and since the rollup has at most one row per key
and day, the window never holds more rows than there are days of history, even
for the promoted item or a crawler user. Active days are plain row counts, so no
DISTINCT aggregate (and no Expand) is needed.

Default mode cuts history at the target day before grouping. Legacy mode
reproduces the original behaviour, leaks included: keys whose events all fall on
or after the target day still get a row of defaults, reach counts include their
timelines, the item's 3-day cart rate is guarded by day 1 only and the item's
two-week rates use day-2 counts.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.functions.ratios import capped_ratio, rounded_ratio
from basketcast.operators.registry import (
    DOUBLE_FEATURES,
    ITEM_FEATURES,
    ITEM_KEYS,
    USER_CATEGORY_FEATURES,
    USER_CATEGORY_KEYS,
    USER_FEATURES,
    USER_ITEM_FEATURES,
    USER_ITEM_KEYS,
    USER_KEYS,
)
from basketcast.operators.rollup import NEVER, normalise_days, reroll, timeline_totals


def _age() -> Column:
    return F.col("age")


def _sum_if(col: str, cond: Column) -> Column:
    return F.sum(F.when(cond, F.col(col)).otherwise(F.lit(0)))


def _cast_features(df: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    return df.select(
        *keys,
        *[F.col(n).cast("double" if n in DOUBLE_FEATURES else "bigint").alias(n) for n in names],
    )


def _with_last_buy(rows: DataFrame, keys: list[str], never: int) -> DataFrame:
    """Add `last_buy`: the key's least purchase age, `never` when it has none."""
    w = Window.partitionBy(*keys)
    AGE = _age()
    return rows.withColumn(
        "last_buy", F.coalesce(F.min(F.when(F.col("b4") > 0, AGE)).over(w), F.lit(never))
    )


def _pair_aggregates(prefix: str, never: int, buy_windows: bool) -> list[Column]:
    """Aggregates shared by the user-item and user-category tables."""
    AGE = _age()
    after = AGE < F.col("last_buy")
    aggs = [
        F.coalesce(F.min(F.when((F.col("b2") > 0) & after, AGE)), F.lit(never)).alias(
            f"{prefix}_last_fav_age_after_buy"
        ),
        F.coalesce(F.min(F.when((F.col("b3") > 0) & after, AGE)), F.lit(never)).alias(
            f"{prefix}_last_cart_age_after_buy"
        ),
        _sum_if("b1", after).alias(f"{prefix}_clicks_after_buy"),
        _sum_if("b2", after).alias(f"{prefix}_favs_after_buy"),
        _sum_if("b3", after).alias(f"{prefix}_carts_after_buy"),
        _sum_if("n", AGE <= 1).alias(f"{prefix}_events_1d"),
        _sum_if("n", AGE == 2).alias(f"{prefix}_events_day2"),
        _sum_if("n", AGE == 3).alias(f"{prefix}_events_day3"),
        _sum_if("n", AGE == 4).alias(f"{prefix}_events_day4"),
        _sum_if("n", AGE <= 7).alias(f"{prefix}_events_7d"),
        F.sum("b4").alias(f"{prefix}_buys"),
        F.min("last_buy").alias(f"{prefix}_last_buy_age"),
        F.count_if(AGE <= 3).alias(f"{prefix}_active_days_3d"),
        F.count_if(AGE <= 7).alias(f"{prefix}_active_days_7d"),
        F.count_if(AGE <= 21).alias(f"{prefix}_active_days_21d"),
        F.min(AGE).alias(f"{prefix}_last_event_age"),
        F.count(F.lit(1)).alias(f"{prefix}_active_days"),
        F.max("n").alias(f"{prefix}_max_daily_events"),
    ]
    if buy_windows:
        aggs += [_sum_if("b4", AGE <= n).alias(f"{prefix}_buys_{n}d") for n in (1, 2, 3, 7)]
    aggs += [
        F.sum("b1").alias(f"{prefix}_clicks"),
        F.sum("b2").alias(f"{prefix}_favs"),
        F.sum("b3").alias(f"{prefix}_carts"),
        (F.max(AGE) - F.min(AGE) + 1).alias(f"{prefix}_span_days"),
    ]
    return aggs


def _defaults(names: list[str], age_columns: set[str]) -> dict[str, Column]:
    return {n: F.lit(NEVER if n in age_columns else 0) for n in names}


def _legacy_rows(
    features: DataFrame,
    all_keys: DataFrame,
    keys: list[str],
    names: list[str],
    defaults: dict[str, Column],
    targets: list[date],
) -> DataFrame:
    """Give every key seen on any date a row for every target day; fill defaults."""
    choices = F.array(*[F.lit(d) for d in targets])
    base = all_keys.withColumn("target_date", F.explode(choices))
    joined = base.join(features, keys, "left")
    return joined.select(
        *keys, *[F.coalesce(F.col(n), defaults[n]).alias(n) if n in defaults else F.col(n) for n in names]
    )


def user_item_features(
    aged: DataFrame,
    items: DataFrame,
    *,
    never: int = NEVER,
) -> DataFrame:
    """22 features per (target_date, user, item, category) for catalogue items."""
    rows = aged.join(items, "item_id", "left_semi")
    rows = _with_last_buy(rows, USER_ITEM_KEYS, never)
    out = rows.groupBy(*USER_ITEM_KEYS).agg(*_pair_aggregates("ui", never, buy_windows=False))
    return _cast_features(out, USER_ITEM_KEYS, USER_ITEM_FEATURES)


def user_category_features(
    aged: DataFrame,
    categories: DataFrame,
    *,
    never: int = NEVER,
    summed: bool = False,
) -> DataFrame:
    """26 features per (target_date, user, category) for catalogue categories.

    Any item of a catalogue category counts, whether or not it is in the catalogue.
    `summed` says that aged has one row per key and age already.
    """
    rows = aged.join(categories, "category_id", "left_semi")
    rows = rows if summed else reroll(rows, USER_CATEGORY_KEYS)
    rows = _with_last_buy(rows, USER_CATEGORY_KEYS, never)
    out = rows.groupBy(*USER_CATEGORY_KEYS).agg(*_pair_aggregates("uc", never, buy_windows=True))
    return _cast_features(out, USER_CATEGORY_KEYS, USER_CATEGORY_FEATURES)


_PAIR_AGE_COLUMNS = {"last_fav_age_after_buy", "last_cart_age_after_buy", "last_buy_age", "last_event_age"}


def user_item_features_legacy(
    aged: DataFrame, daily: DataFrame, items: DataFrame, targets: Iterable[date] | date
) -> DataFrame:
    """User-item features where pairs seen only on or after the target day get defaults."""
    days = normalise_days(targets)
    features = user_item_features(aged, items)
    keys = daily.join(items, "item_id", "left_semi").select("user_id", "item_id", "category_id").distinct()
    ages = {f"ui_{c}" for c in _PAIR_AGE_COLUMNS}
    return _legacy_rows(
        features, keys, USER_ITEM_KEYS, USER_ITEM_FEATURES, _defaults(USER_ITEM_FEATURES, ages), days
    )


def user_category_features_legacy(
    aged: DataFrame, daily: DataFrame, categories: DataFrame, targets: Iterable[date] | date
) -> DataFrame:
    """User-category features where pairs seen only on or after the target day get defaults."""
    days = normalise_days(targets)
    features = user_category_features(aged, categories)
    keys = daily.join(categories, "category_id", "left_semi").select("user_id", "category_id").distinct()
    ages = {f"uc_{c}" for c in _PAIR_AGE_COLUMNS}
    return _legacy_rows(
        features,
        keys,
        USER_CATEGORY_KEYS,
        USER_CATEGORY_FEATURES,
        _defaults(USER_CATEGORY_FEATURES, ages),
        days,
    )


def _window_counts(prefix: str, windows: list[tuple[str, Column]]) -> list[Column]:
    out = []
    for suffix, cond in windows:
        for code, name in enumerate(["clicks", "favs", "carts", "buys"], start=1):
            out.append(_sum_if(f"b{code}", cond).alias(f"{prefix}_{name}_{suffix}"))
    return out


def _reach(totals: DataFrame, key: str, prefix: str, counterpart: str) -> DataFrame:
    """Counterparts per key: touched, bought, bought in 3 days, with 1, 2 or 3 events."""
    tl_n = F.col("tl_events")
    return totals.groupBy("target_date", key).agg(
        F.count(F.lit(1)).alias(f"{prefix}_{counterpart}"),
        F.count_if(F.col("tl_buys") > 0).alias("_bought"),
        F.count_if(F.col("tl_buys_3d") > 0).alias("_bought_3d"),
        F.count_if(tl_n == 1).alias("_once"),
        F.count_if(tl_n == 2).alias("_twice"),
        F.count_if(tl_n == 3).alias("_thrice"),
    )


def item_features(
    aged: DataFrame,
    items: DataFrame,
    *,
    legacy: bool = False,
    legacy_users: DataFrame | None = None,
    never: int = NEVER,
) -> DataFrame:
    """37 popularity and conversion features per (target_date, item) for catalogue items.

    The item's daily rows hold at most one row per day, so the promoted item costs
    no more than any other in the window; its many users are counted from the
    per-timeline totals with partial aggregation.
    """
    scoped = aged.join(items, "item_id", "left_semi")
    rows = _with_last_buy(reroll(scoped, ITEM_KEYS), ITEM_KEYS, never)
    AGE = _age()
    on_last = AGE == F.col("last_buy")
    daily_part = rows.groupBy(*ITEM_KEYS).agg(
        *_window_counts(
            "i",
            [("1d", AGE <= 1), ("day2", AGE == 2), ("day3", AGE == 3), ("7d", AGE <= 7), ("14d", AGE <= 14)],
        ),
        *[_sum_if(f"b{c}", AGE <= 3).alias(f"_3d_{c}") for c in (1, 2, 3, 4)],
        F.sum("b4").alias("i_buys"),
        _sum_if("b1", on_last).alias("i_clicks_on_last_buy_day"),
        _sum_if("b2", on_last).alias("i_favs_on_last_buy_day"),
        _sum_if("b3", on_last).alias("i_carts_on_last_buy_day"),
        F.sum("n").alias("_events"),
    )
    reach = _reach(timeline_totals(scoped), "item_id", "i", "users").select(
        *ITEM_KEYS,
        "i_users",
        F.col("_bought").alias("i_buyers"),
        F.col("_bought_3d").alias("i_buyers_3d"),
        F.col("_once").alias("i_users_once"),
        F.col("_twice").alias("i_users_twice"),
        F.col("_thrice").alias("i_users_thrice"),
    )
    joined = daily_part.join(reach, ITEM_KEYS)
    c = F.col
    buys3 = c("_3d_4")
    if legacy:
        cart_3d = F.when(c("i_carts_1d") == 0, F.lit(0.0)).otherwise(capped_ratio(buys3, c("_3d_3")))
        two_week = [capped_ratio(c("i_buys_day2"), c(f"i_{x}_day2")) for x in ("clicks", "favs", "carts")]
    else:
        cart_3d = capped_ratio(buys3, c("_3d_3"))
        two_week = [capped_ratio(c("i_buys_14d"), c(f"i_{x}_14d")) for x in ("clicks", "favs", "carts")]
    out = joined.select(
        "*",
        capped_ratio(buys3, c("_3d_1")).alias("i_click_cvr_3d"),
        capped_ratio(buys3, c("_3d_2")).alias("i_fav_cvr_3d"),
        cart_3d.alias("i_cart_cvr_3d"),
        two_week[0].alias("i_click_cvr_14d"),
        two_week[1].alias("i_fav_cvr_14d"),
        two_week[2].alias("i_cart_cvr_14d"),
    )
    if legacy_users is not None:
        out = out.drop("i_users").join(legacy_users, ITEM_KEYS, "right")
        out = out.select(
            *ITEM_KEYS,
            "i_users",
            *[F.coalesce(c(n), F.lit(0)).alias(n) for n in ITEM_FEATURES if n not in ("i_users", "i_events_per_user")],
            F.coalesce(c("_events"), F.lit(0)).alias("_events"),
        )
    out = out.withColumn("i_events_per_user", rounded_ratio(c("_events"), c("i_users")))
    return _cast_features(out, ITEM_KEYS, ITEM_FEATURES)


def item_features_legacy(
    aged: DataFrame, daily: DataFrame, items: DataFrame, targets: Iterable[date] | date
) -> DataFrame:
    """Item features reproducing the original leak, guard and window defects."""
    days = normalise_days(targets)
    timelines_any_date = (
        daily.join(items, "item_id", "left_semi")
        .select("user_id", "item_id", "category_id")
        .distinct()
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("i_users"))
    )
    legacy_users = _per_target(timelines_any_date, days)
    return item_features(aged, items, legacy=True, legacy_users=legacy_users)


def user_features(
    aged: DataFrame,
    *,
    legacy_items: DataFrame | None = None,
    never: int = NEVER,
) -> DataFrame:
    """39 activity and conversion features per (target_date, user) over all items."""
    rows = reroll(aged, USER_KEYS)
    AGE = _age()
    c = F.col
    daily_part = rows.groupBy(*USER_KEYS).agg(
        *_window_counts("u", [("7d", AGE <= 7), ("21d", AGE <= 21), ("1d", AGE <= 1), ("3d", AGE <= 3)]),
        F.coalesce(F.min(F.when(c("b4") > 0, AGE)), F.lit(never)).alias("u_last_buy_age"),
        F.count_if(AGE <= 3).alias("u_active_days_3d"),
        F.count_if(AGE <= 7).alias("u_active_days_7d"),
        F.count_if(AGE <= 21).alias("u_active_days_21d"),
        F.min(AGE).alias("u_last_event_age"),
        F.count(F.lit(1)).alias("u_active_days"),
        F.max("n").alias("u_max_daily_events"),
        F.sum("n").alias("_events"),
    )
    reach = _reach(timeline_totals(aged), "user_id", "u", "items").select(
        *USER_KEYS,
        "u_items",
        F.col("_bought").alias("u_items_bought"),
        F.col("_bought_3d").alias("u_items_bought_3d"),
        F.col("_once").alias("u_items_once"),
        F.col("_twice").alias("u_items_twice"),
        F.col("_thrice").alias("u_items_thrice"),
    )
    out = daily_part.join(reach, USER_KEYS)
    rates = []
    for n in (7, 21):
        for x, name in (("clicks", "click"), ("favs", "fav"), ("carts", "cart")):
            rates.append(capped_ratio(c(f"u_buys_{n}d"), c(f"u_{x}_{n}d")).alias(f"u_{name}_cvr_{n}d"))
    out = out.select(
        "*",
        *rates,
        c("u_buys_1d").alias("u_recent_buys_1d"),
        c("u_buys_3d").alias("u_recent_buys_3d"),
        c("u_buys_7d").alias("u_recent_buys_7d"),
    )
    if legacy_items is not None:
        ages = {"u_last_buy_age", "u_last_event_age"}
        out = out.drop("u_items").join(legacy_items, USER_KEYS, "right")
        out = out.select(
            *USER_KEYS,
            "u_items",
            *[
                F.coalesce(c(n), F.lit(NEVER if n in ages else 0)).alias(n)
                for n in USER_FEATURES
                if n not in ("u_items", "u_events_per_item")
            ],
            F.coalesce(c("_events"), F.lit(0)).alias("_events"),
        )
    out = out.withColumn("u_events_per_item", rounded_ratio(c("_events"), c("u_items")))
    return _cast_features(out, USER_KEYS, USER_FEATURES)


def user_features_legacy(aged: DataFrame, daily: DataFrame, targets: Iterable[date] | date) -> DataFrame:
    """User features where future-only items inflate reach and deflate the per-item mean."""
    days = normalise_days(targets)
    items_any_date = (
        daily.select("user_id", "item_id", "category_id")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("u_items"))
    )
    return user_features(aged, legacy_items=_per_target(items_any_date, days))


def _per_target(df: DataFrame, days: list[date]) -> DataFrame:
    return df.withColumn("target_date", F.explode(F.array(*[F.lit(d) for d in days])))
