"""The feature registry: column names of the four feature tables in merged order.

The merged candidate row is user-item (22), user-category (26), item (37) and
user (39) features, 124 in all. Positions in MERGED_FEATURES are the zero-based
positions used by downstream consumers; MODEL_INPUTS names the 16 features the
ensemble is trained on (no user feature is among them).
"""

from __future__ import annotations

USER_ITEM_FEATURES = [
    "ui_last_fav_age_after_buy",
    "ui_last_cart_age_after_buy",
    "ui_clicks_after_buy",
    "ui_favs_after_buy",
    "ui_carts_after_buy",
    "ui_events_1d",
    "ui_events_day2",
    "ui_events_day3",
    "ui_events_day4",
    "ui_events_7d",
    "ui_buys",
    "ui_last_buy_age",
    "ui_active_days_3d",
    "ui_active_days_7d",
    "ui_active_days_21d",
    "ui_last_event_age",
    "ui_active_days",
    "ui_max_daily_events",
    "ui_clicks",
    "ui_favs",
    "ui_carts",
    "ui_span_days",
]

USER_CATEGORY_FEATURES = [
    "uc_last_fav_age_after_buy",
    "uc_last_cart_age_after_buy",
    "uc_clicks_after_buy",
    "uc_favs_after_buy",
    "uc_carts_after_buy",
    "uc_events_1d",
    "uc_events_day2",
    "uc_events_day3",
    "uc_events_day4",
    "uc_events_7d",
    "uc_buys",
    "uc_last_buy_age",
    "uc_active_days_3d",
    "uc_active_days_7d",
    "uc_active_days_21d",
    "uc_last_event_age",
    "uc_active_days",
    "uc_max_daily_events",
    "uc_buys_1d",
    "uc_buys_2d",
    "uc_buys_3d",
    "uc_buys_7d",
    "uc_clicks",
    "uc_favs",
    "uc_carts",
    "uc_span_days",
]

# Behaviour names in code order 1-4, as used in item and user feature names.
BEHAVIOR_NAMES = ["clicks", "favs", "carts", "buys"]

ITEM_FEATURES = (
    [f"i_{b}_1d" for b in BEHAVIOR_NAMES]
    + [f"i_{b}_day2" for b in BEHAVIOR_NAMES]
    + [f"i_{b}_day3" for b in BEHAVIOR_NAMES]
    + [f"i_{b}_7d" for b in BEHAVIOR_NAMES]
    + [f"i_{b}_14d" for b in BEHAVIOR_NAMES]
    + [
        "i_click_cvr_3d",
        "i_fav_cvr_3d",
        "i_cart_cvr_3d",
        "i_click_cvr_14d",
        "i_fav_cvr_14d",
        "i_cart_cvr_14d",
        "i_buys",
        "i_clicks_on_last_buy_day",
        "i_favs_on_last_buy_day",
        "i_carts_on_last_buy_day",
        "i_users",
        "i_buyers",
        "i_buyers_3d",
        "i_users_once",
        "i_users_twice",
        "i_users_thrice",
        "i_events_per_user",
    ]
)

USER_FEATURES = (
    [f"u_{b}_7d" for b in BEHAVIOR_NAMES]
    + [f"u_{b}_21d" for b in BEHAVIOR_NAMES]
    + [
        "u_click_cvr_7d",
        "u_fav_cvr_7d",
        "u_cart_cvr_7d",
        "u_click_cvr_21d",
        "u_fav_cvr_21d",
        "u_cart_cvr_21d",
        "u_last_buy_age",
        "u_active_days_3d",
        "u_active_days_7d",
        "u_active_days_21d",
        "u_last_event_age",
        "u_active_days",
        "u_max_daily_events",
        "u_recent_buys_1d",
        "u_recent_buys_3d",
        "u_recent_buys_7d",
    ]
    + [f"u_{b}_1d" for b in BEHAVIOR_NAMES]
    + [f"u_{b}_3d" for b in BEHAVIOR_NAMES]
    + [
        "u_items",
        "u_items_bought",
        "u_items_bought_3d",
        "u_items_once",
        "u_items_twice",
        "u_items_thrice",
        "u_events_per_item",
    ]
)

MERGED_FEATURES = USER_ITEM_FEATURES + USER_CATEGORY_FEATURES + ITEM_FEATURES + USER_FEATURES

# Zero-based merged positions of the 16 model inputs.
MODEL_INPUT_POSITIONS = [1, 2, 4, 5, 9, 12, 15, 17, 18, 20, 23, 27, 48, 50, 62, 66]
MODEL_INPUTS = [MERGED_FEATURES[p] for p in MODEL_INPUT_POSITIONS]

# Ratio features are DOUBLE; every other feature is BIGINT.
DOUBLE_FEATURES = frozenset(
    name for name in MERGED_FEATURES if "_cvr_" in name or name.endswith("_per_user") or name.endswith("_per_item")
)

USER_ITEM_KEYS = ["target_date", "user_id", "item_id", "category_id"]
USER_CATEGORY_KEYS = ["target_date", "user_id", "category_id"]
ITEM_KEYS = ["target_date", "item_id"]
USER_KEYS = ["target_date", "user_id"]

assert len(USER_ITEM_FEATURES) == 22
assert len(USER_CATEGORY_FEATURES) == 26
assert len(ITEM_FEATURES) == 37
assert len(USER_FEATURES) == 39
assert len(MERGED_FEATURES) == 124
