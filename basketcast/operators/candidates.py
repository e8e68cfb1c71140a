"""Purchase candidates: the candidate rule, the merged 124-feature row and model vectors.

A user-item pair is a candidate for a target day when it had an event in the
last seven days and at least two events on its busiest day (which may be older).
The merged row appends the pair's user-category, item and user features by
inner joins, so a pair whose logged category is not a catalogue category drops
out there.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcast.operators.registry import (
    ITEM_KEYS,
    MERGED_FEATURES,
    MODEL_INPUTS,
    USER_CATEGORY_KEYS,
    USER_ITEM_KEYS,
    USER_KEYS,
)
from basketcast.operators.rollup import TIMELINE_KEYS, with_targets


def candidate_rule(user_item: DataFrame) -> DataFrame:
    """Rows of the user-item table that pass the candidate rule."""
    return user_item.where((F.col("ui_events_7d") > 0) & (F.col("ui_max_daily_events") >= 2))


def with_candidate_targets(daily: DataFrame, days: Sequence[date], partitions: int) -> DataFrame:
    """Like `with_targets`, without the days on which a pair can't pass the candidate rule.

    Most pairs never have two events on a day or are long forgotten, so their daily rows
    drop out before they are repeated, sorted and summed per target day. Some days that
    fail the rule stay, so it must still be applied.
    """
    pair = Window.partitionBy(*TIMELINE_KEYS)
    marked = daily.repartition(partitions, *TIMELINE_KEYS).select(
        "*",
        F.min(F.when(F.col("n") >= 2, F.col("event_date"))).over(pair).alias("_busy"),
        F.max("event_date").over(pair).alias("_last"),
    )
    marked = marked.where((F.col("_busy") < F.lit(max(days))) & (F.date_add("_last", 7) >= F.lit(min(days))))
    possible = (F.col("target_date") > F.col("_busy")) & (F.col("target_date") <= F.date_add("_last", 7))
    return with_targets(marked, days).where(possible).drop("_busy", "_last")


def merge_features(
    candidates: DataFrame,
    user_category: DataFrame,
    item: DataFrame,
    user: DataFrame | None,
    broadcast_item: bool = False,
) -> DataFrame:
    """Candidates with all 124 features in merged order.

    `user` may be None when only model inputs are needed: no user feature is a
    model input and every candidate's user has a user row, so that join would
    neither filter nor add a used column.

    A hot item has a large share of the candidates, which a shuffle join on the
    item would send to one task. With `broadcast_item` (the caller has bounded
    the item table's rows) the item features are broadcast instead; otherwise
    adaptive execution splits the skewed partition at run time.
    """
    if broadcast_item:
        item = F.broadcast(item)
    merged = candidates.join(user_category, USER_CATEGORY_KEYS).join(item, ITEM_KEYS)
    if user is None:
        return merged
    return merged.join(user, USER_KEYS).select(*USER_ITEM_KEYS, *MERGED_FEATURES)


def feature_array(columns: list[str] = MODEL_INPUTS) -> F.Column:
    """The named features as one ARRAY<DOUBLE>, in the given order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def model_vectors(merged: DataFrame, columns: list[str] = MODEL_INPUTS) -> DataFrame:
    """Keys and the ordered model inputs as `features`."""
    return merged.select(*USER_ITEM_KEYS, feature_array(columns).alias("features"))
