"""Event timelines: each (user, item, category)'s events in time order.

Events are first counted per (key, hour, behaviour) with map-side combine, so a
key with thousands of identical clicks ships one row per hour and code; the
array is expanded back to one element per event inside the final row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.operators.rollup import TIMELINE_KEYS

TIMELINE_COLUMNS = TIMELINE_KEYS + ["events", "n_events", "first_ts", "last_ts"]


def _expand(sorted_counts: F.Column) -> F.Column:
    return F.flatten(
        F.transform(
            sorted_counts,
            lambda x: F.array_repeat(F.struct(x["ts"].alias("ts"), x["behavior"].alias("behavior")), x["n"].cast("int")),
        )
    )


def build_timelines(events: DataFrame) -> DataFrame:
    """One row per key: events ARRAY<STRUCT<ts, behavior>> sorted by ts, then behavior."""
    counted = events.groupBy(*TIMELINE_KEYS, "ts", "behavior").agg(F.count(F.lit(1)).alias("n"))
    grouped = counted.groupBy(*TIMELINE_KEYS).agg(
        F.array_sort(F.collect_list(F.struct("ts", "behavior", "n"))).alias("_counts")
    )
    return with_summary(grouped.select(*TIMELINE_KEYS, _expand(F.col("_counts")).alias("events")))


def with_summary(timelines: DataFrame) -> DataFrame:
    return timelines.select(
        *TIMELINE_KEYS,
        "events",
        F.size("events").cast("bigint").alias("n_events"),
        F.get("events", 0)["ts"].alias("first_ts"),
        F.element_at("events", -1)["ts"].alias("last_ts"),
    )


def daily_slices(events: DataFrame) -> DataFrame:
    """The part of each timeline that lies on one event date: keys, event_date, events in order."""
    counted = events.groupBy(*TIMELINE_KEYS, "event_date", "ts", "behavior").agg(F.count(F.lit(1)).alias("n"))
    grouped = counted.groupBy(*TIMELINE_KEYS, "event_date").agg(
        F.array_sort(F.collect_list(F.struct("ts", "behavior", "n"))).alias("_counts")
    )
    return grouped.select(*TIMELINE_KEYS, _expand(F.col("_counts")).alias("events"), "event_date")


def join_slices(slices: DataFrame) -> DataFrame:
    """Whole timelines from their daily slices, laid end to end by date."""
    grouped = slices.groupBy(*TIMELINE_KEYS).agg(F.array_sort(F.collect_list(F.struct("event_date", "events"))).alias("_days"))
    return with_summary(grouped.select(*TIMELINE_KEYS, F.flatten(F.col("_days.events")).alias("events")))
