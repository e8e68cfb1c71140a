"""Daily rollup of events and its point-in-time view for target days.

Every feature table reads the same rollup: one row per (user, item, category,
event day) with the number of events and one count per behaviour code. It is
computed with partial (map-side) aggregation, so repeated clicks never cross the
network one by one, and a hot item or user has at most one row per day and
counterpart afterwards.

For a target day T, an event's age is the number of days from its date to T; age
1 is the day before T. Only ages >= 1 are history. Several target days are
handled in one pass: each daily row is repeated once for every target day after
it (a generator over the small list of days, not a join).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.sources.actions import CART, CLICK, FAVOURITE, PURCHASE

TIMELINE_KEYS = ["user_id", "item_id", "category_id"]
COUNT_COLUMNS = ["n", "b1", "b2", "b3", "b4"]

# Age reported when something never happened; it also takes part in comparisons.
NEVER = 100

# Daily rows of one task, counted once per target day: up to about 800 MB while they are sorted and summed.
TASK_ROWS = 1_000_000


def daily_rollup(events: DataFrame, more_keys: Sequence[str] = ()) -> DataFrame:
    """(user, item, category, event_date and more_keys) with n and per-code counts b1..b4.

    `events` may still hold invalid rows (a NULL key, code or hour, as from
    `typed_actions`): they count nowhere, and a group without a valid row is
    dropped after the aggregate. Filtering there rather than before keeps each
    parse check to one evaluation per row.
    """
    b = F.col("behavior")
    valid = F.col("behavior").isNotNull() & F.col("event_date").isNotNull()
    for key in TIMELINE_KEYS:
        valid = valid & F.col(key).isNotNull()
    return (
        events.groupBy(*TIMELINE_KEYS, "event_date", *more_keys)
        .agg(
            F.count_if(valid).alias("n"),
            F.count_if(valid & (b == CLICK)).alias("b1"),
            F.count_if(valid & (b == FAVOURITE)).alias("b2"),
            F.count_if(valid & (b == CART)).alias("b3"),
            F.count_if(valid & (b == PURCHASE)).alias("b4"),
        )
        .where(F.col("n") > 0)
    )


def bounded_rollup(events: DataFrame) -> DataFrame:
    """`daily_rollup` in more tasks on a longer log, not in larger ones."""
    tasks = max(events.sparkSession.sparkContext.defaultParallelism, 1 + events.count() // TASK_ROWS)
    return daily_rollup(events.repartition(tasks, *TIMELINE_KEYS, "event_date"))


def normalise_days(days: Iterable[date] | date) -> list[date]:
    if isinstance(days, date):
        return [days]
    out = sorted(set(days))
    if not out:
        raise ValueError("at least one target day is required")
    return out


# Keys by which several-day feature computations are clustered before the days are attached.
PAIR_CLUSTER = TIMELINE_KEYS
USER_CATEGORY_CLUSTER = ["user_id", "category_id"]


def with_targets(
    daily: DataFrame,
    targets: Iterable[date] | date,
    cluster_by: Sequence[str] | None = None,
    arrival: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Attach target_date and age to daily rows, keeping only history (age >= 1).

    The cut is made by the generator itself (a row yields the target days after
    its date, possibly none), not by a filter on event_date: such a filter would
    be pushed below the rollup's aggregate and re-run the hour parse per log row.

    With `cluster_by` and several days or `partitions` (a key the consumer groups by, together
    with target_date), the daily rows are hash-partitioned by that key before
    they are repeated per day. That partitioning already satisfies the
    consumer's windows and aggregates on (target_date, key), so one copy of the
    rows is shuffled instead of one per target day. The partition count is
    explicit (`partitions`, else the session's shuffle partitions): adaptive coalescing
    would size it by the rows before they multiply. Only keys without a hot value belong
    here: a (user, item, category) or (user, category) key spreads a hot item
    or user over many partitions, an item key alone would not.

    `arrival` names a column with the day on which a row's events reached the log.
    A row is then history only for target days after it, and the rows of one key
    and day are added up per target day.
    """
    days = normalise_days(targets)
    if cluster_by and (partitions or len(days) > 1):
        daily = daily.repartition(partitions or int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cluster_by)
    choices = F.array(*[F.lit(d) for d in days])
    known = F.greatest("event_date", arrival) if arrival else F.col("event_date")
    return _aged(daily.withColumn("target_date", F.explode(F.filter(choices, lambda t: t > known))), arrival)


def with_wanted_targets(
    daily: DataFrame, wanted: DataFrame, key: Sequence[str], arrival: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Like `with_targets`, but only for the (key, target_date) in `wanted`, which are distinct.

    Daily rows of other keys drop out before anything is aggregated, and a row is
    repeated only for the days on which its key is wanted. With `partitions` the
    rows are first dealt into so many by `key`, which must not be a hot one.
    """
    known = F.greatest("event_date", arrival) if arrival else F.col("event_date")
    if partitions:
        daily = daily.repartition(partitions, *key)
    return _aged(daily.join(wanted, list(key)).where(F.col("target_date") > known), arrival)


def summed_by_day(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Daily rows summed to a coarser key, before they are repeated per target day."""
    return daily.groupBy(*keys, "event_date").agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])


def _aged(attached: DataFrame, arrival: str | None) -> DataFrame:
    if arrival:
        sums = [F.sum(c).alias(c) for c in COUNT_COLUMNS]
        attached = attached.groupBy("target_date", *TIMELINE_KEYS, "event_date").agg(*sums)
    return attached.withColumn("age", F.datediff("target_date", "event_date"))


def reroll(aged: DataFrame, keys: list[str]) -> DataFrame:
    """Sum the counts of aged daily rows to a coarser key, one row per key and age."""
    return aged.groupBy(*keys, "age").agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])


def timeline_totals(aged: DataFrame) -> DataFrame:
    """Per (target_date, user, item, category): events, purchases, purchases in 3 days."""
    return aged.groupBy("target_date", *TIMELINE_KEYS).agg(
        F.sum("n").alias("tl_events"),
        F.sum("b4").alias("tl_buys"),
        F.sum(F.when(F.col("age") <= 3, F.col("b4")).otherwise(0)).alias("tl_buys_3d"),
    )
