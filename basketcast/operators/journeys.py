"""What users do one after the other: carts before purchases, funnels, sessions, waiting times, paths.

All functions take validated events. Repeated clicks are first counted per hour with
map-side combine, so one user's or pair's group holds at most one row per hour
(and code), however often the user acted.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.operators.rollup import TIMELINE_KEYS
from basketcast.session import run_dir
from basketcast.sources.actions import CART, CLICK, FAVOURITE, PURCHASE


def last_cart_before_purchase(events: DataFrame) -> DataFrame:
    """One row per purchase event, with the latest cart add of the same user and item up to its hour.

    An as-of join without a join: carts and purchases of a pair are sorted together, and the
    latest cart time is carried forward. Carts of the same hour sort first. A purchase without an earlier
    cart has nulls; identical purchases each keep their row.
    """
    buys = F.count_if(F.col("behavior") == PURCHASE)
    carted = F.max(F.when(F.col("behavior") == CART, F.col("ts")))
    hourly = (
        events.where(F.col("behavior").isin(CART, PURCHASE))
        .groupBy("user_id", "item_id", "ts", "category_id").agg(buys.cast("int").alias("buys"), carted.alias("cart_ts"))
    )
    # Rows of one hour are peers of this range, so every purchase sees the carts of its own hour.
    so_far = Window.partitionBy("user_id", "item_id").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = hourly.withColumn("cart_ts", F.max("cart_ts").over(so_far)).where("buys > 0")
    hours = F.expr("CAST(CAST(ts - cart_ts AS INTERVAL HOUR) AS BIGINT)")
    return found.select(
        "user_id", "item_id", "category_id", F.col("ts").alias("purchase_ts"), "cart_ts", hours.alias("hours_since_cart"),
        F.explode(F.array_repeat(F.lit(0), F.col("buys"))).alias("_copy"),
    ).drop("_copy")


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Per category: runs of a click, then a favourite or cart add, then a purchase, and how far they got.

    Each (user, item, category) timeline is walked in order of hour, then code. Events other than the
    awaited one are passed over. Equal events of one hour can advance a run only once, so they are walked as one.
    """
    hourly = events.groupBy(*TIMELINE_KEYS, "ts", "behavior").agg(F.count("*").alias("n"))
    walked = F.col("behavior").between(CLICK, PURCHASE)
    timelines = hourly.groupBy(*TIMELINE_KEYS).agg(
        F.sort_array(F.collect_list(F.when(walked, F.struct("ts", "behavior")))).alias("steps"),
        F.sum(F.when(F.col("behavior") == PURCHASE, F.col("n")).otherwise(0)).alias("purchases"),
    )

    def step(run: Column, event: Column) -> Column:
        b = event["behavior"]
        starts = (run["stage"] == 0) & (b == CLICK)
        advances = (run["stage"] == 1) & b.isin(FAVOURITE, CART)
        completes = (run["stage"] == 2) & (b == PURCHASE)
        stage = F.when(starts, 1).when(advances, 2).when(completes, 0).otherwise(run["stage"])
        counts = zip(("started", "advanced", "completed"), (starts, advances, completes))
        return F.struct(stage.alias("stage"), *((run[c] + hit.cast("long")).alias(c) for c, hit in counts))

    none_yet = F.struct(F.lit(0).alias("stage"), *(F.lit(0).cast("long").alias(c) for c in ("started", "advanced", "completed")))
    runs = timelines.select("category_id", "purchases", F.aggregate("steps", none_yet, step).alias("run"))
    return runs.groupBy("category_id").agg(
        *(F.sum(f"run.{c}").alias(c) for c in ("started", "advanced", "completed")), F.sum("purchases").alias("purchases")
    )


def sessions(events: DataFrame, pause_hours: int = 2) -> DataFrame:
    """Each user's sessions: events that follow each other within less than `pause_hours`.

    Sessions are found among a user's distinct active hours, a small group even for a
    crawler, and then joined to the events by user and hour, which spreads such a user over tasks.
    """
    b = F.col("behavior")
    codes = {"clicks": CLICK, "favs": FAVOURITE, "carts": CART, "buys": PURCHASE}
    hourly = events.groupBy("user_id", "ts", "item_id").agg(
        F.count("*").alias("events"), *(F.count_if(b == code).alias(name) for name, code in codes.items())
    )
    by_time = Window.partitionBy("user_id").orderBy("ts")
    pause = F.col("ts") >= F.lag("ts").over(by_time) + F.make_dt_interval(hours=F.lit(pause_hours))
    first = F.when(F.coalesce(pause, F.lit(True)), F.col("ts"))
    hours = events.select("user_id", "ts").distinct().withColumn("first", first)
    starts = hours.select("user_id", "ts", F.max("first").over(by_time).alias("session_start"))
    counts = ["events", *codes]
    per_item = (
        hourly.join(starts, ["user_id", "ts"]).groupBy("user_id", "session_start", "item_id")
        .agg(F.max("ts").alias("ts"), *(F.sum(c).alias(c) for c in counts))
    )
    return per_item.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"), *(F.sum(c).alias(c) for c in counts), F.count("*").alias("items")
    )


def cart_survival(events: DataFrame, first: date, last: date) -> DataFrame:
    """Kaplan-Meier estimate of the share of carted items not yet bought, by days since the first cart add.

    A case is a user and item with a cart add between the two dates. It ends with the first purchase in the
    same hour or later, or unbought (censored) on the last date.
    """
    observed = events.where(F.col("event_date").between(F.lit(first), F.lit(last)))
    cases = observed.where(F.col("behavior").isin(CART, PURCHASE)).groupBy("user_id", "item_id").agg(
        F.min(F.when(F.col("behavior") == CART, F.col("ts"))).alias("carted"),
        F.collect_set(F.when(F.col("behavior") == PURCHASE, F.col("ts"))).alias("buys"),
    ).where("carted IS NOT NULL")
    bought = F.array_min(F.filter("buys", lambda ts: ts >= F.col("carted")))
    ended = cases.select("carted", bought.alias("bought"))
    days = F.datediff(F.coalesce(F.to_date("bought"), F.lit(last)), F.to_date("carted"))
    per_day = ended.groupBy(days.alias("days")).agg(
        F.count("bought").alias("bought"), F.count_if(F.col("bought").isNull()).alias("censored")
    )
    # One row per day of the observed range.
    later = Window.orderBy("days").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = per_day.withColumn("at_risk", F.sum(F.col("bought") + F.col("censored")).over(later))
    return at_risk.select(
        "days", "at_risk", "bought", "censored", F.product(1 - F.col("bought") / F.col("at_risk")).over(so_far).alias("unbought")
    )


def paths_to_purchase(events: DataFrame, percent: int = 2) -> DataFrame:
    """Frequent paths of daily behaviour up to the first purchase of each (user, item, category) timeline.

    A path is a list of code sets such as '13>4'. A timeline contains it if each set is part of
    a different day's set, in that order. Paths with a purchase in at least `percent` of all such timelines are returned,
    whatever their length.
    """
    daily = events.where(F.col("behavior").between(CLICK, PURCHASE)).groupBy(*TIMELINE_KEYS, "event_date").agg(
        F.sort_array(F.collect_set("behavior")).alias("codes")
    )
    days = F.sort_array(F.collect_list(F.struct("event_date", "codes"))).alias("days")
    bought = F.array_min(F.transform(F.filter("days", lambda d: F.array_contains(d.codes, PURCHASE)), lambda d: d.event_date))
    timelines = daily.groupBy(*TIMELINE_KEYS).agg(days).withColumn("bought", bought).where("bought IS NOT NULL")
    until = F.filter("days", lambda d: d.event_date <= F.col("bought"))
    # Mining reads the sequences many times.
    path = run_dir(events.sparkSession, "purchase_sequences")
    timelines.select(F.transform(until, lambda d: d.codes).alias("sequence")).write.parquet(path)
    sequences = events.sparkSession.read.parquet(path)
    total = sequences.count()
    needed = max(1, -(-percent * total // 100))
    # Half a timeline less, so that rounding can't raise the limit.
    miner = PrefixSpan(minSupport=(needed - 0.5) / max(total, 1), maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(sequences)
    steps = F.transform("sequence", lambda codes: F.array_join(F.sort_array(codes).cast("array<string>"), ""))
    return found.where(F.exists("sequence", lambda codes: F.array_contains(codes, PURCHASE))).select(
        F.array_join(steps, ">").alias("path"), F.col("freq").alias("timelines"), (F.col("freq") / total).alias("share")
    )
