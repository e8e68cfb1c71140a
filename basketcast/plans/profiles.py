"""Profiling jobs over the behaviour log and the catalogue.

These describe the data the prediction depends on: traffic per day and hour,
category funnels, best sellers, cart-to-purchase conversion, catalogue coverage,
category conflicts, late arrivals and re-delivered rows. The `approx_*` jobs
answer the heaviest questions with mergeable sketches (HyperLogLog, frequent
items, quantile summaries) whose memory is fixed however hot a key is.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketcast.functions.ratios import capped_ratio, rounded_ratio
from basketcast.plans.candidates import day_range
from basketcast.plans.common import NEXT_DAY, ShopData
from basketcast.session import table_path
from basketcast.sources.actions import CART, CLICK, FAVOURITE, PURCHASE, RAW_ACTIONS_SCHEMA, load_events, read_actions
from basketcast.sources.catalog import catalog_listings, read_catalog


def _events(spark: SparkSession, data_dir: str, keep_landed_at: bool = False) -> DataFrame:
    return load_events(spark, table_path(data_dir, "user_actions"), keep_landed_at=keep_landed_at)


def daily_behavior_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, distinct users and distinct items per (event_date, behavior), unknown codes included."""
    return _events(spark, data_dir).groupBy("event_date", "behavior").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"),
    )


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour of day and behaviour (codes 1-4) and each hour's share of the code."""
    counts = (
        _events(spark, data_dir)
        .where(F.col("behavior").between(1, 4))
        .groupBy(F.hour("ts").alias("hour"), "behavior")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    total = F.sum("events").over(Window.partitionBy("behavior"))
    return counts.select(
        F.col("hour").cast("int"), "behavior", "events", (F.col("events") / total).alias("share")
    )


def _last_week(events: DataFrame, day: date) -> DataFrame:
    age = F.datediff(F.lit(day), F.col("event_date"))
    return events.where((F.col("event_date") < F.lit(day)) & (age <= 7))


def category_conversion_summary(spark: SparkSession, data_dir: str, target_date: date = NEXT_DAY) -> DataFrame:
    """Each category's last-week clicks, favourites, cart adds, purchases, buyers and rates."""
    b = F.col("behavior")
    counts = _last_week(_events(spark, data_dir), target_date).groupBy("category_id").agg(
        F.count_if(b == CLICK).alias("clicks"),
        F.count_if(b == FAVOURITE).alias("favs"),
        F.count_if(b == CART).alias("carts"),
        F.count_if(b == PURCHASE).alias("buys"),
        F.count_distinct(F.when(b == PURCHASE, F.col("user_id"))).alias("buyers"),
    )
    return counts.select(
        "*",
        capped_ratio(F.col("buys"), F.col("clicks")).alias("click_cvr"),
        capped_ratio(F.col("buys"), F.col("carts")).alias("cart_cvr"),
    )


def top_items_per_category(
    spark: SparkSession, data_dir: str, target_date: date = NEXT_DAY, per_category: int = 3
) -> DataFrame:
    """The best-selling catalogue items of each catalogue category over the last week."""
    data = ShopData.load(spark, data_dir)
    buys = (
        _last_week(data.events, target_date)
        .where(F.col("behavior") == PURCHASE)
        .join(data.items, "item_id", "left_semi")
        .join(data.categories, "category_id", "left_semi")
        .groupBy("category_id", "item_id")
        .agg(F.count(F.lit(1)).alias("buys"))
    )
    w = Window.partitionBy("category_id").orderBy(F.col("buys").desc(), F.col("item_id"))
    return (
        buys.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= per_category)
        .select("category_id", "rank", "item_id", "buys")
    )


def cart_to_next_day_purchase(
    spark: SparkSession, data_dir: str, first: date = date(2026, 3, 2), last: date = date(2026, 3, 31)
) -> DataFrame:
    """Per cart day: pairs with a cart add, how many were bought the next day, and the rate."""
    events = _events(spark, data_dir)
    carts = (
        events.where((F.col("behavior") == CART) & F.col("event_date").between(F.lit(first), F.lit(last)))
        .select(F.col("event_date").alias("cart_date"), "user_id", "item_id")
        .distinct()
    )
    bought_next = (
        events.where(F.col("behavior") == PURCHASE)
        .select(F.date_sub("event_date", 1).alias("cart_date"), "user_id", "item_id")
        .distinct()
    )
    flagged = carts.join(bought_next.withColumn("_bought", F.lit(1)), ["cart_date", "user_id", "item_id"], "left")
    out = flagged.groupBy("cart_date").agg(
        F.count(F.lit(1)).alias("cart_pairs"), F.count("_bought").alias("converted")
    )
    return out.select("cart_date", "cart_pairs", "converted", rounded_ratio(F.col("converted"), F.col("cart_pairs")).alias("rate"))


def item_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items placed in two or more categories by the log or the catalogue, one row per pair."""
    log = _events(spark, data_dir).groupBy("item_id", "category_id").agg(F.count(F.lit(1)).alias("log_events"))
    cat = catalog_listings(read_catalog(spark, table_path(data_dir, "item_catalog"))).withColumnRenamed(
        "listings", "catalog_listings"
    )
    pairs = log.join(cat, ["item_id", "category_id"], "full_outer").select(
        "item_id",
        "category_id",
        F.coalesce("log_events", F.lit(0)).cast("bigint").alias("log_events"),
        F.coalesce("catalog_listings", F.lit(0)).cast("bigint").alias("catalog_listings"),
    )
    members = F.count(F.lit(1)).over(Window.partitionBy("item_id"))
    return pairs.withColumn("_members", members).where(F.col("_members") >= 2).drop("_members")


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: catalogue items, those seen in the log, and event counts the catalogue covers."""
    data = ShopData.load(spark, data_dir)
    flagged = (
        data.events.join(data.items.withColumn("_in_items", F.lit(1)), "item_id", "left")
        .join(data.categories.withColumn("_in_cats", F.lit(1)), "category_id", "left")
    )
    in_items = F.col("_in_items").isNotNull()
    event_part = flagged.agg(
        F.lit(0).cast("bigint").alias("catalog_items"),
        F.count_distinct(F.when(in_items, F.col("item_id"))).alias("catalog_items_seen"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(in_items).alias("item_events"),
        F.count_if(F.col("_in_cats").isNotNull()).alias("category_events"),
        F.count_if(in_items & (F.col("behavior") == PURCHASE)).alias("item_purchases"),
    )
    zero = F.lit(0).cast("bigint")
    catalog_part = data.items.agg(
        F.count(F.lit(1)).alias("catalog_items"),
        zero.alias("catalog_items_seen"),
        zero.alias("events"),
        zero.alias("item_events"),
        zero.alias("category_events"),
        zero.alias("item_purchases"),
    )
    cols = ["catalog_items", "catalog_items_seen", "events", "item_events", "category_events", "item_purchases"]
    return event_part.unionByName(catalog_part).agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])


def late_arrival_report(
    spark: SparkSession, data_dir: str, first: date = date(2026, 3, 2), last: date = date(2026, 4, 2)
) -> DataFrame:
    """Per event day: events, events that reached the log store on a later day, and the worst delay."""
    events = _events(spark, data_dir, keep_landed_at=True).where(
        F.col("event_date").between(F.lit(first), F.lit(last))
    )
    days_late = F.datediff(F.to_date("landed_at"), F.col("event_date"))
    return events.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(days_late > 0).alias("late_events"),
        F.max(F.greatest(days_late, F.lit(0))).cast("int").alias("max_days_late"),
    )


def repeated_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows repeated exactly, arrival time included, with their number of copies."""
    raw = read_actions(spark, table_path(data_dir, "user_actions"))
    return (
        raw.groupBy(*RAW_ACTIONS_SCHEMA.fieldNames())
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("user_id", "item_id", "time", "landed_at", "copies")
    )


# Sketch sizes: HLL with 2^14 buckets per item (0.8% standard error) and 2^16 per day (0.4%).
ITEM_HLL_LG_K = 14
DAY_HLL_LG_K = 16


def approx_item_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per item (HLL sketch, mergeable) with the exact event count."""
    return _events(spark, data_dir).groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", ITEM_HLL_LG_K)).alias("users_estimate"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active users per day (HLL sketch)."""
    return _events(spark, data_dir).groupBy("event_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", DAY_HLL_LG_K)).alias("users_estimate")
    )


def approx_heavy_hitter_items(
    spark: SparkSession,
    data_dir: str,
    report_share: float = 0.0075,
    tracked: int = 10_000,
) -> DataFrame:
    """Items with a large share of all clicks, from a frequent-items sketch.

    The sketch tracks `tracked` counters, so each estimate is within about
    3.5 / tracked of all clicks of the true count; items are reported when their
    estimate reaches `report_share` of all clicks. At most 1 / report_share items
    can qualify, which bounds the top-k size requested from the sketch.
    """
    k = int(1 / report_share) + 1
    clicks = _events(spark, data_dir).where(F.col("behavior") == CLICK)
    summary = clicks.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(item_id, {k}, {tracked})").alias("top"),
    )
    return (
        summary.select("total", F.explode("top").alias("t"))
        .select(F.col("t")["item"].alias("item_id"), F.col("t")["count"].cast("bigint").alias("clicks_estimate"), "total")
        .where(F.col("clicks_estimate") >= F.col("total") * report_share)
        .select("item_id", "clicks_estimate")
    )


def approx_user_activity_quantiles(
    spark: SparkSession, data_dir: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate quantiles of events per user (rank error at most 1/10000)."""
    per_user = _events(spark, data_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    summary = per_user.agg(F.percentile_approx("n", qs, 10_000).alias("values"))
    return summary.select(F.posexplode("values").alias("i", "events")).select(
        F.element_at(qs, F.col("i") + 1).alias("quantile"), F.col("events").cast("bigint")
    )
