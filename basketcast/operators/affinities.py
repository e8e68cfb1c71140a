"""Which items belong together, and which are popular now."""

from __future__ import annotations

from datetime import date

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.session import run_dir
from basketcast.sources.actions import CART, PURCHASE


def similar_item_pairs(events: DataFrame, percent: int = 50, min_common: int = 2) -> DataFrame:
    """All pairs of items whose sets of users have a cosine of at least `percent` and enough users in common.

    Complete without comparing all pairs. Users are ordered by how many items they touch. An item hides its most active
    users, as many as are still too few for a pair, and two items meet only under users that neither hides. So a crawler
    that touches everything hardly ever brings items together. The common users not met are all hidden by the item that
    hides from the lower activity on. Pairs that could not be alike with all of those drop out, and for the others just
    those users are looked up in the other item.

    Each item also has 64 marks, of which every user sets one. A mark that only one item of a pair has stands for at
    least one user that isn't common, which rules out most pairs as soon as they meet.
    """
    spark, path = events.sparkSession, run_dir(events.sparkSession, "item_users")
    events.select("item_id", "user_id").distinct().write.parquet(f"{path}/touched")
    touched = spark.read.parquet(f"{path}/touched")
    sizes = touched.groupBy("item_id").agg(
        F.count("*").alias("size"), F.expr("bit_or(shiftleft(1L, cast(pmod(xxhash64(user_id), 64) AS int)))").alias("marks")
    ).where(F.col("size") >= min_common)
    activity = touched.groupBy("user_id").agg(F.count("*").alias("activity"))
    listed = touched.join(activity, "user_id").join(sizes, "item_id")
    # Counting by activity first keeps a popular item's users out of one window.
    item = Window.partitionBy("item_id")
    levels = listed.groupBy("item_id", "activity", "size").agg(F.count("*").alias("n")).withColumn(
        "as_active", F.sum("n").over(item.orderBy(F.desc("activity")))
    )
    fewest = F.greatest(F.lit(min_common), F.ceil(F.col("size") * (percent * percent / 10_000) - 1e-6))
    too_few = F.col("as_active") < fewest
    levels = levels.select(
        "item_id", "activity", too_few.alias("is_hidden"),
        F.coalesce(F.max(F.when(too_few, F.col("as_active"))).over(item), F.lit(0)).alias("hidden"),
        F.min(F.when(too_few, F.col("activity"))).over(item).alias("hidden_from"),
    )
    listed.join(levels, ["item_id", "activity"]).drop("activity").write.parquet(f"{path}/listed")
    listed = spark.read.parquet(f"{path}/listed")
    index = listed.where(~F.col("is_hidden")).drop("is_hidden")
    other = index.select("user_id", *(F.col(c).alias(f"{c}_b") for c in index.columns if c != "user_id"))

    def alike(common: Column, a: Column, b: Column) -> Column:
        whole = [c.cast("decimal(19,0)") for c in (common, a, b)]
        return (common >= min_common) & (whole[0] * whole[0] * 10_000 >= whole[1] * whole[2] * (percent * percent))

    def may_be_common(of: str, other: str) -> Column:
        return F.col(f"size{of}") - F.bit_count(F.col(f"marks{of}").bitwiseAND(F.bitwise_not(f"marks{other}")))

    most = F.least(may_be_common("", "_b"), may_be_common("_b", "")).cast("double")
    near = most * most * 1.000001 >= F.col("size").cast("double") * F.col("size_b") * (percent * percent / 10_000)
    met = index.join(other, "user_id").where((F.col("item_id") < F.col("item_id_b")) & (most >= min_common) & near)
    never = F.lit(2**63 - 1)
    first = F.coalesce("hidden_from", never) <= F.coalesce("hidden_from_b", never)

    def of_pair(name: str) -> tuple[Column, Column]:
        a, b = F.col(name), F.col(f"{name}_b")
        return F.when(first, a).otherwise(b), F.when(first, b).otherwise(a)

    (item_id, other_id), (size, other_size) = of_pair("item_id"), of_pair("size")
    candidates = met.groupBy(
        item_id.alias("item_id"), other_id.alias("other_id"), size.alias("size"), other_size.alias("other_size"),
        of_pair("hidden")[0].alias("hidden"),
    ).agg(F.count("*").alias("met")).where(alike(F.col("met") + F.col("hidden"), F.col("size"), F.col("other_size")))
    hidden_users = listed.where("is_hidden").select("item_id", "user_id")
    users_of_other = touched.select(F.col("item_id").alias("other_id"), "user_id", F.lit(1).alias("found"))
    common = candidates.drop("hidden").join(hidden_users, "item_id", "left").join(
        users_of_other, ["other_id", "user_id"], "left"
    ).groupBy("item_id", "other_id", "size", "other_size", "met").agg(F.count("found").alias("found"))
    common = common.withColumn("common_users", F.col("met") + F.col("found"))
    return common.where(alike(F.col("common_users"), F.col("size"), F.col("other_size"))).select(
        F.least("item_id", "other_id").alias("item_a"), F.greatest("item_id", "other_id").alias("item_b"), "common_users",
        (F.col("common_users") / F.sqrt(F.col("size").cast("double") * F.col("other_size"))).alias("similarity"),
    )


def basket_rules(events: DataFrame, min_baskets: int = 2, min_confidence: float = 0.1) -> DataFrame:
    """Rules from items to one more item, over what each user put into the cart or bought on one day.

    `min_baskets` baskets must hold all items of a rule. On large logs raise it with
    the log, since every subset of a large basket seen that often counts as frequent.
    """
    in_basket = events.where(F.col("behavior").isin(CART, PURCHASE))
    path = run_dir(events.sparkSession, "baskets")
    in_basket.groupBy("user_id", "event_date").agg(F.collect_set("item_id").alias("items")).write.parquet(path)
    baskets = events.sparkSession.read.parquet(path)
    total = max(baskets.count(), 1)
    # Half a basket less, so that rounding can't raise the limit.
    miner = FPGrowth(itemsCol="items", minSupport=min(1.0, (min_baskets - 0.5) / total), minConfidence=min_confidence)
    return miner.fit(baskets).associationRules.select(
        F.sort_array("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("long").alias("baskets"), "confidence", "lift",
    ).where(F.col("baskets") >= min_baskets)


def store_popularity(events: DataFrame, path: str, half_life_days: int) -> None:
    """Adds deliveries of the log (events with landed_at) to the stored sums, replacing those stored before.

    A delivery is what landed on one date. Its events are summed per item and event date, each weighted by its hour
    within that date. Later dates then only scale a whole sum, so no delivery is ever read again.
    """
    weight = F.pow(F.lit(2.0), F.hour("ts") / (24.0 * half_life_days))
    sums = events.groupBy(F.to_date("landed_at").alias("delivery"), "event_date", "item_id").agg(
        F.sum(weight).alias("weight"), F.sum(F.when(F.col("behavior") == PURCHASE, weight).otherwise(0.0)).alias("buy_weight")
    )
    sums.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(path)


def popularity(sums: DataFrame, day: date, half_life_days: int) -> DataFrame:
    """Each item's popularity at the start of `day`: its earlier events, each halved per half-life since."""
    fade = F.pow(F.lit(2.0), -F.datediff(F.lit(day), "event_date") / F.lit(float(half_life_days)))
    return sums.where(F.col("event_date") < F.lit(day)).groupBy("item_id").agg(
        F.sum(F.col("weight") * fade).alias("popularity"), F.sum(F.col("buy_weight") * fade).alias("buy_popularity")
    )
