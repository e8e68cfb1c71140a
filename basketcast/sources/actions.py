"""The behaviour log: explicit schema, validation, typed events and quarantine.

A row is valid when user, item and category are present, the behaviour code is
ASCII digits fitting INT (codes outside 1-4 stay valid) and the time is exactly
'yyyy-MM-dd HH' naming a real hour. Years are taken as written. Valid rows become
events; every invalid row is kept with the first check it failed, so that events
and quarantine together are exactly the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketcast.functions.parsing import hour_of_trimmed, int_of_trimmed, strip_ws

RAW_ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("behavior_type", T.StringType()),
        T.StructField("user_geohash", T.StringType()),
        T.StructField("item_category", T.LongType()),
        T.StructField("time", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

EVENT_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ts", "event_date"]

# Behaviour codes of the log.
CLICK, FAVOURITE, CART, PURCHASE = 1, 2, 3, 4

# Quarantine reasons, in the order the checks run.
ACTION_REASONS = ["null_user", "null_item", "null_category", "bad_behavior", "bad_time"]


def read_actions(spark: SparkSession, path: str) -> DataFrame:
    """Scan the log with its explicit schema (no inference, no extra columns)."""
    return spark.read.schema(RAW_ACTIONS_SCHEMA).parquet(path)


def _checked(raw: DataFrame) -> DataFrame:
    trimmed = raw.withColumn("_b", strip_ws(F.col("behavior_type"))).withColumn("_t", strip_ws(F.col("time")))
    behavior = int_of_trimmed(F.col("_b"))
    ts = hour_of_trimmed(F.col("_t"))
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(F.col("item_id").isNull(), F.lit("null_item"))
        .when(F.col("item_category").isNull(), F.lit("null_category"))
        .when(behavior.isNull(), F.lit("bad_behavior"))
        .when(ts.isNull(), F.lit("bad_time"))
    )
    return (
        trimmed.withColumn("behavior", behavior)
        .withColumn("ts", ts)
        .withColumn("reason", reason)
        .drop("_b", "_t")
    )


def typed_actions(raw: DataFrame, keep_landed_at: bool = False) -> DataFrame:
    """Every log row with its code and hour parsed (NULL when invalid), not filtered.

    For consumers that aggregate and count only valid rows themselves (see
    `daily_rollup`): each check then runs once per row, whereas a filter on
    validity is pushed below the projection and evaluates every check twice.
    """
    return _checked(raw).select(
        "user_id",
        "item_id",
        F.col("item_category").alias("category_id"),
        "behavior",
        "ts",
        F.to_date("ts").alias("event_date"),
        *(["landed_at"] if keep_landed_at else []),
    )


def parse_actions(raw: DataFrame, keep_landed_at: bool = True) -> DataFrame:
    """Valid rows as typed events; identical rows stay separate events.

    A valid row becomes a one-element array and an invalid one NULL, which the
    generator drops. Unlike a filter on validity, the generator is not pushed
    below the projection that parses the fields, so each check runs once.
    """
    fields = [
        F.col("user_id"),
        F.col("item_id"),
        F.col("item_category").alias("category_id"),
        F.col("behavior"),
        F.col("ts"),
        F.to_date("ts").alias("event_date"),
    ]
    if keep_landed_at:
        fields.append(F.col("landed_at"))
    return _checked(raw).select(F.inline(F.when(F.col("reason").isNull(), F.array(F.struct(*fields)))))


def quarantine_actions(raw: DataFrame) -> DataFrame:
    """Invalid rows, all columns unchanged, with the first failing check."""
    return (
        _checked(raw)
        .where(F.col("reason").isNotNull())
        .select(*RAW_ACTIONS_SCHEMA.fieldNames(), "reason")
    )


def load_events(spark: SparkSession, path: str, keep_landed_at: bool = False) -> DataFrame:
    """Read and validate the log in one step."""
    return parse_actions(read_actions(spark, path), keep_landed_at=keep_landed_at)
