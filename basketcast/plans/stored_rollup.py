"""One stored table of daily event counts that jobs share instead of rereading the log.

The table is partitioned by event date and delivery. A delivery writes its own counts
under the dates it has events of and touches nothing else, so late rows cost no more than
new ones and a repeated delivery replaces itself. Readers add up a date's deliveries.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators.rollup import COUNT_COLUMNS, TIMELINE_KEYS, bounded_rollup
from basketcast.session import run_dir, table_path
from basketcast.sources.actions import read_actions, typed_actions

STORED_SCHEMA = "user_id long, item_id long, category_id long, n long, b1 long, b2 long, b3 long, b4 long, event_date date, delivery string"


def store_delivery(raw: DataFrame, path: str, delivery: str) -> None:
    """Add the log rows of one delivery to the stored rollup. Running it again changes nothing."""
    (
        bounded_rollup(typed_actions(raw))
        .withColumn("delivery", F.lit(delivery))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date", "delivery")
        .parquet(path)
    )


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The stored rollup: one row per user, item, category and event date."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(path)
    return stored.groupBy(*TIMELINE_KEYS, "event_date").agg(*(F.sum(c).alias(c) for c in COUNT_COLUMNS))


def daily_rollup_maintenance(
    spark: SparkSession, data_dir: str, first_cutoff: date = date(2026, 4, 1), output_path: str | None = None
) -> DataFrame:
    """Event counts per day, stored from the log as it stood at first_cutoff and then day by day of arrival."""
    path = output_path or run_dir(spark, "stored_rollup")
    raw = read_actions(spark, table_path(data_dir, "user_actions"))
    start = F.lit(first_cutoff).cast("timestamp_ntz")
    store_delivery(raw.where((F.col("landed_at") < start) | F.col("landed_at").isNull()), path, "start")
    landed = F.to_date("landed_at")
    later = raw.where(F.col("landed_at") >= start).select(landed.alias("day")).distinct().orderBy("day").collect()
    for row in later:  # one small job a day
        store_delivery(raw.where((F.col("landed_at") >= start) & (landed == F.lit(row["day"]))), path, str(row["day"]))
    b = {"clicks": "b1", "favs": "b2", "carts": "b3", "buys": "b4", "events": "n"}
    return read_rollup(spark, path).select("event_date", *TIMELINE_KEYS, *(F.col(c).alias(name) for name, c in b.items()))
