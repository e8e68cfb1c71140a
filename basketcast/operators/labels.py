"""Purchase labels and labelled candidates.

A label is a purchase of a catalogue item on a day: the ground truth for the
candidates of that day. Repeat purchases stay as separate label rows until they
are collapsed to one row per (day, user, item).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.sources.actions import PURCHASE

LABEL_COLUMNS = ["target_date", "user_id", "item_id"]


def purchase_labels(events: DataFrame, items: DataFrame) -> DataFrame:
    """(target_date, user_id, item_id) per purchase event of a catalogue item; no cutoff."""
    return (
        events.where(F.col("behavior") == PURCHASE)
        .join(items, "item_id", "left_semi")
        .select(F.col("event_date").alias("target_date"), "user_id", "item_id")
    )


def distinct_labels(labels: DataFrame) -> DataFrame:
    """One row per (target_date, user_id, item_id) with the purchases it collapses."""
    return labels.groupBy(*LABEL_COLUMNS).agg(F.count(F.lit(1)).alias("purchases"))


def label_candidates(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `label`: 1 when the pair was bought on its target day, else 0.

    `labels` may repeat a pair; it is collapsed first so that repeat purchases
    never repeat candidates. Both categories of a pair share its label.
    """
    bought = labels.select(*LABEL_COLUMNS).distinct().withColumn("_bought", F.lit(1))
    return candidates.join(bought, LABEL_COLUMNS, "left").withColumn(
        "label", F.coalesce(F.col("_bought"), F.lit(0)).cast("int")
    ).drop("_bought")
