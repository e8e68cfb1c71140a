"""Preprocessing jobs: validated events, quarantine, catalogue, labels and timelines.

Every job takes the Spark session and the folder holding the input tables
(`user_actions.parquet`, `item_catalog.parquet`, `log_lines.parquet`) and returns
a DataFrame. Jobs that store a table write it under a new folder of the session's
work folder (or `output_path`) and return the stored rows read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators.labels import distinct_labels as collapse_labels
from basketcast.operators.labels import purchase_labels
from basketcast.operators.timelines import TIMELINE_COLUMNS, build_timelines, daily_slices, join_slices
from basketcast.session import run_dir, table_path
from basketcast.sources.actions import load_events, parse_actions, quarantine_actions, read_actions
from basketcast.sources.catalog import catalog_items, catalog_listings, read_catalog
from basketcast.sources.lines import checked_lines, parse_lines, quarantine_lines, read_log_files, read_log_lines
from basketcast.sources.snapshots import read_snapshot, write_snapshot
from basketcast.sources.timeline_text import read_timeline_text, write_timeline_text

EVENT_OUTPUT = ["user_id", "item_id", "category_id", "behavior", "ts", "event_date", "landed_at"]


def parse_action_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid log rows as typed events; every later job reads these."""
    return parse_actions(read_actions(spark, table_path(data_dir, "user_actions"))).select(*EVENT_OUTPUT)


def quarantine_invalid_actions(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Every rejected log row, unchanged, with the first check it failed; stored."""
    bad = quarantine_actions(read_actions(spark, table_path(data_dir, "user_actions")))
    path = output_path or run_dir(spark, "quarantined_actions")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def catalog_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct (item_id, category_id) of the catalogue, with its listings."""
    return catalog_listings(read_catalog(spark, table_path(data_dir, "item_catalog")))


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    events = load_events(spark, table_path(data_dir, "user_actions"))
    items = catalog_items(read_catalog(spark, table_path(data_dir, "item_catalog")))
    return purchase_labels(events, items)


def purchase_label_extraction(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Every purchase of a catalogue item by day, stored partitioned by day and read back."""
    path = output_path or run_dir(spark, "labels")
    write_snapshot(_labels(spark, data_dir), path)
    return read_snapshot(spark, path, ["target_date", "user_id", "item_id"])


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label row per (day, user, item) with the number of purchases it collapses."""
    return collapse_labels(_labels(spark, data_dir))


def log_to_timelines(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Each (user, item, category)'s events in time order, stored as a table."""
    events = load_events(spark, table_path(data_dir, "user_actions"))
    path = output_path or run_dir(spark, "timelines")
    build_timelines(events).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*TIMELINE_COLUMNS)


def timelines_from_files(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Timelines of a folder of comma-separated log files; invalid lines go to a quarantine table beside them."""
    lines = read_log_files(spark, folder)
    path = output_path or run_dir(spark, "timelines_from_files")
    stored = run_dir(spark, "checked_lines")
    checked_lines(lines).write.parquet(stored)
    checked = spark.read.parquet(stored)
    invalid = F.col("reason").isNotNull()
    checked.where(invalid).select("file_name", "line", "reason").write.mode("overwrite").parquet(f"{path}/quarantine")
    build_timelines(checked.where(~invalid)).write.mode("overwrite").parquet(f"{path}/timelines")
    return spark.read.parquet(f"{path}/timelines").select(*TIMELINE_COLUMNS)


def export_timeline_text(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Timelines written as packed text lines (a text folder); returns the lines."""
    events = load_events(spark, table_path(data_dir, "user_actions"))
    path = output_path or run_dir(spark, "timeline_text")
    write_timeline_text(build_timelines(events), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def import_timeline_text(spark: SparkSession, data_dir: str, text_path: str | None = None) -> DataFrame:
    """Packed timeline lines read back to one row per event.

    Without `text_path`, the lines are first exported from the log, so the result
    can be checked against the log's own events.
    """
    if text_path is None:
        text_path = run_dir(spark, "timeline_text")
        events = load_events(spark, table_path(data_dir, "user_actions"))
        write_timeline_text(build_timelines(events), text_path)
    return read_timeline_text(spark, text_path)


def store_timeline_dates(events: DataFrame, path: str) -> None:
    """Write the timeline slices of every date that `events` has, replacing those dates only.

    `events` must hold all events of its dates. Storing a date again changes
    nothing, and dates stored before or after it stay as they are.
    """
    (
        daily_slices(events)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )


def merge_late_rows(events: DataFrame, late: DataFrame, path: str) -> None:
    """Bring stored timelines up to date after `late` events arrived for earlier dates.

    Each date that a late event belongs to is rebuilt from `events`, the whole log,
    late events included.
    """
    dates = late.select("event_date").distinct()
    store_timeline_dates(events.join(dates, "event_date", "left_semi"), path)


def read_timelines(spark: SparkSession, path: str) -> DataFrame:
    """Whole timelines from a table of stored dates."""
    return join_slices(spark.read.parquet(path)).select(*TIMELINE_COLUMNS)


def timeline_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    from_date: date = date(2026, 4, 1),
    store_path: str | None = None,
) -> DataFrame:
    """Timelines stored from events before from_date, then the later days merged in.

    A merge writes the slices of the merged dates only, so its cost follows the new
    days and not the stored history.
    """
    events = load_events(spark, table_path(data_dir, "user_actions"))
    path = store_path or run_dir(spark, "timeline_store")
    store_timeline_dates(events.where(F.col("event_date") < F.lit(from_date)), path)
    store_timeline_dates(events.where(F.col("event_date") >= F.lit(from_date)), path)
    return read_timelines(spark, path)


def read_raw_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines of the second channel as typed events keyed by (file_name, line_no)."""
    return parse_lines(read_log_lines(spark, table_path(data_dir, "log_lines")))


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Every rejected raw line with its reason; valid lines are stored as events beside it."""
    lines = read_log_lines(spark, table_path(data_dir, "log_lines"))
    path = output_path or run_dir(spark, "line_ingest")
    quarantine_lines(lines).write.mode("overwrite").parquet(f"{path}/quarantine")
    parse_lines(lines).write.mode("overwrite").parquet(f"{path}/events")
    return spark.read.parquet(f"{path}/quarantine")


def combined_channel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of both channels in one set; nothing is deduplicated."""
    cols = ["user_id", "item_id", "category_id", "behavior", "ts", "event_date"]
    log = load_events(spark, table_path(data_dir, "user_actions")).select(*cols, F.lit("log").alias("channel"))
    lines = read_raw_log_lines(spark, data_dir).select(*cols, F.lit("lines").alias("channel"))
    return log.unionByName(lines)
