"""Shared inputs of the jobs: validated events, the catalogue and the daily rollup."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators.joins import BROADCAST_MAX_ROWS, bounded_counts, broadcast_if
from basketcast.operators.rollup import TASK_ROWS, daily_rollup
from basketcast.plans.stored_rollup import read_rollup
from basketcast.session import run_dir, table_path
from basketcast.sources.actions import load_events, read_actions, typed_actions
from basketcast.sources.catalog import catalog_categories, catalog_items, read_catalog

# Defaults of the jobs: the log covers 2026-03-02 to 2026-04-01.
NEXT_DAY = date(2026, 4, 2)
PREDICT_DAY = date(2026, 3, 31)
TRAIN_DAYS = (date(2026, 3, 29), date(2026, 3, 30))
TOP_K = 400


@dataclass
class ShopData:
    """Validated events of a data folder, with its catalogue and daily rollup.

    `items` and `categories` are distinct catalogue keys, marked for broadcast
    only when counted below the broadcast bound; `item_count` is the number of
    catalogue items, counted up to one past that bound. `rows` are the typed log rows
    the rollup is built from (None once the rollup is staged). With
    `stage=True` the daily rollup is computed once and stored under the work
    folder (see `staged`).
    """

    spark: SparkSession
    data_dir: str
    events: DataFrame
    raw_catalog: DataFrame
    items: DataFrame
    categories: DataFrame
    daily: DataFrame
    item_count: int = 0
    rows: DataFrame | None = None

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        events: DataFrame | None = None,
        stage: bool = False,
        rollup_path: str | None = None,
    ) -> "ShopData":
        """Inputs of a job; with rollup_path, counts come from that stored rollup and not from the log."""
        if events is None:
            log_path = table_path(data_dir, "user_actions")
            events = load_events(spark, log_path)
            rows = typed_actions(read_actions(spark, log_path))
        else:
            rows = events
        raw_catalog = read_catalog(spark, table_path(data_dir, "item_catalog"))
        items = catalog_items(raw_catalog)
        categories = catalog_categories(raw_catalog)
        item_count, category_count = bounded_counts([items, categories], BROADCAST_MAX_ROWS)
        data = cls(
            spark=spark,
            data_dir=data_dir,
            events=events,
            raw_catalog=raw_catalog,
            items=broadcast_if(items, item_count <= BROADCAST_MAX_ROWS),
            categories=broadcast_if(categories, category_count <= BROADCAST_MAX_ROWS),
            daily=daily_rollup(rows),
            item_count=item_count,
            rows=rows,
        )
        if rollup_path:
            return replace(data, daily=read_rollup(spark, rollup_path), rows=None)
        return data.staged() if stage else data

    def staged(self) -> "ShopData":
        """The same data with the daily rollup stored once as Parquet and read back.

        A job that reads the rollup in several branches (four feature tables,
        labels) would otherwise parse and shuffle the log once per branch, since
        each branch pushes its own catalogue filter below the aggregate. The
        stored table is read instead, and a lost executor recomputes from it
        rather than from the log.
        """
        path = run_dir(self.spark, "daily_rollup")
        self.daily.write.parquet(path)
        return replace(self, daily=self.spark.read.parquet(path), rows=None)

    def partitions(self, days: int = 1) -> int:
        """Partitions for the daily rows repeated for so many target days, so that a task's memory doesn't grow with the log.

        Unstaged, the log's rows are counted instead, which needs none of their columns.
        """
        rows = (self.daily if self.rows is None else self.rows).count()
        return max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), 1 + rows * days // TASK_ROWS)

    def item_daily(self) -> DataFrame:
        """The daily rollup of catalogue items only.

        Unstaged, the catalogue filter runs on log rows before the aggregate, so
        only those items' rows are shuffled (a quarter of the log in the test
        tables); staged, it filters the stored rollup.
        """
        if self.rows is None:
            return self.daily.join(self.items, "item_id", "left_semi")
        return daily_rollup(self.rows.join(self.items, "item_id", "left_semi"))

    def category_daily(self) -> DataFrame:
        """The daily rollup of catalogue categories only (any item of such a category)."""
        return self.daily.join(self.categories, "category_id", "left_semi")

    def bought_pairs(self) -> DataFrame:
        """Distinct (target_date, user_id, item_id): catalogue items bought on that day.

        Read from the daily rollup (a row with purchases), so it needs no extra
        pass over the log.
        """
        return (
            self.daily.where(F.col("b4") > 0)
            .join(self.items, "item_id", "left_semi")
            .select(F.col("event_date").alias("target_date"), "user_id", "item_id")
            .distinct()
        )
