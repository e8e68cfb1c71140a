"""Jobs that follow users through the log: waiting carts, funnels, sessions and paths to a purchase."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators import journeys
from basketcast.session import table_path
from basketcast.sources.actions import load_events

FIRST_DAY, LAST_DAY = date(2026, 3, 2), date(2026, 4, 1)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_events(spark, table_path(data_dir, "user_actions"))


def purchase_with_last_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the latest cart add before it and the hours between them."""
    return journeys.last_cart_before_purchase(_events(spark, data_dir))


def ordered_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, how many clicks led to a favourite or cart add and then to a purchase, in that order."""
    return journeys.ordered_funnel(_events(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str, pause_hours: int = 2) -> DataFrame:
    """Every user's sessions, closed by a pause, with what was done in each."""
    return journeys.sessions(_events(spark, data_dir), pause_hours)


def cart_survival_curve(spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY) -> DataFrame:
    """The share of carted items still unbought after each number of days, carts open at the end included rightly."""
    return journeys.cart_survival(_events(spark, data_dir), first, last)


def purchase_paths(spark: SparkSession, data_dir: str, percent: int = 2) -> DataFrame:
    """The frequent day-by-day paths of behaviour that end in a first purchase."""
    return journeys.paths_to_purchase(_events(spark, data_dir), percent)
