"""Candidate jobs: the candidate rule, merged features, labels and training tables.

All target days of a job are computed in one plan: the daily rollup is shared
and each daily row is repeated once per later target day, so a backfill of
many days costs one pass over the log rather than one per day.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.ratios import rounded_ratio
from basketcast.operators.candidates import candidate_rule, feature_array, merge_features, with_candidate_targets
from basketcast.operators.features import item_features, user_category_features, user_features, user_item_features
from basketcast.operators.joins import BROADCAST_MAX_ROWS, FEATURE_BROADCAST_MAX_ROWS, bounded_broadcast, bounded_count
from basketcast.operators.labels import LABEL_COLUMNS, label_candidates
from basketcast.operators.registry import MERGED_FEATURES, MODEL_INPUTS, USER_CATEGORY_KEYS, USER_ITEM_KEYS, USER_KEYS
from basketcast.operators.rollup import (
    PAIR_CLUSTER,
    USER_CATEGORY_CLUSTER,
    normalise_days,
    summed_by_day,
    with_targets,
    with_wanted_targets,
)
from basketcast.plans.common import NEXT_DAY, PREDICT_DAY, TRAIN_DAYS, ShopData
from basketcast.session import run_dir, table_path
from basketcast.sources.actions import parse_actions, read_actions
from basketcast.sources.snapshots import read_snapshot, write_snapshot

CANDIDATE_COLUMNS = USER_ITEM_KEYS + ["ui_events_7d", "ui_max_daily_events"]


def day_range(first: date, last: date) -> list[date]:
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def merged_candidates(
    data: ShopData, days: Iterable[date] | date, with_user: bool = True, arrival: str | None = None
) -> DataFrame:
    """Candidates of the days with their merged features (124, or without user ones).

    Candidates are found and stored first. User-category and user features are then
    computed for the candidates' users, categories and days only.

    `arrival`: see `with_targets`; features then hold what was known at each day's midnight.
    """
    days = normalise_days(days)
    partitions = data.partitions(len(days))
    pairs = with_targets(data.item_daily(), days, cluster_by=PAIR_CLUSTER, arrival=arrival, partitions=partitions)
    path = run_dir(data.spark, "candidate_pairs")
    # With arrival days, what a pair did on a day depends on the target day, so no pair is ruled out early.
    possible = pairs if arrival else with_candidate_targets(data.item_daily(), days, partitions)
    candidate_rule(user_item_features(possible, data.items)).write.parquet(path)
    cands = data.spark.read.parquet(path)
    groups = bounded_broadcast(cands.select(*USER_CATEGORY_KEYS).distinct())
    if arrival:
        of_category = with_wanted_targets(data.category_daily(), groups, USER_CATEGORY_CLUSTER, arrival, partitions)
    else:
        clustered = data.category_daily().repartition(partitions, *USER_CATEGORY_CLUSTER)
        of_category = with_wanted_targets(summed_by_day(clustered, USER_CATEGORY_CLUSTER), groups, USER_CATEGORY_CLUSTER)
    uc = user_category_features(of_category, data.categories, summed=not arrival)
    item = item_features(pairs, data.items)
    user = None
    if with_user:
        users = cands.select(*USER_KEYS).distinct()
        # Beyond the bound all users are computed: joining by user would put a crawler's rows in one task.
        if bounded_count(users, BROADCAST_MAX_ROWS) <= BROADCAST_MAX_ROWS:
            clustered = data.daily.repartition(partitions, *PAIR_CLUSTER)
            aged = with_wanted_targets(clustered, F.broadcast(users), ["user_id"], arrival)
        else:
            aged = with_targets(data.daily, days, cluster_by=PAIR_CLUSTER, arrival=arrival, partitions=partitions)
        user = user_features(aged)
    # At most one item row per catalogue item and day.
    small_item = data.item_count * len(days) <= FEATURE_BROADCAST_MAX_ROWS
    return merge_features(cands.repartition(partitions, *USER_CATEGORY_KEYS), uc, item, user, broadcast_item=small_item)


def labelled_vectors(data: ShopData, days: Iterable[date] | date, inputs: list[str] = MODEL_INPUTS) -> DataFrame:
    """Labelled candidates of the days with their model inputs as `features`."""
    days = normalise_days(days)
    with_user = any(name.startswith("u_") for name in inputs)
    merged = merged_candidates(data, days, with_user=with_user)
    bought = data.bought_pairs().repartition(data.partitions(len(days)), *LABEL_COLUMNS)
    return label_candidates(merged, bought).select(
        *USER_ITEM_KEYS, "label", feature_array(inputs).alias("features")
    )


def purchase_candidates(spark: SparkSession, data_dir: str, target_date: date = NEXT_DAY) -> DataFrame:
    """User-item pairs that pass the candidate rule for target_date, from user-item features alone."""
    data = ShopData.load(spark, data_dir)
    ui = user_item_features(with_targets(data.item_daily(), target_date), data.items)
    return candidate_rule(ui).select(*CANDIDATE_COLUMNS)


def merge_candidate_features(
    spark: SparkSession,
    data_dir: str,
    target_date: date = NEXT_DAY,
    output_path: str | None = None,
    rollup_path: str | None = None,
) -> DataFrame:
    """Candidates of target_date with all 124 features in merged order, stored per day."""
    data = ShopData.load(spark, data_dir, stage=True, rollup_path=rollup_path)
    path = output_path or run_dir(spark, "candidates")
    write_snapshot(merged_candidates(data, target_date), path)
    return read_snapshot(spark, path, USER_ITEM_KEYS + MERGED_FEATURES, [target_date])


def model_feature_vectors(spark: SparkSession, data_dir: str, target_date: date = NEXT_DAY) -> DataFrame:
    """The 16 model inputs of each candidate of target_date as ARRAY<DOUBLE>."""
    data = ShopData.load(spark, data_dir, stage=True)
    merged = merged_candidates(data, target_date, with_user=False)
    return merged.select(*USER_ITEM_KEYS, feature_array().alias("features"))


def labelled_candidates(spark: SparkSession, data_dir: str, target_date: date = PREDICT_DAY) -> DataFrame:
    """Candidates of target_date labelled 1 when the pair was bought that day."""
    data = ShopData.load(spark, data_dir, stage=True)
    merged = merged_candidates(data, target_date, with_user=False)
    labelled = label_candidates(merged, data.bought_pairs())
    return labelled.select(*USER_ITEM_KEYS, "label")


def training_set_union(
    spark: SparkSession, data_dir: str, days: Iterable[date] = TRAIN_DAYS
) -> DataFrame:
    """Labelled candidates of several days, each with its model inputs (UNION ALL of days)."""
    return labelled_vectors(ShopData.load(spark, data_dir, stage=True), days)


def labelled_candidate_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2026, 3, 15),
    last: date = date(2026, 4, 1),
    output_path: str | None = None,
    rollup_path: str | None = None,
) -> DataFrame:
    """Labelled training rows for every day of a range, stored per target day."""
    days = day_range(first, last)
    path = output_path or run_dir(spark, "training_rows")
    data = ShopData.load(spark, data_dir, stage=True, rollup_path=rollup_path)
    write_snapshot(labelled_vectors(data, days), path)
    return read_snapshot(spark, path, USER_ITEM_KEYS + ["label", "features"], days)


def _per_day(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("target_date").agg(F.count(F.lit(1)).alias(name))


def candidate_rule_recall(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2026, 3, 15),
    last: date = date(2026, 4, 1),
) -> DataFrame:
    """Per day: candidate pairs, bought pairs, pairs in both, recall and base rate."""
    days = day_range(first, last)
    data = ShopData.load(spark, data_dir, stage=True)
    cands = (
        merged_candidates(data, days, with_user=False).select(*LABEL_COLUMNS).distinct()
    )
    truth = data.bought_pairs().where(F.col("target_date").isin(days))
    both = cands.join(truth, LABEL_COLUMNS, "left_semi")
    day_rows = data.spark.createDataFrame([(d,) for d in days], "target_date date")
    out = (
        day_rows.join(_per_day(cands, "candidates"), "target_date", "left")
        .join(_per_day(truth, "truth"), "target_date", "left")
        .join(_per_day(both, "positives"), "target_date", "left")
        .na.fill(0, ["candidates", "truth", "positives"])
    )
    return out.select(
        "target_date",
        F.col("candidates").cast("bigint"),
        F.col("truth").cast("bigint"),
        F.col("positives").cast("bigint"),
        rounded_ratio(F.col("positives"), F.col("truth")).alias("recall"),
        rounded_ratio(F.col("positives"), F.col("candidates")).alias("base_rate"),
    )


def arrival_time_candidates(spark: SparkSession, data_dir: str, target_date: date = PREDICT_DAY) -> DataFrame:
    """Candidates of target_date from the rows that had reached the log store by its midnight.

    The arrival cutoff is a plain comparison on the stored `landed_at` column, so
    it is pushed down to the Parquet scan.
    """
    raw = read_actions(spark, table_path(data_dir, "user_actions"))
    arrived = raw.where(F.col("landed_at") < F.lit(target_date).cast("timestamp_ntz"))
    data = ShopData.load(spark, data_dir, events=parse_actions(arrived, keep_landed_at=False))
    ui = user_item_features(with_targets(data.item_daily(), target_date), data.items)
    return candidate_rule(ui).select(*CANDIDATE_COLUMNS)
