"""Prediction jobs: bags, ensembles, scoring, evaluation, persistence and backtests.

The whole job trains on the labelled candidates of two days and ranks the
candidates of the next day. Features of all needed days are computed in one
plan and stored once under the run folder, so that model fitting (many passes)
and scoring read a small materialised table instead of recomputing features;
this also cuts the lineage, so a lost executor only recomputes from that table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.ml.ensemble import (
    EmptyClassError,
    balanced_bags as draw_bags,
    class_counts,
    fit_per_bag,
    forest,
    gbt,
    importances,
    load_models,
    save_models,
    score,
    spread,
    weighted,
)
from basketcast.operators.ranking import best_pair_scores, evaluate_top_k, top_k_of_day
from basketcast.operators.registry import MERGED_FEATURES, MODEL_INPUT_POSITIONS, MODEL_INPUTS, USER_ITEM_KEYS
from basketcast.operators.candidates import feature_array
from basketcast.plans.candidates import day_range, labelled_vectors, merged_candidates
from basketcast.plans.common import NEXT_DAY, PREDICT_DAY, TOP_K, TRAIN_DAYS, ShopData
from basketcast.session import run_dir
from basketcast.sources.submission import write_submission

log = logging.getLogger(__name__)

BAGS = 3
NEGATIVES_PER_POSITIVE = 10
L1_PENALTY = 0.01
SEED = 17


def store_rows(spark: SparkSession, data: ShopData, days: Sequence[date], inputs: list[str] = MODEL_INPUTS) -> str:
    """Write the labelled candidate rows of the days with their inputs; return the path."""
    path = run_dir(spark, "model_rows")
    labelled_vectors(data, list(days), inputs).write.mode("overwrite").partitionBy("target_date").parquet(path)
    return path


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumn("target_date", F.col("target_date").cast("date"))


def materialised_rows(
    spark: SparkSession, data: ShopData, days: Sequence[date], inputs: list[str] = MODEL_INPUTS
) -> DataFrame:
    """Labelled candidate rows of the days with their inputs, written once and read back."""
    return read_rows(spark, store_rows(spark, data, days, inputs))


def stored_bags(rows: DataFrame, train_days: Sequence[date], seed: int = SEED) -> DataFrame:
    """The bags of the training days, drawn once and stored, since fitting reads them many times."""
    train = rows.where(F.col("target_date").isin(list(train_days)))
    bags = draw_bags(train, USER_ITEM_KEYS, bags=BAGS, ratio=NEGATIVES_PER_POSITIVE, seed=seed)
    path = run_dir(rows.sparkSession, "bags")
    bags.write.partitionBy("bag").parquet(path)
    return rows.sparkSession.read.parquet(path)


def fit_boosted_bags(rows: DataFrame, train_days: Sequence[date], seed: int = SEED) -> list:
    return fit_per_bag(stored_bags(rows, train_days, seed), lambda b: gbt(seed + b), bags=BAGS)


def rank_day(models: list, rows: DataFrame, day: date, k: int) -> DataFrame:
    scored = score(models, rows.where(F.col("target_date") == F.lit(day)))
    return top_k_of_day(best_pair_scores(scored), k)


def report_day(spark: SparkSession, top: DataFrame, data: ShopData, day: date, k: int) -> DataFrame:
    labels = data.bought_pairs()
    days = spark.createDataFrame([(day,)], "target_date date")
    metrics = evaluate_top_k(top, labels, k, days=days)
    row = metrics.first()
    log.info(
        "top %d on %s: hits=%d truth=%d precision=%.4f recall=%.4f f1=%.4f",
        k, day, row["hits"], row["truth"], row["precision"], row["recall"], row["f1"],
    )
    return metrics


def balanced_negative_bags(
    spark: SparkSession, data_dir: str, train_days: Sequence[date] = TRAIN_DAYS, seed: int = SEED
) -> DataFrame:
    """Three bags of all positives plus ten drawn negatives per positive (fewer if short)."""
    rows = materialised_rows(spark, ShopData.load(spark, data_dir, stage=True), list(train_days))
    return stored_bags(rows, train_days, seed).select(F.col("bag").cast("int"), *USER_ITEM_KEYS, "label")


def train_gbt_ensemble(
    spark: SparkSession, data_dir: str, train_days: Sequence[date] = TRAIN_DAYS, models_path: str | None = None
) -> DataFrame:
    """Fit one boosted-tree classifier per bag and store the three models; one row per bag."""
    data = ShopData.load(spark, data_dir, stage=True)
    rows = materialised_rows(spark, data, list(train_days))
    bags = stored_bags(rows, train_days)
    models = fit_per_bag(bags, lambda b: gbt(SEED + b), bags=BAGS)
    save_models(models, models_path or f"{run_dir(spark, 'models')}")
    return bags.groupBy(F.col("bag").cast("int").alias("bag")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )


def score_ensemble(
    spark: SparkSession, data_dir: str, train_days: Sequence[date] = TRAIN_DAYS, day: date = PREDICT_DAY
) -> DataFrame:
    """Every candidate of `day` scored with the three-model ensemble (sum of P(not bought))."""
    data = ShopData.load(spark, data_dir, stage=True)
    rows = materialised_rows(spark, data, [*train_days, day])
    models = fit_boosted_bags(rows, train_days)
    scored = score(models, rows.where(F.col("target_date") == F.lit(day)))
    return scored.select(*USER_ITEM_KEYS, "score")


def _whole_job(
    spark: SparkSession,
    data_dir: str,
    train_days: Sequence[date],
    day: date,
    k: int,
    inputs: list[str],
    output_path: str | None,
) -> DataFrame:
    data = ShopData.load(spark, data_dir, stage=True)
    rows = materialised_rows(spark, data, [*train_days, day], inputs)
    models = fit_boosted_bags(rows, train_days)
    path = output_path or run_dir(spark, "prediction")
    top_path = f"{path}/top"
    rank_day(models, rows, day, k).write.mode("overwrite").parquet(top_path)
    top = spark.read.parquet(top_path)
    report_day(spark, top, data, day, k).write.mode("overwrite").parquet(f"{path}/metrics")
    write_submission(top, f"{path}/submission")
    return top.select("rank", "user_id", "item_id")


def next_day_purchase_prediction(
    spark: SparkSession,
    data_dir: str,
    train_days: Sequence[date] = TRAIN_DAYS,
    day: date = PREDICT_DAY,
    k: int = TOP_K,
    output_path: str | None = None,
) -> DataFrame:
    """Train on two labelled days, rank the next day's candidates, evaluate, export the top K."""
    return _whole_job(spark, data_dir, train_days, day, k, MODEL_INPUTS, output_path)


def next_day_prediction_all_features(
    spark: SparkSession,
    data_dir: str,
    train_days: Sequence[date] = TRAIN_DAYS,
    day: date = PREDICT_DAY,
    k: int = TOP_K,
    output_path: str | None = None,
) -> DataFrame:
    """The whole job with all 124 merged features as model inputs."""
    return _whole_job(spark, data_dir, train_days, day, k, MERGED_FEATURES, output_path)


def train_forest_ensemble(
    spark: SparkSession,
    data_dir: str,
    train_days: Sequence[date] = TRAIN_DAYS,
    day: date = PREDICT_DAY,
    trees: int = 20,
    negative_weight: float = 1.0,
    positive_weight: float = 1.0,
) -> DataFrame:
    """One random forest per bag (depth 3, 10 features per split); scores of `day`."""
    data = ShopData.load(spark, data_dir, stage=True)
    rows = materialised_rows(spark, data, [*train_days, day])
    bags = weighted(stored_bags(rows, train_days), negative_weight, positive_weight)
    models = fit_per_bag(bags, lambda b: forest(1, trees), bags=BAGS)
    scored = score(models, rows.where(F.col("target_date") == F.lit(day)))
    return scored.select(*USER_ITEM_KEYS, "score")


class NoFeatureKept(ValueError):
    """Raised when an L1 penalty leaves no feature to learn from."""


def features_kept_by_l1(train: DataFrame, penalty: float) -> list[int]:
    """Positions in `features` that a lasso logistic regression on standardised values gives a weight."""
    train = train.select(array_to_vector("features").alias("_fv"), F.col("label").cast("double").alias("label"))
    scaler = StandardScaler(inputCol="_fv", outputCol="_sv", withMean=True, withStd=True).fit(train)
    lasso = LogisticRegression(featuresCol="_sv", labelCol="label", elasticNetParam=1.0, regParam=penalty)
    weights = lasso.fit(scaler.transform(train)).coefficients.toArray().tolist()
    kept = [i for i, w in enumerate(weights) if w != 0.0]
    if not kept:
        raise NoFeatureKept(f"the L1 penalty {penalty} leaves no feature; use a smaller one")
    return kept


def train_l1_selected_classifier(
    spark: SparkSession,
    data_dir: str,
    train_days: Sequence[date] = TRAIN_DAYS,
    day: date = PREDICT_DAY,
    reg: float = L1_PENALTY,
    classifier: str = "forest",
) -> DataFrame:
    """L1-penalised selection over all 124 features, then a class-weighted forest or boosted trees.

    Features are standardised, a lasso logistic regression keeps those with a
    non-zero weight, and the classifier is fitted on the kept ones (weights
    balance the classes for the forest). Returns the day's candidates scored with
    P(not bought) and the number of kept features.
    """
    data = ShopData.load(spark, data_dir, stage=True)
    rows = materialised_rows(spark, data, [*train_days, day], MERGED_FEATURES)
    train = rows.where(F.col("target_date").isin(list(train_days)))
    positives, negatives = class_counts(train)
    total = positives + negatives
    # Selection and fitting read these rows several times, and would deal them out anew each time.
    dealt = spread(train.select("features", "label"), total).persist()
    try:
        train = dealt.withColumn("_fv", array_to_vector("features")).withColumn("label", F.col("label").cast("double"))
        kept = features_kept_by_l1(train, reg)
        slicer = VectorSlicer(inputCol="_fv", outputCol="_sel", indices=kept)
        weight = F.when(F.col("label") == 1, F.lit(total / (2.0 * max(positives, 1)))).otherwise(
            F.lit(total / (2.0 * max(total - positives, 1)))
        )
        train_sel = slicer.transform(train).withColumn("_w", weight)
        if classifier == "forest":
            model = RandomForestClassifier(
                featuresCol="_sel", labelCol="label", weightCol="_w", numTrees=100, maxDepth=3,
                featureSubsetStrategy=str(min(30, len(kept))), seed=1,
            ).fit(train_sel)
        else:
            model = GBTClassifier(featuresCol="_sel", labelCol="label", maxIter=50, maxDepth=3, stepSize=0.1, seed=SEED).fit(train_sel)
    finally:
        dealt.unpersist()
    target = slicer.transform(
        rows.where(F.col("target_date") == F.lit(day)).withColumn("_fv", array_to_vector("features"))
    )
    return model.transform(target).select(
        *USER_ITEM_KEYS,
        vector_to_array("probability")[0].alias("score"),
        F.lit(len(kept)).alias("selected_features"),
    )


def feature_importances(
    spark: SparkSession, data_dir: str, train_days: Sequence[date] = TRAIN_DAYS, floor: float = 0.01
) -> DataFrame:
    """Inputs the bag-0 boosted model relies on (importance >= floor), with index, position and name."""
    data = ShopData.load(spark, data_dir, stage=True)
    rows = materialised_rows(spark, data, list(train_days))
    model = fit_per_bag(stored_bags(rows, train_days), lambda b: gbt(SEED + b), bags=1)[0]
    return importances(spark, model, MODEL_INPUTS, MODEL_INPUT_POSITIONS, floor)


def persist_and_reload_models(
    spark: SparkSession,
    data_dir: str,
    train_days: Sequence[date] = TRAIN_DAYS,
    day: date = PREDICT_DAY,
    models_path: str | None = None,
) -> DataFrame:
    """Train, save the three models, reload them in a new session and score `day` with both."""
    data = ShopData.load(spark, data_dir, stage=True)
    rows_path = store_rows(spark, data, [*train_days, day])
    rows = read_rows(spark, rows_path)
    models = fit_boosted_bags(rows, train_days)
    paths = save_models(models, models_path or run_dir(spark, "models"))
    before = score(models, rows.where(F.col("target_date") == F.lit(day)), "score_before")
    # A later job: a new session reads the stored rows and scores with the reloaded models.
    later = spark.newSession()
    reloaded = load_models(paths)
    target = read_rows(later, rows_path).where(F.col("target_date") == F.lit(day))
    after = score(reloaded, target, "score_after").select(*USER_ITEM_KEYS, "score_after")
    return before.select(*USER_ITEM_KEYS, "score_before").join(after, USER_ITEM_KEYS)


def daily_submission_from_saved_models(
    spark: SparkSession,
    data_dir: str,
    models_path: str,
    day: date = NEXT_DAY,
    k: int = TOP_K,
    output_path: str | None = None,
    rollup_path: str | None = None,
) -> DataFrame:
    """Production entry: load the models saved at models_path, score `day`'s candidates, export the top K.

    Needs no labels and trains nothing.
    """
    data = ShopData.load(spark, data_dir, stage=True, rollup_path=rollup_path)
    models = load_models([f"{models_path}/bag={b}" for b in range(BAGS)])
    merged = merged_candidates(data, day, with_user=False).select(
        *USER_ITEM_KEYS, feature_array(MODEL_INPUTS).alias("features")
    )
    top = rank_day(models, merged, day, k)
    path = output_path or run_dir(spark, "daily_submission")
    top.write.mode("overwrite").parquet(f"{path}/top")
    ranked = spark.read.parquet(f"{path}/top")
    write_submission(ranked, f"{path}/submission")
    return ranked.select("rank", "user_id", "item_id")


def walk_forward_evaluation(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2026, 3, 22),
    last: date = date(2026, 3, 31),
    k: int = TOP_K,
    threads: int = 4,
) -> DataFrame:
    """Train on P-2 and P-1 and evaluate the top K on P, for every P of a range.

    A day whose training days lack buyers or non-buyers has no model and no hits.
    """
    days = day_range(first, last)
    data = ShopData.load(spark, data_dir, stage=True)
    rows = materialised_rows(spark, data, day_range(first - timedelta(days=2), last))
    labels = data.bought_pairs()

    def run(p: date) -> DataFrame:
        train_days = [p - timedelta(days=2), p - timedelta(days=1)]
        path = run_dir(spark, "walk_forward_top")
        try:
            models = fit_boosted_bags(rows, train_days)
        except EmptyClassError as missing:
            log.warning("no model for %s, which counts as no hits: %s", p, missing)
            return spark.createDataFrame([], "target_date date, rank int, user_id long, item_id long, score double")
        rank_day(models, rows, p, k).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    with ThreadPoolExecutor(max_workers=threads) as pool:
        tops = list(pool.map(run, days))
    top = tops[0]
    for t in tops[1:]:
        top = top.unionByName(t)
    day_rows = spark.createDataFrame([(d,) for d in days], "target_date date")
    metrics = evaluate_top_k(top, labels, k, days=day_rows)
    counts = rows.where(F.col("target_date").isin(days)).groupBy("target_date").agg(
        F.count(F.lit(1)).alias("candidates"), F.count_if(F.col("label") == 1).alias("positives")
    )
    return (
        metrics.join(counts, "target_date", "left")
        .na.fill(0, ["candidates", "positives"])
        .select(
            "target_date",
            F.col("candidates").cast("bigint"),
            F.col("positives").cast("bigint"),
            "truth",
            "hits",
            "precision",
            "recall",
            "f1",
        )
    )
