"""Rebalanced bags and tree ensembles on MLlib.

Bags: every positive plus exactly min(ratio * P, N) negatives drawn without
replacement, independently per bag and reproducibly for a seed. Each negative
gets a pseudo-random 63-bit key per bag (xxhash64 of seed, bag and row key); a
bag keeps the n negatives with the smallest keys. To find them without sorting
all negatives in one task, keys are counted per 4096 top-bit buckets, the
bucket holding the n-th key is found with a running sum over those counts, and
only that one bucket (about N / 4096 rows per bag) is ranked.

Models: one classifier per bag, fitted concurrently from driver threads (MLlib
fits are Spark jobs, so the cluster interleaves them). The ensemble score of a
row is the sum over models of P(not bought): lower is likelier.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12
_MAX_LONG = 0x7FFFFFFFFFFFFFFF


class EmptyClassError(ValueError):
    """Raised when a training set has no positive or no negative row."""


def class_counts(train: DataFrame) -> tuple[int, int]:
    """(positives, negatives) of a labelled table, in one small aggregate."""
    row = train.agg(
        F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")
    ).first()
    return int(row["p"]), int(row["n"])


def balanced_bags(
    train: DataFrame,
    keys: Sequence[str],
    bags: int = 3,
    ratio: int = 10,
    seed: int = 17,
) -> DataFrame:
    """`train` rows assigned to bags 0..bags-1 (column `bag`), rebalanced per bag."""
    positives, negatives = class_counts(train)
    if positives == 0 or negatives == 0:
        raise EmptyClassError(
            f"cannot draw balanced bags: {positives} positive and {negatives} negative rows"
        )
    wanted = min(ratio * positives, negatives)
    bag_ids = F.explode(F.array(*[F.lit(b) for b in range(bags)])).alias("bag")
    pos = train.where(F.col("label") == 1).select(bag_ids, "*")
    neg = train.where(F.col("label") == 0).select(bag_ids, "*")
    if wanted == negatives:
        return pos.unionByName(neg)
    draw = F.xxhash64(F.lit(seed), F.col("bag"), *[F.col(k) for k in keys]).bitwiseAND(F.lit(_MAX_LONG))
    neg = neg.withColumn("_draw", draw).withColumn(
        "_bucket", F.shiftrightunsigned("_draw", 63 - BUCKET_BITS).cast("int")
    )
    counts = neg.groupBy("bag", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("bag").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_upto", F.sum("_n").over(running)).withColumn("_before", F.col("_upto") - F.col("_n"))
    # Per bag, the bucket that holds the wanted-th smallest key and how many of it to keep.
    boundary = cum.where((F.col("_before") < wanted) & (F.col("_upto") >= wanted)).select(
        "bag", F.col("_bucket").alias("_edge"), (F.lit(wanted) - F.col("_before")).alias("_take")
    )
    marked = neg.join(F.broadcast(boundary), "bag")
    whole = marked.where(F.col("_bucket") < F.col("_edge"))
    edge = marked.where(F.col("_bucket") == F.col("_edge"))
    rank = Window.partitionBy("bag").orderBy("_draw", *keys)
    edge = edge.withColumn("_r", F.row_number().over(rank)).where(F.col("_r") <= F.col("_take"))
    drop = ["_draw", "_bucket", "_edge", "_take"]
    chosen = whole.drop(*drop).unionByName(edge.drop(*drop, "_r"))
    return pos.unionByName(chosen)


def _vectorised(df: DataFrame) -> DataFrame:
    return df.withColumn("_fv", array_to_vector("features"))


def gbt(seed: int, trees: int = 50) -> GBTClassifier:
    """Boosted trees of depth 3, learning rate 0.1."""
    return GBTClassifier(
        featuresCol="_fv", labelCol="label", maxIter=trees, maxDepth=3, stepSize=0.1, seed=seed
    )


def weighted(rows: DataFrame, negative: float = 1.0, positive: float = 1.0) -> DataFrame:
    """`rows` with the weight of their class, as `forest` needs it."""
    return rows.withColumn("_weight", F.when(F.col("label") == 1, F.lit(positive)).otherwise(F.lit(negative)))


def forest(seed: int = 1, trees: int = 20, inputs_per_split: int = 10) -> RandomForestClassifier:
    """Random forest of depth 3 for `weighted` rows; inputs_per_split features are considered per split."""
    return RandomForestClassifier(
        featuresCol="_fv", labelCol="label", weightCol="_weight", numTrees=trees, maxDepth=3,
        featureSubsetStrategy=str(inputs_per_split), seed=seed,
    )


# Training rows per partition of a bag: tree fitting runs several small jobs per
# tree level, so a bag is spread over as many tasks as its size warrants, no more.
ROWS_PER_PARTITION = 250_000


def spread(df: DataFrame, rows: int) -> DataFrame:
    """`df` (of `rows` rows) repartitioned to ceil(rows / ROWS_PER_PARTITION) partitions."""
    return df.repartition(max(1, -(-rows // ROWS_PER_PARTITION)))


def fit_per_bag(bagged: DataFrame, make_estimator, bags: int = 3, threads: int = 3) -> list:
    """Fit one model per bag, concurrently; `make_estimator(bag)` builds each estimator.

    Each bag is repartitioned to ceil(rows / ROWS_PER_PARTITION) partitions
    (bag sizes come from one small aggregate), so a small bag is not fitted
    over dozens of near-empty tasks and a large one still spreads out.
    """
    data = _vectorised(bagged.withColumn("label", F.col("label").cast("double")))
    sizes = {int(r["bag"]): int(r["n"]) for r in bagged.groupBy("bag").agg(F.count(F.lit(1)).alias("n")).collect()}

    def fit(b: int):
        return make_estimator(b).fit(spread(data.where(F.col("bag") == b), sizes.get(b, 0)))

    with ThreadPoolExecutor(max_workers=max(1, min(threads, bags))) as pool:
        return list(pool.map(fit, range(bags)))


def score(models: Sequence, rows: DataFrame, out: str = "score") -> DataFrame:
    """Sum over models of P(label 0) for each row of `rows` (which has `features`)."""
    scored = _vectorised(rows)
    parts = []
    for i, model in enumerate(models):
        m = model.copy()
        m.setFeaturesCol("_fv")
        m.setProbabilityCol(f"_p{i}").setRawPredictionCol(f"_raw{i}").setPredictionCol(f"_pred{i}")
        scored = m.transform(scored)
        parts.append(vector_to_array(F.col(f"_p{i}"))[0])
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    drop = ["_fv"] + [c for i in range(len(models)) for c in (f"_p{i}", f"_raw{i}", f"_pred{i}")]
    return scored.withColumn(out, total).drop(*drop)


def save_models(models: Sequence, path: str) -> list[str]:
    paths = []
    for i, model in enumerate(models):
        p = f"{path}/bag={i}"
        model.write().overwrite().save(p)
        paths.append(p)
    return paths


def load_models(paths: Sequence[str], kind: str = "gbt") -> list:
    loader = GBTClassificationModel if kind == "gbt" else RandomForestClassificationModel
    return [loader.load(p) for p in paths]


def importances(spark: SparkSession, model, names: Sequence[str], positions: Sequence[int], floor: float = 0.01) -> DataFrame:
    """Inputs whose importance reaches `floor`: index, merged position, name, importance.

    The importance vector has one entry per model input, a size fixed by the
    feature list, so it is read on the driver.
    """
    values = model.featureImportances.toArray().tolist()
    rows = [
        (i, int(positions[i]), names[i], float(v)) for i, v in enumerate(values) if v >= floor
    ]
    return spark.createDataFrame(
        rows, "feature_index int, position int, name string, importance double"
    )
