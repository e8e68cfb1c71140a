"""Mix sources to target weights by repeating or leaving out whole documents.

Every source gets a share of all words by its weight, but at most `max_repeats`
times its own size; what exceeds that goes to the other sources by weight. A
document is then wanted target / source size times. The whole part of that number
is taken as it is; the fraction is settled by pivotal rounding: two documents
trade probability, weighted by their size, until one of them is certainly in or
out. Each trade keeps the expected words of the source, so the words taken differ
from the target by one document at most.

Trades happen in small groups, each leaving one undecided document at most. These
meet in further rounds of groups until one is left, so no task sees a whole source.

Rows that repeat both key and source count as one document. Sources may be null.
A document without words has size 0 and is taken or left by the same odds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.tables import stored

GROUP_ROWS = 1000
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, weight) with `target`: shares by weight, none above max_repeats times the size.

    Sources whose share exceeds their limit get the limit, and the rest is shared
    anew among the others until no share is too large.
    """
    limit = F.col("source_size") * max_repeats
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        row = sizes.agg(
            F.sum(F.when(full, limit).otherwise(0)).alias("fixed"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight"),
            F.count_if(full).alias("n"),
        ).first()
        if row["n"] == capped or not row["weight"]:
            return sizes.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * F.lit(level)).cast("double"))
        level, capped = float((total - row["fixed"]) / row["weight"]), row["n"]


def trade(sizes: np.ndarray, odds: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Pivotal rounding of fractional odds; all but one at most come out as 0 or 1."""
    odds, open_row = odds.copy(), -1
    draws = rng.random(len(odds))
    for i, draw in enumerate(draws):
        if not 0 < odds[i] < 1:
            continue
        if sizes[i] == 0:
            odds[i] = float(draw < odds[i])
            continue
        if open_row < 0:
            open_row = i
            continue
        j, wi, wj = open_row, sizes[i], sizes[open_row]
        to_i = min((1 - odds[i]) * wi, odds[j] * wj)
        to_j = min((1 - odds[j]) * wj, odds[i] * wi)
        moved = to_i if draw * (to_i + to_j) < to_j else -to_j
        odds[i], odds[j] = (
            np.clip(np.round(odds[i] + moved / wi, 12), 0, 1),
            np.clip(np.round(odds[j] - moved / wj, 12), 0, 1),
        )
        if not 0 < odds[j] < 1:
            open_row = i if 0 < odds[i] < 1 else -1
    return odds


def _settle(rows: DataFrame, groups: int, seed: int) -> DataFrame:
    """One round of trades in up to `groups` groups a source; groups == 1 also draws the last document."""

    def of_group(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values(["_order", "_size", "_copies"], ignore_index=True)
        rng = np.random.default_rng([seed, groups, *(int(x) & 0xFFFFFFFF for x in table["_order"].head(1))])
        odds = trade(table["_size"].to_numpy(float), table["_odds"].to_numpy(float), rng)
        if groups == 1:
            odds = np.where((odds > 0) & (odds < 1), rng.random(len(odds)) < odds, odds)
        return table.assign(_odds=odds)

    dealt = rows.withColumn("_group", F.pmod(F.col("_order"), F.lit(groups)))
    return dealt.groupBy("_source", "_group").applyInPandas(of_group, dealt.schema).drop("_group")


def mix(docs: DataFrame, weights: DataFrame, key: str = "doc_id", seed: int = 5, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(key, source, size, source_size, target, copies) for each document of docs (key, source, size).

    `weights` has a positive `weight` for each source.
    """
    units = stored(docs.groupBy(key, "source").agg(F.sum("size").alias("size")), "mix_documents")
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    matched = sizes.source.eqNullSafe(weights.source)
    targets = stored(
        source_targets(stored(sizes.join(weights, matched).select(sizes["*"], "weight"), "mix_sources"), max_repeats)
        .withColumn("_source", F.xxhash64("source", F.col("source").isNull())),
        "mix_targets",
    )
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    rows = (
        units.join(targets.withColumnRenamed("source", "_name"), F.col("source").eqNullSafe(F.col("_name")))
        .drop("_name", "n", "weight")
        .withColumn("_copies", F.floor(F.round(wanted, 9)))
        .withColumn("_odds", F.greatest(F.round(wanted, 9) - F.col("_copies"), F.lit(0.0)))
        .withColumn("_order", F.xxhash64(F.lit(seed), key))
        .withColumn("_size", F.col("size"))
    )
    decided, largest = [], targets.agg(F.max("n")).first()[0] or 0
    open_rows, groups = rows, -(-largest // GROUP_ROWS) or 1
    undecided = (F.col("_odds") > 0) & (F.col("_odds") < 1)
    while True:
        settled = stored(_settle(open_rows, groups, seed), "mix_round")
        decided.append(settled.where(~undecided))
        if groups == 1:
            break
        open_rows, groups = settled.where(undecided), -(-groups // GROUP_ROWS)
    result = decided[0]
    for more in decided[1:]:
        result = result.unionByName(more)
    return result.select(
        key, "source", "size", "source_size", "target", (F.col("_copies") + F.col("_odds").cast("long")).alias("copies")
    )


def ranked_weights(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """A weight for each source: the cycle's values in turn by name (code points), null last."""
    names = docs.select("source").distinct().orderBy(F.col("source").asc_nulls_last())

    def numbered(pairs: Iterator) -> Iterator:
        return ((row["source"], float(cycle[i % len(cycle)])) for row, i in pairs)

    return docs.sparkSession.createDataFrame(names.rdd.zipWithIndex().mapPartitions(numbered), "source string, weight double")
