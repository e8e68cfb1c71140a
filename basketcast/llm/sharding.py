"""A reproducible shuffle of all rows into shards of equal size.

Rows are numbered by key, and a keyed Feistel permutation maps each number to its
place in the shuffled order. Place p is slot p div n of shard p mod n, so row counts
of shards differ by one at most, slots have no gaps, and shard and slot of a row
number can be computed without reading any other row.

The permutation works on a grid of a x b >= N cells. Numbers that leave 0..N-1
walk on along their cycle until they are back. The grid has fewer than sqrt(N) + 1
cells to spare; a key under which a walk would be long is passed over.

Equal rows may swap places between reruns. Rows with a null key come first.
An empty table gives an empty result.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows are numbered in groups: this many at least, and more where a group would hold over GROUP_ROWS rows.
# A group is sorted by one task. Its count is a row of a broadcast table, 16 bytes for GROUP_ROWS rows.
NUMBERING_GROUPS = 4096
GROUP_ROWS = 50_000
ROUNDS = 6
LONGEST_WALK = 6


def with_row_numbers(df: DataFrame, key: str, tie_breakers: list[str], name: str = "row_number") -> tuple[DataFrame, int]:
    """df with a number from 0 to N-1 for each row, fixed by its key, and N.

    Rows are numbered within hashed groups of keys, and each group starts where the
    one before it ends, so no task sorts or counts the whole table.
    """
    groups = max(NUMBERING_GROUPS, df.count() // GROUP_ROWS)
    group = F.pmod(F.xxhash64(key), F.lit(groups))
    counts = df.groupBy(group.alias("_group")).agg(F.count("*").alias("n")).collect()  # one row a group
    starts, total = [0] * groups, 0
    for row in sorted(counts):
        starts[row["_group"]] = total
        total += row["n"]
    offsets = df.sparkSession.createDataFrame(list(enumerate(starts)), "_group long, _start long")
    within = Window.partitionBy("_group").orderBy(key, *tie_breakers)
    numbered = (
        df.withColumn("_group", group)
        .withColumn("_within", F.row_number().over(within))
        .join(F.broadcast(offsets), "_group")
        .withColumn(name, F.col("_start") + F.col("_within") - 1)
        .drop("_group", "_within", "_start")
    )
    return numbered, total


def permuted(number: Column, total: int, seed: int) -> Column:
    """One pass of the Feistel network over the grid, which may leave 0..total-1."""
    a, b = _grid(total)

    def one_round(halves: Column, i: Column) -> Column:
        left, right = halves.left, halves.right
        mixed = F.when(i % 2 == 0, F.pmod(left + F.pmod(F.xxhash64(F.lit(seed), i, right), F.lit(a)), F.lit(a)))
        return F.struct(
            mixed.otherwise(left).alias("left"),
            F.when(i % 2 == 1, F.pmod(right + F.pmod(F.xxhash64(F.lit(seed), i, left), F.lit(b)), F.lit(b)))
            .otherwise(right)
            .alias("right"),
        )

    start = F.struct(F.floor(number / F.lit(b)).alias("left"), F.pmod(number, F.lit(b)).alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one_round, lambda h: h.left * F.lit(b) + h.right)


def _grid(total: int) -> tuple[int, int]:
    a = isqrt(max(total - 1, 0)) + 1
    return a, -(-total // a) or 1


def _walked(number: Column, total: int, seed: int) -> Column:
    """`number` moved on until it is below `total`, LONGEST_WALK passes at most."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(LONGEST_WALK)),
        number,
        lambda x, _: F.when(x < total, x).otherwise(permuted(x, total, seed)),
    )


def usable_seed(df: DataFrame, total: int, seed: int) -> int:
    """The first seed from `seed` on under which every spare cell leads back within LONGEST_WALK passes."""
    a, b = _grid(total)
    if not total or a * b == total:
        return seed
    spare = df.sparkSession.range(total, a * b)  # fewer than sqrt(total) + 1 rows
    while not spare.where(_walked(F.col("id"), total, seed) >= total).isEmpty():
        seed += 1
    return seed


def shuffled_shards(df: DataFrame, key: str, tie_breakers: list[str], shards: int, seed: int = 1) -> DataFrame:
    """df with `shard` (0 to shards-1) and `slot` (from 0, without gaps) for each row."""
    numbered, total = with_row_numbers(df, key, tie_breakers, "_number")
    seed = usable_seed(df, total, seed)
    place = _walked(permuted(F.col("_number"), total, seed), total, seed)
    return (
        numbered.withColumn("_place", place)
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / F.lit(shards)).cast("long"))
        .drop("_number", "_place")
    )
