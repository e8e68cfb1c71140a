"""Join helpers with a checked broadcast.

A side is broadcast only after counting it: below the row bound it is shipped to
every task and the large side is never shuffled; above it the join stays a
shuffle join (sort-merge, re-planned at run time by adaptive execution).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a key-only table that may be broadcast: a few ids per row, tens of MB at most.
BROADCAST_MAX_ROWS = 2_000_000


# Rows of a feature table (tens of columns) that may be broadcast: about 70 MB.
FEATURE_BROADCAST_MAX_ROWS = 200_000


def bounded_count(df: DataFrame, max_rows: int) -> int:
    """The number of rows of df, counting no further than max_rows + 1."""
    return df.limit(max_rows + 1).count()


def bounded_counts(dfs: list[DataFrame], max_rows: int) -> list[int]:
    """bounded_count of several tables in one job (one result row per table)."""
    tagged = [df.limit(max_rows + 1).select(F.lit(i).alias("_table")) for i, df in enumerate(dfs)]
    union = tagged[0]
    for part in tagged[1:]:
        union = union.unionByName(part)
    found = {r["_table"]: r["n"] for r in union.groupBy("_table").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [int(found.get(i, 0)) for i in range(len(dfs))]


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`broadcast(df)` when df has at most max_rows rows, else df unchanged.

    Counting costs one small job; callers count once and reuse the result.
    """
    return broadcast_if(df, bounded_count(df, max_rows) <= max_rows)


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """`broadcast(df)` when a caller has proven it small, else df unchanged."""
    return F.broadcast(df) if small else df


def semi_join(df: DataFrame, keys: DataFrame, on: list[str] | str) -> DataFrame:
    """Rows of df whose key appears in keys (keys may repeat without multiplying rows)."""
    return df.join(keys, on, "left_semi")
