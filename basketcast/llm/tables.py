"""Shared steps of the corpus operators: words, stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.session import run_dir

# Words are runs of anything but ASCII white space.
WORD_GAP = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written once as Parquet under the shared work folder and read back.

    Cuts the lineage: a lost executor recomputes from the stored table, and
    values that depend on how rows were dealt to tasks stay as written.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of a text (0 for null)."""
    pieces = F.split(text, WORD_GAP)
    # Only the first and the last piece can be empty.
    edges = (pieces[0] == "").cast("long") + ((F.size(pieces) > 1) & (F.element_at(pieces, -1) == "")).cast("long")
    return F.when(text.isNull(), F.lit(0)).otherwise(F.size(pieces) - edges).cast("long")


def without_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """df with one row per key; rows without a key all stay.

    Keys are counted first, so only rows of repeated keys are shuffled whole.
    """
    repeated = stored(
        df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key), "repeated_keys"
    )
    if repeated.isEmpty():
        return df
    again = df.join(repeated, key, "left_semi").dropDuplicates([key])
    return df.join(repeated, key, "left_anti").unionByName(again.select(df.columns))
