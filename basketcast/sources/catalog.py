"""The target catalogue: the items whose next-day purchases are predicted.

Listings repeat (one per item location, exact copies included), so every job
reads the catalogue through its distinct (item, category) pairs; repeated rows
can then never multiply the rows of a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("item_geohash", T.StringType()),
        T.StructField("item_category", T.LongType()),
    ]
)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW_CATALOG_SCHEMA).parquet(path)


def catalog_listings(raw: DataFrame) -> DataFrame:
    """One row per distinct (item_id, category_id) with its number of listings."""
    return (
        raw.where(F.col("item_id").isNotNull() & F.col("item_category").isNotNull())
        .groupBy("item_id", F.col("item_category").alias("category_id"))
        .agg(F.count(F.lit(1)).alias("listings"))
    )


def catalog_items(raw: DataFrame) -> DataFrame:
    """Distinct catalogue item ids."""
    return raw.where(F.col("item_id").isNotNull()).select("item_id").distinct()


def catalog_categories(raw: DataFrame) -> DataFrame:
    """Distinct catalogue categories."""
    return (
        raw.where(F.col("item_category").isNotNull())
        .select(F.col("item_category").alias("category_id"))
        .distinct()
    )
