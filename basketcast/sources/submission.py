"""The submission file: a one-file CSV with a `user_id,item_id` header, best first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_submission(top: DataFrame, path: str) -> None:
    """Write ranked pairs (rank, user_id, item_id) as a single CSV file.

    `top` is a top-K result of bounded size K, so gathering it into one task to
    obtain one ordered file is cheap.
    """
    (
        top.coalesce(1)
        .sortWithinPartitions("rank")
        .select(F.col("user_id").cast("string"), F.col("item_id").cast("string"))
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", "")
        .csv(path)
    )


def read_submission_lines(spark: SparkSession, path: str) -> DataFrame:
    """The written file's lines in order, numbered from 1 (header included)."""
    whole = spark.read.text(path, wholetext=True)
    lines = F.split(F.regexp_replace("value", "\n$", ""), "\n", -1)
    return whole.select(F.posexplode(lines).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )
