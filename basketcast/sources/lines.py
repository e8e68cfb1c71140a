"""Raw comma-separated deliveries of the second app channel.

Each physical line is one row (file_name, line_no, line). A line is read after
removing surrounding white space (a trailing carriage return included) and split
at every comma; there is no quoting. The field layout is that of the log:
user_id, item_id, behavior_type, user_geohash, item_category, time. Extra
trailing fields are accepted and ignored. Invalid lines are quarantined with
the first check they fail, so valid and quarantined lines are exactly all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketcast.functions.parsing import ascii_int, ascii_long, hour_timestamp, strip_ws

RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# The header line each delivered file starts with.
LINE_HEADER = "user_id,item_id,behavior_type,user_geohash,item_category,time"

# Quarantine reasons, in the order the checks run.
LINE_REASONS = [
    "header",
    "blank",
    "too_few_fields",
    "bad_user_id",
    "bad_item_id",
    "bad_behavior",
    "bad_category",
    "bad_time",
]

LINE_EVENT_COLUMNS = [
    "user_id",
    "item_id",
    "category_id",
    "behavior",
    "ts",
    "event_date",
    "file_name",
    "line_no",
]


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW_LINES_SCHEMA).parquet(path)


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of comma-separated log files. Only a line feed ends a line; lines have no number."""
    text = spark.read.option("lineSep", "\n").text(folder)
    return text.select(
        F.col("_metadata.file_name").alias("file_name"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line")
    )


def _checked(lines: DataFrame) -> DataFrame:
    text = strip_ws(F.col("line"))
    fields = F.split(text, ",", -1)
    return lines.select(
        "*",
        text.alias("_text"),
        F.size(fields).alias("_n"),
        ascii_long(F.get(fields, 0)).alias("user_id"),
        ascii_long(F.get(fields, 1)).alias("item_id"),
        ascii_int(F.get(fields, 2)).alias("behavior"),
        ascii_long(F.get(fields, 4)).alias("category_id"),
        hour_timestamp(F.get(fields, 5)).alias("ts"),
    ).withColumn(
        "reason",
        F.when(F.col("_text") == LINE_HEADER, F.lit("header"))
        .when(F.col("_text") == "", F.lit("blank"))
        .when(F.col("_n") < 6, F.lit("too_few_fields"))
        .when(F.col("user_id").isNull(), F.lit("bad_user_id"))
        .when(F.col("item_id").isNull(), F.lit("bad_item_id"))
        .when(F.col("behavior").isNull(), F.lit("bad_behavior"))
        .when(F.col("category_id").isNull(), F.lit("bad_category"))
        .when(F.col("ts").isNull(), F.lit("bad_time")),
    )


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every line once: valid ones as typed events, invalid ones with their text and `reason`.

    For jobs that store it and then read both kinds, so that no line is parsed twice.
    """
    invalid = F.col("reason").isNotNull()
    fields = [F.to_date("ts").alias(c) if c == "event_date" else F.col(c) for c in LINE_EVENT_COLUMNS]
    return _checked(lines).select(*fields, F.when(invalid, F.col("line")).alias("line"), "reason")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as typed events keyed by (file_name, line_no).

    As for the log, the generator drops invalid lines so that the field checks
    are not re-run by a filter pushed below them.
    """
    fields = [F.to_date("ts").alias(c) if c == "event_date" else F.col(c) for c in LINE_EVENT_COLUMNS]
    return _checked(lines).select(F.inline(F.when(F.col("reason").isNull(), F.array(F.struct(*fields)))))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines with their original text and the first failing check.

    The generator drops valid lines, for the same reason as in `parse_lines`.
    """
    fields = F.struct("file_name", "line_no", "line", "reason")
    return _checked(lines).select(F.inline(F.when(F.col("reason").isNotNull(), F.array(fields))))
