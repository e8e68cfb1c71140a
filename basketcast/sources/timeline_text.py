"""Packed text form of event timelines, for exchange with other tools.

One line per (user, item, category) timeline:
`user item category<TAB>yyyy-MM-dd-HH,behavior yyyy-MM-dd-HH,behavior ...`
with the events in time order and duplicates repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Event hour as written in a packed timeline.
_PACKED_HOUR = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})-([0-9]{2})$"


def _packed_hour(ts):
    """yyyy-MM-dd-HH of a TIMESTAMP_NTZ from its fields, with no session time zone involved."""
    return F.concat_ws(
        "-",
        F.lpad(F.year(ts).cast("string"), 4, "0"),
        F.lpad(F.month(ts).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(ts).cast("string"), 2, "0"),
        F.lpad(F.hour(ts).cast("string"), 2, "0"),
    )


def pack_timelines(timelines: DataFrame) -> DataFrame:
    """Timelines (keys + events array) as packed text lines."""
    events = F.array_join(
        F.transform(
            "events",
            lambda e: F.concat(_packed_hour(e["ts"]), F.lit(","), e["behavior"].cast("string")),
        ),
        " ",
    )
    key = F.concat_ws(" ", "user_id", "item_id", "category_id")
    return timelines.select(F.concat(key, F.lit("\t"), events).alias("line"))


def write_timeline_text(timelines: DataFrame, path: str) -> None:
    pack_timelines(timelines).write.mode("overwrite").text(path)


def _hour_part(s, i: int):
    return F.regexp_extract(s, _PACKED_HOUR, i).cast("int")


def unpack_timelines(lines: DataFrame) -> DataFrame:
    """Packed lines back to one row per event: keys, ts and behavior."""
    parts = F.split("value", "\t", 2)
    key = F.split(F.get(parts, 0), " ", -1)
    exploded = lines.select(
        F.get(key, 0).cast("bigint").alias("user_id"),
        F.get(key, 1).cast("bigint").alias("item_id"),
        F.get(key, 2).cast("bigint").alias("category_id"),
        F.explode(F.split(F.get(parts, 1), " ", -1)).alias("packed"),
    )
    pieces = F.split("packed", ",", 2)
    hour = F.get(pieces, 0)
    return exploded.select(
        "user_id",
        "item_id",
        "category_id",
        F.try_make_timestamp_ntz(
            _hour_part(hour, 1), _hour_part(hour, 2), _hour_part(hour, 3), _hour_part(hour, 4),
            F.lit(0), F.lit(0),
        ).alias("ts"),
        F.get(pieces, 1).cast("int").alias("behavior"),
    )


def read_timeline_text(spark: SparkSession, path: str) -> DataFrame:
    return unpack_timelines(spark.read.text(path))
