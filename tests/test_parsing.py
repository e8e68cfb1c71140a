"""Validation of log rows and raw lines on odd values; rounding of ratios."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from basketcast.functions.ratios import capped_ratio, rounded_ratio
from basketcast.sources.actions import RAW_ACTIONS_SCHEMA, parse_actions, quarantine_actions
from basketcast.sources.lines import RAW_LINES_SCHEMA, checked_lines, parse_lines, quarantine_lines

LANDED = datetime(2026, 3, 5, 10, 30)


def _raw(spark, rows):
    return spark.createDataFrame([(*r, LANDED) for r in rows], RAW_ACTIONS_SCHEMA)


def test_action_validation_and_reasons(spark):
    rows = [
        (1, 10, " 4", None, 7, "2026-03-05 10"),  # spaces around the code: valid
        (1, 10, "9", None, 7, " 1970-01-01 08 "),  # unknown code and old year: valid
        (1, 10, "04", None, 7, "2026-03-05 00"),  # leading zero: valid
        (1, None, "1", None, 7, "2026-03-05 10"),
        (1, 10, "1", None, None, "2026-03-05 10"),
        (1, 10, "4.0", None, 7, "2026-03-05 10"),
        (1, 10, "x", None, 7, "2026-03-05 10"),
        (1, 10, "", None, 7, "2026-03-05 10"),
        (1, 10, None, None, 7, "2026-03-05 10"),
        (1, 10, "４", None, 7, "2026-03-05 10"),  # full-width digit
        (1, 10, "99999999999", None, 7, "2026-03-05 10"),  # does not fit INT
        (1, 10, "1", None, 7, "2026-13-01 10"),
        (1, 10, "1", None, 7, "2026-02-30 10"),
        (1, 10, "1", None, 7, "2026-03-05 24"),
        (1, 10, "1", None, 7, "2026/03/05 10"),
        (1, 10, "1", None, 7, "2026-03-05"),
        (1, 10, "1", None, 7, "2026-03-05 10:00"),
        (1, 10, "1", None, 7, ""),
        (1, 10, "1", None, 7, None),
    ]
    raw = _raw(spark, rows)
    events = parse_actions(raw).collect()
    assert [(e.behavior, e.ts) for e in events] == [
        (4, datetime(2026, 3, 5, 10)),
        (9, datetime(1970, 1, 1, 8)),
        (4, datetime(2026, 3, 5, 0)),
    ]
    reasons = [r.reason for r in quarantine_actions(raw).collect()]
    assert reasons == ["null_item", "null_category"] + ["bad_behavior"] * 6 + ["bad_time"] * 8
    assert len(events) + len(reasons) == len(rows)


def test_identical_rows_stay_separate(spark):
    raw = _raw(spark, [(1, 10, "1", None, 7, "2026-03-05 10")] * 3)
    assert parse_actions(raw).count() == 3


def test_line_validation(spark):
    # Lines are made up for the test.
    lines = [
        "user_id,item_id,behavior_type,user_geohash,item_category,time",
        "1,10,1,,7,2026-03-05 10\r",
        "1,10,1,,7,2026-03-05 10,extra,fields",
        " 2 , 11 , 3 ,, 8 , 2026-03-06 23 ",
        "",
        "   ",
        "1,10",
        "u1,10,1,,7,2026-03-05 10",
        "1,x,1,,7,2026-03-05 10",
        "1,10,１,,7,2026-03-05 10",
        "1,10,1,,c,2026-03-05 10",
        "1,10,1,,7,2026-03-05",
        "1,10,1,,7,2026-13-05 10",
    ]
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no bigint, line string")
    good = parse_lines(df).orderBy("line_no").collect()
    assert [(r.user_id, r.item_id, r.behavior, r.category_id, r.line_no) for r in good] == [
        (1, 10, 1, 7, 2),
        (1, 10, 1, 7, 3),
        (2, 11, 3, 8, 4),
    ]
    bad = [r.reason for r in quarantine_lines(df).orderBy("line_no").collect()]
    assert bad == [
        "header", "blank", "blank", "too_few_fields", "bad_user_id", "bad_item_id",
        "bad_behavior", "bad_category", "bad_time", "bad_time",
    ]


def test_rounded_ratio_ties(spark):
    df = spark.createDataFrame([(57, 800), (3, 160), (1, 3), (2, 3), (5, 0), (7, 2)], "n long, d long")
    got = [tuple(r) for r in df.select(rounded_ratio(F.col("n"), F.col("d")), capped_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [(0.0713, 0.0713), (0.0188, 0.0188), (0.3333, 0.3333), (0.6667, 0.6667), (0.0, 0.0), (3.5, 1.0)]


def test_each_line_is_checked_once(spark):
    lines = spark.createDataFrame([], RAW_LINES_SCHEMA)
    # User, item, code, category and hour have one pattern each.
    for job in (parse_lines, quarantine_lines, checked_lines):
        plan = job(lines)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("RLIKE") == 5, job.__name__


def test_checked_lines_are_the_valid_and_the_invalid_ones(spark):
    """The lines are made up for the test."""
    texts = ["1,2,3,,4,2026-03-02 08", " 1,2,3,g,4,2026-03-02 08,more\r", "1,2,3,,4,2026-03-32 08", "1,2", "", "x,2,3,,4,2026-03-02 08"]
    lines = spark.createDataFrame([("a", i, t) for i, t in enumerate(texts)], RAW_LINES_SCHEMA)
    checked = checked_lines(lines)
    valid, invalid = checked.where("reason IS NULL"), checked.where("reason IS NOT NULL")
    assert sorted(valid.drop("line", "reason").collect()) == sorted(parse_lines(lines).collect()) and valid.count() == 2
    found = invalid.select("file_name", "line_no", "line", "reason").collect()
    assert sorted(found) == sorted(quarantine_lines(lines).collect()) and len(found) == 4
