"""Conversations come out whole and in form, however long they are. All turns are made up for the tests."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from basketcast.llm import turn_repair
from basketcast.llm.turn_repair import repair_reports, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("rows, audit, cost, repaired", [
    ([(0, "user", "Hi."), (1, "assistant", "Yes.")], "KK", 0, ["user:Hi.", "assistant:Yes."]),
    ([(0, "system", "Be kind."), (1, "user", "Hi.")], "RR", 2, ["user:Be kind.", "assistant:Hi."]),
    ([(0, "system", "Be kind."), (1, "system", "")], "DD", 4, []),
    ([(0, "user", "Hi."), (1, "user", "Yes.")], "KR", 1, ["user:Hi.", "assistant:Yes."]),
    ([(0, "user", "Hi."), (1, "assistant", "Yes."), (2, "assistant", "Yes."), (3, None, None)], "KKDD", 4, ["user:Hi.", "assistant:Yes."]),
    ([(None, "user", "Hi."), (1, "assistant", "cut off")], "DD", 4, []),
    ([(i, ("user", "assistant")[i % 2], f"{i}.") for i in range(7) if i != 3], "KKDKKD", 4, None),
])
def test_repairs(spark, rows, audit, cost, repaired):
    turns = spark.createDataFrame([(1, *r) for r in rows], SCHEMA).selectExpr("*", "1 AS fault", "2 AS copy").repartition(3)
    report = repair_reports(turns).collect()
    assert [(r["audit"], r["cost"]) for r in report] == [(audit, cost)] or repaired is None and report[0]["cost"] <= cost
    found = [f"{r['role']}:{r['text']}" for r in repaired_turns(turns).orderBy("position").collect()]
    assert re.fullmatch("(s?(ua)+)?", "".join(turn[0] for turn in found))
    assert repaired is None or found == repaired


def test_no_turns(spark):
    assert repair_reports(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversation_crosses_batches_and_waits_on_disk(monkeypatch):
    n = 5000
    turns = [(i, ("user", "assistant")[i % 2], f"{i}" + "." * (i % 10 > 0)) for i in range(n)]

    def report(batch_rows, held_bytes):
        monkeypatch.setattr(turn_repair, "HELD_BYTES", held_bytes)
        last_first = [(1, t, role, text, 0 if text.endswith(".") else turn_repair.TRUNCATED) for t, role, text in reversed(turns)]
        last_first += [(2, 0, "user", "Hi.", 0)]
        frames = (
            pd.DataFrame(last_first[i : i + batch_rows], columns=["conv_id", "turn", "role", "text", "fault"])
            for i in range(0, len(last_first), batch_rows)
        )
        return [c.report() for c in turn_repair._conversations(frames)]

    whole = report(10 * n, 1 << 30)
    assert [r[0] for r in whole] == [1, 2] and len(whole[0][7]) >= n
    assert report(97, 3000) == whole
