"""Hard negatives against a comparison of every anchor with every vector."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketcast.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<double>"


def plain_negatives(rows, anchors, scale):
    width = max(len(v) for _, _, v in rows)
    whole = {i: np.array([int(np.floor(scale * x)) for x in v] + [0] * (width - len(v)), object) for i, _, v in rows}
    labels, out = {i: label for i, label, _ in rows}, set()
    for a in anchors:
        score = {i: int(whole[a] @ v) for i, v in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [n for n in order if labels[n] != labels[a] and 50 * score[p] <= 100 * score[n] <= 95 * score[p]]
            out |= {(a, p, k, n, score[p], score[n]) for k, n in enumerate(fit[:3], 1)}
    return out


@pytest.mark.parametrize("size", [1.0, 1e5])  # scores beyond 2^24 take the wider numbers
def test_against_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(mining, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(mining, "GROUP_ANCHORS", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 24))
    rows = [(i, int(i % 4), (size * (centres[i % 4] * (i % 3) + centres[0] + 0.3 * rng.normal(size=24))).tolist()) for i in range(500)]
    rows += [(500 + i, i % 3, rows[7][2]) for i in range(40)]  # equal vectors, hence ties
    rows += [(600, 1, rows[7][2][:5]), (601, 9, rows[7][2])]
    odd = [(700, None, rows[0][2]), (701, 1, None), (702, 1, [1.0, None]), (703, 1, [float("nan")]), (704, 1, [float("inf")]), rows[3]]
    table = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "1 AS block", "2 AS score").repartition(3)
    got = [tuple(r) for r in mining.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    want = plain_negatives(rows, [i for i, _, _ in rows if i % 10 == 0], 256)
    assert want and len(got) == len(want) and set(got) == want


def test_no_anchors_and_no_rows(spark):
    one = spark.createDataFrame([(1, 1, [1.0])], SCHEMA)
    assert mining.hard_negatives(one, F.col("vec_id") == 2).count() == 0
    assert mining.hard_negatives(one, F.col("vec_id") == 1).count() == 0
    assert mining.hard_negatives(one.limit(0), F.col("vec_id") == 1).count() == 0
