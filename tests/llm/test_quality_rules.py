import re

import numpy as np

from basketcast.llm import quality_rules
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    many = {w for w in set(windows) if windows.count(w) > 1} if len(windows) < 3000 else set(windows)
    covered = {i + k for i, w in enumerate(windows) if w in many for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    dup = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


def test_counts_match_a_plain_count(docs, texts):
    got = docs.select("doc_id", quality_rules.text_statistics("text").alias("s")).select("doc_id", "s.*").collect()
    for row in got:
        assert tuple(row[1:6]) == plain_counts(texts[row["doc_id"]]), texts[row["doc_id"]]


def test_rules_separate_held_out_junk(spark):
    import random

    rng = random.Random(1)
    good = [prose(rng, 120) for _ in range(400)]
    bad = [prose(rng, 120).upper() if i % 4 < 2 else re.sub(r"(\w+)", r"\1***", prose(rng, 120)) for i in range(200)]
    rows = [(i, t, int(i < 400)) for i, t in enumerate(good + bad)]
    all_rows = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = all_rows.where("doc_id % 2 = 0").select("doc_id", "quality").union(spark.sql("select null, 0 union all select 1L, null"))
    rules = quality_rules.fit(all_rows, labels)
    assert rules
    judged = quality_rules.judge(all_rows, rules).where("doc_id % 2 = 1")
    right = judged.where("quality_check.kept = (quality = 1)").count() / judged.count()
    assert right > 0.97
    assert judged.columns == [*all_rows.columns, "quality_check"]
    reason = judged.where("NOT quality_check.kept AND NOT quality_check.base_failed").select("quality_check.rule").first()[0]
    assert re.match(r"\w+ (>|<=) ", reason)


def test_without_labels_only_the_fixed_floor_rejects(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    rules = quality_rules.fit(docs, none)
    assert rules == []
    judged = quality_rules.judge(docs, rules)
    assert judged.count() == docs.count()
    assert judged.where("quality_check.kept = quality_check.base_failed").count() == 0


def test_learning_is_order_free_and_handles_one_class():
    values = {"x": np.arange(50.0)}
    assert quality_rules.learn_rules(values, np.zeros(50, bool)) == []
    rules = quality_rules.learn_rules(values, np.arange(50) > 30)
    assert [str(c).split()[0] for c in rules[0]] == ["x"]
