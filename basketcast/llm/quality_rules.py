"""Learned decision lists that tell low-quality documents from good ones.

Statistics of each text (length, symbols, repetition, casing) are compared with
quality labels. Sequential covering then learns one rule at a time: a rule is a
conjunction of thresholds, grown until it covers no good document, pruned on
held-back rows, and kept only while it is precise there. Rows it covers are set
aside before the next rule is learned. The rules come out as readable text and as
one ordered Spark conditional expression, so applying them is a plain projection.

Texts of any length are measured whole. A null text has no words. Rows without
a label, or with a null one, take no part in learning; without labels of both
kinds no rule is learned and nothing is rejected.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_upper_words",
    "n_punctuation", "n_digits",
)
# Labelled documents the rules are learned from, at most.
MAX_FIT_ROWS = 20_000


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words lying in a run of `width` words that occurs at least twice."""
    windows = list(zip(*(words[i:] for i in range(width))))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    covered = end = 0
    for start, window in enumerate(windows):
        if seen[window] > 1:
            covered += start + width - max(end, start)
            end = start + width
    return covered


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of COUNTS for one text."""
    text = text or ""
    raw = text.encode()
    words = raw.split()  # splits at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(set(words)),
        sum(map(bytes.isupper, words)),
        len(raw) - len(raw.translate(None, PUNCTUATION)),
        len(raw) - len(raw.translate(None, b"0123456789")),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(text) for text in texts], columns=list(COUNTS), dtype="int64")


def features(stats: Column) -> dict[str, Column]:
    """The measures rules may test, from a struct of COUNTS; all are 0 for texts without words."""
    words, chars = F.greatest(stats.n_words, F.lit(1)), F.greatest(stats.word_chars, F.lit(1))
    return {
        "words": stats.n_words.cast("double"),
        "chars_per_word": stats.word_chars / words,
        "symbols_per_word": stats.n_symbols / words,
        "punctuation_per_char": stats.n_punctuation / chars,
        "digits_per_char": stats.n_digits / chars,
        "repeated_lines_per_word": stats.n_dup_lines / words,
        "repeated_word_share": stats.n_repeat_words / words,
        "distinct_word_share": stats.n_distinct_words / words,
        "upper_word_share": stats.n_upper_words / words,
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        v = values[self.feature]
        return v > self.threshold if self.above else v <= self.threshold

    def column(self, measures: dict[str, Column]) -> Column:
        v = measures[self.feature]
        return v > F.lit(self.threshold) if self.above else v <= F.lit(self.threshold)


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray], n: int) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(values) for c in rule), np.ones(n, bool))


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray, cuts: int) -> Condition | None:
    """The threshold with the highest information gain for the bad rows (ties: first feature, lowest cut)."""
    best, choice = 1e-9, None
    p0, n0 = bad.sum(), len(bad)
    for feature, v in values.items():
        thresholds = np.unique(np.quantile(v, np.linspace(0, 1, cuts + 1), method="lower"))[:-1]
        order = np.argsort(v, kind="stable")
        upto = np.searchsorted(v[order], thresholds, side="right")
        bad_upto = np.concatenate([[0], np.cumsum(bad[order])])[upto]
        for above, p, n in ((False, bad_upto, upto), (True, p0 - bad_upto, n0 - upto)):
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / np.maximum(n, 1)) - np.log2(p0 / n0)), 0)
            if len(gain) and gain.max() > best:
                best, choice = gain.max(), Condition(feature, above, float(thresholds[gain.argmax()]))
    return choice


def learn_rules(
    values: dict[str, np.ndarray],
    bad: np.ndarray,
    seed: int = 7,
    cuts: int = 64,
    max_conditions: int = 6,
    min_precision: float = 0.95,
    min_covered: int = 5,
) -> list[Rule]:
    """Sequential covering on one array per feature; `bad` marks the rows to reject.

    Two thirds of the rows left grow a rule, the rest prune it. Learning stops
    at the first rule that is less than `min_precision` precise on those held-back
    rows or covers fewer than `min_covered` bad rows in all.
    """
    rng, rules = np.random.default_rng(seed), []
    left = np.arange(len(bad))
    while len(left) and bad[left].any():
        held = rng.random(len(left)) < 1 / 3
        grow, prune = left[~held], left[held]
        rule: Rule = ()
        rows = grow
        while len(rule) < max_conditions and bad[rows].any() and not bad[rows].all():
            condition = _best_condition({f: v[rows] for f, v in values.items()}, bad[rows], cuts)
            if condition is None:
                break
            rule += (condition,)
            rows = rows[condition.holds({f: v[rows] for f, v in values.items()})]

        def worth(r: Rule) -> float:
            covered = bad[prune][_covers(r, {f: v[prune] for f, v in values.items()}, len(prune))]
            return (2 * covered.sum() - len(covered)) / max(len(covered), 1)

        if not rule:
            break
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth)
        covered = _covers(rule, {f: v[left] for f, v in values.items()}, len(left))
        if bad[left][covered].sum() < min_covered or (worth(rule) + 1) / 2 < min_precision:
            break
        rules.append(rule)
        left = left[~covered]
    return rules


def fit(docs: DataFrame, labels: DataFrame, max_fit_rows: int = MAX_FIT_ROWS) -> list[Rule]:
    """Rules for documents (doc_id, text) labelled quality 0, from at most `max_fit_rows` labels.

    The labels used are those with the smallest hashed ids, so reruns agree. An id
    labelled twice counts as low quality if any of its labels says so.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_fit_rows)
    )
    measured = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # max_fit_rows ids at most
        .select("doc_id", "quality", text_statistics("text").alias("stats"))
    )
    rows = measured.select("doc_id", "quality", *(c.alias(f) for f, c in features(F.col("stats")).items()))
    table = rows.limit(max_fit_rows).toPandas().sort_values(list(rows.columns), ignore_index=True)
    values = {f: table[f].to_numpy(float) for f in table.columns[2:]}
    return learn_rules(values, (table["quality"] == 0).to_numpy())


def matched_rule(rules: list[Rule], stats: Column) -> Column:
    """The first rule that rejects a row, as text; null if none does."""
    measures = features(stats)
    choice = F.lit(None).cast("string")
    for rule in reversed(rules):
        test = reduce(lambda a, b: a & b, (c.column(measures) for c in rule))
        choice = F.when(test, F.lit(" and ".join(map(str, rule)))).otherwise(choice)
    return choice


def too_poor(stats: Column) -> Column:
    """Fixed floor: under 50 words, or over half of the words in repeated three-word runs."""
    return (stats.n_words < 50) | (100 * stats.n_repeat_words > 50 * stats.n_words)


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """docs with `quality_check`: the text counts, base_failed, rule and kept. Every row stays."""
    measured = docs.withColumn("_stats", text_statistics.asNondeterministic()("text"))  # measured once a row
    stats = F.col("_stats")
    base, rule = too_poor(stats), matched_rule(rules, stats)
    return measured.withColumn(
        "quality_check",
        F.struct(
            *(stats[c].alias(c) for c in COUNTS),
            base.alias("base_failed"),
            rule.alias("rule"),
            (~base & rule.isNull()).alias("kept"),
        ),
    ).drop("_stats")
