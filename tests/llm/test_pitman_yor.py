import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketcast.llm import pitman_yor

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) + [None]


def test_base_scores_match_a_plain_count(spark, docs, texts):
    extra = docs.union(spark.sql("select null, 'the river', 'x'"))
    got = pitman_yor.score_texts(extra, F.col("doc_id") % 4 == 1).collect()
    assert len(got) == len(texts) + 1
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "the river")]
    counts = Counter(t for i, text in rows if i is None or i % 4 != 1 for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    by_id = {r["doc_id"]: r for r in got}
    for i, text in rows:
        row, own = by_id[i], tokens(text)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), n)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own), rel=1e-9)
        assert row["score"] < 0


def test_word_order_makes_held_out_texts_likelier(spark):
    rng = random.Random(4)
    after = {w: rng.sample(range(200), 4) for w in range(200)}

    def walk():
        w, out = rng.randrange(200), []
        for _ in range(150):
            out.append(f"w{w}")
            w = rng.choice(after[w])
        return " ".join(out)

    df = spark.createDataFrame([(i, walk()) for i in range(300)], "doc_id long, text string")
    held = pitman_yor.score_texts(df, F.col("doc_id") % 5 == 0).where("held_out")
    row = held.agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert row[0] / row[2] > row[1] / row[2] + 1  # four successors instead of two hundred words


def test_rarer_words_are_contexts_too(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "GROUP_TOKENS", 20_000)  # several groups
    rng = random.Random(5)
    after = rng.sample(range(1000), 1000)

    def walk():
        w, out = rng.randrange(1000), []
        for _ in range(150):
            out.append(f"w{w}")
            w = after[w]
        return " ".join(out)

    df = spark.createDataFrame([(i, walk()) for i in range(400)], "doc_id long, text string")
    row = pitman_yor.score_texts(df, F.col("doc_id") % 5 == 0).where("held_out").agg(F.sum("score"), F.sum("n_tokens")).first()
    assert row[0] / row[1] > -0.3  # every word has one successor


def test_probabilities_of_a_context_sum_to_one():
    rng = np.random.default_rng(2)
    word = np.repeat(np.arange(40), 3)
    context, count = np.tile(np.arange(3), 40), rng.integers(0, 6, 120)
    tables = np.bincount(context, count > 0)
    known = np.bincount(word, count) > 0
    d, s = pitman_yor.DISCOUNT, pitman_yor.STRENGTH
    seats, customers, own = pitman_yor.sample_tables(word, count, s + d * tables[context], tables.sum(), known.sum(), 1)
    assert (seats <= count).all() and (seats >= (count > 0)).all()
    assert np.allclose(np.bincount(word, seats), customers)
    shared = (customers - d * own + (s + d * own.sum()) / (known.sum() + 1)) / (s + customers.sum())
    seats_of, n_of = np.bincount(context, seats), np.bincount(context, count)
    chance = (count - d * seats + (s + d * seats_of[context]) * shared[word]) / (s + n_of[context])
    unknown = (s + d * own.sum()) / (known.sum() + 1) / (s + customers.sum())  # the one share of all new words
    for c in range(3):
        total = chance[(context == c) & known[word]].sum() + (s + d * seats_of[c]) * unknown / (s + n_of[c])
        assert total == pytest.approx(1)


def seatings(n):
    """All ways to seat customers 1 to n, as lists of table sizes."""
    if n == 0:
        return [[]]
    smaller = seatings(n - 1)
    return [s[:i] + [s[i] + 1] + s[i + 1 :] for s in smaller for i in range(len(s))] + [[*s, 1] for s in smaller]


@pytest.mark.parametrize("others, chance", [(1.0, 0.3), (40.0, 0.01), (500.0, 0.2)])
def test_tables_follow_their_exact_distribution(others, chance):
    d, n, weights = pitman_yor.DISCOUNT, 7, np.zeros(8)
    for sizes in seatings(n):
        opened = math.prod((others + d * k) * chance for k in range(len(sizes)))
        weights[len(sizes)] += opened * math.prod(math.gamma(s - d) for s in sizes) / math.gamma(1 - d) ** len(sizes)
    drawn = pitman_yor.draw_tables(np.full(200_000, n), np.full(200_000, others), np.full(200_000, chance), np.random.default_rng(3))
    assert np.allclose(np.bincount(drawn, minlength=8) / 200_000, weights / weights.sum(), atol=0.006)


@pytest.mark.parametrize("others, chance", [(1.0, 0.3), (300.0, 0.01), (200.0, 0.2)])
def test_tables_of_frequent_words_match_moving_one_customer_at_a_time(others, chance):
    d, n, rng, sizes, seen = pitman_yor.DISCOUNT, 300, random.Random(7), [300], []
    for step in range(150_000):
        sizes[rng.choices(range(len(sizes)), sizes)[0]] -= 1
        sizes = [s for s in sizes if s]
        at = rng.choices(range(len(sizes) + 1), [*(s - d for s in sizes), (others + d * len(sizes)) * chance])[0]
        sizes = [*sizes, 1] if at == len(sizes) else [s + (i == at) for i, s in enumerate(sizes)]
        if step > 10_000:
            seen.append(len(sizes))
    drawn = pitman_yor.draw_tables(np.full(20_000, n), np.full(20_000, others), np.full(20_000, chance), np.random.default_rng(3))
    assert drawn.mean() == pytest.approx(np.mean(seen), rel=0.1)


def test_no_texts(spark, docs):
    assert pitman_yor.score_texts(docs.limit(0), F.lit(False)).count() == 0
    assert pitman_yor.score_texts(docs, F.lit(True)).where("score > 0").count() == 0
