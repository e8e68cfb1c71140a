"""Items that belong together, suggestions and fading popularity, on small logs made up for the test and against SQL."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from basketcast.operators import affinities
from basketcast.plans import affinities_sql as ref
from basketcast.session import table_path
from basketcast.sources.actions import load_events
from tests.conftest import data_dir, duck
from tests.helpers import assert_same

SCHEMA = "user_id long, item_id long, behavior int, ts timestamp_ntz, event_date date, landed_at timestamp_ntz"


def test_similar_items_with_a_crawler(spark):
    """A crawler touches every item; a popular item has many users; cosines of exactly one half count."""
    rng = random.Random(2)
    touched = {(0, i) for i in range(60)} | {(u, 0) for u in range(80)} | {(1, i) for i in range(0, 60, 2)}
    touched |= {(rng.randrange(2, 40), rng.randrange(1, 60)) for _ in range(400)}
    users = defaultdict(set)
    for u, i in touched:
        users[i].add(u)
    want = {
        (a, b, len(users[a] & users[b])) for a, b in combinations(sorted(users), 2)
        if len(users[a] & users[b]) >= 2 and 4 * len(users[a] & users[b]) ** 2 >= len(users[a]) * len(users[b])
    }
    events = spark.createDataFrame([*touched, *touched], "user_id long, item_id long").repartition(3)
    found = affinities.similar_item_pairs(events).collect()
    assert want and {tuple(r)[:3] for r in found} == want and len(found) == len(want)


def test_similar_items_share_only_their_most_active_users(spark):
    """Pairs whose common users are nearly all busy ones; popular items have more users than marks."""
    rng = random.Random(5)
    users = {i: set(rng.sample(range(150), 60 + 10 * i)) for i in range(6)}
    users |= {i: {rng.randrange(8) for _ in range(3)} | {1000 + i} for i in range(6, 60)}
    users |= {90: {1, 2, 900}, 91: {1, 2, 901}, 92: {1, 903}}
    common = {(a, b): len(users[a] & users[b]) for a, b in combinations(sorted(users), 2)}
    want = {(a, b, n) for (a, b), n in common.items() if n >= 2 and 4 * n * n >= len(users[a]) * len(users[b])}
    events = spark.createDataFrame([(u, i) for i, s in users.items() for u in s], "user_id long, item_id long")
    found = affinities.similar_item_pairs(events).collect()
    assert (90, 91, 2) in want and sorted(tuple(r)[:3] for r in found) == sorted(want)


def plain_rules(baskets):
    n = Counter(s for b in baskets for k in range(1, len(b) + 1) for s in combinations(sorted(b), k))
    rules = {}
    for items, together in n.items():
        for c in items:
            rest = tuple(i for i in items if i != c)
            if rest and together >= 2 and 10 * together >= n[rest]:
                rules[rest, c] = (together, together / n[rest], together / n[rest] / (n[(c,)] / len(baskets)))
    return rules


def test_basket_rules(spark):
    rng = random.Random(4)
    rows = [(u, i, rng.choice([3, 4]), None, date(2026, 3, 2 + u % 2), None) for u in range(40) for i in {rng.randrange(9) ** 2 // 9 for _ in range(u % 6 + 1)}]
    rows += [(u, 0, 3, None, date(2026, 3, 9), None) for u in range(20)]
    baskets = defaultdict(set)
    for u, i, _, _, d, _ in rows:
        baskets[u, d].add(i)
    clicks = [(u, 77, 1, None, date(2026, 3, 2), None) for u in range(9)]
    found = affinities.basket_rules(spark.createDataFrame(rows + rows + clicks, SCHEMA)).collect()
    want = plain_rules(list(baskets.values()))
    assert any(len(a) > 1 for a, _ in want) and len(found) == len(want)
    for rule in found:
        assert tuple(rule)[2:] == pytest.approx(want[tuple(rule["antecedent"]), rule["consequent"]])


def test_popularity_adds_up_over_repeated_and_split_deliveries(spark, tmp_path):
    events = load_events(spark, table_path(data_dir("sf0.001"), "user_actions"), keep_landed_at=True)
    early = F.col("landed_at") < datetime(2026, 3, 20)
    for part in (events.where(~early), events.where(early), events.where(~early)):
        affinities.store_popularity(part, str(tmp_path / "sums"), 7)
    found = affinities.popularity(spark.read.parquet(str(tmp_path / "sums")), date(2026, 4, 2), 7)
    assert_same(found, duck(data_dir("sf0.001")), ref.ITEM_POPULARITY_SQL)


def test_empty_log(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert affinities.similar_item_pairs(none).count() == 0
    assert affinities.basket_rules(none).count() == 0
