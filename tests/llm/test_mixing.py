import numpy as np

from basketcast.llm import mixing


def plain_targets(sizes, weights, most=3):
    total, fixed = sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in fixed}
        share = {s: (total - sum(fixed.values())) * w / sum(rest.values()) for s, w in rest.items()}
        over = {s for s, t in share.items() if t > most * sizes[s]}
        if not over:
            return fixed | share
        fixed |= {s: most * sizes[s] for s in over}


def test_sources_meet_their_targets(spark):
    rng = np.random.default_rng(1)
    names = ["b", "a", None, "é", "z", "Z"]
    rows = [(i, names[min(int(rng.geometric(0.4)) - 1, 5)], int(rng.integers(0, 400)), "x") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string").repartition(5)
    weights = mixing.ranked_weights(docs)
    by_name = {r["source"]: r["weight"] for r in weights.collect()}
    assert by_name == dict(zip(["Z", "a", "b", "z", "é", None], [1, 2, 3, 1, 2, 3]))
    got = mixing.mix(docs, weights).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(5000))
    sizes = {n: sum(r[2] for r in rows if r[1] == n) for n in names}
    want = plain_targets(sizes, by_name)
    for name in names:
        own = [r for r in got if r["source"] == name]
        assert abs(own[0]["target"] - want[name]) < 1e-6 * want[name]
        assert abs(sum(r["size"] * r["copies"] for r in own) - want[name]) <= 400
        assert {r["copies"] for r in own} <= {0, 1, 2, 3}
    again = mixing.mix(docs.repartition(3, "size"), weights).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_trades_keep_the_mass_and_decide_all_but_one():
    rng = np.random.default_rng(0)
    sizes, odds = rng.integers(0, 50, 300).astype(float), rng.random(300)
    once = mixing.trade(sizes, odds, rng)
    assert abs((sizes * once).sum() - (sizes * odds).sum()) < 1e-6
    assert ((once > 0) & (once < 1)).sum() <= 1
    mean = np.mean([mixing.trade(sizes, odds, rng) for _ in range(600)], axis=0)
    assert abs(mean - odds).max() < 0.12


def test_documents_without_words_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, "a", 0), (None, "b", 4), (3, "b", 4), (3, "b", 4)], "doc_id long, source string, size long")
    got = mixing.mix(docs, mixing.ranked_weights(docs)).collect()
    assert sorted((r["doc_id"] or 0, r["size"]) for r in got) == [(0, 4), (1, 0), (2, 0), (3, 8)]
    none = docs.limit(0)
    assert mixing.mix(none, mixing.ranked_weights(docs)).count() == 0
