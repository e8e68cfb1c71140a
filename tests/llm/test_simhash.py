import random
import re
from collections import Counter

import xxhash

from basketcast.llm import simhash
from basketcast.llm.components import connected_components


def plain_fingerprint(text, n=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = Counter(" ".join(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1))
    total, value = sum(shingles.values()), 0
    hashes = {s: xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles}
    for bit in range(64):
        if 2 * sum(c for s, c in shingles.items() if hashes[s] >> bit & 1) > total:
            value |= 1 << bit
    return value


def plain_groups(prints: list[int], k: int) -> list[int]:
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= k and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_groups_match_all_pairs_of_documents(spark, docs, texts):
    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(docs, 3, 2).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i]["fingerprint"] & (2**64 - 1) for i in range(len(texts))] == prints
    assert [got[i]["component_id"] for i in range(len(texts))] == plain_groups(prints, 2)


def test_near_pairs_miss_no_link_between_fingerprints(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(60)] + [0, 2**64 - 1]
    prints = set(base)
    for value in base:
        for flips in (1, 2, 3):
            near = value
            for bit in rng.sample(range(64), flips):
                near ^= 1 << bit
            prints.add(near)
    prints = sorted(prints)
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    nodes = spark.createDataFrame(list(zip(signed, range(len(prints)))), "fingerprint long, label long")
    for k in (0, 1, 2, 3):
        want = {(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if i < j and (a ^ b).bit_count() <= k}
        assert {tuple(sorted(r)) for r in simhash.near_pairs(nodes, k).collect()} == want


def test_long_chains_and_hubs_become_one_component(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)] + [(5, 5), (160, 99)]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 99 for i in range(99, 161)}, **{i: 7 for i in [7, *range(200, 240)]}}


def test_one_document_of_each_group_stays(spark, docs, texts):
    repeated = docs.union(docs.where("doc_id = 4")).union(spark.sql("select null, 'no id', 'x'"))
    kept = simhash.drop_near_duplicates(repeated, 3, 2)
    groups = plain_groups([plain_fingerprint(t) for t in texts], 2)
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(groups)) and ids.count(None) == 1
    assert kept.columns == docs.columns
    assert simhash.drop_near_duplicates(docs.limit(0), 3, 2).count() == 0
