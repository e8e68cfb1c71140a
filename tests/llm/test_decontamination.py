import random

from basketcast.llm.decontamination import benchmark_overlaps, drop_contaminated
from tests.llm.conftest import prose


def test_edited_items_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(vocabulary, k=20 + i))) for i in range(12)] + [(99, None), (1, None)]
    rows, want = [], set()
    for i, text in items[:12]:
        words = text.split()
        for share, changed in enumerate((0, 2, len(words) // 5, len(words) // 2)):
            edited = list(words)
            for at in rng.sample(range(len(words)), changed):
                edited[at] = "edit"
            doc = 10 * i + share
            rows.append((doc, f"{prose(rng, 30)} {' '.join(edited).upper()}! {prose(rng, 9)}", "x"))
            if share < 3:
                want.add((doc, i))
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, prose(rng, 5000), "x"), (0, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")  # a column named as one of the other table
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_overlaps(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want and len(found) == len(want)
    exact = next(r for r in found if r["doc_id"] == 0)
    assert exact["similarity"] == 1.0
    in_blocks = benchmark_overlaps(docs, benchmark, block_windows=100).collect()
    assert sorted(in_blocks) == sorted(found)
    kept = drop_contaminated(docs, benchmark)
    assert {r["doc_id"] for r in kept.collect()} == {r[0] for r in rows} - {d for d, _ in want}
    assert kept.columns == docs.columns


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    assert benchmark_overlaps(docs, items).count() == 1
    assert benchmark_overlaps(docs, items.limit(0)).count() == 0
    assert benchmark_overlaps(docs.limit(0), items).count() == 0


def test_short_items_and_documents_without_an_id(spark):
    items = [(1, "one two"), (2, "a b c d e"), (3, "g h i j k l"), (4, "ant bee cat dog elk fox gnu hen ibis"), (5, "...")]
    rows, want = [(None, "clean text of one kind, two"), (None, "x a b c d")], set()
    for item_id, text in items[:4]:
        words = text.split()
        for changed in range(-1, len(words)):
            doc_id = None if changed < 0 else 100 * item_id + changed
            rows.append((doc_id, " ".join(["start", *("new" if i == changed else w for i, w in enumerate(words)), "end"])))
            if changed < 0 or len(words) >= 5:
                want.add((doc_id, item_id))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS doc_key", "2 AS row")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = [(r["doc_id"], r["item_id"]) for r in benchmark_overlaps(docs, benchmark).collect()]
    assert set(found) == want and len(found) == len(want)
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["text"] for r in kept.collect()} == {rows[0][1], rows[1][1], "start new two end", "start one new end"}
