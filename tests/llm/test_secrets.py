import re
from time import monotonic

from pyspark.sql import functions as F

from basketcast.llm.secrets import find_secrets, joined_spans

ASSIGN = re.compile(
    r"""(?a:([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ORDER = ["assign", "access", "hex"]


def plain_spans(text):
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{ORDER[k]}:{a}:{b}" for a, k, b in sorted(spans))


# Made-up credentials, none of them real.
TEXTS = [
    None, "", "nothing here", 'password="hunter2hunter2" and TOKEN : abcdefgh.', "😀é secret=short passwd=longenough1",
    "token: api_key: abcdefgh", "AKIA" + "B2" * 8 + " AKIASHORT AKIAAKIA" + "X" * 12, "0123456789abcdef" * 3 + "x" + "f" * 31,
    "api_key=" + "a1" * 20, "password=password=password=xx", "token=aaaaaaaa" * 500, "key Zx9" + "q8W" * 9 + " end",
    "ſecret=abcdefghij", "secret=\nabcdefghijk", "copied AKIA" + "C" * 16,
]


def test_spans_match_a_plain_search(spark):
    rows = [(i, t, f"o{i}", "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, owner string")
    found = find_secrets(docs, F.col("source"), F.col("owner"))
    by_form = F.filter("secrets", lambda s: s.kind != "opaque")
    got = found.select("doc_id", joined_spans(by_form).alias("spans")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row["spans"] == plain_spans(TEXTS[row["doc_id"]]), TEXTS[row["doc_id"]]
    added = found.where(F.exists("secrets", lambda s: s.kind == "opaque")).select("doc_id").collect()
    assert [r[0] for r in added] == [11]


def test_widely_copied_values_do_not_look_live(spark):
    sample, own = "AKIA" + "S4MPLE" * 3, "Op4que" * 5
    rows = [(i, f"see {sample} and {own}", f"owner{i}") for i in range(6)] + [(7, "AKIA" + "0WN3D" * 4, "a"), (8, "AKIA" + "0WN3D" * 4, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r["secrets"] for r in find_secrets(docs, F.col("source"), F.col("doc_id")).collect()}
    assert [(s["kind"], s["owners"], s["live"]) for s in got[0]] == [("access", 6, False)]
    assert [(s["owners"], s["repositories"], s["live"]) for s in got[7]] == [(1, 2, True)]
    assert find_secrets(docs.limit(0), F.col("source"), F.col("doc_id")).count() == 0


def test_a_word_of_a_million_letters_takes_seconds(spark):
    docs = spark.createDataFrame([(1, "z" * 1_000_000 + " " + "b1" * 12)], "doc_id long, text string")
    begun = monotonic()
    found = find_secrets(docs, owner=F.lit("o"), repository=F.lit("r")).first()["secrets"]
    assert [(s["kind"], s["start"]) for s in found] == [("opaque", 1_000_001)]
    assert monotonic() - begun < 60
