import hashlib
from datetime import datetime, timezone

from basketcast.llm.warc import MAGIC, read_archives, write_archives

LONG = "long page " * 200
# Made-up payloads that contain whole or broken archive records.
INNER = f"{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
PAGES = [
    (1, "http://a/", LONG), (2, "http://b/", LONG), (5, None, LONG), (3, "http://c/\r\nX: y", "short"), (4, "u", "short"),
    (6, "u", None), (7, "u", ""), (8, "u", f"before {INNER} after"), (9, "u", INNER + INNER), (10, "u", MAGIC), (11, "u", f"é😀{MAGIC * 3}x"),
    (12, "u", "\r\n\r\n"), (13, "u", f"{MAGIC}Content-Length: 999999\r\n\r\n"), (14, "u", INNER * 300), (15, "u", INNER * 300), (16, "u", "end"),
]


def expected(pages):
    holders = {}
    for page_id, _, html in pages:
        holders[html or ""] = max(page_id, holders.get(html or "", page_id))
    rows = []
    for page_id, _, html in pages:
        raw = (html or "").encode()
        first = holders[html or ""] if len(raw) >= 1000 else page_id
        kind = ("response", None) if first == page_id else ("revisit", first)
        rows.append((page_id, len(raw), hashlib.sha1(raw).hexdigest(), *kind))
    return sorted(rows, key=lambda r: r[0])


def test_archives_give_every_page_back_and_nothing_else(spark):
    pages = PAGES + [(100 + i, "u", f"page {i} {INNER if i % 7 == 0 else ''}") for i in range(120)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    for parts in (1, 4):
        path = write_archives(df.repartition(parts, "page_id"))
        got = sorted(map(tuple, read_archives(spark, path).collect()), key=lambda r: r[0])
        assert got == expected(pages)


def test_no_pages(spark):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(spark, write_archives(df)).count() == 0


def test_pages_without_an_id_come_back(spark):
    df = spark.createDataFrame([(None, "u", "no id"), (None, "u", LONG), (1, "u", LONG)], "page_id long, url string, html string")
    got = read_archives(spark, write_archives(df)).collect()
    assert sorted((r["page_id"] or 0, r["payload_bytes"], r["record_type"]) for r in got) == [
        (0, 5, "response"), (0, len(LONG), "response"), (1, len(LONG), "response"),
    ]


def test_a_revisit_without_its_response_stays(spark, tmp_path):
    # A made-up archive whose only record refers to a page that is not there.
    head = "WARC-Type: revisit\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Payload-Digest: sha1:abc\r\nWARC-Refers-To: <urn:page:2>"
    (tmp_path / "one.warc").write_bytes(f"{MAGIC}{head}\r\nContent-Length: 4\r\n\r\nHTTP\r\n\r\n".encode())
    assert [tuple(r) for r in read_archives(spark, str(tmp_path)).collect()] == [(1, None, "abc", "revisit", 2)]


def test_pages_that_share_an_id_come_back_once_each(spark):
    rows = [(1, "u", LONG), (2, "u", LONG), (2, "u", LONG), (2, "u", "another page"), (3, "u", None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((r["page_id"], r["payload_bytes"], r["record_type"]) for r in read_archives(spark, write_archives(df)).collect())
    assert got == [
        (1, len(LONG), "revisit"), (2, 12, "response"), (2, len(LONG), "response"), (2, len(LONG), "response"), (3, 0, "response"),
    ]


def test_records_are_dated(spark):
    df = spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string")
    path = write_archives(df, captured=datetime(2026, 3, 2, 9, tzinfo=timezone.utc))
    assert "WARC-Date: 2026-03-02T09:00:00Z\r\n" in spark.read.option("lineSep", MAGIC).text(path).collect()[-1]["value"]
