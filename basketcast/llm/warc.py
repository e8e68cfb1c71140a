"""Write web pages as WARC archives and read archives back without trusting payloads.

Pages become `response` records; a page whose payload another record already holds
becomes a `revisit` that refers to it. Archives are compressed files of UTF-8 records.

A reader that splits a large archive cannot tell a record's first line from the same
line inside a payload. So every place where a record could start is read as a
candidate, with the place where its length says the next one starts. Following
these links from the start of each file reaches the true records only; the links are
followed for all files at once by pointer jumping, doubling the reach each round.

Null payloads are empty, null addresses are left out of the record. Equal page ids
give records of their own, of which the reader reports each; pages without an id come
back without one. Damaged archives are read up to the first broken link.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketcast.llm.tables import stored
from basketcast.session import run_dir

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
MIN_REVISIT_BYTES = 1000


def _record(fields: list[Column], block: Column) -> Column:
    head = F.concat_ws("\r\n", *fields, F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.lit(MAGIC), head, F.lit(END), block)


def write_archives(
    pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES, captured: datetime | None = None
) -> str:
    """Archives of pages (page_id, url, html) in a new folder, whose path is returned.

    Of pages with equal payloads of at least min_revisit_bytes bytes, the one with the
    largest id keeps its payload. Records are dated `captured`, by default the time of writing.
    """
    html = F.coalesce("html", F.lit(""))
    page = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    holders = (
        page.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    known = page.join(stored(holders, "payload_holders"), "digest", "left")
    revisit = F.col("holder") != F.col("page_id")

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    def page_uri(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))

    address = field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20"))
    date = F.lit(f"WARC-Date: {(captured or datetime.now(timezone.utc)).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}")
    digest = field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))
    shared = [field("WARC-Record-ID", page_uri(F.col("page_id"))), date, address, digest]
    refers = field("WARC-Refers-To", page_uri(F.col("holder")))
    profile = F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    record = F.when(revisit, _record([F.lit("WARC-Type: revisit"), *shared, refers, profile], F.lit(HTTP_HEAD))).otherwise(
        _record([F.lit("WARC-Type: response"), *shared], F.concat(F.lit(HTTP_HEAD), "html"))
    )
    path = run_dir(pages.sparkSession, "archives")
    known.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)
    return path


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every record mark: file, value, and what orders the pieces of a file."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("i"),
        "value",
    )


def _payload(value: Column) -> tuple[Column, Column, Column]:
    """Bytes of a record as its header states them, and size and SHA-1 of its payload."""
    head = F.substring_index(value, END, 1)
    stated = F.regexp_extract(head, r"(?i)(?:^|\r\n)Content-Length: *(\d{1,18})", 1).try_cast("long")
    record_bytes = F.octet_length(head) + len(END) + stated
    before = F.octet_length(F.substring_index(value, END, 2)) + len(END)
    size = F.greatest(record_bytes - before, F.lit(0))
    return record_bytes, size, F.sha1(F.substring(value.cast("binary"), before + 1, size.cast("int")))


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every place where a record could start, numbered within its file, with its fields and where the next one starts."""
    value = F.col("value")
    head = F.substring_index(value, END, 1)
    record_bytes, size, digest = _payload(value)

    def of(name: str) -> Column:
        return F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}: *([^\r\n]*)", 1)

    def page_of(name: str) -> Column:
        return F.regexp_extract(of(name), r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    read = stored(
        _pieces(spark, path).select(
            "file", "split", "i", F.octet_length(value).cast("long").alias("bytes"), record_bytes.alias("record_bytes"),
            of("WARC-Type").alias("record_type"), page_of("WARC-Record-ID").alias("page_id"),
            page_of("WARC-Refers-To").alias("refers_to"), size.alias("payload_bytes"), digest.alias("payload_digest"),
            F.nullif(F.regexp_extract(of("WARC-Payload-Digest"), r"^sha1:(\S+)", 1), F.lit("")).alias("stated_digest"),
        ),
        "archive_candidates",
    )
    order = Window.partitionBy("file").orderBy("split", "i")
    before = F.coalesce(F.sum("bytes").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        read.withColumn("n", F.row_number().over(order) - 1)
        .withColumn("at", before + (F.col("n") - 1) * len(MAGIC))
        .where("n > 0")  # what stands before the first mark
        .withColumn("next_at", F.col("at") + len(MAGIC) + F.col("record_bytes") + len(END))
        .withColumn("file_end", F.max("n").over(Window.partitionBy("file")))
        .drop("split", "i")
    )


def _reachable(candidates: DataFrame) -> DataFrame:
    """The candidates on the chain from the start of their file.

    Neighbours that link to each other form runs; a run is left only at its end. So
    pointers jump between runs, and a run counts from the place where it is entered.
    """
    order = Window.partitionBy("file").orderBy("n")
    breaks = F.coalesce((F.col("next_at") != F.lead("at").over(order)) | F.col("next_at").isNull(), F.lit(True))
    marked = candidates.withColumn("last", breaks)
    ended = F.coalesce(F.sum(F.col("last").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = stored(marked.withColumn("run", ended), "archive_runs")
    target = runs.select("file", F.col("at").alias("next_at"), F.col("run").alias("to_run"), F.col("n").alias("entry"))
    jumps = stored(runs.where("last").select("file", "run", "next_at").join(target, ["file", "next_at"]).drop("next_at"), "archive_jumps")
    reached = runs.where("n = 1 AND at = 0").select("file", "run", F.col("n").alias("entry"))
    while not jumps.isEmpty():
        further = reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("to_run").alias("run"), "entry")
        reached = stored(reached.unionByName(further).groupBy("file", "run").agg(F.min("entry").alias("entry")), "archive_reached")
        onward = jumps.select("file", F.col("run").alias("to_run"), F.col("to_run").alias("then"), F.col("entry").alias("then_entry"))
        jumps = stored(
            jumps.join(onward, ["file", "to_run"]).select("file", "run", F.col("then").alias("to_run"), F.col("then_entry").alias("entry")),
            "archive_jumps",
        )
    return runs.join(reached, ["file", "run"]).where("n >= entry").drop("run", "entry", "last")


def _rejoined(spark: SparkSession, path: str, split_records: DataFrame) -> DataFrame:
    """Payload size and digest of records that hold record marks, from all their pieces (file, n, last_n)."""
    files = split_records.select("file").distinct()
    order = Window.partitionBy("file").orderBy("split", "i")
    pieces = _pieces(spark, path).join(files, "file", "left_semi").withColumn("piece", F.row_number().over(order) - 1)
    own = split_records.select("file", "n", F.explode(F.sequence("n", "last_n")).alias("piece"))
    whole = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("piece", "value"))), lambda p: p.value), MAGIC)
    _, size, digest = _payload(F.col("value"))
    return (
        pieces.join(own, ["file", "piece"]).groupBy("file", "n").agg(whole.alias("value"))
        .select("file", "n", size.alias("whole_bytes"), digest.alias("whole_digest"))
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of each page record in the archives.

    Size and digest are those of the payload as read; a revisit has those of the record it refers to.
    If that record is not in the archives, a revisit has no size, and the digest that its header states.
    """
    chain = _reachable(_candidates(spark, path))
    following = F.lead("n").over(Window.partitionBy("file").orderBy("n"))
    records = stored(chain.withColumn("last_n", F.coalesce(following - 1, "file_end")), "archive_records")
    # A record longer than its piece goes on behind a mark in its payload.
    cut = F.col("record_bytes") > F.col("bytes")
    cut_records = records.where(cut)
    if not cut_records.isEmpty():
        whole = _rejoined(spark, path, cut_records)
        records = records.join(whole, ["file", "n"], "left").withColumns(
            {
                "payload_bytes": F.coalesce("whole_bytes", "payload_bytes"),
                "payload_digest": F.coalesce("whole_digest", "payload_digest"),
            }
        )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = records.where("record_type = 'response'").select(*columns)
    # Pages that share an id can hold different payloads, or the same one twice.
    held = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    revisits = records.where("record_type = 'revisit'").select(
        "page_id", "record_type", "refers_to", F.col("stated_digest").alias("payload_digest")
    ).join(held, ["refers_to", "payload_digest"], "left")
    return responses.unionByName(revisits.select(*columns))
