"""Find credentials in texts and tell widely copied samples from live-looking ones.

Three kinds are found by their form: values assigned to a telling name, access key
ids and long hexadecimal strings. Long opaque strings of mixed letters and digits
are candidates as well. Every candidate value is hashed and counted over the whole
corpus: how many owners and how many repositories hold it. A value that many owners
share is a copied sample; one that few owners have looks live. Values found by form
are always reported; opaque strings only if they look live.

Positions count code points, and ends are exclusive. Matches of one kind never
overlap. A null text holds nothing. Every input row gives one result row, repeated
ids included. A missing owner or repository counts as one of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.llm.tables import stored

# Kind, pattern, group with the secret value, least length of that value. Order breaks ties of position.
# The last pattern is tried at the start of a run only, or a long word would be read again from each of its letters.
KINDS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("opaque", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{20,}", 0, 20),
)
MAX_OWNERS = 2


def _pieces(text: Column, pattern: str, group: int) -> Column:
    """(gap, length, value) of each match of the pattern: characters before it, its length, its secret value."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    zipped = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"), found.alias("all"), values.alias("value"))
    lengths = F.transform(
        zipped,
        lambda m: F.struct(F.length(m.gap).alias("gap"), F.length(m["all"]).alias("length"), m.value.alias("value")),
    )
    return F.when(text.rlike(pattern), lengths)


def find_secrets(docs: DataFrame, owner: Column, repository: Column, max_owners: int = MAX_OWNERS) -> DataFrame:
    """One row per row of docs (doc_id, text): doc_id and its `secrets` in order of position.

    A secret has kind, start, end, owners, repositories (that hold its value) and live.
    """
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            "doc_id",
            owner.cast("string").alias("owner"),
            repository.cast("string").alias("repository"),
            *(_pieces(F.col("text"), pattern, group).alias(kind) for kind, pattern, group, _ in KINDS),
        ),
        "secret_matches",
    )
    so_far = Window.partitionBy("row_id", "rank").orderBy("i")
    matches = reduce(
        DataFrame.unionByName,
        (
            rows.where(F.col(kind).isNotNull())
            .select("row_id", "owner", "repository", F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                    F.lit(least).alias("least"), F.posexplode(kind).alias("i", "m"))
            for rank, (kind, _, _, least) in enumerate(KINDS)
        ),
    ).withColumn("end", F.sum(F.col("m.gap") + F.col("m.length")).over(so_far))
    candidates = stored(
        matches.where(F.length("m.value") >= F.col("least")).select(
            "row_id", "owner", "repository", "rank", "kind",
            (F.col("end") - F.col("m.length")).alias("start"), "end", F.xxhash64("m.value").alias("value"),
        ),
        "secret_candidates",
    )
    # Distinct holders first: a value copied a million times is a few rows before it is counted.
    held = candidates.select("value", "owner", "repository").distinct()
    holders = held.groupBy("value").agg(
        F.count_distinct(F.struct("owner")).alias("owners"), F.count("*").alias("repositories")
    )
    judged = candidates.join(holders, "value").withColumn("live", F.col("owners") <= max_owners)
    spans = judged.groupBy("row_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind", "owners", "repositories", "live"))).alias("all")
    )
    by_form = F.filter("all", lambda s: s.kind != "opaque")
    added = F.filter(
        "all",
        lambda s: (s.kind != "opaque") | (s.live & ~F.exists("by_form", lambda b: (b.start < s.end) & (s.start < b.end))),
    )
    return (
        rows.select("row_id", "doc_id")
        .join(spans.withColumn("by_form", by_form).select("row_id", added.alias("secrets")), "row_id", "left")
        .select("doc_id", F.coalesce("secrets", F.array().cast(spans.schema["all"].dataType)).alias("secrets"))
    )


def joined_spans(secrets: Column) -> Column:
    """kind:start:end of each secret, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
