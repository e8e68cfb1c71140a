"""Judge web addresses by host rules and by learned path templates.

A rule names a host, which covers its subdomains, and the start of a path. Of the
rules that fit an address, the longest decides. Addresses without a rule are judged
by templates: the path segments of each host form a tree. Where a segment varies (it
has many rare values), its rare values become one wildcard, except those whose share
of blocked addresses differs from that of their siblings beyond chance. All other
segments keep their names, at any depth.

The share of blocked addresses is smoothed from the first segment to the last: at each
step, first by the judged addresses under the same template on all hosts, then by
those on the own host. So a branch that has no judged address on its host takes the
share of its namesakes on other hosts, and one without namesakes that of the branch above.

Addresses without `://`, null ones included, have an empty host and path. Slashes at
the end of a path do not count as segments. Every input row gives one result row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.llm.tables import stored

# A segment varies if it has so many rare values.
MANY_VALUES = 20
# A value is rare with fewer pages than this, or with less than this share of its siblings' pages.
RARE_PAGES, RARE_SHARE = 10, 0.001
# How likely chance alone makes one of the values of a segment stand out.
CHANCE = 0.05
PRIOR_COUNT = 10.0
MAX_BLOCKED_SHARE = 0.5
WILDCARD = "*"

Rule = tuple[str, str, str]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path up to the query or fragment."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def decided_by_rules(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule (verdict, host, path) that fits; null if none does."""
    choice = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[1:])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        choice = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def _differs(blocked: Column, judged: Column, all_blocked: Column, all_judged: Column, values: Column) -> Column:
    """Whether the blocked share of one of many values differs from that of the others (likelihood ratio test)."""
    others = (all_blocked - blocked + 1) / (all_judged - judged + 2)
    own = blocked / judged

    def term(count: Column, share: Column, expected: Column) -> Column:
        return F.when(count > 0, count * F.log(share / expected)).otherwise(0.0)

    ratio = term(blocked, own, others) + term(judged - blocked, 1 - own, 1 - others)
    return (judged > 0) & (all_judged > judged) & (ratio > F.log(values / CHANCE))


def path_templates(addresses: DataFrame) -> DataFrame:
    """addresses (host, segments, n, blocked, judged) with the column `names`: the segments, or wildcards in their place.

    `addresses` has one row for each host and path, so a page that is listed many times
    is no larger here than one listed once. Each round names one more segment. A path that shares its
    branch with no other is named to its end at once, so rounds end where paths part for the last time.
    """
    sums = [F.sum(c).alias(c) for c in ("n", "blocked", "judged")]
    node, level, finished = ["host", "names"], 0, []
    going = addresses.withColumn("names", F.array().cast("array<string>"))
    while True:
        finished.append(going.where(F.size("segments") <= F.size("names")))
        going = going.where(F.size("segments") > F.size("names")).withColumn("segment", F.get("segments", F.lit(level)))
        if going.isEmpty():
            return reduce(DataFrame.unionByName, finished)
        values = stored(going.groupBy(*node, "segment").agg(*sums, F.count("*").alias("paths")), "url_segments")
        totals = values.groupBy(*node).agg(*(F.sum(c).alias(f"all_{c}") for c in ("n", "blocked", "judged")), F.count("*").alias("values"))
        rare = F.col("n") < F.greatest(F.lit(RARE_PAGES), RARE_SHARE * F.col("all_n"))
        values = values.join(totals, node).withColumn("rare", rare)
        varying = values.groupBy(*node).agg((F.count_if("rare") >= MANY_VALUES).alias("varies"))
        stands_out = _differs(*(F.col(c) for c in ("blocked", "judged", "all_blocked", "all_judged", "values")))
        wild = F.col("varies") & F.col("rare") & ~stands_out
        named = values.join(varying, node).select(*node, "segment", wild.alias("wild"), (~wild & (F.col("paths") == 1)).alias("alone"))
        name = F.when(F.col("wild"), F.lit(WILDCARD)).otherwise(F.col("segment"))
        names = F.when(F.col("alone"), F.concat("names", F.slice("segments", level + 1, F.size("segments")))).otherwise(
            F.concat("names", F.array(name))
        )
        going = stored(going.join(named, [*node, "segment"]).select(*addresses.columns, names.alias("names")), "url_templates")
        level += 1


def _template(names: Column) -> Column:
    return F.concat(F.lit("/"), F.array_join(F.transform(names, lambda name: F.concat(name, F.lit("/"))), ""))


def blocked_shares(templates: DataFrame) -> DataFrame:
    """(host, names, template, blocked_share) of each template of each host."""
    own = stored(templates.groupBy("host", "names").agg(F.sum("blocked").alias("blocked"), F.sum("judged").alias("judged")), "url_counts")
    total = own.agg(F.sum("blocked").alias("b"), F.sum("judged").alias("j")).first()
    overall = float(total["b"] or 0) / max(total["j"] or 0, 1)
    starts = F.transform(F.sequence(F.lit(0), F.size("names")), lambda i: _template(F.slice("names", F.lit(1), i)))
    branches = own.select("*", F.posexplode(starts).alias("level", "branch"))
    on_host = branches.groupBy("host", "branch").agg(F.sum("blocked").alias("own_blocked"), F.sum("judged").alias("own_judged"))
    on_host = stored(on_host, "url_branches")
    everywhere = on_host.groupBy("branch").agg(F.sum("own_blocked").alias("all_blocked"), F.sum("own_judged").alias("all_judged"))
    known = on_host.join(everywhere, "branch")
    counts = F.struct("level", "all_blocked", "all_judged", "own_blocked", "own_judged")

    def smoothed(share: Column, step: Column) -> Column:
        for name in ("all", "own"):
            share = (step[f"{name}_blocked"] + PRIOR_COUNT * share) / (step[f"{name}_judged"] + PRIOR_COUNT)
        return share

    steps = branches.select("host", "names", "level", "branch").join(known, ["host", "branch"])
    return steps.groupBy("host", "names").agg(F.sort_array(F.collect_list(counts)).alias("steps")).select(
        "host", "names", _template(F.col("names")).alias("template"), F.aggregate("steps", F.lit(overall), smoothed).alias("blocked_share")
    )


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """pages (page_id, url) as (page_id, host, path, rule, verdict, template, blocked_share).

    Addresses that a rule decides are the labelled examples of the templates.
    """
    host, path = host_and_path(F.col("url"))
    inner = F.regexp_replace(F.substring("path", 2, 1 << 30), r"/+\z", "")
    rows = (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("decided", decided_by_rules(F.col("host"), F.col("path"), rules))
        .withColumn("segments", F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, "/")))
    )
    rows = stored(rows, "url_rows")
    addresses = rows.groupBy("host", "segments").agg(
        F.count("*").alias("n"), F.count_if(F.col("decided.verdict") == "block").alias("blocked"), F.count("decided").alias("judged")
    )
    templates = path_templates(stored(addresses, "url_addresses"))
    by_address = templates.join(blocked_shares(templates), ["host", "names"]).select("host", "segments", "template", "blocked_share")
    learned = F.when(F.col("blocked_share") > MAX_BLOCKED_SHARE, "block").otherwise("allow")
    return rows.join(by_address, ["host", "segments"]).select(
        "page_id", "host", "path", "decided.rule", F.coalesce("decided.verdict", learned).alias("verdict"), "template", "blocked_share"
    )
