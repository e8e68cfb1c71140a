from basketcast.llm.url_templates import judge_urls

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("block", "com", "/de/")]


def plain(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    return host, rest[cut:].split("?")[0].split("#")[0]


def plain_rule(host, path):
    fits = [(h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits, key=lambda r: len(r[0])) if fits else (None, None)


def test_hosts_paths_and_rules(spark):
    urls = [
        None, "", "no scheme", "http://WWW.Example.ORG/es/a?x#y", "https://example.org/en/12", "https://example.org/en/2", "a://b.org",
        "http://notexample.org/es/", "http://x.com/de/a/b/c/d/e", "http://x.com?q=/de/", "http://x.com#/", "ftp://É.com/de/\n?", "://://x",
        "http://x.org//", "http://a.com/de",
    ]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls * 2)], "page_id long, url string, host string")
    got = judge_urls(df, RULES).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        host, path = plain(urls[r["page_id"] % len(urls)])
        assert (r["host"], r["path"]) == (host, path)
        rule, verdict = plain_rule(host, path)
        assert r["rule"] == rule and (rule is None or r["verdict"] == verdict) and r["verdict"] in ("allow", "block")
    assert judge_urls(df.limit(0), RULES).count() == 0


def test_templates_learn_from_judged_neighbours(spark):
    rules = [("block", "shop.net", "/buy/1"), ("block", "shop.net", "/buy/2"), ("allow", "shop.net", "/help/1")]
    urls = [f"http://shop.net/{kind}/{i}" for kind in ("buy", "help") for i in range(100, 400)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {urls[r["page_id"]].split("/")[3]: r for r in judge_urls(df, rules).where("rule IS NULL").collect()}
    assert got["buy"]["verdict"] == "block" and got["help"]["verdict"] == "allow"
    assert got["buy"]["template"] == "/buy/*/"


def test_unjudged_branches_follow_their_namesakes_on_other_hosts(spark):
    rules = [("block", "com", "/de/"), ("allow", "com", "/en/")]
    urls = [f"http://{host}/{lang}/{i}" for host in ("a.com", "b.net") for lang in ("de", "en") for i in range(50)] + ["http://c.net/de/7/"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in judge_urls(df, rules).where("rule IS NULL").collect():
        lang = urls[r["page_id"]].split("/")[3]
        assert r["verdict"] == {"de": "block", "en": "allow"}[lang]
        assert r["template"] == (f"/{lang}/*/" if r["host"] == "b.net" else "/de/7/")


def test_small_and_deep_branches_keep_their_own_verdict(spark):
    rules = [("block", "shop.net", "/a/b/c/d/bad/1"), ("allow", "shop.net", "/a/b/c/d/")]
    urls = [f"http://shop.net/a/b/c/d/{i}/{j}" for i in range(300) for j in (1, 2)]
    urls += [f"http://shop.net/a/b/c/d/bad/{i}" for i in [*range(10, 17), 2]]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {urls[r["page_id"]].split("/d/")[1]: r for r in judge_urls(df, rules).collect()}
    assert got["bad/10"]["template"].startswith("/a/b/c/d/bad/") and got["7/1"]["template"] == "/a/b/c/d/*/1/"
    assert got["bad/10"]["blocked_share"] > 0.3 > 0.01 > got["7/1"]["blocked_share"]
