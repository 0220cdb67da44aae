"""Address rules against a version that tries every rule on every address."""

import random
import re

from driftwood.llm import url_filter


def plain_verdict(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), found[1]) if found else ""
    path = found[2] if found else ""
    fits = []
    for verdict, rule in url_filter.RULES:
        rule_host, _, rest = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rest):
            fits.append((len(rule), rule, verdict))
    if fits:
        return host, path, max(fits)[1], max(fits)[2]
    blocked = any(part.strip("*") in host for part in url_filter.BLOCKED_HOSTS)
    return host, path, None, "block" if blocked else "allow"


def test_against_trying_every_rule(spark):
    dice = random.Random(5)
    hosts = ["org", "example.org", "WWW.Example.ORG", "badexample.org", "example.org:80", "a.com", "com", "b.net",
             "cheap-pills.net", "x.spam-farm.example.net", "Éa.org", "org.net", "", "a.b.c.d.example.org"]
    paths = ["", "/", "/es", "/es/", "/es/1", "/en/1", "/en/12?q=/es/", "/fr/a#b", "/de/", "/DE/", "?a=/fr/",
             "#/de/", "/x.example.org/es/", "//", "/a\nb", "/fr" + "/long" * 3000, "/spam"]
    urls = [scheme + host + path for scheme in ("http://", "https://", "://", "", "a://b.net/://")
            for host in hosts for path in paths] + [None, "", "no scheme", "http:/org/"]
    dice.shuffle(urls)
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages).collect()}
    assert got == {i: plain_verdict(url) for i, url in enumerate(urls)}


def test_globs_longer_than_one_word_of_states():
    globs = ["a" * 70 + "*b", "*" + "ab" * 40, "*x*y*z*", "", "*"]
    texts = ["a" * 70 + "zzb", "a" * 69 + "b", "z" + "ab" * 40, "1x2y3z4", "xzy", "", "a/x/y/z"]
    data = url_filter.text_bytes(url_filter.pa.array(texts))
    want = [[bool(re.fullmatch(r"[^/]*".join(map(re.escape, g.split("*"))), t)) for g in globs] for t in texts]
    assert url_filter.match_globs(url_filter.compile_globs(globs), *data).tolist() == want


def test_empty_table(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
