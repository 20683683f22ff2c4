"""URL verdicts against plain string handling."""

import re

from cleanload.llm import urls as U

URLS = [None, "", "no scheme", "http://", "http://net", "http://NET/", "https://a.b.Example.NET/en/1?x#y",
        "https://example.net/en", "https://example.net/de/?q=/en/", "http://myexample.com/de/1", "http://x.example.com/de/1",
        "http://m.casino-win.example.com/en/1", "http://Casino.org/fr/", "http://casinos.org/", "a://b://c.net/x",
        "http://example.org?u=http://casino.com/", "//x.net/", "http://cheap-pills.example.com#z", "http://a\nb.net/\n?",
        "http://cheap.pills.com/", "http://user@org:80/fr/", "ftp://org/fr/x", "http://É.org/fr/É",
        "http://onlinepharmacy.example.org/", "http://example.org/Online-Pharmacy"]


def plain(url):
    url = url or ""
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url)
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in U.HOST_RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    names = [r.name for r in U.PATTERN_RULES if re.search(r.pattern, url.lower())]
    return (host, path, best and best.host + best.path, best.verdict if best else "block" if names else "allow",
            min(names, default=None))


def test_verdicts_equal_plain_string_handling(spark):
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(URLS * 3)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in U.judge(pages, keep=["page_id"]).select(
        "row.page_id", "host", "path", "rule", "verdict", "pattern").collect()}
    assert got == {i: plain(u) for i, u in enumerate(URLS * 3)}
    assert [got[i][3:] for i in range(len(URLS) - 2, len(URLS))] == [("block", "pharmacy")] * 2
    assert U.judge(pages).schema["row"].dataType.names == pages.columns


def test_empty_table_and_no_rules(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert U.judge(pages).count() == 0
    one = spark.createDataFrame([(1, "http://casino.net/")], "page_id long, url string")
    assert U.judge(one, host_rules=[], pattern_rules=[]).first().verdict == "allow"
