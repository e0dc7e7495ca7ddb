"""URL verdicts on addresses with a known answer."""

from __future__ import annotations

from dealscope.llm import url_filter

CASES = {
    "https://WWW.Example.com/en/a?x#y": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
    "http://sub.example.com/en/": ("sub.example.com", "/en/", "example.com/en/", "block"),
    "http://example.com/enx": ("example.com", "/enx", "com/", "allow"),
    "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
    "http://a.net/fr/1": ("a.net", "/fr/1", "net/fr/", "block"),
    "http://a.net/es": ("a.net", "/es", None, "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "x://com/ü\n/b": ("com", "/ü\n/b", "com/", "allow"),
    "http://a.org?u=b://c.com/": ("a.org", "", None, "allow"),
    "no scheme.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_rules_and_parts(spark):
    pages = spark.createDataFrame([(n, url, "h", "v") for n, url in enumerate(CASES)], "page_id long, url string, host string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert found == dict(enumerate(CASES.values()))
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_template_of_blocked_pages_is_rejected(spark):
    rules = [("block", "shop.org/list/a"), ("allow", "shop.org/news/")]
    names = [a + b + c for a in "bcdfghklmnprstvz" for b in "aeiouy" for c in "nr"]
    urls = [f"http://shop.org/list/a{name}" for name in names] + [f"http://shop.org/news/{name}" for name in names] * 2
    pages = spark.createDataFrame(list(enumerate([*urls, "http://shop.org/list/bargain", "http://shop.org/other"])), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    # No rule names this page, but its siblings under the wildcard are blocked.
    assert (found[len(urls)].rule, found[len(urls)].verdict) == (None, "block")
    assert found[len(urls) + 1].verdict == "allow"
