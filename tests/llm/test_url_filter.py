import os
import re

from shopvalue.llm.jobs import PAGE_RULES
from shopvalue.llm.url_filter import judge_urls

PAGES = "page_id long, url string, html string"
RULES = "host string, path string, verdict string"


def _expected(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fit = [(len(h + p), len(h), v == "allow", h + p, v) for h, p, v in rules
           if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fit, default=None)
    return host, path, best and best[3], best[4] if best else "allow"


def _compare(spark, urls, rules):
    pages = spark.createDataFrame([(k, u, "<p>") for k, u in enumerate(urls)], PAGES)
    got = [tuple(r) for r in judge_urls(pages, spark.createDataFrame(rules, RULES)).collect()]
    assert sorted(got) == [(k, *_expected(u, rules)) for k, u in enumerate(urls)]


URLS = [None, "", "no scheme", "http://", "http://a.net", "http://a.net/", "HTTP://A.Net/x?y#z", "http://net/", "x://anet/",
        "https://www.example.net/en/1", "https://example.net/de/", "https://example.net/en", "http://EXAMPLE.com/de/a/b",
        "http://a.example.com/fr/", "http://x.org/fr/1", "http://x.org?u=http://a.net/", "http://a.net/#f", "http://é.net/",
        "http://a.net:80/", "a://b://c.net/", "http://.net/", "http://a.net./", "http://x/a\n://b.net/",
        "http://" + "a." * 3000 + "net/" + "p" * 20000, "http://a.net/x?y#z"]


def test_rules_fit_as_written_down(spark):
    _compare(spark, URLS, PAGE_RULES)
    _compare(spark, URLS, [("example.net", "/e", "block"), ("www.example.net", "", "allow"), ("net", "/", "block"),
                           ("net", "/", "allow"), ("b", "", "block")])
    _compare(spark, URLS, [])


def test_sample_pages(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    got = {r[0]: tuple(r)[1:] for r in judge_urls(pages, spark.createDataFrame(PAGE_RULES, RULES)).collect()}
    assert got == {i: _expected(u, PAGE_RULES) for i, u in pages.select("page_id", "url").collect()}
