"""Address rules against a plain Python reading of what a rule fits."""

import re

from tillroll.llm.url_rules import RULES, judge_urls, rule_table

URLS = [
    "http://a.example.org/en/1234?x=/es/", "https://EXAMPLE.org/es/1", "http://example.org", "http://org/x",
    "http://badexample.org/es/", "ftp://x.com/de/1#a", "http://x.com/fr/", "http://com/de", None, "", "no address",
    "http://", "http://é.ORG/É", "http://x.net/de/", "http://example.org/es", "a://b://c.org/x", "http://x.org./a",
    "http://example.org/es/1", "http://u@x.com:80/de/", "http://" + "a." * 3000 + "org/" + "b" * 5000,
]


def expected(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), a, h + p) for h, p, a in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, "allow", None))
    return host, path, best[2], best[1]


def test_every_address_gets_the_longest_rule_that_fits(spark):
    rows = [(i, u, "extra", 1) for i, u in enumerate(URLS)] + [(None, "http://x.com/de/1", None, 2)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, row int")
    got = judge_urls(pages, rule_table(spark)).collect()
    assert len(got) == len(rows)
    assert sorted((str(r.page_id), *map(str, (r.host, r.path, r.rule, r.verdict))) for r in got) == sorted(
        (str(i), *map(str, expected(u))) for i, u, *_ in rows)


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://x.com/de/")], "page_id long, url string")
    assert judge_urls(pages.limit(0), rule_table(spark)).count() == 0
    none = spark.createDataFrame([], "host string, path string, action string")
    assert [(r.rule, r.verdict) for r in judge_urls(pages, none).collect()] == [(None, "allow")]
    both = rule_table(spark, [("x.com", "/", "allow"), ("x.com", "/", "block"), (None, "/", "block")])
    assert [(r.rule, r.verdict) for r in judge_urls(pages, both).collect()] == [("x.com/", "block")]
