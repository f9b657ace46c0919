from __future__ import annotations

import random
import re

import pytest

from ravelin.llm import url_filter
from ravelin.llm.url_filter import judge_urls, rules_frame

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow"), ("a.org", "", "block")]


def brute(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in RULES
            if ("." + host).endswith("." + h) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_verdicts_equal_a_search_of_all_rules(spark):
    rng = random.Random(5)
    hosts = ["x.net", "net", "Example.NET", "m.example.net", "notexample.net", "example.com", "b.a.org",
             "a.org", "ba.org", "x.org", "", "org", "été.org"]
    ends = ["", "/", "/en/1", "/en", "/de/x?u=/en/", "?q=://net/", "#top", "/fr/a b", "/FR/", "/de/\nx"]
    urls = [f"{rng.choice(['http', 'HTTPS', ''])}://{h}{e}" for h in hosts for e in ends]
    urls += [None, "", "no scheme.net/", "://", urls[3], urls[3]]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)],
                                  "page_id long, url string, rule string")
    found = judge_urls(pages, rules_frame(spark, RULES)).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in found) == [
        (i, *brute(u)) for i, u in enumerate(urls)]


@pytest.mark.parametrize("sent_words", [1 << 20, 0])
def test_many_rules_and_none(spark, monkeypatch, sent_words):
    monkeypatch.setattr(url_filter, "SENT_WORDS", sent_words)
    pages = spark.range(3000).selectExpr("id", "concat('http://h', id, '.com/p') url")
    rules = spark.range(0, 3000, 3).selectExpr("concat('h', id, '.com') host", "'/' path",
                                               "'block' verdict")
    found = judge_urls(pages, rules)
    assert found.filter("(verdict = 'block') != (id % 3 = 0)").count() == 0
    assert judge_urls(pages, rules.limit(0)).filter("verdict = 'allow'").count() == 3000
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages, rules_frame(spark, [])).filter("verdict = 'allow'").count() == 3000


def test_only_possible_hits_are_passed_on(spark):
    keys = spark.range(20000).selectExpr("concat('h', id, '.com /') _key")
    listed = keys.limit(1000)
    passed = url_filter._possible(keys, listed, 1000 * url_filter.BITS_PER_RULE // 64)
    assert passed.join(listed, "_key", "left_semi").count() == 1000
    assert passed.count() < 1000 + 19000 // 20
