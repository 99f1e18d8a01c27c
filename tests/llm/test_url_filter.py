"""Test URL rule matching against a brute-force search. All URLs are synthetic."""

import itertools
import re

import pytest
from pyspark.sql import functions as F

from riskloom.llm import sharing, skew
from riskloom.llm.jobs import CRAWL_RULES
from riskloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    RuleIndex,
    classify_urls,
    pattern_rule,
    site_rule,
)
from tests.support import assert_same_rows, collect_by_key, get_physical_plan, table

EXPECTED_VERDICTS = {
    "https://example.org/es/5": ("example.org", "/es/5", "example.org/es/", BLOCK),
    "http://A.B.Example.ORG/en/123?x#y": (
        "a.b.example.org",
        "/en/123",
        "example.org/en/1",
        BLOCK,
    ),
    "http://example.org/EN/1": ("example.org", "/EN/1", "org/", ALLOW),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "http://example.org": ("example.org", "", None, ALLOW),
    "http://example.org?/es/": ("example.org", "", None, ALLOW),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, ALLOW),
    "http://a.net/x.com/de/": ("a.net", "/x.com/de/", None, ALLOW),
    "http://a.net/?to=http://b.com/de/": ("a.net", "/", None, ALLOW),
    "ftp://com/de/\n": ("com", "/de/\n", "com/de/", BLOCK),
    "http://ÄB.com/fr/": ("Äb.com", "/fr/", "com/fr/", ALLOW),
    "http://spam-farm.example.net/a": ("spam-farm.example.net", "/a", "^spam^", BLOCK),
    "http://spam-farm.example.org/a": ("spam-farm.example.org", "/a", "org/", ALLOW),
    "http://antispam.net/#spam": ("antispam.net", "/", None, ALLOW),
    "http://www.ads.net/": ("www.ads.net", "/", "||ads.", BLOCK),
    "http://roads.net/ads.html": ("roads.net", "/ads.html", None, ALLOW),
    "http://a.net/Setup.EXE": ("a.net", "/Setup.EXE", ".exe|", BLOCK),
    "example.org/es/": ("", "", None, BLOCK),
    "": ("", "", None, BLOCK),
    None: ("", "", None, BLOCK),
}


def make_rules_df(spark, rules, *extra_rows):
    rows = [(rule.name, rule.kind, rule.verdict) for rule in rules]
    return table(
        spark, [*rows, *extra_rows], "rule string, rule_kind string, verdict string", 2
    )


def test_classifies_urls_without_a_shuffle(spark):
    classified_df = classify_urls(
        table(spark, zip(EXPECTED_VERDICTS), "url string"), CRAWL_RULES
    )
    assert collect_by_key(classified_df.drop("rule_kind")) == EXPECTED_VERDICTS
    assert "Exchange" not in get_physical_plan(classified_df)


def test_index_lookup_matches_brute_force():
    parts = ["a", "ab", ".", "/", "-"]
    bodies = map("".join, itertools.product([*parts, "*", "^"], repeat=3))
    rules = [
        pattern_rule(BLOCK, template % body)
        for body in bodies
        for template in ("%s", "||%s", "%s|")
    ]
    rules += [
        site_rule(ALLOW, host, path)
        for host in ("a", "a.ab")
        for path in ("", "/", "/a", "/a/")
    ]
    addresses = list(map("".join, itertools.product([*parts, "A"], repeat=4)))[::7]
    index = RuleIndex(rules, {})
    patterns = [re.compile(rule.regex) for rule in index.rules]
    for address in addresses:
        matching_indices = [
            n for n, pattern in enumerate(patterns) if pattern.search(address)
        ]
        assert set(matching_indices) <= set(index.candidates(address))
        assert index.strongest(address) == index.rules[matching_indices[0]]


def test_rule_is_indexed_by_its_rarest_token():
    rules = [site_rule(BLOCK, f"site{n}.example.com") for n in range(5000)]
    index = RuleIndex(
        [*rules, site_rule(ALLOW, "example.com", "/news/")], {"com": 9, "example": 8}
    )
    assert len(index.candidates("site77.example.com/")) == 1
    assert len(index.candidates("site77.example.com/news/")) == 2
    assert index.candidates("www.example.com/") == []


def test_block_rule_takes_precedence_on_tie():
    index = RuleIndex([site_rule(ALLOW, "a.net"), site_rule(BLOCK, "A.net")], {})
    assert index.strongest("a.net/").verdict == BLOCK


def test_handles_edge_case_dataframes(spark):
    long_url = "http://x.com/de/" + "a/" * 200_000
    pages = table(spark, [(None, long_url)] * 2, "page_id long, url string")
    pages = pages.withColumns({"Host": F.lit(1), "token": F.lit("mine")})
    classified_df = classify_urls(pages, CRAWL_RULES).select("host", "verdict", "token")
    assert list(map(tuple, classified_df.collect())) == [("x.com", BLOCK, "mine")] * 2
    assert classify_urls(pages.limit(0), CRAWL_RULES).collect() == []
    assert classify_urls(pages, [], default=BLOCK).first().verdict == BLOCK


def test_falls_back_to_join_when_index_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(sharing, "MAX_SHARED_BYTES", 100)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    with pytest.raises(ValueError, match="RuleIndex"):
        sharing.broadcast_or_raise(spark, RuleIndex(CRAWL_RULES, {}))
    classified_df = classify_urls(
        table(spark, enumerate(EXPECTED_VERDICTS), "page_id long, url string"),
        CRAWL_RULES,
    )
    assert (
        collect_by_key(classified_df.drop("page_id", "rule_kind")) == EXPECTED_VERDICTS
    )


def test_rules_dataframe_and_list_give_same_verdicts(spark):
    parts = ["a", "ab", ".", "/", "?", "é"]
    bodies = list(map("".join, itertools.product([*parts, "^"], repeat=3)))[::5]
    rules = [pattern_rule((ALLOW, BLOCK)[n % 2], body) for n, body in enumerate(bodies)]
    rules += [
        site_rule(ALLOW, host, path)
        for host in ("a", "a.ab")
        for path in ("", "/", "/a", "/a/")
    ]
    rules += [site_rule(BLOCK, "A", "/a"), *rules[:3]]
    urls = (
        "x://" + "".join(url_parts)
        for url_parts in itertools.product([*parts, "A"], repeat=4)
    )
    pages = table(spark, enumerate(urls), "page_id long, url string", 3)
    rules_df = make_rules_df(spark, rules, (None, "site", BLOCK), ("ab", None, None))
    assert_same_rows(classify_urls(pages, rules_df), classify_urls(pages, rules))


def test_handles_edge_cases_with_rules_dataframe(spark):
    pages = table(spark, [(None, "http://x.com/de/")] * 2, "page_id long, url string")
    pages = pages.withColumns(
        {name: F.lit("mine") for name in ("Host", "address", "row", "a.b")}
    )
    classified_df = classify_urls(pages, make_rules_df(spark, []), default=BLOCK)
    assert classified_df.collect() == classify_urls(pages, [], default=BLOCK).collect()
    assert (
        classify_urls(pages.limit(0), make_rules_df(spark, CRAWL_RULES)).collect() == []
    )
