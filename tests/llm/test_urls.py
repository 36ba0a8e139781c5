"""URL filtering applies allow/block rules and propagates blocks to aliases. All URLs are made up."""

from collections import Counter
from itertools import pairwise

import pytest

from linklore.llm import queries
from linklore.llm.urls import declared_aliases, filter_urls
from tests.helpers import make_df
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    with_conflicting_columns,
)


def run_url_filter(spark, urls, rules=queries.URL_RULES, aliases=()):
    return filter_urls(
        with_conflicting_columns(make_df(spark, "url string", urls)),
        make_df(spark, "verdict string, host string, path string", rules),
        make_df(spark, "url string, target string", aliases),
    ).collect()


@pytest.mark.background
def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "http://A.Example.COM/en/x?q=/#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "https://www.example.com/en/x",
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://example.com/en/x",
            "example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        ("https://example.com/EN/x", "example.com", "/EN/x", "com/", "allow"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com?next=/en/", "example.com", "", None, "allow"),
        ("https://example.com:8080/en/", "example.com:8080", "/en/", None, "allow"),
        ("x://É.net/es/?u=http://a.com/", "É.net", "/es/", "net/es/", "block"),
        ("http://net/fr/", "net", "/fr/", "net/fr/", "block"),
        ("http:///en/", "", "/en/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (
            "http://a.net/es/" + "x" * 100_000,
            "a.net",
            "/es/" + "x" * 100_000,
            "net/es/",
            "block",
        ),
    ] * 2
    result = run_url_filter(spark, [url for url, *_ in expected])
    assert Counter(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in result
    ) == Counter(expected)
    assert_conflicting_columns_preserved(result)


@pytest.mark.background(as_if_huge=True)
def test_blocks_propagate_to_aliases_unless_one_is_explicitly_allowed(spark):
    rules = [
        ("block", "bad.org", "/"),
        ("allow", "Good.org", None),
        ("block", "good.org", ""),
        ("skip", "org", "/"),
    ]
    chain = [f"http://hop{i}.org/" for i in range(40)] + [
        "https://bad.org/never-crawled"
    ]
    star = [f"http://copy{i}.org/" for i in range(200)]
    mixed = ["http://bad.org/claims", "http://good.org/page", "http://short.org/1"]
    cycle = ["http://a.org/", "http://b.org/", "http://a.org/"]
    aliases = [
        *pairwise(chain),
        *((url, "http://bad.org/hub") for url in star),
        *pairwise(mixed),
        *pairwise(cycle),
    ]
    unnormalized_url = "https://www.hop3.org/index.html?utm_source=x#top"
    urls = [
        *chain[:-1],
        *star,
        unnormalized_url,
        *mixed,
        *cycle,
        "http://hop3.org/?page=2",
    ]
    result = run_url_filter(
        spark, urls, rules, [*aliases, (None, chain[-1]), (cycle[0], None)]
    )
    assert len(result) == len(urls)
    assert {row.url: row.blocked_via for row in result if row.verdict == "block"} == {
        **dict.fromkeys([*chain[:-1], unnormalized_url], "bad.org/never-crawled"),
        **dict.fromkeys(star, "bad.org/hub"),
        mixed[0]: None,
    }


def test_extracts_aliases_declared_in_html(spark):
    pages = [
        '<LINK href="../b?x=1&amp;y=2" REL="Canonical"><link rel=stylesheet href=s.css>',
        "<link rel=canonical href=//c.org/>",
        "<meta content='0; URL=/d' http-equiv='refresh'>",
        '<!-- <link rel="canonical" href="/no"> --><script>"<link rel=canonical href=/no>"</script>',
        '<link rel="canonical" href="http://[broken">',
        "<!--" * 100_000,
        None,
    ]
    result = declared_aliases(
        make_df(
            spark,
            "url string, html string",
            [("http://a.org/x/y", page) for page in pages],
        )
    )
    assert set(collect_multiset(result, "target")) == {
        ("http://a.org/b?x=1&y=2",),
        ("http://c.org/",),
        ("http://a.org/d",),
        (None,),
    }


@pytest.mark.background
def test_empty_tables(spark):
    assert run_url_filter(spark, [], rules=[]) == []


@pytest.mark.background
def test_url_verdicts_match_brute_force_on_sample(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir).collect()
    assert len(result) == queries.read_table(spark, sample_dir, "pages").count()
    for row in result:
        matching_rules = [
            (host + path, verdict)
            for verdict, host, path in queries.URL_RULES
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.rule, row.verdict) == max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
