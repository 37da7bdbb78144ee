"""Compare URL rule matching with a linear scan of the rules. All URLs are synthetic."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.queries import URL_RULES
from starloom.llm.urls import ALLOW, BLOCK, UrlRule, UrlTrie, apply_url_rules
from tests.llm.texts import with_clashing_columns
from tests.support import collect_multiset, create_df, collect_tuples

hosts = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
paths = st.one_of(st.just(""), st.text("ab/", max_size=4).map("/".__add__))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), hosts, paths), max_size=25
    ),
    hosts,
    paths,
)
def test_trie_returns_longest_matching_rule(rules, host, path):
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    expected = max(
        matching_rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        default=None,
    )
    assert UrlTrie(rules).longest_match(host, path) == expected


def test_apply_url_rules_handles_edge_cases(spark):
    cases = {
        None: ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        "example.net/en/": ("", "", None, ALLOW),
        "https://WWW.Example.NET/en/a?b=/c#d": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "https://example.net/en": ("example.net", "/en", "net/", BLOCK),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "https://example.net?next=http://a.org/fr/": ("example.net", "", None, ALLOW),
        "ftp://É.org/fr/\nx": ("É.org", "/fr/\nx", "org/fr/", ALLOW),
        "x://example.com/de/"
        + "a/"
        * 50_000: ("example.com", "/de/" + "a/" * 50_000, "example.com/de/", BLOCK),
    }
    pages_df = with_clashing_columns(
        create_df(spark, [(None, url) for url in cases] * 2, "page_id long, url string")
    )
    result_df = apply_url_rules(pages_df, URL_RULES).select(
        "url", "host", "path", "rule", "verdict", "key"
    )
    assert collect_multiset(result_df) == Counter(
        {(url, *expected, "own key"): 2 for url, expected in cases.items()}
    )
    assert collect_tuples(apply_url_rules(pages_df.limit(0), URL_RULES)) == []
    assert set(
        collect_tuples(apply_url_rules(pages_df, [], BLOCK).select("verdict"))
    ) == {(BLOCK,)}


def test_trie_rejects_invalid_or_too_many_rules():
    with pytest.raises(ValueError, match="valid rule"):
        UrlTrie([UrlRule(BLOCK, "example.com", "de")])
    with pytest.raises(ValueError, match="too many"):
        UrlTrie((UrlRule(BLOCK, f"site{i}.example") for i in range(20)), max_nodes=10)
