"""Test URL filtering, comparing trie lookups with a linear scan of the rules."""

import itertools
import random

import pytest

from spindrift.llm.queries import URL_RULES
from spindrift.llm.url_filter import RuleTrie, UrlRule, apply_url_rules
from spindrift.operators.frames import create_literal_df
from tests.llm.support import assert_clashing_columns_kept, with_clashing_columns
from tests.support import assert_rows, get_physical_plan

RULES = [UrlRule.parse(line) for line in URL_RULES]
LONG_PATH = "/" + "x/" * 100_000

# These URLs are synthetic test data.
URL_CASES = [
    (
        "https://Shop.Example.NET/en/a?b#c",
        "shop.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/en", "example.net", "/en", "net/", "block"),
    ("https://example.net/en", "example.net", "/en", "net/", "block"),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("https://example.net", "example.net", "", None, "allow"),
    ("https://example.net?x=/en/", "example.net", "", None, "allow"),
    ("https://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://a.example.com/de/", "a.example.com", "/de/", "example.com/de/", "block"),
    ("http://É.org/fr/\n://b.net/", "É.org", "/fr/\n://b.net/", "org/fr/", "allow"),
    (f"http://net{LONG_PATH}", "net", LONG_PATH, "net/", "block"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_handles_edge_case_urls_and_clashing_columns(spark):
    pages_df = create_literal_df(spark, [row[:1] for row in URL_CASES], "url string")
    result_df = apply_url_rules(
        with_clashing_columns(pages_df, "host", "Verdict"), RULES
    )
    assert_rows(result_df.select("url", "host", "path", "rule", "verdict"), URL_CASES)
    assert_clashing_columns_kept(result_df)
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_allowlist_mode_and_empty_input(spark):
    pages_df = create_literal_df(
        spark, [["http://a.de/"], ["http://a.org/fr/"]], "url string"
    )
    assert_rows(
        apply_url_rules(pages_df, RULES, "block").select("verdict"),
        [("allow",), ("block",)],
    )
    assert apply_url_rules(pages_df.limit(0), RULES).isEmpty()


def test_trie_returns_longest_matching_rule():
    rng = random.Random(1)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in itertools.product("ab", repeat=n)
    ]
    paths = [
        "",
        *(
            "/" + "".join(p)
            for n in range(4)
            for p in itertools.product("ab/", repeat=n)
        ),
    ]
    for _ in range(20):
        choices = ["allow", "block"], hosts, paths
        rules, trie = [
            UrlRule(*map(rng.choice, choices)) for _ in range(60)
        ], RuleTrie()
        for rule in rules:
            trie.add(rule)
        for host, path in itertools.product(hosts, paths):
            matches = [r for r in rules if f".{host}".endswith(f".{r.host}")]
            matches = [r for r in matches if path.startswith(r.path)]
            matches.sort(
                key=lambda r: (
                    -len(r.host + r.path),
                    -len(r.host),
                    r.verdict == "allow",
                )
            )
            assert trie.longest_match(host, path) == next(iter(matches), None)


def test_splitting_rules_across_tries_preserves_verdicts(spark):
    pages_df = with_clashing_columns(
        create_literal_df(spark, [row[:1] for row in URL_CASES], "url string")
    )
    # Both added rules lose tie-breaks: example.com/de/ has a longer host, and "block net/" overrides allow.
    rules = [
        UrlRule.parse("allow com/de/tie/tie/"),
        *RULES,
        UrlRule.parse("allow net/"),
    ]
    result_df = apply_url_rules(pages_df, rules, max_rule_bytes=12)
    assert result_df.columns == apply_url_rules(pages_df, rules).columns
    assert_rows(result_df.select("url", "host", "path", "rule", "verdict"), URL_CASES)
    assert_clashing_columns_kept(result_df)

    tied_df = create_literal_df(
        spark, [["http://example.com/de/tie/tie/"]], "url string"
    )
    assert_rows(
        apply_url_rules(tied_df, rules, max_rule_bytes=35).select("verdict"),
        [("block",)],
    )


def test_empty_rule_list_returns_default_verdict(spark):
    pages_df = create_literal_df(spark, [["http://a.de/"]], "url string")
    assert_rows(
        apply_url_rules(pages_df, []).select("rule", "verdict"), [(None, "allow")]
    )


def test_rejects_malformed_rule():
    with pytest.raises(ValueError, match="'allow' or 'block'"):
        UrlRule.parse("deny example.com")
