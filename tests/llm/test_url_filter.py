"""Tests for the glob automaton against regular expressions and for URL rule edge cases."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_matches_sql, data_folder, make_df, collect_sorted_rows
from yardmart.llm import queries
from yardmart.llm.globs import GlobAutomaton, escape
from yardmart.llm.url_filter import UrlRule, apply_url_rules

GLOB_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "*b": "[^/]*b",
    "**a": ".*a",
    "[a-b]": "[a-b]",
    "[!a]": "[^a]",
    r"\*": r"\*",
}


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(sorted(GLOB_TO_REGEX)), max_size=6), max_size=60),
    st.lists(st.text("abé/*\n", max_size=7), max_size=20),
)
def test_returns_first_matching_glob(patterns, texts):
    regexes = [
        re.compile("".join(map(GLOB_TO_REGEX.get, parts)), re.DOTALL)
        for parts in patterns
    ]
    expected = [
        next((i for i, regex in enumerate(regexes) if regex.fullmatch(text)), -1)
        for text in texts
    ]
    automaton = GlobAutomaton.compile(["".join(parts) for parts in patterns])
    assert automaton.first_match(texts).tolist() == expected


def test_patterns_match_across_bitset_word_boundaries():
    literals = [f"{i}?[*" + "x" * i for i in range(150)]
    automaton = GlobAutomaton.compile([escape(text) + "*" for text in literals])
    assert len(automaton.start) > 100
    assert automaton.first_match([*literals, "149?[*x"]).tolist() == [*range(150), -1]


def test_site_rules_handle_edge_case_urls():
    long_path = "/es/" + "x" * 20_000
    cases = [
        (
            "HTTP://WWW.Example.COM/en/a?x=/",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        (
            "http://a.b.example.com/en/#top",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://example.com?to=/en/", "example.com", "", None),
        ("http://Ä.org/x.example.com/en/", "Ä.org", "/x.example.com/en/", None),
        ("://net/fr/\nhttp://com/", "net", "/fr/\nhttp://com/", "net/fr/"),
        ("http://a.net" + long_path, "a.net", long_path, "net/es/"),
        ("example.com/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
        (None, "", "", None),
    ]
    rows = [(i, case[0], 7, "old") for i, case in enumerate(cases)]
    df = make_df("at int, url string, host int, rule string", rows)
    verdicts_df = apply_url_rules(df, queries.URL_RULES)
    block_rules = {"example.com/en/", "net/es/", "net/fr/"}
    assert collect_sorted_rows(
        verdicts_df, "at", "url", "host", "path", "rule", "verdict"
    ) == [
        (i, *case, "block" if case[-1] in block_rules else "allow")
        for i, case in enumerate(cases)
    ]


def test_ties_use_first_rule_and_unmatched_urls_use_default():
    df = make_df("url string", [("x://ab/",), ("x://zz/",)])
    rules = [UrlRule.glob("allow", "a?/"), UrlRule.glob("block", "?b/")]
    assert collect_sorted_rows(
        apply_url_rules(df, rules, "block"), "rule", "verdict"
    ) == [
        (None, "block"),
        ("a?/", "allow"),
    ]
    assert collect_sorted_rows(apply_url_rules(df, []), "verdict") == [
        ("allow",),
        ("allow",),
    ]
    assert collect_sorted_rows(apply_url_rules(df.limit(0), rules)) == []
    with pytest.raises(ValueError, match="allow or block"):
        apply_url_rules(df, rules, "maybe")


def test_url_verdicts_query_matches_sql(spark):
    sf_dir = data_folder("sf0.01")
    assert_matches_sql(
        queries.url_verdicts(spark, sf_dir), queries.URL_VERDICTS_SQL, sf_dir
    )
