"""Tests for URL filtering. All URLs are synthetic."""

import random
from fnmatch import fnmatchcase

from forecourt.llm.url_filters import (
    RULE_SCHEMA,
    _compile_rules,
    _index_by_rarest_token,
    apply_url_rules,
)
from forecourt.operators.frames import literal_frame
from tests.llm.corpora import create_corpus
from tests.support import assert_rows


def collect_url_verdicts(spark, urls, rules, **options):
    pages_df = create_corpus(spark, enumerate(urls), "page_id bigint, url string")
    verdicts_df = apply_url_rules(
        pages_df, literal_frame(spark, rules, RULE_SCHEMA), **options
    )
    return [(row.rule, row.verdict) for row in verdicts_df.orderBy("page_id").collect()]


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("block", "net", "/"),
        ("allow", "Example.net", "/en/"),
        ("allow", "net", "/"),
        (None, "org", "/"),
    ]
    cases = {
        "https://a.b.EXAMPLE.net/en/1?q#f": ("example.net/en/", "allow"),
        "https://notexample.net/en/": ("net/", "block"),
        "https://example.net/EN/": ("net/", "block"),
        "https://example.net/" + "x/" * 100_000: ("net/", "block"),
        "https://example.net?/en/": (None, "unsure"),
        "https://example.net:80/en/": (None, "unsure"),
        "https://example.org/a.net/": (None, "unsure"),
        "https://internet/": (None, "unsure"),
        None: (None, "unsure"),
    }
    assert collect_url_verdicts(spark, cases, rules, default="unsure") == list(
        cases.values()
    )


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))

    host_parts = ["a", "ab", "b", ".", "-", "é"]
    path_parts = ["a", "ab", "B", "/", "+", "\\", "$"]
    urls = [
        (generate_string(host_parts, 4), "/" + generate_string(path_parts, 5))
        for _ in range(600)
    ]
    rules = [
        (
            rng.choice(["allow", "block"]),
            generate_string([*host_parts, "*"], 3),
            "/" + generate_string([*path_parts, "*"], 3),
        )
        for _ in range(300)
    ]

    def find_best_match(host, path):
        matches = [
            (len(host_pattern + path_pattern), verdict, host_pattern + path_pattern)
            for verdict, host_pattern, path_pattern in rules
            if fnmatchcase("." + host, "*." + host_pattern)
            and fnmatchcase(path, path_pattern + "*")
        ]
        return max(matches, default=(0, "allow", None))[:0:-1]

    expected = [find_best_match(*url) for url in urls]
    assert len({rule for rule, _ in expected}) > 50
    assert (
        collect_url_verdicts(
            spark, [f"http://{host}{path}" for host, path in urls], rules
        )
        == expected
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules = [
        ("block", "shop.net", "/en/"),
        ("block", "*shop.net", "/en"),
        ("block", None, "/*ad"),
    ]
    tokens_df = literal_frame(
        spark, [("net",)] * 3 + [("en",)] * 2 + [("shop",)], "token string"
    )
    index_df = _index_by_rarest_token(
        _compile_rules(literal_frame(spark, rules, RULE_SCHEMA)), tokens_df
    )
    assert_rows(
        index_df.select("rule", "token"),
        [("shop.net/en/", "shop"), ("*shop.net/en", "net"), ("*/*ad", "")],
    )


def test_empty_pages_or_rules(spark):
    assert collect_url_verdicts(spark, [], [("block", "net", "/")]) == []
    assert collect_url_verdicts(spark, ["http://a.net/"], []) == [(None, "allow")]
