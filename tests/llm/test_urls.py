import random
import re
from dataclasses import astuple
from urllib.parse import unquote

import pytest

from starlex.llm import frames
from starlex.llm.queries import URL_RULES
from starlex.llm.urls import UrlRule, TermBlocklist, classify_urls
from starlex.runtime import create_small_df
from tests.llm.corpus import assert_passed_through, documents

# Synthetic URLs with their expected host, path, matching rule and verdict.
CASES = [
    (
        "http://a.example.net/en/1?x=/de/",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("HTTP://WWW.Example.NET/EN/1", "www.example.net", "/EN/1", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?to=/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://example.com/de/#top", "example.com", "/de/", "example.com/de/", "block"),
    (
        "http://casino.example.org/fr/a",
        "casino.example.org",
        "/fr/a",
        "org/fr/",
        "allow",
    ),
    ("http://casino.example.org/es/a", "casino.example.org", "/es/a", None, "block"),
    ("http://example.org/%43asino2", "example.org", "/%43asino2", None, "block"),
    (
        "http://essex.example.org/adultery",
        "essex.example.org",
        "/adultery",
        None,
        "allow",
    ),
    (
        "http://adult.example.org/adult/adult",
        "adult.example.org",
        "/adult/adult",
        None,
        "allow",
    ),
    (
        "http://payday-loans.example.org/",
        "payday-loans.example.org",
        "/",
        None,
        "block",
    ),
    ("http://odds.example.org/bonus", "odds.example.org", "/bonus", None, "block"),
    ("http://free.example.org/hot", "free.example.org", "/hot", None, "allow"),
    ("a://É.example/b\nc://d", "É.example", "/b\nc://d", None, "allow"),
    (
        "http://example.org/" + "a/" * 100_000 + "xxx",
        "example.org",
        "/" + "a/" * 100_000 + "xxx",
        None,
        "block",
    ),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def reference_url_result(url, rules, blocklist):
    """Classify a URL by brute force, checking every rule and searching for each term at every position."""
    host, path = re.search(r"(?s)(?:://|\Z)([^/?#]*)([^?#]*)", url or "").groups()
    host, text = host.encode().lower().decode(), f" {unquote(url or '').lower()} "
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(
        matching_rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        default=None,
    )

    def matches_whole_word(term):
        positions = (pos for pos in range(len(text)) if text.startswith(term, pos))
        return any(
            not text[pos - 1].isalpha() and not text[pos + len(term)].isalpha()
            for pos in positions
        )

    strict_matches, soft_matches = (
        sorted(filter(matches_whole_word, terms))
        for terms in (blocklist.strict, blocklist.soft)
    )
    weight = sum(blocklist.soft[term] for term in soft_matches)
    verdict = (
        rule.verdict
        if rule
        else (
            "block"
            if strict_matches or (len(soft_matches) >= 2 and weight >= 1)
            else "allow"
        )
    )
    return (
        host,
        path,
        rule and rule.host + rule.path,
        strict_matches,
        soft_matches,
        weight,
        verdict,
    )


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, -1])
def test_classification_of_random_urls_matches_reference(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    words = [
        "sex",
        "SEXY",
        "bet",
        "bets",
        "free",
        "hot",
        "xxx",
        "porn",
        "es",
        "%62et",
        "odds",
    ]
    fragments = [*words, *"-./_?#%7éİ\n\0😀", "%0A", "%C3", "%A9", "://", "en/", "de/"]

    def generate_url():
        host = ".".join(
            [
                *rng.choices([*words, "example"], k=rng.randrange(3)),
                rng.choice(["net", "ORG", "com"]),
            ]
        )
        return (
            rng.choice(["http://"] * 5 + [""])
            + host
            + "/"
            + "".join(rng.choices(fragments, k=rng.randrange(9)))
        )

    urls = [generate_url() for _ in range(1500)] + [None, ""]
    rules = [
        *URL_RULES,
        UrlRule("allow", "bet.net"),
        UrlRule("block", "net", "/en/de/"),
        UrlRule("allow", "es.bet.com", ""),
    ]
    incomplete_rules = [
        ("block", None, "/"),
        ("block", "com", None),
        (None, "com", "/"),
    ]
    rules_df = create_small_df(
        spark,
        [*map(astuple, rules * 2), *incomplete_rules],
        "verdict string, host string, path string",
    )
    actual = (
        classify_urls(documents(spark, enumerate(urls)), rules_df, url="text")
        .orderBy("doc_id")
        .collect()
    )
    blocklist = TermBlocklist.standard()
    assert [row[-7:] for row in actual] == [
        reference_url_result(url, rules, blocklist) for url in urls
    ]


def test_blocklist_from_table_cleans_and_deduplicates_terms(spark):
    rows = [
        (" Vorp ", True, None),
        ("vorp", False, 1.0),
        ("glim", None, 0.5),
        ("GLIM", False, 0.75),
        (None, True, 1.0),
    ]
    rows += [("", True, 1.0), ("zub", False, None)]
    terms_df = create_small_df(
        spark, rows, "term string, strict boolean, weight double"
    )
    assert TermBlocklist.from_table(terms_df) == TermBlocklist(
        ["vorp"], {"glim": 0.75, "zub": 0.0}
    )


def test_rules_take_precedence_over_blocklist(spark):
    classified_df = classify_urls(
        documents(spark, [(n, case[0]) for n, case in enumerate(CASES)]),
        URL_RULES,
        url="text",
    )
    actual = (
        classified_df.orderBy("doc_id")
        .select("text", "host", "path", "rule", "verdict")
        .collect()
    )
    assert list(map(tuple, actual)) == CASES
    assert_passed_through(classified_df)


def test_block_rule_wins_ties_and_blocklist_can_be_empty(spark):
    pages_df = documents(
        spark,
        [(None, "http://casino.example.org/"), (None, "http://casino.example.com/")],
    )
    classified_df = classify_urls(
        pages_df,
        [UrlRule("block", "org"), UrlRule("allow", "org")],
        TermBlocklist((), {}),
        url="text",
    )
    assert [row.verdict for row in classified_df.orderBy("host").collect()] == [
        "allow",
        "block",
    ]
    assert classify_urls(documents(spark, []), URL_RULES, url="text").count() == 0
