"""Tests listed URL rules against hand-computed results and mined rules against brute-force enumeration."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tabwright.llm.queries import LISTED_URL_RULES
from tabwright.llm.url_filter import apply_listed_rules, classify_urls, mine_rules
from tabwright.session import create_small_df
from tests.llm.corpora import with_conflicting_columns

# All URLs in this file are synthetic test data.
LISTED_CASES = [
    (
        "https://WWW.Example.ORG/es/1?x=/y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/12#top",
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?next=/es/", "example.org", "", None, None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, None),
    (
        "x://É.com/fr/\nhttp://b.com/de/",
        "É.com",
        "/fr/\nhttp://b.com/de/",
        "com/fr/",
        "allow",
    ),
    ("://com/de/", "com", "/de/", "com/de/", "block"),
    ("http://telecom/de/", "telecom", "/de/", None, None),
    ("example.org/es/", "", "", None, None),
    (None, "", "", None, None),
]


def make_urls_df(spark, urls):
    return with_conflicting_columns(
        create_small_df(spark, [(url,) for url in urls], "url string")
    )


def make_labelled_urls_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "url string, verdict string")
    )


def generate_labelled_urls(seed, n_urls):
    """Generate (url, verdict) rows, blocking the "casino" host and the "pills" topic on the "free" host."""
    rng, rows = random.Random(seed), []
    for i in range(n_urls):
        host = rng.choice(["casino", "free", "news", "shop"])
        topic = rng.choice(["pills", "books", "maps"])
        is_blocked = host == "casino" or (host, topic) == ("free", "pills")
        rows.append(
            (
                f"https://{host}.test/{topic}/{seed}x{i}",
                "block" if is_blocked else "allow",
            )
        )
    return rows


@pytest.fixture(scope="module")
def mined(spark):
    return mine_rules(
        make_labelled_urls_df(
            spark,
            [
                *generate_labelled_urls(1, 400),
                *generate_labelled_urls(1, 50),
                ("https://casino.test/", None),
            ],
        )
    )


def test_listed_rules(spark):
    result_df = apply_listed_rules(
        make_urls_df(spark, [case[0] for case in LISTED_CASES]), LISTED_URL_RULES
    )

    assert [
        tuple(row)
        for row in result_df.select("url", "host", "path", "rule", "verdict").collect()
    ] == LISTED_CASES


def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(mined):
    total_counts = Counter()
    blocked_counts = Counter()
    for url, verdict in generate_labelled_urls(1, 400):
        host, suffix, topic, _ = re.findall(r"\w+", url)[1:]
        tokens = sorted([f"host:{host}", f"host:{suffix}", f"path:{topic}"])
        itemsets = [
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets if verdict == "block" else [])
    strong_rules = [
        itemset
        for itemset, count in blocked_counts.items()
        if count >= 5 and count >= 0.95 * total_counts[itemset]
    ]
    minimal_rules = [
        itemset
        for itemset in strong_rules
        if not any(set(other) < set(itemset) for other in strong_rules)
    ]

    assert {tuple(row.tokens): row.support for row in mined.collect()} == {
        rule: blocked_counts[rule] / 400 for rule in minimal_rules
    }
    assert sorted(minimal_rules) == [("host:casino",), ("host:free", "path:pills")]


def test_classifies_unseen_urls_with_listed_rules_taking_precedence(
    spark, mined, as_if_large
):
    edge_case_rows = [
        (None, "allow"),
        (None, "allow"),
        ("", "allow"),
        ("https://free.test/" + "a/" * 50_000 + "PILLS", "block"),
    ]
    rows = [
        *generate_labelled_urls(2, 200),
        *edge_case_rows,
        ("https://casino.test/help/", "allow"),
        ("https://news.test/ads/", "block"),
    ]

    classified_df = classify_urls(
        make_urls_df(spark, [url for url, _ in rows]),
        {"casino.test/help/": "allow", "test/ads": "block"},
        mined,
    )

    assert Counter(
        (row.url, row.verdict) for row in classified_df.collect()
    ) == Counter(rows)


def test_co_occurring_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(f"part{n}" for n in range(60))
    rows = [
        *((f"https://a.test/{path}/{n}", "block") for n in range(20)),
        *((f"https://a.test/{n}", "allow") for n in range(20)),
    ]

    assert [
        len(row.tokens)
        for row in mine_rules(make_labelled_urls_df(spark, rows)).collect()
    ] == [1] * 60


def test_mines_rule_of_low_confidence_tokens_among_many_higher_confidence_tokens(spark):
    path = "/".join(f"part{n}" for n in range(40))
    cases = [("free", "pills", path, "block"), ("news", "maps", path, "allow")]
    cases += [("free", "maps", "", "allow"), ("news", "pills", "", "allow")] * 3
    rows = [
        (f"https://{host}.test/{topic}/{subpath}/{n}", verdict)
        for n, (host, topic, subpath, verdict) in enumerate(cases * 6)
    ]

    rules = {
        tuple(row.tokens): row.support
        for row in mine_rules(make_labelled_urls_df(spark, rows)).collect()
    }

    assert len(rules) == 1 + 2 * 40 and rules["host:free", "path:pills"] == 1 / 8


@pytest.mark.parametrize("tree_tokens", [0, 4, 10])
def test_mined_rules_are_independent_of_long_url_threshold(spark, tree_tokens):
    rng = random.Random(3)
    rows = []
    total_counts = Counter()
    blocked_counts = Counter()
    for i in range(300):
        words = set(rng.sample("abcdefg", rng.randint(1, 7)))
        is_blocked = (
            {"a", "b"} <= words or {"c", "d", "e"} <= words or words == {"g"}
        ) and rng.random() < 0.93
        rows.append(
            (f"://{i}/{'/'.join(sorted(words))}", "block" if is_blocked else "allow")
        )
        itemsets = [
            tokens
            for size in range(1, 8)
            for tokens in combinations(sorted(f"path:{w}" for w in words), size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets if is_blocked else [])
    strong_rules = [
        itemset
        for itemset, count in blocked_counts.items()
        if count >= 5 and count / total_counts[itemset] >= 0.9
    ]
    minimal_rules = [
        itemset
        for itemset in strong_rules
        if not any(set(other) < set(itemset) for other in strong_rules)
    ]

    rules = mine_rules(
        make_labelled_urls_df(spark, rows), min_confidence=0.9, tree_tokens=tree_tokens
    ).collect()

    assert sorted(
        (tuple(row.tokens), row.support, row.confidence) for row in rules
    ) == sorted(
        (
            itemset,
            blocked_counts[itemset] / 300,
            blocked_counts[itemset] / total_counts[itemset],
        )
        for itemset in minimal_rules
    )
    assert {2, 3} <= set(map(len, minimal_rules))


@pytest.mark.parametrize(
    "rows", [[], [(f"https://a.test/{n}", "allow") for n in range(9)]]
)
def test_allows_all_urls_without_blocked_examples(spark, rows):
    rules = mine_rules(make_labelled_urls_df(spark, rows))

    assert (
        classify_urls(make_urls_df(spark, ["https://casino.test/"]), {}, rules)
        .first()
        .verdict
        == "allow"
    )
    assert classify_urls(make_urls_df(spark, []), LISTED_URL_RULES, rules).count() == 0
