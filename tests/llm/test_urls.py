"""Tests for URL filtering. All URLs are synthetic."""

import random
import re
from itertools import combinations

import pytest

from pannier.llm.jobs import URL_RULES, filter_pages
from pannier.llm.urls import classify_urls, create_listed_rules, mine_rules
from pannier.session import create_local_df
from pannier.settings import BROADCAST_BYTES
from tests.helpers import (
    assert_same_rows,
    configured,
    get_executed_plan,
    collect_sorted_rows,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

URL_CASES = {
    "HTTPS://WWW.Example.ORG/es/A?x=/#y": (
        "www.example.org",
        "/es/A",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "x://com/de/\nhttp://a.org/": ("com", "/de/\nhttp://a.org/", "com/de/", "block"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
    "http://"
    + "a." * 20_000
    + "com/fr/": ("a." * 20_000 + "com", "/fr/", "com/fr/", "allow"),
    **dict.fromkeys(["example.org/es/", "", "://", None], ("", "", None, "allow")),
}


def create_pages_df(spark, urls):
    return with_conflicting_columns(
        create_local_df(
            spark, ((None, url) for url in urls), "page_id bigint, url string"
        )
    )


def create_labelled_urls_df(spark, rows):
    return create_local_df(spark, rows, "url string, is_bad boolean")


def test_longest_matching_listed_rule_takes_precedence(spark):
    listed_rules = create_listed_rules(spark, URL_RULES)
    mined_rules = mine_rules(create_labelled_urls_df(spark, []))
    result = classify_urls(
        create_pages_df(spark, [*URL_CASES] * 2), listed_rules, mined_rules
    )
    assert_same_rows(
        result.select("host", "path", "rule", "verdict"), [*URL_CASES.values()] * 2
    )
    assert_conflicting_columns_preserved(result)
    assert (
        classify_urls(
            create_pages_df(spark, []), create_listed_rules(spark, {}), mined_rules
        ).collect()
        == []
    )


def test_tie_break_prefers_block_rule(spark):
    listed_rules = create_listed_rules(spark, {"org/": "allow"}).union(
        create_listed_rules(spark, {"org/": "block"})
    )
    result = classify_urls(
        create_pages_df(spark, ["x://a.org/"]),
        listed_rules,
        mine_rules(create_labelled_urls_df(spark, [])),
    )
    assert collect_sorted_rows(result.select("verdict")) == [("block",)]


@pytest.mark.parametrize("limit", [10**7, 1])
def test_mined_block_rules_are_minimal_and_meet_support_and_confidence_thresholds(
    spark, limit
):
    def make_rows(prefix: str, n_bad: int, n_good: int) -> list[tuple]:
        return [
            (f"http://{prefix}/{1000 * len(prefix) + n}", n < n_bad)
            for n in range(n_bad + n_good)
        ]

    rows = (
        make_rows("casino.net", 18, 2)
        + make_rows("cheap.net/pills", 15, 0)
        + make_rows("rare.net", 9, 0)
    )
    rows += (
        make_rows("cheap.net/flights", 0, 30)
        + make_rows("pharmacy.net/pills", 0, 30)
        + make_rows("mixed.net", 20, 10)
    )
    rows += [(None, True), *[("http://casino.net/", None)] * 50]
    expected_verdicts = {
        "https://m.CASINO-7.info/": "block",
        "http://cheap.io/buy/pills.html": "block",
        "http://casino.org/": "allow",
        **dict.fromkeys(
            [
                "http://a.net/casino",
                "http://cheap.net/",
                "http://rare.net/",
                "http://mixed.net/",
            ],
            "allow",
        ),
    }
    with configured(spark, {BROADCAST_BYTES: limit}):
        mined_rules = mine_rules(create_labelled_urls_df(spark, rows))
        expected_rules = [
            (["host:casino"], 0.9, 18 / 135),
            (["host:cheap", "path:pills"], 1.0, 15 / 135),
        ]
        assert_same_rows(
            mined_rules.select("tokens", "confidence", "support"), expected_rules
        )
        result = classify_urls(
            create_pages_df(spark, expected_verdicts),
            create_listed_rules(spark, URL_RULES),
            mined_rules,
        )
        assert (
            dict(collect_sorted_rows(result.select("url", "verdict")))
            == expected_verdicts
        )


@pytest.mark.parametrize("tree_depth", [1, 3, 10])
def test_mined_rules_match_brute_force(spark, tree_depth):
    rng, rows = random.Random(5), []
    for _ in range(400):
        tokens = set(rng.sample("abcdefghijkl", rng.randint(1, 12)))
        rows.append(
            (
                tokens,
                rng.random()
                < (0.95 if tokens >= set("abc") or tokens >= set("ijkl") else 0.1),
            )
        )

    expected = {}
    for itemset in (
        frozenset(items)
        for size in range(1, 13)
        for items in combinations("abcdefghijkl", size)
    ):
        labels = [is_bad for tokens, is_bad in rows if itemset <= tokens]
        if (
            sum(labels) >= 10
            and sum(labels) / len(labels) >= 0.8
            and not any(rule < itemset for rule in expected)
        ):
            name = " ".join(f"path:{token}" for token in sorted(itemset))
            expected[itemset] = (
                name,
                sum(labels) / len(labels),
                sum(labels) / len(rows),
            )
    assert max(map(len, expected)) > 3

    urls = [("x:///" + "/".join(sorted(tokens)), is_bad) for tokens, is_bad in rows]
    mined_rules = mine_rules(
        create_labelled_urls_df(spark, urls), tree_depth=tree_depth
    )
    assert_same_rows(
        mined_rules.selectExpr("array_join(tokens, ' ')", "confidence", "support"),
        expected.values(),
    )


@pytest.mark.parametrize(("n_good_copies", "n_rules"), [(0, 201), (30, 0)])
def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(
    spark, n_good_copies, n_rules
):
    url = "http://spam.net/" + "/".join(map(str, range(200)))
    rows = (
        [(url, True)] * 30
        + [(url, False)] * n_good_copies
        + [("http://a.net/", False)] * 30
    )
    assert mine_rules(create_labelled_urls_df(spark, rows)).count() == n_rules


def test_job_uses_native_operators_and_classifies_every_page(spark, small_dir):
    result = filter_pages(spark, small_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(result)
    )
    assert_same_rows(
        result.select("page_id"),
        spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id"),
    )
