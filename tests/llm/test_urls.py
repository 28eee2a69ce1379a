"""Test URL rules on hand-written examples and the classifier on held-out hosts. All URLs are synthetic."""

import random

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, make_df
from tracewright.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_classifier,
    classify_urls,
)

LABELLED_SCHEMA = "url string, blocked boolean"


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    rng, rows = random.Random(seed), []
    for i in range(count):
        topic = rng.choice(
            ["casino", "pills", "jackpot"]
            if i % 2
            else ["garden", "library", "recipes"]
        )
        name = "".join(rng.choices("bcdfgklm", k=5))
        host, path = rng.choice([(f"{name}{topic}", "page"), (name, f"{topic}-{i}")])
        rows.append((f"https://{host}.example/{path}", i % 2 == 1))
    return rows


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_url_classifier(
        make_df(
            spark,
            LABELLED_SCHEMA,
            make_labelled_urls(0, 200) + [(None, True), ("http://a/", None)],
        )
    )


def test_classifies_unseen_urls_by_host_and_path(spark, classifier):
    classified_rows = classify_urls(
        make_df(spark, LABELLED_SCHEMA, make_labelled_urls(1, 200)), classifier
    ).collect()
    assert sum((row.verdict == BLOCK) == row.blocked for row in classified_rows) >= 195


def test_longest_matching_rule_overrides_classifier(spark, classifier):
    rules = [
        UrlRule(ALLOW, "test"),
        UrlRule(BLOCK, "shop.test", "/en/"),
        UrlRule(ALLOW, "www.shop.test", "/en/"),
    ]
    rules += [UrlRule(ALLOW, "tie.example"), UrlRule(BLOCK, "tie.example")]
    long_path = "/" + "x" * 100_000 + "/casino-jackpot"
    cases = [
        ("http://casino.test/pills", "casino.test", "/pills", "test/", ALLOW),
        (
            "http://A.Shop.TEST/en/X?u=http://b/#c",
            "a.shop.test",
            "/en/X",
            "shop.test/en/",
            BLOCK,
        ),
        *[
            (
                "http://www.shop.test/en/#a",
                "www.shop.test",
                "/en/",
                "www.shop.test/en/",
                ALLOW,
            )
        ]
        * 2,
        ("http://myshop.test/en/", "myshop.test", "/en/", "test/", ALLOW),
        ("http://shop.test/EN/", "shop.test", "/EN/", "test/", ALLOW),
        ("http://tie.example/", "tie.example", "/", "tie.example/", BLOCK),
        ("http://Écasino.test?a/b", "Écasino.test", "", None, BLOCK),
        (f"http://a.example{long_path}", "a.example", long_path, None, BLOCK),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "url string", [case[:1] for case in cases]),
        "host",
        "features",
        "row",
    )
    assert_rows_equal(
        classify_urls(pages_df, classifier, rules).select(
            "url", "host", "path", "rule", "verdict"
        ),
        cases,
    )


def test_null_and_malformed_urls_have_empty_host_and_path(spark, classifier):
    pages_df = make_df(
        spark, "url string", [(None,), ("",), ("shop.test/en/",), ("://",)]
    )
    classified_df = classify_urls(
        pages_df, classifier, [UrlRule(BLOCK, "test")], threshold=0.99, keep=[]
    )
    assert_rows_equal(
        classified_df.drop("block_probability"), [("", "", None, ALLOW)] * 4
    )


@pytest.mark.parametrize(
    ("examples", "verdict"),
    [([], ALLOW), ([("a", False)], ALLOW), ([("a", True)], BLOCK)],
)
def test_fit_returns_constant_classifier_with_fewer_than_two_classes(
    spark, examples, verdict
):
    constant_classifier = fit_url_classifier(make_df(spark, LABELLED_SCHEMA, examples))
    assert (
        classify_urls(
            make_df(spark, "url string", [("http://b/",)]), constant_classifier
        )
        .first()
        .verdict
        == verdict
    )


def test_empty_input_returns_no_rows(spark, classifier):
    assert classify_urls(make_df(spark, "url string", []), classifier).collect() == []
