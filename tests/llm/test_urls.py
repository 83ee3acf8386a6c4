"""Tests for URL filtering rules and template tree fitting."""

import pytest
from pyspark.sql import functions as F

from siftwell.llm.queries import URL_RULES
from siftwell.llm.urls import Rule, TemplateTree, is_thin_content
from tests.helpers import assert_rows_equal, table
from tests.llm.corpora import with_conflicting_columns


def create_pages_df(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return with_conflicting_columns(
        table(spark, "page_id bigint, url string, bad boolean", rows_with_ids)
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.com/en/1", "", "", None, "allow"),
        (
            "http://Example.COM/en/1?q=://x/y",
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "https://a.www.example.com/en/#top",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("https://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("https://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("https://example.com?x=/en/", "example.com", "", None, "allow"),
        ("://net/es/a\nb", "net", "/es/a\nb", "net/es/", "block"),
        ("http://É.example.net:80/fr/", "É.example.net:80", "/fr/", None, "allow"),
        ("http://example.net/fr", "example.net", "/fr", None, "allow"),
        ("http://example.org" + "/a" * 5000, "example.org", "/a" * 5000, None, "allow"),
    ]
    unlabelled_df = create_pages_df(spark, [(url, None) for url, *_ in cases])
    verdicts_df = TemplateTree.fit(unlabelled_df, F.col("bad"), max_depth=2).judge(
        unlabelled_df.union(unlabelled_df), URL_RULES
    )
    assert_rows_equal(
        verdicts_df.drop("template", "purity"),
        [(page_id, *expected) for page_id, (_, *expected) in enumerate(cases)] * 2,
    )


def test_templates_generalise_and_pool_labels_per_host(spark, either_plan):
    shop_url = "http://shop.example"
    rows = [(f"{shop_url}/articles/{n}.html", n == 0) for n in range(40)]
    rows += [
        (f"{shop_url}/tag/{first}{second}x/feed", True)
        for first in "ghij"
        for second in "klmno"
    ]
    # Four labels are too few to block a template, but these three similar branches pool their labels.
    rows += [
        (f"{shop_url}/{segment}/{n}", True if n < 4 else None)
        for segment in ("ads", "promo", "track")
        for n in range(9)
    ]
    rows += [(f"{shop_url}/forum/{n}", n % 2 == 0) for n in range(10)]
    rows += [
        (f"http://blog.example/ads/{n}", True if n < 4 else None) for n in range(9)
    ]
    rows += [(f"{shop_url}/articles/{n:032x}/a/b/c", False) for n in range(6)]
    tree = TemplateTree.fit(create_pages_df(spark, rows), F.col("bad"), max_depth=3)
    unseen_cases = {
        f"{shop_url}/articles/777.html": ("/articles/{alike:good}", "allow"),
        f"{shop_url}/tag/unseen/feed": ("/{alike:bad}/*/feed", "block"),
        f"{shop_url}/promo/123": ("/{alike:bad}/{number}", "block"),
        f"{shop_url}/forum/123": ("/forum/{number}", "allow"),
        f"{shop_url}/articles/{'f' * 32}/a/z": ("/articles/{alike:good}/a/**", "allow"),
        "http://blog.example/ads/123": ("/ads/{number}", "allow"),
        "http://new.example/promo/1": ("/*/*", "allow"),
        shop_url: ("/", "allow"),
    }
    verdicts_df = tree.judge(
        create_pages_df(spark, [(url, None) for url in unseen_cases])
    )
    assert_rows_equal(
        verdicts_df.select("page_id", "template", "verdict"),
        [(n, *row) for n, row in enumerate(unseen_cases.values())],
    )
    labels = [is_bad for _, is_bad in rows if is_bad is not None]
    assert verdicts_df.filter("page_id = 2").first().purity == pytest.approx(
        (12 + 4 * sum(labels) / len(labels)) / 16
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        TemplateTree.fit(create_pages_df(spark, []), F.col("bad"))
        .judge(create_pages_df(spark, []))
        .count()
        == 0
    )


def test_flags_markup_heavy_pages_as_thin_content(spark):
    html_df = table(
        spark, "html string", [None, "<p>" * 500 + "hi", "<p>" + "text " * 100]
    )
    assert [
        row[0] for row in html_df.select(is_thin_content(F.col("html"))).collect()
    ] == [None, True, False]


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        Rule("deny", "example.com")
