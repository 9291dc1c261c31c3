"""All URLs in these tests are synthetic."""

import posixpath
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from lendgauge.llm.bloom import BlockedBloomFilter
from lendgauge.llm.tables import read_table
from lendgauge.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    canonical_url,
    classify_urls,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df, get_physical_plan, with_conflicting_columns


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        make_df(spark, enumerate(urls), "page_id bigint, url string")
    )


def test_canonical_url_normalizes_variants(spark):
    expected = {
        "HTTPS://me:pw@WWW.Site.Example.:443/a/./x/../%62//?z=1&utm_source=x&a=%2f#top": "site.example/a/b?a=%2F&z=1",
        "http://site.example/../../A/?gclid=1": "site.example/A",
        "http://site.example:8080": "site.example:8080",
        "http://site.example/100%/%zz%7e+?q=a+b&&": "site.example/100%/%zz~+?q=a+b",
        "site.example/a": None,
        "file:///a": None,
        None: None,
    }
    assert (
        dict(
            make_pages_df(spark, expected)
            .select("url", canonical_url(F.col("url")))
            .collect()
        )
        == expected
    )


def test_dot_segment_resolution_matches_normpath_including_long_urls(spark):
    templates = [
        template
        for length in range(7)
        for template in product(["s{}", "..", "."], repeat=length)
    ]
    paths = [
        "/" + "/".join(segment.format(i) for i, segment in enumerate(template))
        for template in templates
    ]
    paths.append("/a" * 200_000 + "/.." * 199_999)
    canonical_df = make_pages_df(spark, [f"http://h{path}" for path in paths]).select(
        "page_id", canonical_url(F.col("url"))
    )
    assert_same_rows(
        canonical_df.collect(),
        enumerate(f"h{posixpath.normpath(path)}".rstrip("/") for path in paths),
    )


def test_sample_page_classification_matches_reference(spark, data_dir):
    rules = [
        SiteRule(ALLOW, "com"),
        SiteRule(BLOCK, "example.com", "/en/"),
        SiteRule(BLOCK, "net", "/es/"),
    ]
    pages_df = read_table(spark, data_dir, "pages")
    urls = dict(pages_df.select("page_id", "url").collect())
    url_parts = {
        page_id: re.search("://([^/?#]*)([^?#]*)", url).groups()
        for page_id, url in urls.items()
    }
    blocklisted_ids = {page_id for page_id in urls if page_id % 3 == 0}

    def classify_page(page_id: int, host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        if rule := max(matching_rules, key=lambda rule: len(rule.name), default=None):
            return page_id, host, path, rule.name, rule.verdict
        return page_id, host, path, None, BLOCK if page_id in blocklisted_ids else ALLOW

    actual = classify_urls(
        pages_df,
        make_pages_df(spark, [urls[page_id] for page_id in blocklisted_ids]),
        rules,
    ).collect()
    expected = [
        classify_page(page_id, host.lower(), path)
        for page_id, (host, path) in url_parts.items()
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    assert {row[3:] for row in expected} >= {
        (None, ALLOW),
        (None, BLOCK),
        ("com/", ALLOW),
    }


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    rules = [
        SiteRule(ALLOW, "test"),
        SiteRule(BLOCK, "a.test", "/en/"),
        SiteRule(ALLOW, "www.a.test", "/en/"),
    ]
    rules += [SiteRule(ALLOW, "tie.example"), SiteRule(BLOCK, "tie.example")]
    expected = {
        "http://M.A.Test/en/1?x#y": ("m.a.test", "/en/1", "a.test/en/", BLOCK),
        "http://www.a.test/en/": ("www.a.test", "/en/", "www.a.test/en/", ALLOW),
        "http://aa.test/en/1": ("aa.test", "/en/1", "test/", ALLOW),
        "http://a.test/EN/listed": ("a.test", "/EN/listed", "test/", ALLOW),
        "http://a.test?/en/": ("a.test", "", None, ALLOW),
        "http://a.test:80/en/": ("a.test:80", "/en/", None, ALLOW),
        "http://tie.example/": ("tie.example", "/", "tie.example/", BLOCK),
        "x://É.example/listed/#://b": ("É.example", "/listed/", None, BLOCK),
        "http://long.example/"
        + "a/" * 20_000: ("long.example", "/" + "a/" * 20_000, None, ALLOW),
        "a.test/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist_df = make_pages_df(
        spark,
        [
            "http://a.test/EN/listed",
            *["https://www.É.example/listed"] * 2,
            None,
            "",
            "a.test/en/",
        ],
    )
    actual = sorted(
        classify_urls(make_pages_df(spark, expected), blocklist_df, rules).collect()
    )
    assert [row[1:5] for row in actual] == list(expected.values())


def test_bloom_filter_has_no_false_negatives_few_false_positives_and_no_shuffle(spark):
    bloom = BlockedBloomFilter.of(spark.range(0, 100_000, 10).toDF("key"))
    candidates_df, absent_df = bloom.split(spark.range(100_000), F.col("id"))
    assert absent_df.filter("key % 10 = 0").isEmpty()
    assert 10_000 < candidates_df.count() == 100_000 - absent_df.count() < 10_300
    assert "Exchange hash" not in get_physical_plan(absent_df)


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_hash_join_removes_false_positives_with_saturated_filter_and_hot_key(
    spark, as_if_large, max_blocks
):
    urls = [f"http://site.example/{max(page_id - 1000, 0)}" for page_id in range(3000)]
    classified_df = classify_urls(
        make_pages_df(spark, urls),
        make_pages_df(spark, urls[::2]),
        max_blocks=max_blocks,
    )
    assert "ShuffledHashJoin" in get_physical_plan(classified_df)
    expected = [
        (page_id, BLOCK if page_id < 1000 or page_id % 2 == 0 else ALLOW)
        for page_id in range(3000)
    ]
    assert_same_rows(classified_df.select("page_id", "verdict").collect(), expected)


def test_handles_null_ids_duplicates_and_empty_input(spark):
    pages_df = make_df(
        spark, [(None, "http://a.test/")] * 2, "page_id bigint, url string"
    )
    assert [row.verdict for row in classify_urls(pages_df, pages_df).collect()] == [
        BLOCK
    ] * 2
    assert [
        row.verdict
        for row in classify_urls(pages_df, make_pages_df(spark, [])).collect()
    ] == [ALLOW] * 2
    assert classify_urls(make_pages_df(spark, []), pages_df).collect() == []
