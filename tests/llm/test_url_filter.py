import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from feedstats.llm.jobs import URL_RULES, url_verdicts
from feedstats.llm.url_filter import ALLOW, BLOCK, UrlRule, canonical_url, filter_urls
from tests.llm.corpus import (
    assert_matches_sql,
    frame,
    pages,
    collect_results,
    sort_by_repr,
)


def make_urls_df(spark, urls: list[str | None]):
    return frame(spark, [(url,) for url in urls], url=pa.string())


def test_applies_longest_matching_rule_before_blocklist(spark):
    cases = [
        ("http://a.net/x", "a.net", "/x", "net/", BLOCK),
        ("http://a.net/x", "a.net", "/x", "net/", BLOCK),
        ("http://net/", "net", "/", "net/", BLOCK),
        ("http://a.net", "a.net", "", None, ALLOW),
        ("http://a.net?q=/x", "a.net", "", None, ALLOW),
        ("http://internet/x", "internet", "/x", None, ALLOW),
        ("http://a.net:80/x", "a.net:80", "/x", None, ALLOW),
        (
            "HTTPS://WWW.Example.NET/en/1#top",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        (
            "http://É.example.com/de/a\nb?c",
            "É.example.com",
            "/de/a\nb",
            "example.com/de/",
            BLOCK,
        ),
        ("http://example.com/de", "example.com", "/de", None, ALLOW),
        ("x?u=ftp://b.org/fr/://c.net/", "b.org", "/fr/://c.net/", "org/fr/", ALLOW),
        (
            "https://www.example.org/bad/?utm_source=feed",
            "www.example.org",
            "/bad/",
            None,
            BLOCK,
        ),
        ("https://example.org/bad?page=2", "example.org", "/bad", None, ALLOW),
        ("http://a.net/" + "x" * 100_000, "a.net", "/" + "x" * 100_000, "net/", BLOCK),
        ("example.net/x", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    blocklist_df = make_urls_df(
        spark,
        [
            "http://example.org/bad",
            "http://example.org/bad",
            "http://example.net/en/1",
            "",
            None,
        ],
    )
    rows = collect_results(
        filter_urls(
            pages(spark, [(None, case[0], None) for case in cases]),
            URL_RULES,
            blocklist_df,
        )
    )
    actual = [
        tuple(row[name] for name in ("url", "host", "path", "rule", "verdict"))
        for row in rows
    ]
    assert sort_by_repr(actual) == sort_by_repr(cases)


def test_block_rule_takes_precedence_at_equal_length(spark):
    rules = [
        UrlRule(ALLOW, "B.example"),
        UrlRule(BLOCK, "example", "/a/"),
        UrlRule(ALLOW, "example", "/a/"),
    ]
    (row,) = collect_results(
        filter_urls(pages(spark, [(1, "http://b.example/a/", None)]), rules)
    )
    assert (row["rule"], row["verdict"]) == ("example/a/", BLOCK)


def test_url_variants_share_canonical_url(spark):
    url_variants = [
        "http://example.com/a/b?x=1&y=2",
        "HTTPS://me@WWW.Example.com.:443//a///b/?y=2&&utm_id=7&x=1#top",
    ]
    canonical = (
        make_urls_df(spark, url_variants).select(canonical_url(col("url"))).collect()
    )
    assert [url for (url,) in canonical] == ["example.com/a/b?x=1&y=2"] * 2


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(spark):
    urls = [f"http://example.com/{page_id}" for page_id in range(4_000)]
    pages_df = pages(spark, [(page_id, url, None) for page_id, url in enumerate(urls)])
    rows = collect_results(
        filter_urls(pages_df, listed=make_urls_df(spark, urls[::2]), max_blocks=1)
    )
    assert sorted(row["page_id"] for row in rows if row["verdict"] == BLOCK) == list(
        range(0, 4_000, 2)
    )


def test_empty_input(spark):
    assert collect_results(filter_urls(pages(spark, []), URL_RULES)) == []


def test_rejects_malformed_rule(spark):
    with pytest.raises(ValueError, match="slash"):
        filter_urls(pages(spark, []), [UrlRule(BLOCK, "example.com", "de")])


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(url_verdicts(spark, sample_dir), "url_verdicts", sample_dir)
