"""All URLs in this module, including their credentials, are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from fleetfit.llm import jobs
from fleetfit.llm.bloom import BlockedBloomFilter
from fleetfit.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    drop_blocked_pages,
    classify_urls,
)
from fleetfit.llm.urls import canonical_url
from tests.llm.corpora import to_multiset, with_clashing_columns

CANONICAL_URLS = {
    "HTTPS://me:pw@WWW.Site.Test.:443/a//b/./c/../?z=1&utm_x=2&a=%7e#top": "site.test/a/b?a=~&z=1",
    " site.test/a/b?a=~&&z=1&gclid=9\r\n": "site.test/a/b?a=~&z=1",
    "http://site.test": "site.test/",
    "http://site.test:8080/A%2fb%41%zz%": "site.test:8080/A%2FbA%zz%",
    "http://site.test/../%2E%2e/x..y?to=http://other.test/": "site.test/x..y?to=http://other.test/",
    "http://Ünï.test/é?": "Ünï.test/é",
    "file:///etc": None,
    "": None,
    None: None,
}


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def match_rules_brute_force(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matches = (
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    )
    rule = max(matches, key=lambda rule: len(rule.name), default=None)
    return host, path, rule and rule.name, rule and rule.verdict


def test_equivalent_urls_have_same_canonical_form(spark):
    canonical_df = make_pages_df(spark, CANONICAL_URLS).select(
        "url", canonical_url(col("url"))
    )
    assert dict(canonical_df.collect()) == CANONICAL_URLS


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(120_000).selectExpr(
        "id < 20000 AS member", "'site.test/' || id AS key"
    )
    bloom = BlockedBloomFilter.of(keys.where("member"), "key")
    positives = to_multiset(
        bloom.probe(keys, "key", "possible").where("possible"), "member"
    )
    assert positives[True,] == 20_000 and 0 < positives[False,] < 200


def test_exact_join_removes_false_positives_of_saturated_bloom_filter(cramped_spark):
    urls = [f"http://site.test/{n}" for n in range(900)] + [
        "https://www.site.test/3#x"
    ] * 450
    blocklist = make_pages_df(
        cramped_spark, [f"SITE.test/{n}/" for n in range(0, 900, 3)] * 2 + [None]
    )
    pages = make_pages_df(cramped_spark, urls)
    bloom = BlockedBloomFilter.of(blocklist, "url")
    assert (
        bloom.n_blocks == 2
        and bloom.probe(pages, "url", "hit").where("hit").count() > 200
    )
    verdicts = (
        (n, BLOCK if n % 3 == 0 or n >= 900 else ALLOW) for n in range(len(urls))
    )
    assert to_multiset(
        classify_urls(pages, blocklist), "page.page_id", "verdict"
    ) == Counter(verdicts)


def test_only_bloom_filter_hits_are_shuffled(cramped_spark):
    pages = cramped_spark.range(5).selectExpr("'http://site.test/' || id AS url")
    plan = classify_urls(pages, pages)._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("ShuffledHashJoin") == 1
        and plan.count("Exchange hashpartitioning") == 2
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    rules = [
        *jobs.URL_RULES,
        UrlRule(BLOCK, "a.org", "/f"),
        UrlRule(BLOCK, "bare.test", ""),
    ]
    urls = """http://EXAMPLE.net/en/1 http://a.example.net/EN/1 http://badexample.net/en/ x://net/
        http://x.net http://x.net?/ http://x.net:80/ http://internet/ http://a.org/fr/1#/ net/
        http://example.com/de http://example.com/de/?u=http://x.org/fr/ http://bare.test
        http://listed.test/1 ://""".split()
    urls += [
        None,
        "",
        urls[0],
        "http://x.net/" + "long/" * 600_000,
        "http://x.\nnet/\n",
    ]
    blocklist = {urls[0], "http://listed.test/1"}
    pages = with_clashing_columns(make_pages_df(spark, urls))
    classified_df = classify_urls(
        pages.union(pages), make_pages_df(spark, blocklist), rules
    )
    expected = []
    for url in urls * 2:
        *parts, verdict = match_rules_brute_force(url, rules)
        expected.append(
            (
                *parts,
                verdict or (BLOCK if url in blocklist else ALLOW),
                url in blocklist,
            )
        )
    assert to_multiset(
        classified_df, "host", "path", "rule", "verdict", "listed"
    ) == Counter(expected)


def test_drop_blocked_pages_preserves_allowed_pages_and_handles_empty_inputs(spark):
    pages = with_clashing_columns(
        make_pages_df(spark, ["http://a.test/", "http://b.test/", None])
    )
    allowed_df = drop_blocked_pages(pages, pages.where("page_id != 1"))
    assert allowed_df.dtypes == pages.dtypes and set(
        to_multiset(allowed_df, "page_id")
    ) == {(1,), (2,)}
    assert drop_blocked_pages(pages, pages.limit(0)).count() == 3
    assert drop_blocked_pages(pages.limit(0), pages).count() == 0


def test_job_classifies_every_sample_page(spark, sample_dir, tmp_path):
    pages = jobs.read_corpus_table(spark, sample_dir, "pages")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    pages.where("page_id % 2 = 0").write.parquet(f"{tmp_path}/blocked_urls.parquet")
    expected = Counter()
    for page_id, url in pages.select("page_id", "url").collect():
        *parts, verdict = match_rules_brute_force(url, jobs.URL_RULES)
        expected[page_id, *parts, verdict or (ALLOW if page_id % 2 else BLOCK)] += 1
    classified_df = jobs.url_filtering(spark, str(tmp_path))
    assert to_multiset(classified_df, *classified_df.columns[:5]) == expected


def test_rule_with_unknown_verdict_raises(spark):
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(
            make_pages_df(spark, []),
            make_pages_df(spark, []),
            [UrlRule("deny", "site.test")],
        )
