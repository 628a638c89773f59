"""Tests for URL filtering against a brute-force reference and for Bloom cascade exactness. All URLs are synthetic."""

import re
from random import Random

import pytest
from pyspark.sql.functions import array, col

from foyer.llm.bloom_cascade import build_cascade, fingerprint
from foyer.llm.inputs import SCHEMAS
from foyer.llm.queries import URL_RULES
from foyer.llm.url_filter import filter_urls
from tests.llm.corpora import assert_columns_unchanged, with_conflicting_columns
from tests.support.checks import get_physical_plan, values
from tests.support.rows import make_df

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://A.NET/",
    "http://É.net/?#",
    "http://x.net:80/",
]
EDGE_CASE_URLS += [
    "x://a.org?u=http://b.net/",
    "http://notexample.net/en/",
    "http://" + "a." * 5000 + "net/" + "b" * 50_000,
]


def make_pages(urls):
    return make_df(SCHEMAS["pages"], [{"url": url} for url in urls]).coalesce(3)


def rules(url_rules):
    rows = [
        {"host": host, "path": path, "verdict": verdict}
        for host, path, verdict in url_rules
    ]
    return make_df("host string, path string, verdict string", rows)


def brute_force_classify_url(url, url_rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in url_rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def test_filter_urls_matches_brute_force():
    rng = Random(1)

    def random_host_and_path():
        host = ".".join(
            rng.choices(["a", "bb", "example", "net", "org"], k=rng.randint(1, 4))
        )
        return host, "/".join(
            ["", *rng.choices(["en", "de", "x", ""], k=rng.randint(0, 3))]
        )

    url_rules = [
        *URL_RULES,
        *((*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)),
    ]
    urls = [
        *EDGE_CASE_URLS,
        *EDGE_CASE_URLS,
        *(
            f"https://{''.join(random_host_and_path())}{rng.choice(['', '?q=/'])}"
            for _ in range(2000)
        ),
    ]
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("org", "/", None)]
    result_df = filter_urls(
        with_conflicting_columns(make_pages(urls)), rules(url_rules * 2 + invalid_rules)
    )
    rows = result_df.collect()

    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == [
        brute_force_classify_url(url, url_rules) for url in urls
    ]
    assert_columns_unchanged(rows)
    assert not re.search("Join|Exchange", get_physical_plan(result_df))


def test_bloom_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(100_000, numPartitions=2).withColumn(
        "key", fingerprint(col("id"))
    )
    members_df = universe_df.filter("id % 50 = 0").select("key")
    cascade = build_cascade(members_df, universe_df.select("key"), 100_000)

    assert len(cascade.levels) > 2
    assert sum(bits.nbytes for bits, _ in cascade.levels) < 3 * 2000
    assert values(
        universe_df.filter(cascade.lists(spark, array("key"))[0]), "id"
    ) == list(range(0, 100_000, 50))
    with pytest.raises(ValueError, match="exceed 100 bytes"):
        build_cascade(members_df, members_df, 100_000, max_bytes=100)


def test_filter_urls_handles_empty_inputs():
    assert filter_urls(make_pages([]), rules(URL_RULES)).isEmpty()
    assert values(
        filter_urls(make_pages(["http://a.net/"]), rules([]), "block"),
        "rule",
        "verdict",
    ) == [(None, "block")]
