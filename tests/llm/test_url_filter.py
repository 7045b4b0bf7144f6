import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from cohortlake.llm.bloom import MAX_BYTES, build_bloom_filter, might_contain
from cohortlake.llm.url_filter import canonical_url, apply_url_rules
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_tuples

RULE_COLUMNS = "host string, path string, verdict string"
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def make_urls_df(spark, urls):
    return create_df(spark, "url string", zip(urls))


def brute_force(url):
    parsed = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda letter: letter[0].lower(), parsed[1]), parsed[2])
        if parsed
        else ("", "")
    )
    host_rules = (rule for rule in RULES if f".{host}".endswith(f".{rule[0]}"))
    matches = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in host_rules
        if path.startswith(prefix)
    ]
    return (
        url,
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, "allow")),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(60_000).select("id", xxhash64("id").alias("hash"))
    is_positive = might_contain(
        build_bloom_filter(hashes_df.filter("id < 10000")),
        hashes_df.toArrow()["hash"].to_numpy(),
    )
    assert is_positive[:10_000].all() and np.mean(is_positive[10_000:]) < 0.003


@pytest.mark.parametrize("max_filter_bytes", [MAX_BYTES, 64])
def test_verdicts_match_brute_force_even_with_saturated_bloom_filter(
    spark, max_filter_bytes
):
    hosts = [
        "net",
        "a.b.Example.NET",
        "notexample.net",
        "example.com",
        "É.org",
        "example.net:80",
        "planet",
        "",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/1?x=/de/",
        "/EN/",
        "/de/#top",
        "/fr/é\n",
        "?q=/fr/",
        "/en/" + "x" * 100_000,
    ]
    urls = [None, "", "example.net/en/", "x?to=http://a.net/"]
    urls += [f"http://{host}{path}" for host, path in product(hosts, paths)]
    blocklist_df = make_urls_df(
        spark, (f"http://elsewhere.test/{i}" for i in range(2_000))
    )
    result_df = apply_url_rules(
        make_urls_df(spark, urls * 2),
        create_df(spark, RULE_COLUMNS, RULES * 2),
        blocklist_df,
        max_filter_bytes,
    )
    assert_rows_equal(result_df, map(brute_force, urls * 2))


def test_equivalent_urls_have_same_canonical_url(spark):
    equivalent_urls = [
        "http://x.test/a?b=1&c=2",
        "HTTPS://me@WWW.X.test.:443/a/?c=2&utm_source=z&b=1#top",
    ]
    canonical_df = make_urls_df(
        spark, [*equivalent_urls, "http://x.test:8080/A", "nonsense"]
    ).select(canonical_url("url"))
    assert collect_tuples(canonical_df) == [("x.test/a?b=1&c=2",)] * 2 + [
        ("x.test:8080/A",),
        (None,),
    ]


def test_rules_override_blocklist_and_ties_resolve_to_block(spark):
    rules = [
        ("A.test", None, "allow"),
        ("b.test", "/", "allow"),
        ("b.test", "/", "block"),
        (None, "/", "block"),
    ]
    blocklist_df = make_urls_df(
        spark, ["http://a.test/1", "http://www.c.test/1/", None]
    )
    pages_df = with_conflicting_columns(
        make_urls_df(spark, [None, *(f"http://{name}.test/1" for name in "abcd")])
    )
    result_df = apply_url_rules(
        pages_df,
        create_df(spark, RULE_COLUMNS, [*rules, ("d.test", "/", None)]),
        blocklist_df,
    )
    assert result_df.columns == pages_df.columns
    expected = [
        ("", None, "allow"),
        ("a.test", "a.test", "allow"),
        ("b.test", "b.test/", "block"),
    ]
    expected += [("c.test", None, "block"), ("d.test", None, "allow")]
    assert_rows_equal(
        result_df.filter("hits = 'mine' AND salt = 'mine'").select(
            "host", "rule", "verdict"
        ),
        expected,
    )


def test_empty_inputs(spark):
    empty_rules_df = create_df(spark, RULE_COLUMNS, [])
    assert collect_tuples(
        apply_url_rules(make_urls_df(spark, ["http://a.net/"]), empty_rules_df),
        "rule",
        "verdict",
    ) == [(None, "allow")]
    assert (
        apply_url_rules(
            make_urls_df(spark, []),
            create_df(spark, RULE_COLUMNS, RULES),
            make_urls_df(spark, []),
        ).count()
        == 0
    )
