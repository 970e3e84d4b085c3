import random
import re

import pytest
from pyspark.sql.functions import array, col

from fleetgauge.llm import bloom_cascade, url_filter
from fleetgauge.llm.bloom_cascade import BloomCascade, hashed
from fleetgauge.llm.queries import URL_RULES
from fleetgauge.llm.url_filter import classify_urls
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, collect_rows

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "host string, path string, verdict string"


def test_cascade_is_exact_on_its_universe_despite_per_level_false_positives(spark):
    universe = spark.range(10_000, numPartitions=2).select(
        "id", hashed(col("id")).alias("key")
    )
    cascade = BloomCascade.build(
        universe.filter("id % 25 = 0").select("key"), universe.select("key"), 10_000
    )
    assert len(cascade.levels) > 2
    assert cascade.nbytes < 2 * 400
    members = universe.filter(cascade.contains(array("key"))[0])
    assert collect_rows(members, "id") == [
        (member_id,) for member_id in range(0, 10_000, 25)
    ]


def test_rejects_cascade_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "MAX_BYTES", 16)
    keys = spark.range(100).select(hashed(col("id")).alias("key"))
    with pytest.raises(ValueError, match="would exceed"):
        BloomCascade.build(keys, keys, 100)


def test_classifies_example_urls_without_join_or_shuffle(spark):
    long_host = "a." * 20_000 + "org"
    cases = [
        (
            "HTTP://Blog.EXAMPLE.org/es/1?x#y",
            "blog.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("https://example.org?/es/", "example.org", "", None, "allow"),
        ("x://com/de/\n://org/", "com", "/de/\n://org/", "com/de/", "block"),
        ("https://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        (f"https://{long_host}/", long_host, "/", "org/", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [(None, cases[0]), (0, cases[0]), *enumerate(cases)]
    pages = with_conflicting_columns(
        make_df(
            spark,
            [(page_id, url) for page_id, (url, *_) in cases_with_ids],
            PAGE_SCHEMA,
        )
    )
    classified_df = classify_urls(pages, make_df(spark, URL_RULES, RULE_SCHEMA))
    assert collect_rows(classified_df) == [
        (page_id, *expected) for page_id, (_, *expected) in cases_with_ids
    ]
    assert not re.search(
        "Join|Exchange", classified_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("keys_per_cascade", [bloom_cascade.KEYS_PER_CASCADE, 30])
def test_overlapping_rules_match_brute_force(spark, monkeypatch, keys_per_cascade):
    monkeypatch.setattr(url_filter, "KEYS_PER_CASCADE", keys_per_cascade)
    rng = random.Random(1)

    def generate_host_and_path():
        return (
            ".".join(rng.choices("abc", k=rng.randrange(1, 5))),
            "/ab/ba/a"[: rng.randrange(9)],
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(80)
    ]
    url_parts = [generate_host_and_path() for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append(
            (page_id, *max(matching_rules, default=(0, 0, "block", None))[2:])
        )
    pages = make_df(
        spark,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(url_parts)
        ],
        PAGE_SCHEMA,
    )
    classified_df = classify_urls(
        pages, make_df(spark, rules, RULE_SCHEMA), default="block"
    )
    assert collect_rows(classified_df, "page_id", "verdict", "rule") == expected


@pytest.mark.parametrize(
    "rule", [(None, "/", "allow"), ("a", "b", "allow"), ("a", "/", "maybe")]
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(ValueError, match="each rule"):
        classify_urls(
            make_df(spark, [], PAGE_SCHEMA), make_df(spark, [rule], RULE_SCHEMA)
        )


def test_empty_rules_and_empty_input(spark):
    no_rules_df = classify_urls(
        make_df(spark, [(1, "http://a/b")], PAGE_SCHEMA),
        make_df(spark, [], RULE_SCHEMA),
    )
    assert collect_rows(no_rules_df) == [(1, "a", "/b", None, "allow")]
    assert (
        classify_urls(
            make_df(spark, [], PAGE_SCHEMA), make_df(spark, URL_RULES, RULE_SCHEMA)
        ).count()
        == 0
    )
