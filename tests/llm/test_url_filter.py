"""All URLs are synthetic test data."""

from random import Random

import pytest
from pyspark.sql.functions import col, lit

from ordermill.llm import url_filter
from ordermill.llm.bloom import MAX_BITS, BloomCascade
from ordermill.llm.queries import URL_RULES
from ordermill.llm.url_filter import (
    MAX_SHAPES,
    MIN_BITS,
    build_keyword_blocklist,
    classify_urls,
)
from ordermill.sources.tables import create_small_dataframe
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, is_jvm_only_plan
from tests.support import rows_of


def run_url_filter(spark, urls, rules=URL_RULES, blocklist=(), max_bits=MAX_BITS):
    pages = create_small_dataframe(spark, [(url,) for url in urls], "url string")
    return classify_urls(
        pages.withColumns(
            dict.fromkeys(
                ("host", "path", "rule", "verdict", *CONFLICTING_COLUMN_NAMES), lit(1)
            )
        ),
        create_small_dataframe(
            spark, rules, "verdict string, host string, path string"
        ),
        create_small_dataframe(spark, blocklist, "host string, path string"),
        max_bits,
    ).select("url", "host", "path", "rule", "verdict")


@pytest.mark.parametrize("one_in", [1, 2, 500])
def test_bloom_cascade_is_exact_within_key_universe(spark, one_in):
    universe = spark.range(60_000).withColumn("key", col("id").cast("string"))
    is_member = col("id") % one_in == 0
    cascade = BloomCascade.of(universe.filter(is_member), universe.union(universe))
    assert universe.filter(cascade.contains(col("key")) != is_member).count() == 0
    assert (len(cascade.levels) > 1) == (one_in > 1)
    assert sum(64 * len(level.words) for level in cascade.levels) < 40 * 60_000 / one_in


def test_rejects_bloom_cascade_exceeding_max_bits(spark):
    keys = spark.range(1000).selectExpr("string(id) AS key")
    with pytest.raises(ValueError, match="1000 keys"):
        BloomCascade.of(keys, keys, max_bits=1000)


def test_parses_and_classifies_example_urls(spark):
    deep_subdomain = "a." * 50_000 + "bad.test"
    expected = [
        (
            "https://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://É.com/DE/", "É.com", "/DE/", None, "allow"),
        ("http://x.com:80/de/", "x.com:80", "/de/", None, "allow"),
        ("x?y=://com/de/\n://z", "com", "/de/\n://z", "com/de/", "block"),
        ("http://www.bad.com/fr/", "www.bad.com", "/fr/", "com/fr/", "allow"),
        ("http://www.bad.com", "www.bad.com", "", None, "block"),
        ("http://www.bad.com", "www.bad.com", "", None, "block"),
        ("http://half.test/ok", "half.test", "/ok", None, "allow"),
        ("http://half.test/no/1", "half.test", "/no/1", None, "block"),
        (f"http://{deep_subdomain}/", deep_subdomain, "/", None, "block"),
        *((url, "", "", None, "allow") for url in (None, "", "bad.com/de/", "://")),
    ]
    blocklist = [
        ("BAD.com", ""),
        ("bad.test", None),
        ("half.test", "/no/"),
        (None, "/"),
        ("", ""),
    ]
    rules = [
        *URL_RULES,
        ("maybe", "test", "/"),
        (None, "test", "/"),
        ("block", None, "/"),
    ]
    result = run_url_filter(spark, [url for url, *_ in expected], rules, blocklist)
    assert sorted(rows_of(result), key=str) == sorted(expected, key=str)
    assert is_jvm_only_plan(result)
    assert "Join" not in result._jdf.queryExecution().executedPlan().toString()


def test_large_rule_set_matches_brute_force(spark):
    rng = Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(150)
    ]
    expected = set()
    for host, path in (generate_host_and_path() for _ in range(3000)):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            default=None,
        )
        expected.add(
            (
                f"x://{host}{path}",
                host,
                path,
                best_rule and best_rule[1] + best_rule[2],
                best_rule[0] if best_rule else "allow",
            )
        )
    assert (
        set(rows_of(run_url_filter(spark, [url for url, *_ in expected], rules)))
        == expected
    )


@pytest.mark.parametrize(
    ("max_bits", "max_shapes"), [(2 * MIN_BITS, MAX_SHAPES), (MAX_BITS, 10)]
)
def test_splits_oversized_lists_across_cascades(
    spark, monkeypatch, max_bits, max_shapes
):
    monkeypatch.setattr(url_filter, "MAX_SHAPES", max_shapes)
    rules = [
        ("allow" if n % 2 else "block", "h0.test", "/" + "x" * n) for n in range(12)
    ]
    blocklist = [(f"h{n}.test", "") for n in range(0, 600, 2)]
    expected = [
        (f"x://{host}{path}", host, path, host + path, verdict)
        for verdict, host, path in rules
    ]
    expected += [
        (f"x://h{n}.test", f"h{n}.test", "", None, "allow" if n % 2 else "block")
        for n in range(600)
    ]
    expected.append((None, "", "", None, "allow"))

    result = run_url_filter(
        spark, [url for url, *_ in expected], rules, blocklist, max_bits
    )
    assert sorted(rows_of(result), key=str) == sorted(expected, key=str)
    assert result.inputFiles(), "the pages are stored between two cascades"
    assert is_jvm_only_plan(result)


def test_rejects_max_bits_below_minimum(spark):
    with pytest.raises(ValueError, match="at least"):
        run_url_filter(spark, [], max_bits=8)


def test_handles_empty_tables(spark):
    assert rows_of(run_url_filter(spark, [])) == []
    assert rows_of(run_url_filter(spark, ["x://a.org/"], rules=[])) == [
        ("x://a.org/", "a.org", "/", None, "allow")
    ]


def test_keyword_blocklist_matches_only_whole_words_in_host(spark):
    urls = [
        ("x://ADS-1.test/",),
        ("x://ads-1.test/a",),
        ("x://roads.test/ads",),
        (None,),
    ]
    assert rows_of(
        build_keyword_blocklist(
            create_small_dataframe(spark, urls, "url string"), ["ads"]
        )
    ) == [("ads-1.test", "")]
