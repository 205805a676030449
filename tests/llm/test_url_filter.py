"""Test the URL filter's range join against brute-force rule matching."""

import random

import duckdb
import pytest
from pyspark.errors import SparkRuntimeException

from loadsweep.llm import queries, url_filter
from tests.builders import make_df
from tests.llm.corpus import preserves_conflicting_columns, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples


def apply_url_rules(spark, urls, rules, **options):
    df = with_conflicting_columns(
        make_df(spark, "n int, url string, verdict int", list(enumerate(urls)))
    )
    return url_filter.classify_urls(
        df, url_filter.create_rules_table(spark, rules), **options
    )


def test_nested_rules_across_many_ranges_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host_path():
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("ab/.é", k=5)))[: rng.randint(0, 6)]

    rules = {generate_host_path(): rng.choice(["allow", "block"]) for _ in range(300)}
    host_paths = [generate_host_path() for _ in range(1500)]

    def find_longest_match(host, path):
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        longest = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        return ("".join(longest), rules[longest]) if longest else (None, "block")

    urls = [f"http://{host}{path}" for host, path in host_paths]
    verdicts = apply_url_rules(
        spark,
        urls,
        [(verdict, *rule) for rule, verdict in rules.items()],
        default="block",
    )
    assert collect_tuples(verdicts, "n", "rule", "verdict") == [
        (n, *find_longest_match(*pair)) for n, pair in enumerate(host_paths)
    ]


def test_parses_and_classifies_edge_case_urls(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.ORG/es/A?q=/en/#x",
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        ("http://Äexample.org/es/", "Äexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        (
            "x?u=http://a.com/de/\n://b.org/",
            "a.com",
            "/de/\n://b.org/",
            "com/de/",
            "block",
        ),
        *[
            (
                "://example.org/en/12",
                "example.org",
                "/en/12",
                "example.org/en/1",
                "block",
            )
        ]
        * 2,
        (
            f"http://{'a.' * 50_000}com/de/",
            f"{'a.' * 50_000}com",
            "/de/",
            "com/de/",
            "block",
        ),
    ]
    verdicts = apply_url_rules(spark, [url for url, *_ in cases], queries.URL_RULES)
    assert collect_tuples(verdicts, "n", "url", "host", "path", "rule", "verdict") == [
        (n, *c) for n, c in enumerate(cases)
    ]
    assert preserves_conflicting_columns(verdicts)


def test_handles_edge_case_rules_and_empty_inputs(spark):
    rules = [
        ("allow", "A.org", None),
        ("block", "a.org", ""),
        ("block", None, "/"),
        (None, "org", "/long/path"),
    ]
    assert collect_tuples(
        apply_url_rules(spark, ["x://a.org/long/path"], rules), "rule", "verdict"
    ) == [("a.org", "block")]
    assert collect_tuples(
        apply_url_rules(spark, ["x://a.org/"], []), "rule", "verdict"
    ) == [(None, "allow")]
    assert apply_url_rules(spark, [], rules).isEmpty()
    with pytest.raises(SparkRuntimeException, match="allow or block"):
        apply_url_rules(spark, ["x://a.org/"], [("deny", "org", "/")])


def test_url_verdicts_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.URL_VERDICTS_SQL).to_arrow_table()
    assert_same_rows(queries.url_verdicts(spark, data_dir), expected)
