"""Tests for the Bloom filter cascade against exact sets and URL rule matching against a linear scan."""

import random

import pytest
from pyspark.sql import functions as F

from lendwright.llm import plans, statements
from lendwright.llm.cascade import build_cascade
from lendwright.llm.url_filters import apply_url_rules
from lendwright.sources.schemas import small_frame
from tests.llm.texts import uses_python_execution, with_clashing_columns
from tests.support import assert_same_rows, get_executed_plan

RULES_SCHEMA = dict.fromkeys(("host", "path", "verdict"), "string")


def run_url_rules(spark, urls, rules=plans.URL_RULES, **options):
    pages = small_frame(
        spark, [(url, "old") for url in urls], {"url": "string", "host": "string"}
    )
    return apply_url_rules(
        with_clashing_columns(pages), small_frame(spark, rules, RULES_SCHEMA), **options
    )


def test_cascade_membership_is_exact_despite_first_level_false_positives(spark):
    universe = spark.range(60_000).selectExpr("string(id % 30000) as key")
    members = spark.range(0, 30_000, 30).selectExpr("string(id) as key")
    cascade = build_cascade(members, universe, bits_per_key=4)
    assert (
        universe.filter(cascade.levels[0].might_contain(F.col("key")))
        .distinct()
        .count()
        > 3000
    )
    assert (
        len(cascade.levels) > 3
        and max(len(level.words) for level in cascade.levels) <= 63
    )
    assert_same_rows(
        universe.filter(cascade.contains(F.col("key"))).distinct(), members
    )


@pytest.mark.parametrize("rules_per_pass", [1000, 25])
def test_longest_matching_rule_takes_precedence(spark, rules_per_pass):
    rng = random.Random(2)

    def make_host_and_path(max_parts: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_parts)))

    rules = [
        (*make_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    urls = ["https://" + "".join(make_host_and_path(5)) for _ in range(500)]
    rows = run_url_rules(
        spark, urls, rules, default="block", rules_per_pass=rules_per_pass
    ).collect()
    assert sorted(row.url for row in rows) == sorted(urls)
    for row in rows:
        matching_rules = [
            (len(host + path), len(host), verdict, host + path)
            for host, path, verdict in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.verdict, row.rule) == max(
            matching_rules, default=(0, 0, "block", None)
        )[2:]


def test_handles_edge_case_urls(spark):
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "HTTP://É.Example.ORG/es/A?x=://y#z": (
            "É.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://notexample.org/es/\n": ("notexample.org", "/es/\n", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "://"
        + "a." * 50_000
        + "com/de/": ("a." * 50_000 + "com", "/de/", "com/de/", "block"),
    }
    rows = run_url_rules(spark, [*expected, None]).collect()
    assert len(rows) == len(expected) + 1 and {
        (row.key, row.best, row.row) for row in rows
    } == {("key", "best", "row")}
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


def test_handles_empty_tables_and_edge_case_rules(spark):
    assert run_url_rules(spark, []).collect() == []
    assert run_url_rules(spark, ["http://a.org/"], []).select(
        "rule", "verdict"
    ).collect() == [(None, "allow")]
    rules = [
        (None, "/", "allow"),
        ("a.org", "/", None),
        ("ORG", None, "block"),
        ("org", None, "allow"),
    ]
    assert run_url_rules(spark, ["http://a.org/"], rules).select(
        "rule", "verdict"
    ).collect() == [("org", "block")]
    with pytest.raises(ValueError, match="verdicts must be"):
        run_url_rules(spark, [], [("org", "/", "deny")])


def test_plan_matches_reference_sql_without_joins_or_python_execution(
    spark, corpus_dir, corpus_sql
):
    verdicts = plans.url_verdicts(spark, corpus_dir)
    assert_same_rows(verdicts, corpus_sql(statements.URL_VERDICTS_SQL))
    assert not uses_python_execution(verdicts) and not {"Join", "Exchange"} & set(
        get_executed_plan(verdicts).split()
    )
