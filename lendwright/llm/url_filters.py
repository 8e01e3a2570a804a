"""Allow or block pages by URL host and path, without joining the pages to the rules."""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.llm.cascade import build_cascade
from lendwright.llm.frames import let, unwrap_with_results
from lendwright.operators.lineage import (
    MeasuredCheckpoint,
    measure,
    materialize_as_parquet,
)

VERDICTS = ("allow", "block")
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# One cascade is serialized with every task. At this rule count, its first level is 2 MB.
RULES_PER_PASS = 1_000_000


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the best matching ``rule``, and the ``verdict``.

    Rules have a ``host``, a ``path`` and a ``verdict``. A rule matches URLs on its host or a subdomain
    by path prefix; a null path matches all paths. The longest rule takes precedence, with ties going
    to the longer host, then to 'block'. If no rule matches, ``rule`` is null and the verdict is
    ``default``. A URL that is null or lacks '://' has an empty host and path. Rules without a
    host or a verdict are ignored, and an unknown verdict raises ``ValueError``.

    A Bloom filter cascade is built over all candidate rule keys of the pages, so it has no false
    positives for them. Rule sets larger than ``rules_per_pass`` are applied in multiple passes.
    """
    rule_keys = _build_rule_keys(rules)
    if rule_keys["misnamed"] or default not in VERDICTS:
        raise ValueError(f"verdicts must be one of {VERDICTS}")
    url = F.coalesce("url", F.lit(""))
    result = pages.select(
        F.struct("*").alias("row"),
        _ascii_lower(F.regexp_extract(url, HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH, 2).alias("path"),
        F.when(F.lit(False), _rule_struct(F.lit(""), F.lit(""), F.lit(""))).alias(
            "best"
        ),
    )
    n_passes = math.ceil(rule_keys["row_count"] / rules_per_pass)
    for pass_index in range(n_passes):
        result = materialize_as_parquet(result, "judged-urls") if pass_index else result
        candidates = _candidate_rules(rule_keys["depths"], rule_keys["lengths"])
        rule_batch = rule_keys.rows.filter(
            F.pmod(F.hash("key"), F.lit(n_passes)) == pass_index
        )
        cascade = build_cascade(
            rule_batch, result.select(F.explode(candidates["key"]).alias("key"))
        )
        matching_rules = F.filter(
            candidates, lambda candidate: cascade.contains(candidate["key"])
        )
        result = result.withColumn(
            "best", F.greatest("best", F.array_max(matching_rules))
        )
    verdict = F.coalesce("best.verdict", F.lit(default))
    return unwrap_with_results(
        result,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("best.rule"),
        verdict=verdict,
    )


def _build_rule_keys(rules: DataFrame) -> MeasuredCheckpoint:
    """Build the rule keys and measure the distinct host depths (label counts), path lengths and invalid verdicts."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    keys = rules.filter("host != '' and verdict is not null").select(
        _rule_struct(host, path, F.col("verdict"))["key"].alias("key"),
        F.size(F.split(host, r"\.")).alias("depth"),
        F.length(path).alias("length"),
        F.col("verdict").isin(*VERDICTS).alias("is_known"),
    )
    return measure(
        keys,
        depths="collect_set(depth)",
        lengths="collect_set(length)",
        misnamed="count_if(not is_known)",
    )


def _candidate_rules(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Enumerate a page's candidate rules: every host suffix, path prefix and verdict combination of the given sizes."""

    def build_page_rules(page: Column) -> Column:
        hosts = F.array_distinct(
            F.array(
                *(F.substring_index(page["host"], ".", -depth) for depth in host_depths)
            )
        )
        paths = F.array_distinct(
            F.transform(
                F.lit(path_lengths), lambda length: F.left(page["path"], length)
            )
        )

        def build_host_rules(host: Column) -> Column:
            rules = F.transform(
                paths,
                lambda path: F.array(
                    *(_rule_struct(host, path, F.lit(v)) for v in VERDICTS)
                ),
            )
            return F.flatten(rules)

        return F.flatten(F.transform(hosts, build_host_rules))

    return let(F.struct("host", "path"), build_page_rules)


def _rule_struct(host: Column, path: Column, verdict: Column) -> Column:
    """Build a rule struct that sorts by precedence."""
    rule = F.concat(host, path)
    return F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        verdict.alias("verdict"),
        rule.alias("rule"),
        F.concat_ws("#", host, path, verdict).alias("key"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
