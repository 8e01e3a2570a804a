from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendwright.llm.frames import lookup_join
from lendwright.llm.sieve import PAGE_WORDS, Sieve
from lendwright.operators.lineage import measure
from tests.support import get_executed_plan

KEY = "if(id % 97 = 0, null, struct(if(id % 3 = 0, 0, nullif(id % 500, 7)) as number, 'x' as name)) as key"


@pytest.mark.parametrize("how", ["inner", "left_semi", "left", "left_anti"])
@pytest.mark.parametrize("useful_keys", [0, 1000])
def test_large_lookup_join_matches_regular_join(
    spark, without_broadcasts, monkeypatch, how, useful_keys
):
    """Cover null keys, null key fields and duplicate keys on both sides, plus a hot key with a third of the rows."""
    monkeypatch.setattr("lendwright.llm.frames.USEFUL_KEYS", useful_keys)
    df = spark.range(3000).selectExpr("id % 2000 as own", KEY)
    lookup_df = spark.range(12).selectExpr(KEY, "array(id) as found")
    joined = lookup_join(df, lookup_df, ["key"], how)
    expected = df.join(lookup_df, ["key"], how)
    assert joined.dtypes == expected.dtypes
    assert Counter(map(str, joined.collect())) == Counter(map(str, expected.collect()))


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="how"):
        lookup_join(spark.range(1), spark.range(2), ["id"], "full")


def test_prefilter_keeps_all_matches_and_few_false_positives_without_shuffle(spark):
    prefilter = Sieve.of(measure(spark.range(0, 200_000, 10)), ["id"])
    int_keys = spark.range(200_000).selectExpr("int(id) as id")
    candidates = prefilter.passed(int_keys)
    assert candidates.filter("id % 10 = 0").count() == 20_000
    assert candidates.filter("id % 10 != 0").count() < 0.01 * 180_000
    assert candidates.count() + prefilter.held_back(int_keys).count() == 200_000
    assert "Exchange hashpartitioning" not in get_executed_plan(candidates)


def test_overloaded_prefilter_respects_size_limit_without_false_negatives(spark):
    keys = spark.range(50_000)
    prefilter = Sieve.of(measure(keys), ["id"], max_pages=2)
    assert prefilter.pages.agg(F.sum(F.size("_words"))).first()[0] == 2 * PAGE_WORDS
    assert prefilter.held_back(keys).isEmpty()


def test_prefilter_built_from_empty_table_rejects_all_rows(spark):
    assert Sieve.of(measure(spark.range(0)), ["id"]).passed(spark.range(1000)).isEmpty()
