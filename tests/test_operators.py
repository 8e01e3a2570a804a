"""Compare distributed operators with brute-force results on clustered, tied and extreme values."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lendwright.operators import blocks, joins, lineage, quantiles
from lendwright.operators.blocks import Blocks
from lendwright.operators.correlation import pairwise_correlations
from lendwright.operators.joins import balanced_join, salted_join
from lendwright.operators.ranking import (
    approximate_roc_auc,
    roc_auc,
    cumulative_score_counts,
)
from tests.support import (
    assert_same_rows,
    compute_pairwise_auc,
    get_executed_plan,
    to_pandas,
)


@pytest.fixture(scope="module")
def groups() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    values_by_group = {
        "spread": rng.normal(size=900),
        "crowded": 0.5 + rng.random(700) * 1e-5,
        "neighbours": 1 + np.finfo(float).eps * rng.integers(0, 40, 300),
        "tied": rng.choice([-1.0, -0.0, 0.0, 2.0], 500),
        "extreme": rng.choice([-1, 1], 200) * 10.0 ** rng.integers(-37, 38, 200),
        "constant": np.full(50, 0.3),
        "single": np.array([4.0]),
    }
    pdf = pd.concat(
        pd.DataFrame({"name": name, "value": values})
        for name, values in values_by_group.items()
    ).reset_index(drop=True)
    pdf["bad"] = (
        rng.random(len(pdf)) < pdf.groupby("name").value.rank(pct=True)
    ).astype(int)
    return pdf.assign(good=1 - pdf.bad)


def to_partitioned_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(5)


@pytest.mark.parametrize("sortable_rows", [quantiles.SORTABLE_ROWS, 10])
def test_quantiles_are_exact(spark, groups, monkeypatch, sortable_rows):
    monkeypatch.setattr(quantiles, "SORTABLE_ROWS", sortable_rows)
    methods = {
        "linear": quantiles.interpolated_quantiles,
        "inverted_cdf": quantiles.discrete_quantiles,
    }
    for method, quantile_fn in methods.items():
        actual = {
            row.name: row.quantiles
            for row in quantile_fn(
                to_partitioned_df(spark, groups), ["name"], range(9), 8
            ).collect()
        }
        for name, group in groups.groupby("name"):
            expected = np.quantile(group.value, np.arange(9) / 8, method=method)
            np.testing.assert_allclose(
                actual[name], expected, rtol=1e-14 if method == "linear" else 0
            )


@pytest.mark.parametrize("kind", ["float32", "float64"])
def test_auc_is_exact(spark, groups, kind):
    groups = groups.astype({"value": kind})
    actual = dict(
        roc_auc(to_partitioned_df(spark, groups), ["name"], "value")
        .select("name", "roc_auc")
        .collect()
    )
    expected = {
        name: compute_pairwise_auc(group.value, group.bad)
        for name, group in groups.groupby("name")
    }
    assert actual == pytest.approx(expected, abs=1e-12)
    assert actual["single"] is None and actual["constant"] == 0.5


def test_approximate_auc_stays_within_error_bound_for_clustered_scores(spark, groups):
    groups = groups.astype({"value": "float32"})
    estimates_df = approximate_roc_auc(
        to_partitioned_df(spark, groups), ["name"], "value", 0.005
    )
    expected = {
        name: compute_pairwise_auc(group.value, group.bad)
        for name, group in groups.groupby("name")
    }
    assert dict(estimates_df.select("name", "roc_auc").collect()) == pytest.approx(
        expected, abs=0.005
    )


def test_cumulative_counts_carry_across_score_buckets(spark, groups):
    groups = groups.astype({"value": "float32"})
    actual = to_pandas(
        cumulative_score_counts(to_partitioned_df(spark, groups), ["name"], "value")
    )
    for name, group in groups.groupby("name"):
        counts = actual[actual.name == name]
        assert sorted(counts.value) == sorted(set(group.value))
        assert list(counts.bad_above) == [
            group.bad[group.value > value].sum() for value in counts.value
        ]
        assert set(counts.good_total) == {group.good.sum()}


@pytest.mark.parametrize("how", ["full", "left", "inner"])
@pytest.mark.parametrize(
    "min_hot_rows", [joins.MIN_HOT_ROWS, 0], ids=["plain", "salted"]
)
def test_balanced_join_matches_regular_join(spark, monkeypatch, how, min_hot_rows):
    """Key 5 is hot on both sides, 6 has many left rows but few matches, and -1 and -2 are unmatched."""
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", min_hot_rows)
    left = spark.range(400).selectExpr(
        "case when id < 40 then id % 10 when id < 50 then 5 when id < 150 then 6 end"
    )
    right = spark.range(300).selectExpr(
        "case when id < 30 then 5 + id % 12 when id < 60 then 5 else -2 end as key"
    )
    left = (
        left.toDF("key")
        .fillna(-1)
        .selectExpr("*", "monotonically_increasing_id() as a")
    )
    joined_df = balanced_join(left, right.selectExpr("*", "key as b"), ["key"], how)
    assert_same_rows(
        joined_df, left.join(right.selectExpr("*", "key as b"), "key", how)
    )
    assert ("_salt" in get_executed_plan(joined_df)) == (min_hot_rows == 0)


def test_salted_join_matches_regular_join(spark):
    facts_df = spark.range(300).selectExpr(
        "if(id % 3 = 0, 1, nullif(id % 20, 2)) as key", "id as a"
    )
    lookup_df = spark.range(30).selectExpr("id % 15 as key", "id as b")
    salted_df = salted_join(facts_df, lookup_df, "key", {1: 7, 3: 4, 19: 3})
    assert_same_rows(salted_df, facts_df.join(lookup_df, "key").where("key in (1, 3)"))


@pytest.mark.parametrize("partitions", [1, 4, 8])
def test_correlations_use_pairwise_complete_rows_and_preserve_precision(
    spark, partitions
):
    rng = np.random.default_rng(2)
    base = rng.normal(size=12_000)
    pdf = pd.DataFrame(
        {
            "a": base,
            "far": 1e9 + base + rng.normal(size=12_000),
            "flat": 0.1,
            "none": np.nan,
        }
    )
    pdf["gaps"] = np.where(base > 0, base**2, np.nan)
    pdf["flat_with_gaps"] = np.where(base > 0, 0.7, base)

    expected = (pdf - pdf.mean()).corr()
    actual = pairwise_correlations(
        to_partitioned_df(spark, pdf).repartition(partitions), list(pdf)
    )
    for col_a, col_b, pair_count, correlation in actual.collect():
        complete_rows = pdf[[col_a, col_b]].dropna()
        assert pair_count == len(complete_rows)
        assert correlation == (
            pytest.approx(expected[col_a][col_b], abs=1e-8)
            if complete_rows.nunique().min() > 1
            else None
        )


def test_tree_aggregation_of_updated_blocks_survives_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    monkeypatch.setattr(blocks, "CHANGES_PER_CHECKPOINT", 2)
    packed = Blocks.pack(
        spark.range(1000, numPartitions=7), lambda batch: {"id": batch["id"].to_numpy()}
    )
    with packed.cached() as cached:
        for num_updates in range(1, 4):
            cached.change(lambda block: {"id": block["id"] + 1})
            assert cached.total(
                lambda block: [block["id"].sum(), len(block["id"])]
            ) == [499_500 + 1000 * num_updates, 1000]
            [persisted_rdd] = spark.sparkContext._jsc.getPersistentRDDs().values()
            persisted_rdd.unpersist()


@pytest.mark.parametrize(("limit", "broadcast"), [(80, True), (79, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, settings, monkeypatch, limit, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(lineage, "BROADCAST_BYTES", limit)
    joined_df = spark.range(100).join(lineage.broadcast_if_small(spark.range(10)), "id")
    assert ("Broadcast" in get_executed_plan(joined_df)) == broadcast


def test_lookup_with_many_narrow_rows_is_not_broadcast(spark):
    assert not lineage.measure(spark.range(1_000_000)).is_small


def test_cached_blocks_use_deserialized_storage_level(spark):
    packed = Blocks.pack(spark.range(10), lambda batch: {"id": batch["id"].to_numpy()})
    with packed.cached() as cached:
        for _ in range(2):
            assert cached.total(lambda block: [block["id"].sum()]) == [45]
            [persisted_rdd] = spark.sparkContext._jsc.getPersistentRDDs().values()
            assert (
                persisted_rdd.getStorageLevel().deserialized()
                and persisted_rdd.getStorageLevel().useDisk()
            )
            cached.change(dict)
