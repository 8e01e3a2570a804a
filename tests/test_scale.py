"""Tests for the physical plan properties needed to handle large or skewed data."""

import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lendwright.datamart.clickstream import Activity, build_customer_click_features
from lendwright.monitoring.outcomes import with_outcomes
from lendwright.operators import lineage
from lendwright.operators.joins import balanced_join, find_hot_keys, salted_join
from lendwright.operators.lineage import checkpoint, measure
from lendwright.periods import LEDGER_MONTHS, date_filter
from lendwright.plans.catalogue import PLANS
from lendwright.plans.inputs import LenderData
from lendwright.runtime import scratch_path, shared_folder
from lendwright.scoring.models import LINEAR
from lendwright.scoring.predict import score
from tests.support import JANUARY, assert_same_rows, get_executed_plan

# Lower the thresholds so Spark plans a few megabytes of data as it would terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def as_if_large(settings, monkeypatch):
    settings(LARGE_SCALE_CONF)
    monkeypatch.setattr(lineage, "BROADCAST_BYTES", 0)


@pytest.fixture
def skewed(spark, as_if_large):
    """Return a DataFrame in which one customer accounts for a third of the rows."""
    return spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 'shared', string(id)) as customer_id",
        "date'2023-01-01' as snapshot_date",
        "sha2(string(id), 256) as content",
        "0.5F as model_predictions",
    )


def get_max_partition_fraction(df) -> float:
    partition_sizes = (
        df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .to_pandas()
        .value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def test_hot_key_is_detected_and_salted(skewed, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    hot_keys = find_hot_keys(skewed, "customer_id")
    customers_df = skewed.select("customer_id").distinct()
    assert list(hot_keys) == ["shared"]
    assert (
        get_max_partition_fraction(
            salted_join(skewed, customers_df, "customer_id", hot_keys)
        )
        < 0.1
    )
    assert (
        get_max_partition_fraction(
            balanced_join(skewed, customers_df, ["customer_id"], traffic=skewed)
        )
        < 0.1
    )


def test_duplicate_labels_in_single_partition_are_redistributed(skewed, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    labels_df = skewed.select("customer_id").coalesce(1)
    assert (
        get_max_partition_fraction(
            balanced_join(
                labels_df.distinct().repartition(4), labels_df, ["customer_id"]
            )
        )
        < 0.1
    )


@pytest.mark.parametrize("hot_side", [0, 1])
def test_hot_key_is_split_on_either_side_of_outer_join(spark, skewed, hot_side):
    small_df = spark.range(1000).selectExpr(
        "if(id = 0, 'shared', string(id)) as customer_id", "id"
    )
    join_inputs = (small_df, skewed) if hot_side else (skewed, small_df)
    assert (
        get_max_partition_fraction(balanced_join(*join_inputs, ["customer_id"], "full"))
        < 0.1
    )


@pytest.mark.parametrize("how", ["inner", "full"])
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_high_fanout_join_is_split_across_partitions(
    spark, settings, how, broadcast_limit
):
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        }
    )
    left, right = (
        spark.range(-size, 9000, 1, 1).selectExpr("greatest(id, -1) as key")
        for size in (1000, 5000)
    )
    partition_sizes = (
        balanced_join(left, right, ["key"], how)
        .groupBy(F.spark_partition_id())
        .count()
        .toArrow()["count"]
    )
    assert (
        sum(partition_sizes.to_pylist()) == 5_009_000
        and max(partition_sizes.to_pylist()) < 0.2 * 5_000_000
    )


def test_outer_join_without_hot_keys_scans_and_shuffles_each_side_once(
    data, as_if_large
):
    plan = get_executed_plan(data.application_keys)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 2)


def test_clicks_without_hot_keys_are_shuffled_once(data, as_if_large):
    [hot_key] = find_hot_keys(data.clickstream, "customer_id")
    unskewed_activity = Activity(
        data.clickstream.where(F.col("customer_id") != hot_key), raw=True
    )
    assert (
        get_executed_plan(
            build_customer_click_features(unskewed_activity, data.loans)
        ).count("Exchange")
        == 2
    )


def test_hot_key_is_split_when_joining_scores_to_aggregated_labels(skewed):
    labels_df = skewed.selectExpr(
        "customer_id", "add_months(snapshot_date, 6) as snapshot_date", "1 as label"
    )
    assert get_max_partition_fraction(with_outcomes(skewed, labels_df)) < 0.1


def test_labels_use_predicate_pushdown_and_column_pruning(data, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(data.labels)
    assert re.search(r"PushedFilters: \[.*In\(snapshot_date", plan)
    assert "paid_amt" not in plan and "Exchange" not in plan


def test_scoring_one_month_prunes_partitions_and_avoids_shuffle(mart, data, store):
    mart["gold_feature_store"].replace(store)
    month_df = mart["gold_feature_store"].read().where(date_filter([JANUARY]))
    plan = get_executed_plan(score(month_df, data.models))
    assert re.search(r"PartitionFilters: \[[^]]*2023-01-01", plan)
    assert plan.count("EvalPython") == 1 and "Exchange" not in plan
    assert "Python" not in get_executed_plan(
        score(month_df, [model for model in data.models if model.model_kind == LINEAR])
    )


def test_feature_store_avoids_broadcast_single_partition_and_python_udfs(
    spark, data_dir, sql, as_if_large
):
    feature_store_df = LenderData(spark, data_dir).store
    plan = get_executed_plan(feature_store_df)
    assert "_salt" in plan and not re.search(
        "Broadcast|Cartesian|SinglePartition|Python", plan
    )
    assert_same_rows(feature_store_df, sql["gold_feature_store"])


@pytest.mark.parametrize(
    "name",
    [
        "loan_click_features",
        "ledger_upsert",
        "score_label_pairs",
        "monitor_monthly_metrics",
        "category_drift",
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, data_dir, sql, as_if_large, name
):
    assert_same_rows(PLANS[name](spark, data_dir), sql[name])


def test_task_retries_preserve_rows_and_counts(spark, mart, labels):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    flaky_df = labels.mapInArrow(fail_at_end_of_first_attempt, labels.schema)
    row_counts = mart["gold_label_store"].replace_months(
        flaky_df, LEDGER_MONTHS, clustered=True
    )
    assert_same_rows(mart["gold_label_store"].read(), labels)
    measured = measure(flaky_df)
    assert_same_rows(measured.rows, labels)
    assert sum(row_counts.values()) == measured["row_count"] == labels.count()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_path(spark, "rows").startswith(checkpoint_dir)
    assert (
        checkpoint_dir
        in checkpoint(spark.range(3))._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
