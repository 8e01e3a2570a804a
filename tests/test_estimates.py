"""Test that approximate plans stay within their stated error bounds of the exact results."""

import math

import numpy as np
import pytest

from lendwright.datamart.audits import estimate_active_customers, find_heavy_hitters
from lendwright.periods import SCORE_REFERENCE
from lendwright.plans import audits, monitoring
from tests.support import (
    compute_pairwise_auc,
    compute_bin_counts,
    filter_by_period,
    to_pandas,
    compute_psi_terms,
)


def assert_rank_within_tolerance(values, estimate: float, quantile: float) -> None:
    ranks = 1 + np.flatnonzero(np.sort(values) == estimate)
    assert np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1


def test_approx_outlier_fences(spark, data_dir, sql):
    counts = sql["financial_counts"].to_pandas()
    fences = audits.approx_outlier_fences(spark, data_dir).collect()
    assert len(fences) == 6
    for fence in fences:
        values = counts.value[counts.column_name == fence.column_name]
        assert_rank_within_tolerance(values, fence.q1, 0.25)
        assert_rank_within_tolerance(values, fence.q3, 0.75)
        assert fence.upper_fence == fence.q3 + 1.5 * (fence.q3 - fence.q1)
        assert (fence.value_count, fence.outliers) == (
            len(values),
            (values > fence.upper_fence).sum(),
        )


def test_approx_feature_quantiles(spark, data_dir, store):
    features = to_pandas(store)
    quantiles = monitoring.approx_feature_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 260
    for row in quantiles:
        values = features[row.feature].dropna().astype(float)
        assert row.value_count == len(values)
        assert_rank_within_tolerance(
            values, row.quantile_value, row.percent_level / 100
        )


def test_approx_psi_bins(spark, data_dir, sql):
    scores = (
        sql["model_scores"].to_pandas().dropna().astype({"model_predictions": float})
    )
    bins = to_pandas(monitoring.approx_psi_bins(spark, data_dir)).sort_values("bin_no")
    assert set(bins.model_name) == set(sql["psi_bins"]["model_name"].to_pylist())
    for (name, snapshot_date), month_bins in bins.groupby(
        ["model_name", "snapshot_date"]
    ):
        model_scores = scores[scores.model_name == name]
        reference = np.sort(
            filter_by_period(SCORE_REFERENCE, model_scores).model_predictions
        )
        edges = np.array([*month_bins.lower_edge, month_bins.upper_edge.iloc[-1]])
        rank_tolerance = 0.001 * len(reference) + 2
        assert (edges[0], edges[-1]) == (reference[0], reference[-1])
        for rank in (len(reference) - 1) * np.arange(1, 10) / 10:
            nearby_scores = reference[
                max(math.floor(rank - rank_tolerance), 0) : math.ceil(
                    rank + rank_tolerance
                )
                + 1
            ]
            assert ((edges >= nearby_scores[0]) & (edges <= nearby_scores[-1])).any()
        counts = compute_bin_counts(
            model_scores.model_predictions[model_scores.snapshot_date == snapshot_date],
            edges,
        ), compute_bin_counts(reference, edges)
        np.testing.assert_array_equal(
            (month_bins.month_rows, month_bins.reference_rows), counts
        )
        np.testing.assert_allclose(
            month_bins.psi_term, compute_psi_terms(*counts), atol=1e-12
        )


def test_approx_monthly_auc(spark, data_dir, sql):
    monthly_pairs = (
        sql["score_label_pairs"].to_pandas().groupby(["model_name", "snapshot_date"])
    )
    estimates = {
        row[:2]: row[2:]
        for row in monitoring.approx_monthly_auc(spark, data_dir).collect()
    }
    assert len(estimates) == len(monthly_pairs)
    for key, pairs in monthly_pairs:
        auc = compute_pairwise_auc(pairs.model_predictions, pairs.label)
        assert estimates[key] == (
            len(pairs),
            pairs.label.sum(),
            pytest.approx(auc, abs=0.005),
        )


def test_active_customer_estimates_handle_missing_months(spark):
    clicks_df = spark.range(300_000).selectExpr(
        "if(id % 50 = 0, null, string(id % 170003)) as customer_id",
        "add_months(date'2023-01-15', array(0, 1, 2, 4, 9)[int(id % 5)]) as snapshot_date",
    )
    activity = to_pandas(
        clicks_df.dropna().selectExpr("customer_id", "month(snapshot_date) as month")
    )
    estimates = estimate_active_customers(clicks_df).collect()
    assert len(estimates) == 5
    for row in estimates:
        month = row.month_start.month
        assert row.row_count == (activity.month == month).sum()
        exact_counts = [
            activity.customer_id[activity.month.between(start, month)].nunique()
            for start in (month, month - 2, 0)
        ]
        assert list(row[2:]) == pytest.approx(exact_counts, rel=0.03)


def test_finds_heavy_hitters_in_skewed_data(spark):
    customer_id_expr = "case id % 3 when 0 then 'shared' when 1 then null else if(id < 3000, 'busy', string(id)) end"
    clicks_df = spark.range(120_000, numPartitions=7).selectExpr(
        f"{customer_id_expr} as customer_id"
    )
    assert sorted(find_heavy_hitters(clicks_df).collect()) == [
        ("busy", 1000, 80_000),
        ("shared", 40_000, 80_000),
    ]


def test_customer_estimates_cover_full_raw_clickstream(spark, data_dir, sql):
    activity = sql(
        "select customer_id, date_trunc('month', snapshot_date)::date as month from clickstream"
    )
    activity = activity.to_pandas().dropna()
    estimates = audits.approx_active_customers(spark, data_dir).collect()
    assert {
        row.month_start: row.row_count for row in estimates
    } == activity.month.value_counts().to_dict()
    assert max(estimates).total_customers == pytest.approx(
        activity.customer_id.nunique(), rel=0.03
    )

    row_counts = activity.customer_id.value_counts()
    [heavy_hitter] = audits.approx_heavy_customers(spark, data_dir).collect()
    assert heavy_hitter == (
        row_counts.idxmax(),
        pytest.approx(row_counts.max(), abs=0.005 * len(activity)),
        len(activity),
    )
