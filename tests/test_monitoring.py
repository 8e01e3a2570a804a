"""Test stored metrics, score recalibration and root cause analysis of alerts."""

from datetime import date

import numpy as np
import pytest
from lendwright.monitoring.root_cause import SEGMENTING_FEATURES, explain_alerts
from lendwright.periods import SCORING_MONTHS
from lendwright.plans import monitoring, scoring
from lendwright.scoring.models import LINEAR, Input, Model
from tests.support import (
    JANUARY,
    assert_metrics_match,
    compute_expected_monthly_metrics,
    to_pandas,
)

JUNE, JULY = date(2024, 6, 1), date(2024, 7, 1)


def compute_expected_bank_metrics(
    sql, score_filter: str = "true"
) -> dict[tuple, tuple]:
    scores = sql(f"select * from store_scores where not outage and {score_filter}")
    return compute_expected_monthly_metrics(
        scores.to_pandas(), sql["gold_label_store"].to_pandas()
    )


def test_catchup_run_scores_and_monitors_all_scheduled_months(spark, data_dir, sql):
    metrics = compute_expected_bank_metrics(sql, "day(snapshot_date) = 1")
    expected = {
        key: values for key, values in metrics.items() if key[1] in SCORING_MONTHS
    }
    assert_metrics_match(scoring.monthly_catchup_run(spark, data_dir), expected)


def test_recalibration_converges(spark, data_dir, sql):
    pairs_by_model = dict(
        iter(sql["score_label_pairs"].to_pandas().groupby("model_name"))
    )
    fits = monitoring.score_recalibration(spark, data_dir).collect()
    assert {fit.model_name for fit in fits} == {
        name for name, pairs in pairs_by_model.items() if pairs.label.nunique() == 2
    }
    for fit in fits:
        labels = pairs_by_model[fit.model_name].label.to_numpy()
        clipped_scores = (
            pairs_by_model[fit.model_name]
            .model_predictions.to_numpy(float)
            .clip(0.000001, 0.999999)
        )
        raw_log_odds = np.log(clipped_scores / (1 - clipped_scores))
        calibrated_log_odds = fit.intercept + fit.slope * raw_log_odds
        losses = [
            np.logaddexp(0, (1 - 2 * labels) * log_odds).mean()
            for log_odds in (raw_log_odds, calibrated_log_odds)
        ]
        assert (
            fit.pair_count,
            fit.log_loss_before,
            fit.log_loss_after,
        ) == pytest.approx((len(labels), *losses))

        probabilities = 1 / (1 + np.exp(-calibrated_log_odds))
        inputs = np.stack([np.ones(len(labels)), raw_log_odds])
        gradient = inputs @ (probabilities - labels) + [0, fit.slope]
        hessian = inputs * probabilities * (1 - probabilities) @ inputs.T + np.diag(
            [0, 1]
        )
        assert np.abs(np.linalg.solve(hessian, gradient)).max() < 1e-4


def test_root_causes_cover_all_alerts_and_sum_to_total_change(spark, data_dir, sql):
    expected_alerts = {}
    for key, (_, _, f2_score, psi) in compute_expected_bank_metrics(sql).items():
        if psi >= 0.1:
            expected_alerts[*key, "stability"] = psi
        if f2_score is not None and f2_score < 0.7907:
            expected_alerts[*key, "quality"] = f2_score

    assert any(snapshot_date.day != 1 for _, snapshot_date, _ in expected_alerts)
    causes_by_alert = to_pandas(monitoring.drift_root_cause(spark, data_dir)).groupby(
        ["model_name", "snapshot_date", "alert"]
    )
    assert causes_by_alert.alert_value.first().to_dict() == pytest.approx(
        expected_alerts
    )
    for _, causes in causes_by_alert:
        features, segments = (
            causes[causes.cause_kind == "feature"],
            causes[causes.cause_kind == "segment"],
        )
        for breakdown in (
            features,
            *(segments[segments.feature == name] for name in SEGMENTING_FEATURES),
        ):
            np.testing.assert_allclose(
                breakdown.change, breakdown.contribution.sum(), rtol=1e-7, atol=1e-9
            )


def test_injected_drift_is_attributed_to_its_feature_and_segment(store, labels):
    inputs = (
        Input(0, "age", None, 35.0, 35.0, 10.0, 0.5),
        Input(1, "num_credit_card", None, 5.0, 5.0, 2.0, 0.5),
    )
    drift_condition = f"snapshot_date = '{JUNE}' and credit_mix = 'Standard'"
    drifted_df = store.selectExpr(
        "* except (age)", f"if({drift_condition}, 110, age) as age"
    )
    causes_df = explain_alerts(
        drifted_df, labels, [Model("line", LINEAR, JANUARY, 0.0, inputs)]
    )
    june_causes = to_pandas(
        causes_df.where(f"snapshot_date = '{JUNE}' and alert = 'stability'")
    )

    assert june_causes[june_causes.cause_kind == "feature"].feature.iloc[0] == "age"
    top_segment = june_causes[
        (june_causes.cause_kind == "segment") & (june_causes.feature == "credit_mix")
    ].iloc[0]
    assert top_segment.segment == "Standard"
    assert top_segment.share > 0.7
