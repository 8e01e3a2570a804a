"""Tests for the model bank, predictions and prediction explanations."""

from dataclasses import replace

import numpy as np
import pytest
from lendwright.scoring.bank import ModelBank, read_models
from lendwright.scoring.explanations import get_model_features, score_with_effects
from lendwright.scoring.models import LINEAR, TREES, Input, Model, Node
from lendwright.scoring.predict import score
from lendwright.sources.schemas import MODEL_BANK
from tests.support import JANUARY, frame, to_pandas

APPLICANT_SCHEMA = {"snapshot_date": "date", "age": "int"}


def predict_log_odds_by_age(spark, model: Model, ages) -> list[float]:
    applicants_df = frame(spark, APPLICANT_SCHEMA, [{"age": age} for age in ages])
    probabilities = np.array(
        [row.model_predictions for row in score(applicants_df, [model], []).collect()]
    )
    return list(np.log(probabilities / (1 - probabilities)))


def test_tree_takes_yes_branch_only_strictly_below_threshold(spark):
    nodes = (
        Node(0, 0, 4, 1.0, 1, 2, 3),
        Node(0, 1, leaf=-1.0),
        Node(0, 2, leaf=1.0),
        Node(0, 3, leaf=2.0),
    )
    model = Model(
        "stump",
        TREES,
        JANUARY,
        0.5,
        (Input(4, "age", center=30.0, spread=10.0),),
        nodes,
    )
    assert predict_log_odds_by_age(spark, model, [39, 40, None]) == pytest.approx(
        [-0.5, 1.5, 2.5], abs=1e-5
    )


def test_linear_model_imputes_or_skips_missing_values(spark):
    inputs = (
        Input(0, "age", None, 50.0, 30.0, 10.0, 1.0),
        Input(1, "age", None, None, 0.0, 100.0, -1.0),
    )
    model = Model("line", LINEAR, JANUARY, 0.0, inputs)
    assert predict_log_odds_by_age(spark, model, [40, None]) == pytest.approx(
        [0.6, 2.0], abs=1e-5
    )


@pytest.mark.parametrize("kind", [TREES, LINEAR])
def test_model_without_inputs_predicts_intercept(spark, kind):
    assert predict_log_odds_by_age(
        spark, Model("prior", kind, JANUARY, -1.0, ()), [40, None]
    ) == pytest.approx([-1, -1])


def test_feature_contributions_sum_to_log_odds_minus_constant(data, store):
    for model in data.models:
        explained_df = score_with_effects(store, model, [], get_model_features([model]))
        pdf = to_pandas(explained_df.where("model_predictions between 0.01 and 0.99"))
        log_odds = np.log(pdf.model_predictions / (1 - pdf.model_predictions))
        assert np.ptp(log_odds - np.stack(pdf.effects).sum(axis=1)) < 1e-4


def test_model_bank_round_trips_saved_models(mart, data):
    bank = ModelBank(mart)
    assert not bank.holds(data.models[0].model_name)
    bank.save(*data.models)
    updated_model = replace(data.models[0], intercept=9.0)
    bank.save(updated_model)
    assert bank.load() == [updated_model, *data.models[1:]]
    with pytest.raises(LookupError, match="no model named absent"):
        bank.load("absent")


def test_model_bank_supports_over_1000_models(spark):
    models = [
        Model(f"{n:04}", LINEAR, JANUARY, n / 1000, (Input(0, "age", weight=0.01),))
        for n in range(1001)
    ]
    bank_df = frame(spark, MODEL_BANK, map(vars, models))
    assert read_models(bank_df, "0007") == [models[7]]
    scores = to_pandas(
        score(frame(spark, APPLICANT_SCHEMA, [{"age": 30}]), read_models(bank_df), [])
    ).sort_values("model_name")
    np.testing.assert_allclose(
        scores.model_predictions,
        1 / (1 + np.exp(-0.3 - np.arange(1001) / 1000)),
        rtol=1e-6,
    )
