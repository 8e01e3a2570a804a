"""Test Shapley values against their definition, and score replay against point-in-time feature stores."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendwright.plans import scoring
from lendwright.scoring.attribution import contributions
from lendwright.scoring.formulas import input_array
from lendwright.scoring.models import TREES, Input, Model, Node
from lendwright.scoring.predict import prepare_for_scoring
from lendwright.sources.schemas import EXTRACTS
from tests.support import JANUARY, DuckDbReference, assert_same_rows, to_pandas

MODEL_INPUTS = (
    Input(0, "age"),
    Input(1, "fe_1_mean"),
    Input(2, "credit_mix", "Good"),
    Input(3, "credit_mix", "Bad"),
)
MODEL_INPUTS += (Input(4, "interest_rate"), Input(5, "num_of_loan"))
# Covers repeated splits on a feature, shared nodes, a dedicated missing-value branch, and a node no row reaches (6).
NODE_SPLITS = {
    0: (0, 35, 1, 2, 3),
    1: (2, 0.5, 4, 10, 4),
    2: (1, 100, 4, 11, 12),
    3: (4, -5, 6, 13, 13),
}
NODE_SPLITS |= {4: (3, 0.5, 5, 14, 5), 5: (0, 25, 15, 16, 15), 6: (1, 50, 17, 18, 10)}
NODES = [Node(0, node_no, *split) for node_no, split in NODE_SPLITS.items()]
NODES += [Node(0, node_no, leaf=math.sin(node_no)) for node_no in range(10, 19)]
SHARED_NODE_MODEL = Model(
    "tangled", TREES, JANUARY, 0.0, MODEL_INPUTS, (*NODES, Node(1, 0, leaf=0.5))
)


def get_next_node(node: Node, values: np.ndarray) -> int:
    value = values[node.input_no]
    return (
        node.missing_node
        if np.isnan(value)
        else node.yes_node if value < node.threshold else node.no_node
    )


def test_contributions_are_shapley_values(store):
    features = sorted({item.feature for item in MODEL_INPUTS})
    tree = SHARED_NODE_MODEL.trees[0]
    df = prepare_for_scoring(store)
    actual = to_pandas(
        df.select(
            F.expr(input_array(MODEL_INPUTS)),
            contributions(df, SHARED_NODE_MODEL, features),
        ).toDF("x", "y")
    )
    branch_counts = defaultdict(Counter)
    for values in actual.x:
        node = tree[0]
        while node.leaf is None:
            branch_counts[node][get_next_node(node, values)] += 1
            node = tree[get_next_node(node, values)]

    def compute_expectation(node: Node, values: np.ndarray, coalition: tuple) -> float:
        if node.leaf is not None:
            return node.leaf
        weights = branch_counts.get(node, Counter([node.yes_node, node.no_node]))
        weights = (
            Counter([get_next_node(node, values)])
            if MODEL_INPUTS[node.input_no].feature in coalition
            else weights
        )
        return (
            sum(
                count * compute_expectation(tree[node_no], values, coalition)
                for node_no, count in weights.items()
            )
            / weights.total()
        )

    def compute_shapley_value(values: np.ndarray, feature: str) -> float:
        def compute_marginal_contribution(coalition: tuple) -> float:
            return compute_expectation(
                tree[0], values, (*coalition, feature)
            ) - compute_expectation(tree[0], values, coalition)

        other_features = [name for name in features if name != feature]
        return np.mean(
            [
                np.mean(
                    list(
                        map(
                            compute_marginal_contribution,
                            combinations(other_features, size),
                        )
                    )
                )
                for size in range(len(features))
            ]
        )

    for values, attributions in actual[::10].itertuples(index=False):
        assert list(attributions) == pytest.approx(
            [compute_shapley_value(values, feature) for feature in features], abs=1e-12
        )


def test_monthly_contributions_sum_to_log_odds_shift(spark, data_dir, data, sql):
    importance = to_pandas(scoring.tree_feature_attribution(spark, data_dir))
    scores = sql("select * from store_scores where not outage").to_pandas()
    tree_models = [model for model in data.models if model.model_kind == TREES]
    assert set(importance.model_name) == {model.model_name for model in tree_models}
    assert (
        importance.mean_abs_contribution >= importance.mean_contribution.abs()
    ).all()
    for model in tree_models:
        model_importance, model_scores = (
            pdf[pdf.model_name == model.model_name] for pdf in (importance, scores)
        )
        probabilities = model_scores.model_predictions.astype(float)
        log_odds = np.log(probabilities / (1 - probabilities))
        expected = (
            (log_odds - log_odds.mean())
            .groupby(model_scores.snapshot_date)
            .agg(["mean", "size"])
        )
        actual = model_importance.groupby("snapshot_date").agg(
            mean=("mean_contribution", "sum"), size=("scored_rows", "max")
        )
        assert set(model_importance.feature) == {item.feature for item in model.inputs}
        pd.testing.assert_frame_equal(actual, expected, atol=1e-5)


def test_replay_matches_point_in_time_feature_store(spark, data_dir, sql):
    def query_scores(reference: DuckDbReference, date_condition: str):
        return reference(f"""
            select store.customer_id, store.snapshot_date, model_name, model_predictions, clickstream_days
            from store_scores join numbered_store as store using (row_no)
            where not outage and store.snapshot_date {date_condition} and day(store.snapshot_date) = 1
        """)

    replayed = scoring.as_of_score_replay(spark, data_dir).toArrow()
    keys = replayed.column_names[:3]
    expected = query_scores(sql, "between '2023-01-01' and '2025-01-01'")
    backfilled = replayed.select([*keys, "backfill_score", "backfill_click_days"])
    assert_same_rows(backfilled.rename_columns(expected.column_names), expected)
    as_of = replayed.select([*keys, "as_of_score", "as_of_click_days"]).rename_columns(
        expected.column_names
    )
    for month in (JANUARY, date(2023, 4, 1), date(2024, 2, 1)):
        as_of_reference = DuckDbReference(data_dir)
        for name in EXTRACTS:
            relation = as_of_reference.connection.read_parquet(
                f"{data_dir}/{name}.parquet"
            )
            relation.filter(f"snapshot_date <= '{month}'").create_view(name)
        month_scores = as_of.filter(
            np.array(as_of["snapshot_date"]) == np.datetime64(month)
        )
        assert_same_rows(month_scores, query_scores(as_of_reference, f"= '{month}'"))

    pdf = replayed.to_pandas()
    assert pdf.is_flipped.any() and pdf.is_flipped.equals(
        (pdf.as_of_score >= 0.5) != (pdf.backfill_score >= 0.5)
    )
