"""Tests for dataset splits, cross-validation folds, and feature matrices for tree and linear models."""

import math

import numpy as np
import pandas as pd
import pytest

from lendwright.datamart.clickstream import CLICK_MEANS
from lendwright.datamart.features import CATEGORICAL_FEATURES
from lendwright.datamart.layout import Datamart
from lendwright.datamart.loan_types import COUNT_COLUMNS
from lendwright.plans import preparation as plans
from lendwright.scoring.predict import score
from lendwright.training.rows import ROW_COLUMNS, ROW_KEYS
from tests.support import assert_same_rows, to_pandas


def assert_stratified(pdf: pd.DataFrame) -> None:
    assert ((pdf.split_name == "oot") == (pdf.period_name == "oot")).all()
    development = pdf[pdf.period_name == "development"]
    test = pdf[pdf.split_name == "test"]
    assert len(test) == math.ceil(len(development) / 5)
    assert abs(test.label.sum() - len(test) * development.label.mean()) < 1


def test_split_has_exact_sizes_and_preserves_all_rows(spark, data_dir, sql):
    split_df = plans.stratified_split(spark, data_dir)
    assert_same_rows(
        split_df.drop("split_name"), sql["labelled_rows"].select(ROW_COLUMNS)
    )
    pdf = to_pandas(split_df)
    assert_stratified(pdf)
    expected_summary = {
        name: (len(group), pytest.approx(group.label.mean()))
        for name, group in pdf.groupby("split_name")
    }
    assert {
        row[0]: row[1:] for row in plans.split_summary(spark, data_dir).collect()
    } == expected_summary


def test_folds_and_class_weights_are_balanced(spark, data_dir, sql):
    folds_df = plans.stratified_folds(spark, data_dir)
    development = sql("select * from labelled_rows where period_name = 'development'")
    assert_same_rows(folds_df.select(*ROW_KEYS), development.select(ROW_KEYS))
    pdf = to_pandas(folds_df)
    for subset in (pdf, pdf[pdf.label == 0], pdf[pdf.label == 1]):
        assert np.ptp(np.bincount(subset.fold_no, minlength=5)) <= 1
    assert list(pdf.groupby("label").class_weight.sum()) == pytest.approx(
        [len(pdf) / 2] * 2
    )


def test_point_in_time_splits_use_features_as_of_loan_start(
    spark, data_dir, sql, mart, monkeypatch
):
    monkeypatch.setattr(Datamart, "fresh", lambda _: mart)
    expected = sql(f"""
        select store.customer_id, store.snapshot_date, loan_id, label,
            if(store.snapshot_date >= date '2024-09-01', 'oot', 'development') as period_name,
            outcomes.snapshot_date as label_date,
            store.* exclude (customer_id, snapshot_date, {", ".join(COUNT_COLUMNS)})
        from gold_label_store as outcomes
        join silver_loan_dimension using (loan_id)
        join gold_feature_store as store
            on store.customer_id = outcomes.customer_id and store.snapshot_date = loan_start_date
    """)
    splits_df = plans.point_in_time_split_tables(spark, data_dir)
    assert_same_rows(splits_df.drop("split_name"), expected)
    assert_stratified(pdf := to_pandas(splits_df))

    stored_df = spark.read.parquet(mart.path("training_splits"))
    keys = [*ROW_COLUMNS, "split_name"]
    assert_same_rows(stored_df.select(*keys), splits_df.select(*keys))
    train_ages = pdf.age[pdf.split_name == "train"]
    scaled_ages = (
        pdf.age.fillna(train_ages.mean()) - train_ages.mean()
    ) / train_ages.fillna(train_ages.mean()).std(ddof=0)
    assert sorted(to_pandas(stored_df).age) == pytest.approx(
        sorted(scaled_ages), abs=1e-6
    )


@pytest.mark.parametrize(
    "plan", [plans.prepared_tree_matrix, plans.prepared_linear_matrix]
)
def test_prepared_matrix(spark, data_dir, sql, plan):
    is_linear = plan is plans.prepared_linear_matrix
    expected = sql["labelled_rows"].to_pandas()
    for stats in (
        sql("select * from fit_scaler left join fit_imputation using (feature)")
        .to_pandas()
        .itertuples()
    ):
        if is_linear or stats.feature not in CLICK_MEANS:
            scaled = (
                (
                    expected[stats.feature].astype(float).fillna(stats.fill_value)
                    - stats.center
                )
                / stats.spread
            ).round(6)
            expected[stats.feature] = scaled.fillna(0) if is_linear else scaled
    one_hot_columns = {
        (row["feature"], row["category"]): row["column_name"]
        for row in sql["fit_one_hot_categories"].to_pylist()
    }
    for feature in CATEGORICAL_FEATURES:
        expected[f"{feature}_hot"] = [
            one_hot_columns.get((feature, category)) for category in expected[feature]
        ]

    matrix = plan(spark, data_dir).toArrow()
    assert_same_rows(matrix, matrix.from_pandas(expected, matrix.schema))
