"""Test that new clickstream features and loan types propagate from the extracts to model inputs."""

import pytest
from pyspark.sql import functions as F

from lendwright.datamart.fields import build_field_report
from lendwright.datamart.layout import Datamart
from lendwright.datamart.stages import LoadConfig, build_datamart
from lendwright.sources.extracts import write_csv
from lendwright.sources.schemas import EXTRACTS
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def changed(spark, data, sql, tmp_path_factory) -> Datamart:
    """Build a datamart with two renamed click features, a new column per extract, and a new loan type for defaulters."""
    defaulter_ids = sql("select customer_id from gold_label_store where label = 1")[
        0
    ].to_pylist()
    new_loan_type = F.when(F.col("customer_id").isin(defaulter_ids), "Boat's Loan")
    tables = {name: data[name] for name in EXTRACTS}
    tables["clickstream"] = data["clickstream"].withColumnsRenamed(
        {"fe_1": "FE_21", "fe_2": "fe_in app.v2"}
    )
    tables["customer_financials"] = data["customer_financials"].withColumn(
        "type_of_loan", new_loan_type
    )
    base_dir = tmp_path_factory.mktemp("changed")
    for name, df in tables.items():
        write_csv(df.selectExpr("'north' as branch", "*"), f"{base_dir}/{name}.csv")
    build_datamart(
        mart := Datamart(spark, f"{base_dir}/datamart"),
        LoadConfig(str(base_dir), multi_line=list(EXTRACTS)),
    )
    return mart


def test_new_clickstream_features_use_existing_aggregation_rules(changed, sql):
    store_df = changed["gold_feature_store"].read()
    actual_df = store_df.selectExpr(
        "customer_id", "fe_21_mean as fe_1_mean", "`fe_in app.v2_mean` as fe_2_mean"
    )
    assert_same_rows(actual_df, sql["gold_feature_store"].select(actual_df.columns))
    assert (
        store_df.where("fe_1_mean is not null").isEmpty()
        and "branch" not in store_df.columns
    )


def test_field_report_includes_new_fields(changed, sql):
    report = {row[:2]: row[2:] for row in build_field_report(changed).collect()}
    store = sql["gold_feature_store"].to_pandas()
    is_defaulter = store.customer_id.isin(
        sql("select customer_id from gold_label_store where label = 1")[0].to_pylist()
    )
    has_loan_counts = store.loan_auto_loan.notna()
    assert report["gold_feature_store", "type:Boat's Loan"] == (
        has_loan_counts.sum(),
        (has_loan_counts & is_defaulter).sum(),
    )
    assert report["gold_feature_store", "fe_21_mean"] == pytest.approx(
        (store.fe_1_mean.count(), store.fe_1_mean.sum())
    )
    assert report["bronze_attributes", "branch"] == (
        len(sql["customer_attributes"]),
        None,
    )
