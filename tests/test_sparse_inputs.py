"""Check that jobs handle empty or mostly null input tables, as a new lender would have."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendwright.plans.catalogue import PLANS
from lendwright.sources.schemas import INPUT_TABLES
from tests.support import DuckDbReference, assert_same_rows

REQUIRED_COLUMNS = (
    "customer_id",
    "loan_id",
    "snapshot_date",
    "installment_num",
    "model_name",
)


@pytest.fixture(scope="module")
def without_rows(data_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("without_rows")
    for name in INPUT_TABLES:
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def without_values(data_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("without_values")
    for name in INPUT_TABLES:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        populated_columns = [
            column
            for column in table.column_names
            if column in REQUIRED_COLUMNS or name == "model_bank"
        ]
        pq.write_table(
            pa.Table.from_pylist(
                table.select(populated_columns).to_pylist(), table.schema
            ),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("name", "row_count"),
    [
        ("gold_feature_store", 0),
        ("ledger_upsert", 0),
        ("monitoring_alerts", 0),
        ("score_recalibration", 0),
        ("source_key_audit", 4),
        ("count_outlier_fences", 6),
        ("arrears_projection", 52),
        ("fit_scaler", 52),
    ],
)
def test_empty_tables_produce_empty_results_or_fixed_report_rows(
    spark, without_rows, name, row_count
):
    assert PLANS[name](spark, without_rows).count() == row_count


@pytest.mark.parametrize("name", ["fit_imputation", "score_snapshot"])
def test_plan_matches_reference_sql_with_all_null_columns(spark, without_values, name):
    assert_same_rows(
        PLANS[name](spark, without_values), DuckDbReference(without_values)[name]
    )
