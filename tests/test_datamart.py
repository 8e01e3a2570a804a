"""Test building the datamart from CSV extracts and applying ledger corrections."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from lendwright.datamart import stages
from lendwright.datamart.corrections import (
    get_corrected_ledger,
    merge_corrections,
    refresh_labels,
    validate_lines,
)
from lendwright.datamart.layout import TABLES, Datamart
from lendwright.datamart.ledger import SILVER_LEDGER_SCHEMA, derive_arrears, label_loans
from lendwright.datamart.stages import (
    LoadConfig,
    build_datamart,
    run_stages,
    count_table_rows,
)
from lendwright.sources.schemas import EXTRACTS
from lendwright.sources.tables import Table
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    list_data_files,
    get_executed_plan,
)

# Reference SQL query for each table's expected rows, listed only where the query and table names differ.
REFERENCE_QUERY_BY_TABLE = {
    "bronze_ledger": "loaded_ledger",
    "bronze_clickstream": "loaded_clickstream",
    "bronze_attributes": "customer_attributes",
    "bronze_financials": "customer_financials",
    "gold_loan_products": "silver_loan_products",
    "gold_loan_dimension": "silver_loan_dimension",
}
LEDGER_STAGES = ("bronze_ledger", "silver_ledger", "gold_labels")
MONTHLY_TABLES = ("bronze_ledger", "silver_ledger", "gold_label_store")
MONTH = date(2024, 3, 1)


@pytest.fixture(scope="module")
def load(extracts_dir) -> LoadConfig:
    return LoadConfig(extracts_dir, multi_line=list(EXTRACTS))


@pytest.fixture(scope="module")
def built(spark, load, tmp_path_factory) -> Datamart:
    """Return a datamart whose build was restarted after a simulated crash in a silver stage."""

    def simulate_crash(mart, load):
        raise SimulatedCrash

    mart = Datamart(spark, str(tmp_path_factory.mktemp("datamart")))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setitem(stages.STAGES, "silver_financials", simulate_crash)
        build_datamart(mart, load)
    build_datamart(mart, load)
    return mart


@pytest.fixture
def valid_lines(data):
    return validate_lines(data["ledger_feed"]).filter("line_status = 'ok'")


def get_rewritten_partitions(mart: Datamart, operation) -> set[str]:
    files_before = {name: list_data_files(mart[name].path) for name in MONTHLY_TABLES}
    operation()
    return {
        file.split("/")[0]
        for name in MONTHLY_TABLES
        for file in files_before[name] ^ list_data_files(mart[name].path)
    }


@pytest.mark.parametrize("name", TABLES)
def test_restarted_build_writes_every_table(built, sql, name):
    assert_same_rows(
        built[name].read().drop("further_loan_counts"),
        sql[REFERENCE_QUERY_BY_TABLE.get(name, name)],
    )


def test_table_row_counts(built, sql):
    expected = {
        (name, name.split("_")[0], len(sql[REFERENCE_QUERY_BY_TABLE.get(name, name)]))
        for name in TABLES
    }
    assert set(count_table_rows(built).collect()) == expected


def test_reloading_month_rewrites_only_its_partition(built, sql, load):
    month_config = replace(load, ledger_months=[MONTH])
    assert get_rewritten_partitions(
        built, lambda: run_stages(built, month_config, *LEDGER_STAGES)
    ) == {f"snapshot_date={MONTH}"}
    for name in ("gold_label_store", "silver_loan_dimension"):
        assert_same_rows(built[name].read(), sql[name])


def test_rejects_unknown_stage_before_running_any_stage(mart, load):
    with pytest.raises(ValueError, match="no stage 'platinum'"):
        run_stages(mart, load, "bronze_ledger", "platinum")
    assert not mart["bronze_ledger"].exists()


def test_merge_corrections_is_order_independent_and_idempotent(
    mart, data, sql, valid_lines
):
    mart["bronze_ledger"].replace(data.ledger)
    for remainder in (1, 0):
        merge_corrections(mart, valid_lines.filter(f"pmod(line_id, 2) = {remainder}"))
    assert_same_rows(
        get_corrected_ledger(mart).read().drop("received_at"), sql["ledger_upsert"]
    )
    assert not get_rewritten_partitions(
        mart, lambda: merge_corrections(mart, valid_lines)
    )


def test_refresh_rewrites_only_changed_partitions_and_matches_rebuild(
    mart, load, valid_lines
):
    run_stages(mart, load, *LEDGER_STAGES)
    corrections_df = valid_lines.filter(F.col("snapshot_date") == MONTH)
    assert get_rewritten_partitions(
        mart, lambda: refresh_labels(mart, corrections_df)
    ) == {f"snapshot_date={MONTH}"}
    rebuilt_df = derive_arrears(mart["bronze_ledger"].read())
    assert_same_rows(
        mart["silver_ledger"].read(), rebuilt_df.select(*SILVER_LEDGER_SCHEMA)
    )
    assert_same_rows(mart["gold_label_store"].read(), label_loans(rebuilt_df))


def test_monthly_extracts_are_shuffled_only_for_deduplication(mart, load, monkeypatch):
    def record_shuffles_and_write(self, df, *args):
        shuffle_counts.append(get_executed_plan(df).count("Exchange"))
        return original_write(self, df, *args)

    original_write, shuffle_counts = Table._write, []
    monkeypatch.setattr(Table, "_write", record_shuffles_and_write)
    run_stages(mart, load, "bronze_ledger", "bronze_clickstream", "silver_clickstream")
    assert shuffle_counts == [0, 0, 1]
