"""Unit tests for individual cleaning rules. All names and numbers are synthetic."""

from datetime import date

import pytest

from lendwright.datamart.attributes import attribute_features, clean_attributes
from lendwright.datamart.audits import audit_rounding_effects
from lendwright.datamart.clickstream import clean_clickstream
from lendwright.datamart.fences import Fence, compute_exact_fences
from lendwright.datamart.financials import (
    clean_financials,
    financial_features,
    parse_numbers,
)
from lendwright.datamart.ledger import DefaultRule, derive_arrears, label_loans
from lendwright.datamart.loan_types import extra_count_expr
from lendwright.functions.loans import extract_customer_id
from lendwright.functions.parsing import (
    safe_cast,
    parse_duration_years,
    parse_list_items,
    parse_strict,
)
from lendwright.periods import Period, TrainingWindows, month_starts
from lendwright.sources.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    LEDGER,
    small_frame,
)
from tests.support import FEBRUARY, JANUARY, MARCH, frame


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            lambda: safe_cast("text", "string", "int"),
            {" +7 ": 7, "-7.9": -7, "1e3": None, "2147483648": None, "": None},
        ),
        (
            lambda: safe_cast("text", "string", "float"),
            {"1e3": 1000, " .5": 0.5, "NaN": None, "7f": None, "7\n": None},
        ),
        (
            lambda: parse_strict("text", "date"),
            {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-1": None},
        ),
        (
            lambda: parse_duration_years("text"),
            {"21 Years and 3 Months": 21.25, "21 Years": None, "NA": None},
        ),
        (
            lambda: parse_list_items("text"),
            {
                "A, B, and A": ["A", "B", "A"],
                "A and B": ["A and B"],
                " A , ": ["A", ""],
            },
        ),
        (
            lambda: extract_customer_id("text"),
            {
                "C_1_2023_01_01_2024_01_01": "C_1",
                "MIG-7": "MIG-7",
                "C_2023_1": "C_2023_1",
            },
        ),
    ],
    ids=["integers", "decimals", "dates", "durations", "lists", "borrowers"],
)
def test_string_parsing(spark, rule, expected):
    df = small_frame(spark, [[text] for text in expected], {"text": "string"})
    assert dict(df.select("text", rule()).collect()) == expected


def test_days_past_due_and_labels(spark):
    cases = {
        "one behind": (FEBRUARY, 100.0, 100.0),
        "one behind after a short month": (MARCH, 100.0, 100.0),
        "a little over one behind": (MARCH, 101.0, 100.0),
        "nothing due": (MARCH, 100.0, 0.0),
        "overpaid": (MARCH, -250.0, 100.0),
        "not stated": (MARCH, None, None),
    }
    rows = [
        {
            "loan_id": name,
            "installment_num": 6,
            "snapshot_date": snapshot_date,
            "overdue_amt": overdue,
            "due_amt": due,
        }
        for name, (snapshot_date, overdue, due) in cases.items()
    ]
    arrears_df = derive_arrears(frame(spark, LEDGER, rows))

    actual = [(row.installments_missed, row.dpd) for row in arrears_df.collect()]
    assert actual == [(1, 31), (1, 28), (2, 59), (0, None), (-2, 0), (0, 0)]
    assert [row.label for row in label_loans(arrears_df).collect()] == [
        1,
        0,
        1,
        0,
        0,
        0,
    ]
    labels_45dpd = label_loans(arrears_df, DefaultRule(days=45)).collect()
    assert [row.label for row in labels_45dpd] == [0, 0, 1, 0, 0, 0]
    assert labels_45dpd[0].label_def == "45dpd_6mob"
    assert label_loans(arrears_df, DefaultRule(mob=3)).isEmpty()


def test_arrears_in_cents_avoid_floating_point_error(spark):
    ledger_df = frame(
        spark,
        LEDGER,
        [
            {"due_amt": cents / 100, "overdue_amt": 3 * cents / 100}
            for cents in range(1, 999)
        ],
    )
    assert {row.installments_missed for row in derive_arrears(ledger_df).collect()} == {
        3,
        4,
    }
    assert {
        row.installments_missed
        for row in derive_arrears(ledger_df, in_cents=True).collect()
    } == {3}


def test_arrears_in_cents_preserve_precision_for_large_loans(spark):
    rows = [
        {
            "tenure": extra_cents,
            "due_amt": cents / 100,
            "overdue_amt": (3 * cents + extra_cents) / 100,
        }
        for cents in range(41_237_001, 41_237_200)
        for extra_cents in (0, 1)
    ]
    actual = derive_arrears(frame(spark, LEDGER, rows), in_cents=True).collect()
    assert {(row.tenure, row.installments_missed) for row in actual} == {(0, 3), (1, 4)}


def test_arrears_in_cents_ignore_residual_below_half_cent(spark):
    row = {
        "installment_num": 6,
        "due_amt": 412.37,
        "overdue_amt": 2e-13,
        "snapshot_date": date(2024, 2, 1),
    }
    ledger_df = frame(spark, LEDGER, [row])
    assert [
        derive_arrears(ledger_df, in_cents).first().dpd for in_cents in (False, True)
    ] == [31, 0]
    assert audit_rounding_effects(ledger_df).select(
        "miscounted_rows", "flipped_labels"
    ).first() == (1, 1)


def test_gold_attributes_exclude_name_and_ssn(spark):
    raw_df = frame(
        spark,
        ATTRIBUTES,
        [{"full_name": "A. Person", "ssn": "000-00-0000", "age": "28_"}],
    )
    [row] = attribute_features(clean_attributes(raw_df)).collect()
    assert row.asDict() == {
        "customer_id": None,
        "snapshot_date": None,
        "age": 28,
        "occupation": "Unknown",
    }


def test_ratios_use_unscaled_amounts_and_handle_division_by_zero(spark):
    rows = [
        {
            "annual_income": "_1200_",
            "monthly_inhand_salary": salary,
            "total_emi_per_month": 5,
        }
        for salary in (50, 0)
    ]
    features_df = financial_features(clean_financials(frame(spark, FINANCIALS, rows)))
    actual = features_df.select(
        "months12_to_annual_income_ratio", "emi_to_salary_ratio"
    ).collect()
    assert sorted(actual) == [(0.0, None), (0.5, 0.1)]


def test_counts_unknown_loan_types(spark):
    rows = [
        {"type_of_loan": "Boat Loan, Auto Loan, auto loan, and Boat Loan"},
        {"type_of_loan": None},
    ]
    silver_df = clean_financials(frame(spark, FINANCIALS, rows))
    actual = silver_df.selectExpr(
        "loan_auto_loan", "further_loan_counts", extra_count_expr("Boat Loan")
    ).collect()
    assert sorted(actual) == [(0, {}, 0), (1, {"Boat Loan": 2, "auto loan": 1}, 2)]


@pytest.mark.parametrize("unit", [1, 1_000_003])
def test_fences_are_exact_for_small_and_large_counts(spark, unit):
    rows = [
        {"num_credit_card": unit * count} for count in (-1, 1, 2, 3, 4, 5, 6, 7, 2000)
    ]
    fences = compute_exact_fences(parse_numbers(frame(spark, FINANCIALS, rows)))
    assert fences["num_credit_card"] == Fence(2 * unit, 6 * unit)
    assert fences["num_credit_card"].upper == 12 * unit
    assert fences["num_of_loan"].upper is None


def test_clickstream_is_cast_before_deduplication(spark):
    rows = [{"fe_1": text} for text in ("7", "7.5", "x", "0", None)]
    raw_df = frame(spark, dict.fromkeys(CLICKSTREAM, "string"), rows)
    assert {row.fe_1 for row in clean_clickstream(raw_df).collect()} == {7, 0, None}
    assert clean_clickstream(raw_df).count() == 3


def test_month_starts_and_training_windows():
    assert month_starts(date(2023, 1, 31), MARCH) == (JANUARY, FEBRUARY, MARCH)
    windows = TrainingWindows(date(2024, 9, 1))
    assert windows.development == Period(JANUARY, date(2024, 3, 31))
    assert windows.oot == Period(date(2024, 4, 1), date(2024, 8, 31))
    assert windows.score_reference == Period(JANUARY, date(2024, 3, 1))
